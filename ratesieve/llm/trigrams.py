"""Build a trigram inverted index and translate regular expressions into Boolean index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A text can only match if it
satisfies the query, so the regex only needs to run on those candidates. The index and queries are
ASCII case-insensitive, which can add false positives but never false negatives.
"""

import string
from collections.abc import Collection, Iterable
from itertools import groupby, product
from re import _constants as codes
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.logic import all_of, any_of
from ratesieve.llm.columns import text_hash

# A subexpression that matches more distinct strings than this is treated as unknown text.
_MAX_EXACT_STRINGS = 8


class Query(NamedTuple):
    """A Boolean AND (if ``needs_all``) or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: tuple

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds_for(self, text_trigrams: Column) -> Column:
        """Return a predicate that evaluates the query against the array ``text_trigrams``."""
        return (all_of if self.needs_all else any_of)(
            (
                F.array_contains(text_trigrams, term)
                if isinstance(term, str)
                else term.holds_for(text_trigrams)
            )
            for term in self.terms
        )


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that all texts matching ``pattern`` satisfy.

    Returns ``MATCH_ALL`` if no trigram is required. The pattern is parsed by Python, so it must
    have the same semantics in Python and Java.
    """
    return _require_trigrams(*_analyse(_parser.parse(pattern)))


def min_match_length(pattern: str) -> int:
    """Return the minimum number of characters that ``pattern`` can match."""
    return _parser.parse(pattern).getwidth()[0]


def build_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index: each ``trigram`` with the ``text_hash`` of each row containing it.

    If ``trigrams`` is given, build only their postings, which is all that a single scan needs.
    """
    pattern = "..." if trigrams is None else _build_trie_regex(sorted(trigrams))
    matches = F.regexp_extract_all("text", F.lit(f"(?is)(?=({pattern}))"), 1)
    extracted = docs.select(
        text_hash().alias("text_hash"), F.array_distinct(matches).alias("found")
    )
    postings = extracted.select("text_hash", F.explode_outer("found").alias("trigram"))
    lowercased = F.translate("trigram", string.ascii_uppercase, string.ascii_lowercase)
    return postings.where(F.col("trigram").isNotNull()).select(
        lowercased.alias("trigram"), "text_hash"
    )


def _build_trie_regex(strings: list[str]) -> str:
    """Build a regex for sorted, equal-length ASCII strings that tests each character only once."""
    if strings == [""]:
        return ""
    branches = {
        f"\\x{ord(prefix):02x}": _build_trie_regex([text[1:] for text in group])
        for prefix, group in groupby(strings, key=lambda text: text[0])
    }
    alternation = "|".join(prefix + suffix for prefix, suffix in branches.items())
    return (
        alternation
        if len(branches) == 1
        else f"(?=[{''.join(branches)}])(?:{alternation})"
    )


def _combine_terms(needs_all: bool, terms: Iterable[Query | str]) -> Query:
    terms = list(dict.fromkeys(terms))
    if not needs_all and MATCH_ALL in terms:
        return MATCH_ALL
    return Query(needs_all, tuple(term for term in terms if term != MATCH_ALL))


def _require_trigrams(exact_set: set[str] | None, query: Query) -> Query:
    """Extend ``query`` to require all trigrams of at least one string in ``exact_set``, if known."""
    alternatives = (
        _combine_terms(True, (text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(exact_set or {""})
    )
    return _combine_terms(True, [query, _combine_terms(False, alternatives)])


def _analyse(sequence: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return a sequence's exact match set (None if too large) and a query its matches satisfy."""
    suffixes, is_exact, clauses = {""}, True, []
    for opcode, argument in sequence:
        exact_set, query = _analyse_part(opcode, argument)
        clauses.append(query)
        if exact_set is None or len(suffixes) * len(exact_set) > _MAX_EXACT_STRINGS:
            clauses.append(_require_trigrams(suffixes, MATCH_ALL))
            suffixes, is_exact = exact_set or {""}, False
        else:
            suffixes = set(map("".join, product(suffixes, exact_set)))
    query = _combine_terms(True, clauses)
    return (suffixes, query) if is_exact else (None, _require_trigrams(suffixes, query))


def _analyse_part(opcode, argument) -> tuple[set[str] | None, Query]:
    match opcode:
        case codes.LITERAL:
            return _expand_character_class([(opcode, argument)]), MATCH_ALL
        case codes.IN:
            return _expand_character_class(argument), MATCH_ALL
        case codes.AT | codes.ASSERT | codes.ASSERT_NOT:
            return {""}, MATCH_ALL
        case codes.SUBPATTERN:
            return _analyse(argument[-1])
        case codes.BRANCH:
            branches = [_analyse(branch) for branch in argument[1]]
            if all(exact_set is not None for exact_set, _ in branches):
                return set().union(*(exact_set for exact_set, _ in branches)), MATCH_ALL
            return None, _combine_terms(
                False, (_require_trigrams(*branch) for branch in branches)
            )
        case codes.MAX_REPEAT | codes.MIN_REPEAT | codes.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if (min_count, max_count) == (0, 1):
                return _analyse_part(codes.BRANCH, (None, [body, []]))
            # Mandatory repetitions beyond the third add no new trigrams.
            exact_set, query = _analyse(list(body) * min(min_count, 3))
            return (
                (exact_set, query)
                if min_count == max_count <= 3
                else (None, _require_trigrams(exact_set, query))
            )
    return None, MATCH_ALL


def _expand_character_class(members: list[tuple]) -> set[str] | None:
    """Return the lowercased characters of a small ASCII character class, otherwise None."""
    if any(opcode not in (codes.LITERAL, codes.RANGE) for opcode, _ in members):
        return None
    ranges = [
        value if opcode is codes.RANGE else (value, value) for opcode, value in members
    ]
    if any(last > 0x7F for _, last in ranges):
        return None
    chars = {
        chr(codepoint).lower()
        for first, last in ranges
        for codepoint in range(first, last + 1)
    }
    return chars if len(chars) <= _MAX_EXACT_STRINGS else None
