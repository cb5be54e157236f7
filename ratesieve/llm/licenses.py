"""Detect license notices using conditional compression.

A block of text that compresses much better with a license template as the dictionary overlaps
heavily with that template. This gives a cheap ranking of all templates. The top candidates are then
aligned word by word to confirm the notice and produce an exact diff against the template. The diff
determines whether the notice keeps the template's usage category.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import lru_cache, partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.llm.batches import map_texts, find_match_spans, merge_intervals
from ratesieve.llm.license_templates import (
    LICENSE_KEYWORDS,
    LIMITING_WORDS,
    IGNORABLE_WORDS,
    NEGATIONS,
    OPENING_VERBS,
    RESTRICTIONS,
    CANONICAL_SPELLINGS,
    TEMPLATES,
    USAGE_CATEGORIES,
    LicenseTemplate,
)

# Matches an alphanumeric token. Some compound terms are a single token regardless of spelling, and
# a version attached to a license name is split into its own token.
_WORD_PATTERN = re.compile(
    r"non[- ]commercial\b|share[- ]alike|no[- ]deriv(?:s|atives|ative works)"
    r"|[al]?gpl(?=v?\d)|v(?=\d)|[^\W_]+",
    re.IGNORECASE,
)

_SPDX_TAG_WORDS = ["spdx", "license", "identifier"]

# Matches an SPDX tag that combines multiple licenses with operators.
_SPDX_EXPRESSION_PATTERN = re.compile(
    r"SPDX-License-Identifier:[ (]*+[\w.+-]++(?:\)*+ ++(?:AND|OR|WITH) [ (]*+[\w.+-]++)++",
    re.IGNORECASE,
)

# Matches the rest of the current sentence and all of the next.
_TRAILING_CONTEXT_PATTERN = re.compile(r"(?:.*?(?:[.!?]\s|\Z)){2}", re.DOTALL)
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s")

_COPYRIGHT_LINE_PATTERN = re.compile(
    r"©|\(c\)|copyright\b(?! (notice|holder|owner|law))", re.IGNORECASE
)

# Maximum distance, in characters, at which restrictions and copyright lines affect a notice.
_CONTEXT_CHARS = 160

_RESTRICTION_PATTERNS = {
    usage: re.compile(rf"\b(?:{'|'.join(phrases)})\b")
    for usage, phrases in RESTRICTIONS.items()
}

# Matches text that ends inside a negated clause.
_NEGATION_PATTERN = re.compile(rf"\b({'|'.join(NEGATIONS)})\b[\w' ]*\Z", re.IGNORECASE)

# Templates are bucketed by word count: up to this many words, up to four times as many, and so on.
# Each bucket has its own candidate blocks, so a short notice is not missed in an oversized block.
_MIN_SEARCH_RADIUS = 12

_NOTICES_SCHEMA = (
    "array<struct<start: bigint, end: bigint, license: string, usage: string, saving: double, "
    "similarity: double, differences: array<struct<expected: string, found: string>>>>"
)


def find_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = 0.75,
    min_saving: float = 0.4,
) -> DataFrame:
    """Add columns for each text's ``notices``, sorted ``licenses`` and strictest ``usage``.

    Candidate blocks are word windows around the keywords in ``cues``; every template must contain
    at least one keyword. A template is aligned against a block if, as a compression dictionary, it
    saves at least ``min_saving`` times the bytes it saves on its own text. Case, punctuation and
    line breaks are ignored. Each notice has a span in code points (end exclusive), the relative
    ``saving`` in compressed size, and its word-level ``similarity`` to and ``differences`` from the
    template. Negated notices are dropped. When notices overlap, the best match is kept, with ties
    broken by template order.

    A notice inherits its template's usage by default. A restriction in the notice, its sentence or
    the next sentence makes the usage stricter, and any other substantive change to a permissive
    grant makes it ``unclear``. An SPDX expression with an unknown license is also ``unclear``, and
    the strictest license in an expression applies. "All rights reserved" in a copyright line is
    overridden by a grant that immediately follows it.

    Null and empty texts have no notices and a null ``usage``. Texts are never truncated. Results
    depend only on a row's text, not its id. Empty input returns an empty DataFrame.
    """
    cue = "|".join(r"[\W_]+".join(_tokenize_normalized(stem)) for stem in cues)
    if missing_cue := [
        t.license for t in templates if not re.search(cue, t.text.lower())
    ]:
        raise ValueError(f"templates without a cue: {', '.join(missing_cue)}")
    thresholds = {"min_similarity": min_similarity, "min_saving": min_saving}
    scan = partial(_scan_texts, templates=templates, cue=cue, **thresholds)
    candidate_text = F.when(F.col("text").rlike(f"(?iu){cue}"), F.col("text"))
    notices_df = docs_df.withColumn(
        "notices", map_texts(scan, _NOTICES_SCHEMA, candidate_text)
    )
    usages = F.array_intersect(F.lit(list(USAGE_CATEGORIES)), "notices.usage")
    return notices_df.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct("notices.license")),
            "usage": F.try_element_at(usages, F.lit(-1)),
        }
    )


class _TemplateMatch(NamedTuple):
    """A match over words ``[first, end)`` that omits the template's first ``skipped`` words."""

    first: int
    end: int
    skipped: int
    merit: int
    saving: float
    similarity: float
    differences: list[tuple[str, str]]


class _Notice(NamedTuple):
    start: int
    end: int
    license: str
    usage: str
    saving: float
    similarity: float
    differences: list[tuple[str, str]]


class _CompiledTemplate:
    """A template preprocessed for dictionary compression and word alignment."""

    def __init__(self, template: LicenseTemplate, min_similarity: float):
        self.words = _tokenize_normalized(template.text)
        # Allow "license" and "version" inside the key phrase, but reject a trailing "version N".
        key_pattern = "(?: license| version)* ".join(_tokenize_normalized(template.key))
        self._key = re.compile(f" {key_pattern} (?!version [0-9])".encode())
        self._min_similarity = min_similarity
        encoded = _join_words(self.words)
        self._compressor = _compressor(encoded)
        self._full_saving = len(_compressor().compress(encoded)) - len(
            self._compressor.compress(encoded)
        )

    def saving(self, block: bytes, baseline_size: int) -> float:
        """Return the bytes saved on ``block`` relative to those saved on the template itself."""
        if self._full_saving <= 0:
            return 1.0
        return (
            baseline_size - len(self._compressor.compress(block))
        ) / self._full_saving

    def matches(
        self, block: tuple[str, ...], saving: float
    ) -> Iterator[_TemplateMatch]:
        """Yield every confirmed match of the template in ``block``."""
        if not self._key.search(_join_words(block)):
            return
        matcher = SequenceMatcher(None, block, self.words, autojunk=False)
        margin = len(self.words) // 2 + 1
        pending_ranges = [(0, len(block))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            if not self._key.search(_join_words(block[low:high])):
                continue
            block_pos, template_pos, size = matcher.find_longest_match(low, high)
            start = max(low, block_pos - template_pos - margin)
            end = min(high, block_pos - template_pos + len(self.words) + margin)
            if match := self._confirm(block, start, end, saving):
                yield match
            start, end = match[:2] if match else (block_pos, block_pos + max(size, 1))
            pending_ranges += [(low, start), (end, high)]

    def _confirm(
        self, block: tuple[str, ...], low: int, high: int, saving: float
    ) -> _TemplateMatch | None:
        runs = SequenceMatcher(
            None, self.words, block[low:high], False
        ).get_matching_blocks()[:-1]
        # Trim isolated runs at either end: they are spurious matches, not part of the notice.
        while len(runs) > 1 and _exceeds_max_gap(runs[0], runs[1], runs[0].size):
            del runs[0]
        while len(runs) > 1 and _exceeds_max_gap(runs[-2], runs[-1], runs[-1].size):
            del runs[-1]
        if not runs:
            return None
        start = low + runs[0].b
        end = low + runs[-1].b + runs[-1].size
        found = block[start:end]
        matcher = SequenceMatcher(None, self.words, found, autojunk=False)
        edits = [opcode[1:] for opcode in matcher.get_opcodes() if opcode[0] != "equal"]
        differences = [
            (" ".join(self.words[a:b]), " ".join(found[c:d])) for a, b, c, d in edits
        ]
        added_words = {word for _, _, c, d in edits for word in found[c:d]}
        if (
            matcher.ratio() < self._min_similarity
            or not self._key.search(_join_words(found))
            or added_words.intersection(NEGATIONS).difference(self.words)
        ):
            return None
        n_matched = sum(run.size for run in matcher.get_matching_blocks())
        score = n_matched - (len(self.words) - n_matched) - (len(found) - n_matched)
        return _TemplateMatch(
            start, end, runs[0].a, score, saving, matcher.ratio(), differences
        )


class _LicenseScanner:
    """Scans texts for license notices, caching the results for repeated blocks."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cue: str,
        min_similarity: float,
        min_saving: float,
    ):
        self._templates = templates
        self._min_saving = min_saving
        self._cue = re.compile(cue, re.IGNORECASE)
        self._plain = _compressor()
        self._by_reach: dict[int, dict[int, _CompiledTemplate]] = defaultdict(dict)
        for template_id, template in enumerate(templates):
            compiled = _CompiledTemplate(template, min_similarity)
            radius = _MIN_SEARCH_RADIUS
            while radius < len(compiled.words):
                radius *= 4
            self._by_reach[radius][template_id] = compiled
        self._matches_in = lru_cache(maxsize=4096)(self._search_block)

    def notices(self, text: str) -> list[_Notice]:
        """Return the highest-scoring non-overlapping notices, ordered by position."""
        spans, words = _tokenize_with_spans(text)
        cue_indices = np.searchsorted(
            spans[:, 1], find_match_spans(self._cue, text)[:, 0], "right"
        )
        candidates = [
            (
                -match.merit,
                template_id,
                block_start + match.first,
                block_start + match.end,
                match,
            )
            for radius in self._by_reach
            for block_start, block_end in _iter_candidate_blocks(
                cue_indices, radius, len(words)
            )
            for template_id, match in self._matches_in(
                words[block_start:block_end], radius
            )
        ]
        notices = []
        is_covered = np.zeros(len(words), bool)
        for _, template_id, start, end, match in sorted(candidates):
            char_span = spans[start, 0], spans[end - 1, 1]
            prefix = text[spans[max(start - match.skipped - 2, 0), 0] : char_span[0]]
            if not (is_covered[start:end].any() or _NEGATION_PATTERN.search(prefix)):
                is_covered[start:end] = True
                template = self._templates[template_id]
                details = match.saving, match.similarity, match.differences
                notices.append(
                    _Notice(*char_span, template.license, template.usage, *details)
                )
        return _classify_notices(text, sorted(notices))

    def _search_block(
        self, block: tuple[str, ...], radius: int
    ) -> list[tuple[int, _TemplateMatch]]:
        encoded = _join_words(block)
        templates = self._by_reach[radius]
        baseline_size = len(self._plain.compress(encoded))
        savings = {
            i: template.saving(encoded, baseline_size)
            for i, template in templates.items()
        }
        return [
            (template_id, match)
            for template_id in sorted(savings, key=savings.get, reverse=True)
            if savings[template_id] >= self._min_saving
            for match in templates[template_id].matches(block, savings[template_id])
        ]


def _scan_texts(texts: list[bytes], **settings) -> list[list[tuple]]:
    scanner = _LicenseScanner(**settings)
    return [
        scanner.notices(text.decode(errors="replace")) if text else [] for text in texts
    ]


def _tokenize_with_spans(text: str) -> tuple[np.ndarray, tuple[str, ...]]:
    """Return spans and tokens, replacing each SPDX AND/OR operator with the SPDX tag prefix."""
    spans, words = find_match_spans(_WORD_PATTERN, text), _tokenize_normalized(text)
    tags = np.searchsorted(
        spans[:, 0], find_match_spans(_SPDX_EXPRESSION_PATTERN, text)
    )
    if operators := {
        i for tag in tags for i in range(*tag) if _is_operator(text, *spans[i])
    }:
        expanded = [
            _SPDX_TAG_WORDS if i in operators else [word]
            for i, word in enumerate(words)
        ]
        spans, words = spans.repeat(
            list(map(len, expanded)), axis=0
        ), chain.from_iterable(expanded)
    return spans, tuple(words)


def _is_operator(text: str, start: int, end: int) -> bool:
    return text[start - 1 : end + 1].lower() in (" and ", " or ")


def _classify_notices(text: str, notices: list[_Notice]) -> list[_Notice]:
    """Return the notices with their usage updated based on their text and surrounding context."""
    starts = [*(n.start for n in notices), len(text)]
    ends = [0, *(n.end for n in notices)]
    usages = []
    for notice, prev_end, next_start in zip(notices, ends, starts[1:]):
        before = text[max(prev_end, notice.start - _CONTEXT_CHARS) : notice.start]
        after = _TRAILING_CONTEXT_PATTERN.match(
            text[notice.end : min(next_start, notice.end + _CONTEXT_CHARS)]
        )[0]
        usages.append(
            _classify_usage(notice, _SENTENCE_END_PATTERN.split(before)[-1], after)
        )
    for tag in _SPDX_EXPRESSION_PATTERN.finditer(text):
        matched = range(*np.searchsorted(starts, tag.span()))
        if len(matched) <= sum(map(tag[0].lower().count, (" and ", " or "))):
            usages[matched.start : matched.stop] = [
                _get_strictest_usage(usages[i], "unclear") for i in matched
            ]
    for i, (notice, next_notice) in enumerate(pairwise(notices)):
        prefix = text[max(ends[i], notice.start - _CONTEXT_CHARS) : notice.start]
        is_copyright_header = (
            next_notice.start - notice.end <= _CONTEXT_CHARS // 2
            and _COPYRIGHT_LINE_PATTERN.search(prefix)
        )
        if notice.usage == "reserved" and is_copyright_header:
            usages[i] = usages[i + 1]
    return [notice._replace(usage=usage) for notice, usage in zip(notices, usages)]


def _classify_usage(notice: _Notice, before: str, after: str) -> str:
    usages = [notice.usage]
    for fragment in (before, after, *(found for _, found in notice.differences)):
        normalized = " ".join(_tokenize_normalized(fragment))
        usages += [
            usage
            for usage, pattern in _RESTRICTION_PATTERNS.items()
            if pattern.search(normalized)
        ]
    for expected, found in notice.differences:
        is_ignorable = IGNORABLE_WORDS.issuperset((expected or found).split())
        if LIMITING_WORDS.intersection(found.split()) or not (
            is_ignorable or notice.usage == "copyleft"
        ):
            usages.append("unclear")
    return _get_strictest_usage(*usages)


def _get_strictest_usage(*usages: str) -> str:
    return max(usages, key=USAGE_CATEGORIES.index)


def _iter_candidate_blocks(
    cue_indices: np.ndarray, radius: int, n_words: int
) -> Iterator[tuple[int, int]]:
    """Yield word ranges around ``cue_indices``, overlapping so every notice fits within one."""
    margin = radius + radius // 2
    windows = merge_intervals(
        np.maximum(cue_indices - margin, 0), np.minimum(cue_indices + margin, n_words)
    )
    for low, high in windows:
        for start in range(low, max(high - 2 * margin, low + 1), 2 * margin):
            yield start, min(start + 4 * margin, high)


def _exceeds_max_gap(left: Match, right: Match, size: int) -> bool:
    """Check whether the gap between two runs exceeds the template's by more than ``size`` words."""
    return (right.b - left.b) - (right.a - left.a) > size


def _compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    # A negative level stores unmatched bytes as raw literals, so entropy coding adds no noise.
    return zstandard.ZstdCompressor(
        level=-1, dict_data=raw_dict, write_content_size=False
    )


def _tokenize_normalized(text: str) -> list[str]:
    """Tokenize ``text`` into lowercase words with canonical spellings."""
    words = (
        "\n".join(_WORD_PATTERN.findall(text))
        .lower()
        .replace("-", "")
        .replace(" ", "")
        .split()
    )
    return [
        (
            "licensed"
            if next_word == "under" and word in OPENING_VERBS
            else CANONICAL_SPELLINGS.get(word, word)
        )
        for word, next_word in pairwise([*words, ""])
    ]


def _join_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()
