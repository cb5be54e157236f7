"""Brute-force reference implementations that compute each operator's expected output."""

import re
import string
from base64 import b64decode
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ratesieve.llm.secret_scan import SecretRule
from tests.llm.corpus import tokenizer_file, split_words

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def word_ngrams(words: Sequence[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def compute_simhash(text: str | None) -> int:
    words = split_words((text or "").translate(_LOWER))
    shingles = word_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle), seed=42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def find_connected_components(
    fingerprints: Iterable[int], radius: int
) -> dict[int, frozenset]:
    """Map each fingerprint to its connected component using all-pairs Hamming distance."""
    unvisited, components = set(fingerprints), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                fp for fp in unvisited if ((member ^ fp) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbours
            members += neighbours
        components |= dict.fromkeys(members, frozenset(members))
    return components


def simhash_groups(rows: Sequence[tuple], radius: int = 2) -> list[tuple]:
    """Return (doc ID, unsigned fingerprint, minimum doc ID in the component) for each row."""
    hashed = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    components = find_connected_components((fp for _, fp in hashed), radius)
    rows_with_id = [row for row in hashed if row[0] is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (n for n, other in rows_with_id if other in components[fp]),
                default=None,
            ),
        )
        for doc_id, fp in hashed
    ]


def remove_duplicate_passages(rows: Sequence[tuple], ngram_size: int) -> list[tuple]:
    """Return (doc ID, word count, removed positions, remaining words) for each row."""
    min_doc_ids: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(split_words(text), ngram_size):
            min_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = word_ngrams(words, ngram_size) if doc_id is not None else []
        starts = [i for i, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id]
        removed_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), sorted(removed_positions), remaining_words))
    return results


def find_contamination(
    rows: Sequence[tuple], items: Sequence[tuple], n: int
) -> list[tuple]:
    """Return (doc ID, word count, matched word count, sorted matching item IDs) for each row."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        for ngram in (
            word_ngrams(tokenize(text), min(n, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (doc_id, len(words), len(positions), sorted(map(str, item_ids - {None})))
        )
    return results


def find_secrets(text: str | None, rules: Sequence[SecretRule]) -> list[tuple]:
    """Run every rule over the text and return (kind, start, end) for each match."""
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def compute_base_metrics(text: str | None) -> tuple:
    """Return word, word-character, symbol, duplicate-line and repeated-word counts, and a flag.

    The flag is true if the base filter rejects the text as too short or too repetitive.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    starts = [
        i for i, ngram in enumerate(word_ngrams(words, 8)) if ngram_counts[ngram] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(8)})
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def count_phrases(rows: Iterable[tuple], max_words: int) -> Counter:
    """Count occurrences of each (language, n-gram) in (language, text) rows."""
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for n in range(1, max_words + 1):
                counts.update((lang, ngram) for ngram in word_ngrams(words, n))
    return counts


def collocations(
    rows: Iterable[tuple], max_words: int, min_count: int, top_k: int
) -> list[tuple]:
    """Return rows of language, rank, phrase, count, prefix and suffix counts, total words, score."""
    counts = count_phrases(rows, max_words)
    candidates = [
        key for key, count in counts.items() if len(key[1]) > 1 and count >= min_count
    ]
    subsumed = {
        (lang, subphrase)
        for lang, words in candidates
        for n in range(2, len(words))
        for subphrase in word_ngrams(words, n)
        if 100 * counts[lang, words] >= 80 * counts[lang, subphrase]
    }
    scored = []
    for lang, words in set(candidates) - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        parts = min(splits, key=lambda split: 2_000_000 * count // sum(split))
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                *parts,
                counts[lang, ()],
                2_000_000 * count // sum(parts),
            )
        )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return sorted(row for row in ranked if row[1] <= top_k)


@cache
def library_encoding(name: str) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    return build_encoding({b64decode(token): int(rank) for token, rank in entries})


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _load_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )


def alignment(text: str | None) -> tuple[list, list, list, list]:
    """Return the full text's A and B token IDs, and the index pairs of group starts and links."""
    tokenizer_a, tokenizer_b = _load_tokenizers()
    a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b, map(tokenizer_b.id_to_piece, b))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], [], [], []
    token_lists = a.tokens, pieces
    byte_to_token = [
        [i for i, token in enumerate(tokens) for _ in token] for tokens in token_lists
    ]
    a_ends, b_ends = (
        set(accumulate(map(len, tokens), initial=0)) for tokens in token_lists
    )
    starts = [
        pair
        for i, pair in enumerate(zip(*byte_to_token))
        if i in a_ends and i in b_ends
    ]
    return a.ids, b, starts, sorted(set(zip(*byte_to_token, strict=True)))


def summarize_alignments(rows: Sequence[tuple]) -> list[tuple]:
    """Return an alignment summary for each document.

    Each row holds the doc ID; the numbers of A tokens, B tokens, groups, links and best links;
    the sum of the links' document frequencies; and a digest of the groups.
    """
    alignments = [alignment(text) for _, text in rows]
    doc_pairs = [[(a[i], b[j]) for i, j in links] for a, b, _, links in alignments]
    counts = Counter(pair for pairs in doc_pairs for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), n_docs in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n_docs)
    results = []
    for (doc_id, _), (a, b, starts, _), pairs in zip(rows, alignments, doc_pairs):
        groups = [
            f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}"
            for (i, j), (k, m) in zip(starts, [*starts[1:], (len(a), len(b))])
        ]
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        stats = sum(counts[p] == max_counts[p[0]] for p in pairs), sum(
            counts[p] for p in pairs
        )
        results.append(
            (doc_id, len(a), len(b), len(groups), len(pairs), *stats, digest)
        )
    return results


def compute_mix_targets(sizes: dict, weights: dict) -> dict:
    """Allocate 150% of the total size by weight, redistributing any excess over a 2x source cap."""
    capped = set()
    while True:
        budget = Fraction(3, 2) * sum(sizes.values()) - 2 * sum(
            sizes[source] for source in capped
        )
        scale = budget / sum(
            Fraction(weights[source]) for source in sizes if source not in capped
        )
        targets = {
            s: 2 * sizes[s] if s in capped else scale * Fraction(weights[s])
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def karmarkar_karp_loads(sizes: Iterable[int], n_shards: int) -> list[int]:
    """Return ascending shard loads by repeatedly merging the two partitions of largest spread."""
    partitions = [[0] * (n_shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(map(sum, zip(first, reversed(second)))))
    return partitions[0]


def min_edit_distance(pattern: Sequence[str], words: Sequence[str]) -> int:
    """Return the minimum word-level edit distance from ``pattern`` to any span of ``words``."""
    costs = [0] * (len(words) + 1)
    for expected in pattern:
        previous, costs = costs, [costs[0] + 1]
        for i, word in enumerate(words):
            costs.append(
                min(previous[i] + (word != expected), previous[i + 1] + 1, costs[i] + 1)
            )
    return min(costs)
