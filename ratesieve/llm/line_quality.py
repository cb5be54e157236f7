"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Based on Lafferty, McCallum and Pereira (2001). Each line is labelled good or bad. Its potential
depends on its own features and those of the adjacent lines, and a label change between adjacent
lines has a learned transition cost. A document's quality is the expected fraction of its bytes that
are in good lines.
"""

import operator
import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.llm.batches import iter_chunk_slices, map_texts, find_run_starts
from ratesieve.llm.chains import LinearChains
from ratesieve.llm.columns import with_struct_fields
from ratesieve.llm.training import collect_labelled_sample, minimize

# ASCII character classes whose ratios are used as line features. All other bytes form one extra
# class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_IDS = {
    ord(char): i for i, chars in enumerate(_CHAR_CLASSES) for char in chars
}
_CHAR_CLASS_BY_BYTE = np.array(
    [_CHAR_CLASS_IDS.get(code, len(_CHAR_CLASSES)) for code in range(256)]
)

# L2 regularization penalty on all parameters, in nats.
_SHRINKAGE = 0.5

# Maximum training chain length. Longer sequences are split so that all chains can be processed in
# parallel.
_TRAINING_CHAIN_LINES = 256

_RESULT_SCHEMA = "score double, line_scores array<float>"


class LineModel(NamedTuple):
    """CRF weight columns for the current, previous and next line, plus the transition cost."""

    weights: np.ndarray
    switch: float


def fit_line_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_docs: int = 10_000,
    max_bytes: int = 16 << 20,
) -> LineModel:
    """Fit the CRF by maximum likelihood on ``labels_df`` (``doc_id``, and ``label`` 1 for good).

    Lines inherit their document's label. Documents are concatenated in pairs so that the model also
    sees label transitions within a chain. Training uses at most ``max_docs`` untruncated texts,
    totalling at most ``max_bytes``. Null, conflicting and unmatched labels are ignored; if no
    labels remain, every line scores 0.5.
    """
    texts, doc_labels = collect_labelled_sample(docs_df, labels_df, max_docs, max_bytes)
    chunks = [_extract_line_features(texts[rows]) for rows in iter_chunk_slices(texts)]
    features, _, n_lines = map(np.concatenate, zip(_extract_line_features([]), *chunks))
    pair_ids = np.repeat(np.arange(len(texts)) // 2, n_lines)
    starts = find_run_starts(
        pair_ids, np.arange(len(pair_ids)) // _TRAINING_CHAIN_LINES
    )
    chains = LinearChains(np.diff(starts, append=len(pair_ids)))
    line_labels = np.repeat(doc_labels, n_lines).astype(float)
    n_transitions = np.count_nonzero(np.diff(line_labels)[chains.is_followed[:-1]])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transition_cost = params[0]
        weights = params[1:].reshape(-1, 3)
        unary = _compute_unary_potentials(features, weights, chains)
        log_partition, marginals, expected_transitions = chains.expectations(
            unary, transition_cost
        )
        loss = log_partition - unary @ line_labels + transition_cost * n_transitions

        errors = np.zeros((len(line_labels), 3))
        errors[:, 0] = marginals - line_labels
        errors[:-1, 1] = errors[1:, 0] * chains.is_followed[:-1]
        errors[1:, 2] = errors[:-1, 0] * chains.is_followed[:-1]
        gradient = np.r_[
            n_transitions - expected_transitions, (features.T @ errors).ravel()
        ]
        return loss + _SHRINKAGE * params @ params, gradient + 2 * _SHRINKAGE * params

    fitted_params = minimize(objective, np.zeros(1 + 3 * features.shape[1]), steps=120)
    return LineModel(fitted_params[1:].reshape(-1, 3), fitted_params[0])


def score_line_quality(docs_df: DataFrame, model: LineModel) -> DataFrame:
    """Add ``line_scores``, the probability that each non-blank line is good, and ``score``.

    ``score`` is the mean of these probabilities, weighted by line length.

    Null and blank texts have no lines and score 0. Texts are never truncated. Results depend only
    on a row's text, not its id. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(
        docs_df,
        map_texts(partial(_score_texts, model=model), _RESULT_SCHEMA, F.col("text")),
    )


def _extract_line_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and lengths of all non-blank lines, and their count per text."""
    lines = []
    line_stats = []
    n_lines = np.zeros(len(texts), int)
    for i, text in enumerate(texts):
        doc_lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        seen = set()
        for line in doc_lines:
            words = line.split()
            n_repeats = sum(map(operator.eq, words, words[1:]))
            line_stats.append(
                (len(line), len(words), len(set(words)), n_repeats, line in seen)
            )
            seen.add(line)
        lines += doc_lines
        n_lines[i] = len(doc_lines)
    lengths, n_words, n_distinct, n_repeats, is_duplicate = (
        np.array(line_stats, int).reshape(-1, 5).T
    )

    codes = np.frombuffer(b"".join(lines), np.uint8)
    ends = np.cumsum(lengths)
    n_classes = len(_CHAR_CLASSES) + 1
    bin_ids = (
        np.repeat(np.arange(len(lines)) * n_classes, lengths)
        + _CHAR_CLASS_BY_BYTE[codes]
    )
    class_counts = np.bincount(bin_ids, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )
    ratios = np.c_[
        class_counts / lengths[:, None], n_repeats / n_words, 1 - n_distinct / n_words
    ]
    features = np.c_[
        ratios,
        np.sqrt(ratios),
        np.log(lengths / n_words) - 2,
        np.log(n_words) / 4,
        1 / n_words,
        is_duplicate,
        np.isin(codes[ends - lengths], list(string.ascii_lowercase.encode())),
        codes[ends - 1] == ord("."),
        np.ones(len(lines)),
    ]
    return features, lengths, n_lines


def _compute_unary_potentials(
    features: np.ndarray, weights: np.ndarray, chains: LinearChains
) -> np.ndarray:
    """Compute each line's log odds of being good from its own and adjacent lines' features."""
    unary, to_next, to_prev = (
        np.einsum("lf,f->l", features, column) for column in weights.T
    )
    unary[1:] += (to_next * chains.is_followed)[:-1]
    unary[:-1] += to_prev[1:] * chains.is_followed[:-1]
    return unary


def _score_texts(texts: list[bytes], model: LineModel) -> pa.Array:
    features, lengths, n_lines = _extract_line_features(texts)
    chains = LinearChains(n_lines)
    probs = chains.marginals(
        _compute_unary_potentials(features, model.weights, chains), model.switch
    )
    doc_indices = np.repeat(np.arange(len(texts)), n_lines)
    good_bytes, total_bytes = (
        np.bincount(doc_indices, w, len(texts)) for w in (probs * lengths, lengths)
    )
    line_scores = pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(n_lines)], probs.astype(np.float32)
    )
    return pa.StructArray.from_arrays(
        [good_bytes / np.maximum(total_bytes, 1), line_scores], ["score", "line_scores"]
    )
