"""Multiple-instance toxicity classifier: a document is toxic if any of its sentences is.

Each sentence gets a logistic score from its words and their stems, and a noisy-OR combines these
into a document score. Training maximises the likelihood of document-level labels only, and the
resulting sentence scores locate the toxic content. Weights are non-negative and a sentence with no
matching features scores zero, so length alone never makes a document toxic.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ratesieve.llm.batches import WORD_NORMALIZATION_TABLE, iter_chunk_slices, map_texts
from ratesieve.llm.columns import with_struct_fields
from ratesieve.llm.training import collect_labelled_sample, minimize, sigmoid

# Byte lengths of the prefixes used as stems, so inflections and compounds share features.
_STEM_BYTES = (4, 5, 6, 7, 8)

# Minimum number of sampled toxic documents that must contain a candidate feature.
_MIN_SUPPORT = 3

# Toxic documents that reach this score are excluded from further feature selection.
_EXPLAINED_THRESHOLD = 0.9

# The L1 penalty on weights, in nats, and the prior mean of the bias, in log odds.
_SPARSITY_PENALTY = 1.0
_PRIOR_BIAS = -2.0

# Upper bound on the baseline hazard, so a text with no matching features scores below 0.5.
_MAX_LEAK = 0.5

# Process the sample in small chunks to leave the application's memory available for Spark.
_TRAINING_CHUNK_BYTES = 1 << 18

_RESULT_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)


class ToxicityModel(NamedTuple):
    """Feature hashes and weights, the sentence bias, and the baseline document hazard (leak)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train a sentence-level model from ``labels`` (``doc_id``, and ``label`` 1 for toxic).

    The model is fitted on at most ``max_docs`` complete texts totalling at most ``max_bytes``,
    which also bounds its size. Null, conflicting and unmatched labels are ignored. Without toxic
    examples the model gives every text the same low score.
    """
    texts, is_toxic = collect_labelled_sample(docs, labels, max_docs, max_bytes)
    clean_texts = list(compress(texts, ~is_toxic))
    hard_positives = list(compress(texts, is_toxic))
    features = _select_discriminative_features(hard_positives, clean_texts)
    model = _fit_weights(texts, is_toxic, features)
    # Features for rare kinds of abuse become significant only after excluding high-scoring texts.
    while True:
        hard_positives = list(
            compress(
                hard_positives,
                _score_sample(hard_positives, model) < _EXPLAINED_THRESHOLD,
            )
        )
        expanded_features = np.union1d(
            features, _select_discriminative_features(hard_positives, clean_texts)
        )
        if len(expanded_features) == len(features):
            return model
        features = expanded_features
        model = _fit_weights(texts, is_toxic, expanded_features)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, report_from: float = 0.2
) -> DataFrame:
    """Add each document's toxicity ``score``, from 0 to 1, and its flagged ``sentences``.

    Sentences scoring at least ``report_from`` are reported with their score and their span in code
    points, end exclusive. A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by
    a space.

    Null texts and texts with no words get the minimum score, which is below 0.5. Long texts are not
    truncated. Scores depend only on the text, not the id. Empty input produces empty output.
    """
    score_fn = partial(_score_texts, model=model, report_from=report_from)
    return with_struct_fields(docs, map_texts(score_fn, _RESULT_SCHEMA, F.col("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(wrapped_df, model)
        .where(F.col("score") < threshold)
        .select("row.*")
    )


class _SentenceBatch:
    """A batch of concatenated texts with their word features and sentence boundaries."""

    def __init__(self, texts: list[bytes]):
        joined = b"\n".join([*texts, b""])
        self.codes = np.frombuffer(joined, np.uint8)
        is_terminator = (
            (self.codes == ord("."))
            | (self.codes == ord("!"))
            | (self.codes == ord("?"))
        )
        is_boundary = self.codes == ord("\n")
        is_boundary[1:] |= is_terminator[:-1] & (self.codes[1:] == ord(" "))
        self.ends = np.flatnonzero(is_boundary)
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.doc = np.searchsorted(self.text_starts, self.ends, "right") - 1

        normalized = joined.translate(WORD_NORMALIZATION_TABLE)
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        self._word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:])
        words = normalized.split()
        prefixes = np.array(words, "S8").view("<u8")
        stems = [prefixes & np.uint64(256**length - 1) for length in _STEM_BYTES]
        # Use zero as a sentinel when the word is shorter than the stem length.
        stems = [
            stem * (stem >= 256 ** (length - 1))
            for stem, length in zip(stems, _STEM_BYTES)
        ]
        self.features = np.concatenate(
            [np.fromiter(map(xxh3_64_intdigest, words), "<u8"), *stems]
        )

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of ``features``."""
        feature_indices = pc.index_in(self.features, pa.array(features))
        match_indices = np.flatnonzero(
            feature_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        word_ends = self._word_ends[match_indices % max(len(self._word_ends), 1)]
        return (
            np.searchsorted(self.ends, word_ends),
            feature_indices.drop_null().to_numpy(),
        )

    def spans(self, sentence_indices: np.ndarray) -> np.ndarray:
        """Return each given sentence's start and end as code point offsets into its text."""
        starts = np.r_[0, self.ends + 1][sentence_indices]
        offsets = np.array(
            [
                starts,
                self.ends[sentence_indices],
                self.text_starts[self.doc[sentence_indices]],
            ]
        )
        offsets -= np.searchsorted(np.flatnonzero(self.codes >> 6 == 0b10), offsets)
        return (offsets[:2] - offsets[2]).T


def _hazard(evidence: np.ndarray, bias: float) -> np.ndarray:
    """Return a sentence's negative log-probability of being non-toxic, relative to an empty one."""
    return np.logaddexp(0, bias + evidence) - np.logaddexp(0, bias)


def _iter_sentence_batches(texts: list[bytes]) -> Iterator[tuple[int, _SentenceBatch]]:
    for row_slice in iter_chunk_slices(texts, _TRAINING_CHUNK_BYTES):
        yield row_slice.start, _SentenceBatch(texts[row_slice])


def _iter_feature_occurrences(
    texts: list[bytes], features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield rows of document, sentence and feature indices for each chunk of ``texts``."""
    sentence_offset = 0
    for doc_offset, batch in _iter_sentence_batches(texts):
        sentence_indices, feature_indices = batch.find(features)
        yield np.array(
            [
                doc_offset + batch.doc[sentence_indices],
                sentence_offset + sentence_indices,
                feature_indices,
            ]
        )
        sentence_offset += len(batch.ends)


def _compute_document_frequencies(
    texts: list[bytes], features: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(features), int)
    for doc_indices, _, feature_indices in _iter_feature_occurrences(texts, features):
        pairs = pc.unique(doc_indices * len(features) + feature_indices).to_numpy()
        counts += np.bincount(pairs % len(features), minlength=len(features))
    return counts


def _find_frequent_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that meet the minimum support, and their document frequencies."""
    features_per_doc = (
        np.unique(_SentenceBatch([text]).features) for text in [b"", *texts]
    )
    occurrences = np.concatenate(
        [doc_features[doc_features != 0] for doc_features in features_per_doc]
    )
    occurrences.sort()
    shifted = occurrences[_MIN_SUPPORT - 1 :]
    features = np.unique(shifted[shifted == occurrences[: len(shifted)]])
    return features, occurrences.searchsorted(
        features, "right"
    ) - occurrences.searchsorted(features)


def _select_discriminative_features(
    toxic_texts: list[bytes], clean_texts: list[bytes]
) -> np.ndarray:
    """Select features significantly overrepresented in ``toxic_texts``, adjusting for length."""
    features, toxic_counts = _find_frequent_features(toxic_texts)
    if not (len(features) and clean_texts):
        return features[:0]
    clean_counts = _compute_document_frequencies(clean_texts, features)
    expected_rate = sum(map(len, toxic_texts)) / sum(
        map(len, toxic_texts + clean_texts)
    )
    observed_rate = toxic_counts / (toxic_counts + clean_counts)
    log_likelihood_ratio = toxic_counts * np.log(observed_rate / expected_rate)
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(1 - observed_rate, 1e-12) / (1 - expected_rate)
    )
    return features[
        (observed_rate > expected_rate)
        & (log_likelihood_ratio > math.log(len(features)))
    ]


def _fit_weights(
    texts: list[bytes], is_toxic: np.ndarray, features: np.ndarray
) -> ToxicityModel:
    """Fit a sparse model over ``features`` by maximising the penalised label likelihood."""
    doc_indices, sentence_indices, feature_indices = np.hstack(
        [np.empty((3, 0), int), *_iter_feature_occurrences(texts, features)]
    )
    _, first_indices, sentence_indices = np.unique(
        sentence_indices, return_index=True, return_inverse=True
    )
    doc_indices = doc_indices[first_indices]

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        bias = parameters[0]
        leak = _MAX_LEAK * sigmoid(parameters[1])
        sqrt_weights = parameters[2:]
        evidence = np.bincount(
            sentence_indices, (sqrt_weights**2)[feature_indices], len(doc_indices)
        )
        doc_hazards = leak + np.bincount(
            doc_indices, _hazard(evidence, bias), len(texts)
        )
        scores = np.maximum(-np.expm1(-doc_hazards), 1e-300)
        loss = np.where(is_toxic, -np.log(scores), doc_hazards).sum()
        penalty = (
            _SPARSITY_PENALTY * sqrt_weights @ sqrt_weights + (bias - _PRIOR_BIAS) ** 2
        )

        grad_hazards = np.where(is_toxic, 1 - 1 / scores, 1)
        grad_evidence = grad_hazards[doc_indices] * sigmoid(bias + evidence)
        grad_bias = (
            grad_evidence.sum()
            - grad_hazards[doc_indices].sum() * sigmoid(bias)
            + 2 * (bias - _PRIOR_BIAS)
        )
        grad_leak = grad_hazards.sum() * leak * sigmoid(-parameters[1])
        grad_weights = (
            np.bincount(
                feature_indices, grad_evidence[sentence_indices], len(sqrt_weights)
            )
            + _SPARSITY_PENALTY
        )
        return (
            loss + penalty,
            np.r_[grad_bias, grad_leak, 2 * sqrt_weights * grad_weights],
        )

    # Optimise the square roots of the weights to keep the weights non-negative.
    fitted = minimize(
        objective, np.r_[_PRIOR_BIAS, -4, np.full(len(features), 0.3)], steps=300
    )
    weights = fitted[2:] ** 2
    is_active = weights > 1e-3
    return ToxicityModel(
        features[is_active],
        weights[is_active],
        fitted[0],
        _MAX_LEAK * sigmoid(fitted[1]),
    )


def _score_sample(texts: list[bytes], model: ToxicityModel) -> np.ndarray:
    chunks = (
        texts[row_slice]
        for row_slice in iter_chunk_slices(texts, _TRAINING_CHUNK_BYTES)
    )
    return np.array(
        [score for chunk in chunks for score, _ in _score_texts(chunk, model, 1)]
    )


def _score_texts(
    texts: list[bytes], model: ToxicityModel, report_from: float
) -> list[tuple]:
    batch = _SentenceBatch(texts)
    sentence_indices, feature_indices = batch.find(model.features)
    sentence_hazards = _hazard(
        np.bincount(sentence_indices, model.weights[feature_indices], len(batch.ends)),
        model.bias,
    )
    doc_hazards = model.leak + np.bincount(batch.doc, sentence_hazards, len(texts))
    results = [(score, []) for score in (-np.expm1(-doc_hazards)).tolist()]
    sentence_scores = -np.expm1(-sentence_hazards)
    flagged_indices = np.flatnonzero(
        (sentence_scores >= report_from) & (sentence_scores > 0)
    )
    for i, (start, end) in zip(flagged_indices, batch.spans(flagged_indices).tolist()):
        results[batch.doc[i]][1].append((start, end, sentence_scores[i]))
    return results
