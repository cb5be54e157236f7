"""Shared training utilities for document classifiers: bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.llm.batches import as_bytes
from ratesieve.llm.columns import text_hash
from ratesieve.sources.inputs import create_small_dataframe

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    valid_df = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    ranges_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return ranges_df.where(F.col("label") == F.col("top")).drop("top")


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray]:
    """Collect up to ``max_docs`` complete texts, within ``max_bytes`` in total, and boolean labels.

    Texts are selected and ordered by hash, so the sample does not depend on the partitioning.
    Duplicate texts count once and take the majority label. Empty texts are excluded.
    """
    sized_df = docs.select(
        "doc_id", text_hash().alias("hash"), F.octet_length("text").alias("bytes")
    )
    labelled_df = sized_df.where(F.col("bytes") > 0).join(
        get_consistent_labels(labels), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("hash", "bytes").agg(
        F.min("doc_id"), F.avg("label") >= 0.5
    )
    selected_rows, remaining_bytes = [], max_bytes
    for digest, size, doc_id, label in deduplicated_df.orderBy("hash").take(max_docs):
        if size <= remaining_bytes:
            selected_rows.append((digest, doc_id, label))
            remaining_bytes -= size

    selected_df = create_small_dataframe(
        docs.sparkSession, selected_rows, "hash bigint, doc_id bigint, label boolean"
    )
    texts_df = docs.select(
        "doc_id", text_hash().alias("hash"), as_bytes(F.col("text")).alias("text")
    )
    sample = sorted(
        texts_df.join(F.broadcast(selected_df), ["hash", "doc_id"]).distinct().collect()
    )
    return [bytes(row.text) for row in sample], np.array(
        [row.label for row in sample], bool
    )


def minimize(objective: Objective, initial_point: np.ndarray, steps: int) -> np.ndarray:
    """Find a local minimum with L-BFGS. ``objective`` must return its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * gradient @ step:
                break
            step /= 2
        if not value - new_value > 1e-7 * max(abs(value), 1):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
