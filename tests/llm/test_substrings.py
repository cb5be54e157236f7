"""Test repeated passage removal against a brute-force index of all windows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from ratesieve.llm.substrings import (
    pack_by_bucket,
    remove_repeated_passages,
    rolling_hashes,
)
from tests.comparison import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sort_rows,
    listed,
    make_edge_case_rows,
    random_words,
    split_words,
)


def test_rolling_hash_depends_only_on_window_contents():
    values = np.random.default_rng(0).integers(0, 2**64, 4, np.uint64)[
        [0, 1, 2, 3, 0, 1, 2, 1, 0]
    ]
    hashes = rolling_hashes(values, 3).tolist()
    assert hashes[0] == hashes[4]
    assert len(set(hashes)) == 6
    assert [len(rolling_hashes(values[:count], 3)) for count in (0, 2, 3)] == [0, 0, 1]


@pytest.mark.parametrize(
    ("session", "window", "fan_out"),
    [
        ("spark", 13, 4096),
        ("cramped_spark", 3, 4096),
        ("spark", 3, 30),
        ("spark", 13, 9),
    ],
)
def test_passage_deduplication_matches_brute_force(request, session, window, fan_out):
    rng = random.Random(3)
    passages = [random_words(rng, size) for size in (12, 13, 14, 70, 200)] + [
        ["la"] * 90
    ]
    rows = make_edge_case_rows()
    for doc_id in rng.sample(range(-50, 2**40, 2**33), 60):
        parts = [
            rng.choice(passages) if rng.random() < 0.5 else random_words(rng, 9)
            for _ in "abcd"
        ]
        rows.append(
            (doc_id, "".join(w + rng.choice(" \n\t") for part in parts for w in part))
        )

    docs_df = documents(request.getfixturevalue(session), rows)
    deduped_df = remove_repeated_passages(
        docs_df, window, bucket_bytes=1000, fan_out=fan_out
    )
    actual = listed(
        deduped_df, "doc_id", "n_words", "removed", "kept_text", "n_removed"
    )
    assert all(a[1] < b[0] for row in actual for a, b in zip(row[2], row[2][1:]))
    assert all(row[4] == sum(end - start for start, end in row[2]) for row in actual)
    expanded_rows = [
        (
            doc_id,
            n_words,
            [pos for span in removed for pos in range(*span)],
            split_words(kept_text),
        )
        for doc_id, n_words, removed, kept_text, _ in actual
    ]
    assert sort_rows(expanded_rows) == sort_rows(
        brute_force.remove_duplicate_passages(rows, window)
    )


def test_preserves_whitespace_and_first_occurrence(spark):
    rows = [(1, "a b c a b c"), (2, "x\n\ny a  b\tc z\nw"), (3, "b c z")]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert listed(deduped_df, "doc_id", "kept_text") == [
        (1, "a b c a b c"),
        (2, "x\n\ny z\nw"),
        (3, ""),
    ]


def test_limited_fan_out_reduces_skew_from_passage_in_every_chunk(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    texts_df = session.range(640).selectExpr(
        "id AS doc_id", "0L AS variant", "binary('a b') AS text"
    )

    def count_windows_per_bucket(fan_out: int) -> list[int]:
        packed_df = pack_by_bucket(texts_df, window=2, buckets=64, fan_out=fan_out)
        grouped = packed_df.selectExpr(
            "bucket", "length(hashes) DIV 8 AS windows"
        ).groupBy("bucket")
        return [window_count for _, window_count in grouped.sum("windows").collect()]

    assert count_windows_per_bucket(fan_out=64) == [640]
    window_counts = count_windows_per_bucket(fan_out=8)
    assert sum(window_counts) == 640
    assert max(window_counts) < 100


def test_window_comparison_partition_count_scales_with_corpus_size(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    remove_repeated_passages(documents(spark, [(1, "a " * 30)]), bucket_bytes=1)
    assert re.search(r"hashpartitioning\(bucket#\w+, 10\)", plans[-1])
