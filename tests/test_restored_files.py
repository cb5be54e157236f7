"""Archived lines are restored to their original flat files on any file system."""

from pathlib import Path

import pytest

from ratesieve.sources import files
from ratesieve.sources.flat_files import RECORD_ORDER, FlatFiles, restore_flat_files
from tests.builders import make_dataframe


def test_restores_separate_files_without_a_directory_per_file(spark, output):
    lines = [
        (file_id, n, file_id % 7, f"{file_id}/{n}")
        for file_id in range(-600, 600)
        for n in (2, 1)
    ]
    restore_flat_files(make_dataframe(spark, lines, "extract_lines"), output)
    entries = sorted(Path(output).parent.rglob("*"))
    assert sum(entry.is_dir() for entry in entries) < 10
    assert [entry.read_text() for entry in entries if entry.is_file()] == [
        f"{file_id}/1\n{file_id}/2\n" for file_id in range(-600, 600)
    ]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_restored_chunks_preserve_line_order_and_source(
    cramped_spark, output, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    line_counts = {(-1, 3): 2, (2, -4): 40, (2, 9): 1, (2, 10): 3, (10, 3): 2}
    lines = [
        (file_id, n, source_id, f"é {file_id} {n}")
        for (file_id, source_id), line_count in line_counts.items()
        for n in range(line_count)
    ]
    restore_flat_files(
        make_dataframe(cramped_spark, lines[::-1], "extract_lines"), output
    )
    records_df = FlatFiles(cramped_spark, output).records().orderBy(*RECORD_ORDER)
    assert records_df.select("source_id", "line_text").collect() == [
        line[2:] for line in lines
    ]


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_restores_complete_file_from_multiple_arrow_batches(spark, output, large_types):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "200")
    session.conf.set("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    lines = [
        (file_id, n, 1, f"é{n}" if n else None)
        for file_id in range(3)
        for n in range(11)
    ]
    restore_flat_files(make_dataframe(session, lines, "extract_lines"), output)
    expected_text = "\n" + "".join(f"é{n}\n" for n in range(1, 11))
    assert [path.read_bytes() for path in Path(output).rglob("*.csv")] == [
        expected_text.encode()
    ] * 3
