"""Jobs never resume or report from output that was built from a different input."""

import os
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratesieve.plans.extract_run import ExtractRun
from ratesieve.plans.restart import ChangedRunError, claim_output, fingerprint
from ratesieve.queries import cleaning, ingest, reports, streaming
from ratesieve.sources.inputs import read_input, working_table
from ratesieve.sources.versions import VersionedFolder
from tests.builders import make_dataframe, make_message, series, write_inputs
from tests.comparison import collect_sorted_rows

POUNDS = series([100, 101, 102, 103], currency="POUND")
RECORDS = [",".join(map(str, row[2:])) for row in series([100, 101, 102, 103])]
LINES = [(1, n, 1, text) for n, text in enumerate(RECORDS)]
FEED = [make_message(n, "2022-06-09", f"2022-06-0{n}", n) for n in (1, 2, 3)]


@pytest.mark.parametrize(
    ("query", "table", "rows"),
    [
        (reports.stored_table_reports, "rate_quotes", POUNDS),
        (cleaning.resumable_cleaning_run, "rate_quotes", POUNDS),
        (ingest.extract_to_report_run, "extract_lines", LINES),
        (streaming.stream_latest_rates, "quote_feed", FEED),
    ],
)
def test_rerun_rejects_overwritten_input_file(
    spark, tmp_path, output, query, table, rows
):
    data_dir = write_inputs(tmp_path, **{table: rows})
    first_result = collect_sorted_rows(query(spark, data_dir, output))
    assert (
        first_result
        and collect_sorted_rows(query(spark.newSession(), data_dir, output))
        == first_result
    )
    write_inputs(tmp_path, **{table: rows[:2]})
    with pytest.raises(ChangedRunError):
        query(spark, data_dir, output)


@pytest.mark.parametrize(
    ("query", "table", "rows", "first_stored"),
    [
        (reports.stored_table_reports, "rate_quotes", POUNDS, "repaired"),
        (cleaning.resumable_cleaning_run, "rate_quotes", POUNDS, "ledger"),
        (ingest.extract_to_report_run, "extract_lines", LINES, "landing"),
    ],
)
def test_input_modified_during_read_leaves_no_resumable_output(
    spark, tmp_path, output, monkeypatch, query, table, rows, first_stored
):
    data_dir = write_inputs(tmp_path, **{table: rows})

    def wrap_write(write):
        def write_and_touch_input(*args, **kwargs):
            write(*args, **kwargs)
            os.utime(tmp_path / f"{table}.parquet", (1, 1))

        return write_and_touch_input

    for file_format in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            wrap_write(getattr(DataFrameWriter, file_format)),
        )
    with pytest.raises(ChangedRunError):
        query(spark, data_dir, output)
    assert not VersionedFolder(spark, f"{output}/{first_stored}").exists()


def test_replay_rejects_fences_computed_from_different_quotes(spark, tmp_path, output):
    data_dir = write_inputs(tmp_path, rate_quotes=POUNDS)
    streaming.stream_outlier_alerts(spark, data_dir, output)
    write_inputs(tmp_path, rate_quotes=POUNDS[:2])
    with pytest.raises(ChangedRunError, match=r"\(quotes\)"):
        streaming.stream_outlier_alerts(spark, data_dir, output)


@pytest.mark.parametrize("change", ["same length", "same time", "added", "removed"])
def test_run_fails_when_flat_files_change(spark, tmp_path, output, change):
    input_dir = tmp_path / "scraped"
    input_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        (input_dir / name).write_text(RECORDS[0])
        os.utime(input_dir / name, (1, 1))
    run = ExtractRun(spark, str(input_dir), output, date(2022, 7, 15), "US DOLLAR")
    if change == "same length":
        (input_dir / "a.csv").write_text(RECORDS[0].replace("100", "900"))
    elif change == "same time":
        (input_dir / "a.csv").write_text("\n".join(RECORDS))
        os.utime(input_dir / "a.csv", (1, 1))
    elif change == "added":
        shutil.copy2(input_dir / "a.csv", input_dir / "c.csv")
    else:
        (input_dir / "b.csv").unlink()
    with pytest.raises(ChangedRunError, match=r"\(files\)"):
        run.run()


def test_fingerprint_covers_file_metadata_and_query_without_reading_data(
    spark, tmp_path
):
    folder = tmp_path / "data 100% é"
    folder.mkdir()
    # Deliberately corrupt the file so that any attempt to read it fails.
    Path(folder, "rate_quotes.parquet").write_text("unreadable")
    quotes_df, reloaded_df = (
        read_input(spark, str(folder), "rate_quotes") for _ in range(2)
    )
    assert [metadata.length for metadata in fingerprint(quotes_df)[-1]] == [
        len("unreadable")
    ]
    original_fingerprint = fingerprint(quotes_df.where("source_id = 1"))
    Path(folder, "another_table.parquet").write_text("unreadable")
    assert fingerprint(reloaded_df.where("source_id = 1")) == original_fingerprint
    assert fingerprint(reloaded_df.where("source_id = 2")) != original_fingerprint


def test_stored_table_fingerprint_changes_after_partition_rewrite(spark, output):
    table = working_table(spark, f"{output}/rate_quotes")
    table.replace(make_dataframe(spark, POUNDS))
    original_fingerprint = fingerprint(read_input(spark, output, "rate_quotes"))
    assert fingerprint(read_input(spark, output, "rate_quotes")) == original_fingerprint
    table.replace_parts([2020], lambda df: df.where("id > 1"))
    assert fingerprint(read_input(spark, output, "rate_quotes")) != original_fingerprint


def test_in_memory_fingerprint_depends_on_content_not_row_order(spark):
    def fingerprint_rows(*rows):
        return fingerprint(
            make_dataframe(spark, rows, "a int, b int").withColumn("c", F.create_map())
        )

    assert (
        fingerprint_rows((1, None), (2, 2))
        == fingerprint_rows((2, 2), (1, None))
        != fingerprint_rows((None, 1), (2, 2))
    )


def test_mismatch_error_names_changed_field_and_preserves_claim(spark, output):
    run_id = claim_output(spark, output, currency="EURO", year=2020)
    with pytest.raises(ChangedRunError, match=r"\(year\)"):
        claim_output(spark, output, currency="EURO", year=2021)
    with pytest.raises(ChangedRunError, match=r"\(job\)"):
        claim_output(spark, output, currency="EURO")
    assert claim_output(spark, output, currency="EURO", year=2020) == run_id
