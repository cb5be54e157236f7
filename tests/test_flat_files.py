"""Test that every file in an input directory is loaded, explicitly ignored, or reported in an error."""

import gzip
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratesieve.cli import main
from ratesieve.operators.validation import DataQualityError
from ratesieve.plans import ingest
from ratesieve.plans.extract_run import ExtractRun
from ratesieve.session import MAX_BROADCAST_BYTES
from ratesieve.sources import files
from ratesieve.sources.flat_files import FlatFiles
from ratesieve.sources.table import Table
from tests.comparison import collect_sorted_rows
from tests.stage_metrics import count_bytes_read, count_shuffled_rows

RECORD = b"2020-03-02,EURO,2020,March,1,2,3\n"


@pytest.fixture
def folder_of(tmp_path):
    def write_files(contents: dict[str, bytes]) -> str:
        (tmp_path / "own").mkdir(exist_ok=True)
        for name, content in contents.items():
            path = tmp_path / "own" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        return str(tmp_path / "own")

    return write_files


def test_files_hidden_from_spark_are_reported_and_abort_load(spark, folder_of, output):
    hidden_files = [".2020.csv", "_2021.csv", "b.csv._COPYING_", "old/_metadata.csv"]
    input_dir = folder_of(dict.fromkeys(["a.csv", *hidden_files], RECORD))
    with pytest.raises(
        DataQualityError, match=f"4 files .*: {', '.join(hidden_files)}$"
    ):
        ingest.load_flat_files(spark, input_dir, output)
    assert not Path(output).exists()
    with pytest.raises(DataQualityError, match="_2021.csv"):
        ExtractRun(spark, input_dir, output, date(2022, 7, 15), "EURO").run()


def test_paths_with_special_characters_are_read_exactly_once(spark, folder_of):
    names = [
        "_old/a.csv",
        "a b%20+#é.csv",
        "[a].csv",
        "a.csv",
        "*.csv",
        "{a,b}?.csv",
        "x=1/y.csv",
    ]
    input_dir = folder_of({name: name.encode() for name in names})
    assert collect_sorted_rows(
        FlatFiles(spark, input_dir).records(), "line_text"
    ) == sorted(zip(names))


def test_ledger_records_every_file_and_id_range(spark, folder_of, output):
    contents = {
        "_SUCCESS": b"{}",
        "_notes.txt": RECORD,
        "a b+é%20.csv": b"Rate_Date,Currency\n" + RECORD + b"broken\n" + RECORD,
        "b.csv": b"",
        "drafts/c.csv": RECORD,
        "source_id=4/c.csv.gz": gzip.compress(RECORD * 3),
    }
    ignore_args = ["--ignore", "*.txt", "--ignore", "drafts"]
    main(["load", "--data", folder_of(contents), "--output", output, *ignore_args])
    ledger_df = Table(spark, f"{output}/file_ledger").read()
    assert collect_sorted_rows(ledger_df.drop("bytes", "modified_at")) == [
        ("_SUCCESS", 0, "ignored", 0, 0, 0, None, None),
        ("_notes.txt", 0, "ignored", 0, 0, 0, None, None),
        ("a b+é%20.csv", 0, "loaded", 2, 1, 1, 1, 2),
        ("b.csv", 0, "empty", 0, 0, 0, None, None),
        ("drafts/c.csv", 0, "ignored", 0, 0, 0, None, None),
        ("source_id=4/c.csv.gz", 4, "loaded", 3, 0, 0, 3, 5),
    ]
    assert dict(collect_sorted_rows(ledger_df, "file", "bytes")) == {
        n: len(c) for n, c in contents.items()
    }


def test_corrupt_file_fails_load_even_with_ignore_corrupt_files_enabled(
    spark, folder_of, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    # Truncate the gzip file to simulate corruption.
    input_dir = folder_of(
        {"a.csv": RECORD, "cut.csv.gz": gzip.compress(RECORD * 99)[:-20]}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE.*cut.csv.gz"):
        ingest.load_flat_files(session, input_dir, output)


def test_file_growing_during_load_leaves_existing_tables_unchanged(
    spark, folder_of, output, monkeypatch
):
    input_dir = folder_of({"a.csv": RECORD})
    original_number_table = ingest.number_table
    ingest.load_flat_files(spark, input_dir, output)

    def grow_file_and_assign_ids(*args):
        folder_of({"b.csv": RECORD * 2})
        return original_number_table(*args)

    monkeypatch.setattr(ingest, "number_table", grow_file_and_assign_ids)
    with pytest.raises(DataQualityError, match="changed while they were read: b.csv"):
        ingest.load_flat_files(spark, folder_of({"b.csv": RECORD}), output)
    for table_name in ("rate_quotes", "file_ledger"):
        assert Table(spark, f"{output}/{table_name}").read().count() == 1


def test_empty_directory_produces_empty_table(spark, folder_of, output):
    assert ingest.load_flat_files(spark, folder_of({}), output).isEmpty()


def read_stored_rows(
    spark, output_dir: str, table_name: str, *columns: str
) -> list[tuple]:
    return collect_sorted_rows(
        Table(spark, f"{output_dir}/{table_name}").read(), *columns
    )


def interrupt_before_quotes_commit(load_fn, *args) -> None:
    original_touch = files.touch

    def touch_or_interrupt(spark, path):
        if "/rate_quotes/" in path:
            raise InterruptedError
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", touch_or_interrupt)
        load_fn(*args)


def test_incremental_load_appends_and_preserves_ids_edits_and_data_files(
    spark, folder_of, output
):
    input_dir = folder_of({"m.csv": RECORD * 3 + b"first\n", "slow.csv": b""})
    command = ["load", "--new-only", "--data", input_dir, "--output", output]
    main(command)
    table = Table(spark, f"{output}/rate_quotes")
    table.replace_parts([2020], lambda df: df.where("id < 3"))
    files_before = set(table.read().inputFiles())
    Path(input_dir, "m.csv").unlink()
    folder_of({"a.csv": b"second\n" + RECORD, "slow.csv": RECORD * 2})
    main(command)
    assert files_before < (files_after := set(table.read().inputFiles()))
    assert ingest.load_new_files(spark, folder_of({"z.csv": b""}), output).isEmpty()
    assert set(table.read().inputFiles()) == files_after
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,), (4,), (5,), (6,)]
    assert read_stored_rows(spark, output, "quarantine", "line_text") == [
        ("first",),
        ("second",),
    ]
    assert read_stored_rows(
        spark, output, "file_ledger", "file", "status", "first_id", "last_id"
    ) == [
        ("a.csv", "loaded", 4, 4),
        ("m.csv", "loaded", 1, 3),
        ("slow.csv", "loaded", 5, 6),
        ("z.csv", "empty", None, None),
    ]


def test_files_modified_after_load_are_reported_unless_ignored(
    spark, folder_of, output
):
    input_dir = folder_of(dict.fromkeys(["a.csv", "b.csv", "c.csv"], RECORD))
    ingest.load_flat_files(spark, input_dir, output)
    os.utime(Path(folder_of({"a.csv": RECORD * 2, "d.csv": RECORD}), "b.csv"), (1, 1))
    with pytest.raises(
        DataQualityError, match="2 files changed after .*: a.csv, b.csv$"
    ):
        ingest.load_new_files(spark, input_dir, output)
    assert collect_sorted_rows(
        ingest.load_new_files(spark, input_dir, output, ignored=["[ab].*"]), "id"
    ) == [(4,)]
    assert read_stored_rows(spark, output, "file_ledger", "status") == [("loaded",)] * 4


def test_retry_after_interruption_loads_and_quarantines_exactly_once(
    spark, folder_of, output
):
    ingest.load_new_files(spark, folder_of({}), output)
    input_dir = folder_of({"b.csv": RECORD + b"broken\n"})
    interrupt_before_quotes_commit(ingest.load_new_files, spark, input_dir, output)
    assert read_stored_rows(spark, output, "rate_quotes") == []
    ingest.load_new_files(spark, folder_of({"a.csv": RECORD}), output)
    assert read_stored_rows(spark, output, "rate_quotes", "id") == [(1,), (2,)]
    assert read_stored_rows(spark, output, "quarantine", "line_text") == [("broken",)]
    assert read_stored_rows(spark, output, "file_ledger", "file", "first_id") == [
        ("a.csv", 1),
        ("b.csv", 2),
    ]


def test_incremental_load_rejects_ledger_from_incomplete_full_load(
    spark, folder_of, output
):
    ingest.load_flat_files(spark, folder_of({"a.csv": RECORD}), output)
    input_dir = folder_of({"b.csv": RECORD})
    interrupt_before_quotes_commit(ingest.load_flat_files, spark, input_dir, output)
    with pytest.raises(DataQualityError, match="is not that of the table"):
        ingest.load_new_files(spark, input_dir, output)


def test_reading_many_files_avoids_per_file_jvm_calls_and_tasks(
    spark, folder_of, monkeypatch
):
    input_dir = folder_of(
        {f"{subdir}/{n}.csv": RECORD for subdir in ("old", "new") for n in range(1500)}
    )
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        calls.append(command[0])
        return original_send(command, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", record_and_send)
        flat_files = FlatFiles(spark, input_dir, ignored=["old"])
        records_df = flat_files.records()
        flat_files.require_unchanged()
    assert calls.count("c") < 1500
    assert records_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert records_df.count() == 1500


def test_files_added_or_populated_after_listing_are_deferred_to_next_load(
    spark, folder_of
):
    flat_files = FlatFiles(
        spark, folder_of({"a/1.csv": b"a", "b/1.csv": b"b", "c/1.csv": b""})
    )
    folder_of(dict.fromkeys(["a/2.csv", "c/1.csv", "d/1.csv"], b"late"))
    assert collect_sorted_rows(flat_files.records(), "line_text") == [("a",), ("b",)]


def test_load_scans_small_and_large_files_only_once(spark, folder_of, output):
    header = b"Rate_Date".ljust(20_000) + b"\n"
    contents = {f"{n}.csv": header + RECORD for n in range(100)} | {
        "all.csv": header * 100
    }
    input_dir = folder_of(contents)
    total_bytes = sum(map(len, contents.values()))
    assert (
        total_bytes
        <= count_bytes_read(
            spark, lambda: ingest.load_flat_files(spark, input_dir, output)
        )
        < 5e6
    )


def test_load_shuffles_records_only_on_write(spark, folder_of, output):
    input_dir = folder_of({f"{n}.csv": RECORD * 1000 for n in range(20)})
    shuffled_rows = count_shuffled_rows(
        spark, lambda: ingest.load_flat_files(spark, input_dir, output)
    )
    assert 20000 <= shuffled_rows < 21000


def test_large_file_among_small_files_is_split_across_partitions(spark, folder_of):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", len(RECORD) * 1000)
    input_dir = folder_of(
        {f"{n}.csv": RECORD for n in range(200)} | {"all.csv": RECORD * 10000}
    )
    partition_counts_df = (
        FlatFiles(session, input_dir).records().groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 10200 and max(partition_sizes) < 1100


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_ids_are_contiguous_across_splits_files_and_bad_records(
    spark, folder_of, output, broadcast_limit
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, broadcast_limit)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "70000")
    contents = {}
    expected_quotes = []
    expected_ledger = []
    for source_id, line_count in enumerate([3, 9000, 1, 2, 1500, *range(300, 900, 20)]):
        name, first_id, lines = (
            f"{source_id:02d}.source_id={source_id}.csv",
            len(expected_quotes) + 1,
            [],
        )
        for n in range(line_count):
            if n % 7 < 2:
                lines.append("" if n % 7 else "broken")
            else:
                expected_quotes.append((len(expected_quotes) + 1, source_id, n))
                lines.append(f"2020-03-02,EURO,2020,March,1,{n},3")
        contents[name] = "".join(f"{line}\r\n" for line in lines).encode()
        counts = (
            len(expected_quotes) + 1 - first_id,
            lines.count("broken"),
            lines.count(""),
        )
        expected_ledger.append(
            (
                name,
                *counts,
                *((first_id, len(expected_quotes)) if counts[0] else (None, None)),
            )
        )
    loaded_df = ingest.load_flat_files(session, folder_of(contents), output)
    assert (
        collect_sorted_rows(loaded_df, "id", "source_id", "central_rate")
        == expected_quotes
    )
    columns = (
        "file",
        "accepted_rows",
        "refused_rows",
        "skipped_rows",
        "first_id",
        "last_id",
    )
    assert read_stored_rows(session, output, "file_ledger", *columns) == expected_ledger


def test_record_count_mismatch_fails_load(spark, folder_of, output, monkeypatch):
    original_check = ingest.check_lines
    monkeypatch.setattr(
        ingest, "check_lines", lambda df: original_check(df).where("line_text <> 'x'")
    )
    with pytest.raises(
        DataQualityError, match="2 records were read but 1 are accounted for"
    ):
        ingest.load_flat_files(spark, folder_of({"a.csv": RECORD + b"x\n"}), output)
    assert not Table(spark, f"{output}/rate_quotes").exists()
