"""Tests for tables, exports, the landing folder and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ratesieve.sources.flat_files import FlatFiles
from ratesieve.sources.lines import LandingFolder
from ratesieve.sources.scratch import (
    iterate,
    resolve_job_folder,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from ratesieve.sources.table import Table
from ratesieve.sources.tsv import TsvExport
from ratesieve.streaming.job import aggregate_by_key, compact_to_summary
from tests.builders import make_dataframe, make_quote
from tests.comparison import assert_same_table, get_physical_plan, collect_sorted_rows

PAIRS_SCHEMA = "key int, value string"

# Generated text made of characters that delimited formats treat specially.
TRICKY_TEXT = st.none() | st.text("\t\n\r\0 \"'\\,#%09AN\ufeff\u2028é💱", max_size=6)


def test_replace_overwrites_table_without_affecting_existing_readers(spark, output):
    original_df = Table(spark, output).replace(
        make_dataframe(spark, [(1, "old")], PAIRS_SCHEMA)
    )
    Table(spark, output).replace(make_dataframe(spark, [(2, "new")], PAIRS_SCHEMA))
    assert collect_sorted_rows(Table(spark, output).read()) == [(2, "new")]
    assert collect_sorted_rows(original_df) == [(1, "old")]


def test_failed_write_preserves_previous_table_version(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(2))
    failing_df = spark.range(100).where(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_rows(Table(spark, output).read()) == [(0,), (1,)]


def test_rows_that_fail_validation_are_not_committed(spark, output):
    def fail_validation(_):
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        Table(spark, output).replace(spark.range(2), fail_validation)
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_replayed_batch_is_appended_once(spark, output):
    for batch_id in (0, 1, 1):
        Table(spark, output).append(
            make_dataframe(spark, [(batch_id, "x")], PAIRS_SCHEMA), batch_id
        )
    assert collect_sorted_rows(Table(spark, output).read()) == [(0, "x"), (1, "x")]


def test_partitioned_read_uses_single_scan_with_partition_pruning(spark, output):
    table = Table(spark, output, F.col("id") % 3)
    table.replace(spark.range(6))
    table.append(spark.range(6, 8))
    table.replace_parts([1], lambda df: df.where("id > 1"))
    partition_df = Table(spark, output).read([1])
    assert collect_sorted_rows(partition_df) == [(4,), (7,)]
    assert get_physical_plan(partition_df).count("FileScan") == 1
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(partition_df)
    assert collect_sorted_rows(Table(spark, output).read()) == [
        (n,) for n in (0, 2, 3, 4, 5, 6, 7)
    ]
    assert (
        collect_sorted_rows(table.read([]))
        == collect_sorted_rows(table.read([9]))
        == []
    )


def test_unpartitioned_table_allows_any_column_names(spark, output):
    for _ in range(2):
        Table(spark, output).append(
            make_dataframe(spark, [(1, "a")], "part int, write_id string")
        )
    assert collect_sorted_rows(Table(spark, output).read()) == [(1, "a")] * 2


def test_append_rejects_mismatched_partitioning(spark, output):
    Table(spark, output, F.col("id") % 3).replace(spark.range(2))
    with pytest.raises(ValueError, match="partitioned otherwise"):
        Table(spark, output).append(spark.range(2))
    assert collect_sorted_rows(Table(spark, output).read()) == [(0,), (1,)]


def test_read_rejects_legacy_table_layout(spark, output):
    spark.range(1).write.parquet(f"{output}/00000001-less-0")
    Path(output, "00000001-less-0", "_FINISHED").touch()
    with pytest.raises(ValueError, match="earlier release"):
        Table(spark, output).read()


def test_batch_replayed_after_compaction_is_not_double_counted(spark, output):
    for batch_id in (0, 1, 1, 2):
        table = Table(spark, output)
        table.append(
            make_dataframe(spark, [(1, 5), (1, 5)], "key int, n bigint"), batch_id
        )
        compact_to_summary(table, lambda df: aggregate_by_key(df, ["key"], n=F.sum))
    assert collect_sorted_rows(table.read()) == [(1, 30)]


def test_drop_run_removes_only_its_own_writes(spark, output):
    Table(spark, output).replace(spark.range(1))
    unrelated_file = Path(output, "note.txt")
    unrelated_file.write_text("kept")
    later_run_table = Table(spark, output, run_id="a" * 32)
    later_run_table.replace(spark.range(5))
    later_run_table.drop_run()
    assert collect_sorted_rows(Table(spark, output).read()) == [(0,)]
    assert unrelated_file.exists()


def test_export_writes_sorted_tsv_with_header_and_literal_nulls(spark, output):
    rows = [
        make_quote(2, "2020-03-03", (None, 0.5, 1), " a "),
        make_quote(1, "2020-03-02", 100),
    ]
    folder = TsvExport(spark, output).write(
        make_dataframe(spark, rows).drop("source_id"), ["id"]
    )
    assert [part_file.read_text() for part_file in Path(folder).glob("part-*")] == [
        "id\trate_date\tcurrency\trate_year\trate_month\tbuying_rate\tcentral_rate\tselling_rate\n"
        "1\t2020-03-02\tUS DOLLAR\t2020\tMarch\t99.5000\t100.0000\t100.5000\n"
        "2\t2020-03-03\t a \t2020\tMarch\tNULL\t0.5000\t1.0000\n"
    ]


@given(st.lists(st.tuples(TRICKY_TEXT, TRICKY_TEXT), min_size=150, max_size=200))
def test_export_round_trips_arbitrary_text(spark, texts):
    df = make_dataframe(
        spark, [(n, *pair) for n, pair in enumerate(texts)], "n int, a string, b string"
    )
    export = TsvExport(spark, resolve_job_folder(spark, "export"))
    export.write(df)
    assert_same_table(export.read(df.schema), df)


@given(st.lists(TRICKY_TEXT, min_size=200, max_size=300))
def test_landing_folder_round_trips_arbitrary_lines(spark, texts):
    lines_df = make_dataframe(
        spark, [(1, n, 1, text) for n, text in enumerate(texts)], "extract_lines"
    )
    landing = LandingFolder(spark, resolve_job_folder(spark, "landing"))
    landing.write(lines_df)
    assert_same_table(landing.read(), lines_df.fillna(""))


def test_flat_file_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    line_counts = {(3, "a.csv"): 500, (3, "b.csv"): 2, (7, "a.csv"): 1}
    expected = []
    for file_id, ((source_id, name), line_count) in enumerate(line_counts.items(), 1):
        path = tmp_path / f"source_id={source_id}" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(b"".join(b"line %d\r\n" % n for n in range(1, line_count + 1)))
        expected += [
            (file_id, n, source_id, f"line {n}") for n in range(1, line_count + 1)
        ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    assert collect_sorted_rows(FlatFiles(session, str(tmp_path)).lines()) == expected


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    def get_data_folder(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_folder = get_data_folder(materialize(spark.range(3)))
    with scratch_scope():
        scoped_folder = get_data_folder(materialize(spark.range(3)))
        assert scoped_folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert outer_folder.exists()
    assert not scoped_folder.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_iterate_keeps_scratch_data_of_last_iteration_only(spark):
    def halve(df):
        return materialize(df).where("id % 2 = 0").select(F.col("id") / 2).toDF("id")

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    result_df = iterate(
        spark.range(8), lambda df: halve(df) if df.count() > 1 else None
    )
    assert collect_sorted_rows(result_df) == [(0,)]
    assert len(set(checkpoint_dir.iterdir()) - entries_before) == 1
