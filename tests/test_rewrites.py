"""Tests for updates and deletes by key: resulting table contents and files written."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratesieve.operators.skew import Lookup
from ratesieve.plans import maintenance
from ratesieve.plans.restart import ChangedRunError
from ratesieve.plans.rewrites import replace_rows, read_partitions_for_ids, upsert_rows
from ratesieve.schema import CENTRAL
from ratesieve.sources.inputs import working_table
from ratesieve.sources.table import Table
from tests.builders import make_dataframe, make_quote, rate
from tests.comparison import (
    get_files_by_partition,
    is_plain_scan,
    get_physical_plan,
    collect_sorted_rows,
)

PAIRS_SCHEMA = "key int, value int"
QUOTES = [
    make_quote(n, f"{2018 + n % 3}-03-02", 100 + n, source=n % 4) for n in range(1, 13)
]


def make_fix(
    fix_id: int, quote_id: int, kind: str | None, central_rate=None, day=1
) -> tuple:
    return (
        fix_id,
        quote_id,
        datetime(2022, 1, day),
        kind,
        None,
        rate(central_rate),
        None,
        None,
    )


@pytest.mark.parametrize(
    ("session", "parts"), [("spark", 3), ("cramped_spark", 3), ("spark", 0)]
)
def test_sequence_of_upserts_and_deletes_matches_dict_model(
    request, output, session, parts
):
    spark = request.getfixturevalue(session)
    rng = random.Random(parts)
    keys = [None, *range(-2, 6)]
    partition_expr = F.col("key") % parts if parts else None
    expected = dict.fromkeys(keys[:5], 0)
    Table(spark, output, partition_expr).replace(
        make_dataframe(spark, list(expected.items()), PAIRS_SCHEMA)
    )
    for step, deleted_keys in enumerate([[1, 1, 99], [None], keys, [], [3, 4]], 1):
        upserts = dict.fromkeys(
            [] if deleted_keys is keys else rng.sample(keys, 3), step
        )
        keys_to_remove = Lookup(
            make_dataframe(
                spark, [(key,) for key in (*deleted_keys, *upserts)], "key int"
            ),
            ["key"],
        )
        table = Table(spark, output, partition_expr)
        replace_rows(
            table,
            keys_to_remove,
            make_dataframe(spark, list(upserts.items()), PAIRS_SCHEMA),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        actual = collect_sorted_rows(Table(spark, output).read())
        assert (len(actual), dict(actual)) == (len(expected), expected)
    assert is_plain_scan(Table(spark, output).read())


def test_rewrite_is_atomic_and_does_not_affect_existing_readers(spark, output):
    table = Table(spark, output, F.col("key") % 2)
    table.replace(make_dataframe(spark, [(1, 0), (2, 0)], PAIRS_SCHEMA))
    original_df = table.read()
    with pytest.raises(PySparkException):
        table.replace_parts(
            [0, 1], lambda df: df.where(F.isnull(F.assert_true(df.key < 2)))
        )
    assert collect_sorted_rows(table.read()) == [(1, 0), (2, 0)]
    upsert_rows(table, ["key"], make_dataframe(spark, [(2, 7), (4, 7)], PAIRS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, 0), (2, 7), (4, 7)]
    assert collect_sorted_rows(original_df) == [(1, 0), (2, 0)]


@pytest.mark.parametrize(
    ("apply", "kind"),
    [(maintenance.apply_deletions, "delete"), (maintenance.apply_updates, "update")],
)
def test_single_fix_rewrites_one_partition_once_without_shuffle(
    spark, output, monkeypatch, apply, kind
):
    working_table(spark, output, buckets=64).replace(
        make_dataframe(spark, QUOTES + QUOTES[4:5])
    )
    table = Table(spark, output)
    original_write = DataFrameWriter.parquet
    plans = []
    files_before = get_files_by_partition(table.read())
    assert len(files_before) == len(QUOTES)

    def capture_plan_and_write(writer, path):
        if path.startswith(output):
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for _ in range(2):
        apply(
            table,
            make_dataframe(
                spark,
                [make_fix(1, 5, kind, 7), make_fix(2, 99, kind, 7)],
                "quote_fixes",
            ),
        )
    files_after = get_files_by_partition(table.read())
    assert (
        sum(
            files_before[partition] != files_after.get(partition)
            for partition in files_before
        )
        == 1
    )
    assert sorted(path.name.split("-")[1] for path in Path(output).iterdir()) == [
        "full",
        "parts",
    ]
    assert "Exchange hash" not in plans[0][: plans[0].index("FileScan")]
    assert collect_sorted_rows(table.read().where("id = 5"), CENTRAL) == [
        (7,),
        (7,),
    ] * (kind == "update")


def test_partition_lookup_prunes_columns_and_pushes_down_id_range(spark, output):
    table, plans = working_table(spark, output), []
    table.replace(make_dataframe(spark, QUOTES))

    def capture_plan_and_find_partitions(df):
        plans.append(get_physical_plan(df.select("part")))
        return Table.parts_of(table, df)

    table.parts_of = capture_plan_and_find_partitions
    partitions_df = read_partitions_for_ids(
        table, Lookup(make_dataframe(spark, [(3,), (6,)], "id bigint"), ["id"])
    )
    assert collect_sorted_rows(partitions_df, "id", "part") == [
        (n, 2018) for n in (3, 6, 9, 12)
    ]
    assert "LessThanOrEqual(id,6)" in plans[0] and CENTRAL not in plans[0]


def test_logs_every_fix_with_outcome_and_old_and_new_rates(spark, output):
    table = working_table(spark, f"{output}/quotes")
    audit_log = Table(spark, f"{output}/log")
    table.replace(make_dataframe(spark, QUOTES[:4]))
    cases = {
        make_fix(1, 1, "update", 7, day=2): ("updated", 1, 101, 7),
        make_fix(2, 1, "update", 8): ("superseded", 1, None, None),
        make_fix(3, 2, "delete"): ("deleted", 3, 102, None),
        make_fix(4, 2, "update", 9, day=2): ("superseded", 3, None, None),
        make_fix(5, 3, "update", 103): ("unchanged", 5, 103, 103),
        make_fix(6, 3, "hold", 1, day=2): ("ignored", None, None, None),
        make_fix(7, 4, None, 1): ("ignored", None, None, None),
        make_fix(8, 99, "delete"): ("unknown_quote", None, None, None),
    }
    maintenance.apply_fixes(
        table, make_dataframe(spark, list(cases), "quote_fixes"), audit_log
    )
    log_columns = (
        "fix_id",
        "outcome",
        "decided_by",
        "old_central_rate",
        "new_central_rate",
    )
    assert collect_sorted_rows(audit_log.read(), *log_columns) == [
        (row[0], *outcome) for row, outcome in cases.items()
    ]
    assert collect_sorted_rows(table.read(), "id", CENTRAL) == [
        (1, 7),
        (3, 103),
        (4, 104),
    ]
    assert len(table.current_versions()) == 2


def apply_fixes_and_get_outcomes(table: Table, *fix_rows: tuple) -> list[tuple]:
    fixes_df = make_dataframe(table.spark, fix_rows, "quote_fixes")
    audit_log = Table(table.spark, f"{table.path}.log")
    return collect_sorted_rows(
        maintenance.apply_fixes(table, fixes_df, audit_log),
        "fix_id",
        "outcome",
        "decided_by",
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_late_or_replayed_update_does_not_overwrite_newer_update(
    request, output, session
):
    table = working_table(request.getfixturevalue(session), output)
    table.replace(make_dataframe(table.spark, QUOTES[:2]))
    first_fix, late_fix, newest_fix = (
        make_fix(day, 1, "update", day, day) for day in (1, 2, 3)
    )
    assert apply_fixes_and_get_outcomes(table, first_fix) == [(1, "updated", 1)]
    assert apply_fixes_and_get_outcomes(table, newest_fix) == [(3, "updated", 3)]
    assert apply_fixes_and_get_outcomes(
        table, first_fix, late_fix, make_fix(4, 2, "update", 4)
    ) == [
        (1, "superseded", 3),
        (2, "superseded", 3),
        (4, "updated", 4),
    ]
    assert collect_sorted_rows(table.read(), "id", CENTRAL) == [(1, 3), (2, 4)]


def test_audit_log_does_not_block_retry_or_fix_after_table_reload(
    spark, output, monkeypatch
):
    table = working_table(spark, output)
    newest_fix = make_fix(3, 1, "update", 3, day=3)
    table.replace(make_dataframe(spark, QUOTES[:2]))
    with monkeypatch.context() as patch:
        patch.setattr(maintenance, "_rewrite_fixed", lambda *_: None)
        apply_fixes_and_get_outcomes(table, newest_fix)
    assert apply_fixes_and_get_outcomes(table, newest_fix) == [(3, "updated", 3)]
    assert collect_sorted_rows(table.read(), "id", CENTRAL) == [(1, 3), (2, 102)]
    table.replace(make_dataframe(spark, QUOTES[:2]))
    assert apply_fixes_and_get_outcomes(table, make_fix(1, 1, "update", 1)) == [
        (1, "updated", 1)
    ]


def test_merge_target_rejects_changed_bucket_count(spark, output):
    maintenance.daily_table(spark, output, buckets=4)
    with pytest.raises(ChangedRunError, match="buckets"):
        maintenance.daily_table(spark, output)
