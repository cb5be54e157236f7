"""Atomic, idempotent jobs that modify a stored table.

Each job finds the rows that actually change and rewrites only their partitions, so rerunning an
update, deletion, merge or refresh leaves the table's files untouched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.operators.cleaning import normalize_labels, with_year_and_month
from ratesieve.operators.duplicates import (
    keep_first,
    keep_first_sorted,
    deduplicate_daily,
)
from ratesieve.operators.edits import find_missing_rows, detect_changes
from ratesieve.operators.fixes import (
    DELETE,
    UPDATE,
    get_effective_fixes,
    fix_outcomes,
    get_targeted_quotes,
    with_applied_updates,
)
from ratesieve.operators.messages import (
    SEND_ORDER,
    get_earliest_messages,
    latest_first,
    get_latest_messages,
    get_valid_messages,
)
from ratesieve.operators.numbering import number_table
from ratesieve.operators.reporting import monthly_averages
from ratesieve.operators.skew import Lookup
from ratesieve.operators.validation import refused_rows
from ratesieve.plans.restart import claim_output
from ratesieve.plans.rewrites import replace_rows, read_partitions_for_ids, upsert_rows
from ratesieve.schema import DATE, QUOTE_KEY, RATES, SERIES_MONTH
from ratesieve.sources.inputs import yearly_partition_key
from ratesieve.sources.scratch import materialize, scratch_scope
from ratesieve.sources.table import PARTITION_COLUMN, Table


@scratch_scope()
def apply_fixes(table: Table, fixes: DataFrame, log: Table) -> DataFrame:
    """Apply updates and deletions together, and return the outcome of each request.

    ``table`` is keyed by ``id`` and may use any partitioning. The outcomes, including the previous
    rates, are appended to ``log`` first, so no change goes unrecorded.

    A late or replayed update is superseded by a newer one in the log. This applies only until the
    table is fully overwritten, after which its ids may refer to different quotes.
    """
    table_origin = F.lit(table.current_versions()[0].path.rpartition("/")[2])
    requests = fixes
    if log.exists():
        requests = with_applied_updates(
            fixes, log.read().where(F.col("table_origin") == table_origin)
        )
    targeted = _find_targeted_quotes(table, requests)
    outcomes = log.append(
        fix_outcomes(fixes, targeted).withColumn("table_origin", table_origin)
    )
    _rewrite_fixed(table, targeted)
    return outcomes.drop("table_origin")


@scratch_scope()
def apply_deletions(table: Table, fixes: DataFrame) -> DataFrame:
    """Delete quotes whose ``id`` matches a ``delete`` request, and return the remaining rows."""
    _apply_fixes_of_kind(table, fixes, DELETE)
    return table.read()


def apply_updates(table: Table, fixes: DataFrame) -> DataFrame:
    """Overwrite each quote's rates with its latest ``update`` request, and return the table.

    In the result, ``was_named`` flags the quotes targeted by a request, even if unchanged.
    """
    ids = _apply_fixes_of_kind(table, fixes, UPDATE).select(
        "id", F.lit(True).alias("was_named")
    )
    id_lookup = Lookup(ids, ["id"], is_stored=True)
    return id_lookup.join(table.read(), "left").fillna({"was_named": False})


@scratch_scope()
def append_missing(table: Table, feed: DataFrame) -> DataFrame:
    """Append and return the earliest valid message for each quote missing from the table.

    New ids continue after the current maximum. The table may have any of the feed's columns.
    """
    existing = table.read()
    missing = find_missing_rows(
        normalize_labels(existing), get_earliest_messages(feed), QUOTE_KEY
    )
    max_id = existing.agg(F.max("id")).first()[0] or 0
    numbered = number_table(missing, SEND_ORDER, "id", start=max_id + 1)
    return table.append(numbered.select(*existing.columns))


def daily_table(spark: SparkSession, path: str, buckets: int = 1) -> Table:
    """Return a merge target keyed by quote. ``buckets`` per year is fixed at creation."""
    claim_output(spark, path, buckets=buckets)
    # Late-arriving quotes make a merge rewrite most years, so strong compression pays off often.
    return Table(
        spark, path, yearly_partition_key(F.year(DATE), buckets), compression="zstd"
    )


def initialize_daily_table(table: Table, quotes: DataFrame) -> None:
    """Load each quote's lowest-id row, without ``id``, into a :func:`daily_table` (one shuffle)."""
    deduplicated = keep_first_sorted(
        table.with_parts(quotes), [PARTITION_COLUMN, *QUOTE_KEY], ["id"]
    )
    table.replace(deduplicated.drop("id"), is_grouped=True)


def monthly_table(spark: SparkSession, path: str, buckets: int = 1) -> Table:
    """Return a merge target keyed by series and month, partitioned like a :func:`daily_table`."""
    claim_output(spark, path, buckets=buckets)
    return Table(spark, path, yearly_partition_key(F.col("rate_year"), buckets))


def merge_feed(table: Table, feed: DataFrame, quarantine: Table) -> DataFrame:
    """Upsert each quote's latest valid message into a :func:`daily_table`, and return that table.

    The merge reads only the partitions affected by the feed. In the result, ``change_kind`` marks
    each row as ``inserted``, ``updated`` or ``unchanged`` by this merge.
    """
    quarantine.replace(refused_rows(feed).distinct())
    existing = table.read(table.parts_of(feed))
    changes = materialize(
        detect_changes(existing, get_latest_messages(feed), QUOTE_KEY, RATES)
    )
    change_lookup = Lookup(changes.drop(*RATES), QUOTE_KEY, is_stored=True)
    replace_rows(table, change_lookup, changes.drop("change_kind"))
    return change_lookup.join_sparse(table.read(), "left").fillna(
        {"change_kind": "unchanged"}
    )


@scratch_scope()
def build_monthly_table(table: Table, quotes: DataFrame) -> None:
    """Populate a :func:`monthly_table` with per-series averages, using each day's lowest-id row."""
    daily = deduplicate_daily(normalize_labels(quotes))
    table.replace(monthly_averages(daily).withColumn("refreshed", F.lit(False)))


@scratch_scope()
def refresh_monthly_table(
    table: Table, quotes: DataFrame, feed: DataFrame
) -> DataFrame:
    """Recompute only the months affected by ``feed``, and return the stored table.

    A quote's latest valid message overrides its row in ``quotes``, so ``feed`` must contain every
    message for those months that is not yet reflected in ``quotes``.
    """
    messages = get_valid_messages(feed).select(*QUOTE_KEY, *RATES, *SEND_ORDER)
    affected_months = Lookup(
        with_year_and_month(messages).select(*SERIES_MONTH).distinct(), SERIES_MONTH
    )
    existing = affected_months.join(
        with_year_and_month(normalize_labels(quotes)), "semi"
    )
    candidates = messages.unionByName(
        existing.select(*QUOTE_KEY, *RATES, "id"), allowMissingColumns=True
    )
    # Existing quotes have a null send time, so they sort after every message.
    latest = keep_first(candidates, QUOTE_KEY, [*latest_first(), "id"])
    averages = monthly_averages(latest).withColumn("refreshed", F.lit(True))
    changed = find_missing_rows(
        table.read(table.parts_of(affected_months.table)), averages, averages.columns
    )
    upsert_rows(table, SERIES_MONTH, materialize(changed))
    return table.read()


def _apply_fixes_of_kind(table: Table, fixes: DataFrame, kind: str) -> DataFrame:
    """Apply the requests of the given kind, and return the quotes they target."""
    targeted = _find_targeted_quotes(table, fixes.where(F.col("fix_kind") == kind))
    _rewrite_fixed(table, targeted)
    return targeted


def _find_targeted_quotes(table: Table, fixes: DataFrame) -> DataFrame:
    effective_fixes = get_effective_fixes(fixes)
    return materialize(
        get_targeted_quotes(
            read_partitions_for_ids(table, effective_fixes), effective_fixes
        )
    )


def _rewrite_fixed(table: Table, targeted: DataFrame) -> None:
    changed = targeted.where(F.col("fix.outcome") != "unchanged").select(
        "id", PARTITION_COLUMN
    )
    updated = targeted.where(F.col("fix.outcome") == "updated").drop("fix")
    replace_rows(table, Lookup(changed, ["id"], is_stored=True), updated)
