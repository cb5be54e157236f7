"""Resumable cleaning pipeline with numbered stages and a ledger of row counts."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratesieve.operators.cleaning import (
    canonicalize,
    drop_invalid_dates,
    drop_listed,
    repair_date_parts,
)
from ratesieve.operators.duplicates import keep_first
from ratesieve.plans.restart import claim_output
from ratesieve.policy import CleaningPolicy
from ratesieve.schema import QUOTE_KEY
from ratesieve.sources.inputs import create_small_dataframe
from ratesieve.sources.table import Table

LEDGER_SCHEMA = "stage_no int, rows_in bigint, rows_out bigint, rows_changed bigint"
LAST_STAGE = 6

# Stages between checkpoints share one pass over the data. Checkpointing just before the only
# shuffle keeps all counts in the write tasks, where Spark counts a retried task only once.
_ALWAYS_SAVED = (3, LAST_STAGE)


class _Stage(NamedTuple):
    number: int
    apply: Callable[[DataFrame], DataFrame]
    alters: tuple[str, ...] = ()


def run_cleaning(
    quotes: DataFrame, policy: CleaningPolicy, output: str, stop_after: int = LAST_STAGE
) -> DataFrame:
    """Run the pending stages through ``stop_after``, and return the ledger stored in ``output``.

    The stages drop invalid dates, canonicalize labels, drop sparse currencies, deduplicate, repair
    the year and month columns, and drop sparse years; the last writes the ``cleaned`` table. A
    stage is recorded in the ledger only after its output is fully written. Raises if ``output``
    was created with a different policy or input, including a file overwritten in place.
    """
    if not 1 <= stop_after <= LAST_STAGE:
        raise ValueError(
            f"stop_after must lie between 1 and {LAST_STAGE}, not {stop_after}"
        )
    spark = quotes.sparkSession
    claim = partial(claim_output, spark, output, quotes=quotes, policy=policy)
    claim()

    def get_stage_table(stage_no: int) -> Table:
        name = "cleaned" if stage_no == LAST_STAGE else f"stage_{stage_no}"
        return Table(spark, f"{output}/{name}")

    ledger = Table(spark, f"{output}/ledger")
    last_completed = ledger.current_versions()[-1].number if ledger.exists() else 0
    df = get_stage_table(last_completed).read() if last_completed else quotes
    for end_stage in sorted({*_ALWAYS_SAVED, stop_after}):
        if last_completed < end_stage <= stop_after:
            df, entries = _run_fused_stages(
                df,
                _build_stages(policy)[last_completed:end_stage],
                get_stage_table(end_stage),
            )
            if not last_completed:
                claim()  # The input may have changed during the read.
            ledger.append(
                create_small_dataframe(spark, entries, LEDGER_SCHEMA),
                batch_id=end_stage,
            )
            last_completed = end_stage
    return ledger.read()


def _build_stages(policy: CleaningPolicy) -> list[_Stage]:
    return [
        _Stage(
            1, lambda df: drop_invalid_dates(df, policy.as_of, policy.closed_weekdays)
        ),
        _Stage(
            2, partial(canonicalize, rules=policy.label_rules), alters=("currency",)
        ),
        _Stage(
            3, lambda df: drop_listed(df, F.col("currency"), policy.dropped_currencies)
        ),
        _Stage(4, partial(keep_first, key=QUOTE_KEY, order=["id"])),
        _Stage(5, repair_date_parts, alters=("rate_year", "rate_month")),
        _Stage(6, lambda df: drop_listed(df, F.col("rate_year"), policy.dropped_years)),
    ]


def _run_fused_stages(
    rows: DataFrame, stages: Sequence[_Stage], target: Table
) -> tuple[DataFrame, list[tuple[int, int, int, int]]]:
    """Run consecutive stages and write the result to ``target``, collecting per-stage counts."""
    rows_in = rows.count()
    observations = [Observation() for _ in stages]
    for stage, observation in zip(stages, observations):
        tracked_values = F.struct(*stage.alters) if stage.alters else F.lit(0)
        changed_count = F.count_if(~tracked_values.eqNullSafe(F.col("_before"))).alias(
            "changed"
        )
        result = stage.apply(rows.withColumn("_before", tracked_values))
        rows = result.observe(
            observation, F.count("*").alias("kept"), changed_count
        ).drop("_before")
    stored = target.replace(rows)

    entries = []
    for stage, observation in zip(stages, observations):
        # Spark skips execution on empty input, so no metrics are observed.
        counts = observation.get if rows_in else {"kept": 0, "changed": 0}
        entries.append((stage.number, rows_in, counts["kept"], counts["changed"]))
        rows_in = counts["kept"]
    return stored, entries
