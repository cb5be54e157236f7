"""Version history of each quote, stored as a type 2 slowly changing dimension (SCD)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.operators.cleaning import normalize_labels
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.messages import get_valid_messages
from ratesieve.operators.revisions import build_quote_versions
from ratesieve.operators.skew import Lookup
from ratesieve.plans.maintenance import daily_table, initialize_daily_table
from ratesieve.plans.rewrites import upsert_rows
from ratesieve.schema import QUOTE_KEY, RATES
from ratesieve.sources.scratch import materialize, scratch_scope

_STATEMENT_COLUMNS = (*QUOTE_KEY, "sent_at", "message_id", *RATES)


class RevisionHistory:
    """Track each quote's rates and their validity intervals in ``versions``.

    ``statements`` holds all valid, deduplicated messages, even those that changed nothing, because
    a late-arriving message may precede them. A merge rewrites only the partitions of quotes with
    new messages. It is idempotent, even after a failure between the two table writes.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int = 1):
        self.statements = daily_table(spark, f"{output}/statements", buckets)
        self.versions = daily_table(spark, f"{output}/versions", buckets)

    @scratch_scope()
    def start(self, quotes: DataFrame) -> None:
        """Reset the history to each quote's lowest-id row, with an unbounded validity interval."""
        message_dtypes = {"message_id": "bigint", "sent_at": "timestamp_ntz"}
        initial = normalize_labels(quotes).withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in message_dtypes.items()}
        )
        initialize_daily_table(
            self.statements, initial.select("id", *_STATEMENT_COLUMNS)
        )
        versions = build_quote_versions(self.statements.read(), one_per_quote=True)
        self.versions.replace(versions, is_grouped=True)

    @scratch_scope()
    def merge(self, feed: DataFrame) -> None:
        """Merge a batch's valid messages into the history, including late-arriving ones."""
        incoming = materialize(
            _deduplicate_by_sent_at(
                get_valid_messages(feed).select(*_STATEMENT_COLUMNS)
            )
        )
        incoming_keys = Lookup(incoming.select(*QUOTE_KEY), QUOTE_KEY, is_stored=True)
        existing = incoming_keys.join_sparse(
            self.statements.read(self.statements.parts_of(incoming)), "semi"
        )
        is_new = F.lit(True).alias("is_new")
        combined = incoming.select("*", is_new).unionByName(
            existing, allowMissingColumns=True
        )
        deduplicated = materialize(
            _deduplicate_by_sent_at(combined, F.asc_nulls_first("is_new"))
        )
        new_messages = deduplicated.where("is_new").drop("is_new")
        if new_messages.isEmpty():
            return
        affected = deduplicated.join(
            new_messages.select(*QUOTE_KEY).distinct(), list(QUOTE_KEY), "semi"
        )
        # Write versions first: until the statements are appended, a retry sees the batch as new.
        upsert_rows(
            self.versions, QUOTE_KEY, materialize(build_quote_versions(affected))
        )
        self.statements.append(new_messages)

    def known_at(self, timestamp: datetime) -> DataFrame:
        """Return the version of each quote that was valid at the given UTC timestamp."""
        as_of = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        is_out_of_range = (F.col("valid_from") > as_of) | (F.col("valid_to") <= as_of)
        return self.versions.read().where(~is_out_of_range.eqNullSafe(True))


def _deduplicate_by_sent_at(statements: DataFrame, *tiebreakers: Column) -> DataFrame:
    return keep_first(
        statements, [*QUOTE_KEY, "sent_at"], [F.desc("message_id"), *tiebreakers]
    )
