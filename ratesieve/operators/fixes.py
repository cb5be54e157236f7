"""Resolve analysts' requests to update or delete quotes, and compute their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.logic import first_matching_condition
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.skew import Lookup
from ratesieve.schema import RATES

UPDATE, DELETE = "update", "delete"


def get_effective_fixes(fixes: DataFrame) -> Lookup:
    """Return the latest delete per quote ``id``, or else the latest update, by time then fix id."""
    order = [F.col("fix_kind") != DELETE, F.desc("requested_at"), F.desc("fix_id")]
    requests = fixes.where(F.col("fix_kind").isin(UPDATE, DELETE))
    request = F.struct("fix_id", "fix_kind", *RATES).alias("_request")
    latest = keep_first(requests, ["quote_id"], order)
    return Lookup(latest.select(F.col("quote_id").alias("id"), request), ["id"])


def with_applied_updates(fixes: DataFrame, fix_log: DataFrame) -> DataFrame:
    """Union ``fixes`` with other updates that ``fix_log`` records as applied to the same quotes.

    The added updates have null rates, so one that is still the effective fix is a no-op that
    supersedes the other requests.
    """
    applied = fix_log.where(F.col("outcome").isin("updated", "unchanged"))
    targeted_ids = Lookup(fixes.select("quote_id").distinct(), ["quote_id"])
    prior_updates = targeted_ids.join(
        applied.select("fix_id", "quote_id", "requested_at"), "semi"
    ).distinct()
    missing_updates = prior_updates.join(fixes, "fix_id", "anti").withColumn(
        "fix_kind", F.lit(UPDATE)
    )
    return fixes.unionByName(missing_updates, allowMissingColumns=True)


def get_targeted_quotes(quotes: DataFrame, effective_fixes: Lookup) -> DataFrame:
    """Return the quotes targeted by :func:`get_effective_fixes`, with the requested rates applied.

    A null rate in a request keeps the stored value. The ``fix`` struct holds the request's
    ``fix_id``, the ``old`` rates and the ``outcome``: ``deleted``, ``updated`` or ``unchanged``.
    """
    request = F.col("_request")
    old_rates = F.struct(*RATES)
    new_rates = {rate: F.coalesce(request[rate], rate) for rate in RATES}
    is_unchanged = F.struct(
        *[value.alias(rate) for rate, value in new_rates.items()]
    ).eqNullSafe(old_rates)
    outcomes = {
        "deleted": request.fix_kind == DELETE,
        "unchanged": is_unchanged,
        "updated": ~is_unchanged,
    }
    fix = F.struct(
        request.fix_id,
        old_rates.alias("old"),
        first_matching_condition(outcomes).alias("outcome"),
    )
    return (
        effective_fixes.join(quotes)
        .withColumns({**new_rates, "fix": fix})
        .drop("_request")
    )


def fix_outcomes(fixes: DataFrame, targeted_quotes: DataFrame) -> DataFrame:
    """Return each request's ``outcome``, with the quote's old and new rates for effective fixes.

    ``targeted_quotes`` is the materialised output of :func:`get_targeted_quotes`. A request that is
    not effective is ``ignored`` (unsupported kind), targets an ``unknown_quote``, or is
    ``superseded`` by the request in ``decided_by``.
    """
    fix = F.col("fix")
    resolved = targeted_quotes.select(
        F.col("id").alias("quote_id"), "fix", F.struct(*RATES).alias("new")
    )
    joined = Lookup(resolved, ["quote_id"], is_stored=True).join(fixes, "left")
    is_supported = F.col("fix_kind").isin(UPDATE, DELETE).eqNullSafe(True)
    is_effective = fix.fix_id == F.col("fix_id")
    skip_reasons = {
        "ignored": ~is_supported,
        "unknown_quote": fix.isNull(),
        "superseded": ~is_effective,
    }
    new_rates = F.when(is_effective & (F.col("fix_kind") == UPDATE), F.col("new"))
    return joined.select(
        "fix_id",
        "quote_id",
        "requested_at",
        F.coalesce(first_matching_condition(skip_reasons), fix.outcome).alias(
            "outcome"
        ),
        F.when(is_supported, fix.fix_id).alias("decided_by"),
        *[F.when(is_effective, fix.old[rate]).alias(f"old_{rate}") for rate in RATES],
        *[new_rates[rate].alias(f"new_{rate}") for rate in RATES],
    )
