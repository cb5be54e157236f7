"""Rewrite labels using a rule table of any size."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ratesieve.functions.labels import normalize_label
from ratesieve.operators.skew import Lookup
from ratesieve.policy import MATCH_KINDS
from ratesieve.sources.scratch import materialize

_RULE_BATCH_TYPE = "array<struct<is_exact: boolean, text: string, label: string>>"


def apply_rule_table(
    rows: DataFrame, rules: DataFrame, column: str = "currency", page_size: int = 10_000
) -> DataFrame:
    """Apply ``rules`` to a column, adding the resulting ``label`` and the ``matched`` rule count.

    ``rules`` has the ``label_rules`` schema. Each rule applies to the previous rule's result, and
    rules of an unknown kind never match. Rules run once per distinct label, in batches of
    ``page_size``, and the result is joined back, so per-row cost is independent of the rule count.
    """
    valid_rules = rules.where(F.col("match_kind").isin(*MATCH_KINDS)).select(
        "rule_no",
        (F.col("match_kind") == "equals").alias("is_exact"),
        F.upper("match_text").alias("text"),
        F.upper("new_label").alias("label"),
    )
    labels = rows.select(column).distinct()
    labels = labels.withColumn(
        "outcome", _build_outcome(normalize_label(column), F.lit(0))
    )
    while True:
        batch = valid_rules.orderBy("rule_no").take(page_size)
        labels = materialize(labels.withColumn("outcome", _apply_rule_batch(batch)))
        if len(batch) < page_size:
            return Lookup(
                labels.select(column, "outcome.*"), [column], is_stored=True
            ).join(rows)
        valid_rules = valid_rules.where(F.col("rule_no") > batch[-1].rule_no)


def _apply_rule_batch(batch: list[Row]) -> Column:
    """Return the ``outcome`` column after applying the rules in ``batch`` in order."""

    def apply_rule(outcome: Column, rule: Column) -> Column:
        label = outcome.label
        is_match = F.when(rule.is_exact, label == rule.text).otherwise(
            label.contains(rule.text)
        )
        return F.when(
            is_match, _build_outcome(rule.label, outcome.matched + 1)
        ).otherwise(outcome)

    rules = F.from_json(
        F.lit(json.dumps([rule.asDict() for rule in batch])), _RULE_BATCH_TYPE
    )
    return F.aggregate(rules, "outcome", apply_rule)


def _build_outcome(label: Column, match_count: Column) -> Column:
    return F.struct(label.alias("label"), match_count.alias("matched"))
