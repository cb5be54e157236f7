"""Expressions that normalize and rewrite text labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratesieve.policy import LabelRule


def normalize_label(label: Column | str) -> Column:
    """Trim and uppercase the label. Tabs and non-breaking spaces are preserved."""
    return F.upper(F.trim(label))


def apply_rules(label: Column, rules: Sequence[LabelRule]) -> Column:
    """Apply rules in order to an uppercase label, passing each rule's result to the next.

    Returns a struct with the final ``label`` and the number of rules that ``matched``. A match
    replaces the whole label, so the effect of later rules is independent of the row. It is
    precomputed on the driver once per rule, and each row only needs to find its first match.
    """
    branches = []
    for index, rule in enumerate(rules):
        final_label = rule.new_label.upper()
        match_count = 1
        for next_rule in rules[index + 1 :]:
            if next_rule.matches(final_label):
                final_label = next_rule.new_label.upper()
                match_count = match_count + 1
        text = rule.match_text.upper()
        is_match = (
            label == text if rule.match_kind == "equals" else label.contains(text)
        )
        branches.append(
            F.when(is_match, _build_rule_result(F.lit(final_label), match_count))
        )
    return F.coalesce(*branches, _build_rule_result(label, 0))


def _build_rule_result(label: Column, match_count: int) -> Column:
    return F.struct(label.alias("label"), F.lit(match_count).alias("matched"))
