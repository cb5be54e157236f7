"""Test a large rule table against a reference implementation that applies rules sequentially."""

import random

from ratesieve.operators.label_rules import apply_rule_table
from tests.builders import make_dataframe
from tests.comparison import collect_sorted_rows


def test_applies_thousands_of_chained_rules_across_pages(spark):
    rng = random.Random(12)
    kinds = rng.choices(["equals", "contains", "Equals"], [100, 100, 0.05], k=6000)
    rules = [(3 * n - 50, kind, f"l{n}.", f"L{n + 1}.") for n, kind in enumerate(kinds)]
    labels = [" l0.", "old l17.", "L5999.", "l3000.l2.", "unknown", ""]

    def apply_rules_sequentially(raw_label: str) -> tuple:
        label = raw_label.strip(" ").upper()
        match_count = 0
        for _, kind, text, new_label in rules:
            if {"equals": label == text.upper(), "contains": text.upper() in label}.get(
                kind
            ):
                label, match_count = new_label, match_count + 1
        return raw_label, label, match_count

    rules_df = make_dataframe(spark, rng.sample(rules, len(rules)), "label_rules")
    labels_df = make_dataframe(
        spark, [(label,) for label in labels * 2], "currency string"
    )
    expected = sorted(map(apply_rules_sequentially, labels * 2))
    assert (
        collect_sorted_rows(apply_rule_table(labels_df, rules_df, page_size=2000))
        == expected
    )
    assert max(match_count for *_, match_count in expected) > 2000
