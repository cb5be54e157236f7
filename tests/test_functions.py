"""Test column expressions against plain Python reference results."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratesieve.functions import dates, decimals, labels, ranks
from ratesieve.functions.rates import deviates_from_mean, total_integer_deviation
from ratesieve.policy import SPELLING_RULES, LabelRule
from ratesieve.schema import RATES
from tests.builders import make_dataframe, make_quote, rate

AMOUNTS = st.integers(-(10**18) + 1, 10**18 - 1).map(
    lambda unscaled: Decimal(unscaled).scaleb(-4)
)


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in make_dataframe(spark, rows, schema).select(expression).collect()
    ]


def test_weeks_start_on_january_first_and_each_following_sunday(spark):
    days = [date(1999, 12, 1) + timedelta(n) for n in range(3700)]
    expected = [
        1
        + sum(
            (day - timedelta(offset)).isoweekday() == 7
            for offset in range(day.timetuple()[7] - 1)
        )
        for day in days
    ]
    weeks = evaluate(
        spark, dates.week_number("day"), [(day,) for day in days], "day date"
    )
    assert weeks == expected
    assert weeks[days.index(date(2000, 12, 31))] == 54


def test_business_day_numbers_skip_weekends(spark):
    days = [date(2000, 12, 1) + timedelta(n) for n in range(60)]
    rows = [(day,) for day in days if day.isoweekday() <= 5]
    day_numbers = evaluate(spark, dates.business_day_number("day"), rows, "day date")
    assert day_numbers == list(range(day_numbers[0], day_numbers[0] + len(rows)))


@pytest.mark.parametrize(
    ("month", "agrees"),
    [
        ("March", True),
        ("mARCH  ", True),
        (" March", False),
        ("March\t", False),
        ("Mar", False),
    ],
)
def test_month_name_match_ignores_case_and_trailing_spaces(spark, month, agrees):
    schema = "rate_date date, rate_year smallint, rate_month string"
    rows = [(date(2020, 3, 2), 2020, month)]
    assert evaluate(spark, dates.date_parts_match(), rows, schema) == [agrees]


def test_means_truncate_toward_zero_and_ignore_nulls(spark):
    values = [(1, 1), (1, 2), (1, 2), (1, None), (2, -1), (2, -2), (2, -2), (3, None)]
    df = make_dataframe(
        spark, [(key, rate(value)) for key, value in values], "key int, x decimal(18,4)"
    )
    means = dict(df.groupBy("key").agg(decimals.truncated_mean("x")).collect())
    assert means == {1: Decimal("1.666666"), 2: Decimal("-1.666666"), 3: None}


@given(st.lists(st.tuples(AMOUNTS, st.integers(1, 10**13)), min_size=40, max_size=80))
def test_means_are_exact_at_every_magnitude(spark, rows):
    mean_expr = decimals.truncated_mean_from_total(F.col("total"), F.col("n"))
    expected = [
        Decimal(int(Fraction(total) / n * 10**6)).scaleb(-6) for total, n in rows
    ]
    assert evaluate(spark, mean_expr, rows, "total decimal(18,4), n bigint") == expected


def test_format_percent_rounds_once_half_away_from_zero(spark):
    cases = {
        ("0.00125", "1"): "0.13%",
        ("0.00125", "-1"): "-0.13%",
        ("-12.345", "1"): "-1,234.50%",
        ("-0.00001", "1"): "0.00%",
        ("99999999999.999999", "80000000000000"): "0.12%",
        ("99999999999999", "0.000001"): "9,999,999,999,999,900,000,000.00%",
        ("1", "0"): None,
    }
    rows = [tuple(map(Decimal, case)) for case in cases]
    percent_expr = decimals.format_percent(F.col("top"), F.col("bottom"))
    assert evaluate(
        spark, percent_expr, rows, "top decimal(20,6), bottom decimal(20,6)"
    ) == list(cases.values())


def test_reciprocals_are_truncated_to_31_decimal_places(spark):
    averages = ["126.387058", "136.719285", "-3", "0.000001", "99999999999999.999999"]
    expected = [
        Decimal(f"{int(10**31 / Fraction(average))}E-31") for average in averages
    ]
    rows = [(Decimal(average),) for average in [*averages, "0"]]
    actual = evaluate(spark, decimals.reciprocal(F.col("x")), rows, "x decimal(20,6)")
    assert actual == [*expected, None]
    assert str(actual[0]) == "0.0079122025294710159326598139502"


def test_rate_deviation_of_at_least_one_unit_is_flagged(spark):
    triples = [
        (99, 100, 101),
        ("99.0001", 100, "100.9999"),
        (0, 0, "1.5"),
        (None, 1, 500),
    ]
    rows = [make_quote(1, "2020-03-02", triple) for triple in triples]
    assert evaluate(spark, deviates_from_mean(), rows, "rate_quotes") == [
        True,
        False,
        True,
        None,
    ]
    assert evaluate(spark, total_integer_deviation(RATES), rows, "rate_quotes") == [
        2,
        0,
        1,
        None,
    ]


def test_first_matching_spelling_rule_takes_precedence(spark):
    rows = [
        ("swiss francs",),
        ("SDR\t",),
        ("EURO POUND",),
        (" danish krona ",),
        ("yen",),
        (None,),
    ]
    label_expr = labels.apply_rules(labels.normalize_label("text"), SPELLING_RULES)[
        "label"
    ]
    expected = ["SWISS FRANC", "SDR", "POUND STERLING", "DANISH KRONE", "YEN", None]
    assert evaluate(spark, label_expr, rows, "text string") == expected


SHORT_TEXT = st.text("aAb%", max_size=2)
RULES = st.builds(
    LabelRule, st.sampled_from(["equals", "contains"]), SHORT_TEXT, SHORT_TEXT
)


@given(st.lists(RULES, min_size=5, max_size=9))
def test_each_rule_applies_to_output_of_previous_rules(spark, rules):
    def apply_sequentially(label):
        match_count = 0
        for rule in rules:
            match_text = rule.match_text.upper()
            if label == match_text or (
                rule.match_kind == "contains" and match_text in label
            ):
                label = rule.new_label.upper()
                match_count = match_count + 1
        return label, match_count

    texts = ["", "A", "B", "AB", "BA", "%", "A%", "C"]
    result_expr = labels.apply_rules(F.col("text"), rules)
    actual = evaluate(spark, result_expr, [(text,) for text in texts], "text string")
    assert actual == [apply_sequentially(text) for text in texts]


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="match_kind"):
        LabelRule("like", "A", "B")
    with pytest.raises(ValueError, match="between 0 and 1"):
        ranks.continuous_quantile("x", "1.5")
