"""Hand-computed tests for matching unknown currency labels and backtesting repairs."""

import pytest

from ratesieve.models.backtest import METHODS, build_repair_trials, score_repairs
from ratesieve.operators.strays import match_unknown_labels
from tests.builders import make_dataframe, make_quote, rate, series
from tests.comparison import collect_sorted_rows

NAMES = [(" euro", "EUR"), ("YEN", "JPY"), ("Yen", "JPY")]


def test_unknown_label_matches_gap_in_series_with_closest_rate(spark):
    official_quotes = [
        make_quote(1, "2020-03-02", 100, "EURO"),
        make_quote(2, "2020-03-06", 200, "EURO"),
        make_quote(3, "2020-03-06", 300, "EURO"),
        make_quote(4, "2020-03-03", 101, "YEN"),
    ]
    cases = {
        (
            "2020-03-04",
            100.1,
        ): 1,  # Both euro dates are two days away; the earlier wins the tie.
        ("2020-03-04", 100.9): 4,
        ("2020-03-04", 200): None,
        ("2020-03-05", 204): 2,  # The rates differ by exactly 2%.
        ("2020-03-05", 204.0001): None,
        ("2020-03-03", 101): 1,  # The yen series already has a quote on this date.
        ("2020-03-07", 300): None,  # Only the lowest id per date is a candidate.
        ("2020-03-20", 200): 2,
        ("2020-03-21", 200): None,
        ("2020-02-17", 100): 1,
    }
    unlabeled_quotes = [
        make_quote(n, *case, currency="") for n, case in enumerate(cases, 10)
    ]
    unmatchable_quotes = [
        make_quote(30, "2020-03-04", 100, "?", source=2),
        make_quote(31, "2020-03-04", 0, "?"),
    ]
    quotes_df = make_dataframe(
        spark, official_quotes + unlabeled_quotes + unmatchable_quotes
    )
    names_df = make_dataframe(spark, NAMES, "currency_names")
    actual = collect_sorted_rows(
        match_unknown_labels(quotes_df, names_df), "id", "matched_id"
    )
    assert actual == [*enumerate(cases.values(), 10), (30, None)]


def test_compares_rate_distances_exactly_beyond_double_precision(spark):
    rows = [
        make_quote(1, "2020-03-02", "90000000000000.0001", "EURO"),
        make_quote(2, "2020-03-02", "90000000000000.0002", "YEN"),
        make_quote(3, "2020-03-03", "91000000000000", "?"),
    ]
    matches_df = match_unknown_labels(
        make_dataframe(spark, rows), make_dataframe(spark, NAMES, "currency_names")
    )
    assert collect_sorted_rows(matches_df, "matched_currency") == [("YEN",)]


def test_adjacent_outlier_affects_only_neighbor_mean_estimate(spark):
    trials_df = build_repair_trials(
        make_dataframe(spark, series([100, 101, (102, 1000, 103), 104, 105.0001, 106]))
    )
    assert collect_sorted_rows(trials_df, "central_rate", *METHODS) == [
        (101, 550, 100, rate(101.3333)),
        (104, rate(552.5001), 101, rate(103.6667)),
        (rate(105.0001), 105, 104, 105),
    ]
    scores = {row.method: row for row in score_repairs(trials_df).collect()}
    errors = sorted([1 / 101, 3 / 104, 1.0001 / 105.0001])
    expected = (3, sum(errors) / 3, errors[1], 0.1 * errors[1] + 0.9 * errors[2])
    assert scores["carry_forward"][2:] == pytest.approx(expected)
