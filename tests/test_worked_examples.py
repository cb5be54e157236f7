"""Compare query output with hand-computed results on small, readable inputs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from ratesieve.queries import catalog
from tests.builders import make_quote, series, write_inputs
from tests.comparison import collect_sorted_rows

USD = (1, "US DOLLAR")
TYPO_WEEK = series([100, 101, (101.5, 1020, 102.5), 103, 104])


def march(day: int) -> date:
    """Return the given day of March 2020. March 2 is a Monday."""
    return date(2020, 3, day)


def make_quotes(*rows: tuple) -> list[tuple]:
    """Build quotes from (date, rates[, currency[, source]]) tuples, with ids starting at 1."""
    return [make_quote(row_id, *row) for row_id, row in enumerate(rows, 1)]


def make_staged_quotes(extract_id: int, *rows: tuple) -> list[tuple]:
    return [(extract_id, *row) for row in make_quotes(*rows)]


EXAMPLES = {
    # Four weekdays are missing before the 9th, and five before the 17th; the 14th is a Saturday.
    "series_gaps": (
        {"rate_quotes": make_quotes(*[(march(day), 1) for day in (2, 9, 14, 17, 17)])},
        [(*USD, march(9), march(17), 5)],
    ),
    "dollar_cross_rates": (
        {
            "rate_quotes": make_quotes(
                (march(2), 110, "EURO"),
                (march(3), 100),
                (march(4), 0),
                (march(5), 125, "EURO"),
                (march(6), 50),
            )
        },
        [
            (1, 1, "EURO", march(2), None, None),
            (4, 1, "EURO", march(5), march(3), 1.25),
        ],
    ),
    # The median is 100, and 110 is exactly 10% above it.
    "consensus_deviations": (
        {
            "rate_quotes": make_quotes(
                *[(march(2), rate, "EURO", rate) for rate in (75, 99, 101, 110)]
            )
        },
        [(1, 75, "EURO", march(2), 75, 100, 4, -0.25)],
    ),
    # The quartiles of 101 to 120 are 105.75 and 115.25. The last quote is internally consistent.
    "rolling_fence_outliers": (
        {
            "rate_quotes": make_quotes(
                *zip(
                    [march(day) for day in range(2, 28) if day % 7 != 1],
                    [*range(101, 121), (120, 130, 121), 500],
                )
            )
        },
        [(21, *USD, march(25), 130, 91.5, 129.5)],
    ),
    # The upper fence is 8.5, 7 and 5.5 in successive iterations.
    "trim_until_stable": (
        {"rate_quotes": series([1, 2, 3, 4, 8, 100])},
        [(*USD, 2020, 6, 4, 2, 1, 4, 2.5)],
    ),
    "mean_absolute_deviation": (
        {"rate_quotes": series([1, 2, 4, 9])},
        [(*USD, 2020, 4, 2.5, 1.5)],
    ),
    "median_growth": (
        {
            "rate_quotes": make_quotes(
                ("2013-05-02", 1),
                ("2014-05-02", 90),
                ("2014-05-03", 110),
                ("2016-05-02", 150),
                ("2017-05-02", 150),
                ("2018-05-02", 300),
                ("2018-05-02", 300, "EURO"),
            )
        },
        [
            (*USD, 2014, 100, 0, True),
            (*USD, 2016, 150, 0.5, True),
            (*USD, 2017, 150, 0.5, False),
            (*USD, 2018, 300, 2, False),
        ],
    ),
    # The IQR fences are 7 and 15.
    "box_plot_summary": (
        {"rate_quotes": series([6, 10, 11, 12, 15])},
        [("US DOLLAR", 2020, 5, 10, 11, 12, 10, 15, 1)],
    ),
    "period_rollup": (
        {
            "rate_quotes": make_quotes(
                (march(2), 1, "EURO", 1),
                (march(2), 99, "euro", 1),
                (march(2), 2, "EURO", 2),
                ("2020-04-01", 5, "EURO", 1),
            )
        },
        [
            ("EURO", "2020", 3, 2, 1, 5, Decimal("2.666666")),
            ("EURO", "2020-03", 2, 2, 1, 2, 1.5),
            ("EURO", "2020-04", 1, 1, 5, 5, 5),
            ("EURO", "all", 3, 2, 1, 5, Decimal("2.666666")),
        ],
    ),
    "extract_version_diff": (
        {
            "staged_quotes": [
                *make_staged_quotes(1, (march(9), 1)),
                *make_staged_quotes(
                    2, (march(2), 1), (march(3), 2), (march(4), (1, 3, 5))
                ),
                *make_staged_quotes(
                    5,
                    (march(3), 2),
                    (march(3), 9),
                    (march(4), (None, 3, 5)),
                    (march(5), 4),
                ),
            ]
        },
        [
            (*USD, march(2), "removed", 1, None),
            (*USD, march(4), "changed", 3, 3),
            (*USD, march(5), "added", None, 4),
        ],
    ),
    "extract_reconciliation": (
        {
            "extract_files": [
                (file_id, 1, "rates.csv", datetime(2022, 7, 1), declared_count)
                for file_id, declared_count in enumerate([1, 2, 0, None, 3])
            ],
            "extract_lines": [
                (file_id, line_no, 1, text)
                for file_id in (0, 1, 2, 3, 5)
                for line_no, text in enumerate(
                    ["Rate_Date,Currency", "", None, "anything"]
                )
            ],
        },
        [
            (0, 1, 1, "complete"),
            (1, 2, 1, "short"),
            (2, 0, 1, "surplus"),
            (3, None, 1, "undeclared"),
            (4, 3, 0, "missing"),
            (5, None, 1, "unlisted"),
        ],
    ),
    "source_quality_scorecard": (
        {
            "rate_quotes": make_quotes(
                (march(2), 1),
                (march(2), 1, "us dollar "),
                ("2022-07-17", 1),
                (march(3), (3, 2, 1)),
            )
        },
        [(1, 4, 1, 1, 1, 1, 0, 1, 3, 0.75)],
    ),
    "conflicting_duplicates": (
        {
            "rate_quotes": make_quotes(
                (march(3), 1),
                (march(3), 1, "us dollar"),
                (march(2), 7),
                (march(2), 5, " US DOLLAR"),
                (march(2), 7),
            )
        },
        [(*USD, march(2), 3, 2, 3, 5, 7)],
    ),
    "column_profile": (
        {
            "staged_quotes": make_staged_quotes(
                1, (march(2), (None, 9, 1), "a"), (march(9), (None, 10, 1), "B")
            )
        },
        [
            ("buying_rate", 2, 0, None, None),
            ("central_rate", 0, 2, "9.0000", "10.0000"),
            ("currency", 0, 2, "B", "a"),
            ("rate_date", 0, 2, "2020-03-02", "2020-03-09"),
            ("rate_month", 0, 1, "March", "March"),
            ("rate_year", 0, 1, "2020", "2020"),
            ("selling_rate", 0, 1, "1.0000", "1.0000"),
        ],
    ),
    "repair_impact": (
        {"rate_quotes": TYPO_WEEK},
        [(*USD, 2020, 3, 5, 1, Decimal("285.6"), 102)],
    ),
    "repair_candidates": (
        {"rate_quotes": TYPO_WEEK},
        [(3, *USD, march(4), 101.5, 1020, 102.5, 101.5, 102, 102.5)],
    ),
    "dropped_quotes": (
        {
            "rate_quotes": make_quotes(
                (march(2), 1, "Euros"),
                (march(2), 1, "EURO"),
                (march(8), 1),
                ("2022-07-17", 1),
                ("2001-12-10", 1),
                (march(2), 1, "naira"),
            )
        },
        [
            (2, 1, "EURO", march(2), "duplicate", 1),
            (3, *USD, march(8), "closed_weekday", None),
            (4, *USD, date(2022, 7, 17), "future_date", None),
            (5, *USD, date(2001, 12, 10), "thin_year", None),
            (6, 1, "NAIRA", march(2), "thin_currency", None),
        ],
    ),
    # Saturday's quote is ignored, as is Monday's, whose rates are out of order.
    "business_day_rates": (
        {
            "currency_names": [(" us dollar", "USD")],
            "rate_quotes": make_quotes(
                (march(6), 10),
                (march(7), 99),
                (march(9), (3, 2, 1)),
                (march(10), 20),
                (march(10), 5, "EURO"),
            ),
        },
        [
            (*USD, march(6), 1, 9.5, 10, 10.5, 0),
            (*USD, march(9), 1, 9.5, 10, 10.5, 3),
            (*USD, march(10), 4, 19.5, 20, 20.5, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, data_dir):
        return collect_sorted_rows(catalog()[name](spark, data_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(
                run_query, name, write_inputs(tmp_path_factory.mktemp(name), **tables)
            )
            for name, (tables, _) in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][1]
