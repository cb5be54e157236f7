"""Test models on held-out data and on synthetic data with known patterns."""

import math
import random
from datetime import date, timedelta
from itertools import accumulate
from statistics import median

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratesieve.models import regimes
from ratesieve.models.comovement import find_comovement_groups
from ratesieve.models.error_scores import score_quotes
from ratesieve.models.forecast import forecast_levels
from ratesieve.models.trend import fit_trends
from ratesieve.queries import models
from ratesieve.queries import sql_parts as sql
from ratesieve.sources.inputs import read_input
from ratesieve.sources.table import Table
from tests.builders import make_dataframe, make_quote, rate, series
from tests.comparison import collect_sorted_rows, run_sql

LEVELS_SCHEMA = "source_id bigint, currency string, month int, level decimal(20,6)"


def area_under_roc(scores: pd.Series, is_error: pd.Series) -> float:
    positives = is_error.sum()
    negatives = (~is_error).sum()
    return (scores.rank()[is_error].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


class TestErrorScores:
    VERDICTS = f"""
        SELECT id, is_error, CASE WHEN reviewed_at < '2022-10-01' THEN 'train'
                WHEN reviewed_at >= '2022-10-01' THEN 'test' ELSE 'none' END AS expected_use,
            coalesce(abs(buying_rate + selling_rate - 2 * central_rate)
                / nullif({sql.map_rates(lambda name: f"abs({name})", " + ")}, 0), 0) AS asymmetry
        FROM rate_quotes LEFT JOIN quote_reviews ON id = quote_id AND is_error IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, review_id DESC) = 1"""

    @pytest.fixture(scope="class")
    @staticmethod
    def scored(spark, sample_dir, tmp_path_factory):
        output = str(tmp_path_factory.mktemp("scores"))
        return models.learned_error_scores(spark, sample_dir, output), output

    def test_outperforms_asymmetry_baseline_on_held_out_labels(
        self, spark, sample_dir, scored
    ):
        scores, output = scored
        labels = run_sql(self.VERDICTS, sample_dir).to_pandas()
        labeled_scores = (
            scores.toArrow()
            .to_pandas()
            .merge(labels, how="outer", validate="one_to_one")
        )
        assert (labeled_scores.label_use == labeled_scores.expected_use).all()
        assert labeled_scores.error_score.between(0, 1).all()

        test_set = labeled_scores[labeled_scores.label_use == "test"]
        auc = area_under_roc(test_set.error_score, test_set.is_error.astype(bool))
        assert (
            auc
            > area_under_roc(test_set.asymmetry, test_set.is_error.astype(bool))
            > 0.8
        )
        reported_auc = (
            Table(spark, f"{output}/held_out_quality").read().first().area_under_roc
        )
        assert reported_auc == pytest.approx(auc)

    def test_held_out_labels_do_not_leak_into_scores(
        self, spark, sample_dir, scored, output
    ):
        is_held_out = F.col("reviewed_at").cast("date") >= date(2022, 10, 1)
        reviews = read_input(spark, sample_dir, "quote_reviews")
        flipped_reviews = reviews.withColumn(
            "is_error", F.col("is_error") != is_held_out
        )
        quotes = read_input(spark, sample_dir, "rate_quotes").repartition(3)
        rescored = score_quotes(quotes, flipped_reviews, date(2022, 10, 1), output)
        assert collect_sorted_rows(rescored) == collect_sorted_rows(scored[0])

    def test_returns_valid_probabilities_for_extreme_rates_and_random_labels(
        self, spark, awkward_dir
    ):
        scores = collect_sorted_rows(
            models.learned_error_scores(spark, awkward_dir), "error_score"
        )
        assert len(scores) == read_input(spark, awkward_dir, "rate_quotes").count()
        assert all(0 < score < 1 for (score,) in scores)


class TestForecast:
    MONTHS = f"""
        WITH levels AS (
            SELECT source_id, currency, date_trunc('month', rate_date) AS first_day,
                {sql.median("central_rate")} AS level
            FROM {sql.ALL_DAYS} WHERE central_rate > 0 GROUP BY ALL),
        lasts AS (
            SELECT source_id, currency, arg_max(level, first_day) AS last_level,
                unnest([1, 2, 3, 4, 5, 6]) AS rate_month
            FROM levels WHERE year(first_day) < 2022
            GROUP BY 1, 2 HAVING year(max(first_day)) = 2021)
        SELECT source_id, currency, rate_month, last_level, level
        FROM (SELECT *, make_date(2022, rate_month, 1) AS first_day FROM lasts)
        LEFT JOIN levels USING (source_id, currency, first_day)"""

    @pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
    def test_error_is_comparable_to_naive_baseline_and_reported(
        self, spark, request, data, output
    ):
        data_dir = request.getfixturevalue(data)
        forecasts = collect_sorted_rows(
            models.monthly_rate_forecast(spark, data_dir, output).drop("rate_year")
        )
        months = collect_sorted_rows(run_sql(self.MONTHS, data_dir))
        assert [row[:4] for row in forecasts] == [row[:4] for row in months]
        assert all(0 < row[4] < math.inf for row in forecasts)

        eval_pairs = [
            (row, float(month[4])) for row, month in zip(forecasts, months) if month[4]
        ]
        median_error = median(abs(row[4] / actual - 1) for row, actual in eval_pairs)
        assert (
            median_error
            <= median(abs(float(row[3]) / actual - 1) for row, actual in eval_pairs)
            + 0.005
        )
        metrics = Table(spark, f"{output}/forecast_errors").read().first()
        assert metrics.checked_months == len(eval_pairs)
        assert metrics.forecast_error == pytest.approx(median_error, abs=0.002)

    def test_extrapolates_trend_without_lookahead(self, spark):
        start = 2022 * 12
        history = [
            (1, "A", start - lag, rate(100 / 1.01**lag)) for lag in range(1, 240)
        ]
        future = [(1, "A", start + 1, rate(5)), (2, "A", start, rate(5))]
        forecasts = collect_sorted_rows(
            forecast_levels(make_dataframe(spark, history, LEVELS_SCHEMA), 2022, 6)
        )
        assert [row[-1] for row in forecasts] == pytest.approx(
            [100 * 1.01**step for step in range(6)], rel=0.002
        )
        with_future = forecast_levels(
            make_dataframe(spark, history + future, LEVELS_SCHEMA), 2022, 6
        )
        assert collect_sorted_rows(with_future) == forecasts

    def test_extrapolates_steady_inflation_but_not_one_off_devaluation(self, spark):
        months = list(enumerate(range(2022 * 12 - 120, 2022 * 12)))
        rising = [(1, "A", month, rate(1.06**n)) for n, month in months]
        devalued = [
            (1, "B", month, rate(100 + n % 3 / 10 + 400 * (n > 60)))
            for n, month in months
        ]
        forecasts = forecast_levels(
            make_dataframe(spark, rising + devalued, LEVELS_SCHEMA), 2022, 6
        )
        growth = [
            row[-1] / float(row[-2])
            for row in collect_sorted_rows(forecasts.where("rate_month = 6"))
        ]
        assert growth == [pytest.approx(1.06**6, rel=0.03), pytest.approx(1, abs=0.005)]


def test_trend_fit_recovers_constant_growth_and_flat_series(spark):
    days = [date(2010, 1, 1) + timedelta(100 * n) for n in range(20)]
    rising = [
        make_quote(0, d, 500 * math.exp(0.1 * (d - days[0]).days / 365.25))
        for d in days
    ]
    flat = series([3, 3, 0, 3], source=2)
    short = series([1, 2, -1], source=3)
    trends = fit_trends(make_dataframe(spark, rising + flat + short))
    assert collect_sorted_rows(
        trends, "source_id", "observations", "slope", "intercept", "r_squared"
    ) == [
        pytest.approx((1, 20, 0.1, math.log(500), 1), rel=1e-5),
        (2, 3, 0.0, pytest.approx(math.log(3)), None),
    ]


class TestRegimes:
    @pytest.fixture(scope="class")
    @staticmethod
    def numbered(spark):
        rng = random.Random(8)
        levels = [100] * 150 + [130] * 30 + [90] * 20
        values = [level * (1 + rng.uniform(-0.002, 0.002)) for level in levels]
        values[40:43] = [1000] * 3
        values[0] = values[-1] = 9
        wide_spread_rates = [(value - 1, value, value + 1) for value in values]
        wide_spread_rates[149] = (99, 999999, 101)
        # Quotes in this series are two years apart, so changes of about 10% are normal drift.
        drifting = [1.04 ** (2 * n + n // 3 % 2) for n in range(30)]
        sparse_quotes = [
            make_quote(0, date(1960 + 2 * n, 3, 2), value)
            for n, value in enumerate(drifting)
        ]
        rows = series(wide_spread_rates, "2020-01-01", source=2) + series(
            [5, 50], source=3
        )
        return regimes.with_regimes(make_dataframe(spark, rows + sparse_quotes))

    def test_level_shifts_start_regimes_but_spikes_do_not(self, numbered):
        summary = regimes.summarize_regimes(numbered)
        columns = ("source_id", "regime_no", "observations", "shift_ratio")
        assert collect_sorted_rows(summary, *columns) == [
            (1, 1, 30, None),
            (2, 1, 150, None),
            (2, 2, 30, pytest.approx(0.3, abs=0.01)),
            (2, 3, 20, pytest.approx(90 / 130 - 1, abs=0.01)),
            (3, 1, 2, None),
        ]

    def test_only_spikes_are_outliers_within_regimes(self, numbered):
        outliers = regimes.find_regime_outliers(numbered).where("source_id = 2")
        assert collect_sorted_rows(outliers, "id") == [
            (1,),
            (41,),
            (42,),
            (43,),
            (150,),
            (200,),
        ]

    def test_gradual_and_recent_shifts_are_not_outliers(self, spark):
        rng = random.Random(11)
        gradual = (
            [100] * 200 + [100 * 1.04**n for n in range(1, 11)] + [100 * 1.04**10] * 40
        )
        recent = [100] * 200 + [130] * 5
        rows = []
        for source, levels in enumerate((gradual, recent)):
            values = [
                rate(level * (1 + rng.uniform(-0.002, 0.002))) for level in levels
            ]
            rows += series(
                [(v - 1, v, v + 1) for v in values], "2020-01-01", source=source
            )
        quotes_with_regimes = regimes.with_regimes(make_dataframe(spark, rows))
        shifts = collect_sorted_rows(
            quotes_with_regimes.dropna(subset="shift_ratio"), "source_id", "shift_ratio"
        )
        assert shifts == [(0, pytest.approx(0.48, abs=0.01))]
        assert regimes.find_regime_outliers(quotes_with_regimes).isEmpty()

    def test_post_shift_regimes_have_minimum_length(self, spark, sample_dir):
        post_shift_regimes = models.rate_regime_shifts(spark, sample_dir).where(
            "regime_no > 1"
        )
        assert post_shift_regimes.agg(F.min("observations")).first()[0] > 5

    def test_regimes_cover_each_series_without_overlap(self, spark, awkward_dir):
        regimes_by_series = models.rate_regime_shifts(spark, awkward_dir).groupBy(
            "source_id", "currency"
        )
        spans = regimes_by_series.agg(
            F.min("first_date"), F.max("last_date"), F.sum("observations")
        )
        reference_sql = f"""SELECT source_id, currency, min(rate_date), max(rate_date), count(*)
            FROM {sql.TRADING_DAYS} GROUP BY ALL"""
        assert collect_sorted_rows(spans) == collect_sorted_rows(
            run_sql(reference_sql, awkward_dir)
        )


@pytest.mark.parametrize(
    "members", [["ab"] * 80, ["abc", "ab"]], ids=["many", "two unequal"]
)
def test_comovement_finds_groups_regardless_of_count_or_volatility(spark, members):
    rng, rows = random.Random(10), []
    for group, suffixes in enumerate(members):
        volatility = 0.2 if group < 2 else 0.015
        group_returns = [rng.gauss(0, volatility) for _ in range(72)]
        for label in (f"{group:02}{suffix}" for suffix in suffixes):
            log_levels = accumulate(
                change + rng.gauss(0, volatility / 4) for change in group_returns
            )
            rows += [
                (1, label, n, rate(1e4 * math.exp(x))) for n, x in enumerate(log_levels)
            ]
    actual = collect_sorted_rows(
        find_comovement_groups(make_dataframe(spark, rows, LEVELS_SCHEMA)),
        "currency",
        "group_name",
    )
    assert [name and name[:2] for _, name in actual] == [
        currency[:2] for currency, _ in actual
    ]
    assert len({name for _, name in actual}) == len(members)


def test_comovement_recovers_known_groups_and_flags_mislabelled_series(spark):
    rng = random.Random(9)
    home_shocks = [rng.choice([0, 0, 0, 0, 0.3]) for _ in range(90)]
    group_returns = {
        group: [rng.gauss(0, 0.015) for _ in home_shocks] for group in "ABCDEFG"
    }

    def make_levels(source, currency, group, months):
        log_returns = [
            shock + change + rng.gauss(0, 0.004)
            for shock, change in zip(home_shocks, group_returns[group])
        ]
        return [
            (source, currency, n, rate(100 * math.exp(sum(log_returns[:n]))))
            for n in months
        ]

    months_by_source = {1: range(90), 2: range(45), 3: range(50, 90)}
    rows = [
        row
        for source, months in months_by_source.items()
        for currency in [f"{group}{n}" for group in group_returns for n in (1, 2)]
        for row in make_levels(source, currency, currency[0], months)
    ]
    rows += make_levels(4, "A2", "C", range(60)) + make_levels(5, "B1", "B", range(3))

    groups = find_comovement_groups(make_dataframe(spark, rows, LEVELS_SCHEMA))
    actual = collect_sorted_rows(
        groups, "source_id", "currency", "group_name", "is_suspect"
    )
    group_names = {
        currency[0]: name for source, currency, name, _ in actual if source == 1
    }
    assert [name[0] for name in group_names.values()] == list(group_returns)
    assert len(actual) == 44
    assert all(row[2:] == (group_names[row[1][0]], False) for row in actual[:-2])
    assert actual[-2:] == [(4, "A2", group_names["C"], True), (5, "B1", None, False)]
