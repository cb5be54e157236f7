"""Test that approximate aggregates and samples stay within their stated error bounds."""

import math
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from ratesieve.operators.estimates import approx_distinct_counts
from ratesieve.operators.sampling import stratified_sample, take_top_fraction
from ratesieve.queries import market, profiling
from ratesieve.queries import sql_parts as sql
from tests.builders import series, write_inputs
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def rank_bounds_sql(column, quantile):
    """Build SQL for the lower and upper bounds of a quantile, allowing 0.5% rank error."""
    lower_rank = f"greatest(1, floor(({quantile} - 0.005) * count(*)))::BIGINT"
    upper_rank = f"least(count(*), ceil(({quantile} + 0.005) * count(*) + 1))::BIGINT"
    return f"list_select(list_sort(list({column})), [{lower_rank}, {upper_rank}])"


def index_by_first_two_columns(table):
    return {
        tuple(row.values())[:2]: tuple(row.values())[2:] for row in table.to_pylist()
    }


def test_approx_quartiles_are_within_half_percent_rank_error(spark, data_dir):
    bounds = ", ".join(
        rank_bounds_sql("rate", quantile) for quantile in (0.25, 0.5, 0.75)
    )
    query = f"""SELECT currency, measure, count(*), min(rate), max(rate), {bounds}
        FROM {sql.YEARLY_VALUES} GROUP BY ALL"""
    expected = index_by_first_two_columns(run_sql(query, data_dir))
    actual = index_by_first_two_columns(
        market.approx_quartiles(spark, data_dir).toArrow()
    )
    assert actual.keys() == expected.keys()
    for key, stats in actual.items():
        assert stats[:3] == expected[key][:3]
        assert list(stats[3:]) == sorted(stats[3:])
        assert all(
            low <= q <= high for q, (low, high) in zip(stats[3:], expected[key][3:])
        )


def test_estimates_preserve_18_digit_precision(spark, tmp_path):
    typical_rate = Decimal("12345678901234.5678")
    data_dir = write_inputs(
        tmp_path, rate_quotes=series([1, *[typical_rate] * 98, 8 * typical_rate])
    )
    quartiles_df = market.approx_quartiles(spark, data_dir).where(
        "measure = 'central_rate'"
    )
    assert collect_sorted_rows(quartiles_df, "q1", "median_rate", "q3") == [
        (typical_rate,) * 3
    ]
    screen_df = market.approx_outlier_screen(spark, data_dir)
    assert collect_sorted_rows(screen_df, "q1", "q3", "rows_below", "rows_above") == [
        (typical_rate, typical_rate, 1, 1)
    ]


def test_outlier_counts_are_exact_given_approx_quartiles(spark, data_dir):
    bounds = ", ".join(
        rank_bounds_sql("central_rate", quantile) for quantile in (0.25, 0.75)
    )
    query = f"""SELECT currency, rate_year, list(central_rate::VARCHAR), {bounds}
        FROM {sql.YEARLY_QUOTES} GROUP BY ALL"""
    expected = index_by_first_two_columns(run_sql(query, data_dir))
    actual = index_by_first_two_columns(
        market.approx_outlier_screen(spark, data_dir).toArrow()
    )
    assert actual.keys() == expected.keys()
    for key, (observations, q1, q3, rows_below, rows_above) in actual.items():
        rate_strings, (q1_low, q1_high), (q3_low, q3_high) = expected[key]
        values, iqr_margin = [Decimal(text) for text in rate_strings], (
            q3 - q1
        ) * Decimal("1.5")
        assert q1_low <= q1 <= q1_high and q3_low <= q3 <= q3_high and q1 <= q3
        assert observations == len(values)
        assert rows_below == sum(value < q1 - iqr_margin for value in values)
        assert rows_above == sum(value > q3 + iqr_margin for value in values)


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    query = f"""SELECT rate_year, count(*), count(DISTINCT currency),
        count(DISTINCT (source_id, currency)), count(DISTINCT ({sql.KEY}))
        FROM {sql.YEARLY_QUOTES} GROUP BY ALL"""
    expected = index_by_first_two_columns(run_sql(query, data_dir))
    actual = index_by_first_two_columns(
        market.approx_coverage(spark, data_dir).toArrow()
    )
    assert actual == {
        key: pytest.approx(counts, rel=0.05) for key, counts in expected.items()
    }


def test_high_cardinality_estimate_ignores_order_and_duplicates(spark):
    def estimate_distinct(df):
        return approx_distinct_counts(df, [], {"ids": ["id"]}).first().ids

    df = spark.range(300_000)
    assert estimate_distinct(df) == pytest.approx(300_000, rel=0.03)
    assert (
        estimate_distinct(df.union(df).repartition(5))
        == estimate_distinct(df)
        == estimate_distinct(df.coalesce(1))
    )


def test_samples_one_percent_of_each_stratum_uniformly(spark, data_dir):
    query = """SELECT id, source_id, year(rate_date), count(*) OVER stratum,
            row_number() OVER (stratum ORDER BY id),
            row_number() OVER (stratum ORDER BY rate_date, id)
        FROM rate_quotes WINDOW stratum AS (PARTITION BY source_id, year(rate_date))"""
    stats_by_id = {
        row[0]: row[1:] for row in collect_sorted_rows(run_sql(query, data_dir))
    }
    sample_df = profiling.review_sample(spark, data_dir)

    ids_by_stratum = defaultdict(list)
    for row_id, pick_no, *stratum in collect_sorted_rows(
        sample_df, "id", "pick_no", "source_id", "stratum_year", "stratum_rows"
    ):
        assert tuple(stratum) == stats_by_id[row_id][:3]
        ids_by_stratum[tuple(stratum)].append(row_id)
        assert pick_no == len(set(ids_by_stratum[tuple(stratum)]))

    sample_sizes = {stratum: len(ids) for stratum, ids in ids_by_stratum.items()}
    assert sample_sizes == {
        stats[:3]: math.ceil(stats[2] / 100) for stats in stats_by_id.values()
    }
    sampled_stats = [
        stats_by_id[row_id] for ids in ids_by_stratum.values() for row_id in ids
    ]
    for rank_index in (3, 4):
        mean_relative_rank = fmean(
            (stats[rank_index] - 0.5) / stats[2] for stats in sampled_stats
        )
        assert abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(len(sampled_stats))


def test_sample_is_independent_of_partitioning_and_query_plan(spark, cramped_spark):
    def collect_sample(session, num_partitions):
        df = (
            session.range(1000)
            .repartition(num_partitions)
            .withColumn("key", F.col("id") < 5)
        )
        return collect_sorted_rows(
            stratified_sample(df, ["key"], Decimal("0.02")), "id", "pick_no"
        )

    assert collect_sample(spark, 1) == collect_sample(cramped_spark, 7)


@pytest.mark.parametrize(("size", "expected"), [(10, [-7]), (11, [-7, 3])])
def test_take_top_fraction_rounds_row_count_up(spark, size, expected):
    df = spark.range(-7, -7 + 10 * size, 10)
    assert collect_sorted_rows(take_top_fraction(df, Decimal("0.1"))) == [
        (n,) for n in expected
    ]
