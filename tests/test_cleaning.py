"""Test cleaning rules, outlier detection and repair, and reports against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratesieve.operators import cleaning, outliers, repair, reporting, typos
from ratesieve.operators.correlation import currency_correlation
from ratesieve.operators.market import rank_medians
from ratesieve.operators.repeated_repair import repair_iteratively
from ratesieve.operators.series import find_stale_runs
from ratesieve.policy import SATURDAY, SUNDAY, CleaningPolicy, OutlierRule
from ratesieve.schema import CENTRAL, RATES, SERIES
from ratesieve.sources.inputs import read_input
from tests.builders import make_dataframe, make_quote, rate, make_rates, series
from tests.comparison import assert_same_table, collect_sorted_rows

AS_OF = date(2022, 7, 15)
POLICY = CleaningPolicy(AS_OF)


def test_drops_sundays_future_dates_and_sparse_years_but_keeps_saturdays(spark):
    days = ["2022-07-09", "2022-07-10", "2022-07-15", "2022-07-22", "2001-12-10"]
    quotes_df = make_dataframe(
        spark, [make_quote(n, day, 100) for n, day in enumerate(days)]
    )
    assert collect_sorted_rows(cleaning.clean(quotes_df, POLICY), "id") == [(0,), (2,)]

    custom_policy = CleaningPolicy(date(2023, 1, 1), (SATURDAY, SUNDAY), (), (), ())
    assert collect_sorted_rows(cleaning.clean(quotes_df, custom_policy), "id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_deduplicates_label_variants_within_each_source(spark):
    rows = [
        make_quote(2, "2020-03-02", 100, "EURO"),
        make_quote(1, "2020-03-02", 101, " euros"),
        make_quote(3, "2020-03-02", 102, "EURO", source=2),
        make_quote(4, "2020-03-02", 103, "naira "),
    ]
    cleaned_df = cleaning.clean(make_dataframe(spark, rows), POLICY)
    assert collect_sorted_rows(cleaned_df, "id", "currency") == [
        (1, "EURO"),
        (3, "EURO"),
    ]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = cleaning.clean(read_input(spark, awkward_dir, "rate_quotes"), POLICY)
    assert_same_table(cleaning.clean(cleaned_df.repartition(5), POLICY), cleaned_df)


def test_drop_rare_keeps_category_at_exact_minimum_share(spark):
    rows = [(1, "common")] * 99 + [(1, "edge")] + [(2, "common")] * 100 + [(2, "edge")]
    df = make_dataframe(spark, rows, "source int, label string")
    filtered_df = cleaning.drop_rare(df, "label", ["source"], Decimal("0.01"))
    assert collect_sorted_rows(filtered_df.distinct()) == [
        (1, "common"),
        (1, "edge"),
        (2, "common"),
    ]


def test_repairs_typo_but_preserves_real_rate_move(spark):
    typo_rows = series([100, 101, (101.5, 1020, 102.5), 103, 104])
    real_move_rows = series([100, 101, 1020, 103, 104], first_id=11, source=2)
    quotes_df = make_dataframe(spark, typo_rows + real_move_rows)

    fences_df = outliers.compute_fences(quotes_df, SERIES, CENTRAL)
    assert (
        collect_sorted_rows(fences_df, "lower_fence", "upper_fence")
        == [(96.5, 108.5)] * 2
    )
    middle_df = repair.repair_outliers(quotes_df).where("id IN (3, 13)")
    assert collect_sorted_rows(middle_df, *RATES, "is_outlier") == [
        (*make_rates(102), True),
        (*make_rates(1020), False),
    ]


def test_lower_tolerance_flags_outliers_in_low_value_currencies(spark):
    quotes_df = make_dataframe(spark, series([(0.1, 0.1, 0.1)] * 4 + [(0.1, 1, 0.1)]))
    assert outliers.flag_outliers(quotes_df).where("is_outlier").isEmpty()
    strict_df = outliers.flag_outliers(
        quotes_df, OutlierRule(tolerance=Decimal("0.05"))
    )
    assert collect_sorted_rows(strict_df.where("is_outlier"), "id") == [(5,)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    on_fence = series(["0.1", "0.2", "0.3", "0.4", "0.7"])
    above_fence = series(["0.1", "0.2", "0.3", "0.4", "0.7001"], first_id=11, source=2)
    outliers_df = outliers.find_iqr_outliers(
        make_dataframe(spark, on_fence + above_fence), SERIES, CENTRAL
    )
    assert collect_sorted_rows(outliers_df, "id", "side") == [(15, "high")]


@pytest.mark.parametrize(
    ("stand_ins", "expected"),
    [(None, (100, 550.5, 101)), ({"selling_rate": CENTRAL}, (100, 550.5, 550.75))],
)
def test_boundary_row_falls_back_to_own_values_for_missing_neighbor(
    spark, stand_ins, expected
):
    quotes_df = make_dataframe(spark, series([(99.5, 1000, 100.5), 101, 102, 103, 104]))
    flagged_df = outliers.flag_outliers(quotes_df)
    repaired_df = repair.impute_from_neighbors(flagged_df, stand_ins=stand_ins).where(
        "is_outlier"
    )
    assert collect_sorted_rows(repaired_df, *RATES, "at_edge") == [(*expected, True)]


@pytest.mark.parametrize(
    ("centrals", "expected"),
    [
        ([100, 1000, 1010, 103], [555, 551.5]),
        ([1, -1, "1.0001", "-1.0001"], ["1.0001", "-1.0001"]),
        ([None, 7, 8, 9], [7, 8]),
    ],
    ids=[
        "adjacent outliers count as they were",
        "halves go away from zero",
        "null neighbour",
    ],
)
def test_imputes_adjacent_outliers_with_mean_of_neighbors(spark, centrals, expected):
    quotes_df = make_dataframe(spark, series([(0, central, 0) for central in centrals]))
    repaired_df = repair.impute_from_neighbors(
        quotes_df.withColumn("is_outlier", F.col("id").isin(2, 3))
    )
    actual = collect_sorted_rows(repaired_df.where("is_outlier"), "id", CENTRAL)
    assert actual == [(2, rate(expected[0])), (3, rate(expected[1]))]


def test_iterative_repair_matches_sequential_passes_across_year_boundary(spark):
    values = (
        [100] * 7 + [(100, 9000, 100), (100, 7000, 100), (None, 800, 100)] + [100] * 7
    )
    quotes_df = make_dataframe(spark, series(values, "2019-12-24"))
    two_pass_df = repair.repair_outliers(
        repair.repair_outliers(quotes_df).drop("is_outlier")
    )
    iterative_df = repair_iteratively(quotes_df, passes=2)
    assert_same_table(
        iterative_df.drop("times_changed"), two_pass_df.drop("is_outlier")
    )
    # The third spike has a null rate, so it is never flagged as an outlier.
    assert collect_sorted_rows(
        iterative_df.where("times_changed > 0"), "id", "times_changed"
    ) == [(8, 2), (9, 2)]


def test_corrects_only_quotes_explained_by_known_typo_patterns(spark):
    correctable = [(1020, 1025, 1030), (-99, "9.95", 100), (101, "100.5", 100)]
    uncorrectable = [(14, 114, 114), (0, 100, 100)]
    corrections_df = typos.correct_typos(
        make_dataframe(spark, series(correctable + uncorrectable + [100] * 9))
    )
    assert collect_sorted_rows(
        corrections_df, "id", *[f"new_{name}" for name in RATES], "slips"
    ) == [
        (1, 102, 102.5, 103, "point"),
        (2, 99, 99.5, 100, "sign,point"),
        (3, 100, 100.5, 101, "order"),
    ]


def test_corrects_decimal_point_errors_of_any_magnitude_but_not_level_shifts(spark):
    values = [100] * 200 + [600] * 100 + [6000] * 30
    values[50], values[250] = ("0.0099", "0.01", "0.0101"), (599, 600_000_000, 601)
    corrections_df = typos.correct_typos(
        make_dataframe(spark, series(values, "2020-01-01"))
    )
    actual = collect_sorted_rows(
        corrections_df, "id", *[f"new_{name}" for name in RATES]
    )
    assert actual == [(51, 99, 100, 101), (251, 599, 600, 601)]


def test_operators_accept_custom_column_names(spark):
    levels = [(10, 10), (11, 11), (12, 90), (13, 13), (14, 14)]
    rows = [
        ("a", date(2020, 1, n), *map(rate, pair)) for n, pair in enumerate(levels, 1)
    ]
    df = make_dataframe(
        spark, rows, "gauge string, day date, low decimal(18,4), high decimal(18,4)"
    )
    rule = OutlierRule(tested=("high",), measures=("low", "high"))
    repaired_df = repair.repair_outliers(df, rule, series=["gauge"], day="day")
    monthly_df = reporting.monthly_averages(
        repaired_df, ["high"], series=["gauge"], day="day"
    )
    assert collect_sorted_rows(monthly_df) == [("a", 2020, 1, 5, 12)]


def test_off_by_one_median_selects_lower_value(spark):
    rows = [(size, rate(n)) for size in (2, 5, 10) for n in range(1, size + 1)]
    medians_df = rank_medians(
        make_dataframe(spark, rows, "size int, x decimal(18,4)"), ["size"], "x"
    )
    actual = collect_sorted_rows(medians_df, "size", "median_rate", "median_as_written")
    assert actual == [(2, 1.5, None), (5, 3, 2), (10, 5.5, 4)]


def test_yearly_change_uses_previous_snapshot_regardless_of_gaps(spark):
    closing_rates = {
        "2018-12-03": 100,
        "2019-06-03": 1,
        "2020-12-01": 110,
        "2021-12-01": 0,
    }
    closing_rates |= {"2022-07-01": 50, "2022-12-01": 1}
    quotes_df = make_dataframe(
        spark, [make_quote(0, day, value) for day, value in closing_rates.items()]
    )
    snapshots_df = reporting.compute_year_end_snapshot(quotes_df, AS_OF)
    changes_df = reporting.yearly_change(snapshots_df, "avg_central_rate")
    assert collect_sorted_rows(
        changes_df, "rate_year", "previous_year", "change_rate", "inverse_change_rate"
    ) == [
        (2018, None, None, None),
        (2020, 2018, "10.00%", "-9.09%"),
        (2021, 2020, "-100.00%", None),
        (2022, 2021, None, None),
    ]


def test_inverse_changes_match_published_values(spark):
    # December mean dollar rates, with the published changes in the inverse rate.
    published = [
        (2002, "126.387058", None),
        (2003, "136.719285", "-7.56%"),
        (2004, "132.357826", "3.30%"),
        (2005, "128.501111", "3.00%"),
    ]
    rows = [(1, year, Decimal(mean)) for year, mean, _ in published]
    snapshots_df = make_dataframe(
        spark, rows, "source int, rate_year smallint, mean decimal(20,6)"
    )
    changes_df = reporting.yearly_change(snapshots_df, "mean", series=["source"])
    expected = [(year, change) for year, _, change in published]
    assert (
        collect_sorted_rows(changes_df, "rate_year", "inverse_change_rate") == expected
    )


def test_reverting_to_earlier_rate_starts_new_stale_run(spark):
    quotes_df = make_dataframe(spark, series([1, 1, 1, 2, 1, 1]))
    runs = collect_sorted_rows(
        find_stale_runs(quotes_df, min_length=1), "first_date", "observations"
    )
    assert [(first_date.day, length) for first_date, length in runs] == [
        (2, 3),
        (5, 1),
        (6, 2),
    ]


def test_correlations_are_independent_of_tile_size(spark, awkward_dir):
    monthly_df = reporting.monthly_averages(
        read_input(spark, awkward_dir, "rate_quotes")
    )
    expected = currency_correlation(
        monthly_df, "avg_central_rate", min_months=3
    ).toArrow()
    assert expected.num_rows > 100
    tiled_df = currency_correlation(
        monthly_df, "avg_central_rate", min_months=3, tile_size=2
    )
    assert_same_table(tiled_df, expected)
