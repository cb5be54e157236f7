"""Check query plans and compare results with reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor, wait
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from ratesieve.queries import catalog, get_reference_sql
from ratesieve.sources.table import Table
from tests.comparison import assert_same_table, get_physical_plan, run_sql

QUERIES = catalog()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Queries that use a fallback plan when a group or a lookup table is too large.
SIZE_DEPENDENT = [
    "trim_until_stable",
    "append_missing_quotes",
    "box_plot_summary",
    "business_day_rates",
    "canonicalize_labels",
    "conflicting_duplicates",
    "consensus_deviations",
    "currency_correlation",
    "delete_by_keys",
    "descriptive_stats",
    "dollar_cross_rates",
    "dollar_series_view",
    "drop_rare_categories",
    "dropped_quotes",
    "duplicate_rows",
    "extract_version_diff",
    "fix_outcomes",
    "flat_files_to_working_table",
    "identify_stray_quotes",
    "incremental_file_load",
    "iqr_fences",
    "iqr_outliers",
    "load_working_table",
    "mean_absolute_deviation",
    "median_agreement",
    "median_growth",
    "neighbor_repair",
    "outlier_rule_tuning",
    "percentile_cont_vs_disc",
    "quote_revision_history",
    "rank_median",
    "recent_quotes",
    "refresh_monthly_averages",
    "repair_backtest",
    "stream_outlier_alerts",
    "top_percent",
    "update_by_keys",
    "upsert_feed_quotes",
]

# Expected shuffle counts for queries that partition once by series or group and reuse that
# partitioning. Those that start from a small subset need a second shuffle to deduplicate it.
SHUFFLES = {
    "consensus_deviations": 1,
    "descriptive_stats": 1,
    "dollar_cross_rates": 1,
    "dollar_yearly_change_report": 2,
    "dollar_yearly_medians": 2,
    "iqr_fences": 1,
    "mean_absolute_deviation": 1,
    "monthly_averages": 1,
    "rate_regime_shifts": 1,
    "rate_trend_fit": 1,
    "repair_impact": 1,
    "repeated_neighbor_repair": 1,
    "review_sample": 1,
    "rolling_fence_outliers": 1,
    "stale_rate_runs": 1,
    "trim_until_stable": 1,
    "yearly_change": 2,
}

# Queries that only need to scan a range of dates or IDs.
RANGE_SCANS = [
    "future_rows",
    "median_growth",
    "monthly_counts",
    "recent_quotes",
    "top_percent",
]


class QueryRun(NamedTuple):
    rows: pa.Table
    expected: pa.Table | None
    plan: str


def run_queries_concurrently(request, spark, data_dir):
    """Submit the test class's selected queries to a thread pool, as serial runs leave most cores idle."""

    def run_query(name: str) -> QueryRun:
        result = QUERIES[name](spark, data_dir)
        reference_sql = get_reference_sql(QUERIES[name])
        plan = get_physical_plan(result)
        return QueryRun(
            result.toArrow(), reference_sql and run_sql(reference_sql, data_dir), plan
        )

    class_items = [item for item in request.session.items if item.cls is request.cls]
    query_items = [item for item in class_items if "name" in item.fixturenames]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in query_items)
    pool = ThreadPoolExecutor(max_workers=6)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {name: pool.submit(run_query, name) for name in query_names}


def find_plan_antipatterns(plan: str) -> list[str]:
    """Find Cartesian products, nested loop joins, Python UDFs and single-partition sorts or windows."""
    operator_pattern = r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
    return re.findall(
        rf"{operator_pattern}|(?:Window|Sort) .*\n.*Exchange SinglePartition", plan
    )


class TestOrdinaryTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def written():
        """Capture the physical plan of every write while this class runs, keyed by output path."""
        plans = {}

        def with_plan_capture(write):
            def record_and_write(writer, path):
                plans[path] = get_physical_plan(writer._df)
                write(writer, path)

            return record_and_write

        with pytest.MonkeyPatch.context() as patch:
            for file_format in ("parquet", "csv", "text"):
                patch.setattr(
                    DataFrameWriter,
                    file_format,
                    with_plan_capture(getattr(DataFrameWriter, file_format)),
                )
            yield plans

    @pytest.fixture(scope="class")
    @staticmethod
    def runs(request, spark, sample_dir, written):
        return run_queries_concurrently(request, spark, sample_dir)

    @pytest.mark.parametrize("name", WITH_SQL)
    def test_matches_reference_sql(self, runs, name):
        run = runs[name].result()
        assert run.rows.num_rows > 0
        assert_same_table(run.rows, run.expected)

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_plan_has_no_antipatterns(self, runs, name):
        assert not find_plan_antipatterns(runs[name].result().plan)

    def test_batch_and_streaming_write_plans_have_no_antipatterns(self, runs, written):
        wait(runs.values())
        assert not {
            path: plan for path, plan in written.items() if find_plan_antipatterns(plan)
        }

    def test_detects_unpartitioned_window_in_write_plan(self, spark, written, output):
        numbered = spark.range(9).withColumn(
            "n", F.row_number().over(Window.orderBy(F.desc("id")))
        )
        assert not find_plan_antipatterns(
            get_physical_plan(Table(spark, output).replace(numbered))
        )
        (path,) = [path for path in list(written) if path.startswith(output)]
        assert find_plan_antipatterns(written.pop(path))

    @pytest.mark.parametrize("name", SHUFFLES)
    def test_reuses_partitioning(self, runs, name):
        assert runs[name].result().plan.count("Exchange ") == SHUFFLES[name]

    @pytest.mark.parametrize("name", RANGE_SCANS)
    def test_pushes_down_range_predicate(self, runs, name):
        assert re.search(
            r"PushedFilters: \[[^\]]*(Greater|Less)Than", runs[name].result().plan
        )


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def runs(request, spark, awkward_dir):
        return run_queries_concurrently(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", WITH_SQL)
    def test_matches_reference_sql(self, runs, name):
        run = runs[name].result()
        assert_same_table(run.rows, run.expected)


class TestPlansForHugeInputs:
    @pytest.fixture(scope="class")
    @staticmethod
    def runs(request, cramped_spark, awkward_dir):
        return run_queries_concurrently(request, cramped_spark, awkward_dir)

    @pytest.mark.parametrize("name", SIZE_DEPENDENT)
    def test_matches_reference_sql_without_broadcast(self, runs, name):
        run = runs[name].result()
        assert "Broadcast" not in run.plan
        assert_same_table(run.rows, run.expected)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def runs(request, spark, empty_dir):
        return run_queries_concurrently(request, spark, empty_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_reference_sql_or_returns_no_rows(self, runs, name):
        run = runs[name].result()
        assert_same_table(
            run.rows, run.rows.slice(0, 0) if run.expected is None else run.expected
        )
