"""The scorecard aggregates a bounded number of keys per task."""

import re

from ratesieve.operators import quality
from ratesieve.queries.profiling import source_quality_scorecard
from tests.builders import series, write_inputs
from tests.comparison import get_physical_plan, collect_sorted_rows


def test_aggregates_keys_only_after_shuffle_that_scales_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quality, "_KEYS_PER_TASK", 4, raising=False)
    num_tasks = spark.sparkContext.defaultParallelism + 5
    quotes = series([100] * 3 * num_tasks) + series(
        [100] * num_tasks, first_id=4 * num_tasks
    )
    scorecard_df = source_quality_scorecard(
        spark, write_inputs(tmp_path, rate_quotes=quotes)
    )
    key_shuffle_plan = get_physical_plan(scorecard_df).rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert "Aggregate" not in key_shuffle_plan
    assert re.match(
        rf"\(source_id\S+ currency\S+ rate_date\S+ {num_tasks}\)", key_shuffle_plan
    )
    assert collect_sorted_rows(scorecard_df, "observations", "surplus_rows") == [
        (4 * num_tasks, num_tasks)
    ]
