"""Tests for streaming jobs with restarts, replayed batches, late messages and revisions."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratesieve.queries import ingest
from ratesieve.queries import streaming as statements
from ratesieve.schema import CENTRAL
from ratesieve.session import MAX_BROADCAST_BYTES
from ratesieve.sources.inputs import read_input
from ratesieve.streaming import feed
from ratesieve.streaming.extracts import ExtractImport
from ratesieve.streaming.inputs import replay_feed, replay_lines, read_feed_stream
from ratesieve.streaming.outliers import NeighborRepairs, OutlierAlerts
from tests.builders import make_arrow_table, make_dataframe, make_message, series
from tests.comparison import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

JOBS = {
    NeighborRepairs: statements.STREAM_NEIGHBOR_REPAIR_SQL,
    OutlierAlerts: statements.STREAM_OUTLIER_ALERTS_SQL,
    ExtractImport: statements.STREAM_IMPORT_EXTRACTS_SQL,
    feed.CleanFeed: statements.STREAM_CLEAN_FEED_SQL,
    feed.FirstQuotes: statements.STREAM_DEDUPLICATE_FEED_SQL,
    feed.LatestRates: statements.STREAM_LATEST_RATES_SQL,
    feed.MonthlyAverages: statements.STREAM_MONTHLY_AVERAGES_SQL,
    feed.FeedQuality: statements.STREAM_FEED_QUALITY_SQL,
}

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows per key count as skew.
SKEW_SENSITIVE_CONFIG = {
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def run_with_a_crash(spark, job_type, data_dir, output):
    """Fail after the second micro-batch is written but before Spark commits it, then restart."""
    history_args = [read_input(spark, data_dir, "rate_quotes")]
    job_args = history_args if job_type in (NeighborRepairs, OutlierAlerts) else []
    if job_type is ExtractImport:
        stream = replay_lines(
            read_input(spark, data_dir, "extract_lines"), f"{output}/arrivals"
        )
    else:
        messages_df = read_input(spark, data_dir, "quote_feed").orderBy(
            "sent_at", ascending=False
        )
        stream = replay_feed(messages_df, f"{output}/arrivals")

    class CrashingJob(job_type):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        CrashingJob(spark, output, *job_args).catch_up(stream)
    job = job_type(spark, output, *job_args)
    job.catch_up(stream)
    return job


@pytest.fixture(scope="module")
def restarted(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=len(JOBS)) as pool:
        folders = {
            job_type: str(tmp_path_factory.mktemp(job_type.__name__))
            for job_type in JOBS
        }
        yield {
            job_type: pool.submit(
                run_with_a_crash, spark, job_type, awkward_dir, folder
            )
            for job_type, folder in folders.items()
        }


@pytest.mark.parametrize("job_type", JOBS)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    restarted, awkward_dir, job_type
):
    job = restarted[job_type].result()
    assert_same_table(job.result(), run_sql(JOBS[job_type], awkward_dir))


def test_restarted_streaming_import_matches_batch_import(restarted, awkward_dir):
    job = restarted[ExtractImport].result()
    assert_same_table(
        job.staging.read(), run_sql(ingest.IMPORT_EXTRACT_FILES_SQL, awkward_dir)
    )
    assert_same_table(
        job.quarantine.read(), run_sql(ingest.EXTRACT_REJECTS_SQL, awkward_dir)
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes messages to one file, runs a job and returns its result."""
    input_dir = tmp_path / "arrivals"
    file_counter = count()
    input_dir.mkdir()

    def write_and_process(job, *messages, snapshot=False):
        pq.write_table(
            make_arrow_table(messages, "quote_feed"),
            input_dir / f"{next(file_counter)}.parquet",
        )
        return job.catch_up(read_feed_stream(spark, str(input_dir)), snapshot)

    return write_and_process


def test_each_invalid_message_is_quarantined_once_with_reason(spark, deliver, output):
    invalid_by_reason = {
        "missing_value": make_message(1, "2022-06-08", "2022-06-01", (None, 1, 1)),
        "too_long": make_message(
            2, "2022-06-08", "2022-06-01", 1, currency="EURO".ljust(51)
        ),
        "future_date": make_message(3, "2022-06-08 23:59", "2022-06-09", 1),
        "closed_weekday": make_message(4, "2022-06-08", "2022-06-05", 1),
        "thin_year": make_message(5, "2022-06-08", "2001-12-10", 1),
        "thin_currency": make_message(
            6, "2022-06-08", "2022-06-01", 1, currency=" naira"
        ),
    }
    valid_message = make_message(7, "2022-06-08", "2022-06-08", 1, currency="euros")
    job = feed.CleanFeed(spark, output)
    for _ in range(2):
        clean_df = deliver(
            job, *invalid_by_reason.values(), valid_message, valid_message
        )
        assert collect_sorted_rows(clean_df, "message_id", "currency") == [(7, "EURO")]
    assert collect_sorted_rows(job.quarantine.read(), "message_id", "reason") == list(
        enumerate(invalid_by_reason, 1)
    )


def test_monthly_average_applies_revisions_and_ignores_stale_messages(
    spark, deliver, output
):
    job = feed.MonthlyAverages(spark, output)
    initial_messages = [
        make_message(1, "2022-06-02", "2022-06-01", 10),
        make_message(2, "2022-06-03", "2022-06-02", 20),
    ]
    assert collect_sorted_rows(
        deliver(job, *initial_messages), "observations", "avg_central_rate"
    ) == [(2, 15)]
    later_messages = [
        make_message(3, "2022-06-09", "2022-06-01", 30),
        make_message(4, "2022-06-02", "2022-06-02", 99),
    ]
    assert collect_sorted_rows(
        deliver(job, *initial_messages, *later_messages),
        "observations",
        "avg_central_rate",
    ) == [(2, 25)]


def test_repair_is_recomputed_from_closer_neighbors_and_retracted_on_revision(
    spark, deliver, output
):
    job = NeighborRepairs(
        spark, output, make_dataframe(spark, series([100, 101, 102], "2022-03-01"))
    )

    def deliver_and_collect_repairs(*messages):
        return collect_sorted_rows(deliver(job, *messages), "message_id", CENTRAL)

    outlier = make_message(2, "2022-06-10", "2022-06-10", (100, 1000, 101))
    assert deliver_and_collect_repairs(
        make_message(1, "2022-06-01", "2022-06-01", 100), outlier
    ) == [(2, 550)]
    assert deliver_and_collect_repairs(
        make_message(3, "2022-06-30", "2022-06-30", 104)
    ) == [(2, 102)]
    assert deliver_and_collect_repairs(
        make_message(4, "2022-06-09", "2022-06-09", 102)
    ) == [(2, 103)]
    assert (
        deliver_and_collect_repairs(
            make_message(5, "2022-07-01", "2022-06-10", 101), outlier
        )
        == []
    )


def test_job_resumes_from_snapshot_with_one_row_per_key(spark, deliver, output):
    for day, snapshot in ((1, False), (2, True), (3, False)):
        job = feed.LatestRates(spark, output)
        rate_date = f"2022-06-0{day}"
        latest_rates_df = deliver(
            job, make_message(day, rate_date, rate_date, day), snapshot=snapshot
        )
        assert collect_sorted_rows(latest_rates_df, CENTRAL) == [(day,)]
    assert collect_sorted_rows(job.table.read(), CENTRAL) == [(2,), (3,)]


def test_single_series_batch_reads_only_its_bucket(spark, deliver, output):
    history = [
        row
        for n in range(20)
        for row in series([100, 101, 102], "2022-03-01", source=n)
    ]
    job = NeighborRepairs(spark, output, make_dataframe(spark, history))
    outliers = [
        make_message(n, "2022-06-10", "2022-06-10", (100, 1000, 101), source=n)
        for n in range(20)
    ]
    assert deliver(job, *outliers).count() == 20

    new_message = make_message(
        99, "2022-06-11", "2022-06-11", (100, 104, 102), source=7
    )
    (target_bucket,) = job.days.parts_of(
        make_dataframe(spark, [new_message], "quote_feed")
    )
    data_files = Path(output).glob("*/*/part=*/*.parquet")
    other_bucket_files = [
        path for path in data_files if path.parent.name != f"part={target_bucket}"
    ]
    assert {path.parts[-4] for path in other_bucket_files} == {
        "fences",
        "days",
        "repairs",
    }
    for path in other_bucket_files:
        # Deliberately corrupt the file so that any attempt to read it fails the batch.
        path.write_text("unreadable")
    job.result = lambda: job.summarize(job.table.read([target_bucket])).where(
        "source_id = 7"
    )
    assert collect_sorted_rows(deliver(job, new_message), "message_id", CENTRAL) == [
        (7, 552),
        (99, 552),
    ]


def test_skewed_series_joins_fences_with_aqe_skew_join(spark, output):
    skewed_messages = [
        make_message(n, "2022-06-10", "2022-06-10", (100, 1000 + n, 101))
        for n in range(3000)
    ]
    session, plans = spark.newSession(), []
    for name, value in SKEW_SENSITIVE_CONFIG.items():
        session.conf.set(name, value)

    class PlanCapturingAlerts(OutlierAlerts):
        def _flag(self, batch_df):
            flagged_df = super()._flag(batch_df)
            flagged_df.collect()
            plans.append(get_physical_plan(flagged_df))
            return flagged_df

    job = PlanCapturingAlerts(
        session, output, make_dataframe(session, series([100, 101, 102], "2022-03-01"))
    )
    stream = replay_feed(
        make_dataframe(session, skewed_messages, "quote_feed"),
        f"{output}/arrivals",
        batches=1,
    )
    assert job.catch_up(stream).count() == len(skewed_messages)
    assert "skew=true" in plans[0]


def test_state_store_keys_contain_only_ids(spark, deliver, output):
    oversized_message = make_message(
        1, "2022-06-08", "2022-06-01", 1, currency="x" * 9999
    )
    deliver(feed.CleanFeed(spark, output), oversized_message)
    for operator_id in (0, 1):
        state_df = spark.read.format("statestore").load(
            f"{output}/checkpoint", operatorId=operator_id
        )
        assert set(state_df.select("key.*").columns) <= {"message_id", "_lane"}
