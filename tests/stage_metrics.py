"""Helpers for measuring the input and shuffle metrics of Spark jobs."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from ratesieve.session import MAX_BROADCAST_BYTES


def make_low_broadcast_limit_session(spark: SparkSession) -> SparkSession:
    """Create a session whose broadcast limit is too low for a few hundred keys."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total bytes its jobs read from files."""
    return sum(stage.inputBytes() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
