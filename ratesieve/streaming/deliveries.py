"""Deduplication of redelivered messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_messages(stream: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, emitting each message in the batch where it first arrives.

    Only IDs are kept in state, regardless of message size. Messages are first deduplicated within
    each input partition, so the duplicates of a hot key are never all shuffled to one task.
    """
    salted = stream.withColumn("_lane", F.spark_partition_id())
    partially_deduplicated = salted.dropDuplicates(["message_id", "_lane"]).drop(
        "_lane"
    )
    return partially_deduplicated.dropDuplicates(["message_id"])
