"""Validation and deduplication of feed messages by quote key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.operators.cleaning import normalize_labels
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.validation import get_valid_rows
from ratesieve.schema import QUOTE_KEY

# Messages are ordered by send time; the id is only a tiebreaker.
SEND_ORDER = ("sent_at", "message_id")


def latest_first() -> list[Column]:
    """Return the descending send order, so a revision sorts before the message it revises."""
    return [F.desc(name) for name in SEND_ORDER]


def get_valid_messages(feed_df: DataFrame) -> DataFrame:
    """Return batch or streaming messages that match the quote schema, with normalised labels."""
    return normalize_labels(get_valid_rows(feed_df))


def get_earliest_messages(feed_df: DataFrame) -> DataFrame:
    """Return the earliest valid message for each source, currency and day."""
    return keep_first(get_valid_messages(feed_df), QUOTE_KEY, SEND_ORDER)


def get_latest_messages(feed_df: DataFrame) -> DataFrame:
    """Return the latest valid message for each source, currency and day."""
    return keep_first(get_valid_messages(feed_df), QUOTE_KEY, latest_first())
