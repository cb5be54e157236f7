"""Test shuffle volume for an upsert with too many keys to broadcast."""

from collections import Counter
from datetime import datetime

from ratesieve.queries.maintenance import upsert_feed_quotes
from tests.builders import make_message, make_rates, series, write_inputs
from tests.stage_metrics import count_shuffled_rows, make_low_broadcast_limit_session


def test_merge_target_is_shuffled_only_on_initial_write(spark, tmp_path):
    session, quotes, change_counts = (
        make_low_broadcast_limit_session(spark),
        [],
        Counter(),
    )
    for source in range(100):
        quotes += series([100] * 200, first_id=len(quotes), source=source)
    feed = [
        (row[0], datetime(2022, 6, 1), *row[1:6], *make_rates(7))
        for row in quotes[::100]
    ]
    feed.append(make_message(-1, "2022-06-01", "2022-06-01", 8))
    data_dir = write_inputs(tmp_path, rate_quotes=quotes, quote_feed=feed)

    def merge():
        merged = upsert_feed_quotes(session, data_dir).collect()
        change_counts.update((row.change_kind, row.central_rate) for row in merged)

    assert 20000 <= count_shuffled_rows(session, merge) < 26000
    assert change_counts == {
        ("unchanged", 100): 19800,
        ("updated", 7): 200,
        ("inserted", 8): 1,
    }
