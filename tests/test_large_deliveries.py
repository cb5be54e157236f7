"""Test that batches with too many keys to broadcast still avoid shuffling the stored table."""

from collections import Counter
from datetime import datetime

import pytest

from ratesieve.operators.skew import Lookup
from ratesieve.plans.history import RevisionHistory
from tests.builders import make_dataframe, make_rates, series
from tests.comparison import collect_sorted_rows
from tests.stage_metrics import count_shuffled_rows, make_low_broadcast_limit_session


@pytest.mark.parametrize("how", ["semi", "anti", "left"])
@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_sparse_join_matches_regular_join(spark, how, kind):
    session = make_low_broadcast_limit_session(spark)
    df = make_dataframe(
        session, [(key,) for key in [None, *range(2000)] * 2], f"key {kind}"
    )
    lookup_df = make_dataframe(
        session, [(key, 1) for key in (None, 0, *range(0, 3000, 9))], "key int, n int"
    )
    lookup = Lookup(lookup_df, ["key"], is_stored=True)
    assert not lookup.is_broadcast
    actual = lookup.join_sparse(df, how)
    expected = lookup.join(df, how)
    assert (actual.dtypes, Counter(actual.collect())) == (
        expected.dtypes,
        Counter(expected.collect()),
    )


def test_history_is_shuffled_on_initial_load_but_not_on_merge(spark, output):
    session, quotes = make_low_broadcast_limit_session(spark), []
    for source in range(100):
        quotes += series([100] * 200, first_id=len(quotes), source=source)
    feed = [
        (row[0], datetime(2022, 6, 1), *row[1:6], *make_rates(7))
        for row in quotes[::100]
    ]
    history = RevisionHistory(session, output)
    assert (
        20000
        <= count_shuffled_rows(
            session, lambda: history.start(make_dataframe(session, quotes))
        )
        < 21000
    )
    assert (
        count_shuffled_rows(
            session, lambda: history.merge(make_dataframe(session, feed, "quote_feed"))
        )
        < 6000
    )
    assert collect_sorted_rows(
        history.versions.read().groupBy("version_no").count()
    ) == [(1, 20000), (2, 200)]
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
