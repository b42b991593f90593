"""The one-pass replay of weekly loads equals applying the loads one at a time."""

from __future__ import annotations

import pytest

from larkspur.operators.history import history_from_loads
from larkspur.operators.replay import replay_loads
from larkspur.schemas import RAW_BOOKINGS, RAW_CUSTOMERS, RAW_WORKERS
from larkspur.sources.feeds import feed_rows
from tests import sequential
from tests.helpers import dict_rows, rows_of, same_bag


@pytest.mark.parametrize("table", [RAW_CUSTOMERS, RAW_WORKERS, RAW_BOOKINGS], ids=lambda t: t.name)
@pytest.mark.parametrize("guarded", [True, False])
def test_replay_matches_sequential_loads(spark, odd_dir, table, guarded):
    feed = feed_rows(spark, odd_dir, table)
    key = table.keys[0]
    got = replay_loads(feed, table.columns, table.keys, table.version, guarded=guarded)
    records = [r.asDict() for r in feed.collect()]
    want = sequential.replay(records, key, table.columns, table.version, guarded)
    assert same_bag(rows_of(got, table.columns), dict_rows(want, table.columns))


def test_history_matches_sequential_snapshots(spark, odd_dir):
    feed = feed_rows(spark, odd_dir, RAW_WORKERS)
    cols = [*RAW_WORKERS.columns, "valid_from", "valid_to"]
    got = history_from_loads(feed, RAW_WORKERS.columns, ["worker_id"])
    records = [r.asDict() for r in feed.collect()]
    want = sequential.snapshots(records, "worker_id", RAW_WORKERS.columns)
    assert same_bag(rows_of(got, cols), dict_rows(want, cols))
