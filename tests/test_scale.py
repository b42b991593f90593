"""What keeps jobs in proportion to their input: joins, tables stored once, shared rows."""

from __future__ import annotations

import datetime as dt
import random

from larkspur.operators import timeline
from larkspur.operators.merge import upsert
from larkspur.operators.timeline import replay_timeline
from larkspur.plans import analytics, bookings, marts, models, weekly
from larkspur.schemas import RAW_BOOKINGS
from larkspur.sources.feeds import feed_rows
from tests.helpers import rows_of, same_bag


def test_idle_workers_are_never_sent_through_the_driver(spark, small_dir, capsys):
    history = marts.dim_worker_history(marts.worker_snapshot(spark, small_dir))
    matched = bookings.match_unassigned_bookings(marts.fact_from_feeds(spark, small_dir), history)
    matched.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_correlation_of_a_city_with_steady_weather(spark):
    day = lambda i: dt.date(2025, 1, 1 + i)
    rows = [("a", day(i), 10 + i, 0.0, 20.0 - i, 5.0 + i % 2) for i in range(4)] + [("b", day(i), 7, 1.0 * i, None, 3.0) for i in range(4)]
    metrics = spark.createDataFrame(rows, "city string, date date, bookings_total long, precipitation double, temp_max double, windspeed_max double")
    got = {r[0]: tuple(r)[1:] for r in map(tuple, rows_of(analytics.weather_booking_correlation(metrics)))}
    assert got == {"a": (4.0, None, -1.0, 0.447214), "b": (4.0, None, None, None)}


def test_risk_model_reads_stored_features(spark, small_dir, monkeypatch):
    seen, fit = [], models.fit_risk_model
    monkeypatch.setattr(models, "fit_risk_model", lambda train: seen.append(train) or fit(train))
    models.build_cancellation_risk_scores(spark, small_dir)
    assert seen and all("_feed.parquet" not in f for f in seen[0].inputFiles())


def test_forecast_reads_stored_metrics(spark, small_dir, monkeypatch):
    monkeypatch.setattr(models, "demand_forecast", lambda metrics: metrics)
    metrics = models.build_demand_forecast_by_city(spark, small_dir)
    assert all("_feed.parquet" not in f for f in metrics.inputFiles())


def test_checked_tables_are_stored_as_files(spark, small_dir):
    assert all(t.inputFiles() for t in weekly.checked_timelines(spark, small_dir).values())


def test_loads_that_lack_a_column_equal_one_upsert_each(spark):
    """Made-up rows: late and repeated versions, and loads 2, 3 and 6 without ``b``."""
    draw = random.Random(7)
    schema, lacking = "k string, a int, b int, updated_at int", (2, 3, 6)
    some = lambda n: draw.choice([None, *range(n)])
    rows = [(f"k{draw.randrange(30)}", some(9), None if n in lacking else some(9), some(6), n) for n in range(1, 8) for _ in range(40)]
    feed = spark.createDataFrame(rows, f"{schema}, load_no int")
    table = spark.createDataFrame([], schema)
    for n in range(1, 8):
        batch = feed.filter(f"load_no = {n}").drop("load_no", *(["b"] if n in lacking else []))
        table = upsert(table, batch, ["k"]).localCheckpoint()
    states = replay_timeline(feed, ["k", "a", "b", "updated_at"], ["k"], lacking={"b": lacking})
    assert same_bag(rows_of(states.filter("_to is null").drop("_from", "_to")), rows_of(table))


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_weekly_loads_are_replayed_with_one_shuffle(spark, small_dir):
    assert shuffles(replay_timeline(feed_rows(spark, small_dir, RAW_BOOKINGS), RAW_BOOKINGS.columns, RAW_BOOKINGS.keys)) == 1


def test_staged_bookings_after_each_load_need_no_further_shuffle(spark, small_dir):
    """One for the bookings with an id, one for the few without."""
    assert shuffles(weekly.staged_bookings_timeline(feed_rows(spark, small_dir, RAW_BOOKINGS))) == 2


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    """Twelve tasks for 1,200 rows that a task may have a hundred of; there are so few that Spark would use one."""
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 100, raising=False)
    feed = spark.range(1200).selectExpr("concat('k', id) k", "1 a", "1 updated_at", "1 load_no")
    states = replay_timeline(feed, ["k", "a", "updated_at"], ["k"])
    assert states.filter("k is not null").selectExpr("spark_partition_id() p").distinct().count() == 12


def test_weekly_loads_are_replayed_with_one_sort(spark, small_dir):
    states = replay_timeline(feed_rows(spark, small_dir, RAW_BOOKINGS), RAW_BOOKINGS.columns, RAW_BOOKINGS.keys)
    assert states._jdf.queryExecution().executedPlan().toString().count("- Sort [") == 1


def test_repeated_values_after_each_load_are_found_with_one_shuffle(spark):
    rows = spark.createDataFrame([("a", 1, 3), ("a", 2, None), ("b", 1, None), (None, 1, None), (None, 1, None)], "k string, _from int, _to int")
    events = timeline.unique_events(rows, "k")
    assert shuffles(events) == 1
    assert {(n, r[0]) for n in (1, 2, 3) for r in events.filter(f"_k <= {n}").selectExpr("coalesce(sum(_d), 0)").collect()} == {(1, 0), (2, 1), (3, 0)}
