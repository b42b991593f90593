"""Landed files: columns by name, loads split over files, and repeatable refreshes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.plans import jobs, marts
from larkspur.plans.staging import raw_table, stg_bookings
from larkspur.plans.quality import source_freshness
from larkspur.schemas import RAW_BOOKINGS
from larkspur.sources.feeds import read_feed
from larkspur.sources.tables import Warehouse
from larkspur.streaming import jobs as stream_jobs
from larkspur.streaming.jobs import stream_booking_upserts, stream_daily_totals
from larkspur.streaming.ledger import Ledger
from tests.helpers import rows_of, same_bag

TWO = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_landed_loads_are_scored_in_one_pass(spark, small_dir, scratch, monkeypatch):
    passes, score = [], marts.scored_metrics
    monkeypatch.setattr(marts, "scored_metrics", lambda *args, **kwargs: passes.append(1) or score(*args, **kwargs))
    source = f"{scratch}/source"
    read_feed(spark, small_dir, "booking_feed").filter("load_no <= 3").write.parquet(source)
    got = stream_jobs.stream_anomaly_flags(
        spark, Warehouse(spark, f"{scratch}/warehouse"), source, f"{scratch}/checkpoint", Ledger(spark, f"{scratch}/ledger"))
    assert len(passes) == 1
    stored = stg_bookings(raw_table(spark, small_dir, RAW_BOOKINGS, up_to_load=3))
    want = marts.booking_totals(marts.fact_bookings(stored)).select("date", "city", "bookings_total")
    assert same_bag(rows_of(got, want.columns), rows_of(want))


def test_refreshing_twice_changes_no_mart(spark, odd_dir, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    jobs.seed_raw_from_feeds(spark, wh, odd_dir)
    names = ("fact_bookings", "metrics_daily", "dim_worker_history")
    counts = []
    for _ in range(2):
        jobs.refresh_marts(wh)
        counts.append([wh.table(f"marts.{n}").count() for n in names] + [wh.table("marts.metrics_daily").agg(F.sum("bookings_total")).first()[0]])
    assert counts[0] == counts[1]


def test_freshness_does_not_depend_on_the_session_time_zone(spark):
    from datetime import datetime

    table = spark.sql("SELECT TIMESTAMP_NTZ '2026-01-06 03:00:00' AS updated_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = source_freshness({"t": table}, datetime(2026, 1, 7, 3), 8).first()
            assert row["age_minutes"] == 1440
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
