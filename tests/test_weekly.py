"""Tables as of every load: the interval timeline against the load-by-load model."""

from __future__ import annotations

from pyspark.sql import functions as F

from larkspur.operators.timeline import expand_loads
from larkspur.plans import marts, weekly
from larkspur.schemas import RAW_BOOKINGS
from larkspur.sources.feeds import feed_rows
from tests import sequential


def test_daily_counts_after_every_load(spark, small_dir):
    feed = feed_rows(spark, small_dir, RAW_BOOKINGS)
    records = [r.asDict() for r in feed.collect()]
    want = sequential.counts_after_each_load(records, RAW_BOOKINGS.columns)
    totals = weekly.daily_totals_timeline(spark, small_dir)
    per = expand_loads(totals.filter("bookings_total > 0"), list(want))
    got: dict = {}
    for r in per.collect():
        got.setdefault(r.load_no, {})[(r.date, r.city)] = [r.bookings_total, r.bookings_completed, r.bookings_canceled]
    assert got == {k: v for k, v in want.items() if v}


def test_restatements_after_every_load(spark, small_dir):
    feed = feed_rows(spark, small_dir, RAW_BOOKINGS)
    records = [r.asDict() for r in feed.collect()]
    counts = sequential.counts_after_each_load(records, RAW_BOOKINGS.columns)
    loads = sorted(counts)
    want = set()
    for prev, k in zip(loads, loads[1:]):
        for g, old in counts[prev].items():
            new = counts[k].get(g, [0, 0, 0])
            if new != old:
                want.add((k, *g, old[0], new[0], old[1], new[1], old[2], new[2]))
    got = {tuple(r) for r in weekly.build_metrics_restatements(spark, small_dir).collect()}
    assert got == want


def test_last_digest_matches_the_final_marts(spark, small_dir):
    calendar = weekly.calendar_of(spark, small_dir)
    last_load, landed = calendar[-1]
    digests = weekly.build_weekly_anomaly_digests(spark, small_dir)
    assert digests.count() == len(calendar)
    from larkspur.plans.alerts import anomaly_digest
    from larkspur.plans.staging import raw_weather

    metrics = marts.metrics_daily(marts.fact_from_feeds(spark, small_dir),
                                  raw_weather(spark, small_dir, fetched_before=landed))
    want = anomaly_digest(marts.anomalies_daily(metrics), landed.date(), 7).first().digest
    got = digests.filter(F.col("load_no") == last_load).first().digest
    assert got == want


def test_check_report_after_each_load_matches_a_rebuild(spark, small_dir):
    from larkspur.plans.quality import data_check_report, model_tables

    report = weekly.weekly_check_report(weekly.checked_timelines(spark, small_dir), range(1, 54)).collect()
    loads = sorted({r.load_no for r in report})
    for k in (loads[0], loads[len(loads) // 2], loads[-1]):
        got = {(r.table_name, r.column_name, r.check_kind): r.failures for r in report if r.load_no == k}
        want = {(r.table_name, r.column_name, r.check_kind): r.failures
                for r in data_check_report(model_tables(spark, small_dir, up_to_load=k)).collect()}
        assert got == want, k


def test_digests_at_earlier_loads_match_a_rebuild(spark, odd_dir):
    from larkspur.plans.alerts import anomaly_digest
    from larkspur.plans.staging import raw_weather

    calendar = weekly.calendar_of(spark, odd_dir)
    digests = {r.load_no: r.digest for r in weekly.build_weekly_anomaly_digests(spark, odd_dir).collect()}
    for k, landed in (calendar[len(calendar) // 3], calendar[(2 * len(calendar)) // 3]):
        metrics = marts.metrics_daily(marts.fact_from_feeds(spark, odd_dir, up_to_load=k),
                                      raw_weather(spark, odd_dir, fetched_before=landed))
        want = anomaly_digest(marts.anomalies_daily(metrics), landed.date(), 7).first().digest
        assert digests[k] == want, k
    assert any(d.startswith("Anomalies detected:") for d in digests.values())
