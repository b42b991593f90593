"""Staffing, alert outcomes, withdrawn loads, weather revisions, changing files and stopped streams."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from larkspur.operators.history import snapshot_step
from larkspur.plans import jobs
from larkspur.plans.quality import payload_revision_drift
from larkspur.plans.staffing import staffing_peaks_daily
from larkspur.plans.staging import raw_table
from larkspur.plans.weekly import build_anomaly_alert_outcomes
from larkspur.schemas import RAW_BOOKINGS, RAW_CUSTOMERS
from larkspur.sources.feeds import feed_rows
from larkspur.sources.tables import ForeignTable, Warehouse
from tests import sequential
from tests.helpers import rows_of, same_bag

DAY = dt.datetime(2025, 3, 1)
HISTORY = "worker_id string, city string, is_active boolean, valid_from timestamp_ntz, valid_to timestamp_ntz"


def at(hours, minutes=0):
    return DAY + dt.timedelta(hours=hours, minutes=minutes)


def test_peak_of_three_overlapping_jobs(spark):
    jobs_run = [("a", at(9), at(11)), ("a", at(10), at(12)), ("a", at(11), at(13)), ("b", at(23), at(25)), (None, at(1), at(2)), ("b", at(5), at(5))]
    fact = spark.createDataFrame(jobs_run, "city string, assigned_at timestamp_ntz, completed_at timestamp_ntz")
    history = spark.createDataFrame([("w1", "a", True, at(0), at(10)), ("w1 ", "a", True, at(8), None), ("w2", "a", True, at(11), None),
                                     ("w3", "a", False, at(0), None), ("w4", "b", True, None, None)], HISTORY)
    got = {(r.date.day, r.city): tuple(r)[2:] for r in staffing_peaks_daily(fact, history).collect()}
    assert got == {(1, "a"): (2, at(10), 1), (1, "b"): (1, at(23), 0), (2, "b"): (1, at(24), 0)}


def test_peaks_equal_counting_every_quarter_hour(spark):
    draw = random.Random(1)
    quarter = lambda most: at(0, 15 * draw.randrange(most))
    runs = [(draw.choice("ab"), start, start + dt.timedelta(minutes=15 * draw.randrange(200))) for start in (quarter(400) for _ in range(80))]
    versions = [(f"w{draw.randrange(6)}" + " " * draw.randrange(2), draw.choice("ab"), draw.random() < 0.8, start,
                 draw.choice([None, start + dt.timedelta(minutes=15 * draw.randrange(300))])) for start in (quarter(500) for _ in range(40))]
    want = {}
    for i in range(800):
        moment = at(0, 15 * i)
        for city in "ab":
            n = sum(c == city and s <= moment < e for c, s, e in runs)
            if n > want.get((moment.date(), city), (0,))[0]:
                there = {w.strip() for w, c, active, s, e in versions if active and c == city and s <= moment and (e is None or moment < e)}
                want[moment.date(), city] = (n, moment, len(there))
    got = staffing_peaks_daily(spark.createDataFrame(runs, "city string, assigned_at timestamp_ntz, completed_at timestamp_ntz"),
                               spark.createDataFrame(versions, HISTORY)).collect()
    assert {(r.date, r.city): tuple(r)[2:] for r in got} == want


def flags(counts):
    """City-days whose total lies three deviations from the mean of the city's 30 rows before."""
    series, out = defaultdict(list), set()
    for (day, city), (total, *_) in sorted(counts.items(), key=lambda x: x[0][0]):
        before = series[city][-30:]
        if len(before) > 1 and statistics.stdev(before) > 0 and abs(total - statistics.fmean(before)) / statistics.stdev(before) >= 3:
            out.add((day, city))
        series[city].append(total)
    return out


def test_alert_outcomes_equal_a_rebuild_after_every_load(spark, small_dir):
    rows = [r.asDict() for r in feed_rows(spark, small_dir, RAW_BOOKINGS).collect()]
    after = sequential.counts_after_each_load(rows, RAW_BOOKINGS.columns)
    landed = {r["load_no"]: r["landed_at"].date() for r in rows}
    want, last = {}, max(after)
    final, final_flags = after[last], flags(after[last])
    for n in sorted(after):
        for key in flags(after[n]):
            if key[0] >= landed[n] - dt.timedelta(days=7) and key not in want:
                want[key] = ("confirmed" if key in final_flags else "withdrawn", n, after[n][key][0], final.get(key, [0])[0])
    for key in final_flags - set(want):
        want[key] = ("missed", None, None, final[key][0])
    got = build_anomaly_alert_outcomes(spark, small_dir).collect()
    assert {(r.date, r.city): tuple(r)[2:] for r in got} == want and len({w[0] for w in want.values()}) > 1


def test_withdrawn_load_equals_applying_the_others(spark, small_dir):
    wh = Warehouse.fresh(spark)
    got = {(r.table_name, r.record_id): r.change for r in jobs.withdraw_load(spark, wh, small_dir, 26).collect()}
    rows = [r.asDict() for r in feed_rows(spark, small_dir, RAW_BOOKINGS).collect()]
    stage = lambda kept: {r["booking_id"]: r for r in sequential.staged(
        sequential.replay(kept, "booking_id", RAW_BOOKINGS.columns), RAW_BOOKINGS.columns)}
    before, after = stage(rows), stage([r for r in rows if r["load_no"] != 26])
    want = {k: "changed" if k in after else "gone" for k, r in before.items() if after.get(k) != r}
    assert {k: v for (table, k), v in got.items() if table == "fact_bookings"} == want and set(want.values()) == {"changed", "gone"}
    assert not set(after) - set(before)
    stored = raw_table(spark, small_dir, RAW_CUSTOMERS, without_load=26)
    assert same_bag(rows_of(wh.table("raw.customers")), rows_of(stored))


def test_weather_revisions_follow_the_fetches(spark):
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [("a", day, 1, at(1), 0, 30.0, 1.0, None, 5.0), ("a", day, 2, at(2), 0, None, 2.0, None, 5.0), ("a", day, 4, at(3), 0, 30.25, 1.0, 3.0, None),
            ("a", day, 3, at(3), 0, 30.5, None, None, None), ("A", other, 5, at(3), 1, 1.0, 2.0, None, 1.0), ("A", other, 5, at(3), 0, 3.0, 2.0, None, 1.0),
            ("a", None, 5, at(3), 0, 3.0, 2.0, None, 1.0)]
    schema = ("city string, date date, fetch_id long, fetched_at timestamp_ntz, position int, temp_max double, temp_min double, "
              "precipitation double, windspeed_max double")
    for order in (rows, rows[::-1]):
        got = {r.city: tuple(r)[1:] for r in payload_revision_drift(spark.createDataFrame(order, schema).repartition(3)).collect()}
        assert got == {"a": (day, 4, at(1), at(3), 0.25, 0.0, None, 0.0), "A": (other, 1, at(3), at(3), -2.0, 0.0, None, 0.0)}


def test_reports_leave_stored_tables_alone(spark, small_dir):
    stored = Warehouse(spark)
    stored.ensure_raw_tables()
    stored.replace(raw_table(spark, small_dir, RAW_BOOKINGS).limit(3), "raw.bookings")
    report = Warehouse.fresh(spark)
    report.ensure_raw_tables()
    report.replace(raw_table(spark, small_dir, RAW_BOOKINGS), "raw.bookings")
    later = Warehouse(spark)
    later.ensure_raw_tables()
    assert later.table("raw.bookings").count() == 3 and report.table("raw.bookings").count() > 3


def test_a_table_of_another_root_is_never_replaced(spark, scratch):
    wh = Warehouse(spark)
    wh.ensure_namespaces()
    name = f"ops.foreign_{random.randrange(10**9)}"
    spark.range(2).write.parquet(f"{scratch}/elsewhere")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{scratch}/elsewhere'")
    for use in (lambda: wh.ensure_table(name, "id long"), lambda: wh.replace(spark.range(3), name)):
        with pytest.raises(ForeignTable):
            use()
    assert spark.table(name).count() == 2


def test_snapshots_send_no_table_through_the_driver(spark):
    workers = spark.sql("SELECT * FROM VALUES ('W1', TIMESTAMP_NTZ '2025-01-01 00:00:00'), ('W3', NULL) AS t(worker_id, updated_at)")
    later = spark.sql("SELECT * FROM VALUES ('W1', TIMESTAMP_NTZ '2025-02-01 00:00:00'), ('W2', NULL) AS t(worker_id, updated_at)")
    history = snapshot_step(snapshot_step(None, workers, ["worker_id"]), later, ["worker_id"])
    assert "Broadcast" not in history._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.worker_id, r.valid_to is None) for r in history.collect()) == [("W1", False), ("W1", True), ("W2", True), ("W3", True)]
