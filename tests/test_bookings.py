"""Versions of bookings, jobs at the same time, and copies of tables kept after each load."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from larkspur.operators.timeline import FROM, TO
from larkspur.plans import jobs, marts, weekly
from larkspur.plans.bookings import anomaly_drivers, booking_history, double_booked_jobs, match_unassigned_bookings
from larkspur.plans.staging import raw_table
from larkspur.schemas import RAW_BOOKINGS, RAW_WORKERS

DAY = datetime(2025, 3, 1)
JOB = "worker_id string, booking_id string, city string, assigned_at timestamp_ntz, completed_at timestamp_ntz"


def at(hour: float) -> datetime:
    return DAY + timedelta(hours=hour)


def test_jobs_that_only_touch_do_not_clash(spark):
    hours = {"a": (9, 11), "b": (10, 12), "c": (11, 13), "d": (13, 14)}
    rows = [("w", name, "X", at(start), at(end)) for name, (start, end) in hours.items()]
    rows += [(None, "e", "X", at(9), at(12)), ("w", None, "X", at(9), at(12)), ("w", "f", "X", at(10), at(10)), ("v", "g", "X", at(9), None)]
    got = {r.booking_id: r.clashes for r in double_booked_jobs(spark.createDataFrame(rows, JOB)).collect()}
    assert got == {"a": 1, "b": 2, "c": 1}


def test_clashes_equal_a_count_of_all_pairs(spark):
    draw = random.Random(3)
    rows = []
    for i in range(300):
        start = draw.randrange(0, 200)
        rows.append((f"w{draw.randrange(4)}", f"b{i}", None, at(start), at(start + draw.choice([1, 2, 5, 24, 60]))))
    want = {a[1]: sum(a[0] == b[0] and a is not b and a[3] < b[4] and b[3] < a[4] for b in rows) for a in rows}
    got = {r.booking_id: r.clashes for r in double_booked_jobs(spark.createDataFrame(rows, JOB)).collect()}
    assert got == {name: n for name, n in want.items() if n}


def test_booking_history_joins_equal_versions_and_takes_corrections(spark):
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in RAW_BOOKINGS.schema.fields]
    position = RAW_BOOKINGS.columns.index

    def row(booking, status, hour, load, city="X"):
        values = [None] * len(columns)
        for name, value in (("booking_id", booking), ("status", status), ("city", city), ("updated_at", hour and at(hour))):
            values[position(name)] = value
        return (*values, load)

    landed = [
        row("B1", "completed", 12, 1), row(" B1", "Pending", 10, 2), row("B1 ", "pending", 10.5, 3), row("B1", "pending", 10, 1, "wrong"),
        row("B2", None, 9, 1), row("B2", None, 9, 1), row("B2", None, None, 2), row(None, "pending", 9, 1),
    ]
    history = booking_history(spark.createDataFrame(landed, ", ".join([*columns, "load_no int"])))
    got = sorted(tuple(r) for r in history.select("booking_id", "valid_from", "valid_to", "status", "city").collect())
    assert got == [("B1", at(10), at(12), "pending", "X"), ("B1", at(12), None, "completed", "X"), ("B2", at(9), None, None, "X")]


def test_stored_snapshots_close_versions_with_their_load(spark):
    """The made-up worker changes in loads 2 and 4; a snapshot after load 3 knows only the first change."""
    opened = spark.createDataFrame([("w", 1, 2, 1, 2), ("w", 2, 4, 2, 4), ("w", 4, None, 4, None)], f"id string, since int, until int, {FROM} int, {FROM}_next int")
    states = jobs.versions_by_load(opened, "until")
    after = lambda n: sorted(tuple(r) for r in states.filter(f"{FROM} <= {n} and ({TO} is null or {TO} > {n})").select("since", "until").collect())
    assert after(1) == [(1, None)]
    assert after(3) == [(1, 2), (2, None)]
    assert after(4) == [(1, 2), (2, 4), (4, None)]


def test_check_trend_adds_up_and_knows_table_sizes(spark, small_dir):
    rows = weekly.build_weekly_check_trend(spark, small_dir).collect()
    by_check = {}
    for r in sorted(rows, key=lambda r: r.load_no):
        by_check.setdefault((r.table_name, r.column_name, r.check_kind), []).append(r)
    assert len(by_check) == 22 and {len(v) for v in by_check.values()} == {53}
    for trend in by_check.values():
        assert trend[0].change is None
        assert trend[0].failures + sum(r.change for r in trend[1:]) == trend[-1].failures
    for n in (1, 20, 53):
        size = raw_table(spark, small_dir, RAW_WORKERS, up_to_load=n).count()
        assert {r.table_rows for r in rows if r.table_name == RAW_WORKERS.name and r.load_no == n} == {size}


def test_waiting_bookings_get_idle_workers_in_order(spark):
    fact = spark.createDataFrame([
        ("b2", None, "X", "pending", at(9), None), ("b1", None, "X", "pending", at(10), None), ("b3", None, "X", "pending", at(11), None),
        ("b4", None, "Y", "pending", at(9), None), ("b5", None, None, "pending", at(9), None), ("b6", None, "X", "canceled", at(9), None),
        ("b7", "w1", "X", "completed", at(8), at(8)),
    ], "booking_id string, worker_id string, city string, status string, requested_at timestamp_ntz, assigned_at timestamp_ntz",
    ).selectExpr("*", "to_date(requested_at) as requested_date")
    # w1 has a job, w4 is not active, w5 comes during the day, w6 has moved away, and w3 is stored with a space
    history = spark.createDataFrame([
        ("w1", "a", "X", True, at(-99), None), ("w2", "a", "X", True, at(-99), None), ("w3 ", "a", "X", True, at(0), None),
        ("w4", "a", "X", False, at(-99), None), ("w5", "a", "X", True, at(1), None), ("w6", "a", "X", True, at(-99), at(-9)),
        ("w6", "a", "Z", True, at(-9), None),
    ], "worker_id string, worker_type string, city string, is_active boolean, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r.booking_id: r.worker_id for r in match_unassigned_bookings(fact, history).collect()}
    assert got == {"b2": "w2", "b1": "w3", "b3": None, "b4": None}
    assert match_unassigned_bookings(fact.filter("false"), history).collect() == []


def test_drivers_add_up_to_the_unusual_days(spark, small_dir):
    fact = marts.fact_from_feeds(spark, small_dir).checkpoint()
    flagged = {(r.date, r.city): r for r in marts.scored_metrics(marts.booking_totals(fact)).filter("is_anomaly").collect()}
    sums = {}
    for r in anomaly_drivers(fact).collect():
        assert r.excess == r.bookings - r.usual
        total = sums.setdefault((r.date, r.city, r.dimension), [0, 0.0])
        total[0] += r.bookings
        total[1] += r.usual
    assert flagged and set(sums) == {(*day, dimension) for day in flagged for dimension in ("channel", "customer_id")}
    for (date, city, _), (bookings, usual) in sums.items():
        assert bookings == flagged[date, city].bookings_total
        assert usual == pytest.approx(flagged[date, city].ma30)
