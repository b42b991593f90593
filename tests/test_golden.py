"""Golden cases for the upsert, staging, history, minutes, rates, anomalies, payload
triage, checks and alert rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larkspur.functions import minutes_between, percent
from larkspur.operators.asof import match_versions
from larkspur.operators.checks import check_report
from larkspur.operators.history import snapshot_step
from larkspur.operators.merge import conform_batch, incremental_merge, upsert
from larkspur.plans import alerts, marts, staging
from larkspur.schemas import Check, RAW_BOOKINGS
from larkspur.sources.tables import Warehouse
from larkspur.sources.weather import NoUsablePayload, decode_payloads, require_usable, triage_payloads

T = dt.datetime


def h(hour, minute=0, second=0, day=1):
    return T(2024, 1, day, hour, minute, second)


def test_guarded_and_overwrite_upsert(spark):
    ddl = "k string, v string, updated_at timestamp_ntz"
    target = spark.createDataFrame(
        [("1", "a", h(10)), ("2", "b", h(10)), ("3", "c", h(10)), ("4", "d", None),
         ("5", "e", h(10)), ("6", "f", h(10)), ("8", "h", h(10)), (None, "i", h(10))], ddl)
    batch = spark.createDataFrame(
        [("1", "A", h(11)), ("2", "B", h(10)), ("3", "C", h(9)), ("4", "D", h(11)),
         ("5", "E", None), ("7", "G", h(8)), ("8", None, h(11)), (None, "I", h(11))], ddl)
    guarded = {(r.k, r.v, r.updated_at) for r in upsert(target, batch, ["k"]).collect()}
    assert guarded == {
        ("1", "A", h(11)), ("2", "B", h(10)), ("3", "c", h(10)), ("4", "d", None), ("5", "e", h(10)),
        ("6", "f", h(10)), ("7", "G", h(8)), ("8", None, h(11)), (None, "i", h(10)), (None, "I", h(11)),
    }
    over = {(r.k, r.v, r.updated_at) for r in upsert(target, batch, ["k"], guarded=False).collect()}
    assert over == {
        ("1", "A", h(11)), ("2", "B", h(10)), ("3", "C", h(9)), ("4", "D", h(11)), ("5", "E", None),
        ("6", "f", h(10)), ("7", "G", h(8)), ("8", None, h(11)), (None, "i", h(10)), (None, "I", h(11)),
    }


def test_upsert_repeated_batch_key_uses_the_winner_and_inserts_every_new_copy(spark):
    ddl = "k string, v string, updated_at timestamp_ntz"
    target = spark.createDataFrame([("1", "a", h(10)), ("1", "a2", h(12))], ddl)
    batch = spark.createDataFrame([("1", "x", h(11)), ("1", "y", h(11)), ("2", "p", h(1)), ("2", "q", h(2))], ddl)
    got = sorted((r.k, r.v) for r in upsert(target, batch, ["k"]).collect())
    assert got == [("1", "a2"), ("1", "x"), ("2", "p"), ("2", "q")]


def test_insert_only_and_partial_columns(spark):
    ddl = "k string, name string, email string, updated_at timestamp_ntz"
    target = spark.createDataFrame([("1", "Ann", "a@x", h(10))], ddl)
    keys_only = spark.createDataFrame([("1",), ("2",)], "k string")
    got = {(r.k, r.name, r.email) for r in upsert(target, keys_only, ["k"]).collect()}
    assert got == {("1", "Ann", "a@x"), ("2", None, None)}
    partial = spark.createDataFrame([("1", "b@x", h(11)), ("3", "c@x", h(11))], "k string, email string, updated_at timestamp_ntz")
    got = {(r.k, r.name, r.email) for r in upsert(target, partial, ["k"]).collect()}
    assert got == {("1", "Ann", "b@x"), ("3", None, "c@x")}


def test_incremental_merge_keeps_stored_rows_and_adds_null_keys_again(spark):
    ddl = "booking_id string, v int"
    stored = spark.createDataFrame([("B1", 1), ("B2", 2), (None, 0)], ddl)
    model = spark.createDataFrame([("B1", 10), ("B3", 3), (None, 5)], ddl)
    got = sorted(incremental_merge(stored, model, "booking_id").collect(), key=lambda r: (str(r[0]), r[1]))
    assert [tuple(r) for r in got] == [("B1", 10), ("B2", 2), ("B3", 3), (None, 0), (None, 5)]


def test_staging_keeps_the_newest_trimmed_row(spark):
    cols = RAW_BOOKINGS.columns
    base = {c: None for c in cols}
    rows = [dict(base, booking_id="B1", status="pending", updated_at=h(10)),
            dict(base, booking_id=" B1 ", status="COMPLETED", updated_at=h(11)),
            dict(base, booking_id="B1", status="canceled", updated_at=None)]
    raw = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], RAW_BOOKINGS.schema)
    got = staging.stg_bookings(raw).collect()
    assert [(r.booking_id, r.status, r.updated_at) for r in got] == [("B1", "completed", h(11))]


def test_snapshot_history_rules(spark):
    ddl = "worker_id string, city string, updated_at timestamp_ntz"
    d = lambda day: T(2024, 1, day)
    history = None
    for city, when in [("Dubai", d(1)), ("Sharjah", d(5)), ("Abu Dhabi", d(5)), ("Dubai", d(3)), ("Sharjah", d(9))]:
        table = spark.createDataFrame([("W1", city, when)], ddl)
        history = snapshot_step(history, table, ["worker_id"])
        history = spark.createDataFrame(history.collect(), history.schema)
    empty = spark.createDataFrame([], ddl)
    history = snapshot_step(history, empty, ["worker_id"])
    got = sorted((r.city, r.valid_from, r.valid_to) for r in history.collect())
    assert got == [("Dubai", d(1), d(5)), ("Sharjah", d(5), d(9)), ("Sharjah", d(9), None)]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_minutes_count_boundaries_in_any_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = [(h(10, 0, 59), h(10, 1, 0), 1), (h(10, 1, 0), h(10, 0, 59), -1), (h(10), h(10, 0, 59), 0),
                (h(10), None, None), (T(2024, 3, 10, 1, 59, 59), T(2024, 3, 10, 2, 30), 31)]
        df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz, want long")
        got = df.select(minutes_between("s", "e").alias("m"), "want").collect()
        assert all(r.m == r.want for r in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rates_round_half_up(spark):
    df = spark.createDataFrame([(1, 32), (2, 3), (0, 5), (0, 0)], "a long, b long")
    got = [r.p for r in df.select(percent("a", "b").alias("p")).collect()]
    assert got == [Decimal("3.13"), Decimal("66.67"), Decimal("0.00"), None]


@pytest.mark.parametrize(
    "totals, ma, sd, z, flag",
    [([1], None, None, 0.0, False), ([1, 2], 1.0, None, 0.0, False), ([1, 2, 3, 5], 2.0, 1.0, 3.0, True),
     ([11, 12, 13, 9], 12.0, 1.0, -3.0, True), ([7, 7, 7, 100], 7.0, 0.0, 0.0, False),
     ([1000] + [7] * 31, 7.0, 0.0, 0.0, False)],
)
def test_anomaly_scores(spark, totals, ma, sd, z, flag):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), "X", t) for i, t in enumerate(totals)]
    m = spark.createDataFrame(rows, "date date, city string, bookings_total long")
    last = marts.anomalies_daily(m).orderBy(F.desc("date")).first()
    assert (last.ma30, last.sd30, last.zscore, last.is_anomaly) == (ma, sd, z, flag)


PAYLOADS = [
    (1, '{"daily": {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_max": [25.1, 26.0], '
        '"temperature_2m_min": [17.2, null], "precipitation_sum": [0.0, 1.4], "windspeed_10m_max": [18.3, 22.0]}}',
     "ok", 2),
    (2, '{"daily": {"time": ["2024-02-30"], "temperature_2m_max": [1], "temperature_2m_min": [1], '
        '"precipitation_sum": [1], "windspeed_10m_max": [1]}}', "ok", 1),
    (3, "{}", "empty", 0),
    (4, '{"daily": {"temperature_2m_max": [1]}}', "empty", 0),
    (5, '{"daily": {"time": [], "temperature_2m_max": [], "temperature_2m_min": [], '
        '"precipitation_sum": [], "windspeed_10m_max": []}}', "empty", 0),
    (6, '{"daily": {"time": ["2024-01-01"', "error", 0),
    (7, '{"daily": {"time": ["2024-01-01"], "temperature_2m_max": [1], "temperature_2m_min": [1], '
        '"precipitation_sum": [1]}}', "error", 0),
    (8, '{"daily": {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_max": [1], "temperature_2m_min": [1, 2], '
        '"precipitation_sum": [1, 2], "windspeed_10m_max": [1, 2]}}', "error", 0),
    (9, None, "error", 0),
    (10, '{"daily": null}', "empty", 0),
    (11, '{"error": true, "reason": "made up for the test"}', "empty", 0),
]


def _payloads(spark, rows):
    return spark.createDataFrame(
        [(i, "Dubai", T(2024, 3, 1), p) for i, p, *_ in rows],
        "fetch_id long, city string, fetched_at timestamp_ntz, payload string",
    )


def test_payload_triage(spark):
    got = {r.fetch_id: (r.outcome, r.day_rows) for r in triage_payloads(_payloads(spark, PAYLOADS)).collect()}
    assert got == {i: (o, n) for i, _, o, n in PAYLOADS}


def test_payload_decode(spark):
    days = decode_payloads(_payloads(spark, PAYLOADS)).orderBy("fetch_id", "position").collect()
    assert [(r.fetch_id, r.position, r.date, r.temp_min) for r in days] == [
        (1, 0, dt.date(2024, 1, 1), 17.2), (1, 1, dt.date(2024, 1, 2), None), (2, 0, None, 1.0)]


def test_no_usable_payload_raises(spark):
    with pytest.raises(NoUsablePayload):
        require_usable(triage_payloads(_payloads(spark, [p for p in PAYLOADS if p[2] != "ok"])))


def test_check_counts(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v string")
    parent = spark.createDataFrame([("a",)], "v string")
    checks = [Check("c", "v", "not_null"), Check("c", "v", "unique"), Check("c", "v", "relationships", "p", "v")]
    got = {r.check_kind: (r.failures, r.passed) for r in check_report({"c": child, "p": parent}, checks).collect()}
    assert got == {"not_null": (2, False), "unique": (1, False), "relationships": (1, False)}


def test_alert_window_order_and_text(spark):
    rows = [(dt.date(2024, 1, 8), "Dubai", 10, 3.5, True), (dt.date(2024, 1, 8), "Sharjah", 1, -4.0, True),
            (dt.date(2024, 1, 11), None, 9, 3.125, True), (dt.date(2024, 1, 7), "Dubai", 5, 9.0, True),
            (dt.date(2024, 1, 9), "Dubai", 5, 1.0, False)]
    a = spark.createDataFrame(rows, "date date, city string, bookings_total long, zscore double, is_anomaly boolean")
    recent = alerts.recent_anomalies(a, dt.date(2024, 1, 10), 2).orderBy("position").collect()
    assert [(r.position, r.date.day, r.city) for r in recent] == [(1, 11, None), (2, 8, "Sharjah"), (3, 8, "Dubai")]
    text = alerts.anomaly_digest(a, dt.date(2024, 1, 10), 2).first().digest
    assert text == ("Anomalies detected:\n- 2024-01-11 | None | bookings=9 | z=3.13\n"
                    "- 2024-01-08 | Sharjah | bookings=1 | z=-4.00\n- 2024-01-08 | Dubai | bookings=10 | z=3.50")
    none = alerts.anomaly_digest(a, dt.date(2025, 1, 10), 2).first().digest
    assert none == "No anomalies in the last 2 day(s)."


def test_conform_batch(spark):
    batch = spark.createDataFrame([("2.50", "B1")], "PRICE string, Booking_ID string")
    got = conform_batch(batch, RAW_BOOKINGS.schema)
    assert got.columns == ["booking_id", "price"] and got.first().price == Decimal("2.50")
    with pytest.raises(ValueError):
        conform_batch(spark.createDataFrame([("x",)], "nope string"), RAW_BOOKINGS.schema)
    bad = conform_batch(spark.createDataFrame([("abc",)], "PRICE string"), RAW_BOOKINGS.schema)
    with pytest.raises(Exception):
        bad.collect()


def test_events_meet_the_version_valid_at_their_time(spark):
    versions = spark.createDataFrame(
        [("w", 1, 10, "first"), ("w", 5, 7, "inner"), ("w", 12, None, "open"), ("w", 12, None, "later name"), (None, 0, None, "no key")],
        "k string, valid_from int, valid_to int, name string",
    )
    events = spark.createDataFrame(
        [(i, "w", t) for i, t in enumerate([0, 1, 5, 7, 10, 12, 99])] + [(7, "w", None), (8, None, 5), (9, "x", 5)], "id int, k string, at int"
    )
    found = match_versions(events, versions, F.col("k"), F.col("k"), "at", prefer=[F.col("_v_name").desc()])
    assert {r["id"]: r["_v_name"] for r in found.collect()} == {
        0: None, 1: "first", 2: "inner", 3: "first", 4: None, 5: "open", 6: "open", 7: None, 8: None, 9: None
    }
    assert found.count() == 10


def test_default_warehouse_keeps_its_tables(spark):
    Warehouse(spark).replace(spark.range(3), "ops.kept_between_jobs")
    later = Warehouse(spark)
    later.ensure_table("ops.kept_between_jobs", "id LONG")
    assert later.table("ops.kept_between_jobs").count() == 3
