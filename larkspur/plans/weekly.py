"""Reports on how the marts looked after every weekly load.

Built on ``operators.timeline``: the staged bookings after every load are kept as
intervals of loads, and per-load daily totals follow from deltas at the interval ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions import percent, trim_spaces, wall_clock
from larkspur.operators.timeline import FROM, TO, count_by_load, delta_totals, expand_loads, latest_timeline, replay_timeline, row_events, timeline_parts
from larkspur.plans import marts
from larkspur.plans.alerts import digests_per_report
from larkspur.schemas import BOOKING_COLUMNS, RAW_BOOKINGS, WEATHER_MEASURES
from larkspur.sources.feeds import LANDED, LOAD, feed_rows, load_calendar, read_feed
from larkspur.sources.tables import Warehouse
from larkspur.sources.weather import decode_payloads

DIGEST_LOOKBACK_DAYS = 7


def staged_bookings_timeline(feed: DataFrame) -> DataFrame:
    """stg_bookings after every load, as intervals ``[_from, _to)`` of loads."""
    keyed, null_keyed = timeline_parts(feed, RAW_BOOKINGS.columns, RAW_BOOKINGS.keys, cluster=trim_spaces("booking_id"))
    # apart, because the keyed rows need no further shuffle
    return staged_timeline(keyed, "_cluster").unionByName(staged_timeline(null_keyed, "_cluster"))


def staged_timeline(raw: DataFrame, group: str | Column) -> DataFrame:
    """stg_bookings from the intervals of raw bookings; ``group`` is the trimmed booking id."""

    def clean(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("booking_id", F.col("_g"))
            .withColumn("customer_id", trim_spaces("customer_id"))
            .withColumn("worker_id", trim_spaces("worker_id"))
            .withColumn("status", F.lower("status"))
        )

    return latest_timeline(raw, group, "updated_at", BOOKING_COLUMNS, prepare=clean)


def totals_timeline(fact_timeline: DataFrame) -> DataFrame:
    """Daily city totals after every load where they change (intervals of loads)."""
    m_a, m_c = F.col("minutes_to_assign"), F.col("minutes_to_complete")
    measures = {
        "bookings_total": F.lit(1),
        "bookings_completed": F.col("is_completed"),
        "bookings_canceled": F.col("is_canceled"),
        "_n_assign": F.when(m_a.isNotNull(), 1).otherwise(0),
        "_s_assign": F.coalesce(m_a, F.lit(0)),
        "_n_complete": F.when(m_c.isNotNull(), 1).otherwise(0),
        "_s_complete": F.coalesce(m_c, F.lit(0)),
    }
    t = delta_totals(fact_timeline.withColumnRenamed("requested_date", "date"), ["date", "city"], measures)
    return t.select(
        "date", "city", FROM, TO, "bookings_total", "bookings_completed", "bookings_canceled",
        F.when(F.col("_n_assign") > 0, F.col("_s_assign") / F.col("_n_assign")).alias("avg_minutes_to_assign"),
        F.when(F.col("_n_complete") > 0, F.col("_s_complete") / F.col("_n_complete")).alias("avg_minutes_to_complete"),
    )


def daily_totals_timeline(spark: SparkSession, landing: str) -> DataFrame:
    feed = feed_rows(spark, landing, RAW_BOOKINGS)
    stg = staged_bookings_timeline(feed)
    return totals_timeline(marts.fact_bookings(stg, keep=(FROM, TO)))


def metrics_restatements(totals: DataFrame) -> DataFrame:
    """City-days present after load k-1 whose counts differ after load k."""
    w = Window.partitionBy("date", "city").orderBy(FROM)
    prev = lambda c: F.lag(c).over(w)
    x = totals.select(
        "date", "city", F.col(FROM).alias(LOAD),
        prev("bookings_total").alias("old_total"), F.col("bookings_total").alias("new_total"),
        prev("bookings_completed").alias("old_completed"), F.col("bookings_completed").alias("new_completed"),
        prev("bookings_canceled").alias("old_canceled"), F.col("bookings_canceled").alias("new_canceled"),
    )
    changed = (
        (F.col("old_total") != F.col("new_total"))
        | (F.col("old_completed") != F.col("new_completed"))
        | (F.col("old_canceled") != F.col("new_canceled"))
    )
    return x.filter((F.col("old_total") > 0) & changed).select(
        F.col(LOAD).cast("int"), "date", "city", "old_total", "new_total", "old_completed",
        "new_completed", "old_canceled", "new_canceled",
    )


def build_metrics_restatements(spark: SparkSession, landing: str) -> DataFrame:
    return metrics_restatements(daily_totals_timeline(spark, landing))


def weather_timeline(payloads: DataFrame, calendar: list[tuple[int, object]]) -> DataFrame:
    """Raw weather days as they stood after every load, as intervals of loads: a fetch
    counts from the first load landing after it, and the latest visible fetch of a
    (city, date) wins.  Rows with a NULL date match nothing and are left out."""
    loads = [n for n, _ in calendar]
    landed = F.array(*[wall_clock(t) for _, t in calendar])
    numbers = F.array(*[F.lit(int(n)) for n in loads])
    days = decode_payloads(payloads).filter(F.col("date").isNotNull())
    seen = F.size(F.filter(landed, lambda t: t <= F.col("fetched_at")))
    days = days.withColumn("_vis", F.when(seen < len(loads), F.element_at(numbers, seen + 1)))
    days = days.filter(F.col("_vis").isNotNull())
    w = Window.partitionBy("city", "date", "_vis").orderBy(
        F.col("fetched_at").desc(), F.col("fetch_id").desc(), F.col("position").desc()
    )
    latest = days.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
    w_seq = Window.partitionBy("city", "date").orderBy("_vis")
    return latest.select(
        "city", "date", *WEATHER_MEASURES, F.col("_vis").alias(FROM), F.lead("_vis").over(w_seq).alias(TO)
    )


def weekly_anomaly_digests(totals: DataFrame, weather: DataFrame, calendar: list[tuple[int, object]],
                           lookback_days: int = DIGEST_LOOKBACK_DAYS) -> DataFrame:
    """The anomaly digest as it read right after each load.

    Per load the metrics are the city-days with bookings, joined to the weather visible
    then; the scores are windows per (load, city).  Rows per load are bounded by the
    city-days, not by the bookings.
    """
    spark = totals.sparkSession
    loads = [n for n, _ in calendar]
    per_load = expand_loads(totals.filter(F.col("bookings_total") > 0), loads)
    wx = expand_loads(weather, loads)
    metrics = per_load.withColumn("fill_rate_pct", percent("bookings_completed", "bookings_total")).join(
        wx, [LOAD, "city", "date"], "left"
    )
    scored = marts.scored_metrics(metrics, by=(LOAD, "city"))
    reports = spark.createDataFrame(
        [(int(n), t) for n, t in calendar], f"{LOAD} int, landed timestamp_ntz"
    ).select(LOAD, F.to_date("landed").alias("as_of"))
    flagged = scored.filter("is_anomaly").join(reports, LOAD).filter(
        F.col("date") >= F.date_sub("as_of", lookback_days)
    )
    return digests_per_report(flagged.drop("as_of"), reports, LOAD, lookback_days).select(LOAD, "as_of", "digest")


def calendar_of(spark: SparkSession, landing: str) -> list[tuple[int, object]]:
    """The weekly loads and their landing times (one small row per week)."""
    return sorted((int(r[0]), r[1]) for r in load_calendar(spark, landing).collect())


def build_weekly_anomaly_digests(spark: SparkSession, landing: str) -> DataFrame:
    calendar = calendar_of(spark, landing)
    totals = daily_totals_timeline(spark, landing)
    weather = weather_timeline(read_feed(spark, landing, "weather_payloads"), calendar)
    return weekly_anomaly_digests(totals, weather, calendar)


def anomaly_alert_outcomes(totals: DataFrame, calendar: list[tuple[int, object]], lookback_days: int = DIGEST_LOOKBACK_DAYS) -> DataFrame:
    """What became of each weekly anomaly alert once all loads had arrived.

    A load alerts the city-days that are flagged right after it and not older than the lookback.
    ``confirmed`` alerts are still flagged after the last load, ``withdrawn`` ones are not, and
    ``missed`` city-days are flagged then but were never alerted.  ``totals`` are the daily totals
    as intervals of loads.  Scores run over one row per load and city-day, however many bookings
    there are, and alerts and final flags come from the same pass.
    """
    last = calendar[-1][0]
    per_load = expand_loads(totals.filter(F.col("bookings_total") > 0), [n for n, _ in calendar])
    scored = marts.scored_metrics(per_load, by=(LOAD, "city"))
    since = F.element_at(F.create_map(*(c for n, t in calendar for c in (F.lit(int(n)), F.date_sub(F.to_date(wall_clock(t)), lookback_days)))), F.col(LOAD))
    alerted = F.when(F.col("is_anomaly") & (F.col("date") >= since), F.col(LOAD))
    final = F.col(LOAD) == last
    days = scored.withColumn("_alerted", alerted).groupBy("date", "city").agg(
        F.min("_alerted").cast("int").alias("first_alert_load"),
        F.min_by("bookings_total", "_alerted").alias("alerted_total"),
        F.coalesce(F.max(F.when(final, F.col("bookings_total"))), F.lit(0)).cast("bigint").alias("final_total"),
        F.coalesce(F.bool_or(final & F.col("is_anomaly")), F.lit(False)).alias("_flagged"),
    )
    was_alerted = F.col("first_alert_load").isNotNull()
    outcome = F.when(~was_alerted, "missed").when(F.col("_flagged"), "confirmed").otherwise("withdrawn")
    return days.filter(was_alerted | F.col("_flagged")).select(
        "date", "city", outcome.alias("outcome"), "first_alert_load", "alerted_total", "final_total")


def build_anomaly_alert_outcomes(spark: SparkSession, landing: str) -> DataFrame:
    return anomaly_alert_outcomes(daily_totals_timeline(spark, landing), calendar_of(spark, landing))


# ---------------------------------------------------------------- data checks after every load


def _stg_timeline(raw_tl: DataFrame, key: str, columns, prepare) -> DataFrame:
    return latest_timeline(raw_tl, trim_spaces(key), "updated_at", columns, prepare=prepare)


def checked_timelines(spark: SparkSession, landing: str) -> dict[str, DataFrame]:
    """The tables with declared checks, each as intervals of loads and stored once, because each
    feeds several checks."""
    from larkspur.operators.history import history_from_loads
    from larkspur.schemas import CSV_TABLES, CUSTOMER_COLUMNS, WORKER_COLUMNS

    wh = Warehouse.fresh(spark)
    store = lambda name, rows: wh.replace(rows, f"ops.{name.replace('.', '_')}_by_load")
    raw = {t.name: store(t.name, replay_timeline(feed_rows(spark, landing, t), t.columns, t.keys)) for t in CSV_TABLES}

    def trim_key(key):
        return lambda df: df.withColumn(key, F.col("_g"))

    dim_c = _stg_timeline(raw["raw.customers"], "customer_id", CUSTOMER_COLUMNS,
                          lambda df: trim_key("customer_id")(df).withColumn("email", F.lower("email")))
    dim_w = _stg_timeline(raw["raw.workers"], "worker_id", WORKER_COLUMNS, trim_key("worker_id"))
    stg_b = staged_timeline(raw[RAW_BOOKINGS.name], trim_spaces("booking_id"))
    fact = store("fact_bookings", marts.fact_bookings(stg_b, keep=(FROM, TO)))
    totals = totals_timeline(fact).filter(F.col("bookings_total") > 0)
    history = history_from_loads(feed_rows(spark, landing, CSV_TABLES[1]), WORKER_COLUMNS, ["worker_id"],
                                 opened_at=FROM)
    hist_rows = history.withColumn(TO, F.lit(None).cast("int"))
    current = history.withColumn(TO, F.col(f"{FROM}_next"))
    marts_by_load = {
        "dim_customer": dim_c,
        "dim_worker": dim_w,
        "metrics_daily": totals,
        "dim_worker_history": hist_rows,
        "dim_worker_current": current,
    }
    return {**raw, "fact_bookings": fact, **{name: store(name, rows) for name, rows in marts_by_load.items()}}


def weekly_check_report(tables: dict[str, DataFrame], loads: Sequence[int]) -> DataFrame:
    """The 22 declared checks on the tables as they stood after every weekly load.

    Each table is an interval timeline; each check becomes +/- deltas at interval ends
    summed per load, so the report costs one pass over the rows however many loads.
    """
    from larkspur.operators.timeline import not_null_events, relationship_events, unique_events
    from larkspur.schemas import DECLARED_CHECKS

    parts = []
    for c in DECLARED_CHECKS:
        rows = tables[c.table]
        if c.kind == "not_null":
            ev = not_null_events(rows, c.column)
        elif c.kind == "unique":
            ev = unique_events(rows, c.column)
        else:
            ev = relationship_events(rows, c.column, tables[c.parent], c.parent_column)
        parts.append(count_by_load(ev, loads).select(
            LOAD, F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
            F.lit(c.kind).alias("check_kind"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def build_weekly_elt_run(spark: SparkSession, landing: str) -> DataFrame:
    """One check report per weekly load, kept in ``ops.weekly_check_reports``."""
    loads = [n for n, _ in calendar_of(spark, landing)]
    return Warehouse.fresh(spark).replace(weekly_check_report(checked_timelines(spark, landing), loads), "ops.weekly_check_reports")


def weekly_check_trend(tables: dict[str, DataFrame], loads: Sequence[int]) -> DataFrame:
    """Failures of each check after every load, their change since the load before, and the size of
    the checked table then: tables grow, and failures are judged against their size."""
    sizes = [
        count_by_load(row_events(rows), loads).select(LOAD, F.lit(name).alias("table_name"), F.col("failures").alias("table_rows"))
        for name, rows in tables.items()
    ]
    check = ("table_name", "column_name", "check_kind")
    before = F.lag("failures").over(Window.partitionBy(*check).orderBy(LOAD))
    report = weekly_check_report(tables, loads).withColumn("change", F.col("failures") - before)
    return report.join(reduce(DataFrame.unionByName, sizes), [LOAD, "table_name"]).select(LOAD, *check, "failures", "change", "table_rows")


def build_weekly_check_trend(spark: SparkSession, landing: str) -> DataFrame:
    return weekly_check_trend(checked_timelines(spark, landing), [n for n, _ in calendar_of(spark, landing)])


# ---------------------------------------------------------------- oracle SQL (brute force)


def _per_load_replay_sql() -> str:
    """Raw bookings after every load k, recomputed from scratch for each k."""
    cols = list(BOOKING_COLUMNS)
    tie = [c for c in cols if c not in ("booking_id", "updated_at")]
    order = ", ".join(["updated_at DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in tie])
    take = "b.booking_id IS NOT NULL AND i.updated_at IS NOT NULL AND b.updated_at >= i.updated_at"
    picks = ", ".join(
        "i.booking_id" if c == "booking_id" else f"CASE WHEN {take} THEN b.{c} ELSE i.{c} END AS {c}" for c in cols
    )
    all_cols = ", ".join(cols)
    return f"""
  loads AS (SELECT DISTINCT load_no AS k FROM booking_feed),
  f AS (SELECT l.k, b.* FROM booking_feed b JOIN loads l ON b.load_no <= l.k),
  kk AS (
    SELECT *, min(load_no) OVER (PARTITION BY k, booking_id) AS first_load,
           row_number() OVER (PARTITION BY k, booking_id, load_no ORDER BY {order}) AS rn
    FROM f WHERE booking_id IS NOT NULL),
  best AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY k, booking_id ORDER BY updated_at DESC, load_no DESC) AS r2
      FROM kk WHERE rn = 1 AND load_no > first_load AND updated_at IS NOT NULL) WHERE r2 = 1),
  raw AS (
    SELECT i.k, {picks} FROM kk i LEFT JOIN best b ON i.k = b.k AND i.booking_id = b.booking_id
    WHERE i.load_no = i.first_load
    UNION ALL SELECT k, {all_cols} FROM f WHERE booking_id IS NULL),
  cleaned AS (
    SELECT * REPLACE (trim(booking_id, ' ') AS booking_id, trim(customer_id, ' ') AS customer_id,
                      trim(worker_id, ' ') AS worker_id, lower(status) AS status) FROM raw),
  stg AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY k, booking_id ORDER BY {order}) AS rn FROM cleaned) WHERE rn = 1),
  tot AS (
    SELECT k, CAST(requested_at AS DATE) AS date, city, count(*) AS t,
      CAST(sum(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS BIGINT) AS c,
      CAST(sum(CASE WHEN status = 'canceled' THEN 1 ELSE 0 END) AS BIGINT) AS x
    FROM stg GROUP BY ALL)"""


METRICS_RESTATEMENTS_SQL = f"""
WITH {_per_load_replay_sql().strip()},
  nxt AS (SELECT k, lead(k) OVER (ORDER BY k) AS k2 FROM loads)
SELECT CAST(nxt.k2 AS INTEGER) AS load_no, p.date, p.city,
  p.t AS old_total, coalesce(n.t, 0) AS new_total, p.c AS old_completed, coalesce(n.c, 0) AS new_completed,
  p.x AS old_canceled, coalesce(n.x, 0) AS new_canceled
FROM tot p JOIN nxt ON nxt.k = p.k AND nxt.k2 IS NOT NULL
LEFT JOIN tot n ON n.k = nxt.k2 AND n.date = p.date AND n.city IS NOT DISTINCT FROM p.city
WHERE p.t <> coalesce(n.t, 0) OR p.c <> coalesce(n.c, 0) OR p.x <> coalesce(n.x, 0)"""
