"""Marts: dimensions, the booking fact, daily city metrics and anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions import minutes_between, month_start, percent
from larkspur.operators.history import VALID_FROM, VALID_TO, history_from_loads
from larkspur.operators.timeseries import trailing_zscores
from larkspur.plans.sql import RAW_WORKERS_SQL
from larkspur.plans.staging import (
    STG_BOOKINGS_SQL,
    STG_CUSTOMERS_SQL,
    STG_WEATHER_SQL,
    STG_WORKERS_SQL,
    raw_weather,
    staged_bookings,
    staged_customers,
    staged_workers,
    stg_weather,
)
from larkspur.schemas import BOOKING_COLUMNS, RAW_WORKERS, WORKER_COLUMNS
from larkspur.sources.feeds import LOAD, feed_rows
from larkspur.sources.tables import Warehouse

FACT_COLUMNS = (*BOOKING_COLUMNS, "minutes_to_assign", "minutes_to_complete", "is_completed",
                "is_canceled", "requested_date")
FACT_CLUSTER = ("requested_date", "city")
TOTALS_COLUMNS = ("bookings_total", "bookings_completed", "bookings_canceled",
                  "avg_minutes_to_assign", "avg_minutes_to_complete")
METRICS_COLUMNS = ("date", "city", "bookings_total", "bookings_completed", "bookings_canceled",
                   "fill_rate_pct", "avg_minutes_to_assign", "avg_minutes_to_complete",
                   "temp_max", "temp_min", "precipitation", "windspeed_max")
ANOMALY_COLUMNS = ("date", "city", "bookings_total", "ma30", "sd30", "zscore", "is_anomaly")


# ---------------------------------------------------------------- dimensions


def dim_customer(stg: DataFrame) -> DataFrame:
    """Customer dimension: the seven staged columns, unchanged."""
    return stg.select("customer_id", "full_name", "email", "phone", "city", "created_at", "updated_at")


def dim_worker(stg: DataFrame) -> DataFrame:
    """Latest-state worker dimension, inactive workers included."""
    return stg.select(*WORKER_COLUMNS)


def worker_snapshot(spark: SparkSession, landing: str, *, up_to_load: int | None = None,
                    without_load: int | None = None) -> DataFrame:
    """Type-2 history of raw workers snapshot after every weekly load (exact, untrimmed ids)."""
    feed = feed_rows(spark, landing, RAW_WORKERS)
    if up_to_load is not None:
        feed = feed.filter(F.col(LOAD) <= up_to_load)
    if without_load is not None:
        feed = feed.filter(F.col(LOAD) != without_load)
    return history_from_loads(feed, WORKER_COLUMNS, ["worker_id"], "updated_at", LOAD)


def dim_worker_history(snapshot: DataFrame) -> DataFrame:
    """Each version's validity bounds; is_current is 1 for the open version, else 0."""
    return snapshot.select(
        "worker_id", "worker_name", "worker_type", "city", "is_active", VALID_FROM, VALID_TO,
        F.col(VALID_TO).isNull().cast("int").alias("is_current"),
    )


def dim_worker_current(history: DataFrame) -> DataFrame:
    """The open version of each worker id."""
    return history.filter(F.col("is_current") == 1).select(
        "worker_id", "worker_name", "worker_type", "city", "is_active", VALID_FROM
    )


# ---------------------------------------------------------------- fact


def fact_bookings(stg: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged bookings plus two durations, two status flags and the request date.

    Minutes count minute boundaries crossed; minutes_to_complete runs from assignment to
    completion.  The flags test the lower-cased status exactly.
    """
    return stg.select(
        *BOOKING_COLUMNS,
        minutes_between("requested_at", "assigned_at").alias("minutes_to_assign"),
        F.when(F.col("completed_at").isNotNull(), minutes_between("assigned_at", "completed_at")).alias(
            "minutes_to_complete"
        ),
        F.when(F.col("status") == "completed", 1).otherwise(0).alias("is_completed"),
        F.when(F.col("status") == "canceled", 1).otherwise(0).alias("is_canceled"),
        F.to_date("requested_at").alias("requested_date"),
        *keep,
    )


def minutes_report(fact: DataFrame) -> DataFrame:
    return fact.select("booking_id", "minutes_to_assign", "minutes_to_complete")


# ---------------------------------------------------------------- daily metrics


def booking_totals(fact: DataFrame, by: Sequence[str] = ("requested_date", "city")) -> DataFrame:
    """Per group: row count, completions, cancellations and mean durations (NULLs skipped).

    Grouping keys compare exactly and a NULL key is its own group.  Partial aggregation
    runs before the shuffle, so a hot key sends one row per partition.
    """
    out = fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("bookings_total"),
        F.sum("is_completed").cast("bigint").alias("bookings_completed"),
        F.sum("is_canceled").cast("bigint").alias("bookings_canceled"),
        F.avg("minutes_to_assign").alias("avg_minutes_to_assign"),
        F.avg("minutes_to_complete").alias("avg_minutes_to_complete"),
    )
    if by and by[0] == "requested_date":
        out = out.withColumnRenamed("requested_date", "date")
    return out


def booking_rates(totals: DataFrame) -> DataFrame:
    """Fill and cancellation rates in percent, two places, NULL for a zero total."""
    return totals.select(
        "date", "city", "bookings_total",
        percent("bookings_completed", "bookings_total").alias("fill_rate_pct"),
        percent("bookings_canceled", "bookings_total").alias("cancellation_rate_pct"),
    )


def metrics_daily(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """The daily city mart: totals and fill rate left-joined to that day's weather.

    Aggregation runs before the join, so the join sees one row per city-day.  A NULL
    city or date matches nothing; a repeated weather day repeats the row.
    """
    return metrics_daily_from_totals(booking_totals(fact), weather)


def metrics_daily_from_totals(totals: DataFrame, weather: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Daily totals with the fill rate, left-joined to that day's weather; ``keep`` names more columns to pass on."""
    t = totals.withColumn("fill_rate_pct", percent("bookings_completed", "bookings_total"))
    w = weather.select("city", "date", "temp_max", "temp_min", "precipitation", "windspeed_max")
    return t.join(w, ["city", "date"], "left").select(*METRICS_COLUMNS, *keep)


def scored_metrics(metrics: DataFrame, rows: int = 30, threshold: float = 3.0,
                   by: Sequence[str] = ("city",)) -> DataFrame:
    """Metric rows plus ma30, sd30, zscore and is_anomaly, scoring each city-day's total
    against the city's previous ``rows`` rows (rows, not days; NULL dates last).

    The window runs after aggregation, on one row per city-day, so its per-city
    partitions stay small however many bookings there are.
    """
    return trailing_zscores(
        metrics, "bookings_total", list(by), "date", rows, threshold, mean_name="ma30", sd_name="sd30"
    )


def anomalies_daily(metrics: DataFrame, rows: int = 30, threshold: float = 3.0) -> DataFrame:
    """The anomalies mart: each city-day's score and flag."""
    return scored_metrics(metrics, rows, threshold).select(*ANOMALY_COLUMNS)


# ---------------------------------------------------------------- dashboard aggregates


def kpis_by_channel(fact: DataFrame) -> DataFrame:
    """Totals, rates and mean durations per request date, city and channel."""
    t = booking_totals(fact, ("requested_date", "city", "channel"))
    return t.select(
        "date", "city", "channel", "bookings_total", "bookings_completed", "bookings_canceled",
        percent("bookings_completed", "bookings_total").alias("fill_rate_pct"),
        percent("bookings_canceled", "bookings_total").alias("cancellation_rate_pct"),
        "avg_minutes_to_assign", "avg_minutes_to_complete",
    )


def monthly_city_kpis(fact: DataFrame) -> DataFrame:
    """Monthly trend per city: counts, rates and revenue of completed bookings."""
    done_price = F.when((F.col("is_completed") == 1) & F.col("price").isNotNull(), F.col("price"))
    m = fact.groupBy(month_start("requested_date").alias("month"), "city").agg(
        F.count(F.lit(1)).alias("bookings_total"),
        F.sum("is_completed").cast("bigint").alias("bookings_completed"),
        F.sum("is_canceled").cast("bigint").alias("bookings_canceled"),
        F.coalesce(F.sum(done_price), F.lit(0)).cast("decimal(20,2)").alias("completed_revenue"),
    )
    return m.select(
        "month", "city", "bookings_total", "bookings_completed", "bookings_canceled",
        percent("bookings_completed", "bookings_total").alias("fill_rate_pct"),
        percent("bookings_canceled", "bookings_total").alias("cancellation_rate_pct"),
        "completed_revenue",
    )


# ---------------------------------------------------------------- from the landed feeds


def fact_from_feeds(spark: SparkSession, landing: str, *, up_to_load: int | None = None) -> DataFrame:
    return fact_bookings(staged_bookings(spark, landing, up_to_load=up_to_load))


def metrics_from_feeds(spark: SparkSession, landing: str) -> DataFrame:
    return metrics_daily(fact_from_feeds(spark, landing), stg_weather(raw_weather(spark, landing)))


def anomalies_from_feeds(spark: SparkSession, landing: str) -> DataFrame:
    return anomalies_daily(metrics_from_feeds(spark, landing))


def build_fact_bookings(spark: SparkSession, landing: str) -> DataFrame:
    return fact_from_feeds(spark, landing)


def build_minutes_between(spark: SparkSession, landing: str) -> DataFrame:
    return minutes_report(fact_from_feeds(spark, landing))


def build_booking_totals_daily(spark: SparkSession, landing: str) -> DataFrame:
    return booking_totals(fact_from_feeds(spark, landing))


def build_booking_rates_daily(spark: SparkSession, landing: str) -> DataFrame:
    return booking_rates(booking_totals(fact_from_feeds(spark, landing)))


def build_kpis_by_channel(spark: SparkSession, landing: str) -> DataFrame:
    return kpis_by_channel(fact_from_feeds(spark, landing))


def build_monthly_city_kpis(spark: SparkSession, landing: str) -> DataFrame:
    return monthly_city_kpis(fact_from_feeds(spark, landing))


def build_dim_customer(spark: SparkSession, landing: str) -> DataFrame:
    return Warehouse.fresh(spark).replace(dim_customer(staged_customers(spark, landing)), "marts.dim_customer")


def build_dim_worker(spark: SparkSession, landing: str) -> DataFrame:
    return Warehouse.fresh(spark).replace(dim_worker(staged_workers(spark, landing)), "marts.dim_worker")


def build_dim_worker_history(spark: SparkSession, landing: str) -> DataFrame:
    return Warehouse.fresh(spark).replace(
        dim_worker_history(worker_snapshot(spark, landing)), "marts.dim_worker_history"
    )


def build_dim_worker_current(spark: SparkSession, landing: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    history = wh.replace(dim_worker_history(worker_snapshot(spark, landing)), "marts.dim_worker_history")
    return wh.replace(dim_worker_current(history), "marts.dim_worker_current")


def build_metrics_daily(spark: SparkSession, landing: str) -> DataFrame:
    return Warehouse.fresh(spark).replace(metrics_from_feeds(spark, landing), "marts.metrics_daily")


def build_anomalies_daily(spark: SparkSession, landing: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    metrics = wh.replace(metrics_from_feeds(spark, landing), "marts.metrics_daily")
    return wh.replace(anomalies_daily(metrics), "marts.anomalies_daily")


# ---------------------------------------------------------------- oracle SQL


def _minutes_sql(s: str, e: str) -> str:
    return f"date_diff('minute', date_trunc('minute', {s}), date_trunc('minute', {e}))"


def _pct_sql(part: str, total: str) -> str:
    return (f"CASE WHEN {total} <> 0 THEN CAST(CAST((20000 * {part} + {total}) // (2 * {total}) AS DECIMAL(7,0)) "
            f"* 0.01 AS DECIMAL(5,2)) END")


def fact_sql(staged: str) -> str:
    """The fact columns over a staged-bookings SELECT."""
    return f"""
SELECT {', '.join(BOOKING_COLUMNS)}, {_minutes_sql('requested_at', 'assigned_at')} AS minutes_to_assign,
  CASE WHEN completed_at IS NOT NULL THEN {_minutes_sql('assigned_at', 'completed_at')} END AS minutes_to_complete,
  CASE WHEN status = 'completed' THEN 1 ELSE 0 END AS is_completed,
  CASE WHEN status = 'canceled' THEN 1 ELSE 0 END AS is_canceled,
  CAST(requested_at AS DATE) AS requested_date
FROM ({staged})"""


FACT_BOOKINGS_SQL = fact_sql(STG_BOOKINGS_SQL)

MINUTES_BETWEEN_SQL = f"SELECT booking_id, minutes_to_assign, minutes_to_complete FROM ({FACT_BOOKINGS_SQL})"

BOOKING_TOTALS_DAILY_SQL = f"""
SELECT requested_date AS date, city, count(*) AS bookings_total,
  CAST(sum(is_completed) AS BIGINT) AS bookings_completed, CAST(sum(is_canceled) AS BIGINT) AS bookings_canceled,
  avg(minutes_to_assign) AS avg_minutes_to_assign, avg(minutes_to_complete) AS avg_minutes_to_complete
FROM ({FACT_BOOKINGS_SQL}) GROUP BY requested_date, city"""

BOOKING_RATES_DAILY_SQL = f"""
SELECT date, city, bookings_total,
  {_pct_sql('bookings_completed', 'bookings_total')} AS fill_rate_pct,
  {_pct_sql('bookings_canceled', 'bookings_total')} AS cancellation_rate_pct
FROM ({BOOKING_TOTALS_DAILY_SQL})"""

METRICS_DAILY_SQL = f"""
SELECT t.date, t.city, t.bookings_total, t.bookings_completed, t.bookings_canceled,
  {_pct_sql('t.bookings_completed', 't.bookings_total')} AS fill_rate_pct,
  t.avg_minutes_to_assign, t.avg_minutes_to_complete, w.temp_max, w.temp_min, w.precipitation, w.windspeed_max
FROM ({BOOKING_TOTALS_DAILY_SQL}) t LEFT JOIN ({STG_WEATHER_SQL}) w ON t.city = w.city AND t.date = w.date"""

ANOMALIES_DAILY_SQL = f"""
SELECT date, city, bookings_total, ma30, sd30,
  CASE WHEN sd30 IS NULL OR sd30 = 0 THEN 0.0 ELSE (bookings_total - ma30) / sd30 END AS zscore,
  coalesce(sd30 IS NOT NULL AND sd30 <> 0 AND abs((bookings_total - ma30) / sd30) >= 3, FALSE) AS is_anomaly
FROM (
  SELECT *, avg(bookings_total) OVER w AS ma30, stddev_samp(bookings_total) OVER w AS sd30
  FROM ({METRICS_DAILY_SQL})
  WINDOW w AS (PARTITION BY city ORDER BY date ASC NULLS LAST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))"""

KPIS_BY_CHANNEL_SQL = f"""
SELECT requested_date AS date, city, channel, count(*) AS bookings_total,
  CAST(sum(is_completed) AS BIGINT) AS bookings_completed, CAST(sum(is_canceled) AS BIGINT) AS bookings_canceled,
  {_pct_sql('sum(is_completed)', 'count(*)')} AS fill_rate_pct,
  {_pct_sql('sum(is_canceled)', 'count(*)')} AS cancellation_rate_pct,
  avg(minutes_to_assign) AS avg_minutes_to_assign, avg(minutes_to_complete) AS avg_minutes_to_complete
FROM ({FACT_BOOKINGS_SQL}) GROUP BY requested_date, city, channel"""

MONTHLY_CITY_KPIS_SQL = f"""
SELECT CAST(date_trunc('month', requested_date) AS DATE) AS month, city, count(*) AS bookings_total,
  CAST(sum(is_completed) AS BIGINT) AS bookings_completed, CAST(sum(is_canceled) AS BIGINT) AS bookings_canceled,
  {_pct_sql('sum(is_completed)', 'count(*)')} AS fill_rate_pct,
  {_pct_sql('sum(is_canceled)', 'count(*)')} AS cancellation_rate_pct,
  CAST(coalesce(sum(CASE WHEN is_completed = 1 THEN price END), 0) AS DECIMAL(20,2)) AS completed_revenue
FROM ({FACT_BOOKINGS_SQL}) GROUP BY 1, city"""

DIM_CUSTOMER_SQL = STG_CUSTOMERS_SQL
DIM_WORKER_SQL = STG_WORKERS_SQL

from larkspur.plans.sql import WORKER_SNAPSHOT_SQL

DIM_WORKER_HISTORY_SQL = f"""
SELECT worker_id, worker_name, worker_type, city, is_active, valid_from, valid_to,
  CAST(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_current
FROM ({WORKER_SNAPSHOT_SQL})"""

DIM_WORKER_CURRENT_SQL = f"""
SELECT worker_id, worker_name, worker_type, city, is_active, valid_from
FROM ({DIM_WORKER_HISTORY_SQL}) WHERE is_current = 1"""
