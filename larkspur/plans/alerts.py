"""Recent anomalies and the text digest sent to the operations channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.plans import marts
from larkspur.sources.tables import Warehouse

ALERT_AS_OF = date(2025, 12, 31)
ALERT_LOOKBACK_DAYS = 14
HEADER = "Anomalies detected:"


def _bound(as_of: date | Column, lookback_days: int) -> Column:
    start = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.date_sub(start, lookback_days)


def recent_anomalies(anomalies: DataFrame, as_of: date, lookback_days: int = 2) -> DataFrame:
    """Flagged rows dated on or after ``as_of - lookback_days`` (no upper bound), in
    report order with a 1-based ``position``: newest first, then the strongest score,
    then city, NULL last."""
    recent = anomalies.filter(F.col("is_anomaly") & (F.col("date") >= _bound(as_of, lookback_days)))
    w = Window.orderBy(F.desc("date"), F.abs("zscore").desc(), F.col("city").asc_nulls_last())
    return recent.select(
        F.row_number().over(w).cast("int").alias("position"), "date", "city", "bookings_total", "zscore"
    )


def digest_line() -> Column:
    """'- DATE | CITY | bookings=TOTAL | z=Z' with Z rounded half away from zero."""
    return F.format_string(
        "- %s | %s | bookings=%d | z=%.2f",
        F.date_format("date", "yyyy-MM-dd"),
        F.coalesce(F.col("city"), F.lit("None")),
        F.col("bookings_total"),
        F.round(F.col("zscore"), 2),
    )


def _items() -> Column:
    item = F.struct(
        (-F.unix_date("date")).alias("_d"),
        (-F.abs("zscore")).alias("_z"),
        F.col("city").isNull().alias("_cn"),
        F.coalesce(F.col("city"), F.lit("")).alias("_c"),
        digest_line().alias("line"),
    )
    return F.sort_array(F.collect_list(item))


def _text(items: Column, lookback_days: int) -> Column:
    lines = F.concat_ws("\n", F.lit(HEADER), F.transform(items, lambda x: x["line"]))
    return F.when(F.size(items) == 0, F.lit(empty_sentence(lookback_days))).otherwise(lines)


def empty_sentence(lookback_days: int) -> str:
    return f"No anomalies in the last {lookback_days} day(s)."


def anomaly_digest(anomalies: DataFrame, as_of: date, lookback_days: int) -> DataFrame:
    """The alert text: flagged rows since ``as_of - lookback_days`` as lines, newest first,
    then by absolute score, then city (NULL last); or a fixed sentence when none.

    One global aggregate, so exactly one row comes out.  The rows of one report are
    bounded by the lookback days times the cities, so one text per report is safe.
    """
    recent = anomalies.filter(F.col("is_anomaly") & (F.col("date") >= _bound(as_of, lookback_days)))
    return recent.agg(_items().alias("_items")).select(_text(F.col("_items"), lookback_days).alias("digest"))


def digests_per_report(flagged: DataFrame, reports: DataFrame, key: str, lookback_days: int) -> DataFrame:
    """One digest per row of ``reports`` (keyed by ``key``); ``flagged`` rows carry the
    report key and are already cut to each report's lookback."""
    items = flagged.groupBy(key).agg(_items().alias("_items"))
    j = reports.join(items, key, "left")
    filled = F.coalesce(F.col("_items"), F.array().cast(items.schema["_items"].dataType))
    return j.withColumn("digest", _text(filled, lookback_days)).drop("_items")


def build_recent_anomalies(spark: SparkSession, landing: str) -> DataFrame:
    return recent_anomalies(marts.anomalies_from_feeds(spark, landing), ALERT_AS_OF, ALERT_LOOKBACK_DAYS)


def build_anomaly_alert(spark: SparkSession, landing: str) -> DataFrame:
    """The digest over the stored anomalies mart; delivering the text is the caller's job."""
    wh = Warehouse.fresh(spark)
    metrics = wh.replace(marts.metrics_from_feeds(spark, landing), "marts.metrics_daily")
    stored = wh.replace(marts.anomalies_daily(metrics), "marts.anomalies_daily")
    return anomaly_digest(stored, ALERT_AS_OF, ALERT_LOOKBACK_DAYS)


# ---------------------------------------------------------------- oracle SQL

from larkspur.plans.marts import ANOMALIES_DAILY_SQL

RECENT_ANOMALIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date DESC, abs(zscore) DESC, city ASC NULLS LAST) AS INTEGER) AS position,
  date, city, bookings_total, zscore
FROM ({ANOMALIES_DAILY_SQL})
WHERE is_anomaly AND date >= DATE '{ALERT_AS_OF:%Y-%m-%d}' - INTERVAL {ALERT_LOOKBACK_DAYS} DAY"""

ANOMALY_ALERT_SQL = f"""
SELECT CASE WHEN count(*) = 0 THEN 'No anomalies in the last {ALERT_LOOKBACK_DAYS} day(s).'
  ELSE '{HEADER}' || chr(10) || string_agg(
    '- ' || strftime(date, '%Y-%m-%d') || ' | ' || coalesce(city, 'None') || ' | bookings=' || bookings_total
    || ' | z=' || CAST(CAST(zscore AS DECIMAL(12,2)) AS VARCHAR),
    chr(10) ORDER BY date DESC, abs(zscore) DESC, city ASC NULLS LAST) END AS digest
FROM ({ANOMALIES_DAILY_SQL})
WHERE is_anomaly AND date >= DATE '{ALERT_AS_OF:%Y-%m-%d}' - INTERVAL {ALERT_LOOKBACK_DAYS} DAY"""
