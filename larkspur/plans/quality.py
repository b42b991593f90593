"""Data checks over raw tables and marts, and profiles of raw-data problems."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions import minute_index, trim_spaces, wall_clock
from larkspur.operators.checks import check_relationships, check_report, check_unique
from larkspur.plans import marts
from larkspur.plans.staging import raw_table, raw_weather, staged_bookings, staged_customers, staged_workers
from larkspur.schemas import BOOKING_COLUMNS, CSV_TABLES, DECLARED_CHECKS, RAW_BOOKINGS, RAW_TABLES, WEATHER_MEASURES
from larkspur.session import new_run_folder
from larkspur.sources.feeds import LANDED, LOAD, read_feed
from larkspur.sources.weather import decode_payloads


def model_tables(spark: SparkSession, landing: str, up_to_load: int | None = None) -> dict[str, DataFrame]:
    """Every table the declared checks read, computed from the landed feeds (after
    load ``up_to_load``, or after all loads)."""
    k = up_to_load
    fact = marts.fact_from_feeds(spark, landing, up_to_load=k)
    history = marts.dim_worker_history(marts.worker_snapshot(spark, landing, up_to_load=k))
    return {
        "raw.customers": raw_table(spark, landing, CSV_TABLES[0], up_to_load=k),
        "raw.workers": raw_table(spark, landing, CSV_TABLES[1], up_to_load=k),
        "raw.bookings": raw_table(spark, landing, CSV_TABLES[2], up_to_load=k),
        "dim_customer": marts.dim_customer(staged_customers(spark, landing, up_to_load=k)),
        "dim_worker": marts.dim_worker(staged_workers(spark, landing, up_to_load=k)),
        "fact_bookings": fact,
        "metrics_daily": marts.metrics_daily(fact, raw_weather(spark, landing)),
        "dim_worker_history": history,
        "dim_worker_current": marts.dim_worker_current(history),
    }


def data_check_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The 22 declared checks: failures per check and whether it passed."""
    return check_report(tables, DECLARED_CHECKS)


def build_data_check_report(spark: SparkSession, landing: str) -> DataFrame:
    """The report over all landed feeds; each model is computed and stored once, then checked."""
    folder = new_run_folder(spark, "checked")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    tables = {}
    for name, df in model_tables(spark, landing).items():
        if name == "metrics_daily":
            df = marts.metrics_daily(tables["fact_bookings"], raw_weather(spark, landing))
        elif name == "dim_worker_current":
            df = marts.dim_worker_current(tables["dim_worker_history"])
        tables[name] = stored(name, df)
    return data_check_report(tables)


def raw_duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL raw keys stored more than once, per raw table, with their counts."""
    parts = []
    for t in CSV_TABLES:
        key = t.keys[0]
        parts.append(
            check_unique(raw[t.name], key).select(
                F.lit(t.name).alias("table_name"), F.col(key).alias("key_value"), "occurrences"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_raw_duplicate_keys(spark: SparkSession, landing: str) -> DataFrame:
    return raw_duplicate_keys({t.name: raw_table(spark, landing, t) for t in CSV_TABLES})


def raw_null_versions(raw_bookings: DataFrame) -> DataFrame:
    """Raw booking rows that no guarded upsert can match or update."""
    return raw_bookings.filter(F.col("booking_id").isNull() | F.col("updated_at").isNull()).select(
        *BOOKING_COLUMNS,
        F.when(F.col("booking_id").isNull(), F.lit("booking_id not_null"))
        .otherwise(F.lit("updated_at not_null"))
        .alias("failed_check"),
    )


def build_raw_bookings_null_versions(spark: SparkSession, landing: str) -> DataFrame:
    return raw_null_versions(raw_table(spark, landing, RAW_BOOKINGS))


def orphans(fact: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    return check_relationships(fact, column, parent, column).select("booking_id", column, "requested_date")


def build_orphan_booking_customers(spark: SparkSession, landing: str) -> DataFrame:
    dim = marts.dim_customer(staged_customers(spark, landing))
    return orphans(marts.fact_from_feeds(spark, landing), "customer_id", dim)


def build_orphan_booking_workers(spark: SparkSession, landing: str) -> DataFrame:
    dim = marts.dim_worker(staged_workers(spark, landing))
    return orphans(marts.fact_from_feeds(spark, landing), "worker_id", dim)


RECOGNISED_STATUSES = ("completed", "canceled", "pending")


def status_value_profile(stg: DataFrame) -> DataFrame:
    """Staged status values (exact text, NULL as one value) with counts and whether the
    fact flags recognise them."""
    return stg.groupBy("status").agg(F.count(F.lit(1)).alias("bookings")).select(
        "status", "bookings",
        F.coalesce(F.col("status").isin(*RECOGNISED_STATUSES), F.lit(False)).alias("recognised"),
    )


def build_status_value_profile(spark: SparkSession, landing: str) -> DataFrame:
    return status_value_profile(staged_bookings(spark, landing))


def weather_coverage(metrics: DataFrame) -> DataFrame:
    """Per city: metric rows, rows with no weather at all, and their first and last date."""
    none = F.col("temp_max").isNull() & F.col("temp_min").isNull() & F.col("precipitation").isNull() & F.col(
        "windspeed_max"
    ).isNull()
    return metrics.groupBy("city").agg(
        F.count(F.lit(1)).alias("metric_rows"),
        F.count_if(none).alias("rows_without_weather"),
        F.min(F.when(none, F.col("date"))).alias("first_date"),
        F.max(F.when(none, F.col("date"))).alias("last_date"),
    )


def build_weather_coverage_by_city(spark: SparkSession, landing: str) -> DataFrame:
    return weather_coverage(marts.metrics_from_feeds(spark, landing))


def late_rows_by_load(feed: DataFrame) -> DataFrame:
    """Per load: rows, rows older than the previous load's landing, rows without a
    version, and the greatest whole-day lag between version and landing."""
    micros = F.expr(f"timestampdiff(MICROSECOND, updated_at, {LANDED})")
    lag_days = F.floor(micros / F.lit(86_400_000_000))
    return feed.groupBy(LOAD).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("updated_at") < F.col(LANDED) - F.expr("INTERVAL 7 DAYS")).alias("late_rows"),
        F.count_if(F.col("updated_at").isNull()).alias("null_version_rows"),
        F.max(lag_days).cast("bigint").alias("max_lag_days"),
    )


def build_late_booking_rows_by_load(spark: SparkSession, landing: str) -> DataFrame:
    return late_rows_by_load(read_feed(spark, landing, "booking_feed"))


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """One row per landed booking row and failed rule, with the reason."""
    bid = F.col("booking_id")
    reasons = F.filter(
        F.array(
            F.when(bid.isNull(), F.lit("null_booking_id")),
            F.when(F.col("updated_at").isNull(), F.lit("null_updated_at")),
            F.when(bid.isNotNull() & (bid != trim_spaces(bid)), F.lit("padded_booking_id")),
        ),
        lambda r: r.isNotNull(),
    )
    return feed.select("booking_id", F.col(LOAD).cast("int").alias(LOAD), "updated_at", F.explode(reasons).alias("reason"))


def build_quarantine_booking_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Quarantined rows, written to ``ops.quarantined_bookings``; the rest load as usual."""
    from larkspur.sources.tables import Warehouse

    return Warehouse.fresh(spark).replace(
        quarantine_rows(read_feed(spark, landing, "booking_feed")), "ops.quarantined_bookings"
    )


FRESHNESS_AS_OF = datetime(2026, 1, 7, 3, 0, 0)
FRESHNESS_MAX_AGE_DAYS = 8


def source_freshness(tables: dict[str, DataFrame], as_of: datetime, max_age_days: int) -> DataFrame:
    """Per source: newest version, its age in minute boundaries at ``as_of``, stale flag."""
    parts = []
    for name, df in tables.items():
        latest = df.agg(F.max("updated_at").alias("latest_updated_at"))
        age = minute_index(wall_clock(as_of)) - minute_index("latest_updated_at")
        parts.append(
            latest.select(
                F.lit(name).alias("table_name"), "latest_updated_at", age.alias("age_minutes"),
                (F.col("latest_updated_at").isNull() | (age > max_age_days * 1440)).alias("is_stale"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_tables(spark: SparkSession, landing: str) -> dict[str, DataFrame]:
    out = {t.name: raw_table(spark, landing, t) for t in CSV_TABLES}
    out[RAW_TABLES[3].name] = raw_weather(spark, landing)
    return out


def build_source_freshness(spark: SparkSession, landing: str) -> DataFrame:
    return source_freshness(raw_tables(spark, landing), FRESHNESS_AS_OF, FRESHNESS_MAX_AGE_DAYS)


def payload_revision_drift(days: DataFrame) -> DataFrame:
    """Per city and date, how far later weather fetches moved each measure from its first value.

    ``days`` are decoded payload days.  A change is the latest non-NULL value minus the earliest
    one, by fetch time, then fetch id, then position; NULL with fewer than two values.  Both
    ends are plain aggregates, so days that were fetched often are reduced before the shuffle,
    and the order in which payloads are stored never matters.
    """
    order = F.struct("fetched_at", "fetch_id", "position")

    def change(measure: str):
        at = F.when(F.col(measure).isNotNull(), order)
        moved = F.max_by(measure, at) - F.min_by(measure, at)
        return F.when(F.count(measure) > 1, moved).alias(f"{measure}_change")

    return days.filter("date is not null").groupBy("city", "date").agg(
        F.size(F.collect_set("fetch_id")).cast("bigint").alias("fetches"),
        F.min("fetched_at").cast("timestamp_ntz").alias("first_fetched_at"),
        F.max("fetched_at").cast("timestamp_ntz").alias("last_fetched_at"),
        *map(change, WEATHER_MEASURES),
    )


def build_payload_revision_drift(spark: SparkSession, landing: str) -> DataFrame:
    return payload_revision_drift(decode_payloads(read_feed(spark, landing, "weather_payloads")))


# ---------------------------------------------------------------- oracle SQL

from larkspur.plans.marts import FACT_BOOKINGS_SQL, METRICS_DAILY_SQL
from larkspur.plans.sql import RAW_BOOKINGS_SQL, RAW_CUSTOMERS_SQL, RAW_WORKERS_SQL
from larkspur.plans.staging import STG_BOOKINGS_SQL, STG_CUSTOMERS_SQL, STG_WORKERS_SQL

RAW_DUPLICATE_KEYS_SQL = f"""
SELECT 'raw.customers' AS table_name, customer_id AS key_value, count(*) AS occurrences
FROM ({RAW_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'raw.workers', worker_id, count(*) FROM ({RAW_WORKERS_SQL})
WHERE worker_id IS NOT NULL GROUP BY worker_id HAVING count(*) > 1
UNION ALL
SELECT 'raw.bookings', booking_id, count(*) FROM ({RAW_BOOKINGS_SQL})
WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1"""

RAW_BOOKINGS_NULL_VERSIONS_SQL = f"""
SELECT *, CASE WHEN booking_id IS NULL THEN 'booking_id not_null' ELSE 'updated_at not_null' END AS failed_check
FROM ({RAW_BOOKINGS_SQL}) WHERE booking_id IS NULL OR updated_at IS NULL"""

ORPHAN_BOOKING_CUSTOMERS_SQL = f"""
SELECT booking_id, customer_id, requested_date FROM ({FACT_BOOKINGS_SQL}) f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({STG_CUSTOMERS_SQL}) d WHERE d.customer_id = f.customer_id)"""

ORPHAN_BOOKING_WORKERS_SQL = f"""
SELECT booking_id, worker_id, requested_date FROM ({FACT_BOOKINGS_SQL}) f
WHERE worker_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({STG_WORKERS_SQL}) d WHERE d.worker_id = f.worker_id)"""

STATUS_VALUE_PROFILE_SQL = f"""
SELECT status, count(*) AS bookings, coalesce(status IN ('completed', 'canceled', 'pending'), FALSE) AS recognised
FROM ({STG_BOOKINGS_SQL}) GROUP BY status"""

WEATHER_COVERAGE_BY_CITY_SQL = f"""
SELECT city, count(*) AS metric_rows,
  count(*) FILTER (WHERE temp_max IS NULL AND temp_min IS NULL AND precipitation IS NULL AND windspeed_max IS NULL) AS rows_without_weather,
  min(date) FILTER (WHERE temp_max IS NULL AND temp_min IS NULL AND precipitation IS NULL AND windspeed_max IS NULL) AS first_date,
  max(date) FILTER (WHERE temp_max IS NULL AND temp_min IS NULL AND precipitation IS NULL AND windspeed_max IS NULL) AS last_date
FROM ({METRICS_DAILY_SQL}) GROUP BY city"""

LATE_BOOKING_ROWS_BY_LOAD_SQL = """
SELECT CAST(load_no AS INTEGER) AS load_no, count(*) AS row_count,
  count(*) FILTER (WHERE updated_at < landed_at - INTERVAL 7 DAY) AS late_rows,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_version_rows,
  CAST(max(floor(epoch_us(landed_at - updated_at) / 86400000000.0)) AS BIGINT) AS max_lag_days
FROM booking_feed GROUP BY load_no"""

QUARANTINE_BOOKING_ROWS_SQL = """
SELECT booking_id, CAST(load_no AS INTEGER) AS load_no, updated_at, 'null_booking_id' AS reason FROM booking_feed WHERE booking_id IS NULL
UNION ALL
SELECT booking_id, CAST(load_no AS INTEGER), updated_at, 'null_updated_at' FROM booking_feed WHERE updated_at IS NULL
UNION ALL
SELECT booking_id, CAST(load_no AS INTEGER), updated_at, 'padded_booking_id' FROM booking_feed
WHERE booking_id IS NOT NULL AND booking_id <> trim(booking_id, ' ')"""

from larkspur.plans.marts import DIM_WORKER_CURRENT_SQL, DIM_WORKER_HISTORY_SQL
from larkspur.plans.sql import RAW_WEATHER_SQL


def _check_sql(table: str, column: str, kind: str, source: str, parent: str | None = None, field: str | None = None) -> str:
    if kind == "not_null":
        failures = f"(SELECT count(*) FROM ({source}) WHERE {column} IS NULL)"
    elif kind == "unique":
        failures = (f"(SELECT count(*) FROM (SELECT {column} FROM ({source}) WHERE {column} IS NOT NULL "
                    f"GROUP BY {column} HAVING count(*) > 1))")
    else:
        failures = (f"(SELECT count(*) FROM ({source}) c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                    f"(SELECT 1 FROM ({parent}) p WHERE p.{field} = c.{column}))")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS check_kind, "
            f"CAST({failures} AS BIGINT) AS failures")


_SOURCES = {
    "raw.customers": RAW_CUSTOMERS_SQL, "raw.workers": RAW_WORKERS_SQL, "raw.bookings": RAW_BOOKINGS_SQL,
    "dim_customer": STG_CUSTOMERS_SQL, "dim_worker": STG_WORKERS_SQL, "fact_bookings": FACT_BOOKINGS_SQL,
    "metrics_daily": METRICS_DAILY_SQL, "dim_worker_history": DIM_WORKER_HISTORY_SQL,
    "dim_worker_current": DIM_WORKER_CURRENT_SQL,
}

DATA_CHECK_REPORT_SQL = "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    _check_sql(c.table, c.column, c.kind, _SOURCES[c.table],
               _SOURCES.get(c.parent) if c.parent else None, c.parent_column)
    for c in DECLARED_CHECKS
) + "\n)"

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, max(updated_at) AS latest_updated_at,
  date_diff('minute', date_trunc('minute', max(updated_at)), TIMESTAMP '{FRESHNESS_AS_OF:%Y-%m-%d %H:%M:%S}') AS age_minutes,
  coalesce(date_diff('minute', date_trunc('minute', max(updated_at)), TIMESTAMP '{FRESHNESS_AS_OF:%Y-%m-%d %H:%M:%S}')
           > {FRESHNESS_MAX_AGE_DAYS * 1440}, TRUE) AS is_stale
FROM ({sql})"""
    for name, sql in (("raw.customers", RAW_CUSTOMERS_SQL), ("raw.workers", RAW_WORKERS_SQL),
                      ("raw.bookings", RAW_BOOKINGS_SQL), ("raw.weather", RAW_WEATHER_SQL))
)
