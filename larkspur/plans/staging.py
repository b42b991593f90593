"""Raw tables rebuilt from the landed feeds, and the staging models over them.

Raw tables follow the weekly loads applied in order with the version-guarded upsert
(computed in one keyed pass, see ``operators.replay``).  Staging trims ids, normalises a
few values and keeps the newest row per cleaned id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions import trim_spaces, wall_clock
from larkspur.operators.dedupe import latest_per_key
from larkspur.operators.replay import CLUSTER, replay_loads, replay_parts
from larkspur.plans.sql import (
    RAW_BOOKINGS_SQL,
    RAW_CUSTOMERS_SQL,
    RAW_WEATHER_SQL,
    RAW_WORKERS_SQL,
    latest_sql,
)
from larkspur.schemas import (
    BOOKING_COLUMNS,
    CUSTOMER_COLUMNS,
    RAW_BOOKINGS,
    RAW_CUSTOMERS,
    RAW_WORKERS,
    RawTable,
    WEATHER_COLUMNS,
    WORKER_COLUMNS,
)
from larkspur.sources.feeds import LOAD, feed_rows, read_feed
from larkspur.sources.weather import decode_payloads, latest_fetch_per_day, triage_payloads


# ---------------------------------------------------------------- raw tables


def replay_raw(feed: DataFrame, table: RawTable, *, guarded: bool = True, cluster_on_trimmed: bool = False) -> DataFrame:
    """Stored rows of ``table`` after applying every load in ``feed`` in order."""
    key = table.keys[0]
    cluster = trim_spaces(key) if cluster_on_trimmed else None
    return replay_loads(feed, table.columns, table.keys, table.version, LOAD, guarded=guarded, cluster=cluster)


def raw_table(spark: SparkSession, landing: str, table: RawTable, *, up_to_load: int | None = None,
              without_load: int | None = None, cluster_on_trimmed: bool = False) -> DataFrame:
    """A raw table as it stands after all loads (or after load ``up_to_load``), or as if
    ``without_load`` had never landed."""
    feed = feed_rows(spark, landing, table)
    if up_to_load is not None:
        feed = feed.filter(F.col(LOAD) <= up_to_load)
    if without_load is not None:
        feed = feed.filter(F.col(LOAD) != without_load)
    return replay_raw(feed, table, cluster_on_trimmed=cluster_on_trimmed)


def raw_weather_from_payloads(payloads: DataFrame) -> DataFrame:
    """Raw weather from landed payloads: ok payloads decoded, latest fetch per day."""
    return latest_fetch_per_day(decode_payloads(payloads))


def raw_weather(spark: SparkSession, landing: str, *, fetched_before=None) -> DataFrame:
    payloads = read_feed(spark, landing, "weather_payloads")
    if fetched_before is not None:
        payloads = payloads.filter(F.col("fetched_at") < wall_clock(fetched_before))
    return raw_weather_from_payloads(payloads)


# ---------------------------------------------------------------- staging models


def _trimmed_key(raw: DataFrame, key: str) -> DataFrame:
    """Replace ``key`` by its trimmed value, reusing the replay's shuffle column if present."""
    if CLUSTER in raw.columns:
        return raw.withColumn(key, F.col(CLUSTER)).drop(CLUSTER)
    return raw.withColumn(key, trim_spaces(key))


def stg_customers(raw: DataFrame) -> DataFrame:
    """Trim the id, lower-case the e-mail, keep the newest row per trimmed id."""
    df = _trimmed_key(raw, "customer_id").withColumn("email", F.lower("email"))
    return latest_per_key(df.select(*CUSTOMER_COLUMNS), ["customer_id"], "updated_at")


def stg_workers(raw: DataFrame) -> DataFrame:
    """Trim the id, keep the newest row per trimmed id; inactive workers stay."""
    df = _trimmed_key(raw, "worker_id")
    return latest_per_key(df.select(*WORKER_COLUMNS), ["worker_id"], "updated_at")


def stg_bookings(raw: DataFrame) -> DataFrame:
    """Trim three ids, lower-case the status (not trimmed), keep the newest row per
    trimmed booking id."""
    df = (
        _trimmed_key(raw, "booking_id")
        .withColumn("customer_id", trim_spaces("customer_id"))
        .withColumn("worker_id", trim_spaces("worker_id"))
        .withColumn("status", F.lower("status"))
    )
    return latest_per_key(df.select(*BOOKING_COLUMNS), ["booking_id"], "updated_at")


def stg_weather(raw: DataFrame) -> DataFrame:
    """Raw weather with its declared types; repeats and NULL dates kept."""
    return raw.select(
        F.col("city").cast("string"),
        F.col("date").cast("date"),
        *[F.col(c).cast("double") for c in ("temp_max", "temp_min", "precipitation", "windspeed_max")],
        F.col("updated_at").cast("timestamp_ntz"),
    )


def staged_from_feed(spark: SparkSession, landing: str, table: RawTable, stage, *,
                     up_to_load: int | None = None) -> DataFrame:
    """A staging model straight from a feed with one shuffle for the keyed rows.

    The replay shuffles on the trimmed key, so staging the keyed rows reuses that
    partitioning.  Rows with a NULL key form one staging group of their own; staging
    them separately keeps them out of that shuffle, and their top-1 runs partially
    before its own small exchange however many there are.
    """
    feed = feed_rows(spark, landing, table)
    if up_to_load is not None:
        feed = feed.filter(F.col(LOAD) <= up_to_load)
    key = table.keys[0]
    keyed, null_keyed = replay_parts(feed, table.columns, table.keys, table.version, LOAD,
                                     cluster=trim_spaces(key))
    return stage(keyed).unionByName(stage(null_keyed.drop(CLUSTER)))


def staged_bookings(spark: SparkSession, landing: str, *, up_to_load: int | None = None) -> DataFrame:
    """stg_bookings straight from the booking feed."""
    return staged_from_feed(spark, landing, RAW_BOOKINGS, stg_bookings, up_to_load=up_to_load)


def staged_customers(spark: SparkSession, landing: str, *, up_to_load: int | None = None) -> DataFrame:
    return staged_from_feed(spark, landing, RAW_CUSTOMERS, stg_customers, up_to_load=up_to_load)


def staged_workers(spark: SparkSession, landing: str, *, up_to_load: int | None = None) -> DataFrame:
    return staged_from_feed(spark, landing, RAW_WORKERS, stg_workers, up_to_load=up_to_load)


def build_stg_customers(spark: SparkSession, landing: str) -> DataFrame:
    return staged_customers(spark, landing)


def build_stg_workers(spark: SparkSession, landing: str) -> DataFrame:
    return staged_workers(spark, landing)


def build_stg_bookings(spark: SparkSession, landing: str) -> DataFrame:
    return staged_bookings(spark, landing)


def build_stg_weather(spark: SparkSession, landing: str) -> DataFrame:
    return stg_weather(raw_weather(spark, landing))


# ---------------------------------------------------------------- oracle SQL

STG_CUSTOMERS_SQL = latest_sql(
    f"SELECT * REPLACE (lower(email) AS email) FROM ({RAW_CUSTOMERS_SQL})",
    CUSTOMER_COLUMNS, "trim(customer_id, ' ')", "customer_id",
)
STG_WORKERS_SQL = latest_sql(RAW_WORKERS_SQL, WORKER_COLUMNS, "trim(worker_id, ' ')", "worker_id")
STG_BOOKINGS_SQL = latest_sql(
    f"SELECT * REPLACE (trim(customer_id, ' ') AS customer_id, trim(worker_id, ' ') AS worker_id, "
    f"lower(status) AS status) FROM ({RAW_BOOKINGS_SQL})",
    BOOKING_COLUMNS, "trim(booking_id, ' ')", "booking_id",
)
STG_WEATHER_SQL = f"SELECT {', '.join(WEATHER_COLUMNS)} FROM ({RAW_WEATHER_SQL})"
