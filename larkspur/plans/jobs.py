"""Whole jobs: refresh the marts over the raw tables, maintain the stored fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.history import VALID_FROM, VALID_TO, history_from_loads, snapshot_step
from larkspur.operators.timeline import FROM, TO, expand_loads
from larkspur.plans import marts
from larkspur.plans.copies import store_after_each_load
from larkspur.plans.quality import data_check_report
from larkspur.plans.staging import (
    raw_table,
    raw_weather,
    staged_bookings,
    staged_customers,
    staged_workers,
    stg_bookings,
    stg_customers,
    stg_weather,
    stg_workers,
)
from larkspur.plans.weekly import staged_bookings_timeline
from larkspur.schemas import CSV_TABLES, RAW_BOOKINGS, RAW_WEATHER, RAW_WORKERS, WORKER_COLUMNS
from larkspur.sources.feeds import LOAD, feed_rows, load_calendar
from larkspur.sources.tables import Warehouse

SNAPSHOT = "staging.workers_snapshot"


def take_worker_snapshot(wh: Warehouse) -> DataFrame:
    """Snapshot raw workers into the stored history (timestamp strategy)."""
    previous = wh.table(SNAPSHOT) if wh.exists(SNAPSHOT) else None
    return wh.replace(snapshot_step(previous, wh.table("raw.workers"), ["worker_id"]), SNAPSHOT)


def refresh_marts(wh: Warehouse) -> DataFrame:
    """Snapshot workers, publish the staging views, rebuild every mart from the raw
    tables and return the 22-row data-check report over the stored tables."""
    snapshot = take_worker_snapshot(wh)
    s_cust = wh.publish_view(stg_customers(wh.table("raw.customers")), "stg_customers")
    s_work = wh.publish_view(stg_workers(wh.table("raw.workers")), "stg_workers")
    s_book = wh.publish_view(stg_bookings(wh.table("raw.bookings")), "stg_bookings")
    s_weat = wh.publish_view(stg_weather(wh.table("raw.weather")), "stg_weather")
    tables = {
        "raw.customers": wh.table("raw.customers"),
        "raw.workers": wh.table("raw.workers"),
        "raw.bookings": wh.table("raw.bookings"),
        "dim_customer": wh.replace(marts.dim_customer(s_cust), "marts.dim_customer"),
        "dim_worker": wh.replace(marts.dim_worker(s_work), "marts.dim_worker"),
        "fact_bookings": wh.replace(marts.fact_bookings(s_book), "marts.fact_bookings", sort_by=marts.FACT_CLUSTER),
    }
    history = wh.replace(marts.dim_worker_history(snapshot), "marts.dim_worker_history")
    tables["dim_worker_history"] = history
    tables["dim_worker_current"] = wh.replace(marts.dim_worker_current(history), "marts.dim_worker_current")
    metrics = wh.replace(marts.metrics_daily(tables["fact_bookings"], s_weat), "marts.metrics_daily")
    tables["metrics_daily"] = metrics
    wh.replace(marts.anomalies_daily(metrics), "marts.anomalies_daily")
    return data_check_report(tables)


def seed_raw_from_feeds(spark: SparkSession, wh: Warehouse, landing: str, *, without_load: int | None = None) -> None:
    """Store the raw tables as all weekly loads leave them, and the worker history as a
    snapshot after every load leaves it.  ``without_load`` is left out of all CSV feeds, as if it
    had never landed."""
    for t in CSV_TABLES:
        wh.replace(raw_table(spark, landing, t, without_load=without_load), t.name)
    wh.replace(raw_weather(spark, landing), RAW_WEATHER.name)
    wh.replace(marts.worker_snapshot(spark, landing, without_load=without_load), SNAPSHOT)


#: The marts that hold one row per record, with the record's id.
RECORD_MARTS = {"dim_customer": "customer_id", "dim_worker": "worker_id", "fact_bookings": "booking_id"}


def lost_records(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``record_id`` and ``change`` of each row of ``before`` that is gone or differs in ``after``.

    Ids and all columns compare with NULL equal to NULL; both tables hold an id once.
    """
    row = F.struct(*before.columns)
    old = before.select(F.col(key).alias("record_id"), row.alias("old"))
    new = after.select(F.col(key).alias("_id"), row.alias("new"))
    change = F.when(F.col("new").isNull(), "gone").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    return old.join(new, F.col("record_id").eqNullSafe(F.col("_id")), "left").select(
        "record_id", change.alias("change")).filter("change is not null")


def withdraw_load(spark: SparkSession, wh: Warehouse, landing: str, load: int) -> DataFrame:
    """Rebuild raw tables, worker history and marts in ``wh`` without one weekly load.

    Returns every customer, worker and booking that is lost or reverts to an earlier state.  A
    record that was sent again later comes back with that later load.
    """
    seed_raw_from_feeds(spark, wh, landing, without_load=load)
    refresh_marts(wh)
    before = {
        "dim_customer": marts.dim_customer(staged_customers(spark, landing)),
        "dim_worker": marts.dim_worker(staged_workers(spark, landing)),
        "fact_bookings": marts.fact_from_feeds(spark, landing),
    }
    changes = [
        lost_records(before[name], wh.table(f"marts.{name}"), key).select(F.lit(name).alias("table_name"), "record_id", "change")
        for name, key in RECORD_MARTS.items()
    ]
    return changes[0].union(changes[1]).union(changes[2])


#: The load that the standing report undoes.
FAULTY_LOAD = 26


def build_withdraw_faulty_load(spark: SparkSession, landing: str) -> DataFrame:
    return withdraw_load(spark, Warehouse.fresh(spark), landing, FAULTY_LOAD)


def build_refresh_marts(spark: SparkSession, landing: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    seed_raw_from_feeds(spark, wh, landing)
    return refresh_marts(wh)


def build_fact_bookings_clustered_write(spark: SparkSession, landing: str) -> DataFrame:
    """Store the fact clustered by (requested_date, city), then rebuild it from the
    stored table itself: the replacement never leaves a missing or partial table."""
    wh = Warehouse.fresh(spark)
    wh.replace(marts.fact_from_feeds(spark, landing), "marts.fact_bookings", sort_by=marts.FACT_CLUSTER)
    again = wh.table("marts.fact_bookings")
    return wh.replace(again, "marts.fact_bookings", sort_by=marts.FACT_CLUSTER)


def versions_by_load(versions: DataFrame, end: str) -> DataFrame:
    """History rows as they stand after each load, as intervals of loads.

    ``_from`` is the load that brought a version and ``_from_next`` the one that brought the next:
    up to that load the version is open, so its ``end`` is NULL.
    """
    closed = F.col(f"{FROM}_next")
    state = lambda value, since, until: F.struct(value.alias(end), since.alias(FROM), until.alias(TO))
    no_end, never = (F.lit(None).cast(versions.schema[c].dataType) for c in (end, FROM))
    both = F.array(state(no_end, F.col(FROM), closed), state(F.col(end), closed, never))
    rest = [c for c in versions.columns if c not in (end, FROM, f"{FROM}_next")]
    return versions.select(*rest, F.inline(F.filter(both, lambda s: s[FROM].isNotNull())))


def build_worker_snapshot(spark: SparkSession, landing: str) -> DataFrame:
    """The worker history, kept in ``staging.workers_snapshot`` and stored after every load."""
    wh = Warehouse.fresh(spark)
    versions = history_from_loads(feed_rows(spark, landing, RAW_WORKERS), WORKER_COLUMNS, ["worker_id"], opened_at=FROM)
    store_after_each_load(wh, versions_by_load(versions, VALID_TO), SNAPSHOT, loads_of(spark, landing))
    return wh.table(SNAPSHOT)


def loads_of(spark: SparkSession, landing: str) -> list[int]:
    return [r[0] for r in load_calendar(spark, landing).select(LOAD).collect()]


def build_fact_bookings_incremental_merge(spark: SparkSession, landing: str) -> DataFrame:
    """The fact stored after one run per load, each merging its whole model by booking id.

    Rows with an id are replaced by every later model, so they stand as the model of that load has
    them.  The row without one matches nothing: each run adds it again, and it stays.
    """
    wh = Warehouse.fresh(spark)
    loads = loads_of(spark, landing)
    models = marts.fact_bookings(staged_bookings_timeline(feed_rows(spark, landing, RAW_BOOKINGS)), keep=(FROM, TO))
    added = expand_loads(models.filter("booking_id is null"), loads).withColumnRenamed(LOAD, FROM).withColumn(TO, F.lit(None).cast("int"))
    states = models.filter("booking_id is not null").unionByName(added)
    store_after_each_load(wh, states, "marts.fact_bookings", loads)
    return wh.table("marts.fact_bookings")


# ---------------------------------------------------------------- oracle SQL

from larkspur.plans.marts import FACT_BOOKINGS_SQL, fact_sql
from larkspur.schemas import BOOKING_COLUMNS as _COLS

_TIE = ", ".join(f"{c} ASC NULLS LAST" for c in _COLS if c not in ("booking_id", "updated_at"))
FACT_BOOKINGS_INCREMENTAL_MERGE_SQL = FACT_BOOKINGS_SQL + "\nUNION ALL\n" + fact_sql(f"""
SELECT {', '.join(_COLS)} FROM (
  SELECT n.*, row_number() OVER (PARTITION BY k ORDER BY updated_at DESC NULLS LAST, {_TIE}) AS rn
  FROM (
    SELECT l.k, b.* REPLACE (trim(customer_id, ' ') AS customer_id, trim(worker_id, ' ') AS worker_id,
                             lower(status) AS status)
    FROM booking_feed b
    JOIN (SELECT DISTINCT load_no AS k FROM booking_feed) l ON b.load_no <= l.k
    WHERE b.booking_id IS NULL AND l.k < (SELECT max(load_no) FROM booking_feed)) n)
WHERE rn = 1""")
