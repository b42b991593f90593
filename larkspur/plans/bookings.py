"""Reports on single bookings: their versions, clashing jobs, unfilled demand and what drives unusual days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions import trim_spaces
from larkspur.operators.asof import match_versions
from larkspur.operators.dedupe import latest_per_key
from larkspur.operators.history import VALID_FROM, VALID_TO
from larkspur.operators.timeseries import trailing_window
from larkspur.plans import marts
from larkspur.schemas import BOOKING_COLUMNS, RAW_BOOKINGS
from larkspur.sources.feeds import LOAD, feed_rows
from larkspur.sources.tables import Warehouse

HISTORY = "marts.booking_history"


def booking_history(landed: DataFrame) -> DataFrame:
    """Every version of each booking from all landed rows, whenever they arrived.

    A version sent more than once counts as the latest load has it, so a correction wins.  One that
    changes nothing but its time is part of the version before.  Periods of a booking neither
    overlap nor leave gaps, and the last one is open.
    """
    ids = ("booking_id", "customer_id", "worker_id")
    rows = landed.filter("booking_id is not null and updated_at is not null").withColumns(
        {c: trim_spaces(c) for c in ids} | {"status": F.lower("status")}).select(*BOOKING_COLUMNS, LOAD)
    rest = [c for c in BOOKING_COLUMNS if c not in ("booking_id", "updated_at")]
    versions = latest_per_key(rows, ["booking_id", "updated_at"], LOAD, rest)
    in_time = Window.partitionBy("booking_id").orderBy("updated_at")
    state = F.struct(*rest)
    changed = versions.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).filter("not _same")
    return changed.select(
        "booking_id", F.col("updated_at").alias(VALID_FROM), F.lead("updated_at").over(in_time).alias(VALID_TO), *rest)


def build_booking_history_backfill(spark: SparkSession, landing: str) -> DataFrame:
    """The history of all bookings, stored as a table of its own."""
    return Warehouse.fresh(spark).replace(booking_history(feed_rows(spark, landing, RAW_BOOKINGS)), HISTORY)


def double_booked_jobs(fact: DataFrame) -> DataFrame:
    """Jobs that share a moment with other jobs of the same worker, and with how many.

    A job clashes with all jobs that start before its end, without those that end by its start and
    itself.  Both numbers are running counts over the worker's starts and ends, so no pairs are
    built.  Counts of earlier days are added up by day, and only the events of one day are sorted
    together, however many jobs a worker has.
    """
    job = ("worker_id", "booking_id", "city", "assigned_at", "completed_at")
    jobs = fact.filter("booking_id is not null and worker_id is not null and completed_at > assigned_at").select(*job)
    event = lambda at, starts: F.struct(F.col(at).alias("at"), F.lit(starts).alias("starts"), F.lit(1 - starts).alias("ends"))
    events = jobs.select(*job, F.inline(F.array(event("assigned_at", 1), event("completed_at", 0)))).withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("worker_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("worker_id", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")).select(
        "worker_id", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("starts", "ends")])
    # at one moment ends come before starts: jobs that only touch do not clash
    so_far = Window.partitionBy("worker_id", "day").orderBy("at", "starts")
    counted = events.withColumns({f"{c}_today": F.sum(c).over(so_far) for c in ("starts", "ends")}).join(days, ["worker_id", "day"])
    begun, over = F.col("starts_before") + F.col("starts_today"), F.col("ends_before") + F.col("ends_today")
    clashes = F.sum(F.when(F.col("ends") == 1, begun).otherwise(-over)) - 1
    return counted.groupBy(*job).agg(clashes.cast("bigint").alias("clashes")).filter("clashes > 0")


def build_double_booked_jobs(spark: SparkSession, landing: str) -> DataFrame:
    return double_booked_jobs(marts.fact_from_feeds(spark, landing))


def idle_workers(fact: DataFrame, history: DataFrame, days: DataFrame) -> DataFrame:
    """``date``, ``city`` and ``worker_id`` of active workers to whom no booking was assigned that day.

    ``days`` is one row with the ``first`` and ``last`` date asked for.  A worker counts for the city
    and activity that the history has at the start of the day.  The joins are merge joins: Spark
    judges a row for every worker and day by the size of the worker table, and would send them all
    through the driver.
    """
    first, last = days.first()
    if first is None:
        first = last = "1970-01-01"
    dates = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    asked = history.select(trim_spaces("worker_id").alias("worker_id")).filter("worker_id is not null").distinct().select(
        "worker_id", dates.alias("date")).withColumn("start", F.col("date").cast("timestamp_ntz")).hint("merge")
    prefer = [F.col(f"_v_{c}").asc_nulls_last() for c in ("worker_type", "city", "is_active")]
    versions = history.select("worker_id", "worker_type", "city", "is_active", VALID_FROM, VALID_TO).hint("merge")
    states = match_versions(asked, versions, F.col("worker_id"), trim_spaces("worker_id"), "start", prefer=prefer)
    busy = fact.filter("worker_id is not null and assigned_at is not null").select("worker_id", F.to_date("assigned_at").alias("date"))
    active = states.filter("_v_is_active and _v_city is not null").select("date", F.col("_v_city").alias("city"), "worker_id")
    return active.join(busy.hint("merge"), ["worker_id", "date"], "left_anti")


def match_unassigned_bookings(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each pending booking without a worker, with an idle worker of its city that day if one is left.

    Both sides are numbered within a date and city, the earliest request first, and equal numbers
    meet, so no worker is given two bookings on one date.
    """
    unassigned = fact.filter("status = 'pending' and worker_id is null and booking_id is not null and city is not null")
    place = lambda *order: F.row_number().over(Window.partitionBy("date", "city").orderBy(*order))
    waiting = unassigned.select("booking_id", F.col("requested_date").alias("date"), "city", "requested_at").withColumn(
        "place", place("requested_at", "booking_id"))
    days = unassigned.agg(F.min("requested_date").alias("first"), F.max("requested_date").alias("last"))
    idle = idle_workers(fact, history, days).withColumn("place", place("worker_id"))
    return waiting.join(idle.hint("merge"), ["date", "city", "place"], "left").select("booking_id", F.col("date").alias("requested_date"), "city", "worker_id")


def build_match_unassigned_bookings(spark: SparkSession, landing: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    fact = wh.replace(marts.fact_from_feeds(spark, landing), "marts.fact_bookings")
    return match_unassigned_bookings(fact, marts.dim_worker_history(marts.worker_snapshot(spark, landing)))


#: What a surge or dip may be due to.
DRIVERS = ("channel", "customer_id")


def anomaly_drivers(fact: DataFrame, rows: int = 30) -> DataFrame:
    """For each unusual city-day, how many bookings each channel and customer made and usually makes.

    Usual is the mean over the same preceding rows of the city that the day's score rests on.
    Bookings are counted per date, city and value first; only those small counts meet the days.
    """
    scored = marts.scored_metrics(marts.booking_totals(fact), rows).withColumn(
        "before", F.collect_list("date").over(trailing_window(["city"], "date", rows)))
    days = scored.filter("is_anomaly").select("date", "city", F.size("before").alias("n"), F.explode(F.concat(
        F.array(F.struct(F.col("date").alias("day"), F.lit(True).alias("own"))),
        F.transform("before", lambda d: F.struct(d.alias("day"), F.lit(False).alias("own"))))).alias("of")).select("date", "city", "n", "of.*")
    counts = reduce(DataFrame.unionByName, [
        fact.groupBy(F.col("requested_date").alias("_day"), F.col("city").alias("_city"), F.col(d).alias("value")).agg(
            F.count(F.lit(1)).alias("count")).withColumn("dimension", F.lit(d)) for d in DRIVERS])
    same = F.col("day").eqNullSafe(F.col("_day")) & F.col("city").eqNullSafe(F.col("_city"))
    made = lambda own: F.coalesce(F.sum(F.when(F.col("own") == own, F.col("count"))), F.lit(0))
    found = days.join(counts, same).groupBy("date", "city", "dimension", "value", "n").agg(
        made(True).cast("bigint").alias("bookings"), (made(False) / F.col("n")).alias("usual"))
    return found.select("date", "city", "dimension", "value", "bookings", "usual", (F.col("bookings") - F.col("usual")).alias("excess"))


def build_anomaly_drivers(spark: SparkSession, landing: str) -> DataFrame:
    return anomaly_drivers(Warehouse.fresh(spark).replace(marts.fact_from_feeds(spark, landing), "marts.fact_bookings"))
