"""Staffing: how many jobs run at once, and how many workers are there for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions import trim_spaces
from larkspur.operators.history import VALID_FROM, VALID_TO
from larkspur.plans import marts


def job_peaks(fact: DataFrame) -> DataFrame:
    """Per date and city with a job under way: the most jobs at one moment, and the first such moment.

    A job runs from ``assigned_at`` up to, not including, ``completed_at``.  It is cut at midnight,
    so each date is swept on its own: starts and ends are added up per moment before the
    shuffle, and their running sum is the number of jobs under way.
    """
    midnight = lambda day: day.cast("timestamp_ntz")
    last_moment = F.col("completed_at") - F.expr("INTERVAL 1 MICROSECOND")
    jobs = fact.filter("city is not null and completed_at > assigned_at").select(
        "city", "assigned_at", "completed_at", F.explode(F.sequence(F.to_date("assigned_at"), F.to_date(last_moment))).alias("date"))
    start = F.greatest("assigned_at", midnight(F.col("date")))
    ends_today = F.col("completed_at") < midnight(F.date_add("date", 1))
    moment = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    events = jobs.select("date", "city", F.inline(F.array_compact(F.array(
        moment(start, 1), F.when(ends_today, moment(F.col("completed_at"), -1))))))
    changes = events.groupBy("date", "city", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("date", "city").orderBy("at"))
    return changes.withColumn("jobs", running).groupBy("date", "city").agg(
        F.max("jobs").cast("bigint").alias("peak_jobs"), F.min_by("at", F.struct(-F.col("jobs"), "at")).alias("peak_at"))


def with_active_workers(moments: DataFrame, history: DataFrame, at: str = "peak_at") -> DataFrame:
    """Add ``active_workers``: distinct workers of the city that were active at ``at``.

    ``moments`` has one row for each ``date`` and ``city``, and ``at`` lies on that date.  Overlapping
    versions of one worker (its id with and without spaces) are merged first.  What changed
    before the date is added up by day, so only the changes of the day itself meet each moment.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    active = history.filter(F.col("is_active") & F.col("city").isNotNull() & F.col("worker_id").isNotNull()).select(
        "city", trim_spaces("worker_id").alias("worker"), F.col(VALID_FROM).alias("start"), F.coalesce(VALID_TO, far).alias("end"),
    ).filter("start < end")
    one = Window.partitionBy("city", "worker").orderBy("start", "end")
    reached = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(reached.isNull() | (F.col("start") > reached), 1).otherwise(0)
    spans = (
        active.withColumn("apart", apart).withColumn("span", F.sum("apart").over(one.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("city", "worker", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    change = lambda when, by: F.struct(F.col(when).alias("moved_at"), F.lit(by).alias("change"))
    moves = (
        spans.select("city", F.inline(F.array(change("start", 1), change("end", -1))))
        .groupBy("city", "moved_at").agg(F.sum("change").alias("change")).withColumn("date", F.to_date("moved_at"))
    )
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    before = F.sum("change").over(Window.partitionBy("city").orderBy("day").rangeBetween(Window.unboundedPreceding, -1))
    daily = moves.groupBy("city", "date").agg(F.sum("change").alias("change")).select("city", "date", "change", F.lit(None).cast("timestamp_ntz").alias(at))
    asked = moments.select("city", "date", F.lit(0).cast("bigint").alias("change"), at)
    there = daily.union(asked).withColumn("day", day).withColumn("there", before).filter(F.col(at).isNotNull())
    today = (
        moves.join(moments.select("city", "date", at), ["city", "date"]).filter(F.col("moved_at") <= F.col(at))
        .groupBy("city", "date").agg(F.sum("change").alias("today"))
    )
    workers = there.select("city", "date", "there").join(today, ["city", "date"], "left")
    count = (F.coalesce("there", F.lit(0)) + F.coalesce("today", F.lit(0))).cast("bigint")
    return moments.join(workers, ["city", "date"]).withColumn("active_workers", count).drop("there", "today")


def staffing_peaks_daily(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Per date and city, the peak of jobs under way and the active workers at that moment."""
    return with_active_workers(job_peaks(fact), history).select("date", "city", "peak_jobs", "peak_at", "active_workers")


def build_staffing_peaks_daily(spark: SparkSession, landing: str) -> DataFrame:
    history = marts.dim_worker_history(marts.worker_snapshot(spark, landing))
    return staffing_peaks_daily(marts.fact_from_feeds(spark, landing), history)
