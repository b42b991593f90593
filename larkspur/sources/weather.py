"""Weather payloads: triage each landed JSON response, then decode the good ones.

A payload holds ``daily``, an object of parallel arrays: ``time`` (ISO dates) and one
array per measure.  Parsing uses Spark's JSON functions on the executors; a bad payload
only ever affects its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Measures of the feed, in order, and the names they are stored under.
MEASURE_RENAMES = (
    ("temperature_2m_max", "temp_max"),
    ("temperature_2m_min", "temp_min"),
    ("precipitation_sum", "precipitation"),
    ("windspeed_10m_max", "windspeed_max"),
)
OK, EMPTY, ERROR = "ok", "empty", "error"

_DAILY_SCHEMA = "daily struct<time: array<string>, " + ", ".join(
    f"{src}: array<double>" for src, _ in MEASURE_RENAMES
) + ">"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class NoUsablePayload(RuntimeError):
    """Raised when a weather load has no payload labelled ok."""


def _parsed(payloads: DataFrame, column: str = "payload") -> DataFrame:
    return payloads.withColumn("_valid", F.try_parse_json(F.col(column)).isNotNull()).withColumn(
        "_daily", F.from_json(F.col(column), _DAILY_SCHEMA).getField("daily")
    )


def _outcome() -> tuple:
    daily = F.col("_daily")
    time = daily.getField("time")
    n = F.size(time)
    measure_bad = F.lit(False)
    for src, _ in MEASURE_RENAMES:
        arr = daily.getField(src)
        measure_bad = measure_bad | arr.isNull() | (F.size(arr) != n)
    outcome = (
        F.when(~F.col("_valid"), F.lit(ERROR))
        .when(daily.isNull() | time.isNull(), F.lit(EMPTY))
        .when(measure_bad, F.lit(ERROR))
        .when(n == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    rows = F.when(outcome == OK, n).otherwise(F.lit(0)).cast("int")
    return outcome, rows


def triage_payloads(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``outcome`` (ok, empty or error) and ``day_rows`` to each payload row.

    In order: a NULL or invalid JSON payload is error; no ``daily``, a null or empty
    ``daily``, or one without ``time`` is empty; a missing measure or a measure array of
    another length than ``time`` is error; an empty ``time`` is empty; else ok.
    """
    outcome, rows = _outcome()
    return (
        _parsed(payloads, column)
        .withColumn("outcome", outcome)
        .withColumn("day_rows", rows)
        .drop("_valid", "_daily")
    )


def decode_payloads(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """One row per day of every ok payload, keeping the payload's other columns.

    Adds ``position`` (from 0), ``date`` (NULL unless a valid ``yyyy-MM-dd`` date) and
    the four renamed measures as doubles.
    """
    outcome, _ = _outcome()
    ok = _parsed(payloads, column).filter(outcome == OK)
    daily = F.col("_daily")
    zipped = F.arrays_zip(
        daily.getField("time").alias("t"),
        *[daily.getField(src).alias(dst) for src, dst in MEASURE_RENAMES],
    )
    keep = [c for c in payloads.columns if c != column]
    exploded = ok.select(*keep, F.posexplode(zipped).alias("position", "_day"))
    t = F.col("_day.t")
    date = F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        date.alias("date"),
        *[F.col(f"_day.{dst}").cast("double").alias(dst) for _, dst in MEASURE_RENAMES],
    )


def require_usable(triaged: DataFrame) -> None:
    """Fail the load when no payload is ok (one aggregate row reaches the driver)."""
    if triaged.filter(F.col("outcome") == OK).isEmpty():
        raise NoUsablePayload("no weather payload is usable; nothing was written")


def latest_fetch_per_day(days: DataFrame) -> DataFrame:
    """Raw weather from decoded days: for each (city, date) the row of the latest fetch
    (greatest ``fetched_at``, then ``fetch_id``), plus every row with a NULL date, which
    matches nothing.  Equals applying the payloads one at a time in fetch order with
    later fetches winning.  ``updated_at`` is the payload's ``fetched_at``.

    One window pass: the decoded days are computed once and NULL-date rows simply skip
    the top-1 filter.
    """
    w = Window.partitionBy("city", "date").orderBy(
        F.col("fetched_at").desc(), F.col("fetch_id").desc(), F.col("position").desc()
    )
    ranked = days.withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("date").isNull() | (F.col("_rank") == 1)).select(
        "city", "date", *[dst for _, dst in MEASURE_RENAMES],
        F.col("fetched_at").cast("timestamp_ntz").alias("updated_at"),
    )
