"""Landed feeds: one Parquet dataset per source under a landing folder.

Each feed row keeps the weekly load it arrived in (``load_no``) and the time that load
landed (``landed_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.schemas import RawTable

LOAD = "load_no"
LANDED = "landed_at"


def read_feed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Read the landed dataset ``name`` (for example ``booking_feed``) under ``landing``."""
    return spark.read.parquet(f"{landing.rstrip('/')}/{name}.parquet")


def feed_rows(spark: SparkSession, landing: str, table: RawTable, *, with_landing: bool = True) -> DataFrame:
    """A CSV-exported feed cut to its raw table's columns, typed as the raw schema,
    plus the load columns when ``with_landing``."""
    df = read_feed(spark, landing, table.feed)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields]
    if with_landing:
        cols += [F.col(LOAD).cast("int").alias(LOAD), F.col(LANDED).cast("timestamp_ntz").alias(LANDED)]
    return df.select(*cols)


def load_calendar(spark: SparkSession, landing: str) -> DataFrame:
    """Every weekly load seen in any CSV feed with its landing time: (load_no, landed_at)."""
    from larkspur.schemas import CSV_TABLES

    parts = [read_feed(spark, landing, t.feed).select(LOAD, LANDED) for t in CSV_TABLES]
    cal = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return cal.groupBy(LOAD).agg(F.min(LANDED).alias(LANDED))
