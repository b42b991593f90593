"""Trailing statistics over ordered rows and the z-score built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_window(by: Sequence[str], order: str, rows: int):
    """The ``rows`` rows just before the current one, per series; NULL order values last."""
    return Window.partitionBy(*by).orderBy(F.col(order).asc_nulls_last()).rowsBetween(-rows, -1)


def zscore(value: Column, mean: Column, sd: Column) -> Column:
    """(value - mean) / sd, or 0 when sd is NULL or 0 (no division is attempted)."""
    return F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((value - mean) / sd)


def trailing_zscores(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: str,
    rows: int = 30,
    threshold: float = 3.0,
    *,
    mean_name: str = "ma",
    sd_name: str = "sd",
) -> DataFrame:
    """Add the trailing mean, the trailing sample standard deviation, the z-score and
    the flag ``|z| >= threshold`` (never set when the deviation is NULL or 0).

    Both statistics share one window, so Spark plans one exchange and one sort.
    """
    w = trailing_window(by, order, rows)
    v = F.col(value).cast("double")
    scored = df.select(
        "*", F.avg(v).over(w).alias(mean_name), F.stddev_samp(v).over(w).alias(sd_name)
    )
    z = zscore(F.col(value).cast("double"), F.col(mean_name), F.col(sd_name))
    sd = F.col(sd_name)
    flag = sd.isNotNull() & (sd != 0) & (F.abs(z) >= threshold)
    return scored.withColumn("zscore", z).withColumn("is_anomaly", flag)
