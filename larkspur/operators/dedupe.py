"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.ordering import newest_first


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    version: str,
    rest: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: greatest version first (NULL last), ties broken by the
    remaining columns ascending, NULL last.

    All NULL keys form one group, so at most one such row stays.  Written as
    ``row_number() == 1`` so that Spark plans a ``WindowGroupLimit`` on both sides of
    the exchange: only one row per key and partition crosses the shuffle.
    """
    key_names = [k for k in keys if isinstance(k, str)]
    if rest is None:
        rest = [c for c in df.columns if c not in key_names and c != version]
    w = Window.partitionBy(*keys).orderBy(*newest_first(version, rest))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")
