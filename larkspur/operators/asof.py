"""As-of matching of events to validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_versions(
    events: DataFrame,
    versions: DataFrame,
    event_key: Column,
    version_key: Column,
    at: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    prefer: Sequence[Column] = (),
) -> DataFrame:
    """Left-join each event to the version of its key valid at time ``at``
    (``valid_from <= at < valid_to``, an open ``valid_to`` meaning no end).

    When several versions are valid, the latest ``valid_from`` wins, then ``prefer``.  That
    choice is made on the versions alone, which are few: their starts and ends cut a key's
    time into spans, and each span gets its winning version.  An event then meets at most one
    span, so nothing follows the join and a key behind many events, or a missing one, can be
    split between tasks.  Version columns are prefixed with ``_v_``.
    """
    v = versions.select(*[F.col(c).alias(f"_v_{c}") for c in versions.columns], version_key.alias("_v_key"))
    start, end = F.col(f"_v_{valid_from}"), F.col(f"_v_{valid_to}")
    spans = (
        v.select(F.col("_v_key").alias("_key"), F.explode(F.array(start, end)).alias("_from"))
        .filter("_key is not null and _from is not null").distinct()
        .withColumn("_to", F.lead("_from").over(Window.partitionBy("_key").orderBy("_from")))
    )
    valid = (F.col("_key") == F.col("_v_key")) & (start <= F.col("_from")) & (end.isNull() | (F.col("_from") < end))
    best = Window.partitionBy("_key", "_from").orderBy(start.desc_nulls_last(), *prefer)
    chosen = spans.join(v, valid).withColumn("_pick", F.row_number().over(best)).filter("_pick = 1").drop("_pick", "_v_key")
    within = (F.col("_from") <= F.col(at)) & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    return (
        events.withColumn("_e_key", event_key)
        .join(chosen, (F.col("_e_key") == F.col("_key")) & within, "left").drop("_key", "_from", "_to")
    )
