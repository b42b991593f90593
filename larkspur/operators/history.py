"""Type-2 history (SCD2) of a keyed table, snapshot by timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.dedupe import latest_per_key
from larkspur.operators.replay import source_after_each_load

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def history_from_sources(
    sources: DataFrame, columns: Sequence[str], keys: Sequence[str], version: str, load: str,
    *, opened_at: str | None = None,
) -> DataFrame:
    """History rows from the source seen after each load (see ``source_after_each_load``).

    A new version opens whenever the source version rises strictly above the open one;
    the old version closes at that timestamp, so intervals are half open and adjacent.
    Attributes are never compared.  A first version with a NULL timestamp never closes.
    """
    w = Window.partitionBy(*keys).orderBy(load)
    prev = F.lag(version).over(w)
    first = F.row_number().over(w) == 1
    opened = sources.withColumn(
        "_opens", first | (prev.isNotNull() & (F.col(version) > prev))
    ).filter("_opens")
    w2 = Window.partitionBy(*keys).orderBy(load)
    return opened.select(
        *columns,
        F.col(version).alias(VALID_FROM),
        F.lead(version).over(w2).alias(VALID_TO),
        *([F.col(load).alias(opened_at), F.lead(load).over(w2).alias(f"{opened_at}_next")] if opened_at else []),
    )


def history_from_loads(
    feed: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    version: str = "updated_at",
    load: str = "load_no",
    *,
    opened_at: str | None = None,
) -> DataFrame:
    """History after snapshotting the replayed table once after every load, computed in
    one keyed pass.  Rows with a NULL key cannot be tracked and are left out.

    With ``opened_at`` each version also carries the load after which it opened and,
    as ``<opened_at>_next``, the load that opened the next version.
    """
    sources = source_after_each_load(feed, columns, keys, version, load)
    return history_from_sources(sources, columns, keys, version, load, opened_at=opened_at)


def snapshot_step(
    history: DataFrame | None,
    table: DataFrame,
    keys: Sequence[str],
    version: str = "updated_at",
) -> DataFrame:
    """One timestamp-strategy snapshot of ``table`` into ``history``.

    The source is the newest row per exact key.  A key with no history opens a version;
    an open version with a non-NULL ``valid_from`` closes when the source version is
    strictly greater, and a new one opens at that timestamp.  Keys missing from the
    source stay open.  Rows with a NULL key are left out.
    """
    columns = table.columns
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    source = latest_per_key(table.filter(cond), keys, version)
    opened = source.select(*columns, F.col(version).alias(VALID_FROM), F.lit(None).cast("timestamp_ntz").alias(VALID_TO))
    if history is None:
        return opened
    s = source.select(*keys, F.col(version).alias("_src_version"))
    open_rows = history.filter(F.col(VALID_TO).isNull())
    closed_rows = history.filter(F.col(VALID_TO).isNotNull())
    # sorted joins: broadcasts would send the table through the driver at every snapshot
    probe = open_rows.join(s.hint("merge"), list(keys), "left")
    changes = F.col(VALID_FROM).isNotNull() & F.col("_src_version").isNotNull() & (
        F.col("_src_version") > F.col(VALID_FROM)
    )
    kept_open = probe.select(
        *columns,
        F.col(VALID_FROM),
        F.when(changes, F.col("_src_version")).otherwise(F.col(VALID_TO)).alias(VALID_TO),
    )
    moved = probe.filter(changes).select(*keys)
    new_versions = opened.join(moved.hint("merge"), list(keys), "left_semi")
    new_keys = opened.join(history.select(*keys).hint("merge"), list(keys), "left_anti")
    return closed_rows.unionByName(kept_open).unionByName(new_versions).unionByName(new_keys)
