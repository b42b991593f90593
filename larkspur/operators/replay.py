"""Replay of weekly loads in one keyed pass.

Applying loads one after another with the keyed upsert (see ``merge.upsert``) has a
closed form per key, which lets a whole history of loads be rebuilt with one shuffle on
the key instead of one join and one table rewrite per load:

* Every copy of a key in its first load ``k0`` is inserted; later loads never add rows
  for that key, so the stored copies are exactly the rows of ``k0``.
* Each later load ``L`` contributes one winning row ``W_L`` (greatest version, NULL last,
  ties by the remaining columns ascending, NULL last).
* Guarded mode: a stored copy is overwritten by ``W_L`` when both versions are non-NULL
  and its version is not greater.  Versions only grow, so the copy ends as the winner
  ``W*`` of the last load holding the greatest later version ``M``, provided ``M`` is at
  least the copy's own version; otherwise it keeps its first value.
* Unguarded mode: every stored copy ends as the winner of the last later load.
* Rows with a NULL key match nothing and are all kept.

The same reasoning gives the source row the type-2 snapshot sees after every load
(``source_after_each_load``), from which the history follows without replaying loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.ordering import newest_first

CLUSTER = "_cluster"


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _prepare(feed: DataFrame, keys: Sequence[str], cluster: Column | None):
    """Shuffle once on the key (or on a coarser expression of it) for all windows."""
    part: list[str] = list(keys)
    if cluster is not None:
        feed = feed.withColumn(CLUSTER, cluster)
        part = [CLUSTER, *keys]
        feed = feed.repartition(CLUSTER)
    else:
        feed = feed.repartition(*keys)
    return feed, part


def replay_loads(
    feed: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    version: str | None = "updated_at",
    load: str = "load_no",
    *,
    guarded: bool = True,
    cluster: Column | None = None,
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Stored rows after applying every load of ``feed`` in ascending ``load`` order to an
    empty table keyed on ``keys`` (see ``replay_parts``)."""
    keyed, null_keyed = replay_parts(feed, columns, keys, version, load, guarded=guarded, cluster=cluster,
                                     update_columns=update_columns)
    return keyed.unionByName(null_keyed)


def replay_parts(
    feed: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    version: str | None = "updated_at",
    load: str = "load_no",
    *,
    guarded: bool = True,
    cluster: Column | None = None,
    update_columns: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Stored rows after applying every load, as two parts: rows with a non-NULL key
    (hash-partitioned on the key, or on ``cluster``) and rows with a NULL key, which
    match nothing and pass through untouched.

    ``update_columns`` (default: every non-key column) are the columns an update sets;
    the others keep the value of the first load.  To apply loads onto a stored table,
    give its rows a load number below the first batch.

    ``columns`` are the table's columns in order.  ``cluster`` optionally names a
    coarser expression of the key to shuffle on (for example the trimmed id that the
    staging step groups by); it is kept in the output as ``_cluster`` so that a
    following window on it needs no second exchange.
    """
    rest = [c for c in columns if c not in keys]
    tie = [c for c in rest if c != version]
    keep = [*columns, *([CLUSTER] if cluster is not None else [])]
    updated = set(rest if update_columns is None else update_columns)

    null_keyed = feed.filter(_any_null(keys))
    if cluster is not None:
        null_keyed = null_keyed.withColumn(CLUSTER, cluster)
    null_keyed = null_keyed.select(*keep)

    keyed, part = _prepare(feed.filter(~_any_null(keys)), keys, cluster)
    w_key = Window.partitionBy(*part)
    order = newest_first(version, tie) if version else [F.col(c).asc_nulls_last() for c in tie]
    w_load = Window.partitionBy(*part, load).orderBy(*order)
    x = keyed.withColumn("_first", F.min(load).over(w_key)).withColumn(
        "_rank", F.row_number().over(w_load)
    )
    later = (F.col("_rank") == 1) & (F.col(load) > F.col("_first"))
    if guarded and version:
        later = later & F.col(version).isNotNull()
        best = F.struct(F.col(version).alias("_v"), F.col(load).alias("_l"), *[F.col(c) for c in rest])
    else:
        best = F.struct(F.col(load).alias("_l"), *[F.col(c) for c in rest])
    x = x.withColumn("_best", F.max(F.when(later, best)).over(w_key)).filter(
        F.col(load) == F.col("_first")
    )
    take = F.col("_best").isNotNull()
    if guarded and version:
        take = take & F.col(version).isNotNull() & (F.col("_best._v") >= F.col(version))
    out = x.select(
        *[
            F.when(take, F.col(f"_best.{c}")).otherwise(F.col(c)).alias(c) if c in updated else F.col(c)
            for c in columns
        ],
        *([F.col(CLUSTER)] if cluster is not None else []),
    )
    return out, null_keyed


def source_after_each_load(
    feed: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    version: str = "updated_at",
    load: str = "load_no",
) -> DataFrame:
    """For each non-NULL key and each load holding it, the row a snapshot reads after
    that load: the stored copy with the greatest version (NULL last, ties by the
    remaining columns ascending, NULL last) under guarded replay.

    Returns ``columns`` plus ``load``.  The source only changes at loads holding the key,
    so these rows describe it after every load.  Its version never decreases.
    """
    rest = [c for c in columns if c not in keys]
    tie = [c for c in rest if c != version]
    keyed, part = _prepare(feed.filter(~_any_null(keys)), keys, None)
    w_key = Window.partitionBy(*part)
    w_load = Window.partitionBy(*part, load).orderBy(*newest_first(version, tie))
    w_run = Window.partitionBy(*part).orderBy(load).rowsBetween(Window.unboundedPreceding, 0)
    row = F.struct(*[F.col(c) for c in rest])
    x = (
        keyed.withColumn("_first", F.min(load).over(w_key))
        .withColumn("_rank", F.row_number().over(w_load))
        .withColumn(
            "_vmax", F.max(F.when(F.col(load) == F.col("_first"), F.col(version))).over(w_key)
        )
        .filter("_rank = 1")
        .withColumn(
            "_initial", F.max(F.when(F.col(load) == F.col("_first"), row)).over(w_key)
        )
    )
    later = (F.col(load) > F.col("_first")) & F.col(version).isNotNull()
    x = x.withColumn(
        "_best",
        F.max(F.when(later, F.struct(F.col(version).alias("_v"), F.col(load).alias("_l"), row.alias("_row")))).over(w_run),
    )
    take = F.col("_best").isNotNull() & F.col("_vmax").isNotNull() & (F.col("_vmax") <= F.col("_best._v"))
    chosen = F.when(take, F.col("_best._row")).otherwise(F.col("_initial"))
    return x.select(
        *[F.col(k) for k in keys],
        *[chosen.getField(c).alias(c) for c in rest],
        F.col(load),
    ).select(*columns, load)
