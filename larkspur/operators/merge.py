"""Keyed upsert of one batch into a table, and related merges.

``upsert`` returns the new table contents; writing them is the caller's job (see
``sources.tables``).  ``MERGE INTO`` is not available for Parquet tables, so the
merge is a left join of the target to the batch's winning rows plus an anti-join for
the inserts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.ordering import newest_first, row_order


def conform_batch(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Match batch columns to ``schema`` by name ignoring case and cast each to its type.

    Columns come out in the target's order with the target's lower-case names.  A batch
    column unknown to the target raises ``ValueError``; a target column missing from the
    batch stays absent.  Casts follow ANSI rules, so a value that does not convert makes
    the job fail.
    """
    by_lower: dict[str, str] = {}
    for name in batch.columns:
        low = name.lower()
        if low in by_lower:
            raise ValueError(f"batch has column {name!r} twice (ignoring case)")
        by_lower[low] = name
    targets = {f.name.lower(): f for f in schema.fields}
    unknown = sorted(set(by_lower) - set(targets))
    if unknown:
        raise ValueError(f"batch columns unknown to the target: {unknown}")
    return batch.select(
        *[
            F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name)
            for f in schema.fields
            if f.name.lower() in by_lower
        ]
    )


def _not_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def batch_winners(batch: DataFrame, keys: Sequence[str], version: str | None) -> DataFrame:
    """One row per non-NULL batch key: greatest version (NULL last), ties by the remaining
    columns ascending, NULL last."""
    rest = [c for c in batch.columns if c not in keys and c != version]
    order = newest_first(version, rest) if version else row_order(rest)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        batch.filter(_not_null(keys))
        .withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .drop("_rank")
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: str | None = "updated_at",
    *,
    guarded: bool = True,
) -> DataFrame:
    """New contents of ``target`` after upserting ``batch`` on ``keys``.

    * Keys compare exactly and a NULL key matches nothing, so NULL-key batch rows are
      always inserted.
    * A batch key not in the target is inserted with every copy.
    * For a stored key the batch's winning row overwrites every batch column of each
      stored row of that key (NULLs included), unless the mode is guarded and either
      version is NULL or the stored version is greater.  Columns absent from the batch
      keep their stored value on update and are NULL on insert.
    * Guarded mode needs ``version`` in the batch; without it every match is overwritten.
    * A batch of key columns only inserts new keys and leaves matches alone.
    * Nothing is deleted.
    """
    columns = target.columns
    batch_cols = batch.columns
    missing = [c for c in batch_cols if c not in columns]
    if missing:
        raise ValueError(f"batch columns not in target: {missing}")
    updates = [c for c in batch_cols if c not in keys]
    use_version = version if version in batch_cols else None
    guard = guarded and use_version is not None

    if updates:
        won = batch_winners(batch, keys, use_version).select(
            *keys, *[F.col(c).alias(f"_b_{c}") for c in updates], F.lit(True).alias("_b_hit")
        )
        probe = target.join(won, list(keys), "left")
        take = F.col("_b_hit").isNotNull()
        if guard:
            take = take & F.col(version).isNotNull() & F.col(f"_b_{version}").isNotNull() & (
                F.col(version) <= F.col(f"_b_{version}")
            )
        kept = probe.select(
            *[
                F.when(take, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) if c in updates else F.col(c)
                for c in columns
            ]
        )
    else:
        kept = target
    fresh = batch.join(target.select(*keys), list(keys), "left_anti")
    types = {f.name: f.dataType for f in target.schema.fields}
    fresh = fresh.select(
        *[F.col(c) if c in batch_cols else F.lit(None).cast(types[c]).alias(c) for c in columns]
    )
    return kept.unionByName(fresh)


def incremental_merge(existing: DataFrame | None, model: DataFrame, key: str) -> DataFrame:
    """Merge a whole model into a stored table by ``key`` without a version guard.

    Stored rows whose key equals a model row's are replaced by it, new keys are inserted
    and stored rows absent from the model stay.  A NULL key matches nothing, so NULL-key
    model rows are added on every run.  The first run stores the model as it is.
    """
    if existing is None:
        return model
    kept = existing.join(model.select(key).filter(F.col(key).isNotNull()), key, "left_anti")
    return kept.unionByName(model)
