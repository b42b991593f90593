"""Tables as they stood after every weekly load, as validity intervals of loads.

Recomputing a table once per load costs the table's size times the number of loads.
Here every stored row carries the half-open range of loads ``[_from, _to)`` during which
it held (``_to`` NULL while it still holds), computed in one keyed pass.  Aggregates as
of each load then follow from +/- deltas at the interval ends, so the work grows with the
rows, not with rows times loads.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.ordering import newest_first

FROM = "_from"
TO = "_to"

#: So many rows of a raw table a task sorts without writing parts of them to disk.
ROWS_PER_TASK = 400_000


def spread(rows: DataFrame, *by: str) -> DataFrame:
    """Shuffle ``rows`` on ``by`` into shares that a task sorts in memory, however many rows there are.

    Left to itself, Spark merges the shares up to a compressed size that can take several times its
    memory once unpacked.
    """
    tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    if tasks <= 1:
        return rows.repartition(*by)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *by)


def replay_timeline(
    feed: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    version: str = "updated_at",
    load: str = "load_no",
    *,
    cluster: Column | None = None,
    lacking: dict[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Every stored copy's state after each load holding its key (guarded replay).

    ``lacking`` names columns and the loads without them: there an update keeps the stored value,
    and an insert has NULL.

    Returns ``columns`` plus ``_from`` (the load after which the state holds), ``_to``
    (the next load holding the key, NULL if none) and, with ``cluster``, the clustering
    column ``_cluster`` the rows were shuffled on.  NULL-key rows hold from their own load
    on and never change.
    """
    keyed, null_keyed = timeline_parts(feed, columns, keys, version, load, cluster=cluster, lacking=lacking)
    return keyed.unionByName(null_keyed)


def timeline_parts(
    feed: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    version: str = "updated_at",
    load: str = "load_no",
    *,
    cluster: Column | None = None,
    lacking: dict[str, Sequence[int]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``replay_timeline`` as two parts: rows with a key, still partitioned by it or by ``cluster``, so
    that a window on that needs no further shuffle, and rows without one."""
    rest = [c for c in columns if c not in keys]
    tie = [c for c in rest if c != version]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    extra = []
    if cluster is not None:
        feed = feed.withColumn("_cluster", cluster)
        extra = ["_cluster"]
        part = ["_cluster", *keys]
        keyed = spread(feed.filter(~null_key), "_cluster")
    else:
        part = list(keys)
        keyed = spread(feed.filter(~null_key), *keys)

    # one sort order serves all windows; of a load's rows for a key only the winner counts
    w_key = Window.partitionBy(*part)
    w_load = Window.partitionBy(*part, load).orderBy(*newest_first(version, tie))
    w_run = Window.partitionBy(*part).orderBy(load)
    row = F.struct(*[F.col(c) for c in rest])
    won = F.col("_rank") == 1
    # the first load follows from the ranked rows, or Spark would find it before them with a sort of its own
    x = keyed.withColumn("_rank", F.row_number().over(w_load)).withColumn("_first", F.min(F.when(won, F.col(load))).over(w_run))

    later = won & (F.col(load) > F.col("_first")) & F.col(version).isNotNull()
    lacking = lacking or {}
    if lacking:
        # a load counts for its columns only if no earlier load brought a newer version
        newest = F.max(F.when(later, F.col(version))).over(w_run.rangeBetween(Window.unboundedPreceding, -1))
        x = x.withColumn("_newest", newest)
        x = x.withColumn("_applies", later & (F.col("_newest").isNull() | (F.col("_newest") <= F.col(version))))
    for c, loads in lacking.items():
        known = F.col("_applies") & ~F.col(load).isin(list(loads))
        x = x.withColumn(f"_last_{c}", F.max(F.when(known, F.struct(
            F.col(version).alias("_v"), F.col(load).alias("_l"), F.col(c).alias("_value")))).over(w_run))
    x = x.withColumn(
        "_best",
        F.max(F.when(later, F.struct(F.col(version).alias("_v"), F.col(load).alias("_l"), row.alias("_row")))).over(w_run),
    )
    # a key has one step per load, so its steps fit beside each of its stored copies
    step = F.struct(F.col(load).alias("_at"), "_best", *(f"_last_{c}" for c in lacking))
    steps = F.array_sort(F.collect_list(F.when(won, step)).over(w_key))
    copies = x.withColumn("_steps", steps).filter(F.col(load) == F.col("_first"))
    j = copies.select(*part, *rest, "_steps", F.posexplode("_steps").alias("_pos", "_step")).select(
        *part, *rest, "_step.*", F.get(F.col("_steps._at"), F.col("_pos") + 1).alias("_next"))
    take = F.col("_best").isNotNull() & F.col(version).isNotNull() & (F.col("_best._v") >= F.col(version))

    def value(c: str) -> Column:
        if c not in lacking:
            return F.when(take, F.col(f"_best._row.{c}")).otherwise(F.col(c)).alias(c)
        return F.when(F.col(f"_last_{c}._v") >= F.col(version), F.col(f"_last_{c}._value")).otherwise(F.col(c)).alias(c)

    states = j.select(
        *[F.col(k) for k in keys],
        *[value(c) for c in rest],
        *extra,
        F.col("_at").alias(FROM),
        F.col("_next").alias(TO),
    ).select(*columns, *extra, FROM, TO)

    nulls = feed.filter(null_key).select(
        *columns, *extra, F.col(load).alias(FROM), F.lit(None).cast("int").alias(TO)
    )
    return states, nulls


def latest_timeline(
    timeline: DataFrame,
    group: str | Column,
    version: str,
    columns: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate a timeline to one row per ``group`` after every load: the newest
    version (NULL last), ties by the other ``columns`` ascending, NULL last.

    Each row's interval is cut at the loads where any row of its group changes, so the
    winner is chosen among the rows holding at that load.  ``prepare`` may transform
    the rows (trim, lower-case) before ranking.  Name the ``group`` by its column if
    the timeline is partitioned by it already: then nothing is shuffled again.
    """
    g = F.col(group) if isinstance(group, str) else group
    df = timeline.withColumn("_g", g)
    if not isinstance(group, str):
        df = spread(df, "_g")
    if prepare is not None:
        df = prepare(df)
    w_g = Window.partitionBy("_g")
    df = df.withColumn("_loads", F.array_sort(F.collect_set(FROM).over(w_g)))
    at = F.filter(
        "_loads", lambda L: (L >= F.col(FROM)) & (F.col(TO).isNull() | (L < F.col(TO)))
    )
    exploded = df.withColumn("_at", F.explode(at)).drop("_loads")
    tie = [c for c in columns if c != version]
    w_at = Window.partitionBy("_g", "_at").orderBy(*newest_first(version, tie))
    best = exploded.withColumn("_rank", F.row_number().over(w_at)).filter("_rank = 1")
    w_seq = Window.partitionBy("_g").orderBy("_at")
    return best.select(
        *columns, F.col("_at").alias(FROM), F.lead("_at").over(w_seq).alias(TO)
    )


def delta_totals(
    timeline: DataFrame,
    by: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    """Running totals per group after every load where they change.

    Each timeline row adds its ``measures`` at ``_from`` and removes them at ``_to``.
    Returns ``by`` plus ``_from`` / ``_to`` (the next change of that group) and the totals
    holding over that range.  Only groups and loads with changes produce rows.
    """
    names = list(measures)
    plus = F.struct(F.col(FROM).alias("_k"), *[measures[n].cast("bigint").alias(n) for n in names])
    minus = F.struct(F.col(TO).alias("_k"), *[(-measures[n].cast("bigint")).alias(n) for n in names])
    ev = timeline.select(
        *by, F.explode(F.filter(F.array(plus, minus), lambda e: e["_k"].isNotNull())).alias("_e")
    ).select(*by, "_e.*")
    per = ev.groupBy(*by, "_k").agg(*[F.sum(n).alias(n) for n in names])
    w = Window.partitionBy(*by).orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    w_seq = Window.partitionBy(*by).orderBy("_k")
    return per.select(
        *by,
        F.col("_k").alias(FROM),
        F.lead("_k").over(w_seq).alias(TO),
        *[F.sum(n).over(w).cast("bigint").alias(n) for n in names],
    )


def expand_loads(intervals: DataFrame, loads: Sequence[int], name: str = "load_no") -> DataFrame:
    """One row per interval row and load it covers (``loads`` are the loads to report).

    The output has one row per reported load and group, so its size is bounded by the
    groups times the loads, not by the rows behind the groups.
    """
    lits = F.array(*[F.lit(int(n)) for n in sorted(set(loads))])
    covered = F.filter(lits, lambda L: (L >= F.col(FROM)) & (F.col(TO).isNull() | (L < F.col(TO))))
    return intervals.withColumn(name, F.explode(covered)).drop(FROM, TO)


def _events(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """+weight at ``_from`` and -weight at ``_to`` for every interval row."""
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    plus = F.struct(F.col(FROM).alias("_k"), w.alias("_d"))
    minus = F.struct(F.col(TO).alias("_k"), (-w).alias("_d"))
    return rows.select(F.explode(F.filter(F.array(plus, minus), lambda e: e["_k"].isNotNull())).alias("_e")).select(
        "_e.*"
    )


def count_by_load(events: DataFrame, loads: Sequence[int], name: str = "load_no") -> DataFrame:
    """Running sum of (``_k``, ``_d``) deltas at every load in ``loads``.

    The deltas are summed per load first, so the final running sum runs over one row
    per load.
    """
    spark = events.sparkSession
    per = events.groupBy("_k").agg(F.sum("_d").alias("_d"))
    cal = spark.createDataFrame([(int(n),) for n in sorted(set(loads))], f"{name} int")
    j = cal.join(per, cal[name] == per["_k"], "left").select(name, F.coalesce("_d", F.lit(0)).alias("_d"))
    w = Window.orderBy(name).rowsBetween(Window.unboundedPreceding, 0)
    return j.select(name, F.sum("_d").over(w).cast("bigint").alias("failures"))


def row_events(rows: DataFrame) -> DataFrame:
    """All interval rows, as deltas per load: their running sum is the table's size."""
    return _events(rows)


def not_null_events(rows: DataFrame, column: str) -> DataFrame:
    """Interval rows whose ``column`` is NULL, as deltas per load."""
    return _events(rows.filter(F.col(column).isNull()))


def unique_events(rows: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, as deltas per load."""
    # shuffled once, before each row becomes two deltas
    held = spread(rows.filter(F.col(column).isNotNull()).select(column, FROM, TO), column)
    counts = delta_totals(held, [column], {"_n": F.lit(1)})
    return _events(counts.filter(F.col("_n") > 1))


def relationship_events(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL value has no parent row yet, as deltas per load.

    Parent rows are never deleted, so a value is present from the first load holding
    it on.  Child rows are first reduced to counts per (value, interval), so a value
    behind many rows reaches the join as a handful of rows.
    """
    first = parent.filter(F.col(field).isNotNull()).groupBy(F.col(field).alias("_v")).agg(F.min(FROM).alias("_seen"))
    c = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v"), FROM, TO).agg(
        F.count(F.lit(1)).alias("_w")
    )
    j = c.join(first, "_v", "left")
    end = F.when(
        F.col("_seen").isNull(), F.col(TO)
    ).when(F.col(TO).isNull(), F.col("_seen")).otherwise(F.least(F.col(TO), F.col("_seen")))
    orphan = j.withColumn(TO, end).filter(F.col(TO).isNull() | (F.col(TO) > F.col(FROM)))
    return _events(orphan, F.col("_w"))
