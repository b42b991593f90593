"""Shards that all carry the same mixture of sources.

Within each source the rows are shuffled by a seeded hash and ranked, and a rank becomes the
fraction of its source that comes before it.  Sorting all rows by that fraction interleaves
the sources in proportion, so equal cuts give shards whose counts differ by at most one row
and whose shares of each source match the whole.

No source is ranked by one task: a source is cut into cells of its hash range, rows are
numbered within a cell, and the rows in earlier cells are added from a small table.  The
final order is numbered in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
SEED = 20
#: Rows that one window sorts, about.
CELL_ROWS = 500_000
LEAST_CELLS = 128


def interleave(rows: DataFrame, stratum: Column, order: list[Column], *, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``order`` holds the columns whose seeded hash shuffles the rows; rows equal in all of
    them keep an arbitrary order among themselves.  A null stratum counts as an empty one.
    An empty table gives an empty result.
    """
    total = rows.count()
    cells = max(LEAST_CELLS, total // CELL_ROWS)
    draw = F.xxhash64(F.lit(seed), *order)
    placed = rows.select(
        "*", F.coalesce(stratum.cast("string"), F.lit("")).alias("_stratum"), draw.alias("_draw"),
        F.pmod(F.shiftright(draw, 20), F.lit(cells)).alias("_cell"),
    )
    counts = placed.groupBy("_stratum", "_cell").agg(F.count("*").alias("_n"))
    by_stratum = Window.partitionBy("_stratum")
    before = counts.select(
        "_stratum", "_cell",
        (F.sum("_n").over(by_stratum.orderBy("_cell")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(by_stratum).alias("_size"),
    )
    in_cell = Window.partitionBy("_stratum", "_cell").orderBy("_draw")
    ranked = placed.join(before, ["_stratum", "_cell"]).withColumn("_rank", F.row_number().over(in_cell) + F.col("_before"))

    # a row stands at the fraction (2 * rank - 1) / (2 * size) of its source
    band = F.expr(f"(2 * _rank - 1) * {cells} div (2 * _size)")
    sizes = counts.groupBy("_stratum").agg(F.sum("_n").alias("_size"))
    earlier = (
        sizes.select("_size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))).alias("_band"))
        .groupBy("_band").agg(F.sum(F.expr(f"(2 * _size * _band + {cells - 1}) div {2 * cells}")).alias("_earlier"))
    )
    in_band = Window.partitionBy("_band").orderBy((F.col("_rank") - 0.5) / F.col("_size"), "_stratum", "_draw")
    position = (F.row_number().over(in_band) - 1 + F.col("_earlier")).cast("long")
    return (
        ranked.withColumn("_band", band).join(earlier, "_band").withColumn("_position", position)
        .withColumn("shard", F.expr(f"int(_position * {shards} div {max(total, 1)})"))
        .withColumn("slot", F.expr(f"_position - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(*rows.columns, "shard", "slot")
    )


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal counts, each with the sources' overall mixture.

    ``size`` is the text's bytes plus one (a null text has none) and ``law`` names what holds
    for the shards: ``rows``, counts at most one apart.  Rows are dealt anew when the number
    of shards changes, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "source"
    )
    return interleave(docs, F.col("source"), [F.col("doc_id"), F.col("text_crc32")]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
