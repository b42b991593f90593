"""How filters of a text corpus interact: what each removes alone, and what others remove anyway.

Every document gets one bit for each filter that it fails.  Copies are found by an existential
self-join: a document fails if a row with equal hash, equal text and smaller id exists.  Its id
joins those of the other failures, and documents with equal bits are counted together.  Few
combinations of bits exist, so every order of the filters can be played through on the counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_UPPER_PERCENT = 10
MARKS = "#$%&*|"
#: Filters by the letter that orders are written with; bit i belongs to letter i.
FILTERS = "ABCDE"
COPY_BIT = 1 << FILTERS.index("E")

#: Copies of one text that are looked up in one task.
COPIES_PER_TASK = 10_000
#: Up to so many repeated hashes (16 bytes each) are sent to every task instead of being shuffled.
SENT_HASHES = 1 << 20


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def failed_rules() -> Column:
    """Bits of the filters that look at one text alone; a null text is an empty one.

    Too few words, too few different words, too many capitals, any symbol.
    """
    text = _text()
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    bits = lambda c: (
        F.when(c["all"] < LEAST_WORDS, 1).otherwise(0)
        + F.when(100 * c["distinct"] < LEAST_DISTINCT_PERCENT * c["all"], 2).otherwise(0)
    )
    return (
        F.transform(F.array(counts), bits)[0]
        + F.when(100 * capitals.cast("long") > MOST_UPPER_PERCENT * F.length(text), 4).otherwise(0)
        + F.when(F.length(F.translate(text, MARKS, "")) < F.length(text), 8).otherwise(0)
    )


def later_copies(docs: DataFrame) -> DataFrame:
    """Ids of the documents whose text a document with a smaller id has too.

    Only texts with a repeated hash are compared.  Each different text is first reduced to its
    smallest id, and the many copies of a frequent text are dealt to several tasks.
    """
    keyed = docs.filter("doc_id is not null").select("doc_id", _text().alias("text")).withColumn("hash", F.xxhash64("text"))
    repeated = keyed.groupBy("hash").agg(F.count("*").alias("copies")).filter("copies > 1").checkpoint()
    if repeated.count() <= SENT_HASHES:
        repeated = F.broadcast(repeated)
    parts = F.ceil(F.col("copies") / COPIES_PER_TASK).cast("int")
    copies = keyed.join(repeated, "hash").withColumn("parts", parts)
    first = copies.groupBy("hash", "text", "parts").agg(F.min("doc_id").alias("first_id")).select(
        "hash", "text", "first_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    ).alias("first")
    later = copies.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")).alias("later")
    same = [F.col(f"later.{c}") == F.col(f"first.{c}") for c in ("hash", "part", "text")]
    return later.join(first, [*same, F.col("first.first_id") < F.col("later.doc_id")], "left_semi").select("doc_id")


def failure_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by ``part``, ``failed`` (bits), ``good`` and ``toxic``.

    ``docs`` has ``doc_id``, ``text`` and ``lang`` (the part; null is an empty string), ``labels``
    has ``doc_id``, ``quality`` and ``toxic``.  Rows that share an id count as one document, which
    fails what any of them fails.  Rows without an id count one by one; they are never copies
    and have no labels.  Labels of unknown documents are ignored.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    none = F.lit(0)
    judged = docs.select("doc_id", "part", failed_rules().alias("failed"), none.alias("good"), none.alias("toxic"))
    no_part = F.lit(None).cast("string").alias("part")
    copies = later_copies(docs).select("doc_id", no_part, F.lit(COPY_BIT), none, none)
    marked = labels.filter("doc_id is not null").select(
        "doc_id", no_part, none, F.coalesce((F.col("quality") == 1).cast("int"), none), F.coalesce((F.col("toxic") == 1).cast("int"), none)
    )
    known = (
        judged.filter("doc_id is not null").union(copies).union(marked).groupBy("doc_id")
        .agg(F.min("part").alias("part"), *(F.bit_or(c).alias(c) for c in ("failed", "good", "toxic"))).filter("part is not null")
    )
    columns = ["part", "failed", "good", "toxic"]
    return (
        known.select(columns).union(judged.filter("doc_id is null").select(columns))
        .groupBy(columns).agg(F.count("*").alias("n"))
    )


def play_orders(combinations: DataFrame) -> DataFrame:
    """Apply the filters in every order: one row for each part, order and step.

    ``combinations`` comes from ``failure_combinations``; each of its rows stands for all documents
    with the same bits, so the work here does not grow with their number.  ``shapley`` adds up
    what the step's filter removes over all orders.
    """
    steps = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            steps.append((order, step, bit, before))
            before |= bit
    orders = combinations.sparkSession.createDataFrame(steps, "filter_order string, step int, bit int, before int")
    # what a filter removes depends only on the set of filters before it
    bits = F.array(*(F.lit(1 << i) for i in range(len(FILTERS))))
    met = combinations.withColumn("bit", F.explode(bits)).withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))))
    failed = F.col("failed")
    fails = failed.bitwiseAND(F.col("bit")) != 0
    earlier = failed.bitwiseAND(F.col("before")) != 0
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    counted = (
        met.filter(F.col("bit").bitwiseAND(F.col("before")) == 0).groupBy("part", "bit", "before").agg(
            total(~fails & ~earlier).alias("kept"),
            total(fails & ~earlier).alias("removed"),
            total(fails & earlier).alias("redundant"),
            total(failed == F.col("bit")).alias("unique_fails"),
            total(fails & ~earlier & (F.col("good") == 1)).alias("good_lost"),
            total(fails & ~earlier & (F.col("toxic") == 1)).alias("toxic_lost"),
        )
        .join(F.broadcast(orders), ["bit", "before"])
    )
    shares = counted.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return counted.join(shares, ["part", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language's documents, in every order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return play_orders(failure_combinations(docs, labels))
