"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its distinct shingles, runs of a few words.  Its sketch holds the ``k``
smallest hash values of the set, under one hash function.  Documents are linked if their
Jaccard similarity is at least ``similarity``, and a group is a connected component.

1. Documents with equal sets form one class; only one document of a class goes on.
2. Inverted lists of retained values generate candidates.  Two similar documents share
   most retained values, so each needs to look only into the lists of its rarest ones
   (as many as leave too few others for a similar pair).  Values that one sketch alone
   holds come first in that order and cost nothing, so a passage common to many otherwise
   different documents brings up no pairs.  In a large corpus even rare values have long lists of
   unrelated documents; there the documents are listed by bands of several values together.
3. The sketch of the union estimates each candidate's similarity and drops those far below.
4. The exact similarity is computed from the whole sets.  Each document is first compared with
   its most similar candidates; later only pairs that are not yet connected are compared.

Long lists of bands arise where thousands of near copies of one text exist.  Neither they nor the shorter lists
that the same copies share are expanded into pairs: their members are compared with one leader a list, and then only the members
that stayed outside the largest component of such a family are looked at again.  They are
compared with the member that has most in common with the family.  Of the others, most share too
few shingles with the rest of the family to be similar to any of it.  What is left is compared
with the whole family, block by block, so no link between different texts is lost, and of each
block's links only those that connect something are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components
from larkspur.llm.stored import Scratch, with_row_ids
from larkspur.llm.words import NON_SPACE, find_words, mix, slices
from larkspur.session import shared_root

SIMILARITY_PERCENT = 80
SKETCH_SIZE = 32
#: Words of one shingle.
SHINGLE_WORDS = 2
#: Lists up to this length are expanded into pairs, so a document meets at most so many
#: partners in a list.
SHORT_LIST = 64
#: Candidates that a document is compared with before anything is known to be connected.
FIRST_PARTNERS = 2
#: Bands that a sketch is listed by, and the smallest values (each by an order of its own) that make one.
BANDS, BAND_VALUES = 32, 4
#: Documents in one block when a family is searched for missing links.
BLOCK = 256
#: Sketch size that keeps every shingle.
WHOLE_SET = (1 << 31) - 1


def least_shared(k: int, percent: int) -> int:
    """Retained values that a pair of this similarity shares, less three standard errors.

    A pair that shares fewer is still found if any rare one is among them.
    """
    p = percent / 100
    return max(1, math.floor(k * p - 3 * math.sqrt(k * p * (1 - p))))


def surely_shared(n: int, k: int, percent: int) -> int:
    """Fewest retained values that a whole set of ``n <= k`` values shares with a similar set.

    A partner of more than ``k`` values keeps only ``k``, and all it leaves out may be shared.
    """
    partners = range(-(-percent * n // 100), 100 * n // percent + 1)
    return max(1, min(-(-percent * (n + m) // (100 + percent)) - max(0, m - k) for m in partners))


def sketch_documents(docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``n_shingles``, the set's fingerprint ``set_a``, ``set_b`` and ``sketch``.

    ``docs`` has ``row_id``, ``doc_id`` and ``text``; the text is not kept.  A text shorter than a
    shingle is its only one; a null text or one without words has an empty set and sketch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = find_words(part.column("text"), NON_SPACE)
                rows = np.arange(len(part))
                n_words = np.bincount(w.row, minlength=len(part))
                length = np.minimum(n_words, shingle_words)[w.row]
                left = np.cumsum(n_words)[w.row] - np.arange(len(w.row))
                start = np.flatnonzero(left >= length)
                row, length, value = w.row[start], length[start], w.hash[start]
                for i in range(1, shingle_words):
                    longer = np.flatnonzero(length > i)
                    value[longer] = mix(value[longer] * np.uint64(3) + w.hash[start[longer] + i])
                value = value.view(np.int64)
                order = np.lexsort((value, row))
                row, value = row[order], value[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
                row, value = row[new], value[new]
                first = np.searchsorted(row, rows)
                size = np.searchsorted(row, rows, side="right") - first
                prints = []
                for salt in (1, 2):
                    total = np.zeros(len(row) + 1, dtype=np.uint64)
                    np.cumsum(mix(value.view(np.uint64) + np.uint64(salt)), out=total[1:])
                    prints.append((total[first + size] - total[first]).view(np.int64))
                kept = np.minimum(size, k)
                ends = np.concatenate([[0], np.cumsum(kept)])
                at = np.arange(ends[-1]) - np.repeat(ends[:-1] - first, kept)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_id"), part.column("doc_id"),
                     pa.array(size, pa.int64()), pa.array(prints[0]), pa.array(prints[1]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value[at]))],
                    ["row_id", "doc_id", "n_shingles", "set_a", "set_b", "sketch"],
                )

    return docs.select("row_id", "doc_id", "text").mapInArrow(
        run, "row_id long, doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"
    )


def similar_pairs(left: list[set], right: list[set], percent: int, columns: int = 1 << 14) -> np.ndarray:
    """Which sets of two blocks are similar, as a table of truth values.

    Common elements are counted by products of 0/1 matrices, some columns at a time.
    """
    number = {v: i for i, v in enumerate(set().union(*left) & set().union(*right))}
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    places = [[np.sort([number[v] for v in s if v in number]).astype(int) for s in side] for side in (left, right)]
    for at in range(0, len(number), columns):
        tables = []
        for side in places:
            table = np.zeros((len(side), columns), dtype=np.float32)
            for row, ids in zip(table, side):
                row[ids[np.searchsorted(ids, at):np.searchsorted(ids, at + columns)] - at] = 1
            tables.append(table)
        common += tables[0] @ tables[1].T
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
    return 100 * common.astype(np.int64) >= percent * (sizes - common.astype(np.int64))


def value_bits(values: Column, half: int) -> Column:
    """One half of a table of 128 bits with a bit set for each of ``values``."""
    bit = lambda v: F.call_function("shiftleft", F.lit(1).cast("long"), v.bitwiseAND(63).cast("int"))
    own = F.filter(values, lambda v: v.bitwiseAND(64) == 64 * half)
    return F.aggregate(own, F.lit(0).cast("long"), lambda bits, v: bits.bitwiseOR(bit(v)))


def can_be_similar(a: Column, b: Column, k: int, percent: int) -> Column:
    """Whether ``estimated`` could keep a pair, judged by the ``mark`` of either sketch.

    Each bit that only one side has stands for a value that the other lacks.  Unrelated documents
    are told apart this way where they meet, before any pair is stored.
    """
    apart = sum(F.bit_count(a[c].bitwiseXOR(b[c])) for c in ("low", "high"))
    shared = (a["size"] + b["size"] - apart) / 2
    kept = F.least(a["n_shingles"], F.lit(k)) + F.least(b["n_shingles"], F.lit(k))
    sizes = 100 * F.least(a["n_shingles"], b["n_shingles"]) >= percent * F.greatest(a["n_shingles"], b["n_shingles"])
    return sizes & (k * shared >= least_shared(k, percent) * F.least(F.lit(k), kept - shared))


def rare_postings(nodes: DataFrame, k: int, percent: int) -> DataFrame:
    """``value``, ``node`` and its ``mark`` for the rarest retained values of each sketch.

    A pair shares at least ``s`` of its retained values, so it also shares one of the
    ``size - s + 1`` rarest of either.  For a small document, which keeps its whole set,
    ``s`` is certain.
    """
    values = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    known = values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    size = F.least("n_shingles", F.lit(k))
    whole = F.array(*[F.lit(surely_shared(n, k, percent)) for n in range(1, k + 1)])
    shared = F.coalesce(F.get(whole, (F.col("n_shingles") - 1).cast("int")), F.lit(least_shared(k, percent)))
    return (
        values.join(known, "value")
        .groupBy("node").agg(
            F.first("n_shingles").alias("n_shingles"),
            F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"),
        )
        # values of this sketch alone are the rarest of all and take up the first places
        .withColumn("places", (size - shared + 1 - (size - F.size("shared"))).cast("int"))
        .filter("places > 0")
        .withColumn("mark", F.struct(
            "n_shingles", F.size("shared").alias("size"),
            value_bits(F.col("shared.value"), 0).alias("low"), value_bits(F.col("shared.value"), 1).alias("high")))
        .select("node", "mark", F.explode(F.slice("shared", F.lit(1), F.col("places"))["value"]).alias("value"))
    )


def band_postings(nodes: DataFrame) -> DataFrame:
    """``value`` and ``node`` for each band of a sketch.

    Under a random order of all values, two sketches have the same smallest one as often as they have
    values in common.  Unrelated sketches hardly ever agree in all orders of a band, similar ones do in some band.
    """
    orders = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sketch = batch.column("sketch")
            start = sketch.offsets.to_numpy()[:-1] - sketch.offsets[0].as_py()
            values = sketch.flatten().to_numpy().view(np.uint64)
            for band in range(BANDS):
                key = np.full(len(batch), band, dtype=np.uint64)
                for order in orders[band * BAND_VALUES:(band + 1) * BAND_VALUES]:
                    key = mix(key * np.uint64(3) + np.minimum.reduceat(values * order, start))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("node")], ["value", "node"])

    return nodes.select("node", "sketch").mapInArrow(run, "value long, node long")


def family_members(stars: DataFrame) -> DataFrame:
    """``node`` and ``family`` of every document in ``stars``."""
    return stars.select(F.explode(F.array("a", "b")).alias("node"), "family").distinct()


def candidates(nodes: DataFrame, k: int, percent: int, scratch: Scratch | None = None) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a``, ``b`` of documents that may be similar, and for lists too long to be expanded, of
    each member and the list's leader, with the ``family`` that such lists form together.

    Two members of one family never come up as a pair of a shorter list: ``family_links`` compares them.
    """
    scratch = scratch or Scratch(nodes.sparkSession)
    # one order of all nodes, so the lists of a family have few leaders between them
    leader = F.min(F.struct(F.xxhash64("node"), "node"))["node"]

    def listed(postings: DataFrame) -> DataFrame:
        return postings.groupBy("value").agg(F.count("*").alias("n"), leader.alias("leader")).filter("n > 1")

    rare = rare_postings(nodes, k, percent).checkpoint()
    rare_lists = listed(rare)
    crowded = rare.join(rare_lists.filter(F.col("n") > SHORT_LIST).select("value"), "value").select("node").distinct()
    bands = band_postings(nodes.join(crowded, "node", "left_semi")).checkpoint()
    band_lists = listed(bands)
    stars = (
        bands.join(band_lists.filter(F.col("n") > SHORT_LIST).select("value", "leader"), "value")
        .filter("node <> leader")
        .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        .checkpoint()
    )
    families = connected_components(stars).select(F.col("node").alias("a"), F.col("component").alias("family"))
    stars = scratch.store(stars.join(families, "a"), "stars")
    members = family_members(stars)

    def expanded(postings: DataFrame, lists: DataFrame, *also: str) -> DataFrame:
        short = postings.join(lists.filter(F.col("n") <= SHORT_LIST).select("value"), "value").join(members, "node", "left")
        side = lambda c: short.select("value", *(F.col(x).alias(f"{c}_{x}") for x in ("family", *also)), F.col("node").alias(c))
        apart = F.coalesce(F.col("a_family") != F.col("b_family"), F.lit(True))
        return side("a").join(side("b"), "value").filter((F.col("a") < F.col("b")) & apart)

    pairs = expanded(rare, rare_lists, "mark").filter(can_be_similar(F.col("a_mark"), F.col("b_mark"), k, percent)).select("a", "b")
    return pairs.union(expanded(bands, band_lists).select("a", "b")).distinct(), stars


def estimated(pairs: DataFrame, nodes: DataFrame, k: int, percent: int) -> DataFrame:
    """Keep pairs that can reach the similarity, judged by the sketch of their union."""
    side = lambda c: nodes.select(
        F.col("node").alias(c), F.col("sketch").alias(f"{c}_sketch"), F.col("n_shingles").alias(f"{c}_n")
    )
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, k)
    both = F.array_intersect(F.array_intersect("a_sketch", "b_sketch"), union)
    sizes = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    return (
        pairs.join(side("a"), "a").join(side("b"), "b").filter(sizes)
        .select("a", "b", (F.size(both) / F.size(union)).alias("estimate"))
        .filter(F.col("estimate") >= least_shared(k, percent) / k)
    )


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar, by the exact Jaccard similarity."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    return (
        pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
        .filter(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")
    )


def not_connected(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs whose ends have different components; an unlabelled node is alone."""
    side = lambda c: labels.select(F.col("node").alias(c), F.col("component").alias(f"{c}_in"))
    return (
        pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
        .filter(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b")
    )


def common_shingles(members: DataFrame) -> DataFrame:
    """``node`` and ``shared``: how many of its shingles other members of its family have too.

    ``members`` has ``family``, ``node`` and ``shingles``.
    """
    shingles = members.select("family", "node", F.explode("shingles").alias("value"))
    common = shingles.groupBy("family", "value").agg(F.count("*").alias("n")).filter("n > 1").select("family", "value")
    return shingles.join(common, ["family", "value"]).groupBy("node").agg(F.count("*").alias("shared"))


def possible_partners(members: DataFrame, percent: int) -> DataFrame:
    """The members that can be similar to another of their family, by their counts.

    A pair shares at most the shingles that either has in common with the family.  A partner
    must have a size at which that is enough.
    """
    sizes = members.groupBy("family").agg(F.collect_set("n_shingles").alias("sizes"))
    fits = lambda m: (100 * m >= percent * F.col("n_shingles")) & (
        (100 + percent) * F.least("shared", m) >= percent * (F.col("n_shingles") + m))
    return members.join(sizes, "family").filter(F.exists("sizes", fits)).drop("sizes")


def connecting(links: Iterator[tuple[int, int]], component: dict[int, int]) -> list[tuple[int, int]]:
    """The links that join what is not yet connected, given each node's component."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while node in above:
            above[node] = node = above.get(above[node], above[node])
        return node

    kept = []
    for a, b in links:
        x, y = top(component[a]), top(component[b])
        if x != y:
            above[x] = y
            kept.append((a, b))
    return kept


def family_links(
    family: DataFrame, sets: DataFrame, labels: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Links between a family's main component and the members still outside it.

    ``family`` has ``node`` and ``family``, the family of near copies it belongs to.
    Outsiders that can have a partner are compared with every member of their family: each block
    of outsiders meets each block of members in one group, and a group gives fewer links than it
    has documents.
    """
    members = (
        family.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    counts = members.groupBy("family", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("family").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.sum("n").alias("size"), F.count("*").alias("components")
    ).filter("components > 1")
    members = members.join(main, "family").select(
        "family", "node", "component", "size", (F.col("component") != F.col("main")).alias("outsider"))
    members = scratch.store(members.join(sets, "node"), "families")
    sizes = members.withColumn("n_shingles", F.size("shingles")).drop("shingles")
    counted = scratch.store(sizes.join(common_shingles(members), "node"), "family-shingles")

    share = F.struct(F.col("shared") / F.col("n_shingles"), "node")
    center = counted.filter("not outsider").groupBy("family").agg(F.max(share)["node"].alias("b"))
    pairs = counted.filter("outsider").join(center, "family").select(F.col("node").alias("a"), "b")
    near_center = scratch.store(linked(pairs, sets, percent), "near-center")

    possible = scratch.store(possible_partners(counted, percent).select("node"), "possible")
    members = members.join(possible, "node", "left_semi")
    found = members.filter("outsider").join(near_center.select(F.col("a").alias("node")), "node", "left_anti")
    outside = found.groupBy("family").agg(F.count("*").alias("outside"))
    rows, columns = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("size", "outside"))
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    names = ["family", "node", "component", "shingles"]
    inner = members.join(outside, "family").select(*names, F.lit(False).alias("outsider"), own(rows).alias("r"), every(columns).alias("c"))
    outer = found.join(outside, "family").select(*names, F.lit(True).alias("outsider"), every(rows).alias("r"), own(columns).alias("c"))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        inside, outside = block[~block.outsider], block[block.outsider]
        found = []
        if len(inside) and len(outside):
            left, right = ([set(v.tolist()) for v in side.shingles] for side in (outside, inside))
            row, column = np.nonzero(similar_pairs(left, right, percent))
            links = zip(outside.node.to_numpy()[row].tolist(), inside.node.to_numpy()[column].tolist())
            found = connecting(links, dict(zip(block.node, block.component)))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return near_center.union(inner.union(outer).groupBy("family", "r", "c").applyInPandas(run, "a long, b long"))


def near_duplicate_groups(
    docs: DataFrame, *, similarity_percent: int = SIMILARITY_PERCENT, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Group documents (``doc_id`` long, ``text``) whose sets of shingles are similar.

    Returns one row per input row: ``row_id`` (that of ``docs``, which tells all rows apart and
    stays the same when they are read again, or else a number), ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links, itself
    included), ``kept`` (the document that gives its group the name; all rows with that
    ``doc_id`` if it repeats) and ``first`` (exactly one such row of each group).  A document without words is linked with nothing.  A row
    without ``doc_id`` takes part in groups but never names one; alone it has a null
    component and stays.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    shared_root(docs.sparkSession)
    if "row_id" not in docs.columns:
        docs = with_row_ids(docs, scratch)
    rows = docs.select("row_id", F.col("doc_id").cast("long"), "text")
    sketched = scratch.store(sketch_documents(rows, k, shingle_words), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = (
        sketched.filter("n_shingles > 0").groupBy(*same)
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first"))
        .select(*same, F.col("first.row_id").alias("node"), "first").checkpoint()
    )
    nodes = sketched.select(F.col("row_id").alias("node"), "n_shingles", "sketch").join(
        classes.select("node"), "node", "left_semi"
    )

    pairs, stars = candidates(nodes, k, similarity_percent, scratch)
    near = estimated(pairs.union(stars.select("a", "b")).distinct(), nodes, k, similarity_percent).checkpoint()
    involved = scratch.store(
        near.select(F.col("a").alias("node")).union(near.select("b")).union(stars.select("a")).union(stars.select("b")).distinct(),
        "involved",
    )
    # whole sets of the documents that have candidates; the table of their ids is small enough to be sent
    # to the scan unless very many have, which Spark decides by its size
    whole = rows.join(involved.withColumnRenamed("node", "row_id"), "row_id", "left_semi")
    sets = scratch.store(
        sketch_documents(whole, WHOLE_SET, shingle_words).select(F.col("row_id").alias("node"), F.col("sketch").alias("shingles")),
        "candidates",
    )

    # first the most similar partners of every document, which connects most of them
    ends = near.select("a", "b", "estimate", F.col("a").alias("node")).union(
        near.select("a", "b", "estimate", F.col("b").alias("node")))
    best = Window.partitionBy("node").orderBy(F.desc("estimate"), "a", "b")
    first = (
        ends.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= FIRST_PARTNERS)
        .select("a", "b").distinct()
    )
    links = linked(first, sets, similarity_percent).checkpoint()
    labels = connected_components(links)

    rest = not_connected(near.join(first, ["a", "b"], "left_anti"), labels)
    links = links.union(linked(rest, sets, similarity_percent))
    if not stars.isEmpty():
        links = links.union(family_links(family_members(stars), sets, labels, similarity_percent, scratch))
    labels = connected_components(links)

    # most documents are alone; only groups need the first of their members
    grouped = classes.join(labels, "node")
    least = scratch.store(grouped.groupBy("component").agg(F.min("first").alias("group_first")), "groups")
    named = scratch.store(grouped.select(*same, "component").join(least, "component").drop("component"), "members")
    result = (
        sketched.select("row_id", "doc_id", *same)
        .join(classes.select(*same, "first"), same, "left").join(named, same, "left")
        .withColumn("first", F.coalesce("group_first", "first"))
        .select(
            "row_id", "doc_id", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
            ((F.col("n_shingles") == 0) | (F.col("row_id") == F.col("first.row_id"))).alias("first"),
        )
    )
    return scratch.finish(result, "near-duplicates").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: size of the set, group, and which one stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(docs).drop("row_id", "first")
