"""Word collocations: phrases whose words keep company more often than chance.

Phrases of up to four words are counted through a weighted de Bruijn graph.  An edge is the
longest phrase that starts at a word: four words, or fewer where the piece of text ends.  All
edges are counted once.  The count of a shorter phrase is the flow through its node: the weights
of all edges that start with it, those cut short by the end of a piece included.

Only pairs of words that are frequent themselves can be part of a frequent phrase.  Pairs are
therefore counted first, by hash, and a piece is also cut where a rare pair stands.  This changes
no frequent phrase's count and leaves few edges to be shuffled.  The frequent pairs travel to the
tasks as a bitmap of fixed size; a rare pair that it lets through only costs an edge.

Chains of frequent edges with hardly a branch are passages that are repeated word by word.  They
are compacted into one path each, so that boilerplate can be told from language:
``fixed_passages`` returns their texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components
from larkspur.llm.words import Words, find_words, mix, slices
from larkspur.session import shared_root

LONGEST = 4
#: Occurrences that a phrase needs.
LEAST_COUNT = 30
#: A phrase is dropped if a longer one that holds it has at least this share of its count.
ABSORBED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000
UNDETERMINED = "und"

#: Bytes that end a piece of text, and those that only end a word.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_BYTES = ~(PIECE_ENDS | np.isin(np.arange(256), list(b" \t")))
#: The bitmap of frequent pairs has two to this power bits, 16 MB.
PAIR_BITS = 27
#: Text bytes within which equal pairs and edges are counted together before they are sent on.
COUNTED_BYTES = 1 << 20
#: Parts that the look-up of a single word's count is dealt to, as one word may start most phrases.
SALTS = 16


def _pieces(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the texts, whether each is followed by another in its piece, and the pairs' hashes."""
    w = find_words(part.column("text"), WORD_BYTES)
    ends = np.concatenate([[0], np.cumsum(PIECE_ENDS[w.data])])
    followed = np.zeros(len(w.row), dtype=bool)
    followed[:-1] = (w.row[1:] == w.row[:-1]) & (ends[w.start[1:]] == ends[w.end[:-1]])
    codes = part.column("lang").dictionary_encode()
    salts = np.array([zlib.crc32(lang.encode()) for lang in codes.dictionary.to_pylist()], dtype=np.uint64)
    pair = np.zeros(len(w.row), dtype=np.uint64)
    pair[:-1] = mix(w.hash[:-1] * np.uint64(3) + w.hash[1:])
    if len(w.row):
        pair = mix(pair + salts[codes.indices.to_numpy()[w.row]])
    return w, followed, pair


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """Bitmap, by the first bits of their hash, of the word pairs that occur ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                _, followed, pair = _pieces(part)
                found, n = np.unique(pair[followed], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["pair", "n"])

    place = F.shiftrightunsigned("pair", 64 - PAIR_BITS)
    rows = (
        docs.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        .groupBy(F.shiftright(place, 6).cast("int").alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(pair, {64 - PAIR_BITS}) & 63 as int))")).alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(1 << (PAIR_BITS - 6), dtype=np.int64)
    bitmap[rows["at"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return bitmap.view(np.uint64)


def phrase_edges(docs: DataFrame, pairs: np.ndarray) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: the longest phrase at each word, cut before rare pairs."""
    sent = docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                w, followed, pair = _pieces(part)
                place = pair >> np.uint64(64 - PAIR_BITS)
                live = followed & ((sent.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)
                last = np.arange(len(w.row))
                value, goes_on = w.hash.copy(), live.copy()
                for _ in range(LONGEST - 1):
                    longer = np.flatnonzero(goes_on)
                    last[longer] += 1
                    value[longer] = mix(value[longer] * np.uint64(3) + w.hash[last[longer]])
                    goes_on[longer] = live[last[longer]]
                lang = part.column("lang").dictionary_encode()
                code = lang.indices.to_numpy()[w.row] if len(w.row) else w.row
                _, first, n = np.unique(mix(value + code.astype(np.uint64)), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(code[first])), _joined(w, first, last[first]), pa.array(n)], ["lang", "phrase", "n"]
                )

    found = docs.mapInArrow(run, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _joined(w: Words, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The words from ``first`` to ``last`` of each phrase, with one space between them."""
    length = w.end - w.start + 1
    ends = np.concatenate([[0], np.cumsum(length)])
    text = np.full(ends[-1], 32, dtype=np.uint8)
    at = np.arange(ends[-1]) - np.repeat(ends[:-1], length)
    inside = at < np.repeat(length - 1, length)
    text[inside] = w.data[(np.repeat(w.start, length) + at)[inside]]
    size = ends[last + 1] - 1 - ends[first]
    offsets = np.concatenate([[0], np.cumsum(size)])
    taken = text[np.arange(offsets[-1]) + np.repeat(ends[first] - offsets[:-1], size)]
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def _words(phrase: str = "phrase") -> Column:
    return F.when(F.col(phrase) == "", 0).otherwise(F.length(phrase) - F.length(F.replace(F.col(phrase), F.lit(" "), F.lit(""))) + 1)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Count phrases of up to four words: ``lang``, ``phrase``, ``words`` and ``n``, if ``n >= least``.

    The phrase without words stands for its language and has the count of all its words, however few.
    ``docs`` has ``text`` and ``lang``; a null text is empty, a null language is ``und``.
    Other columns are ignored, and repeated rows count each time.
    """
    shared_root(docs.sparkSession)
    docs = docs.select("text", F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"))
    edges = phrase_edges(docs, frequent_pairs(docs, least))
    starts = F.array(F.lit(""), *(F.substring_index("phrase", " ", k) for k in range(1, LONGEST)))
    # a whole edge of four words has no other flow, so a rare one goes no further
    whole = F.when((_words() < LONGEST) | (F.col("n") >= least), F.array("phrase")).otherwise(F.array().cast("array<string>"))
    nodes = F.explode(F.array_distinct(F.concat(starts, whole)))
    return (
        edges.select("lang", nodes.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        .filter((F.col("n") >= least) | (F.col("phrase") == "")).withColumn("words", _words()).checkpoint()
    )


def collocations(counts: DataFrame, *, limit: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """Each language's ``limit`` phrases of two words or more that hold together best.

    A phrase with count ``a`` is cut into two parts with counts ``l`` and ``r`` where
    ``2000000 * a / (l + r)`` is lowest, which is its score.  Phrases that nearly always stand in
    a longer one are left out.  ``counts`` comes from ``phrase_counts``.
    """
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    span = lambda i, n: F.substring_index(F.substring_index("phrase", " ", i + n), " ", -n)
    inner = {w: F.array(*(span(i, n) for n in range(2, w) for i in range(w - n + 1))) for w in range(3, LONGEST + 1)}
    held = F.explode(F.coalesce(*(F.when(F.col("words") == w, spans) for w, spans in inner.items())))
    longer = (
        phrases.filter("words > 2").select("lang", held.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    own = phrases.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * exact("longer") < ABSORBED_PERCENT * exact("a"))
    )
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")
    cut = own.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), (F.col("words") - 1).cast("int"))).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', cast(k - words as int))").alias("rest"),
        F.when(F.col("k") == 1, salt).otherwise(0).alias("first_salt"),
        F.when(F.col("words") - F.col("k") == 1, salt).otherwise(0).alias("rest_salt"),
    )
    salts = F.explode(F.when(F.col("words") == 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))))
    known = counts.filter(f"words between 1 and {LONGEST - 1}").select("lang", "phrase", "n", salts.alias("salt"))
    side = lambda part, n: known.select(
        "lang", F.col("phrase").alias(part), F.col("salt").alias(f"{part}_salt"), F.col("n").alias(n)
    )
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = (
        cut.join(side("first", "l"), ["lang", "first", "first_salt"]).join(side("rest", "r"), ["lang", "rest", "rest_salt"])
        .groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    total = counts.filter("words = 0").select("lang", "n")
    return (
        scored.withColumn("rank", place).filter(F.col("rank") <= limit).join(total, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )


def compacted_edges(counts: DataFrame) -> DataFrame:
    """Edges of four words on a path without branches: ``lang``, ``phrase``, ``n`` and ``path``.

    Two edges follow one another on a path if either carries nearly all of the flow through
    the node between them.  ``counts`` comes from ``phrase_counts``.
    """
    edges = counts.filter(F.col("words") == LONGEST).select("lang", "phrase", "n", F.xxhash64("lang", "phrase").alias("edge"))
    strongest = lambda node, name: edges.groupBy("lang", node.alias("phrase")).agg(F.max(F.struct("n", "edge")).alias(name))
    entering = strongest(F.substring_index("phrase", " ", 1 - LONGEST), "a")
    leaving = strongest(F.substring_index("phrase", " ", LONGEST - 1), "b")
    most = lambda c: 100 * F.col(f"{c}.n").cast("decimal(20,0)") >= ABSORBED_PERCENT * F.col("n").cast("decimal(20,0)")
    links = (
        counts.filter(F.col("words") == LONGEST - 1).join(entering, ["lang", "phrase"]).join(leaving, ["lang", "phrase"])
        .filter(most("a") & most("b")).select(F.col("a.edge").alias("a"), F.col("b.edge").alias("b"))
    )
    paths = connected_components(links).select(F.col("node").alias("edge"), F.col("component").alias("path"))
    return edges.join(paths, "edge").drop("edge")


def fixed_passages(counts: DataFrame) -> DataFrame:
    """Texts of more than four words that are repeated as a whole: ``lang``, ``passage``, ``words``, ``n``.

    ``n`` is the count of the passage's rarest part.  One task at a time holds the edges of one
    passage, which are no more than the words of the longest text.  A passage that runs in a
    circle is written once round.
    """

    def run(path: pd.DataFrame) -> pd.DataFrame:
        phrases = sorted(path.phrase, key=str.encode)
        after = {p.rsplit(" ", 1)[0]: p for p in phrases}
        reached = {p.split(" ", 1)[1] for p in phrases}
        at = next((p for p in phrases if p.rsplit(" ", 1)[0] not in reached), phrases[0])
        words = at.split(" ")
        for _ in phrases[1:]:
            at = after[at.split(" ", 1)[1]]
            words.append(at.rsplit(" ", 1)[1])
        return pd.DataFrame({"lang": path.lang[:1], "passage": " ".join(words), "words": len(words), "n": path.n.min()})

    return compacted_edges(counts).groupBy("path").applyInPandas(run, "lang string, passage string, words long, n long")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language in the documents.

    ``passage_words`` is the length of the fixed passage that a phrase of four words belongs to,
    and null for a phrase that stands in changing surroundings.
    """
    counts = phrase_counts(spark.read.parquet(f"{folder}/documents.parquet"))
    edges = compacted_edges(counts)
    lengths = edges.groupBy("path").agg((F.count("*") + LONGEST - 1).alias("passage_words"))
    passages = edges.join(lengths, "path").select("lang", "phrase", "passage_words")
    return collocations(counts).join(passages, ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage_words"
    )
