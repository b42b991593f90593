"""Benchmark passages in training text, found through a positional inverted index.

The training text is indexed once: documents are gathered into segments, and for every term
of a segment the index stores the places where it stands.  A benchmark item is asked for as
windows of consecutive words.  Only the terms of benchmark items are read from the index.
In each segment a window's lists are intersected from its rarest term on, each shifted by
the term's offset, so most windows end at the first list.  What is left are exact phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.stored import Scratch
from larkspur.llm.words import ALPHANUMERIC, find_words, slices
from larkspur.session import new_run_folder

WINDOW = 13
#: Words of one segment; its places fit well into 32 bits.
SEGMENT_WORDS = 1_000_000
#: Benchmark words sent to the tasks at once; a larger benchmark is asked for in blocks.
BLOCK_WORDS = 2_000_000
#: A document is contaminated if at least one word in so many is hit.
CLEAN_WORDS_PER_HIT = 20

INDEX_TYPE = "segment long, term long, places array<int>, row int, doc_id long, n_words long"


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of ``docs`` (``doc_id`` long, ``text``), to be stored before use.

    A row with a ``term`` (hash of a lower-cased word) lists its ``places`` in the segment.
    A row without one describes a document: its number in the segment (``row``), ``doc_id``
    and ``n_words``; its words follow those of earlier rows, with one free place between
    documents, so no phrase crosses a border.  A null text has no words.
    """

    def rows(segment: int, ids: list, counts: list[np.ndarray], terms: list[np.ndarray]) -> pa.RecordBatch:
        n_words, term = np.concatenate(counts), np.concatenate(terms).view(np.int64)
        place = np.arange(len(term)) + np.repeat(np.arange(len(n_words)), n_words)
        order = np.argsort(term, kind="stable")
        term, place = term[order], place[order].astype(np.int32)
        first = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.empty(0, np.int64)
        nd, nt = len(n_words), len(first)
        ends = np.concatenate([first, [len(term)], np.full(nd, len(term))]).astype(np.int32)
        none = lambda n, kind: pa.nulls(n, kind)
        join = lambda a, b: pa.concat_arrays([a, b])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(nt + nd, segment)),
                join(pa.array(term[first]), none(nd, pa.int64())),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(place)),
                join(none(nt, pa.int32()), pa.array(np.arange(nd), pa.int32())),
                join(none(nt, pa.int64()), pa.array(ids, pa.int64())),
                join(none(nt, pa.int64()), pa.array(n_words, pa.int64())),
            ],
            ["segment", "term", "places", "row", "doc_id", "n_words"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        ids, counts, terms, held = [], [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                w = find_words(part.column("text"), ALPHANUMERIC)
                ids += part.column("doc_id").to_pylist()
                counts.append(np.bincount(w.row, minlength=len(part)))
                terms.append(w.hash)
                held += len(w.hash)
                if held >= SEGMENT_WORDS:
                    yield rows(segment, ids, counts, terms)
                    segment += 1
                    ids, counts, terms, held = [], [], [], 0
        if ids:
            yield rows(segment, ids, counts, terms)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX_TYPE)


def query_terms(benchmark: DataFrame) -> DataFrame:
    """``item_id`` (string) and the hashed words ``terms`` of every benchmark text with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = find_words(part.column("text"), ALPHANUMERIC)
                ends = np.searchsorted(w.row, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(w.hash.view(np.int64)))],
                    ["item_id", "terms"],
                )

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return items.mapInArrow(run, "item_id string, terms array<long>").filter(F.size("terms") > 0)


def phrase_places(lists: dict[int, np.ndarray], phrase: tuple[int, ...]) -> np.ndarray:
    """First places of ``phrase``, from the sorted places of each term."""
    order = sorted(range(len(phrase)), key=lambda i: len(lists[phrase[i]]))
    found = lists[phrase[order[0]]] - order[0]
    for i in order[1:]:
        if not len(found):
            break
        other = lists[phrase[i]]
        at = np.searchsorted(other, found + i)
        found = found[other[np.minimum(at, len(other) - 1)] == found + i]
    return found


def near_rows(lists: dict[int, np.ndarray], phrase: tuple[int, ...], span: int, first: np.ndarray) -> np.ndarray:
    """Documents with every term of ``phrase`` less than ``span`` away from its rarest one.

    ``first`` holds the first place of each document and of the one that would follow.
    """
    terms = sorted(set(phrase), key=lambda t: len(lists[t]))
    found = lists[terms[0]]
    row = np.searchsorted(first, found, side="right") - 1
    low, high = np.maximum(found - span + 1, first[row]), np.minimum(found + span, first[row + 1])
    for t in terms[1:]:
        if not len(row):
            break
        near = np.searchsorted(lists[t], low) < np.searchsorted(lists[t], high)
        row, low, high = row[near], low[near], high[near]
    return np.unique(row)


def find_passages(index: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark windows in the documents of a stored index: one row for each document.

    Returns ``segment``, ``row``, ``doc_id``, ``n_words``, ``hits`` (numbers of the document's
    words inside an occurrence of any window), ``items`` (ids of items with such windows) and
    ``near_items`` (items of which a run of ``window`` words occurs with all its words within
    twice that distance of its rarest one, in any order; exact matches included).  An item
    with fewer words than a window is one window.
    """
    spark = index.sparkSession
    folder = new_run_folder(spark, "benchmark")
    query_terms(benchmark).write.parquet(folder)
    items = spark.read.parquet(folder)
    blocks = max(1, -(-(items.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_WORDS))
    documents = index.filter("term is null").select("segment", "row", "doc_id", "n_words")
    found = None
    for block in range(blocks):
        asked = items.filter(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block)
        part = _matches(index, asked, window)
        found = part if found is None else found.union(part)
    merged = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    found = found.groupBy("segment", "row").agg(merged("hits"), merged("items"), merged("near_items"))
    whole = lambda c, kind: F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c)
    return documents.join(found, ["segment", "row"], "left").select(
        "segment", "row", "doc_id", "n_words", whole("hits", "int"), whole("items", "string"), whole("near_items", "string")
    )


def _matches(index: DataFrame, asked: DataFrame, window: int) -> DataFrame:
    spark = index.sparkSession
    windows = defaultdict(set)
    for item, terms in asked.toLocalIterator():
        for at in range(max(1, len(terms) - window + 1)):
            windows[tuple(terms[at:at + window])].add(item)
    sent = spark.sparkContext.broadcast(dict(windows))

    def run(part: pa.Table) -> pa.Table:
        term = part.column("term").combine_chunks()
        docs = part.filter(term.is_null()).sort_by("row")
        listed = part.filter(term.is_valid())
        places = listed.column("places").combine_chunks()
        flat, ends = places.values.to_numpy(), places.offsets.to_numpy()
        lists = {t: flat[ends[i]:ends[i + 1]] for i, t in enumerate(listed.column("term").to_pylist())}
        n_words = docs.column("n_words").to_numpy()
        first = np.concatenate([[0], np.cumsum(n_words + 1)])
        hits, items, near = defaultdict(set), defaultdict(set), defaultdict(set)
        for phrase, ids in sent.value.items():
            if all(t in lists for t in phrase):
                for at in phrase_places(lists, phrase).tolist():
                    row = int(np.searchsorted(first, at, side="right")) - 1
                    hits[row].update(range(at - int(first[row]), at - int(first[row]) + len(phrase)))
                    items[row] |= ids
                for row in near_rows(lists, phrase, 2 * window, first).tolist():
                    near[row] |= ids
        rows = sorted({*hits, *near})
        column = lambda of, kind: pa.array([sorted(i for i in of[r] if i is not None) for r in rows], pa.list_(kind))
        return pa.table({
            "segment": pa.array([part.column("segment")[0].as_py()] * len(rows), pa.int64()), "row": pa.array(rows, pa.int32()),
            "hits": column(hits, pa.int32()), "items": column(items, pa.string()), "near_items": column(near, pa.string()),
        })

    terms = asked.select(F.explode("terms").alias("term")).distinct()
    folder = new_run_folder(spark, "benchmark-terms")
    terms.write.parquet(folder)
    wanted = index.filter("term is not null").join(spark.read.parquet(folder), "term", "left_semi")
    columns = ["segment", "term", "places", "row", "n_words"]
    return wanted.select(columns).union(index.filter("term is null").select(columns)).groupBy("segment").applyInArrow(
        run, "segment long, row int, hits array<int>, items array<string>, near_items array<string>"
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document (``doc_id``, ``text``) stands in benchmark texts.

    Returns one row for each input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window), ``n_items``, ``items_sha256`` (of the item ids, sorted as strings
    and joined by commas), ``contaminated`` (some hit, and at least one word in 20) and
    ``n_near_items`` (items with a passage in changed order or with words put in between).
    An item without id still counts for hits.  Without benchmark words nothing is hit.
    """
    scratch = Scratch(docs.sparkSession)
    found = find_passages(scratch.store(build_index(docs), "phrase-index"), benchmark, window)
    n_hit = F.size("hits").cast("long")
    result = found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (CLEAN_WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
    return scratch.finish(result, "contamination")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the benchmark's texts."""
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    return contamination(read("documents"), read("benchmark"))
