"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels mark whole documents, yet usually a few sentences are to blame.  Every sentence gets a
chance of being toxic from the words in it and from their beginnings, which also meet inflected
and compound forms.  A document is toxic if any of its sentences is: the chances are combined by
noisy-or, ``1 - (1 - p1)(1 - p2)...``, and the weights are trained so that this fits the labels of
documents.  The trained weights then score single sentences too, and so locate them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.words import ALPHANUMERIC, Words, find_words, mix, slices

#: Different labelled texts that the model is fitted on, at most so many for each label.
TEXTS_PER_LABEL = 4000
#: Bytes of the word beginnings that count as features beside the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Least evidence (log-likelihood ratio) that a feature is more frequent in toxic documents.
LEAST_EVIDENCE = 18.0
#: The strongest features are kept, at most so many.
FEATURES = 1 << 14
ROUNDS = 400
RIDGE = 0.02
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n\r"))
#: Documents with this score or more are taken to be toxic, and sentences from this chance on are located.
TOXIC_SCORE = 0.7
TOXIC_SENTENCE = 0.5


class ToxicityModel(NamedTuple):
    """Sorted feature hashes with their weights, and the weight of a sentence without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Sentences with a word, in text order, and the features that occur in them."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    words: Words
    owner: np.ndarray
    feature: np.ndarray


def find_sentences(texts: pa.Array, known: np.ndarray | None = None) -> Sentences:
    """Sentences of every text with their features, each once; only ``known`` ones if given."""
    w = find_words(texts, ALPHANUMERIC)
    ends = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[w.data])])
    new = np.ones(len(w.row), dtype=bool)
    new[1:] = (w.row[1:] != w.row[:-1]) | (ends[w.start[1:]] != ends[w.end[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(w.row))[: len(first)] - 1
    sentence = np.cumsum(new) - 1
    owner, feature = [sentence], [w.hash]
    begun, longer = np.zeros(len(w.row), dtype=np.uint64), np.arange(len(w.row))
    for n in range(max(BEGINNINGS)):
        longer = longer[w.start[longer] + n < w.end[longer]]
        begun[longer] = begun[longer] * np.uint64(0x100000001B3) + w.data[w.start[longer] + n] + np.uint64(1)
        if n + 1 in BEGINNINGS:
            owner.append(sentence[longer])
            feature.append(mix(begun[longer] + np.uint64(n + 1)))
    owner, feature = np.concatenate(owner), np.concatenate(feature)
    if known is not None:
        at = np.searchsorted(known, feature)
        hit = at < len(known)
        hit[hit] = known[at[hit]] == feature[hit]
        owner, feature = owner[hit], feature[hit]
    order = np.lexsort((feature, owner))
    owner, feature = owner[order], feature[order]
    once = np.ones(len(owner), dtype=bool)
    once[1:] = (owner[1:] != owner[:-1]) | (feature[1:] != feature[:-1])
    return Sentences(w.row[first], first, last, w, owner[once], feature[once])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``per_label`` different texts for each label.

    Texts are drawn by a hash, and copies count once.  Only ids and hashes are shuffled.
    """
    drawn = (
        docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("h"))
        .join(labels.filter("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
        .groupBy("toxic", "h").agg(F.min("doc_id").alias("doc_id"))
        .withColumn("place", F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("h"), "h")))
        .filter(F.col("place") <= per_label).select("doc_id", "toxic")
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def telling_features(sample: DataFrame) -> np.ndarray:
    """Hashes of features that clearly more toxic than other documents contain, sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = find_sentences(part.column("text"))
                row = found.row[found.owner]
                order = np.lexsort((found.feature, row))
                row, feature = row[order], found.feature[order]
                once = np.ones(len(row), dtype=bool)
                once[1:] = (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])
                toxic = part.column("toxic").to_numpy()[row[once]]
                feature, at = np.unique(feature[once], return_inverse=True)
                counts = [np.bincount(at[toxic == label], minlength=len(feature)) for label in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(feature.view(np.int64)), *map(pa.array, counts)], ["feature", "p", "n"])

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return np.zeros(0, dtype=np.uint64)
    share = F.lit(toxic / (toxic + other))
    both = F.col("p") + F.col("n")
    part = lambda c, expected: F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (both * expected))).otherwise(0.0)
    rows = (
        sample.mapInArrow(run, "feature long, p long, n long").groupBy("feature").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
        .filter(F.col("p") > both * share).withColumn("evidence", 2 * (part("p", share) + part("n", 1 - share)))
        .filter(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "feature").limit(FEATURES).select("feature").toPandas()
    )
    return np.sort(rows["feature"].to_numpy(dtype=np.int64).view(np.uint64))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) with a label in ``labels`` (``doc_id``, ``toxic``).

    Rows without text or label are not used.  Without both labels nothing can be learnt, and every
    document gets a score of nearly 0.
    """
    sample = labelled_sample(docs, labels, per_label).checkpoint()
    features = telling_features(sample)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), -20.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = find_sentences(part.column("text"), features)
                sentences = np.bincount(found.row, minlength=len(part))
                bounds = np.searchsorted(found.row[found.owner], np.arange(len(part) + 1)).astype(np.int32)
                ids = np.searchsorted(features, found.feature)
                lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(v.astype(np.int32))) for v in (found.owner, ids)]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(sentences), *lists], ["toxic", "sentences", "owner", "ids"])

    rows = sample.mapInArrow(run, "toxic int, sentences long, owner array<int>, ids array<int>").toPandas()
    return ToxicityModel(features, *_train(rows, len(features)))


def _train(rows, n_features: int) -> tuple[np.ndarray, float]:
    """Weights and bias that make the noisy-or of the sentences fit the documents' labels."""
    toxic = rows["toxic"].to_numpy() == 1
    sentences = rows["sentences"].to_numpy(dtype=np.float64)
    size = rows["ids"].map(len).to_numpy()
    document = np.repeat(np.arange(len(rows)), size)
    owner, ids = (np.concatenate([*rows[c], np.zeros(0, np.int32)]).astype(np.int64) for c in ("owner", "ids"))
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (document[1:] != document[:-1])
    instance, document = np.cumsum(new) - 1, document[new]
    plain = sentences - np.bincount(document, minlength=len(rows))
    # toxic and other documents weigh as they do in the sample
    values = np.append(np.ones(n_features), -5.0)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    chance = lambda z: 1 / (1 + np.exp(-z))
    for step in range(1, ROUNDS + 1):
        weights, bias = values[:-1], values[-1]
        z = bias + np.bincount(instance, weights[ids], minlength=len(document))
        clean = np.bincount(document, np.logaddexp(0, z), minlength=len(rows)) + plain * np.logaddexp(0, bias)
        # how much a document's loss falls as its sentences' chances rise
        pull = np.where(toxic, -1 / np.maximum(np.expm1(clean), 1e-9), 1.0)
        slope = pull[document] * chance(z)
        change = np.append(
            np.bincount(ids, slope[instance], minlength=n_features) + RIDGE * weights,
            slope.sum() + (pull * plain).sum() * chance(bias),
        )
        mean, spread = 0.9 * mean + 0.1 * change, 0.99 * spread + 0.01 * change**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return values[:-1], float(values[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1) and ``toxic_sentences``; other columns stay.

    Each located sentence has ``start`` and ``end`` (code points, end exclusive) and its own
    ``score``.  A text that is null or has no word has score 0.  An own column named
    ``score`` or ``toxic_sentences`` is replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", "score", "toxic_sentences")]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, bias = sent.value
        for batch in batches:
            for part in slices(batch, "text"):
                found = find_sentences(part.column("text"), features)
                z = bias + np.bincount(found.owner, weights[np.searchsorted(features, found.feature)], minlength=len(found.row))
                clean = np.bincount(found.row, np.logaddexp(0, z), minlength=len(part))
                chance = 1 / (1 + np.exp(-z))
                hit = np.flatnonzero(chance >= TOXIC_SENTENCE)
                # code points before each byte, and before each text
                points = np.concatenate([[0], np.cumsum((found.words.data & 0xC0) != 0x80)])
                lengths = np.array([len(t or "") for t in part.column("text").to_pylist()], dtype=np.int64) if len(hit) else np.zeros(len(part))
                before = (np.cumsum(lengths) - lengths).astype(np.int64)[found.row[hit]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(points[found.words.start[found.first[hit]]] - before), pa.array(points[found.words.end[found.last[hit]]] - before),
                     pa.array(chance[hit])], ["start", "end", "score"])
                bounds = np.searchsorted(found.row[hit], np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), pa.array(-np.expm1(-clean)), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                    [*rest, "score", "toxic_sentences"])

    kinds = "".join(f"`{n}` {t}, " for n, t in docs.dtypes if n in rest)
    spans = "array<struct<start: long, end: long, score: double>>"
    return docs.select(*rest, "text").mapInArrow(run, f"{kinds}score double, toxic_sentences {spans}")


def is_held_out() -> Column:
    """Whether a row is left out of fitting: one in three, by the CRC of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled rows that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity_model(docs.filter(~is_held_out()), labels)
    judged = score_toxicity(docs.select("doc_id", is_held_out().alias("held_out"), "text"), model)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return judged.select("doc_id", "held_out", "score", predicted, "toxic_sentences")
