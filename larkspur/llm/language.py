"""Language identification with a string kernel.

Two texts are as similar as the sets of character n-grams they contain: the blended-spectrum
presence kernel counts common n-grams of every length up to ``LONGEST`` and divides by the
geometric mean of the two counts.  A Nyström approximation expresses each text by its
similarity to a few landmark texts, and kernel ridge regression learns one language against
the rest in that space.  Landmarks, their whitening and the regression weights are one linear
map on n-gram presence, so whole batches of texts are scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: n-gram lengths of the kernel: 1 to LONGEST.
LONGEST = 3
#: n-grams are told apart by this many hash values.
FEATURES = 1 << 15
#: Labelled texts that the model is fitted on, at most so many for each language.
TEXTS_PER_LANGUAGE = 300
LANDMARKS = 240
RIDGE = 0.1
#: Texts scored by one matrix product.
BATCH = 64
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Languages and, for each n-gram hash, the weights its presence adds to each of them."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def ngram_ids(text: str) -> np.ndarray:
    """Distinct hash values of the lower-cased text's n-grams.

    Digits, punctuation and white space of ASCII all count as one gap character.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 128)), np.uint32(32), codes)
    present = np.zeros(FEATURES, dtype=bool)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for n in range(LONGEST):
        gram = gram[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n)
        scattered = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1)
        present[scattered >> np.uint32(32 - FEATURES.bit_length() + 1)] = True
    return np.flatnonzero(present)


def labelled_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` different texts of each language, chosen by a hash of the text.

    Copies count once, so a text that is repeated many times takes no place from others.
    """
    known = docs.filter("lang is not null and text is not null").select("lang", "text")
    order = F.xxhash64("text")
    # different texts are counted by their hashes, which spares a shuffle of all texts
    counts = known.select("lang", order.alias("h")).distinct().groupBy("lang").agg(F.count("*").alias("n"))
    # a thin share of a frequent language is enough; the window then cuts it to size.  The model holds
    # every language too, so their counts can be sent to all tasks, which thin the texts as they read
    thin = F.pmod(order, F.lit(1 << 20)) * F.col("n") <= F.lit(4 * per_language << 20)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(order, "text"))
    drawn = known.join(F.broadcast(counts), "lang").filter(thin).select("lang", "text").distinct()
    return drawn.withColumn("place", place).filter(F.col("place") <= per_language)


def fit_language_model(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on labelled rows (``text``, ``lang``), a bounded sample of each language.

    Rows without text or language are not used; without any labelled row the model knows no
    language and every text is undetermined.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [ngram_ids(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("place"), pa.array(ids, pa.list_(pa.int32()))], ["lang", "place", "ids"]
            )

    rows = labelled_sample(docs, per_language).select("lang", "place", "text").mapInArrow(
        run, "lang string, place int, ids array<int>"
    ).toPandas().sort_values(["place", "lang"])
    languages = sorted(set(rows["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0, np.float32))
    ids = list(rows["ids"])
    landmarks = np.zeros((min(LANDMARKS, len(ids)), FEATURES), dtype=np.float32)
    for row, present in zip(landmarks, ids):
        row[present] = 1 / np.sqrt(len(present))
    kernel = np.array([landmarks[:, i].sum(axis=1) / np.sqrt(len(i)) for i in ids], dtype=np.float64)
    values, vectors = np.linalg.eigh(kernel[: len(landmarks)])
    usable = values > 1e-6 * values[-1]
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    space = kernel @ whiten
    target = np.where(rows["lang"].to_numpy()[:, None] == np.array(languages, dtype=object), 1.0, -1.0)
    center, bias = space.mean(axis=0), target.mean(axis=0)
    space = space - center
    learnt = np.linalg.solve(space.T @ space + RIDGE * np.eye(space.shape[1]), space.T @ (target - bias))
    return LanguageModel(
        languages, (landmarks.T @ (whiten @ learnt)).astype(np.float32), (bias - center @ learnt).astype(np.float32)
    )


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Best language of each text and its score from 0 to 1; 0.5 is the border to the rest."""
    present = np.zeros((len(texts), FEATURES), dtype=np.float32)
    judged = np.zeros(len(texts), dtype=bool)
    for i, text in enumerate(texts):
        if model.languages and text and any(map(str.isalpha, text)):
            ids = ngram_ids(text)
            present[i, ids] = 1 / np.sqrt(len(ids))
            judged[i] = True
    if not judged.any():
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    values = present @ model.weights + model.bias
    best = values.argmax(axis=1)
    score = np.clip((values[np.arange(len(texts)), best].astype(np.float64) + 1) / 2, 0, 1)
    return [model.languages[b] if j else UNDETERMINED for b, j in zip(best, judged)], np.where(judged, score, 0.0)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, judged by the whole ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def judged(texts: pa.Array) -> pa.Array:
        languages, scores = [], [np.zeros(0)]
        for at in range(0, len(texts), BATCH):
            found, score = score_texts(sent.value, texts.slice(at, BATCH).to_pylist())
            languages += found
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return docs.select("*", judged("text").alias("_judged")).select(*docs.columns, "_judged.lang_pred", "_judged.score")


def is_held_out(doc_id: str = "doc_id"):
    """Whether a row is left out of fitting: one in five, by the CRC of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on the rows that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(docs.filter(F.col("doc_id").isNotNull() & ~is_held_out()))
    return identify_language(docs.select("doc_id", is_held_out().alias("held_out"), "text"), model).drop("text")
