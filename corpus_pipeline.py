"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written as Parquet
and read again as the next stage's documents.  All but the last return the columns of the
documents table; other columns are carried along.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.language import UNDETERMINED, fit_language_model, identify_language
from larkspur.llm.near_duplicates import near_duplicate_groups
from larkspur.llm.packing import pack_documents
from larkspur.llm.personal_data import fit_span_model, mask_personal_data
from larkspur.llm.phrase_index import contamination
from larkspur.llm.stored import Scratch, with_row_ids

#: Texts that no known language claims with this score are not prose in any of them.  One
#: clean word scores about 0.3.
LEAST_LANGUAGE_SCORE = 0.2
#: Near duplicates share runs of so many words; shorter runs would also drop texts in which one
#: word in 20 differs.
SHINGLE_WORDS = 5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    judged = identify_language(docs, fit_language_model(docs))
    accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return judged.filter(accepted).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest ``doc_id``, if there is one."""
    numbered = with_row_ids(docs, Scratch(spark), "_row")
    order = "doc_id" if "doc_id" in docs.columns else "_row"
    groups = near_duplicate_groups(
        numbered.select(F.col("_row").alias("row_id"), F.col(order).alias("doc_id"), "text"), shingle_words=SHINGLE_WORDS)
    return _without(numbered, groups.filter("not first").select(F.col("row_id").alias("_row")), docs.columns)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages to a notable share."""
    numbered = with_row_ids(docs, Scratch(spark), "_row")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    judged = contamination(numbered.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    return _without(numbered, judged.filter("contaminated").select(F.col("doc_id").alias("_row")), docs.columns)


def _without(numbered: DataFrame, dropped: DataFrame, columns: list[str]) -> DataFrame:
    return numbered.join(dropped, "_row", "left_anti").select(*columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data; every document stays, with its new length."""
    masked = mask_personal_data(docs, fit_span_model(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 4096 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", not_in_benchmark),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch = Scratch(spark)
    for name, stage in STAGES:
        docs = scratch.finish(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
