"""Quality rules whose cut-offs follow the data.

Plain counts of each text are stored first.  For every language and source, mergeable
quantile sketches then describe how a few shares are distributed over its documents, and a
document is dropped if one of its shares lies far outside the middle half of its own group.
A group with few documents uses the merged sketch of its language, and a small language the
sketch of everything.  Groups are described by sketches of fixed size, built before the
shuffle, so a source with most of the rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import new_run_folder

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Shares that are judged, each with the least width that its middle half is taken to have.
SHARES = {
    "symbols_in_chars": 0.005,
    "upper_case_in_chars": 0.03,
    "repeated_in_words": 0.01,
    "repeated_lines_per_word": 0.01,
    "chars_per_word": 0.5,
}
#: Widths of the middle half that a share may lie outside it.
WIDTHS = 6
#: Documents that a group needs for cut-offs of its own.
GROUP_DOCUMENTS = 200
#: Values kept in a sketch; its ranks are then right to about 0.1 percent.
SKETCH_SIZE = 2000


def _without(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def text_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts of the whole text; a null text counts as an empty one.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier one), ``n_repeat_words`` (words in a run of eight that occurs again) and
    ``n_upper``.  Runs are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda l: F.length(F.regexp_replace(l, SPACE, "")) > 0)
    counted = docs.withColumns({
        "_words": words, "_lines": lines, "n_symbols": _without(text, SYMBOLS).cast("long"),
        "n_upper": _without(text, "[A-Z]+").cast("long"),
    }).drop("text")
    # every array is used more than once below, so Spark computes it once, not in each step
    runs = F.when(
        F.size("_words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("_words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))),
    ).otherwise(F.array().cast("array<long>"))
    counted = counted.select(
        *[c for c in counted.columns if c not in ("_words", "_lines")],
        F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        runs.alias("_runs"),
    )
    placed = F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<h:long,i:int>>"))
    counted = counted.select("*", placed.alias("_placed")).drop("_runs")
    beside = lambda i, step: F.get("_placed", i + step)["h"]
    repeated = F.filter(
        "_placed", lambda x, i: F.coalesce(beside(i, -1) == x["h"], F.lit(False)) | F.coalesce(beside(i, 1) == x["h"], F.lit(False))
    )
    # a run adds the words that the run before it does not reach
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return counted.select("*", covered.alias("n_repeat_words")).drop("_placed")


def shares(counts: DataFrame) -> DataFrame:
    """Add the judged shares; they are null for a text without words."""
    per = lambda n, of: F.when(F.col(of) > 0, F.col(n) / F.col(of))
    return counts.withColumns(dict(zip(SHARES, (
        per("n_symbols", "word_chars"), per("n_upper", "word_chars"), per("n_repeat_words", "n_words"),
        per("n_dup_lines", "n_words"), per("word_chars", "n_words"),
    ))))


def cutoffs(judged: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each share, one row for each ``_lang`` and ``_source``."""
    sketch = lambda c: F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias(c)
    merged = lambda c: F.kll_merge_agg_double(c, F.lit(SKETCH_SIZE)).alias(c)
    groups = judged.groupBy("_lang", "_source").agg(F.count("*").alias("n"), *map(sketch, SHARES))
    languages = groups.groupBy("_lang").agg(F.sum("n").alias("lang_n"), F.struct(*map(merged, SHARES)).alias("of_lang"))
    everything = groups.agg(F.struct(*map(merged, SHARES)).alias("of_all"))
    chosen = groups.join(languages, "_lang").join(everything)

    def accepted(share: str, width: float) -> list[Column]:
        used = (
            F.when(F.col("n") >= GROUP_DOCUMENTS, F.col(share))
            .when(F.col("lang_n") >= GROUP_DOCUMENTS, F.col("of_lang")[share]).otherwise(F.col("of_all")[share])
        )
        low, high = (F.kll_sketch_get_quantile_double(used, F.lit(q)) for q in (0.25, 0.75))
        reach = WIDTHS * F.greatest(high - low, F.lit(width))
        return [(low - reach).alias(f"{share}_low"), (high + reach).alias(f"{share}_high")]

    return chosen.select("_lang", "_source", *[c for s, w in SHARES.items() for c in accepted(s, w)])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for documents with ``text``, ``lang`` and ``source``.

    Returns the other columns with the counts, ``base_failed`` (fewer than 20 words, or over
    30 percent of them in repeated runs) and ``kept`` (not failed, and no share beyond the
    cut-offs of its language and source).  Cut-offs are learnt from documents that did not
    fail.  A null language or source counts as an empty one.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "text-counts")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    text_counts(docs).withColumn("base_failed", failed).write.parquet(folder)
    judged = shares(spark.read.parquet(folder)).withColumns(
        {"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))}
    )
    limits = cutoffs(judged.filter("not base_failed"))
    within = F.lit(True)
    for share in SHARES:
        within &= F.col(share).between(F.col(f"{share}_low"), F.col(f"{share}_high"))
    return (
        judged.join(limits, ["_lang", "_source"], "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
        .drop("_lang", "_source", *limits.columns)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_quality(docs).select(*first, *SHARES)
