"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character.  Dynamic
programming keeps, for each place, the best total score of the pieces up to it and how many
they are.  Of equally good ways the one whose last piece starts first is kept, as unigram
tokenizers do, so counts equal theirs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


class UnigramCounter:
    """Counts tokens; an unknown character counts as its UTF-8 bytes.

    White space other than the space is part of words.  As pieces never join two words, each
    word is counted once and remembered.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self._counts: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self._automaton.iter(word):
            ending[end].append(match)
        best, count = [0.0], [0]
        for end, matches in enumerate(ending, start=1):
            top, pieces = None, 0
            for length, score in matches:  # the longest, which starts first, comes first
                total = best[end - length] + score
                if top is None or total > top:
                    top, pieces = total, count[end - length] + 1
            if not matches or matches[-1][0] != 1:
                total = best[end - 1] + self._unknown
                if top is None or total > top:
                    top, pieces = total, count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
            best.append(top)
            count.append(pieces)
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text; a null or empty text has none."""
        if not text:
            return 0
        words = text.replace(SPACE_MARK, " ").split(" ")
        if len(words) > 1 and not words[0]:
            words = words[1:]  # a leading space is the first word's mark
        if len(self._counts) > REMEMBERED:
            self._counts.clear()
        known = self._counts
        for word in set(words):
            if word not in known:
                known[word] = self._count_word(SPACE_MARK + word)
        return sum(map(known.__getitem__, words))


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece file, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """Replace ``text`` by ``n_tokens`` (long), counted over the whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(pieces)
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(sent.value)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), counts], [*rest, "n_tokens"])

    kinds = "".join(f"`{n}` {t}, " for n, t in docs.dtypes if n != "text")
    return docs.mapInArrow(run, f"{kinds}n_tokens long")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the pieces and scores of a public vocabulary.

    The tokenizer folder defaults to the environment variable ``TOKENIZER_DIR``.
    """
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs.select("doc_id", "source", F.length("text").cast("long").alias("n_chars"), "text"), pieces)
