"""Packing tokenised documents into training sequences of fixed length.

Documents are dealt to partitions and packed there best fit decreasing: the longest first,
each into the fullest sequence that still has room.  Dual feasible functions give a lower
bound on the sequences that a partition's lengths need by any packing, so a partition that
uses no more is certified.  Every partition then gives up its emptiest sequences, and one
that missed its bound some more; their documents are exchanged, dealt to fewer partitions
and packed again, until one partition has packed the last of them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tokens import read_definition, word_tokenizer
from larkspur.llm.words import slices
from larkspur.session import new_run_folder, shared_root

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
#: Pieces packed by one task.
PARTITION_PIECES = 20_000
#: Partitions whose remainders are packed together in the next pass.
MERGED_PARTITIONS = 16
#: Further sequences that a partition gives up for each one above its bound.
EXCHANGED_FOR_GAP = 8


def token_pieces(docs: DataFrame, definition: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut each document's ids, closed by the end id, into pieces of at most ``length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids_crc32`` of the ids as little-endian 32-bit numbers.  A null or empty
    text has the end id alone.  The text need not travel with the pieces: ``doc_id`` and
    ``start`` say which ids belong at a place.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(sent.value)
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text").to_pylist())):
                    ids = np.append(ids, np.array([END_OF_DOCUMENT], dtype="<u4"))
                    for k, at in enumerate(range(0, len(ids), length)):
                        piece = ids[at:at + length]
                        out.append((doc, k, at, len(piece), zlib.crc32(piece.tobytes())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences that any packing of these lengths uses.

    A dual feasible function maps lengths so that no set fitting into one sequence exceeds
    one; the mapped total, rounded up, bounds the count.  The largest bound of two families
    counts: small lengths dropped and large ones rounded up to one, and lengths rounded down
    to multiples of 1/k.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int((sizes * counts).sum()) // capacity)
    for small in range(0, capacity // 2 + 1, max(1, capacity // 64)):
        value = np.where(sizes > capacity - small, capacity, np.where(sizes < small, 0, sizes))
        best = max(best, -(-int((value * counts).sum()) // capacity))
    for k in range(1, 40):
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int((value * counts).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length; equal lengths go in the given order."""
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence with room for exactly r more ids exists
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place = capacity, opened
            opened += 1
        sequence[i], offset[i] = place, capacity - room
        left = room - size
        if not by_room[left]:
            rooms |= 1 << left
        by_room[left].append(place)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps.  Every other column is carried along;
    repeated rows are packed as often as they occur.
    """
    shared_root(pieces.sparkSession)
    columns = pieces.columns
    parts = max(1, -(-pieces.count() // PARTITION_PIECES))
    packed_type = f"{', '.join(f'`{n}` {t}' for n, t in pieces.dtypes)}, sequence_id long, offset long, exchanged boolean"

    def packer(turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
        def run(part: pa.Table) -> pa.Table:
            lengths = part.column("length").to_numpy()
            sequence, offset = best_fit_decreasing(lengths, capacity)
            filled = np.bincount(sequence, weights=lengths)
            gap = len(filled) - sequences_needed(lengths, capacity)
            emptiest = np.argsort(filled, kind="stable")[: 1 + EXCHANGED_FOR_GAP * gap]
            emptiest = emptiest[filled[emptiest] < capacity]
            number = (turn << 58) + (part.column("part")[0].as_py() << 28)
            return (
                part.select(columns)
                .append_column("sequence_id", pa.array(number + sequence))
                .append_column("offset", pa.array(offset))
                .append_column("exchanged", pa.array(np.isin(sequence, emptiest) & (not last)))
            )

        return run

    pool, settled, turn = pieces, None, 0
    while True:
        last = parts == 1

        dealt = pool.withColumn("part", F.pmod(F.xxhash64(F.lit(turn), *columns), F.lit(parts)))
        packed = dealt.groupBy("part").applyInArrow(packer(turn, last), packed_type).checkpoint()
        done = packed.filter("not exchanged").drop("exchanged")
        settled = done if settled is None else settled.union(done)
        if last:
            return settled
        pool = packed.filter("exchanged").select(*columns)
        parts, turn = -(-parts // MERGED_PARTITIONS), turn + 1


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``) and pack them into sequences of ``length``."""
    folder = new_run_folder(docs.sparkSession, "pieces")
    token_pieces(docs, read_definition(tokenizer_file), length).write.parquet(folder)
    return pack(docs.sparkSession.read.parquet(folder), length)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 ids: one row for each piece.

    The tokenizer folder defaults to the environment variable ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), file)
