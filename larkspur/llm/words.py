"""Words of whole Arrow text columns, found and hashed with numpy inside Spark tasks.

A word is a longest run of bytes of one class.  Both classes here hold every byte of a
multi-byte UTF-8 character, so bytes and characters give the same words.  Only A-Z are
lower-cased, which also needs no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Everything but the space and the control characters tab to carriage return.
NON_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
#: Digits, letters and everything beyond ASCII (upper case is lowered first).
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])

#: Text bytes handled at once; a longer text is handled alone.  Working arrays take about
#: 50 times as much memory.
SLICE_BYTES = 1 << 18

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words in text order: row of the text, 64-bit hash, first byte and end in ``data``."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers, so that sorting them shuffles them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``limit`` bytes of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    at = 0
    while at < len(batch):
        to = int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1
        to = max(at + 1, min(to, len(batch)))
        yield batch.slice(at, to - at)
        at = to
    # earlier batches are done with; without this a worker keeps the memory of its largest ones
    pa.default_memory_pool().release_unused()


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Words of every text; a null text has none."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, values = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + texts.offset + 1)[texts.offset:]
    raw = np.frombuffer(values, dtype=np.uint8)[ends[0]:ends[-1]] if values else np.empty(0, np.uint8)
    ends = ends - ends[0]
    data = _LOWER[raw]
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[1:-1]
    borders = borders[borders < len(data)]
    first[borders] = inside[borders]
    start = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    end = np.flatnonzero(last) + 1
    power = np.full(len(data) + 1, _BASE)
    power[0] = 1
    np.cumprod(power, out=power)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    inverse = np.full(len(data) + 1, _BASE_INVERSE)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    hashed = mix((total[end] - total[start]) * inverse[start])
    return Words(np.searchsorted(ends, start, side="right") - 1, hashed, start, end, data)
