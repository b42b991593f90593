"""Token ids of whole texts by a public tokenizer file, computed inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: Distinct words, and distinct space-separated parts, whose ids a task remembers, and the longest
#: that it remembers: about 60 MB in all.
REMEMBERED = 150_000
LONGEST_REMEMBERED = 48
#: Western letters, then marks other than the apostrophe: most parts.  Such letters are
#: composed and lower-cased in one way only, and letters and marks are encoded separately.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-Þß-öø-ÿ]+)([!\"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]*)")


class _Parts(dict):
    """Ids of parts, computed when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self._encode(part)
        if len(part) <= LONGEST_REMEMBERED:
            self[part] = ids
        return ids


class WordTokenizer:
    """Ids of texts by a lower-casing byte-level BPE tokenizer that drops white space.

    Such a tokenizer gives each space-separated part the same ids wherever it stands, so
    only parts not seen before are encoded.  Plain words go straight to the tokenizer's BPE
    model, which takes a third of the time; all else is encoded in full.  The string of a special
    token in a text gives that token's id, as the tokenizer itself has it.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._parts = _Parts(self._encode_part)
        self._words: dict[str, bytes] = {}
        self._earlier_words: dict[str, bytes] = {}
        # byte-level BPE writes each byte as a printable character
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in printable]
        self._written = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(other)}

    def _encode_part(self, part: str) -> bytes:
        plain = PLAIN.fullmatch(part)
        if not plain:
            return np.array(self._tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes()
        word, marks = plain.groups()
        return self._encode_word(word.lower()) + (self._encode_word(marks) if marks else b"")

    def _encode_word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = self._earlier_words.get(word)
            if ids is None:
                written = word if word.isascii() else "".join(map(self._written.__getitem__, word.encode()))
                ids = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(written)])
            if len(self._words) >= REMEMBERED:
                self._earlier_words, self._words = self._words, {}
            if len(word) <= LONGEST_REMEMBERED:
                self._words[word] = ids
        return ids

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Unsigned little-endian 32-bit ids of each text; a null text has none."""
        out = []
        for text in texts:
            if len(self._parts) > REMEMBERED:
                self._parts.clear()
            parts = text.replace("\n", " ").split(" ") if text else []
            out.append(np.frombuffer(b"".join(map(self._parts.__getitem__, parts)), dtype="<u4"))
        return out


@cache
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words for the next task."""
    return WordTokenizer(definition)


def read_definition(path: str) -> str:
    """A tokenizer file's content, to be sent to the tasks (one or two megabytes)."""
    return Path(path).read_text(encoding="utf-8")
