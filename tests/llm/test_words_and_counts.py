"""Counts, tokens, sharding and packing against plain versions on small rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from larkspur.llm.packing import best_fit_decreasing, pack_documents, sequences_needed
from larkspur.llm.quality import judge_quality
from larkspur.llm.sharding import interleave
from larkspur.llm.unigram import UnigramCounter, count_tokens, read_pieces

LINE = "one two three four five six seven eight nine ten. "
TEXTS = [None, "", "  \n\t ", "It.", LINE * 3, LINE + "\n" + LINE + "\n" + LINE, "É à ß 日本 don't 12,5 ***\x0b x", "word " * 9000, LINE * 3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 2 else None, t, None if i == 4 else "en", f"s{i % 2}", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words_note string").repartition(3)


def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_quality_counts(docs):
    for r in judge_quality(docs).collect():
        text = (TEXTS[r.doc_id] if r.doc_id is not None else TEXTS[2]) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        repeated = {j for i, w in enumerate(runs) if often[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_repeat_words, r.n_dup_lines) == (len(repeated), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall("[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_repeated_words_far_above_their_source_are_dropped(spark):
    words = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    rows = [(i, words(i, 80), "en", "s") for i in range(250)] + [(250, " ".join([words(250, 60), words(251, 10), words(251, 10)]), "en", "s")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert got[250].n_repeat_words == 20 and not got[250].base_failed and not got[250].kept
    assert all(got[i].kept for i in range(250))


def test_unigram_counts_equal_a_unigram_tokenizer(docs):
    pieces = read_pieces(os.path.join(tokenizer_dir(), "piece_bpe_32k.model"))
    reference = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)

    def expected(text):
        found = reference.encode(text or "", add_special_tokens=False)
        return sum(1 if i else len(text[a:b].encode()) for i, (a, b) in zip(found.ids, found.offsets))

    counter = UnigramCounter(pieces)
    assert [counter.count(t) for t in TEXTS] == [expected(t) for t in TEXTS]
    assert count_tokens(docs, pieces).count() == len(TEXTS)


def test_ties_keep_the_piece_that_starts_first():
    assert UnigramCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("▁a", -2.0), ("ab", -2.0)]).count("ab") == 2


def test_shards_hold_equal_counts_and_mixtures(spark):
    rows = spark.createDataFrame([(i % 90, None if i % 10 == 0 else "hot" if i % 3 else "b") for i in range(203)], "k long, source string")
    got = interleave(rows, rows["source"], [rows["k"]]).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == 203 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    for source in (None, "hot", "b"):
        share = Counter(r.shard for r in got if r.source == source)
        assert max(share.values()) - min(share[s] for s in range(8)) <= 2
    assert interleave(rows.limit(0), rows["source"], [rows["k"]]).count() == 0


def test_packed_pieces_hold_every_id_once(docs):
    file = os.path.join(tokenizer_dir(), "word_bpe_49k.json")
    full = Tokenizer.from_file(file)
    got = pack_documents(docs, file).collect()
    expected = Counter()
    for i, t in enumerate(TEXTS):
        ids = full.encode(t or "", add_special_tokens=False).ids + [1]
        for k, at in enumerate(range(0, len(ids), 4096)):
            piece = np.array(ids[at:at + 4096], dtype="<u4")
            expected[(i if i != 2 else None, k, at, len(piece), zlib.crc32(piece.tobytes()))] += 1
    assert Counter(tuple(r)[:5] for r in got) == expected
    for s in {r.sequence_id for r in got}:
        at = 0
        for r in sorted((r for r in got if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    assert pack_documents(docs.limit(0), file).count() == 0


def test_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(1)
    for _ in range(30):
        lengths = draw.integers(1, 101, 60)
        assert sequences_needed(lengths, 100) <= best_fit_decreasing(lengths, 100)[0].max() + 1
    assert sequences_needed(np.array([51] * 7), 100) == 7
