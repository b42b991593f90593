"""Collocations, filter interactions and toxicity against plain versions on small rows.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from larkspur.llm.collocations import collocations, fixed_passages, phrase_counts
from larkspur.llm.filter_audit import failure_combinations, later_copies, play_orders
from larkspur.llm import filter_audit
from larkspur.llm.toxicity import fit_toxicity_model, score_toxicity

LEAST = 3


def plain_collocations(rows, limit):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= LEAST}
        held = {q[i:i + n] for q, b in phrases.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if 100 * b >= 80 * f[q[i:i + n]]}
        scored = []
        for p, a in phrases.items():
            if p not in held:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(result)


def test_collocations_equal_counting_everything(spark):
    draw = random.Random(1)
    words = ["the", "The", "tea", "of", "é", "a b", "cup", "x"]
    rows = [("".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(40)),
             draw.choice(["en", "fr", None])) for _ in range(30)]
    rows += [(None, "en"), ("", None), (" .,", "de"), ("one of the longer texts " * 500, "en")] + [("Same text, same Words here", "fr")] * 4
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int").repartition(5)
    counts = phrase_counts(docs, LEAST)
    for limit in (2000, 7):
        assert sorted(map(tuple, collocations(counts, limit=limit).collect())) == plain_collocations(rows, limit)
    assert collocations(phrase_counts(docs.limit(0), LEAST)).count() == 0


def test_fixed_passages_are_joined(spark):
    passage = "all rights to this text stay with its author"
    rows = [(f"w{i} {passage} v{i}", "en") for i in range(9)] + [("and on " * 20, "en")]
    got = {(r.passage, r.words, r.n) for r in fixed_passages(phrase_counts(spark.createDataFrame(rows, "text string, lang string"), 5)).collect()}
    assert got == {(passage, 9, 9), ("and on and on and", 5, 18)}


def plain_interactions(docs, labels):
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    combos = Counter()
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] < i,
        }
        combos[lang or "", "".join(k for k, v in fails.items() if v), *labels.get(i, (None, None))] += 1
    rows, shares = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {c[0] for c in combos}:
            for step, own in enumerate(order):
                v = Counter()
                for (p, failed, quality, toxic), n in combos.items():
                    if p == part:
                        earlier, fails = any(c in failed for c in order[:step]), own in failed
                        removed = fails and not earlier
                        for name, true in (("kept", not fails and not earlier), ("removed", removed), ("redundant", fails and earlier),
                                           ("unique_fails", failed == own), ("good_lost", removed and quality == 1), ("toxic_lost", removed and toxic == 1)):
                            v[name] += n * true
                rows[part, "".join(order), step + 1] = v
                shares[part, own] += v["removed"]
    return {k: (*(v[n] for n in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")), shares[k[0], k[1][k[2] - 1]])
            for k, v in rows.items()}


def test_filter_interactions_equal_playing_each_order(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_PER_TASK", 3)
    draw = random.Random(2)
    text = lambda: " ".join(draw.choice(["tea", "Cup", "UP", "#1", *map(str, range(400))]) for _ in range(draw.choice([5, 99, 100, 300])))
    texts = [text() for _ in range(25)]
    docs = [(i, draw.choice([*texts, "copy", "copy", None, ""]), draw.choice(["en", "fr", None])) for i in range(120)]
    docs += [(None, "copy", "en"), (None, "copy", "en")]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 140, 2)}
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, lang string, part int").repartition(4)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    expected = plain_interactions(docs, labels)
    for sent in (1 << 20, 0):
        monkeypatch.setattr(filter_audit, "SENT_HASHES", sent)
        got = play_orders(failure_combinations(table, marks)).collect()
        assert len(got) == len(expected)
        assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == expected
    assert play_orders(failure_combinations(table.limit(0), marks)).count() == 0


def test_only_later_copies_fail(spark):
    docs = spark.createDataFrame([(5, "a"), (2, "a"), (2, "a"), (9, "a"), (1, "b"), (None, "a"), (3, None), (4, "")], "doc_id long, text string")
    assert sorted(r.doc_id for r in later_copies(docs).collect()) == [4, 5, 9]


def test_toxicity_is_learnt_from_labels_of_documents(spark):
    draw = random.Random(3)
    sentence = lambda: " ".join(f"w{draw.randrange(300)}" for _ in range(8)) + ". "
    clean = lambda: [sentence() for _ in range(draw.randrange(1, 30))]
    bad = lambda: sentence().replace(" ", f" zounds{draw.choice(['', 'ly', 'er', 'é'])} ", 1)
    rows = []
    for i in range(600):
        text = clean()
        if i % 4 == 0:
            text.insert(draw.randrange(len(text) + 1), "É! " + bad())
        rows.append((i, "".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows] + [(1000, None, 0.0), (1001, "", 0.0), (1001, "...", 0.0)],
                                 "doc_id long, text string, score double").repartition(3)
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(1000, 1), (5000, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs.filter("doc_id < 400"), labels)
    got = score_toxicity(docs, model).collect()
    texts, toxic = {i: t for i, t, _ in rows}, {i: x for i, _, x in rows}
    held_out = [r for r in got if 400 <= r.doc_id < 600]
    assert len(got) == 603 and sum((r.score >= 0.7) == toxic[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    for r in held_out:
        for s in r.toxic_sentences:
            assert "zounds" in texts[r.doc_id][s.start:s.end] and "." not in texts[r.doc_id][s.start:s.end]
    assert all(r.score == 0 and not r.toxic_sentences for r in got if r.doc_id >= 1000)
    nothing = fit_toxicity_model(docs.limit(0), labels)
    assert max(r.score for r in score_toxicity(docs, nothing).collect()) < 0.01
