"""Near duplicates, passages, pages, personal data, licences and languages on small rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from corpus_pipeline import one_of_each_group
from larkspur.llm import near_duplicates
from larkspur.llm.components import connected_components
from larkspur.llm.language import fit_language_model, labelled_sample, score_texts
from larkspur.llm.licenses import RULES, SENTENCES, anchored, recognise_licenses
from larkspur.llm.main_text import main_text
from larkspur.llm.near_duplicates import near_duplicate_groups
from larkspur.llm.personal_data import SpanModel, find_personal_data, fit_span_model, masked, personal_spans
from larkspur.llm.phrase_index import contamination


def edited(words, changes, draw):
    words = list(words)
    for i in draw.sample(range(len(words)), changes):
        words[i] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def brute_groups(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("short_list", [64, 5])
def test_near_duplicates_equal_comparing_all(spark, monkeypatch, short_list):
    """A low limit sends the copies' lists the way of very large groups."""
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", short_list)
    draw = random.Random(3)
    base = [f"w{draw.randrange(400)}" for _ in range(120)]
    texts = [None, "", "That it.", "that IT.", "x", "x"] + [edited(base, draw.randrange(0, 14), draw) for _ in range(40)]
    texts += [" ".join(f"w{draw.randrange(400)}" for _ in range(60)) for _ in range(10)]
    rows = list(enumerate(texts))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_unrelated_texts_of_few_words_are_no_candidates(spark):
    """Every shingle stands in many texts, as in a very large corpus; only the two copies are near."""
    draw = random.Random(5)
    texts = [[f"w{draw.randrange(30)}" for _ in range(60)] for _ in range(1500)]
    texts.append([*texts[0][:-1], "end"])
    docs = spark.createDataFrame([(i, i, " ".join(t)) for i, t in enumerate(texts)], "row_id long, doc_id long, text string")
    nodes = near_duplicates.sketch_documents(docs).withColumnRenamed("row_id", "node").checkpoint()
    pairs, stars = near_duplicates.candidates(nodes, near_duplicates.SKETCH_SIZE, 80)
    assert stars.count() == 0
    found = {(r.a, r.b) for r in pairs.collect()}
    assert (0, 1500) in found and len(found) < 1500


def test_candidates_of_near_copies_grow_with_their_number(spark):
    """Copies of one text with a few changed words share many lists, short ones as well as long ones."""
    draw = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    docs = spark.createDataFrame([(i, i, edited(base, draw.randrange(1, 9), draw)) for i in range(1200)], "row_id long, doc_id long, text string")
    nodes = near_duplicates.sketch_documents(docs).withColumnRenamed("row_id", "node").checkpoint()
    pairs, stars = near_duplicates.candidates(nodes, near_duplicates.SKETCH_SIZE, 80)
    assert stars.count() > 0 and pairs.count() + stars.count() < 12 * 1200


def test_near_duplicates_around_the_sketch_size(spark):
    """Pairs of a small set and a larger one that holds it, with 80 to 100 % of its shingles."""
    draw = random.Random(4)
    rows = []
    for n in (30, 31, 32, 33, 34):
        for m in range(n, n * 5 // 4 + 1):
            for _ in range(8):
                words = [f"u{draw.randrange(10**9)}" for _ in range(m + 1)]
                rows += [(len(rows), " ".join(words[:n + 1])), (len(rows) + 1, " ".join(words))]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_corpus_keeps_texts_with_one_word_in_twenty_changed(spark):
    words = [f"v{i}" for i in range(200)]
    changed = [w if i % 20 else f"new{i}" for i, w in enumerate(words)]
    texts = [" ".join(words), " ".join(changed), " ".join([*words[:-1], "end"]), "a b c", "A b c", "a b d"]
    kept = one_of_each_group(spark, spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), "")
    assert sorted(r.text for r in kept.collect()) == sorted([texts[0], texts[1], texts[3], texts[5]])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(5, 5), (3, 4)]
    labels = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({labels[i] for i in range(31)}) == 1 and len({labels[i] for i in range(100, 130)}) == 1
    assert labels[0] != labels[100]


def test_contamination_counts_words_in_passages(spark):
    item = " ".join(f"q{i}" for i in range(15))
    docs = [(1, f"Before it, {item.upper()} and after."), (2, " ".join(item.split()[:12])), (3, None), (4, "short one here"), (5, "clean")]
    asked = spark.createDataFrame([("a", item), ("b", "Short one!"), ("c", None)], "item_id string, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination(table, asked).collect()}
    assert got == {1: (19, 15, 1, True), 2: (12, 0, 0, False), 3: (0, 0, 0, False), 4: (3, 2, 1, True), 5: (1, 0, 0, False)}
    assert not any(r.n_hit for r in contamination(table, asked.limit(0)).collect())


def test_passages_in_changed_order(spark):
    words = [f"q{i}" for i in range(25)]
    docs = [(1, " ".join(reversed(words[12:]))), (2, " ".join(words[12:])), (3, " ".join(words[:7])), (4, " ".join(words[7:13]))]
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    asked = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    got = {r.doc_id: (r.n_items, r.n_near_items) for r in contamination(table, asked).collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (0, 0), 4: (0, 0)}


def test_main_text_without_menus_and_comments():
    page = (
        "<html><head><title>No</title></head><body><nav><ul><li>Menu</ul></nav><div class='cookie-notice'>We use cookies.</div>"
        "<article><h1>Tea &amp; milk</h1><p>First <b>par</b>agraph,\n with words.<p>Second one.<div class=comments>Nice!</div></article>"
        "<footer>Made up</footer></body></html>"
    )
    assert main_text(page) == "Tea & milk First paragraph, with words. Second one."
    assert [main_text(h) for h in (None, "", "<p>", "a<br>b")] == ["", "", "", "a b"]


def test_main_text_inside_parts_with_misleading_names():
    long = "This paragraph has some words, and a few more of them; it ends here."
    article = f"<article><h1>Tea</h1><p>{long}<h2 id='related-work'>Related work</h2><p>{long}</article>"
    expected = f"Tea {long} Related work {long}"
    for wrapper in ("<div class='content-sidebar-wrap'>", "<form>"):
        assert main_text(f"<body>{wrapper}<div class=menu>Home</div>{article}") == expected
        assert main_text(f"<body>{wrapper}{article}".replace("article>", "div>")) == expected
    paragraphs = f"<p>{long}</p>" * 12
    page = f"<body><ul class=menu><li>Home<li>News</ul><div><div><p>First, {long}</p></div><div>{paragraphs}</div><div class=ad>Buy</div></div>"
    assert main_text(page) == " ".join([f"First, {long}", *[long] * 12])


@pytest.mark.parametrize("article", ["article", "div"])
@pytest.mark.parametrize("name", ["comments", "sidebar", "cookie-notice"])
def test_main_text_without_long_parts_named_as_other(article, name):
    long = "This paragraph has some words, and a few more of them; it ends here."
    part = f"<div class='{name}'>{f'<p>{long}</p>' * 30}</div>"
    text = f"<h1>Tea</h1><p>First, {long}</p>"
    assert main_text(f"<body><{article}>{text}{part}</{article}>") == f"Tea First, {long}"
    assert main_text(f"<body>{part}<{article}>{text}</{article}>") == f"Tea First, {long}"


def test_main_text_of_deeply_nested_page():
    # a reader that looks at all open elements for each new one would need minutes
    assert main_text("<div>x" * 100_000) == " ".join(["x"] * 100_000)
    assert main_text("<x><y>" * 50_000 + "deep" + "</q>" * 50_000) == "deep"


def test_personal_data(spark):
    text = 'Mail jo@mail.example.com or +1 (555) 555-0100, 10.0.0.256 10.0.0.1, card 4111 1111 1111 1111, token = "9f86d081884c7d659a2f"'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "Nothing here: at 10 o'clock."), (4, text)], "doc_id long, text string")
    model = fit_span_model(docs)
    base, more = personal_spans(text, model)
    assert [k for k, _, _ in base] == ["email", "ip", "card", "phone"] and [k for k, _, _ in more] == ["secret"]
    assert "4111" not in masked(text, model) and masked("Nothing here.", model) == "Nothing here." and masked(None, model) is None
    assert {r.doc_id: r.spans.count(":") // 2 for r in find_personal_data(docs, model).collect()} == {1: 5, 2: 0, 3: 0, 4: 5}
    assert fit_span_model(docs.limit(0)) == SpanModel({})


def test_long_credentials_are_masked_whole(spark):
    # made up for the test
    value = "".join(random.Random(6).choices("abcdefXYZ0123456789_-", k=1000))
    text = f"Use token={value} here."
    model = fit_span_model(spark.createDataFrame([(text,)] * 5, "text string"))
    assert masked(text, model) == "Use token=[secret] here."


def test_licenses(spark):
    assert all(map(anchored, SENTENCES.values()))
    bsd = [SENTENCES[s].capitalize() + "." for s in ("bsd-intro", "bsd-source", "bsd-binary", "bsd-names")]
    rows = [(1, " ".join(bsd)), (2, "\n".join(bsd[:3])), (3, "Title\nLicensed under CC BY-NC 4.0.\nMore"), (4, None), (5, "A licence is needed.")]
    got = {r.id: r.licenses for r in recognise_licenses(spark.createDataFrame(rows, "id int, text string")).collect()}
    assert got == {1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: ["CC-BY-NC-4.0"], 4: [], 5: []}


def test_published_license_notices(spark):
    gnu = (
        "Copyright (C) 2020  A Name\n\n    This {what} is free software{a} you can redistribute it and/or modify\n    it under the terms of "
        "the GNU {kind}General Public License as published by\n    the Free Software Foundation{b} either version {v} of the License, or\n"
        "    (at your option) any later version.\n\n    This {what} is distributed in the hope that it will be useful,\n"
    )
    texts = {
        "GPL-2.0-or-later": gnu.format(what="program", a=";", kind="", b=";", v="2"),
        "GPL-3.0-or-later": gnu.format(what="program", a=":", kind="", b=",", v="3"),
        "LGPL-2.1-or-later": gnu.format(what="library", a=";", kind="Lesser ", b=";", v="2.1"),
        "AGPL-3.0-or-later": gnu.format(what="program", a=":", kind="Affero ", b=",", v="3"),
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
                   "distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "MIT": "This project is licensed under the MIT License - see the LICENSE.md file for details.",
        "ISC": "# Copyright 2020 A Name\n#\n# Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or "
               "without fee is hereby granted, provided that the above\n# copyright notice and this permission notice appear in all copies.\n",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
        "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this "
                   "software to the public domain worldwide.",
        "Apache-2.0": "   Licensed under the Apache License, Version 2.0 (the \"License\");\n   you may not use this file except in "
                      "compliance with the License.\n",
    }
    got = recognise_licenses(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    assert {r.name: r.licenses for r in got} == {name: [name] for name in texts}


def test_short_notices_and_full_license_texts(spark):
    gpl3 = (
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software "
        "Foundation, Inc. <https://fsf.org/>\n Everyone is permitted to copy and distribute verbatim copies\n of this license document, but "
        "changing it is not allowed.\n\n                            Preamble\n\n"
    )
    later = (
        "    This program is free software: you can redistribute it and/or modify\n    it under the terms of the GNU General Public License as "
        "published by\n    the Free Software Foundation, either version 3 of the License, or\n    (at your option) any later version.\n\n"
    )
    rows = [
        ("Released under AGPLv3.", ["AGPL-3.0-only"]),
        ("Distributed under GPLv2.", ["GPL-2.0-only"]),
        ("// SPDX-License-Identifier: Apache-2.0\npackage main", ["Apache-2.0"]),
        ("/* SPDX-License-Identifier: GPL-2.0 */", ["GPL-2.0-only"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later\n\nimport os", ["LGPL-2.1-or-later"]),
        ("                                 Apache License\n                           Version 2.0, January 2004\n"
         "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS\n", ["Apache-2.0"]),
        (gpl3, ["GPL-3.0-only"]),
        (gpl3 + later, ["GPL-3.0-only"]),
        (later, ["GPL-3.0-or-later"]),
        ("The identifier of a license is a name.", []),
    ]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "id int, text string")
    got = {r.id: r.licenses for r in recognise_licenses(table).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(rows)}
    assert all(all(sequences) for sequences in RULES.values())


def test_language_of_held_out_texts(spark):
    draw = random.Random(5)
    parts = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "ung", "er", "zu"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(text(lang), lang) for lang in parts for _ in range(40)] + [(None, "aa"), ("12 34", None)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    languages, scores = score_texts(model, [text("aa"), text("bb"), None, "", "12 !", "x" * 10**6])
    assert languages[:5] == ["aa", "bb", "und", "und", "und"] and ((scores >= 0) & (scores <= 1)).all()


def test_copies_take_no_place_in_the_language_sample(spark):
    rows = spark.range(20000).selectExpr("'aa' lang", "if(id < 30, concat('text ', id), 'copied text') text")
    drawn = [r.text for r in labelled_sample(rows, 20).collect()]
    assert len(drawn) == len(set(drawn)) == 20
