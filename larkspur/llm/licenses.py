"""Licence notices in documents, recognised sentence by sentence.

A document's sentences are normalised and looked up among known licence sentences.  What
remains is a short sequence of sentence ids, which ordered rules turn into licences: a rule
matches if its sentences follow each other there, with any text between them.  A rule that is
part of a longer matching one is dropped, so three BSD clauses are not also two.

Published notices are cut by the same marks as documents, so a notice of several sentences
becomes a rule of as many ids.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sentences of public licences and usual notices, by id, as normalise_sentence writes them.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit-notice-kept": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software"
    ),
    "apache2-notice": "licensed under the apache license version 2 0",
    "apache2-header": "licensed under the apache license version 2 0 the license",
    "apache2-compliance": "you may not use this file except in compliance with the license",
    "gpl3-notice": "licensed under the gnu general public license version 3",
    "gpl2-notice": "licensed under the gnu general public license version 2",
    "gpl3-later": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 3 of the license or at your option any later "
        "version"
    ),
    "gpl2-later": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 2 of the license or at your option any later "
        "version"
    ),
    "mpl2-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "bsd-intro": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "bsd-names": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ),
    "cc-by4-notice": "licensed under cc by 4 0",
    "cc-by-sa4-notice": "licensed under cc by sa 4 0",
    "cc-by-nc4-notice": "licensed under cc by nc 4 0",
    "reserved": "all rights reserved",
}

#: Names that usual one-sentence notices use, by SPDX id.
NAMES = {
    "MIT": ["MIT License", "MIT Licence", "terms of the MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache-2.0"],
    "GPL-3.0-only": ["GNU General Public License version 3", "GNU General Public License v3.0", "GPL-3.0 License", "GPLv3 License", "GPLv3"],
    "GPL-2.0-only": ["GNU General Public License version 2", "GNU General Public License v2.0", "GPL-2.0 License", "GPLv2 License", "GPLv2"],
    "LGPL-3.0-only": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "LGPL-3.0 License", "LGPLv3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "LGPL-2.1 License", "LGPLv2.1"],
    "AGPL-3.0-only": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3.0", "AGPL-3.0 License", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL-2.0 License", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal license", "CC0 License"],
    "Unlicense": ["Unlicense"],
    "CC-BY-4.0": ["CC BY 4.0", "CC BY 4.0 License", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC BY-SA 4.0 License", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC BY-NC 4.0 License", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
VERBS = ["licensed", "released", "distributed", "available", "published"]

_GNU = (
    "{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License as "
    "published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."
)
#: First lines of full licence texts, by SPDX id.
TITLES = {
    "Apache-2.0": "Apache License\nVersion 2.0, January 2004",
    "GPL-2.0-only": "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
    "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
    "LGPL-2.1-only": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999",
    "LGPL-3.0-only": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
    "AGPL-3.0-only": "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
#: SPDX ids of earlier lists that are still in use.
EARLIER_IDS = {
    "GPL-2.0-only": "GPL-2.0", "GPL-3.0-only": "GPL-3.0", "LGPL-2.1-only": "LGPL-2.1", "LGPL-3.0-only": "LGPL-3.0", "AGPL-3.0-only": "AGPL-3.0",
}
#: Notices as published, by SPDX id.
NOTICES = {
    name: [_GNU.format(what, first, kind, second, version) for what in ("This program", "This library", "This software")
           for first in ";:," for second in ";,"]
    for name, kind, version in (
        ("GPL-2.0-or-later", "", "2"), ("GPL-3.0-or-later", "", "3"), ("LGPL-2.1-or-later", "Lesser ", "2.1"),
        ("LGPL-3.0-or-later", "Lesser ", "3"), ("AGPL-3.0-or-later", "Affero ", "3"),
    )
} | {
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide.",
        "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her "
        "rights to the work worldwide under copyright law, including all related and neighboring rights, to the extent allowed by law.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

#: Licences by SPDX id, each with the sentence sequences that show it.
RULES = {
    "MIT": [["mit-notice"], ["mit-notice-2"], ["mit-grant", "mit-notice-kept"]],
    "Apache-2.0": [["apache2-notice"], ["apache2-header", "apache2-compliance"]],
    "GPL-3.0-only": [["gpl3-notice"]],
    "GPL-2.0-only": [["gpl2-notice"]],
    "GPL-3.0-or-later": [["gpl3-later"]],
    "GPL-2.0-or-later": [["gpl2-later"]],
    "MPL-2.0": [["mpl2-notice"]],
    "BSD-2-Clause": [["bsd-intro", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-intro", "bsd-source", "bsd-binary", "bsd-names"]],
    "CC-BY-4.0": [["cc-by4-notice"]],
    "CC-BY-SA-4.0": [["cc-by-sa4-notice"]],
    "CC-BY-NC-4.0": [["cc-by-nc4-notice"]],
    "LicenseRef-all-rights-reserved": [["reserved"]],
}

#: Every known sentence has one of these words; a text without them needs no sentence split.
ANCHORS = (
    "(?i)licen[sc]e|permi|redistribution|rights reserved|copyright|cc by|free software|public domain|"
    r"under (the )?(terms of the )?(mit\b|apache|[al]?gpl|mpl|cc0)"
)
#: Marks between sentences: an end of a sentence or clause, or lines without words.  An SPDX line is one sentence.
BORDERS = r"(?<=[.!?:;])(?<!License-Identifier:)\s+|\n[^\p{L}\p{N}]*\n"
#: List marks, what is licensed, and where the licence can be read are not part of a notice.
LIST_MARK = r"^(\d|[a-z])( (?=redistrib|neither))"
SUBJECT = r"^(this|the|all|our) ([a-z]+ ){1,4}(is|are) (?=(dual )?(licensed|released|distributed|available|published) under )"
REFERENCE = r"(?<=.)( please)? see (the )?(accompanying )?(file )?(licen[sc]e|copying)( .*)?$"


def normalise_sentence(sentence: Column) -> Column:
    """Lower-case words and numbers joined by single spaces, without list marks like "3.", a
    subject like "This project is" and a reference to the licence's file."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    for part in (LIST_MARK, SUBJECT, REFERENCE):
        words = F.regexp_replace(words, part, "")
    return words


def known_sentences(notice: str) -> list[str]:
    """The sentences of a published notice (in ASCII), cut and normalised as in documents.

    Those without an anchor, such as a version number behind "v.", say nothing by themselves.
    """
    found = []
    for sentence in re.split(BORDERS.replace(r"\p{L}\p{N}", "a-zA-Z0-9"), notice):
        words = re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()
        for part in (LIST_MARK, SUBJECT, REFERENCE):
            words = re.sub(part, "", words)
        if anchored(sentence) and words:
            found.append(words)
    return found


def sentences(text: Column) -> Column:
    """Sentences of a text.

    One that runs over line ends is also given line by line and without its first line,
    which may be a heading.
    """
    whole = F.split(text, BORDERS)
    rest = lambda s: F.filter(F.array(F.regexp_replace(s, r"^[^\n]*\n", "")), lambda r: r.contains("\n"))
    return F.flatten(F.transform(
        whole, lambda s: F.when(s.contains("\n"), F.concat(F.array(s), rest(s), F.split(s, "\n"))).otherwise(F.array(s))
    ))


def anchored(sentence: str) -> bool:
    """Whether a known sentence can be found behind ``ANCHORS``."""
    return re.search(ANCHORS, sentence) is not None


def _add_notices() -> None:
    """Give the sentences of all notices ids, and each notice the rule of its ids."""
    ids = {s: name for name, s in SENTENCES.items()}
    usual = {name: [f"{v} under {the}{n}." for n in names for v in VERBS for the in ("the ", "")] for name, names in NAMES.items()}
    lines = {name: [f"SPDX-License-Identifier: {i}" for i in (name, EARLIER_IDS.get(name, name))] for name in {**usual, **NOTICES}}
    # full texts of the GNU licences end with the notice to put into programs, which says "or later"
    full = {
        name: [title, f"{title}\nhttp://www.apache.org/licenses/", f"{title}\nhttps://www.apache.org/licenses/"]
        if name == "Apache-2.0" else [title, *(f"{title}\n\n{n}" for n in NOTICES.get(name.replace("-only", "-or-later"), []))]
        for name, title in TITLES.items()
    }
    for kind, notices in (("short", usual), ("text", NOTICES), ("spdx", lines), ("title", full)):
        for name, texts in notices.items():
            own = f"{name.lower()}-{kind}"
            for text in texts:
                chain = []
                for s in known_sentences(text):
                    if s not in ids:
                        ids[s] = f"{own}-{sum(i.startswith(own) for i in SENTENCES) + 1}"
                        SENTENCES[ids[s]] = s
                    chain.append(ids[s])
                if not chain:
                    raise ValueError(f"no sentence of this notice can be recognised: {text}")
                if chain not in RULES.setdefault(name, []):
                    RULES[name].append(chain)


_add_notices()


def recognise_licenses(
    docs: DataFrame, known: dict[str, str] = SENTENCES, rules: dict[str, list[list[str]]] = RULES, anchors: str = ANCHORS
) -> DataFrame:
    """Replace ``text`` by ``sentence_ids`` (known sentences, in text order) and ``licenses``.

    ``licenses`` is sorted and has no repeats.  Both are empty for a null text and for one
    without known sentences.  ``anchors`` must match every known sentence.
    """
    ids = F.create_map(*[F.lit(x) for name, s in known.items() for x in (s, name)])
    found = F.filter(
        F.transform(sentences(F.col("text")), lambda s: F.when(s.rlike(anchors), F.element_at(ids, normalise_sentence(s)))),
        lambda i: i.isNotNull(),
    )
    none = F.array().cast("array<string>")
    spotted = docs.withColumn(
        "sentence_ids", F.when(F.coalesce(F.col("text").rlike(anchors), F.lit(False)), found).otherwise(none)
    ).drop("text")
    chained = lambda sequence: "|" + "|".join(sequence) + "|"
    table = F.array(*[
        F.struct(F.lit(name).alias("license"), F.lit(chained(s)).alias("chain")) for name, sequences in rules.items() for s in sequences
    ])
    shown = F.concat(F.lit("|"), F.array_join("sentence_ids", "|"), F.lit("|"))
    matched = F.when(F.size("sentence_ids") > 0, F.filter(table, lambda r: F.contains(F.col("_shown"), r["chain"])))
    longest = F.filter(
        "_matched", lambda r: ~F.exists("_matched", lambda o: (o["chain"] != r["chain"]) & F.contains(o["chain"], r["chain"]))
    )
    licenses = F.coalesce(F.array_sort(F.array_distinct(F.transform(longest, lambda r: r["license"]))), none)
    return (
        spotted.withColumn("_shown", shown).withColumn("_matched", matched)
        .withColumn("licenses", licenses).drop("_shown", "_matched")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return recognise_licenses(docs.select("doc_id", "source", "text"))
