"""Licence scans against a search for every notice at every place."""

from __future__ import annotations

import random
import re

from basketry.llm import licenses as L
from basketry.llm.license_notices import NOTICES


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def holds(text, notice, least=0.8):
    """Some stretch of the text has the notice's shingles, and the words in braces as they stand."""
    w, n = words(text), words(notice)
    want = {tuple(n[i:i + 3]) for i in range(len(n) - 2)}
    if len(want & {tuple(w[i:i + 3]) for i in range(len(w) - 2)}) < least * len(want):
        return False
    size = len(n) + 4
    marks = [f" {' '.join(words(m))} " for m in re.findall(r"\{(.*?)\}", notice)]
    return any(len(want & {tuple(w[i:i + 3]) for i in range(a, min(a + size, len(w) - 2))}) >= least * len(want)
               and all(m in f" {' '.join(w[a:a + size + 2])} " for m in marks) for a in range(max(1, len(w) - 2)))


def test_finds_every_notice(spark):
    r = random.Random(6)
    filler = ["the", "work", "under", "license", "public", "version", "alpha", "beta", "gamma", "été"]
    rows = []
    for i in range(400):
        body = [r.choice(filler) for _ in range(r.choice([0, 3, 30, 300]))]
        if i % 2:
            text = r.choice([t for x in NOTICES.values() for t in x])
            at = r.randrange(len(body) + 1)
            body[at:at] = [r.choice([text, text.upper(), text.replace(" ", "\n")])]
        rows.append((i, " ".join(body)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {(x["doc_id"], x["license"]) for x in L.scan_licenses(docs).collect()}
    want = {(d, name) for d, t in rows for name, texts in NOTICES.items() if any(holds(t, n) for n in texts)}
    assert want and len(want - got) <= len(want) // 100 and not got - want


def test_versions_are_told_apart(spark):
    rows = [(v, f"Some text. This work is licensed under the GNU General Public License, version {v}. More text.") for v in (1, 2, 3)]
    got = L.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x["doc_id"], x["license"]) for x in got) == [(2, "GPL-2.0"), (3, "GPL-3.0")]


def test_usual_headers(spark):
    gnu = ("{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
           "Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
    want = {
        gnu.format("This program", "General Public License", "2"): "GPL-2.0",
        gnu.format("This program", "General Public License", "3"): "GPL-3.0",
        gnu.format("This library", "Lesser General Public License", "2.1"): "LGPL-2.1",
        gnu.format("This library", "Lesser General Public License", "3"): "LGPL-3.0",
        gnu.format("This program", "Affero General Public License", "3"): "AGPL-3.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "In no event will the authors be held liable for any damages arising from the use of this software.": "Zlib",
        "made available under the terms of the Eclipse Public License 2.0 which is available at": "EPL-2.0",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": "CC-BY-NC-SA-3.0",
    }
    got = L.scan_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect()
    assert sorted((x["doc_id"], x["license"]) for x in got) == list(enumerate(want.values()))


def test_licences_named_in_a_licence_text_do_not_count(spark):
    filler = " ".join(f"clause{i}" for i in range(400))
    head = {
        "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n",
        "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n",
        "MPL-2.0": "Mozilla Public License Version 2.0\n====\n1. Definitions\n",
        "CDDL-1.1": "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.1\n1. Definitions.\n",
    }
    named = {
        "GPL-3.0": "licensed under version 3 of the GNU Affero General Public License into a single combined work",
        "LGPL-3.0": "incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by",
        "MPL-2.0": "either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1, or",
        "CDDL-1.1": "the provisions of this license apply",
    }
    other = "The icons are under the MIT License."
    rows, want = [], []
    for i, name in enumerate(head):
        text = f"{head[name]} {filler} {named[name]} {filler}"
        rows += [(3 * i, text), (3 * i + 1, f"{other} {filler} {text}"), (3 * i + 2, f"{text} {filler * 15} {other}")]
        want += [(3 * i, name), (3 * i + 1, name), (3 * i + 1, "MIT"), (3 * i + 2, name), (3 * i + 2, "MIT")]
    rows.append((99, named["MPL-2.0"]))  # without the licence text, the names count
    want += [(99, "GPL-2.0"), (99, "LGPL-2.1")]
    got = L.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x["doc_id"], x["license"]) for x in got) == sorted(want)


def test_odd_rows(spark):
    rows = [(None, "Released under the MIT License.", "a"), (1, None, "b"), (2, "", "c"), (3, "MIT", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    assert [tuple(x) for x in L.scan_licenses(docs).collect()] == [(None, "MIT", 1.0, 0)]
    assert L.scan_licenses(docs.limit(0)).count() == 0
    assert L.scan_licenses(docs, {}, texts={}).count() == 0
