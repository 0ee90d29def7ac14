"""Removal of repeated passages against a search for every repeated run of lines."""

from __future__ import annotations

import random

from basketry.llm import repeated_lines as R


def without_repeated_runs(rows):
    """Each text without its runs of two or more lines that also stand earlier, by comparing all runs."""
    texts = {d: text.split("\n") for d, text in rows}
    places = [(d, i) for d in sorted(texts) for i in range(len(texts[d]))]
    gone = set()
    for n, (d, i) in enumerate(places):
        for e, k in places[:n]:
            size = 0
            while (i + size < len(texts[d]) and k + size < len(texts[e]) and texts[d][i + size] == texts[e][k + size]
                   and (d != e or k + size < i)):
                size += 1
            if size > 1:
                gone |= {(d, i + x) for x in range(size)}
    return {d: [line for i, line in enumerate(lines) if (d, i) not in gone] for d, lines in texts.items()}


def test_every_repeated_run_goes(spark):
    r = random.Random(4)
    passages = [[f"passage {p} line {i}" for i in range(size)] for p, size in enumerate([2, 2, 3, 3, 5, 5, 12])]
    rows = []
    for d in range(90):
        lines = [f"own {d} {i}" if r.random() < 0.7 else r.choice(["the end", "more", "É"]) for i in range(r.randrange(1, 9))]
        at = r.randrange(len(lines) + 1)
        rows.append((d, "\n".join(lines[:at] + r.choice([[], *passages]) + lines[at:])))
    rows += [(90 + i, rows[i][1]) for i in range(10)] + [(100, "x\nx\nx"), (101, "y\ny\ny\ny"), (102, "a\nb\na\nb\na")]
    want = without_repeated_runs(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {x["doc_id"]: x for x in R.remove_repeated_passages(docs).collect()}
    assert {d: x["text"].removesuffix("\n") for d, x in got.items()} == {d: "\n".join(lines) for d, lines in want.items()}
    assert all(x["removed_lines"] == dict(rows)[d].count("\n") + 1 - len(want[d]) for d, x in got.items())


def test_blank_lines_make_no_passage(spark):
    rows = [(1, "one\n\nread more\n\ntwo"), (2, "three\n\nread more\n\nfour"), (3, "\n\none\n\nread more\n \n"), (4, "five\none\n\nread more")]
    got = {x["doc_id"]: x["text"] for x in R.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: rows[1][1], 3: "", 4: "five\n"}


def test_odd_rows(spark):
    text = "\n".join(f"row {i}" for i in range(30))
    rows = [(1, text, "a", 5), (1, text, "a", 5), (None, None, None, None), (2, "", "b", 1), (None, text, "c", 2), (3, text, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, removed_lines int")
    got = R.remove_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "hash", "removed_lines"]
    by = sorted(((x["hash"] or "-", x["doc_id"] or 0, x["text"], x["removed_lines"]) for x in got.collect()), key=str)
    assert ("c", 0, text, 0) in by and ("b", 2, "", 0) in by and ("-", 0, None, 0) in by
    assert by.count(next(x for x in by if x[0] == "a")) == 2
    assert next(x for x in by if x[1] == 3)[3] > 15
    assert R.remove_repeated_passages(docs.limit(0)).count() == 0


def test_near_copies_are_spared(spark):
    r = random.Random(9)
    line = lambda: " ".join(f"w{r.randrange(5000)}" for _ in range(12))
    whole = [line() for _ in range(30)]
    passage = [line() for _ in range(5)]
    changed = [x + " more" if i % 9 == 4 else x for i, x in enumerate(whole)]
    texts = {1: whole, 2: changed, 3: whole, 4: [line() for _ in range(9)] + passage, 5: passage + [line() for _ in range(9)]}
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in texts.items()] + [(6, None), (7, "")], "doc_id long, text string")
    got = {x["doc_id"]: x["text"] for x in R.remove_repeated_passages(docs, spare_near_copies=True).collect()}
    want = {1: whole, 2: changed, 3: [], 4: texts[4], 5: texts[5][5:]}
    assert got == {i: "\n".join(x) for i, x in want.items()} | {6: None, 7: ""}
