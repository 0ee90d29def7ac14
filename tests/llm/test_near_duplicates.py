"""The n-gram Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from basketry.llm import near_duplicates as N
from basketry.llm.storage import sent_ids


def brute(rows, width, num, den):
    """All pairs compared; classes by repeated merging."""
    sets = {}
    for d, t in rows:
        fold = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        for c in "\t\n\v\f\r":
            fold = fold.replace(c, " ")
        w = [x for x in fold.split(" ") if x]
        k = min(width, len(w))
        sets[d] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if k else set()
    label = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            m = min(label[a], label[b])
            if label[a] != m or label[b] != m:
                label[a] = label[b] = m
                changed = True
    return {(d, len(sets[d]), label[d]) for d in sets}


def varied(seed, families=25, copies=12):
    """Texts of 1 to 120 words in families of copies with a few changed, dropped or added words."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(families):
        base = [r.choice(words) for _ in range(r.choice([1, 2, 3, 8, 15, 40, 120]))]
        for _ in range(copies):
            own = list(base)
            for _ in range(r.choice([0, 0, 1, 1, 2, 3])):
                i = r.randrange(len(own))
                own[i:i + 1] = r.choice([[], [r.choice(words)], [own[i], r.choice(words)]])
                own = own or ["w0"]
            rows.append((len(rows) * 7 + 3, r.choice([" ", "\n", " \t "]).join(own)))
    return rows


@pytest.mark.parametrize("width,num,den,size", [(3, 90, 100, 250_000), (5, 80, 100, 250_000), (3, 80, 100, 400)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, width, num, den, size):
    monkeypatch.setattr(N._blocks, "__defaults__", (size,))
    rows = varied(width * num + size)
    rows += [(5000, None), (5001, ""), (5002, " \n\t"), (5003, "One"), (5004, "oNE"), (5005, "É"), (5006, "é")]
    got = N.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), width, num, den)
    assert {tuple(r) for r in got.collect()} == brute(rows, width, num, den)


@pytest.mark.parametrize("num,den", [(80, 100), (90, 100), (1, 2), (100, 100)])
def test_linked_sizes_share_a_range(num, den):
    starts, ends = N._size_ranges(num, den)
    for small in range(1, 3000):
        large = small * den // num  # the largest set that can link with the small one
        assert ((starts <= small) & (large <= ends)).any()


def test_odd_rows(spark):
    text = " ".join(f"v{i}" for i in range(50))
    rows = [(1, text, 9), (1, text, 9), (None, text, 1), (None, "alone", 2), (7, text + " more", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(N.near_duplicate_classes(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 46, 1), (1, 46, 1), (7, 47, 1), (None, 1, None), (None, 46, 1)]
    assert N.near_duplicate_classes(docs.limit(0)).count() == 0


def test_long_text(spark):
    text = " ".join(str(i * i) for i in range(200_000))
    docs = spark.createDataFrame([(1, text), (2, text[:-1])], "doc_id long, text string")
    assert [tuple(r) for r in N.near_duplicate_classes(docs).orderBy("doc_id").collect()] == [
        (1, 199_996, 1), (2, 199_996, 1)]


@pytest.mark.parametrize("most", [0, 100])
def test_texts_stay_where_they_are(spark, monkeypatch, most):
    """Ids are sent to the texts while they are few, and joined by a shuffle beyond that."""
    monkeypatch.setattr(sent_ids, "__defaults__", (most,))
    rows = [(i, " ".join(f"w{i // 2}x{k}" for k in range(30))) for i in range(20)] + [(None, "no id"), (30, None)]
    kept = N.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {*range(0, 20, 2), None, 30}
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert ("strategy=broadcast" in plan) == (most > 0)
