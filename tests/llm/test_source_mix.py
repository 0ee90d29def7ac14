"""The mix of sources against its targets, computed by repeated sharing in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from basketry.llm import source_mix as M


def shared(sizes, budget, weights, most):
    """Share by weight; cap sources that are above; share again."""
    target, open_ = {}, dict(weights)
    left = budget
    while open_:
        level = left / sum(open_.values())
        above = [s for s in open_ if open_[s] * level > most * sizes[s]]
        if not above:
            return target | {s: w * level for s, w in open_.items()}
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
            del open_[s]
    return target


@pytest.mark.parametrize("ranges", [20_000, 50])
def test_sources_come_near_their_targets(spark, monkeypatch, ranges):
    monkeypatch.setattr(M, "RANGE_ROWS", ranges)
    r = random.Random(2)
    rows = [(i, r.choice(["a", "a", "a", "a", "b", "c", "d", "É", None]), r.choice([0, 1, 5, 30])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = M.mix(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, M.mix(docs.repartition(3)).collect()))
    sizes, taken = Counter(), Counter()
    for x in got:
        sizes[x["source"]] += x["size"]
        taken[x["source"]] += x["size"] * x["copies"]
        assert 0 <= x["copies"] <= 2
    order = sorted(s for s in sizes if s is not None) + [None]
    want = shared(sizes, 1.5 * sum(sizes.values()), {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 2)
    for x in got:
        assert x["target"] == pytest.approx(want[x["source"]]) and x["source_size"] == sizes[x["source"]]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 60, s
    assert len(got) == 2000 and sum(taken.values()) <= 1.5 * sum(sizes.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "s", 4), (1, None, 0), (1, None, 0), (2, "s", 4)],
                                 "doc_id long, source string, size long")
    assert sorted((r["doc_id"] or 0, r["size"] * r["copies"]) for r in M.mix(docs).collect())[:2] in (
        [(0, 4), (1, 0)], [(0, 8), (1, 0)])
    assert M.mix(docs.limit(0)).count() == 0
    assert M.mix(docs.where("size = 0")).count() == 2


def test_word_count(spark):
    texts = [(None, 0), ("", 0), (" \t\n\v\f\r", 0), ("a b c\nd", 3), ("\x1ca", 1)]
    rows = spark.createDataFrame(texts, "text string, n long")
    assert [r[0] for r in rows.select(M.word_count(rows["text"])).collect()] == [n for _, n in texts]


@pytest.mark.parametrize("ranges", [20_000, 50])
def test_rows_repeat_as_often_as_the_mix_takes_them(spark, monkeypatch, ranges):
    monkeypatch.setattr(M, "RANGE_ROWS", ranges)
    r = random.Random(3)
    rows = [(i, r.choice(["a", "a", "a", "b", "c", None]), "word " * r.choice([0, 1, 9]) or None, 0) for i in range(900)] + [(None, "b", "x y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    want = {x["doc_id"]: x["copies"] for x in M.mix(M.sized(docs)).collect() if x["copies"]}
    got = M.mixed(docs)
    assert got.columns == docs.columns and Counter(x["doc_id"] for x in got.collect()) == want
    assert M.mixed(docs.limit(0)).count() == 0
