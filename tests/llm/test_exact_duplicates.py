"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from basketry.llm import exact_duplicates as X


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("arrived", ["false", "true", "doc_id % 3 = 0"])
def test_equals_grouping(spark, monkeypatch, arrived):
    monkeypatch.setattr(X, "SHARD_DIGESTS", 20)
    r = random.Random(5)
    rows = [(i, r.choice(["É", "é", "", None, "a b", "A b", "a  b"] + [f"T{j}" for j in range(90)])) for i in range(300)]
    got = X.exact_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), arrived)
    groups = {}
    for d, t in rows:
        groups.setdefault(fold(t), []).append(d)
    want = {(d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_odd_rows(spark):
    rows = [(1, "x", 0), (1, "x", 0), (None, "x", 1), (None, "y", 1), (None, "y", None), (2, "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    got = [tuple(r)[:4] for r in X.exact_duplicate_groups(docs, "doc_id > 1").collect()]
    assert sorted(got, key=str) == sorted([
        (1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, False),
        (2, 2, 1, True)], key=str)
    assert X.exact_duplicate_groups(docs.limit(0)).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).integers(0, 2**63, (5000, 4), np.uint64)
    keys[1:100, :3] = keys[0, :3]  # alike but for the last number
    assert sorted(X.slots(X.perfect_hash(keys), keys)) == list(range(5000))
