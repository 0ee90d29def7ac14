"""Hard negatives against a plain search, with ties, repeats, odd rows and several slices of anchors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from basketry.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<double>, anchor_id string, score double"


def searched(rows, is_anchor, positives, negatives, share, scale):
    usable = sorted({(i, label, tuple(math.floor(scale * x) for x in v)) for i, label, v, *_ in rows
                     if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)})
    out, seen = [], set()
    for a, label, v in usable:
        if not is_anchor(a) or a in seen:
            continue
        seen.add(a)
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable)
        for p, i in [(-s, i) for s, i, other in scored if other == label and i != a][:positives]:
            inside = {(s, j) for s, j, other in scored if other != label and share * p <= -100 * s <= 100 * p and j != a}
            out += [(a, i, k, j, p, -s) for k, (s, j) in enumerate(sorted(inside)[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors,scores", [(16_384, 1 << 22), (3, 20)])
def test_equals_plain_search(spark, monkeypatch, anchors, scores):
    monkeypatch.setattr(H, "SLICE_ANCHORS", anchors)
    monkeypatch.setattr(H, "BLOCK_SCORES", scores)
    r = random.Random(anchors)
    rows = [(i, r.randrange(3), [r.choice([-0.5, 0.25, 0.3, 1.0]) for _ in range(4)], "x", 0.0) for i in range(160)]
    rows += rows[:30]  # exact repeats
    rows += [(400 + i, 1, [0.3, 1.0, 1.0, 0.25], None, None) for i in range(40)]  # one vector again and again
    rows += [(500, None, [1.0], None, None), (510, 1, None, None, None), (520, 1, [1.0, None], None, None),
             (530, 2, [math.nan], None, None), (540, 2, [math.inf, 1.0], None, None), (550, 0, [], None, None),
             (560, 2, [1.0, 1.0], None, None), (None, 1, [1.0] * 4, None, None), (0, 7, [1.0] * 4, None, None)]
    got = H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0, 3, 4, 75, 8)
    want = searched(rows, lambda i: i % 10 == 0, 3, 4, 75, 8)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50


def test_large_components_and_empty_tables(spark):
    rows = spark.createDataFrame([(i, i % 2, [1e300 * (i + 1), -1e300], None, None) for i in range(4)], SCHEMA)
    assert all(x["positive_score"] >= x["negative_score"] for x in H.hard_negatives(rows, F.col("vec_id") == 0).collect())
    assert H.hard_negatives(rows, F.lit(False)).count() == 0
    assert H.hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_windows_hold_only_open_positives():
    rows = [(1, 9, 0, 5), (1, 9, 1, 2), (1, 8, 1, 7), (1, 8, 0, 6), (1, 7, 1, 8), (2, 3, 1, 1), (2, 3, 0, 9)]
    assert list(H.negatives_in_windows(iter(rows), 2, 80)) == [(1, 5, 1, 2, 9, 9), (1, 5, 2, 7, 9, 8), (1, 6, 1, 8, 8, 7)]
