"""Offers and order sequences against DuckDB statements or a plain one-by-one choice."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from basketry.operators import pairs as P
from basketry.plans import sequences as S
from basketry.plans import similarity


def one_by_one(pairs):
    used, chosen = set(), []
    for count, a, b in sorted((-c, a, b) for a, b, c in pairs):
        if not {a, b} & used:
            used |= {a, b}
            chosen.append((len(chosen) + 1, a, b, -count))
    return chosen


def test_recall_is_the_same_for_any_short_list(spark, sf001, monkeypatch):
    want = S.basket_completion_recall(spark, sf001).collect()
    monkeypatch.setattr(S, "SHORT_LIST", 1)
    assert S.basket_completion_recall(spark, sf001).collect() == want


def test_follow_ups_in_many_tasks(spark, monkeypatch):
    lines = spark.createDataFrame([(o, p) for o in range(30) for p in range(o % 5, o % 5 + 6)], "order_id long, product_id long")
    headers = spark.range(30).selectExpr("id AS order_id", "id % 4 AS shopper_id", "timestamp_seconds(id) AS order_ts",
                                         "timestamp_seconds(id) AS updated_at")
    want = sorted(map(tuple, S.follow_ups(lines, headers).collect()))
    monkeypatch.setattr(S.P, "PAIR_ROWS_PER_TASK", 20)
    found = S.follow_ups(lines, headers)
    assert sorted(map(tuple, found.collect())) == want and want
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_completions_add_up_few_partners_of_popular_products(spark):
    # made-up baskets: product 0 is in all of them, so it has every other product as a partner
    rng = random.Random(5)
    baskets = {o: {0} | {int(rng.paretovariate(0.5)) % 60 for _ in range(rng.randint(0, 5))} for o in range(150)}
    items = spark.createDataFrame([(o, p) for o, b in baskets.items() for p in b], "order_id long, product_id long")
    counts = Counter(pair for b in baskets.values() for pair in permutations(b, 2))
    partners = spark.createDataFrame([(p, q, n) for (p, q), n in counts.items()], "product_id long, partner_id long, count long")
    want = set()
    for order, basket in baskets.items():
        scores = Counter()
        for (p, q), n in counts.items():
            if p in basket and q not in basket:
                scores[q] += n
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]
        want |= {(order, rank, q, n) for rank, (q, n) in enumerate(best, 1)}
    for width in (2, 100):
        assert {tuple(r) for r in similarity.completions(items, partners, 5, width).collect()} == want
