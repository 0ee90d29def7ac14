"""Basket and pair operators on small inputs built here, against brute-force counts."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.functions import labels as L
from basketry.operators import pairs as P

SCHEMA = "order_id BIGINT, product_id BIGINT"


def brute_force(rows):
    baskets = {}
    for o, p in rows:
        if p is not None:
            baskets.setdefault(o, set()).add(p)
    counts = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return counts


def counted(df):
    return {(r["product1"], r["product2"]): r["count"] for r in df.collect()}


CASES = [
    ([(1, 12), (1, 14), (2, 8), (2, 12)], {(8, 12): 1, (12, 14): 1}),
    ([(1, 5), (1, 5), (1, 6), (1, 6)], {(5, 6): 1}),
    ([(1, 5), (1, 6), (2, 6), (2, 5)], {(5, 6): 2}),
    ([(1, 10), (1, 9)], {(9, 10): 1}),
    ([(1, 5), (2, 6), (2, 6)], {}),
    ([(1, 1), (1, 2), (1, 3), (2, 2), (2, 3)], {(2, 3): 2, (1, 2): 1, (1, 3): 1}),
    ([(1, 1), (2, 3), (1, 2), (2, 4)], {(1, 2): 1, (3, 4): 1}),
    ([(0, 0), (0, -1)], {(-1, 0): 1}),
    ([(1, None), (1, 7), (1, 8), (2, None)], {(7, 8): 1}),
    ([], {}),
]


@pytest.mark.parametrize("rows,want", CASES)
def test_small_cases(spark, rows, want):
    df = spark.createDataFrame(rows, SCHEMA)
    assert counted(P.pair_counts(df)) == want


def test_ranking_ties_follow_products(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 2), (2, 3)], SCHEMA)
    got = [tuple(r) for r in P.pair_ranking(P.pair_counts(df)).collect()]
    assert got == [(2, 3, 2), (1, 2, 1), (1, 3, 1)]


def test_rank_is_consecutive(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(300), rng.randrange(40)) for _ in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    ranked = P.with_pair_rank(P.pair_counts(df)).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r["count"], r["product1"], r["product2"]) for r in ranked]
    assert keys == sorted(keys)


def test_big_baskets_are_split_exactly(spark):
    """Baskets far above the block size go through the blocked path; results stay exact."""
    rng = random.Random(11)
    rows = [(1, p) for p in range(200)] + [(1, 5)] * 50           # one big order with repeats
    rows += [(2, rng.randrange(500)) for _ in range(120)]          # a second big order
    rows += [(o, rng.randrange(60)) for o in range(3, 200) for _ in range(rng.randrange(1, 6))]
    rows += [(7, None), (None, 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = counted(P.pair_counts(df, block_size=16))
    assert got == dict(brute_force(rows))


def test_blocked_pair_rows_are_unique(spark):
    rows = [(1, p) for p in range(100)]
    df = spark.createDataFrame(rows, SCHEMA)
    pairs = P.expand_pairs(df, block_size=8)
    assert pairs.count() == 100 * 99 // 2
    assert pairs.distinct().count() == 100 * 99 // 2
    assert pairs.where("product1 >= product2").count() == 0


def test_tasks_make_few_pairs_each(spark, monkeypatch):
    rows = [(order, product) for order in range(40) for product in range(order % 7, 20)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = counted(P.pair_counts(df))
    monkeypatch.setattr(P, "PAIR_ROWS_PER_TASK", 200)
    pairs = P.expand_pairs(df)
    assert pairs.rdd.getNumPartitions() >= pairs.count() / 200
    assert counted(P.pair_counts(df)) == want == dict(brute_force(rows))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.one_of(st.none(), st.integers(-3, 40))),
                max_size=120),
       st.sampled_from([2, 3, 1024]))
def test_matches_brute_force(spark, rows, block):
    df = spark.createDataFrame(rows, SCHEMA)
    assert counted(P.pair_counts(df, block_size=block)) == dict(brute_force(rows))


def test_laws(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(80), rng.randrange(30)) for _ in range(600)]
    shuffled = rows[:]
    rng.shuffle(shuffled)
    base = counted(P.pair_counts(spark.createDataFrame(rows, SCHEMA)))
    assert counted(P.pair_counts(spark.createDataFrame(shuffled + rows[:100], SCHEMA))) == base
    left = [r for r in rows if r[0] < 40]
    right = [r for r in rows if r[0] >= 40]
    a = Counter(counted(P.pair_counts(spark.createDataFrame(left, SCHEMA))))
    b = Counter(counted(P.pair_counts(spark.createDataFrame(right, SCHEMA))))
    assert dict(a + b) == base
    sizes = Counter(len({p for o2, p in rows if o2 == o}) for o in {o for o, _ in rows})
    assert sum(base.values()) == sum(n * k * (k - 1) // 2 for k, n in sizes.items())


def test_plan_has_no_python_or_cartesian(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    plan = P.pair_counts(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Cartesian" not in plan
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("n,label", [
    (-1, "-1 Bytes"), (0, "0 Bytes"), (1023, "1023 Bytes"), (1024, "1.00 KB"), (1152, "1.13 KB"),
    (1048575, "1024.00 KB"), (1048576, "1.00 MB"), (1073741824, "1.00 GB"),
    (1099511627776, "1.00 TB"), (1125899906842624, "1024.00 TB"),
])
def test_size_label(spark, n, label):
    df = spark.createDataFrame([(n,)], "n BIGINT")
    assert df.select(L.size_label("n")).first()[0] == label


@pytest.mark.parametrize("s,label", [
    (0, "0 hours 0 minutes 0 seconds"), (3661, "1 hours 1 minutes 1 seconds"),
    (90000, "25 hours 0 minutes 0 seconds"), (59, "0 hours 0 minutes 59 seconds"),
])
def test_duration_label(spark, s, label):
    df = spark.createDataFrame([(s,)], "s BIGINT")
    assert df.select(L.duration_label("s")).first()[0] == label


def test_sizes_bounded_by_a_wider_table(spark):
    """Big baskets found through a wider table (the raw lines) still give exact pairs of
    the filtered input, with carried basket attributes."""
    rng = random.Random(5)
    rows = [(o, rng.randrange(80), o % 3) for o in range(40) for _ in range(rng.randrange(1, 40))]
    raw = spark.createDataFrame(rows, "order_id BIGINT, product_id BIGINT, grp BIGINT")
    kept = raw.where("product_id % 4 <> 0")
    got = P.pair_counts(kept, "order_id", group_cols=["grp"], block_size=8, bound_rows=raw)
    want = Counter()
    for g in range(3):
        sub = [(o, p) for o, p, gg in rows if gg == g and p % 4 != 0]
        for k, v in brute_force(sub).items():
            want[(g, *k)] += v
    assert {(r["grp"], r["product1"], r["product2"]): r["count"] for r in got.collect()} == dict(want)
