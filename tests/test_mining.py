"""Itemsets, graph and learned jobs against brute-force answers computed in Python."""

from __future__ import annotations

import itertools
import math
import re
import tempfile

import numpy as np

from basketry.plans import graph as G
from basketry.plans import similarity

from .conftest import duck

PAIRS = """WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS p, b.product_id AS q, count(*) AS c
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2"""


def baskets(base):
    rows = duck(base).execute("""SELECT order_id, list(DISTINCT product_id) FROM order_lines
                                 WHERE product_id IS NOT NULL GROUP BY 1""").fetchall()
    return [frozenset(r[1]) for r in rows]


def apriori(bs, min_count):
    counts = {}
    level = {frozenset([p]) for b in bs for p in b}
    k = 1
    while level:
        got = {s: sum(1 for b in bs if s <= b) for s in level}
        freq = {s: c for s, c in got.items() if c >= min_count}
        counts.update(freq)
        k += 1
        items = sorted({p for s in freq for p in s})
        level = {a | b for a in freq for b in freq if len(a | b) == k}
        level = {s for s in level if all(frozenset(x) in freq for x in itertools.combinations(s, k - 1))}
    return counts


def test_components(spark, sf001):
    edges = [(p, q) for p, q, c in duck(sf001).execute(PAIRS).fetchall() if c >= 5]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for p, q in edges:
        a, b = find(p), find(q)
        parent[max(a, b)] = min(a, b)
    comp = {v: find(v) for v in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r["product_id"]: (r["component"], r["component_size"])
           for r in G.product_graph_components(spark, sf001).collect()}
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1, 9) for i in range(40)] + [(100, 101, 9)],
                                  "product1 BIGINT, product2 BIGINT, count BIGINT")
    got = {r["node"]: r["component"] for r in G.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_pagerank(spark, sf001):
    pairs = duck(sf001).execute(PAIRS).fetchall()
    nodes = sorted({p for p, _, _ in pairs} | {q for _, q, _ in pairs})
    idx = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for p, q, c in pairs:
        w[idx[p], idx[q]] = w[idx[q], idx[p]] = c
    m = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * r @ m
    got = {row["product_id"]: row["score"] for row in G.product_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-6
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-4


def test_communities_are_a_partition(spark, sf001):
    got = G.product_communities(spark, sf001).toPandas()
    assert got["product_id"].is_unique
    sizes = got.groupby("community").size()
    assert (got.set_index("community")["community_size"].groupby(level=0).first() == sizes).all()
    assert got["community"].nunique() > 1


def test_departments_are_looked_up_without_moving_the_pairs(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the catalogue were large
    try:
        plan = similarity.pair_lift_by_department(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning" in plan and not re.search(r"Exchange hashpartitioning\(product[12]#\d+L, \d+\)", plan)
