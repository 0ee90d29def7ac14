"""Approximate jobs checked against exact answers within their stated error bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from basketry.plans import approx as A

from .conftest import duck

ITEMS = """WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)"""
EXACT_PAIRS = ITEMS + """
SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS true_count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2"""
PAIR_ROWS = ITEMS + """
SELECT sum(k * (k - 1) / 2) FROM (SELECT order_id, count(*) AS k FROM items GROUP BY 1)"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_products_per_day(spark, base):
    got = A.approx_distinct_products_per_day(spark, base).toPandas()
    got["day"] = pd.to_datetime(got["day"])
    exact = duck(base).execute("""
        SELECT CAST(h.ts AS DATE) AS day, count(DISTINCT l.product_id) AS n FROM order_lines l
        JOIN (SELECT order_id, min(order_ts) AS ts FROM order_headers GROUP BY 1) h USING (order_id)
        WHERE l.product_id IS NOT NULL GROUP BY 1""").df()
    exact["day"] = pd.to_datetime(exact["day"])
    m = exact.merge(got, on="day", how="outer")
    assert len(m) == len(exact) == len(got)
    err = (m["est_products"] - m["n"]).abs() / m["n"]
    assert (err <= 0.03).mean() >= 0.95 and (err <= 0.10).all()


def test_distinct_shoppers_per_product(spark, base):
    got = A.approx_distinct_shoppers_per_product(spark, base).toPandas()
    exact = duck(base).execute("""
        SELECT l.product_id, count(DISTINCT h.shopper_id) AS n FROM order_lines l
        JOIN (SELECT order_id, any_value(shopper_id) AS shopper_id FROM order_headers GROUP BY 1) h
        USING (order_id) WHERE l.product_id IS NOT NULL GROUP BY 1""").df()
    m = exact.merge(got, on="product_id", how="outer")
    assert len(m) == len(exact) == len(got)
    err = (m["est_shoppers"] - m["n"]).abs() / m["n"]
    assert (err <= 0.03).mean() >= 0.95 and (err <= 0.10).all()
    small = m[m["n"] <= 100]
    assert (small["est_shoppers"] == small["n"]).all()


def test_basket_size_quantiles(spark, base):
    got = A.approx_basket_size_quantiles(spark, base).toPandas()
    sizes = duck(base).execute(
        "SELECT count(DISTINCT product_id) AS k FROM order_lines GROUP BY order_id").df()["k"]
    assert sorted(got["q"]) == list(A.QUANTILES)
    for q, s in zip(got["q"], got["size_q"]):
        assert (sizes < s).mean() <= q + 0.01 and (sizes <= s).mean() >= q - 0.01


def test_sampled_pair_counts(spark, base):
    got = A.sampled_pair_counts(spark, base).toPandas()
    exact = duck(base).execute(EXACT_PAIRS).df()
    m = got.merge(exact, on=["product1", "product2"], how="left")
    assert m["true_count"].notna().all()
    assert (m["sampled"] <= m["true_count"]).all()
    assert (m["est_count"] == 10 * m["sampled"]).all()


def test_count_min_sketch(spark, base):
    got = A.approx_pair_counts_sketch(spark, base).toPandas()
    exact = duck(base).execute(EXACT_PAIRS).df()
    total = duck(base).execute(PAIR_ROWS).fetchone()[0]
    m = exact.merge(got, on=["product1", "product2"], how="outer")
    assert len(m) == len(exact) == len(got)
    over = m["est_count"] - m["true_count"]
    assert (over >= 0).all()
    assert (over <= 0.001 * total).mean() >= 0.99


def test_top_pairs(spark, base):
    got = A.approx_top_pairs(spark, base).toPandas()
    exact = duck(base).execute(EXACT_PAIRS).df().sort_values("true_count", ascending=False)
    total = duck(base).execute(PAIR_ROWS).fetchone()[0]
    e = 0.0005 * total
    c = exact["true_count"].iloc[min(99, len(exact) - 1)]
    m = got.merge(exact, on=["product1", "product2"], how="left")
    assert len(got) == min(100, len(exact)) and not got.duplicated(["product1", "product2"]).any()
    assert (m["true_count"] >= c - e).all()
    assert ((m["est_count"] - m["true_count"]).abs() <= e).all()
    must = exact[exact["true_count"] > c + e]
    assert must.merge(got, on=["product1", "product2"]).shape[0] == len(must)


def test_minhash(spark, base):
    got = A.minhash_similar_products(spark, base).toPandas()
    exact = duck(base).execute(ITEMS + """,
        n AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
        c AS (SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS c
              FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
              GROUP BY 1, 2)
        SELECT product1, product2, c / (n1.n + n2.n - c) AS j, least(n1.n, n2.n) AS smaller
        FROM c JOIN n n1 ON n1.product_id = product1 JOIN n n2 ON n2.product_id = product2""").df()
    m = got.merge(exact, on=["product1", "product2"], how="left")
    assert (m["j"] >= 0.4).all() and ((m["est_jaccard"] - m["j"]).abs() <= 0.1).all()
    target = exact[(exact["j"] >= 0.6) & (exact["smaller"] >= 5)]
    if len(target):
        found = target.merge(got, on=["product1", "product2"]).shape[0]
        assert found >= 0.9 * len(target)
