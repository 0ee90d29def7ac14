"""Jobs over the order of each shopper's purchases: what follows an order, and what the last one tells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import pairs as P
from ..operators.versions import newest_version
from ..session import stored
from ..sources import tables as T
from .similarity import both_directions, completions

# Partners of each product that usually suffice to tell the best completions of a basket.
SHORT_LIST = 30


def follow_ups(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """For each product, the products that shoppers newly buy in the order right after it.

    Two neighbouring orders of a shopper are a step.  ``steps`` counts those with ``product_id`` in the
    first order and ``next_product_id`` in the second only; ``lift`` compares this with chance.  Orders
    without products or without a header are passed over.

    A step's products are kept as rows, so a huge order is never gathered into one.
    """
    items = lines.where("product_id is not null").select("order_id", "product_id").distinct()
    orders = newest_version(headers, "order_id", "shopper_id", "order_ts").join(items, "order_id", "left_semi")
    after = F.lead("order_id").over(Window.partitionBy("shopper_id").orderBy("order_ts", "order_id"))
    steps = stored(orders.select("order_id", after.alias("next_id")).where("next_id is not null"), "order-steps")
    total = steps.agg(F.count(F.lit(1))).scalar()
    # a step is named by its first order
    first = items.join(steps, "order_id").select(F.col("order_id").alias("step"), "product_id", F.lit(1).alias("before"))
    second = items.join(steps.select(F.col("order_id").alias("step"), F.col("next_id").alias("order_id")), "order_id").select(
        "step", "product_id", F.lit(0).alias("before"))
    held = stored(first.unionByName(second).groupBy("step", "product_id").agg(F.max("before").alias("before")), "step-products")
    old, new = held.where("before = 1").drop("before"), held.where("before = 0").drop("before")
    new = new.withColumnRenamed("product_id", "next_product_id")
    count = F.count(F.lit(1))
    made = (held.groupBy("step").agg(F.sum("before").alias("a"), count.alias("n"))
            .agg(F.sum(F.col("a") * (F.col("n") - F.col("a")))).first()[0])
    dealt = [P.dealt_by_pairs(side, ["step"], made) for side in (old, new)]
    return (dealt[0].join(dealt[1], "step").groupBy("product_id", "next_product_id").agg(count.alias("steps"))
            .join(old.groupBy("product_id").agg(count.alias("n1")), "product_id")
            .join(new.groupBy("next_product_id").agg(count.alias("n2")), "next_product_id")
            .select("product_id", "next_product_id", "steps",
                    (F.col("steps").cast("double") * total / (F.col("n1").cast("double") * F.col("n2"))).alias("lift")))


def next_order_follow_ups(spark: SparkSession, base: str) -> DataFrame:
    """Follow-up offers: products newly bought in the next order after each product."""
    return follow_ups(T.order_lines(spark, base, "order_id", "product_id"),
                      T.order_headers(spark, base, "order_id", "shopper_id", "order_ts", "updated_at"))


def last_orders(headers: DataFrame) -> DataFrame:
    """``order_id`` of each shopper's last order by number, of equal numbers the greater id."""
    orders = newest_version(headers, "order_id", "shopper_id", "order_number")
    return orders.groupBy("shopper_id").agg(F.max(F.struct("order_number", "order_id")).alias("last")).select("last.order_id")


def completion_recall(lines: DataFrame, headers: DataFrame, most: int = 5) -> DataFrame:
    """How often the first ``k`` recommendations for a basket hold the product that was hidden from it.

    The product last put into the cart is hidden from every shopper's last order.  All others are
    ranked by how often they were bought with the visible ones, in orders that are no one's last.

    A hidden product counts as found at its place among the ``most`` best completions of the visible ones.
    """
    lines = lines.where("product_id is not null")
    last = stored(last_orders(headers), "last-orders")
    counts = P.pair_counts(lines.join(last, "order_id", "left_anti"))
    partners = stored(both_directions(counts), "partners")
    per_order = Window.partitionBy("order_id")
    tests = (lines.join(last, "order_id").groupBy("order_id", "product_id").agg(F.max("add_to_cart_order").alias("place"))
             .withColumn("hidden", F.max(F.struct("place", "product_id")).over(per_order)["product_id"])
             .withColumn("size", F.count(F.lit(1)).over(per_order)).where("size > 1"))
    tests = stored(tests.select("order_id", "product_id", "hidden"), "test-baskets")
    best = completions(tests.where("product_id <> hidden").select("order_id", "product_id"), partners, most, SHORT_LIST)
    ranks = best.join(tests.select("order_id", F.col("hidden").alias("product_id")).distinct(), ["order_id", "product_id"])
    all_tests = tests.agg(F.count_distinct("order_id").alias("test_orders")).where("test_orders > 0")
    ks = F.explode(F.sequence(F.lit(1), F.lit(most))).alias("k")
    hits = (ranks.select(F.explode(F.sequence(F.col("rank"), F.lit(most))).alias("k"))
            .groupBy("k").agg(F.count(F.lit(1)).alias("hits")))
    return (all_tests.select(ks, "test_orders").join(hits, "k", "left")
            .select("k", "test_orders", F.coalesce("hits", F.lit(0)).alias("hits"))
            .withColumn("recall", F.col("hits") / F.col("test_orders")))


def basket_completion_recall(spark: SparkSession, base: str) -> DataFrame:
    """Held-out recall of basket-completion recommendations at 1 to 5."""
    return completion_recall(T.order_lines(spark, base, "order_id", "product_id", "add_to_cart_order"),
                             T.order_headers(spark, base, "order_id", "shopper_id", "order_number", "updated_at"))


# DuckDB SQL stating the same results.
_ITEMS = "items AS (SELECT DISTINCT order_id, product_id AS p FROM order_lines WHERE product_id IS NOT NULL)"
_NEWEST = """newest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS age FROM order_headers) WHERE age = 1)"""

NEXT_ORDER_FOLLOW_UPS_SQL = f"WITH {_ITEMS}, {_NEWEST}" + """,
orders AS (SELECT * FROM newest WHERE order_id IN (SELECT order_id FROM items)),
steps AS (SELECT * FROM (
  SELECT order_id AS a, lead(order_id) OVER (PARTITION BY shopper_id ORDER BY order_ts, order_id) AS b FROM orders)
  WHERE b IS NOT NULL),
old AS (SELECT a, b, p FROM steps JOIN items ON order_id = a),
new AS (SELECT a, b, p FROM steps JOIN items i ON i.order_id = b
        WHERE NOT EXISTS (SELECT 1 FROM items j WHERE j.order_id = a AND j.p = i.p)),
n1 AS (SELECT p, count(*) AS n FROM old GROUP BY 1), n2 AS (SELECT p, count(*) AS n FROM new GROUP BY 1),
c AS (SELECT o.p AS p, w.p AS q, count(*) AS c FROM old o JOIN new w USING (a) GROUP BY 1, 2)
SELECT c.p AS product_id, c.q AS next_product_id, c AS steps,
       c::DOUBLE * (SELECT count(*) FROM steps) / (n1.n::DOUBLE * n2.n) AS lift
FROM c JOIN n1 ON n1.p = c.p JOIN n2 ON n2.p = c.q
"""

BASKET_COMPLETION_RECALL_SQL = f"WITH {_ITEMS}, {_NEWEST}" + """,
last AS (SELECT order_id FROM (
  SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY order_number DESC, order_id DESC) AS back FROM newest) WHERE back = 1),
places AS (SELECT order_id, product_id AS p, max(add_to_cart_order) AS place FROM order_lines
           WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM last) GROUP BY 1, 2),
tests AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS size,
                 row_number() OVER (PARTITION BY order_id ORDER BY place DESC NULLS LAST, p DESC) AS back FROM places),
train AS (SELECT * FROM items WHERE order_id NOT IN (SELECT order_id FROM last)),
c AS (SELECT a.p AS p, b.p AS q, count(*) AS c FROM train a JOIN train b USING (order_id) WHERE a.p <> b.p GROUP BY 1, 2),
scores AS (SELECT order_id, q, sum(c) AS score FROM tests t JOIN c USING (p) WHERE size > 1 AND back > 1
           AND NOT EXISTS (SELECT 1 FROM tests v WHERE v.order_id = t.order_id AND v.p = q AND v.back > 1) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY score DESC, q) AS rank FROM scores),
ranks AS (SELECT rank FROM ranked r JOIN tests t ON t.order_id = r.order_id AND t.p = r.q AND back = 1),
total AS (SELECT count(DISTINCT order_id) AS total FROM tests WHERE size > 1)
SELECT CAST(k AS INTEGER) AS k, total AS test_orders, (SELECT count(*) FROM ranks WHERE rank <= k) AS hits,
       (SELECT count(*) FROM ranks WHERE rank <= k) / total AS recall
FROM range(1, 6) t(k), total WHERE total > 0
"""
