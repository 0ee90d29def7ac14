"""Assortment and replenishment: what a store lacks, and when a shopper needs a product again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import pairs as P
from ..operators.versions import newest_version
from ..session import stored
from ..sources import tables as T
from .similarity import both_directions, top_per_key

GAPS = 10


def assortment_gaps(lines: DataFrame, headers: DataFrame, products: DataFrame, wanted: int = GAPS) -> DataFrame:
    """The ``wanted`` catalog products each store has never sold that go best with what it sells.

    A missing product scores, for every product that the store sells, the store's baskets with that
    product times the share of all its baskets that hold the missing one too.

    The work starts from what is missing.  Products that some store never sold are seldom bought and
    have few partners, so only their pairs are set against the stores, not all pairs times all stores.
    Scores are summed as decimals: the order of the sum can't change a rank.
    """
    lines = lines.where("product_id is not null").select("order_id", "product_id")
    items = lines.distinct()
    sold = stored(items.join(newest_version(headers, "order_id", "store_id"), "order_id")
                  .groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("baskets")), "store-sales")
    stores = sold.agg(F.collect_set("store_id")).scalar()
    sellers = sold.groupBy("product_id").agg(F.collect_set("store_id").alias("sellers"))
    missing = (products.select("product_id").distinct().join(sellers, "product_id", "left")
               .select("product_id", F.explode(F.array_except(stores, F.coalesce("sellers", F.array().cast("array<int>")))).alias("store_id")))
    orders = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    partners = both_directions(P.pair_counts(lines)).join(orders.withColumnRenamed("product_id", "partner_id"), "partner_id")
    part = (F.col("baskets") * F.col("count")).cast("double") / F.col("orders")
    scores = (missing.join(partners, "product_id")
              .join(sold.withColumnRenamed("product_id", "partner_id"), ["store_id", "partner_id"])
              .groupBy("store_id", "product_id").agg(F.round(F.sum(part.cast("decimal(28,12)")), 6).cast("double").alias("score"))
              .where("score > 0"))
    top = top_per_key(scores, "store_id", [F.col("score").desc(), F.col("product_id")], wanted)
    return top.select("store_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def store_assortment_gaps(spark: SparkSession, base: str) -> DataFrame:
    """For each store, the ten products missing from its range that fit it best."""
    return assortment_gaps(T.order_lines(spark, base, "order_id", "product_id"),
                           T.order_headers(spark, base, "order_id", "store_id", "updated_at"),
                           T.products(spark, base, "product_id"))


def due_dates(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """When each shopper is due to buy again a product they bought on two or more days.

    That is the median gap between their purchase days after the last one, half days rounded up.
    Purchases are reduced to distinct days first, so a shopper and product have no more rows than the
    calendar has days.
    """
    completed = (newest_version(headers, "order_id", "shopper_id", "order_ts", "status").where("status = 'completed'")
                 .select("order_id", "shopper_id", F.to_date("order_ts").alias("day")))
    days = (lines.where("product_id is not null").select("order_id", "product_id").join(completed, "order_id")
            .select("shopper_id", "product_id", "day").distinct())
    before = F.lag("day").over(Window.partitionBy("shopper_id", "product_id").orderBy("day"))
    return (days.withColumn("gap", F.date_diff("day", before)).groupBy("shopper_id", "product_id")
            .agg(F.count(F.lit(1)).alias("purchase_days"), F.max("day").alias("last_bought"), F.median("gap").alias("median_gap"))
            .where("purchase_days > 1")
            .withColumn("due_on", F.date_add("last_bought", F.floor(F.col("median_gap") + 0.5).cast("int"))))


def replenishment_due_dates(spark: SparkSession, base: str) -> DataFrame:
    """The next due date of every product that a shopper buys repeatedly."""
    return due_dates(T.order_lines(spark, base, "order_id", "product_id"),
                     T.order_headers(spark, base, "order_id", "shopper_id", "order_ts", "status", "updated_at"))


# DuckDB SQL stating the same results.
STORE_ASSORTMENT_GAPS_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
c AS (SELECT a.product_id AS p, b.product_id AS q, count(*) AS c
      FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
store AS (SELECT order_id, arg_max(store_id, updated_at) AS store_id FROM order_headers GROUP BY 1),
sold AS (SELECT store_id, product_id, count(*) AS n FROM items JOIN store USING (order_id) GROUP BY 1, 2),
scores AS (SELECT s.store_id, q AS product_id, CAST(round(sum(CAST((s.n * c)::DOUBLE / n.n AS DECIMAL(28, 12))), 6) AS DOUBLE) AS score
           FROM sold s JOIN c ON c.p = s.product_id JOIN n ON n.product_id = s.product_id
           WHERE q IN (SELECT product_id FROM products)
             AND NOT EXISTS (SELECT 1 FROM sold x WHERE x.store_id = s.store_id AND x.product_id = q) GROUP BY 1, 2)
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY score DESC, product_id) AS rank FROM scores WHERE score > 0)
WHERE rank <= 10
"""

REPLENISHMENT_DUE_DATES_SQL = """
WITH newest AS (SELECT order_id, arg_max(shopper_id, updated_at) AS shopper_id, arg_max(status, updated_at) AS status,
                       CAST(arg_max(order_ts, updated_at) AS DATE) AS day FROM order_headers GROUP BY 1),
days AS (SELECT DISTINCT shopper_id, product_id, day FROM order_lines JOIN newest USING (order_id)
         WHERE status = 'completed' AND product_id IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY shopper_id, product_id ORDER BY day) AS gap FROM days)
SELECT shopper_id, product_id, count(*) AS purchase_days, max(day) AS last_bought, median(gap) AS median_gap,
       max(day) + CAST(floor(median(gap) + 0.5) AS INTEGER) AS due_on
FROM gaps GROUP BY 1, 2 HAVING count(*) > 1
"""
