"""Pair counting over slices of the orders: by status, month, region, day window, shopper.

Order attributes come from ``order_headers``, a change log that can hold several versions of
an order.  The attributes used here (order time, shopper, order number) are the same in every
version, so one row per order is taken with a partial aggregation before the join; the
current status is the status of the version with the greatest ``updated_at``.  Lines whose
order has no header are left out of these jobs.

The attribute is carried as an extra basket key through ``expand_pairs``, so counts stay
apart per slice without a second join on the pair rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.names import clean_code
from ..operators import baskets as B
from ..operators import pairs as P
from ..sources import tables as T

ROLLING_DAYS = 28


def order_facts(spark: SparkSession, base: str) -> DataFrame:
    """One row per order of the change log: shopper, order number, order time, current status."""
    headers = T.order_headers(spark, base, "order_id", "shopper_id", "order_number",
                              "order_ts", "store_id", "status", "updated_at")
    return headers.groupBy("order_id").agg(
        F.min("shopper_id").alias("shopper_id"),
        F.min("order_number").alias("order_number"),
        F.min("store_id").alias("store_id"),
        F.min("order_ts").alias("order_ts"),
        F.max_by("status", "updated_at").alias("status"),
    )


def _raw_lines(spark: SparkSession, base: str) -> DataFrame:
    return T.order_lines(spark, base, "order_id", "product_id").where(F.col("product_id").isNotNull())


def _lines_with(spark: SparkSession, base: str, *attrs: str) -> DataFrame:
    facts = order_facts(spark, base).select("order_id", *attrs)
    return _raw_lines(spark, base).join(facts, "order_id")


def pair_counts_completed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Pair counts over orders whose latest status is ``completed``."""
    lines = _lines_with(spark, base, "status").where(F.col("status") == "completed")
    return P.pair_counts(lines, bound_rows=_raw_lines(spark, base))


def pair_counts_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Pair counts per calendar month (first day of the month) of the order time."""
    lines = _lines_with(spark, base, "order_ts").withColumn(
        "month", F.trunc("order_ts", "month"))
    return P.pair_counts(lines, "order_id", group_cols=["month"],
                          bound_rows=_raw_lines(spark, base)).select(
        "month", "product1", "product2", "count")


def pair_trend_month_over_month(spark: SparkSession, base: str) -> DataFrame:
    """Per month (second to last month with orders) and pair: previous, current count, change.

    Every monthly count goes to its own month and to the next one, and both are summed there, so
    pairs are counted once and no join of the two months is needed.
    """
    monthly = pair_counts_by_month(spark, base)
    months = order_facts(spark, base).select(F.trunc("order_ts", "month").alias("m"))
    bounds = months.agg(F.min("m").alias("first"), F.max("m").alias("last"))
    none = F.lit(0).cast("long")
    both = monthly.select("product1", "product2", F.inline(F.array(
        F.struct("month", none.alias("prev"), F.col("count").alias("cur")),
        F.struct(F.add_months("month", 1).alias("month"), F.col("count").alias("prev"), none.alias("cur")))))
    summed = both.groupBy("month", "product1", "product2").agg(
        F.sum("prev").alias("prev_count"), F.sum("cur").alias("cur_count"))
    first = bounds.select("first").scalar()
    last = bounds.select("last").scalar()
    return (summed.where((F.col("month") > first) & (F.col("month") <= last))
            .select("month", "product1", "product2", "prev_count", "cur_count",
                    (F.col("cur_count") - F.col("prev_count")).alias("change")))


def pair_counts_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Pair counts per shopper region (cleaned region code; null is its own group)."""
    regions = T.shoppers(spark, base, "shopper_id", "region_code").select(
        "shopper_id", clean_code("region_code").alias("region"))
    lines = _lines_with(spark, base, "shopper_id").join(regions, "shopper_id", "left")
    return P.pair_counts(lines, "order_id", group_cols=["region"],
                          bound_rows=_raw_lines(spark, base)).select(
        "region", "product1", "product2", "count")


def pair_counts_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Pair counts per store, for store-level assortment and shelf planning."""
    lines = _lines_with(spark, base, "store_id")
    return P.pair_counts(lines, "order_id", group_cols=["store_id"],
                          bound_rows=_raw_lines(spark, base)).select(
        "store_id", "product1", "product2", "count")


def pair_counts_rolling_28d(spark: SparkSession, base: str) -> DataFrame:
    """For every order day d, pair counts over orders of days d-27 .. d.

    An order adds to a pair's count on its day and is taken off again 28 days later.  The running
    sum of these changes holds from one change to the next, and is repeated for the days between.
    Pairs are shuffled once, before any row is repeated.
    """
    lines = _lines_with(spark, base, "order_ts").withColumn("day", F.to_date("order_ts"))
    pairs = P.expand_pairs(lines, "order_id", carry=["day"], bound_rows=_raw_lines(spark, base))
    daily = P.count_pairs(pairs.repartition("product1", "product2"), ["day"])
    last = order_facts(spark, base).agg(F.max(F.to_date("order_ts"))).scalar()
    changes = daily.select("product1", "product2", F.inline(F.array(
        F.struct("day", "count"),
        F.struct(F.date_add("day", ROLLING_DAYS).alias("day"), (-F.col("count")).alias("count")))))
    per_pair = Window.partitionBy("product1", "product2").orderBy("day")
    held = changes.select(
        "product1", "product2", "day", F.date_sub(F.lead("day").over(per_pair), 1).alias("until"),
        F.sum("count").over(per_pair.rowsBetween(Window.unboundedPreceding, 0)).alias("count"))
    held = held.withColumn("until", F.least("until", last)).where("count > 0 and day <= until")
    return held.select(F.explode(F.sequence("day", "until")).alias("day"), "product1", "product2", "count")


def repeat_pairs_by_shopper(spark: SparkSession, base: str) -> DataFrame:
    """Per shopper, pairs bought together in two or more of the shopper's orders."""
    lines = _lines_with(spark, base, "shopper_id")
    counts = P.pair_counts(lines, "order_id", group_cols=["shopper_id"],
                          bound_rows=_raw_lines(spark, base))
    return (counts.where(F.col("count") >= 2)
            .select("shopper_id", "product1", "product2", F.col("count").alias("orders")))


def pair_counts_first_vs_repeat(spark: SparkSession, base: str) -> DataFrame:
    """Per pair, orders holding both among shoppers' first orders and among repeat orders."""
    lines = _lines_with(spark, base, "order_number").withColumn(
        "first", F.col("order_number") == 1)
    pairs = P.expand_pairs(lines, "order_id", carry=["first"], bound_rows=_raw_lines(spark, base))
    return pairs.groupBy("product1", "product2").agg(
        F.count(F.when(F.col("first"), 1)).alias("first_orders"),
        F.count(F.when(~F.col("first"), 1)).alias("repeat_orders"))


def bulk_order_report(spark: SparkSession, base: str, min_size: int = 100) -> DataFrame:
    """Orders with at least ``min_size`` distinct products and the pair rows each produces."""
    lines = T.order_lines(spark, base, "order_id", "product_id")
    per_order = lines.groupBy("order_id").agg(
        F.count_distinct("product_id").cast("int").alias("basket_size"),
        F.count(F.lit(1)).alias("line_count"))
    big = per_order.where(F.col("basket_size") >= min_size)
    shoppers = order_facts(spark, base).select("order_id", "shopper_id")
    return (big.join(shoppers, "order_id", "left")
            .select("order_id", "shopper_id", "basket_size", "line_count",
                    B.pair_rows_of_size("basket_size").alias("pair_rows")))


def basket_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Orders per distinct basket size, and the pair rows baskets of that size produce."""
    sizes = B.basket_sizes(T.order_lines(spark, base, "order_id", "product_id"))
    return (sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("pair_rows", F.col("orders") * B.pair_rows_of_size("basket_size")))


def pair_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many pairs were bought together in exactly c orders, for each c that occurs."""
    counts = P.pair_counts(T.order_lines(spark, base, "order_id", "product_id"))
    return counts.groupBy("count").agg(F.count(F.lit(1)).alias("pairs"))


def shopper_span_report(spark: SparkSession, base: str) -> DataFrame:
    """Per shopper, whole seconds from first to last order, and that span as a label."""
    headers = T.order_headers(spark, base, "shopper_id", "order_ts")
    spans = headers.groupBy("shopper_id").agg(
        L.whole_seconds_between(F.min("order_ts"), F.max("order_ts")).alias("span_seconds"))
    return spans.withColumn("span_label", L.duration_label("span_seconds"))


# DuckDB SQL stating the same results, used by the tests as an independent check.
_FACTS = """
facts AS (SELECT order_id, any_value(shopper_id) AS shopper_id, any_value(order_number) AS order_number,
                 min(order_ts) AS order_ts, arg_max(status, updated_at) AS status
          FROM order_headers GROUP BY order_id),
items AS (SELECT DISTINCT l.order_id, l.product_id, f.* EXCLUDE (order_id)
          FROM order_lines l JOIN facts f USING (order_id) WHERE l.product_id IS NOT NULL)
"""

PAIR_COUNTS_COMPLETED_ORDERS_SQL = "WITH " + _FACTS + """
SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
WHERE a.status = 'completed' GROUP BY 1, 2
"""

PAIR_COUNTS_BY_MONTH_SQL = "WITH " + _FACTS + """
SELECT CAST(date_trunc('month', a.order_ts) AS DATE) AS month,
       a.product_id AS product1, b.product_id AS product2, count(*) AS count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3
"""

PAIR_TREND_MONTH_OVER_MONTH_SQL = "WITH " + _FACTS + """,
monthly AS (""" + PAIR_COUNTS_BY_MONTH_SQL.split("WITH " + _FACTS)[1] + """),
bounds AS (SELECT min(CAST(date_trunc('month', order_ts) AS DATE)) AS first,
                  max(CAST(date_trunc('month', order_ts) AS DATE)) AS last FROM facts),
cur AS (SELECT month, product1, product2, count FROM monthly),
prev AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, product1, product2, count FROM monthly)
SELECT coalesce(c.month, p.month) AS month, coalesce(c.product1, p.product1) AS product1,
       coalesce(c.product2, p.product2) AS product2,
       coalesce(p.count, 0) AS prev_count, coalesce(c.count, 0) AS cur_count,
       coalesce(c.count, 0) - coalesce(p.count, 0) AS change
FROM cur c FULL JOIN prev p ON c.month = p.month AND c.product1 = p.product1 AND c.product2 = p.product2,
     bounds
WHERE coalesce(c.month, p.month) > bounds.first AND coalesce(c.month, p.month) <= bounds.last
"""

PAIR_COUNTS_BY_REGION_SQL = "WITH " + _FACTS + """,
regions AS (SELECT shopper_id, lower(regexp_replace(nfc_normalize(region_code), '^\\s+|\\s+$', '', 'g')) AS region
            FROM shoppers)
SELECT r.region, a.product_id AS product1, b.product_id AS product2, count(*) AS count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
LEFT JOIN regions r ON r.shopper_id = a.shopper_id
GROUP BY 1, 2, 3
"""

PAIR_COUNTS_BY_STORE_SQL = """
WITH facts AS (SELECT order_id, min(store_id) AS store_id FROM order_headers GROUP BY order_id),
items AS (SELECT DISTINCT f.store_id, l.order_id, l.product_id FROM order_lines l JOIN facts f USING (order_id)
          WHERE l.product_id IS NOT NULL)
SELECT a.store_id, a.product_id AS product1, b.product_id AS product2, count(*) AS count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3
"""

PAIR_COUNTS_ROLLING_28D_SQL = "WITH " + _FACTS + """,
daily AS (SELECT CAST(a.order_ts AS DATE) AS day, a.product_id AS product1, b.product_id AS product2,
                 count(*) AS count
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2, 3),
last AS (SELECT max(CAST(order_ts AS DATE)) AS last FROM facts)
SELECT CAST(d.day + INTERVAL (k) DAY AS DATE) AS day, product1, product2, sum(count) AS count
FROM daily d, last, range(0, 28) t(k)
WHERE d.day + INTERVAL (k) DAY <= last.last
GROUP BY 1, 2, 3
"""

REPEAT_PAIRS_BY_SHOPPER_SQL = "WITH " + _FACTS + """
SELECT a.shopper_id, a.product_id AS product1, b.product_id AS product2, count(*) AS orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

PAIR_COUNTS_FIRST_VS_REPEAT_SQL = "WITH " + _FACTS + """
SELECT a.product_id AS product1, b.product_id AS product2,
       count(*) FILTER (WHERE a.order_number = 1) AS first_orders,
       count(*) FILTER (WHERE a.order_number <> 1) AS repeat_orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

BULK_ORDER_REPORT_SQL = """
SELECT l.order_id, h.shopper_id, CAST(count(DISTINCT l.product_id) AS INTEGER) AS basket_size,
       count(*) AS line_count,
       CAST(count(DISTINCT l.product_id) * (count(DISTINCT l.product_id) - 1) / 2 AS BIGINT) AS pair_rows
FROM order_lines l
LEFT JOIN (SELECT order_id, any_value(shopper_id) AS shopper_id FROM order_headers GROUP BY 1) h
  USING (order_id)
GROUP BY l.order_id, h.shopper_id HAVING count(DISTINCT l.product_id) >= 100
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT basket_size, count(*) AS orders,
       count(*) * CAST(basket_size * (basket_size - 1) / 2 AS BIGINT) AS pair_rows
FROM (SELECT order_id, CAST(count(DISTINCT product_id) AS INTEGER) AS basket_size
      FROM order_lines GROUP BY order_id)
GROUP BY basket_size
"""

PAIR_COUNT_HISTOGRAM_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
counts AS (SELECT a.product_id, b.product_id, count(*) AS count
           FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
           GROUP BY 1, 2)
SELECT count, count(*) AS pairs FROM counts GROUP BY count
"""

SHOPPER_SPAN_REPORT_SQL = """
SELECT shopper_id, s AS span_seconds,
  concat(s // 3600, ' hours ', (s // 60) % 60, ' minutes ', s % 60, ' seconds') AS span_label
FROM (SELECT shopper_id, (epoch_us(max(order_ts)) - epoch_us(min(order_ts))) // 1000000 AS s
      FROM order_headers GROUP BY shopper_id)
"""
