"""Jobs that set orders against other tables in time, and the report of orders at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import clean_code
from ..operators.versions import newest_version
from ..session import stored
from ..sources import tables as T

DAY_SECONDS = 24 * 60 * 60


def status_on_arrival(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line with the status its order had when the line arrived, and since when.

    A version of an order holds from its ``updated_at`` until the next version's.  Each version gets
    that end first, so a line meets at most one version, and no line has to be sorted among versions.
    Both columns are null before the first version and for orders without any.
    """
    after = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    # stored, so that a join on an order with very many lines can be split
    versions = stored(headers.select("order_id", "status", "updated_at").distinct().withColumn("_until", after), "order-versions")
    versions = versions.select(F.col("order_id").alias("_order"), "status", F.col("updated_at").alias("status_since"), "_until")
    valid = ((F.col("order_id") == F.col("_order")) & (F.col("ingested_at") >= F.col("status_since"))
             & (F.col("_until").isNull() | (F.col("ingested_at") < F.col("_until"))))
    return lines.join(versions, valid, "left").select(*lines.columns, "status", "status_since")


def line_status_on_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with the order status valid at their arrival, to find those after a cancellation."""
    return status_on_arrival(T.order_lines(spark, base), T.order_headers(spark, base))


def adds_before_orders(events: DataFrame, headers: DataFrame, lines: DataFrame, seconds: int = DAY_SECONDS) -> DataFrame:
    """Products that an order's shopper added to a cart in the ``seconds`` before it, and whether it holds them.

    Time is cut into bins as long as the period asked for.  An addition in the period before an order
    lies in the order's bin or the one before, so both sides join on shopper and bin and the times are
    compared only there.
    """
    orders = newest_version(headers, "order_id", "shopper_id", "order_ts")
    # whole microseconds since 1970, whatever the session's time zone
    micros = lambda ts: F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))
    bin_ = lambda ts: F.floor(micros(ts) / (seconds * 1_000_000))
    orders = stored(orders.withColumn("bin", F.explode(F.array(bin_("order_ts"), bin_("order_ts") - 1))), "order-bins")
    adds = (events.where("lower(event_type) = 'add_to_cart' and product_id is not null")
            .select("shopper_id", "product_id", "event_id", "event_ts", bin_("event_ts").alias("bin")))
    before = (F.col("event_ts") < F.col("order_ts")) & (micros("event_ts") >= micros("order_ts") - seconds * 1_000_000)
    found = (adds.join(orders, ["shopper_id", "bin"]).where(before).groupBy("order_id", "product_id")
             .agg(F.count_distinct("event_id").alias("adds"), F.max("event_ts").alias("last_added_at")))
    items = lines.select("order_id", "product_id").distinct().withColumn("bought", F.lit(True))
    return found.join(items, ["order_id", "product_id"], "left").withColumn("bought", F.coalesce("bought", F.lit(False)))


def cart_adds_before_order(spark: SparkSession, base: str) -> DataFrame:
    """For each order, the products added to a cart in the day before."""
    return adds_before_orders(T.cart_events(spark, base, "event_id", "shopper_id", "event_type", "product_id", "event_ts"),
                              T.order_headers(spark, base, "order_id", "shopper_id", "order_ts", "updated_at"),
                              T.order_lines(spark, base, "order_id", "product_id")).select(
        "order_id", "product_id", "adds", "last_added_at", "bought")


def order_totals(headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct orders and shoppers by region, store and channel, for each subset of the three.

    Orders are first counted per shopper and combination, so only these counts are copied for the
    eight levels, and no level has to tell orders apart.
    """
    orders = newest_version(headers, "order_id", "shopper_id", "store_id", "channel")
    regions = shoppers.select("shopper_id", clean_code("region_code").alias("region"))
    keys = ["region", "store_id", "channel"]
    count = F.count(F.lit(1)).alias("orders")
    per_shopper = (orders.groupBy("shopper_id", "store_id", "channel").agg(count).join(regions, "shopper_id", "left"))
    by = [(F.grouping(k) == 0).alias(name) for k, name in zip(keys, ("by_region", "by_store", "by_channel"))]
    return (per_shopper.cube(*keys).agg(*by, F.sum("orders").alias("orders"), F.count_distinct("shopper_id").alias("shoppers"))
            .where("orders > 0").select("by_region", "by_store", "by_channel", *keys, "orders", "shoppers"))


def order_cube(spark: SparkSession, base: str) -> DataFrame:
    """Orders and shoppers at every level of region, store and channel."""
    return order_totals(T.order_headers(spark, base, "order_id", "shopper_id", "store_id", "channel", "updated_at"),
                        T.shoppers(spark, base, "shopper_id", "region_code"))


# DuckDB SQL stating the same results.
LINE_STATUS_ON_ARRIVAL_SQL = """
WITH versions AS (SELECT DISTINCT order_id, status, updated_at FROM order_headers)
SELECT l.*, v.status, v.updated_at AS status_since
FROM order_lines l ASOF LEFT JOIN versions v ON l.order_id = v.order_id AND l.ingested_at >= v.updated_at
"""

_NEWEST = """newest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS age FROM order_headers) WHERE age = 1)"""

CART_ADDS_BEFORE_ORDER_SQL = f"WITH {_NEWEST}" + """,
items AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT o.order_id, e.product_id, count(DISTINCT event_id) AS adds, max(event_ts) AS last_added_at,
       (o.order_id, e.product_id) IN (SELECT (order_id, product_id) FROM items WHERE product_id IS NOT NULL) AS bought
FROM newest o JOIN cart_events e ON e.shopper_id = o.shopper_id
     AND event_ts >= order_ts - INTERVAL 24 HOUR AND event_ts < order_ts
WHERE lower(event_type) = 'add_to_cart' AND e.product_id IS NOT NULL GROUP BY o.order_id, e.product_id
"""

ORDER_CUBE_SQL = f"WITH {_NEWEST}" + """,
facts AS (SELECT order_id, shopper_id, store_id, channel,
                 lower(regexp_replace(nfc_normalize(region_code), '^[\\s\\x{85}\\p{Z}]+|[\\s\\x{85}\\p{Z}]+$', '', 'g')) AS region
          FROM newest LEFT JOIN shoppers USING (shopper_id))
SELECT grouping(region) = 0 AS by_region, grouping(store_id) = 0 AS by_store, grouping(channel) = 0 AS by_channel,
       region, store_id, channel, count(DISTINCT order_id) AS orders, count(DISTINCT shopper_id) AS shoppers
FROM facts GROUP BY CUBE (region, store_id, channel) HAVING count(*) > 0
"""
