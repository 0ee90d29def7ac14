"""Data-quality jobs: de-duplication, orphans, unknown products, name cleaning, validation.

Per-key aggregations run before joins wherever the result is per key (orphan orders,
unknown products), so the join sees one row per key instead of every line.  Joins against
lookup tables (catalog, headers) are left to adaptive execution, which broadcasts a side
whose measured size is small and otherwise shuffles, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import clean_name, match_key
from ..session import output_dir
from ..sources import tables as T

LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "quantity", "reordered")
EVENT_COLUMNS = ("event_id", "session_id", "shopper_id", "event_type", "product_id",
                 "order_id", "event_ts", "arrival_ts")

# Reasons an order line is quarantined, in the order they are tested.
NULL_PRODUCT = "null_product"
UNKNOWN_PRODUCT = "unknown_product"
UNKNOWN_ORDER = "unknown_order"


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line (null equal to null), with its earliest ``ingested_at``."""
    return lines.groupBy(*LINE_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))


def order_lines_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Order lines without exact repeats and re-sends, each with its first arrival."""
    return dedup_lines(T.order_lines(spark, base))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the columns of its earliest-arriving copy.

    Copies that arrived at the same moment but differ are ordered by their other columns
    (nulls first), so the choice is deterministic.
    """
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "arrival_ts")]
    first = events.groupBy("event_id").agg(
        F.min_by(F.struct(*rest), F.struct("arrival_ts", *rest)).alias("_e"),
        F.min("arrival_ts").alias("arrival_ts"))
    return first.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in rest], "arrival_ts")


def cart_events_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Cart events collapsed to one row per event, keeping the first arrival."""
    return dedup_events(T.cart_events(spark, base, *EVENT_COLUMNS))


def orphan_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Orders named on lines but absent from the headers, with line count and arrival span."""
    per_order = T.order_lines(spark, base, "order_id", "ingested_at").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    headers = T.order_headers(spark, base, "order_id")
    return per_order.join(headers, "order_id", "left_anti")


def unknown_product_lines(spark: SparkSession, base: str) -> DataFrame:
    """Non-null products on lines that the catalog lacks, with lines and orders naming them."""
    lines = T.order_lines(spark, base, "order_id", "product_id").where(F.col("product_id").isNotNull())
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"))
    return per_product.join(T.products(spark, base, "product_id"), "product_id", "left_anti")


def product_name_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog product with a clean display name and a case-free matching key."""
    prods = T.products(spark, base, "product_id", "product_name")
    cleaned = prods.withColumn("clean_name", clean_name("product_name"))
    return cleaned.withColumn("match_key", F.lower("clean_name"))


def duplicate_product_names(spark: SparkSession, base: str) -> DataFrame:
    """Matching keys shared by two or more catalog products, with the products' ids."""
    keyed = T.products(spark, base, "product_id", "product_name").select(
        "product_id", match_key("product_name").alias("match_key"))
    groups = keyed.groupBy("match_key").agg(
        F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        F.count(F.lit(1)).alias("products"))
    return groups.where(F.col("products") >= 2)


def late_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Per order day: lines, lines arriving over a day after the order, lines before it."""
    order_ts = T.order_headers(spark, base, "order_id", "order_ts").groupBy("order_id").agg(
        F.min("order_ts").alias("order_ts"))
    lines = T.order_lines(spark, base, "order_id", "ingested_at").join(order_ts, "order_id")
    late = F.col("ingested_at") > F.col("order_ts") + F.expr("INTERVAL 24 HOURS")
    early = F.col("ingested_at") < F.col("order_ts")
    return lines.groupBy(F.to_date("order_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.count(F.when(early, 1)).alias("early_lines"))


def order_version_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Orders with two or more header versions: count, first and last status, last update."""
    headers = T.order_headers(spark, base, "order_id", "status", "updated_at")
    per_order = headers.groupBy("order_id").agg(
        F.count_distinct("updated_at").alias("versions"),
        F.min_by("status", "updated_at").alias("first_status"),
        F.max_by("status", "updated_at").alias("last_status"),
        F.max("updated_at").alias("last_updated_at"))
    return per_order.where(F.col("versions") >= 2)


def validate_order_lines(lines: DataFrame, products: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line with the first reason it fails validation, or null when it is clean."""
    known_products = products.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    known_orders = headers.select("order_id").distinct().withColumn("_known_order", F.lit(True))
    checked = (lines.join(known_products, "product_id", "left")
               .join(known_orders, "order_id", "left"))
    reason = (F.when(F.col("product_id").isNull(), F.lit(NULL_PRODUCT))
              .when(F.col("_known_product").isNull(), F.lit(UNKNOWN_PRODUCT))
              .when(F.col("_known_order").isNull(), F.lit(UNKNOWN_ORDER)))
    return checked.select(*lines.columns, reason.alias("reason"))


def write_validated(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows and quarantined rows (with their reason) as two Parquet tables."""
    validated.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    validated.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def order_lines_validate_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Validate every order line, write the clean and the quarantine table, and return both
    read back as one table (clean rows with a null reason)."""
    validated = validate_order_lines(T.order_lines(spark, base),
                                     T.products(spark, base, "product_id"),
                                     T.order_headers(spark, base, "order_id"))
    out = output_dir(spark, "validated-lines")
    clean_path, quarantine_path = f"{out}/clean", f"{out}/quarantine"
    write_validated(validated, clean_path, quarantine_path)
    clean = spark.read.parquet(clean_path).withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(quarantine_path))


# DuckDB SQL stating the same results, used by the tests as an independent check.
ORDER_LINES_DEDUP_SQL = """
SELECT order_id, product_id, add_to_cart_order, quantity, reordered, min(ingested_at) AS ingested_at
FROM order_lines GROUP BY ALL
"""

CART_EVENTS_DEDUP_SQL = """
SELECT event_id, session_id, shopper_id, event_type, product_id, order_id, event_ts, arrival_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, session_id, shopper_id,
    event_type NULLS FIRST, product_id NULLS FIRST, order_id NULLS FIRST, event_ts) AS rn
  FROM cart_events) WHERE rn = 1
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, count(*) AS line_count, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM order_headers) GROUP BY order_id
"""

UNKNOWN_PRODUCT_LINES_SQL = """
SELECT product_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM order_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
"""

PRODUCT_NAME_NORMALIZE_SQL = """
SELECT product_id, product_name,
       regexp_replace(trim(nfc_normalize(product_name), ' ' || chr(9) || chr(10) || chr(13) || chr(160)),
                      '[\\s\\xa0]+', ' ', 'g') AS clean_name,
       lower(regexp_replace(trim(nfc_normalize(product_name), ' ' || chr(9) || chr(10) || chr(13) || chr(160)),
                      '[\\s\\xa0]+', ' ', 'g')) AS match_key
FROM products
"""

DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT match_key, list_sort(list(product_id)) AS product_ids, count(*) AS products
FROM (""" + PRODUCT_NAME_NORMALIZE_SQL + """) GROUP BY match_key HAVING count(*) >= 2
"""

LATE_LINE_REPORT_SQL = """
WITH h AS (SELECT order_id, min(order_ts) AS order_ts FROM order_headers GROUP BY order_id)
SELECT CAST(h.order_ts AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE l.ingested_at > h.order_ts + INTERVAL 24 HOUR) AS late_lines,
       count(*) FILTER (WHERE l.ingested_at < h.order_ts) AS early_lines
FROM order_lines l JOIN h USING (order_id) GROUP BY 1
"""

ORDER_VERSION_CONFLICTS_SQL = """
SELECT order_id, count(DISTINCT updated_at) AS versions, arg_min(status, updated_at) AS first_status,
       arg_max(status, updated_at) AS last_status, max(updated_at) AS last_updated_at
FROM order_headers GROUP BY order_id HAVING count(DISTINCT updated_at) >= 2
"""

ORDER_LINES_VALIDATE_QUARANTINE_SQL = """
SELECT l.*, CASE WHEN l.product_id IS NULL THEN 'null_product'
                 WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                 WHEN l.order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
            END AS reason
FROM order_lines l
"""
