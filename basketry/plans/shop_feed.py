"""Nightly job: the shop's feed of co-purchase recommendations, published as a table.

The job checks every order line, merges catalog entries that name the same product, counts the
products bought together in completed orders, and publishes each product's best partners by name.

The feed is a table of the session's catalog.  Each run writes its rows to a new folder and then moves
the table there in one step of the catalog, so readers see either the whole old feed or the whole new
one, also when a run fails half-way.  Folders of earlier runs stay; readers may still be at work on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import clean_name, match_key
from ..operators import pairs as P
from ..operators.versions import newest_version
from ..session import output_dir, stored
from ..sources import tables as T
from .quality import validate_order_lines
from .similarity import both_directions, top_per_key

PARTNERS = 10
FEED = "shop_recommendations"


@dataclass
class FeedReport:
    """The published table, where rejected lines are, and how many lines the run read and rejected."""

    table: str
    quarantine_path: str
    input_lines: int
    quarantined_lines: dict[str, int]


def merged_products(products: DataFrame) -> DataFrame:
    """``product_id``, the smallest id with the same name (``merged_id``), and that entry's clean name.

    Names are the same if they differ only in case, blanks or Unicode form.  A product without a
    name is like no other.
    """
    named = stored(products.select("product_id", clean_name("product_name").alias("name"), match_key("product_name").alias("key")),
                   "product-names")
    own = F.coalesce("key", F.concat(F.lit("\\0"), F.col("product_id").cast("string")))
    named = named.withColumn("key", own)
    first = named.groupBy("key").agg(F.min(F.struct("product_id", "name")).alias("first"))
    return named.select("product_id", "key").distinct().join(first, "key").select(
        "product_id", F.col("first.product_id").alias("merged_id"), F.col("first.name").alias("name"))


def recommendation_feed(lines: DataFrame, headers: DataFrame, merged: DataFrame, wanted: int = PARTNERS) -> DataFrame:
    """The ``wanted`` products most often bought with each product in completed orders.

    ``lines`` are valid ones, and ``merged`` is what ``merged_products`` returns.
    """
    completed = newest_version(headers, "order_id", "status").where("status = 'completed'").select("order_id")
    bought = (lines.select("order_id", "product_id").join(completed, "order_id", "left_semi")
              .join(merged.select("product_id", "merged_id"), "product_id").select("order_id", F.col("merged_id").alias("product_id")))
    top = top_per_key(both_directions(P.pair_counts(bought)), "product_id", [F.col("count").desc(), F.col("partner_id")], wanted)
    names = merged.where("product_id = merged_id").select("product_id", "name")
    return (top.join(names.withColumnRenamed("name", "product_name"), "product_id")
            .join(names.select(F.col("product_id").alias("partner_id"), F.col("name").alias("partner_name")), "partner_id")
            .select("product_id", F.col("rank").cast("int").alias("rank"), "product_name", "partner_id", "partner_name", "count"))


def publish(df: DataFrame, table: str) -> None:
    """Make ``df`` the content of a catalog table, in place of what it held before."""
    spark, path = df.sparkSession, output_dir(df.sparkSession, table.replace(".", "-"))
    df.write.parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)


def run_feed_job(lines: DataFrame, headers: DataFrame, products: DataFrame, table: str = FEED) -> FeedReport:
    """Check the lines, put rejected ones aside with a reason, and publish the feed as ``table``.

    Rejected are lines without a product, with one that is not in the catalog, or without an order header.
    """
    out = output_dir(lines.sparkSession, "feed-lines")
    # one pass over the lines: both kinds lie side by side, in folders by reason
    (validate_order_lines(lines, products, headers).withColumn("rejected", F.col("reason").isNotNull())
     .write.partitionBy("rejected").parquet(out))
    checked = lines.sparkSession.read.parquet(out)
    counts = {x["reason"]: x["count"] for x in checked.groupBy("reason").count().collect()}
    publish(recommendation_feed(checked.where("not rejected"), headers, merged_products(products)), table)
    return FeedReport(table, f"{out}/rejected=true", sum(counts.values()), {k: n for k, n in counts.items() if k})


def shop_recommendation_feed(spark: SparkSession, base: str) -> DataFrame:
    """The feed that the nightly job publishes from the order tables."""
    report = run_feed_job(T.order_lines(spark, base), T.order_headers(spark, base), T.products(spark, base))
    return spark.table(report.table)


# DuckDB SQL stating the same result.
SHOP_RECOMMENDATION_FEED_SQL = """
WITH names AS (
  SELECT product_id, regexp_replace(regexp_replace(nfc_normalize(product_name), '^[\\s\\x{85}\\p{Z}]+|[\\s\\x{85}\\p{Z}]+$', '', 'g'),
                                    '[\\s\\x{85}\\p{Z}]+', ' ', 'g') AS name FROM products),
merged AS (SELECT product_id, min(product_id) OVER (PARTITION BY lower(name)) AS p FROM names),
newest AS (SELECT order_id, arg_max(status, updated_at) AS status FROM order_headers GROUP BY 1),
items AS (SELECT DISTINCT order_id, p FROM order_lines JOIN merged USING (product_id) JOIN newest USING (order_id)
          WHERE status = 'completed'),
c AS (SELECT a.p AS p, b.p AS q, count(*) AS count FROM items a JOIN items b USING (order_id) WHERE a.p <> b.p GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY count DESC, q) AS rank FROM c)
SELECT p AS product_id, CAST(rank AS INTEGER) AS rank, x.name AS product_name, q AS partner_id, y.name AS partner_name, count
FROM ranked JOIN names x ON x.product_id = p JOIN names y ON y.product_id = q WHERE rank <= 10
"""
