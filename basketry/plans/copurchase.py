"""The co-purchase jobs over the ``order_lines`` table: baskets, pairs, counts, rankings, exports.

Every function takes the session and the folder holding the tables (``base``) and returns a
DataFrame.  Purchases are ``order_lines(order_id, product_id)``: a row with a null product
adds nothing to a basket; every other row counts, whatever its order's status, however often
it repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import baskets as B
from ..operators import pairs as P
from ..session import output_dir
from ..sources import tables as T
from ..sources.csv_sink import read_csv, write_ordered_csv_parts, write_single_csv

PAIR_COUNT_SCHEMA = "product1 BIGINT, product2 BIGINT, count BIGINT"


def _purchases(spark: SparkSession, base: str) -> DataFrame:
    return T.order_lines(spark, base, "order_id", "product_id")


def pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """For every unordered pair of distinct products, the number of orders holding both."""
    return P.pair_counts(_purchases(spark, base))


def order_baskets(spark: SparkSession, base: str) -> DataFrame:
    """Each order's distinct basket: sorted set of its products, and its size."""
    return B.distinct_baskets(_purchases(spark, base))


def order_baskets_with_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Each order's products as a sorted list keeping repeats, and its row count."""
    return B.basket_collect(_purchases(spark, base))


def basket_pair_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per order and unordered pair of distinct products in it; nothing capped."""
    return P.expand_pairs(_purchases(spark, base))


def pair_ranking(spark: SparkSession, base: str) -> DataFrame:
    """All pairs by count descending, then product1, then product2."""
    return P.pair_ranking(pair_counts(spark, base))


def pair_result_table(spark: SparkSession, base: str) -> DataFrame:
    """Pair counts as the classic result table: ``product1, product2, count``, all 32-bit.

    The casts are checked (ANSI mode), so an id or count beyond 32 bits raises.
    """
    return P.pair_result_table(pair_counts(spark, base), id_type="int", count_type="int")


def purchase_record_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of purchase rows read, before any de-duplication."""
    return T.order_lines(spark, base, "order_id").agg(F.count(F.lit(1)).alias("record_count"))


def record_vs_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows against distinct rows, (order, product) pairs, orders and products, in one row.

    Distinct rows treat null as equal to null (a struct of all columns is never null).
    """
    lines = T.order_lines(spark, base)
    has_product = F.col("product_id").isNotNull()
    return lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*lines.columns)).alias("distinct_rows"),
        F.count(F.when(~has_product, F.lit(1))).alias("null_product_rows"),
        F.count_distinct(F.when(has_product, F.struct("order_id", "product_id")))
        .alias("distinct_order_products"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_id").alias("products"),
    )


@dataclass
class TableJobReport:
    """What the table job wrote and how many input rows it read."""

    path: str
    record_count: int


def run_table_job(lines: DataFrame, path: str) -> TableJobReport:
    """Count orders per product pair, rank the pairs and write them as a Parquet table.

    The table ``product1, product2, count, rank`` replaces whatever ``path`` held.  The
    record count (all input rows, repeats included) is taken after the write, as a separate
    job.
    """
    ranked = P.with_pair_rank(P.pair_counts(lines))
    ranked.write.mode("overwrite").parquet(path)
    return TableJobReport(path, lines.count())


def copurchase_table_job(spark: SparkSession, base: str) -> DataFrame:
    """The table job on ``order_lines``; returns the written table."""
    path = output_dir(spark, "copurchase-table")
    run_table_job(_purchases(spark, base), path)
    return spark.read.parquet(path)


def pair_export_single_csv(spark: SparkSession, base: str) -> DataFrame:
    """Pair counts written as exactly one ranked CSV file with a header, then read back."""
    path = output_dir(spark, "pairs-csv")
    write_single_csv(pair_counts(spark, base), path, P.rank_order())
    return read_csv(spark, path, PAIR_COUNT_SCHEMA)


def pair_export_partitioned(spark: SparkSession, base: str) -> DataFrame:
    """Ranked pair counts written as ordered CSV part files with headers, then read back."""
    path = output_dir(spark, "pairs-csv-parts")
    write_ordered_csv_parts(pair_counts(spark, base), path, P.rank_order())
    return read_csv(spark, path, PAIR_COUNT_SCHEMA)


# DuckDB SQL stating the same results, used by the tests as an independent check.
PAIR_COUNTS_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

ORDER_BASKETS_SQL = """
SELECT order_id,
       coalesce(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []) AS products,
       CAST(count(DISTINCT product_id) AS INTEGER) AS basket_size
FROM order_lines GROUP BY order_id
"""

ORDER_BASKETS_WITH_REPEATS_SQL = """
SELECT order_id,
       coalesce(list_sort(list(product_id) FILTER (WHERE product_id IS NOT NULL)), []) AS products,
       count(*) AS line_count
FROM order_lines GROUP BY order_id
"""

BASKET_PAIR_ROWS_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
SELECT a.order_id, a.product_id AS product1, b.product_id AS product2
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
"""

PAIR_RESULT_TABLE_SQL = """
SELECT CAST(product1 AS INTEGER) AS product1, CAST(product2 AS INTEGER) AS product2,
       CAST(count AS INTEGER) AS count FROM (""" + PAIR_COUNTS_SQL + """)
"""

PAIR_RANKING_SQL = PAIR_COUNTS_SQL + " ORDER BY count DESC, product1, product2"

PURCHASE_RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM order_lines"

RECORD_VS_DISTINCT_COUNTS_SQL = """
SELECT (SELECT count(*) FROM order_lines) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows,
       (SELECT count(*) FROM order_lines WHERE product_id IS NULL) AS null_product_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM order_lines
                              WHERE product_id IS NOT NULL)) AS distinct_order_products,
       (SELECT count(DISTINCT order_id) FROM order_lines) AS orders,
       (SELECT count(DISTINCT product_id) FROM order_lines) AS products
"""

COPURCHASE_TABLE_JOB_SQL = """
SELECT *, row_number() OVER (ORDER BY count DESC, product1, product2) AS rank
FROM (""" + PAIR_COUNTS_SQL + """)
"""
