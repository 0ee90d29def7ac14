"""Approximate and sampled jobs: distinct counts, quantiles, sampled and sketched pair counts,
heavy-hitter pairs and MinHash similarity.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), merged in partial and
final aggregations.  Pair summaries are in ``operators.sketches``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import baskets as B
from ..operators import pairs as P
from ..operators import sketches as S
from ..sources import tables as T
from .variants import order_facts

# HyperLogLog precision: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99, 0.999)
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.1
# Count-min sketch: overestimate at most 0.001 of all pair occurrences for 99% of pairs.
SKETCH_EPSILON = 0.001
SKETCH_FAILURE = 0.01
TOP_PAIRS = 100
# Misra-Gries counters; the error bound is total / (counters + 1).
HEAVY_HITTER_COUNTERS = 4096
# MinHash: bands of rows; pairs agreeing on every row of some band become candidates.
MINHASH_BANDS = 40
MINHASH_ROWS = 3
MINHASH_THRESHOLD = 0.5
MINHASH_MIN_ORDERS = 5


def _lines_with_headers(spark: SparkSession, base: str, *attrs: str) -> DataFrame:
    lines = T.order_lines(spark, base, "order_id", "product_id").where(F.col("product_id").isNotNull())
    return lines.join(order_facts(spark, base).select("order_id", *attrs), "order_id")


def _approx_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_distinct_products_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct products ordered per day of the order time."""
    lines = _lines_with_headers(spark, base, "order_ts")
    return (lines.groupBy(F.to_date("order_ts").alias("day"))
            .agg(_approx_distinct("product_id").alias("est_products")))


def approx_distinct_shoppers_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct shoppers per product (exact for small counts)."""
    lines = _lines_with_headers(spark, base, "shopper_id")
    return lines.groupBy("product_id").agg(_approx_distinct("shopper_id").alias("est_shoppers"))


def approx_basket_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of distinct basket size (empty baskets count as size 0)."""
    sizes = B.basket_sizes(T.order_lines(spark, base, "order_id", "product_id"))
    qs = F.percentile_approx("basket_size", list(QUANTILES), QUANTILE_ACCURACY)
    row = sizes.agg(qs.alias("v"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("s"))
    return (row.select(F.explode(zipped).alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.s").cast("int").alias("size_q")))


def sampled_pair_counts(spark: SparkSession, base: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Pair counts over a hash sample of whole orders, scaled up by 1 / fraction."""
    lines = S.sample_keys(T.order_lines(spark, base, "order_id", "product_id"), "order_id", fraction)
    counts = P.pair_counts(lines)
    return counts.select("product1", "product2", F.col("count").alias("sampled"),
                         F.round(F.col("count") / fraction).cast("long").alias("est_count"))


def approx_pair_counts_sketch(spark: SparkSession, base: str) -> DataFrame:
    """Every co-purchased pair with its count-min estimate (never below the true count)."""
    pairs = P.expand_pairs(T.order_lines(spark, base, "order_id", "product_id")).select(
        "product1", "product2")
    width, depth = S.count_min_width(SKETCH_EPSILON, SKETCH_FAILURE)
    sketch = S.count_min_sketch(pairs, width, depth)
    keys = pairs.distinct()
    return S.count_min_estimate(keys, sketch, width, depth)


def approx_top_pairs(spark: SparkSession, base: str, n: int = TOP_PAIRS) -> DataFrame:
    """The ``n`` most co-purchased pairs from a bounded Misra-Gries summary of pair rows."""
    pairs = P.expand_pairs(T.order_lines(spark, base, "order_id", "product_id"))
    summary = S.misra_gries(pairs, HEAVY_HITTER_COUNTERS)
    return (summary.orderBy(F.col("est_count").desc(), "product1", "product2").limit(n)
            .select("product1", "product2", "est_count"))


def minhash_similar_products(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products whose order sets have Jaccard similarity of at least one half.

    MinHash signatures (one aggregation) are cut into bands; products agreeing on a whole
    band become candidates, expanded per band bucket by the skew-safe pair expansion.  Each
    candidate's similarity is then computed exactly from the order sets of its less-ordered
    product, so the reported value carries no estimation error.
    """
    items = (T.order_lines(spark, base, "order_id", "product_id")
             .where(F.col("product_id").isNotNull()).distinct())
    sizes = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    kept = items.join(sizes.where(F.col("n") >= MINHASH_MIN_ORDERS), "product_id", "left_semi")
    num = MINHASH_BANDS * MINHASH_ROWS
    sigs = S.minhash_signatures(kept, "product_id", "order_id", num)
    bands = F.array(*[F.xxhash64(*[F.col(f"h{b * MINHASH_ROWS + r}") for r in range(MINHASH_ROWS)])
                      for b in range(MINHASH_BANDS)])
    buckets = sigs.select("product_id", F.posexplode(bands).alias("band", "bucket"))
    cands = P.expand_pairs(buckets, ["band", "bucket"]).select("product1", "product2").distinct()
    cands = (cands.join(sizes.select(F.col("product_id").alias("product1"), F.col("n").alias("n1")), "product1")
             .join(sizes.select(F.col("product_id").alias("product2"), F.col("n").alias("n2")), "product2"))
    # probe from the product with fewer orders
    probe = cands.select("product1", "product2", "n1", "n2",
                         F.when(F.col("n1") <= F.col("n2"), F.col("product1")).otherwise(F.col("product2")).alias("_small"),
                         F.when(F.col("n1") <= F.col("n2"), F.col("product2")).otherwise(F.col("product1")).alias("_large"))
    small_orders = probe.join(items.select(F.col("product_id").alias("_small"), "order_id"), "_small")
    shared = small_orders.join(items.select(F.col("product_id").alias("_large"), "order_id"),
                               ["_large", "order_id"], "left_semi")
    inter = shared.groupBy("product1", "product2", "n1", "n2").agg(F.count(F.lit(1)).alias("c"))
    jac = F.col("c") / (F.col("n1") + F.col("n2") - F.col("c"))
    return (inter.select("product1", "product2", jac.alias("est_jaccard"))
            .where(F.col("est_jaccard") >= MINHASH_THRESHOLD))
