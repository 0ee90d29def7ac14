"""Per-product statistics and pair measures derived from them: association metrics,
Jaccard and cosine similarity, top partners, named and category-level pair counts.

Pair measures need each product's order count n(p).  That table has one row per product; it
is joined to the pair counts on product1 and on product2.  Adaptive execution broadcasts it
when its measured size is small; otherwise both joins shuffle, and a hot product's skewed
partition is split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import clean_name
from ..operators import pairs as P
from ..session import bounded_broadcast, stored
from ..sources import tables as T

# Largest per-product table broadcast to the pair rows.
PRODUCT_BROADCAST_ROWS = 5_000_000
TOP_PARTNERS = 10
TOP_PRODUCTS = 20
COMPLETIONS = 5
# Partners of each product that usually suffice to tell an order's best completions.
LISTED_PARTNERS = 40


def _purchases(spark: SparkSession, base: str) -> DataFrame:
    return T.order_lines(spark, base, "order_id", "product_id").where(F.col("product_id").isNotNull())


def product_stats(lines: DataFrame) -> DataFrame:
    """Per non-null product: distinct orders holding it and rows naming it."""
    return (lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.count(F.lit(1)).alias("line_count")))


def product_order_counts(spark: SparkSession, base: str) -> DataFrame:
    """For every product, orders containing it and rows naming it."""
    return product_stats(T.order_lines(spark, base, "order_id", "product_id"))


def with_product_orders(counts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add n1 and n2, the order counts of product1 and product2, to pair counts.

    The per-product table (one row per product) is materialised once and broadcast to both
    joins when its measured row count is within bounds; otherwise both joins shuffle.
    """
    n, _ = bounded_broadcast(orders.select("product_id", "order_count"), PRODUCT_BROADCAST_ROWS)
    return (counts
            .join(n.select(F.col("product_id").alias("product1"), F.col("order_count").alias("n1")),
                  "product1")
            .join(n.select(F.col("product_id").alias("product2"), F.col("order_count").alias("n2")),
                  "product2"))


def pair_association_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Support, confidence both ways and lift for every co-purchased pair (no threshold)."""
    lines = _purchases(spark, base)
    stats = product_stats(lines)
    total = lines.agg(F.count_distinct("order_id")).scalar()
    pairs = with_product_orders(P.pair_counts(lines), stats)
    c = F.col("count")
    return pairs.select(
        "product1", "product2", "count",
        (c / total).alias("support"),
        (c / F.col("n1")).alias("confidence_1_2"),
        (c / F.col("n2")).alias("confidence_2_1"),
        (c.cast("double") * total / (F.col("n1").cast("double") * F.col("n2"))).alias("lift"))


def product_jaccard_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Jaccard similarity of the order sets of every co-purchased pair."""
    lines = _purchases(spark, base)
    pairs = with_product_orders(P.pair_counts(lines), product_stats(lines))
    c = F.col("count")
    return pairs.select("product1", "product2", "count",
                        (c / (F.col("n1") + F.col("n2") - c)).alias("jaccard"))


def product_cosine_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Cosine similarity of the order sets of every co-purchased pair."""
    lines = _purchases(spark, base)
    pairs = with_product_orders(P.pair_counts(lines), product_stats(lines))
    c = F.col("count")
    return pairs.select("product1", "product2", "count",
                        (c / F.sqrt(F.col("n1").cast("double") * F.col("n2"))).alias("cosine"))


def both_directions(counts: DataFrame) -> DataFrame:
    """Pair counts as directed rows ``product_id -> partner_id`` in both directions."""
    return (counts.select(F.col("product1").alias("product_id"),
                          F.col("product2").alias("partner_id"), "count")
            .unionByName(counts.select(F.col("product2").alias("product_id"),
                                       F.col("product1").alias("partner_id"), "count")))


def top_per_key(df: DataFrame, key: str, order: list, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows per key in ``order``, ranked 1..n.

    A row-number filter over a window is planned with a group limit before the shuffle, so a
    key with very many rows sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_partners_per_product(spark: SparkSession, base: str) -> DataFrame:
    """For each product, its ten most frequent co-purchase partners."""
    directed = both_directions(P.pair_counts(_purchases(spark, base)))
    top = top_per_key(directed, "product_id", [F.col("count").desc(), F.col("partner_id")],
                      TOP_PARTNERS)
    return top.select("product_id", "rank", "partner_id", "count")


def top_products_by_lines(spark: SparkSession, base: str) -> DataFrame:
    """The twenty products on most order lines, with their share of all lines (nulls included)."""
    lines = T.order_lines(spark, base, "product_id")
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = (lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("line_count")))
    top = counts.orderBy(F.col("line_count").desc(), F.col("product_id")).limit(TOP_PRODUCTS)
    w = Window.orderBy(F.col("line_count").desc(), F.col("product_id"))
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "line_count",
                      (F.col("line_count") / total).alias("share"))


def product_reorder_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per product, its lines, the lines flagged as reorders, and their share."""
    lines = T.order_lines(spark, base, "product_id", "reordered").where(F.col("product_id").isNotNull())
    return (lines.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("reordered") == 1, 1)).alias("reordered_lines"))
            .withColumn("reorder_rate", F.col("reordered_lines") / F.col("lines")))


def pair_counts_named(spark: SparkSession, base: str) -> DataFrame:
    """Ranked pair counts with clean product names and aisle names (null when unknown)."""
    names = (T.products(spark, base, "product_id", "product_name", "aisle_id")
             .join(T.aisles(spark, base, "aisle_id", "aisle_name"), "aisle_id", "left")
             .select("product_id", clean_name("product_name").alias("name"), "aisle_name"))
    counts = P.pair_counts(_purchases(spark, base))
    named = (counts
             .join(names.select(F.col("product_id").alias("product1"), F.col("name").alias("name1"),
                                F.col("aisle_name").alias("aisle1")), "product1", "left")
             .join(names.select(F.col("product_id").alias("product2"), F.col("name").alias("name2"),
                                F.col("aisle_name").alias("aisle2")), "product2", "left"))
    return P.pair_ranking(named.select("product1", "product2", "count",
                                       "name1", "name2", "aisle1", "aisle2"))


def _category_items(spark: SparkSession, base: str, level: str) -> DataFrame:
    """(order_id, category) rows: each line's product mapped to its listed aisle or department."""
    cats = (T.products(spark, base, "product_id", "aisle_id")
            .join(T.aisles(spark, base, "aisle_id", "department_id"), "aisle_id")
            .select("product_id", F.col(level).alias("category")))
    return _purchases(spark, base).join(cats, "product_id").select("order_id", "category")


def aisle_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Orders holding products from each pair of different aisles."""
    counts = P.pair_counts(_category_items(spark, base, "aisle_id"), item="category")
    return counts.select(F.col("product1").cast("int").alias("aisle1"),
                         F.col("product2").cast("int").alias("aisle2"), "count")


def department_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Orders spanning each pair of different departments, with the departments' names."""
    counts = P.pair_counts(_category_items(spark, base, "department_id"), item="category")
    depts = T.aisles(spark, base, "department_id", "department_name").groupBy("department_id").agg(
        F.first("department_name").alias("department_name"))
    d1 = depts.select(F.col("department_id").alias("department1"),
                      F.col("department_name").alias("department_name1"))
    d2 = depts.select(F.col("department_id").alias("department2"),
                      F.col("department_name").alias("department_name2"))
    res = counts.select(F.col("product1").cast("int").alias("department1"),
                        F.col("product2").cast("int").alias("department2"), "count")
    return (res.join(d1, "department1", "left").join(d2, "department2", "left")
            .select("department1", "department2", "department_name1", "department_name2", "count"))


def _listed(partners: DataFrame, width: int) -> DataFrame:
    """The first ``width`` partners of each product, with ``rest``, the most that any later one counts.

    Each product also lists itself, without a count, which tells what a basket holds.
    """
    ranked = stored(top_per_key(partners, "product_id", [F.col("count").desc(), F.col("partner_id")], width + 1), "ranked-partners")
    rest = ranked.groupBy("product_id").agg(
        F.coalesce(F.max(F.when(F.col("rank") > width, F.col("count"))), F.lit(0)).alias("rest"))
    return (ranked.where(F.col("rank") <= width).join(rest, "product_id").select("product_id", "partner_id", "count", "rest")
            .unionByName(rest.select("product_id", F.col("product_id").alias("partner_id"),
                                     F.lit(None).cast("long").alias("count"), "rest")))


def completions(items: DataFrame, partners: DataFrame, most: int = COMPLETIONS, width: int = LISTED_PARTNERS) -> DataFrame:
    """For every order, the ``most`` products not in it most often bought with its products.

    ``items`` holds distinct ``order_id`` and ``product_id``, ``partners`` pair counts in both directions;
    both are read several times.  score(q) = sum over the basket's products p of c(p, q).  Popular products have very many
    partners, so only the first ``width`` of each product are added up at first.  What the others can
    add is bounded, which tells the few products that may be among the best; only those are scored in
    full.  Orders whose best products could still be unlisted are looked at again with longer lists.
    """
    order = Window.partitionBy("order_id")
    best = order.orderBy(F.col("seen").desc_nulls_last())
    baskets, scores = items, []
    while True:
        held = partners.join(baskets.select("product_id").distinct(), "product_id", "left_semi")
        lists, _ = bounded_broadcast(_listed(held, width), PRODUCT_BROADCAST_ROWS)
        own = F.col("count").isNull()
        # a listed partner takes several times the memory of a pair that is only counted
        dealt = P.dealt_by_pairs(baskets, ["order_id"], 4 * width * baskets.count())
        seen = (dealt.join(lists, "product_id").groupBy("order_id", "partner_id")
                .agg(F.max(own).alias("own"), F.sum("count").alias("seen"),
                     F.sum(F.when(~own, F.col("rest"))).alias("known"), F.sum(F.when(own, F.col("rest"))).alias("rest"))
                .withColumn("seen", F.when(~F.col("own"), F.col("seen")))
                .withColumn("place", F.row_number().over(best))
                .withColumn("least", F.coalesce(F.max(F.when(F.col("place") == most, F.col("seen"))).over(order), F.lit(0)))
                .withColumn("rest", F.coalesce(F.sum("rest").over(order), F.lit(0)))
                .withColumn("open", (F.col("rest") > 0) & (F.col("rest") >= F.col("least"))))
        # an open order is one row here: its first
        found = stored(seen.where("open and place = 1 or not open and not own and seen + rest - known >= least")
                       .select("order_id", "partner_id", "seen", "open", (F.col("rest") == F.col("known")).alias("full")), "completions")
        scores.append(found.where("not open and full").select("order_id", F.col("partner_id").alias("product_id"), F.col("seen").alias("score")))
        scores.append(found.where("not open and not full").select("order_id", "partner_id").join(items, "order_id")
                      .join(partners, ["product_id", "partner_id"])
                      .groupBy("order_id", F.col("partner_id").alias("product_id")).agg(F.sum("count").alias("score")))
        again = found.where("open").select("order_id")
        if again.isEmpty():
            break
        baskets, width = stored(baskets.join(again, "order_id", "left_semi"), "open-baskets"), 8 * width
    top = top_per_key(reduce(DataFrame.unionByName, scores), "order_id", [F.col("score").desc(), F.col("product_id")], most)
    return top.select("order_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def basket_completion_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """For every order, the five products not in it most often bought with its products."""
    lines = _purchases(spark, base)
    return completions(stored(lines.select("order_id", "product_id").distinct(), "baskets"),
                       stored(both_directions(P.pair_counts(lines)), "partners"))


# DuckDB SQL stating the same results, used by the tests as an independent check.
_ITEMS = """items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
counts AS (SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS count
           FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
           GROUP BY 1, 2),
n AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1)"""

PRODUCT_ORDER_COUNTS_SQL = """
SELECT product_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count
FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id
"""

PAIR_ASSOCIATION_METRICS_SQL = "WITH " + _ITEMS + """,
total AS (SELECT count(DISTINCT order_id) AS total FROM items)
SELECT product1, product2, count, count / total AS support, count / n1.n AS confidence_1_2,
       count / n2.n AS confidence_2_1, count * total / (n1.n * n2.n) AS lift
FROM counts JOIN n n1 ON n1.product_id = product1 JOIN n n2 ON n2.product_id = product2, total
"""

PRODUCT_JACCARD_SIMILARITY_SQL = "WITH " + _ITEMS + """
SELECT product1, product2, count, count / (n1.n + n2.n - count) AS jaccard
FROM counts JOIN n n1 ON n1.product_id = product1 JOIN n n2 ON n2.product_id = product2
"""

PRODUCT_COSINE_SIMILARITY_SQL = "WITH " + _ITEMS + """
SELECT product1, product2, count, count / sqrt(n1.n * n2.n) AS cosine
FROM counts JOIN n n1 ON n1.product_id = product1 JOIN n n2 ON n2.product_id = product2
"""

TOP_PARTNERS_PER_PRODUCT_SQL = "WITH " + _ITEMS + """,
d AS (SELECT product1 AS product_id, product2 AS partner_id, count FROM counts
      UNION ALL SELECT product2, product1, count FROM counts)
SELECT product_id, CAST(rank AS INTEGER) AS rank, partner_id, count FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY count DESC, partner_id) AS rank FROM d)
WHERE rank <= 10
"""

TOP_PRODUCTS_BY_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, product_id) AS INTEGER) AS rank,
       product_id, line_count, line_count / (SELECT count(*) FROM order_lines) AS share
FROM (SELECT product_id, count(*) AS line_count FROM order_lines
      WHERE product_id IS NOT NULL GROUP BY 1)
ORDER BY line_count DESC, product_id LIMIT 20
"""

PRODUCT_REORDER_RATE_SQL = """
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE reordered = 1) AS reordered_lines,
       (count(*) FILTER (WHERE reordered = 1)) / count(*) AS reorder_rate
FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1
"""

_NAMES = """names AS (
  SELECT p.product_id,
         regexp_replace(trim(nfc_normalize(p.product_name), ' ' || chr(9) || chr(10) || chr(13) || chr(160)),
                        '[\\s\\xa0]+', ' ', 'g') AS name, a.aisle_name
  FROM products p LEFT JOIN aisles a USING (aisle_id))"""

PAIR_COUNTS_NAMED_SQL = "WITH " + _ITEMS + ", " + _NAMES + """
SELECT product1, product2, count, n1.name AS name1, n2.name AS name2, n1.aisle_name AS aisle1,
       n2.aisle_name AS aisle2
FROM counts LEFT JOIN names n1 ON n1.product_id = product1 LEFT JOIN names n2 ON n2.product_id = product2
ORDER BY count DESC, product1, product2
"""

AISLE_PAIR_COUNTS_SQL = """
WITH cats AS (SELECT DISTINCT l.order_id, a.aisle_id AS c FROM order_lines l
              JOIN products p USING (product_id) JOIN aisles a ON a.aisle_id = p.aisle_id)
SELECT x.c AS aisle1, y.c AS aisle2, count(*) AS count
FROM cats x JOIN cats y ON x.order_id = y.order_id AND x.c < y.c GROUP BY 1, 2
"""

DEPARTMENT_PAIR_COUNTS_SQL = """
WITH cats AS (SELECT DISTINCT l.order_id, a.department_id AS c FROM order_lines l
              JOIN products p USING (product_id) JOIN aisles a ON a.aisle_id = p.aisle_id),
names AS (SELECT department_id, any_value(department_name) AS name FROM aisles GROUP BY 1)
SELECT x.c AS department1, y.c AS department2, n1.name AS department_name1,
       n2.name AS department_name2, count(*) AS count
FROM cats x JOIN cats y ON x.order_id = y.order_id AND x.c < y.c
JOIN names n1 ON n1.department_id = x.c JOIN names n2 ON n2.department_id = y.c
GROUP BY 1, 2, 3, 4
"""

BASKET_COMPLETION_RECOMMENDATIONS_SQL = "WITH " + _ITEMS + """,
d AS (SELECT product1 AS p, product2 AS q, count FROM counts
      UNION ALL SELECT product2, product1, count FROM counts),
scores AS (SELECT i.order_id, d.q AS product_id, sum(d.count) AS score
           FROM items i JOIN d ON d.p = i.product_id
           WHERE NOT EXISTS (SELECT 1 FROM items j WHERE j.order_id = i.order_id AND j.product_id = d.q)
           GROUP BY 1, 2)
SELECT order_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(score AS BIGINT) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY score DESC, product_id) AS rank FROM scores)
WHERE rank <= 5
"""


def pair_lift_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Lift of co-purchased pairs over all baskets, and over the baskets that hold both departments.

    The second tells true affinity from the popularity of the departments.  Pairs of products
    without a department are left out.
    """
    lines = _purchases(spark, base)
    homes = (T.products(spark, base, "product_id", "aisle_id")
             .join(T.aisles(spark, base, "aisle_id", "department_id"), "aisle_id")
             .where("department_id is not null").select("product_id", "department_id").distinct())
    total = lines.agg(F.count_distinct("order_id")).scalar()
    held = lines.distinct().join(homes, "product_id")
    visits = held.select("order_id", "department_id").distinct()
    # orders holding a product and anything of a department; an order has few departments
    beside = (held.join(visits.withColumnRenamed("department_id", "other"), "order_id")
              .groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("orders")))
    both = (visits.withColumnRenamed("department_id", "department1")
            .join(visits.withColumnRenamed("department_id", "department2"), "order_id")
            .groupBy("department1", "department2").agg(F.count(F.lit(1)).alias("_d")))
    pairs = with_product_orders(P.pair_counts(lines), product_stats(lines))
    homes, _ = bounded_broadcast(homes, PRODUCT_BROADCAST_ROWS)  # or all pairs would be shuffled twice more
    for i in ("1", "2"):
        pairs = pairs.join(homes.select(F.col("product_id").alias("product" + i),
                                        F.col("department_id").alias("department" + i)), "product" + i)
    for i, other in (("1", "department2"), ("2", "department1")):
        pairs = pairs.join(beside.select(F.col("product_id").alias("product" + i), F.col("other").alias(other),
                                         F.col("orders").alias("_h" + i)), ["product" + i, other])
    c = F.col("count").cast("double")
    return (pairs.join(both, ["department1", "department2"])
            .select("product1", "product2", "department1", "department2", "count",
                    (c * total / (F.col("n1").cast("double") * F.col("n2"))).alias("lift"),
                    (c * F.col("_d") / (F.col("_h1").cast("double") * F.col("_h2"))).alias("department_lift")))


PAIR_LIFT_BY_DEPARTMENT_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
h AS (SELECT DISTINCT product_id, department_id AS d FROM products JOIN aisles USING (aisle_id)
      WHERE department_id IS NOT NULL),
bd AS (SELECT order_id, product_id, d FROM b JOIN h USING (product_id)),
v AS (SELECT DISTINCT order_id, d FROM bd),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
near AS (SELECT product_id, v.d, count(*) AS n FROM bd JOIN v USING (order_id) GROUP BY 1, 2),
dd AS (SELECT x.d AS d1, y.d AS d2, count(*) AS n FROM v x JOIN v y USING (order_id) GROUP BY 1, 2),
p AS (SELECT x.product_id AS p1, y.product_id AS p2, x.d AS d1, y.d AS d2, count(*) AS c
      FROM bd x JOIN bd y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2, 3, 4)
SELECT p1 AS product1, p2 AS product2, p.d1 AS department1, p.d2 AS department2, c AS count,
       c::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (n1.n::DOUBLE * n2.n) AS lift,
       c::DOUBLE * dd.n / (h1.n::DOUBLE * h2.n) AS department_lift
FROM p JOIN n n1 ON n1.product_id = p1 JOIN n n2 ON n2.product_id = p2
JOIN near h1 ON h1.product_id = p1 AND h1.d = p.d2 JOIN near h2 ON h2.product_id = p2 AND h2.d = p.d1
JOIN dd ON dd.d1 = p.d1 AND dd.d2 = p.d2
"""
