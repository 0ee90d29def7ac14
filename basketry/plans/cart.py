"""Jobs over the cart event stream read as a table: cart-add pairs, abandonment and funnel.

Redelivered events are collapsed first (one row per event_id, earliest arrival).  Event types
are compared without case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pairs as P
from ..sources import tables as T
from .quality import EVENT_COLUMNS, dedup_events

VIEW = "view"
ADD = "add_to_cart"
REMOVE = "remove_from_cart"
CHECKOUT = "checkout"


def events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cart events with a lower-cased ``event_type``."""
    return (dedup_events(T.cart_events(spark, base, *EVENT_COLUMNS))
            .withColumn("event_type", F.lower("event_type")))


def cart_add_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Sessions whose added products include both products of a pair."""
    adds = events(spark, base).where(F.col("event_type") == ADD)
    counts = P.pair_counts(adds, "session_id")
    return counts.withColumnRenamed("count", "sessions")


def cart_abandonment_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Per product: sessions it was added in, those without a checkout, and their share."""
    ev = events(spark, base)
    checked_out = (ev.where(F.col("event_type") == CHECKOUT).select("session_id").distinct()
                   .withColumn("_checked_out", F.lit(True)))
    added = (ev.where((F.col("event_type") == ADD) & F.col("product_id").isNotNull())
             .select("product_id", "session_id").distinct())
    flagged = added.join(checked_out, "session_id", "left")
    return (flagged.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("added_sessions"),
                 F.count(F.when(F.col("_checked_out").isNull(), 1)).alias("abandoned_sessions"))
            .withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("added_sessions")))


def product_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per product: views, cart adds and removals, and sessions with a view."""
    ev = events(spark, base).where(F.col("product_id").isNotNull())
    t = F.col("event_type")
    return ev.groupBy("product_id").agg(
        F.count(F.when(t == VIEW, 1)).alias("views"),
        F.count(F.when(t == ADD, 1)).alias("adds"),
        F.count(F.when(t == REMOVE, 1)).alias("removes"),
        F.count_distinct(F.when(t == VIEW, F.col("session_id"))).alias("view_sessions"))


# DuckDB SQL stating the same results, used by the tests as an independent check.
_EVENTS = """ev AS (SELECT event_id, session_id, product_id, lower(event_type) AS event_type FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, session_id, shopper_id,
    event_type NULLS FIRST, product_id NULLS FIRST, order_id NULLS FIRST, event_ts) AS rn
  FROM cart_events) WHERE rn = 1)"""

CART_ADD_PAIRS_SQL = "WITH " + _EVENTS + """,
a AS (SELECT DISTINCT session_id, product_id FROM ev WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL)
SELECT x.product_id AS product1, y.product_id AS product2, count(*) AS sessions
FROM a x JOIN a y ON x.session_id = y.session_id AND x.product_id < y.product_id GROUP BY 1, 2
"""

CART_ABANDONMENT_BY_PRODUCT_SQL = "WITH " + _EVENTS + """,
a AS (SELECT DISTINCT product_id, session_id FROM ev WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL),
c AS (SELECT DISTINCT session_id FROM ev WHERE event_type = 'checkout')
SELECT product_id, count(*) AS added_sessions,
       count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM c)) AS abandoned_sessions,
       (count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM c))) / count(*) AS abandonment_rate
FROM a GROUP BY 1
"""

PRODUCT_FUNNEL_SQL = "WITH " + _EVENTS + """
SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'view') AS view_sessions
FROM ev WHERE product_id IS NOT NULL GROUP BY 1
"""
