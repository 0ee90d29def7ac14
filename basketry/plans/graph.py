"""The product co-purchase graph: connected components, PageRank and communities.

Nodes are products, and an edge joins two products bought in the same orders, weighted by
the number of such orders.  All three jobs iterate DataFrame joins and aggregations over the
edge list.  Every few rounds the working table is checkpointed, which cuts the growing
lineage and makes the job restartable from that point after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pairs as P
from ..session import bounded_broadcast, materialize, stored
from ..sources import tables as T

MIN_EDGE_ORDERS = 5
DAMPING = 0.85
# PageRank stops when no score changes by more than this fraction in a round.
PAGERANK_TOLERANCE = 1e-7
MAX_ROUNDS = 200
CHECK_EVERY = 5
# Up to so many products, their scores are broadcast to the edges instead of shuffling these.
BROADCAST_NODES = 5_000_000
COMMUNITY_ROUNDS = 10
COMMUNITY_MIN_ORDERS = 3
COMMUNITY_MIN_LIFT = 2.0


def _counts(spark: SparkSession, base: str) -> DataFrame:
    return P.pair_counts(T.order_lines(spark, base, "order_id", "product_id"))


def directed(edges: DataFrame) -> DataFrame:
    """Undirected weighted edges ``(product1, product2, count)`` as ``src -> dst`` both ways."""
    return (edges.select(F.col("product1").alias("src"), F.col("product2").alias("dst"), "count")
            .unionByName(edges.select(F.col("product2").alias("src"), F.col("product1").alias("dst"), "count")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` with component = the smallest node id of the node's component.

    Each round every node takes the smallest label among itself and its neighbours; then
    every node jumps to its label's label (pointer jumping), which shortens long chains.
    Rounds repeat until no label changes.
    """
    links = materialize(directed(edges).select("src", "dst"))
    labels = materialize(links.select(F.col("src").alias("node")).distinct()
                         .withColumn("label", F.col("node")))
    for i in range(MAX_ROUNDS):
        seen = (links.join(labels.withColumnRenamed("node", "src").withColumnRenamed("label", "l"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.min("l").alias("l")))
        stepped = (labels.join(seen, "node", "left")
                   .select("node", F.least("label", F.coalesce("l", "label")).alias("label")))
        jumped = (stepped.alias("a").join(stepped.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        jumped = materialize(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if not changed:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components have not settled after {MAX_ROUNDS} rounds")


def product_graph_components(spark: SparkSession, base: str,
                             min_orders: int = MIN_EDGE_ORDERS) -> DataFrame:
    """Connected groups of products linked by pairs bought together in ``min_orders`` orders."""
    edges = _counts(spark, base).where(F.col("count") >= min_orders)
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("product_id"), "component", "component_size"))


def pagerank(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Weighted PageRank ``(node, score)``; scores are positive and sum to 1.

    A walker moves from p to q with probability w(p, q) / sum of p's weights, and with
    probability 1 - damping jumps to a uniformly chosen node.  Every node has an edge, so
    no probability mass is lost.

    The edges are written once and stay where they are.  Each round sends them the scores, one row
    per node, adds up what flows to a node per task, and writes the new scores.
    """
    links = directed(stored(edges, "edges"))
    ranks = stored(links.groupBy(F.col("src").alias("node")).agg(F.sum("count").alias("weight")), "weights")
    n = ranks.count()
    if not n:
        return ranks.select("node", F.lit(0.0).alias("score"))
    ranks = ranks.withColumn("score", F.lit(1.0 / n))
    teleport = (1.0 - damping) / n
    for _ in range(MAX_ROUNDS):
        share, _ = bounded_broadcast(ranks.select(F.col("node").alias("src"), (F.col("score") / F.col("weight")).alias("share")),
                                     BROADCAST_NODES)
        flow = (links.join(share, "src").groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("count") * F.col("share")).alias("flow")))
        new = stored(ranks.withColumnRenamed("score", "old").join(flow, "node").select(
            "node", "weight", "old", (F.lit(teleport) + F.lit(damping) * F.col("flow")).alias("score")), "scores")
        delta = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0]
        ranks = new.drop("old")
        if delta < PAGERANK_TOLERANCE:
            return ranks.drop("weight")
    raise RuntimeError(f"scores have not settled after {MAX_ROUNDS} rounds")


def product_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Products ranked by centrality in the weighted co-purchase graph."""
    return pagerank(_counts(spark, base)).select(F.col("node").alias("product_id"), "score")


def label_propagation(edges: DataFrame, rounds: int = COMMUNITY_ROUNDS) -> DataFrame:
    """Weighted label propagation ``(node, community)``.

    Every round each node takes the label with the largest total edge weight among its
    neighbours (its own label counts with the weight of its heaviest edge; ties go to the
    smallest label).  Dense groups of co-purchased products end up sharing a label.
    """
    links = materialize(directed(edges))
    own = links.groupBy("src").agg(F.max("count").alias("count"))
    labels = own.select(F.col("src").alias("node"), F.col("src").alias("label"))
    for i in range(rounds):
        votes = (links.join(labels.withColumnRenamed("node", "src"), "src")
                 .select(F.col("dst").alias("node"), "label", "count")
                 .unionByName(own.join(labels.withColumnRenamed("node", "src"), "src")
                              .select(F.col("src").alias("node"), "label", "count")))
        tally = votes.groupBy("node", "label").agg(F.sum("count").alias("w"))
        # the heaviest label, smallest on ties, by a partial-aggregating max of (w, -label)
        top = tally.groupBy("node").agg(F.max(F.struct("w", (-F.col("label")).alias("nl"))).alias("_t"))
        labels = top.select("node", (-F.col("_t.nl")).alias("label"))
        if i % CHECK_EVERY == CHECK_EVERY - 1:
            labels = materialize(labels)
    return labels.withColumnRenamed("label", "community")


def product_communities(spark: SparkSession, base: str, min_orders: int = COMMUNITY_MIN_ORDERS,
                        min_lift: float = COMMUNITY_MIN_LIFT) -> DataFrame:
    """Communities of products bought together far more among themselves than with others,
    with each community's size.

    Edges are pairs seen in at least ``min_orders`` orders whose lift (observed over expected
    co-occurrence) is at least ``min_lift``; an edge's weight is its lift, so a product that
    is in every basket does not pull all products into one community.
    """
    lines = T.order_lines(spark, base, "order_id", "product_id").where(F.col("product_id").isNotNull())
    counts = P.pair_counts(lines)
    orders = (lines.select("order_id", "product_id").distinct().groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("n")))
    total = lines.agg(F.count_distinct("order_id")).scalar()
    lifted = (counts
              .join(orders.select(F.col("product_id").alias("product1"), F.col("n").alias("n1")), "product1")
              .join(orders.select(F.col("product_id").alias("product2"), F.col("n").alias("n2")), "product2")
              .withColumn("lift", F.col("count").cast("double") / F.col("n1") * total / F.col("n2")))
    edges = (lifted.where((F.col("count") >= min_orders) & (F.col("lift") >= min_lift))
             .select("product1", "product2", F.col("lift").alias("count")))
    # products without such an edge are communities of their own
    comms = (orders.select(F.col("product_id").alias("node")).join(label_propagation(edges), "node", "left")
             .withColumn("community", F.coalesce("community", "node")))
    sizes = comms.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return (comms.join(sizes, "community")
            .select(F.col("node").alias("product_id"), "community", "community_size"))
