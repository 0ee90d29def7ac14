"""Connected components of a table of links, by repeated contraction.

Each round every node moves to the neighbour with the lowest random rank (or stays), and the
links are rewritten between the nodes moved to.  Random ranks shrink long chains as fast as
dense groups, so the links run out after a number of rounds that grows with the logarithm of
the largest component.  All rounds are joins and aggregations with map-side combining; a hot
node's links never have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    The component is the smallest node reachable, itself included.  Links with a null end and
    links of a node to itself join nothing.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    moves = []
    rank = lambda c: F.struct(F.xxhash64(F.lit(len(moves)), c).alias("rank"), F.col(c).alias("node"))
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stored(ends.groupBy("a").agg(F.min(rank("b")).alias("near"))
                      .select(F.col("a").alias("node"), F.least("near", rank("a"))["node"].alias("to")), "moves")
        moves.append(move)
        links = stored(links.join(move.select(F.col("node").alias("a"), F.col("to").alias("p")), "a")
                       .join(move.select(F.col("node").alias("b"), F.col("to").alias("q")), "b")
                       .where("p <> q").select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"))
                       .distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # follow the moves from the last round back to the first
    found = moves[-1]
    for move in reversed(moves[:-1]):
        found = (move.join(found.select(F.col("node").alias("to"), F.col("to").alias("end")), "to", "left")
                 .select("node", F.coalesce("end", "to").alias("to")))
    least = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(least, "to").select("node", "component")
