"""Bounded-memory summaries of pair streams: count-min sketch, Misra-Gries heavy hitters,
hash sampling of baskets and MinHash signatures.

All of them are mergeable: each task summarises its own rows, and the summaries are combined
with an ordinary aggregation, so nothing is gathered whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^63 as a double, to map a non-negative 63-bit hash onto [0, 1).
_TWO_63 = float(2 ** 63)


def unit_hash(*cols: Column | str, seed: int = 42) -> Column:
    """A pseudo-random number in [0, 1) per value of ``cols``, the same on every run."""
    h = F.xxhash64(*cols, F.lit(seed))
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / _TWO_63


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose key is kept; each key is kept independently with probability ``fraction``.

    A key's decision comes from a hash of the key, so all rows of a basket stay together and
    no per-key table or join is needed.
    """
    return df.where(unit_hash(key, seed=seed) < F.lit(fraction))


def count_min_width(epsilon: float, failure: float) -> tuple[int, int]:
    """Width and depth of a count-min sketch overestimating by at most ``epsilon`` times the
    total with probability ``1 - failure`` per query."""
    return int(math.ceil(math.e / epsilon)), int(math.ceil(math.log(1.0 / failure)))


def _cell(p1: str, p2: str, row: Column, width: int) -> Column:
    return F.pmod(F.xxhash64(F.col(p1), F.col(p2), row), F.lit(width))


def count_min_sketch(pairs: DataFrame, width: int, depth: int,
                     p1: str = "product1", p2: str = "product2") -> DataFrame:
    """The sketch as a table ``(row, cell, total)`` of at most ``width * depth`` rows."""
    rows = pairs.select(p1, p2, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return (rows.select("row", _cell(p1, p2, F.col("row"), width).alias("cell"))
            .groupBy("row", "cell").agg(F.count(F.lit(1)).alias("total")))


def count_min_estimate(keys: DataFrame, sketch: DataFrame, width: int, depth: int,
                       p1: str = "product1", p2: str = "product2") -> DataFrame:
    """Each key's estimate: the smallest of its ``depth`` cells; never below the true count.

    The sketch has ``width * depth`` rows, a size fixed by its parameters, so it is broadcast.
    The keys stay partitioned as they come (by pair), so the final minimum needs no shuffle.
    """
    probes = keys.select(p1, p2, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    probes = probes.select(p1, p2, "row", _cell(p1, p2, F.col("row"), width).alias("cell"))
    hits = probes.join(F.broadcast(sketch), ["row", "cell"], "left")
    return hits.groupBy(p1, p2).agg(F.min(F.coalesce("total", F.lit(0))).alias("est_count"))


def misra_gries(pairs: DataFrame, counters: int, p1: str = "product1",
                p2: str = "product2") -> DataFrame:
    """Heavy-hitter summary ``(p1, p2, est_count)`` of pair rows with ``counters`` counters.

    Each task keeps at most ``counters`` counters while it reads its Arrow batches (exact
    counts of a batch are merged in, then the (k+1)-th largest value is subtracted from all
    and non-positive counters dropped).  The task summaries are then added up per pair and
    reduced the same way.  Every estimate is at most the true count and at least the true
    count minus total / (counters + 1).
    """
    def reduce_counts(counts: pd.Series) -> pd.Series:
        if len(counts) <= counters:
            return counts
        cut = np.partition(counts.to_numpy(), len(counts) - counters - 1)[len(counts) - counters - 1]
        kept = counts - cut
        return kept[kept > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        for batch in batches:
            if batch.empty:
                continue
            counts = batch.groupby([p1, p2]).size().astype("int64")
            if summary is not None:
                counts = summary.add(counts, fill_value=0).astype("int64")
            summary = reduce_counts(counts)
        if summary is None:
            return
        out = summary.reset_index()
        out.columns = [p1, p2, "est_count"]
        yield out

    schema = f"{p1} long, {p2} long, est_count long"
    local = pairs.select(p1, p2).mapInPandas(summarise, schema)
    merged = local.groupBy(p1, p2).agg(F.sum("est_count").alias("est_count"))
    # the merged summaries hold at most counters * tasks rows; the global cut is their
    # (counters + 1)-th largest value
    cut = (merged.orderBy(F.col("est_count").desc()).limit(counters + 1)
           .agg(F.when(F.count(F.lit(1)) > counters, F.min("est_count")).otherwise(F.lit(0)))
           .scalar())
    return (merged.withColumn("est_count", F.col("est_count") - cut)
            .where(F.col("est_count") > 0))


def minhash_signatures(items: DataFrame, key: str, member: str, num_hashes: int,
                       seed: int = 7) -> DataFrame:
    """Per key, ``num_hashes`` minimum hashes of its members, as ``h0 .. h{n-1}``.

    One aggregation computes all minima; it runs partially before the shuffle, so a key with
    very many members costs one row per task.
    """
    aggs = [F.min(F.xxhash64(F.col(member), F.lit(seed + i))).alias(f"h{i}") for i in range(num_hashes)]
    return items.groupBy(key).agg(*aggs)
