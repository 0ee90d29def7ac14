"""Pair operators: expand baskets into product pairs, count the orders behind each pair, rank.

Pair expansion is the expensive step: a basket of k distinct products gives k(k-1)/2 pairs.
``expand_pairs`` keeps it linear in memory and free of skew:

* Ordinary baskets are gathered as a sorted set (``collect_set``, de-duplicated map-side),
  and pairs are produced by two generators, ``posexplode`` of the set and ``explode`` of
  the slice after each position.  No all-pairs list is ever built.
* Baskets with more rows than ``block_size`` are found first, by a cheap per-basket row
  count.  Their number is bounded by ``rows / block_size`` and measured before the list is
  broadcast.  Each big basket is split into hash blocks of about ``block_size`` products,
  and every pair of blocks becomes its own group.  So one huge order spreads over many
  tasks instead of being gathered into one, and its pairs are still produced exactly once.
* Baskets are dealt to tasks by the number of pairs they give, not by their own size, which says
  little about it.  So the partial counts of a task stay small however large the input is.

Every pair is emitted once per basket, so counting pair rows counts distinct baskets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast, materialize

# Baskets with more rows than this are split into blocks before pair expansion.
DEFAULT_BLOCK_SIZE = 1024
# Largest list of big baskets that is broadcast; beyond it the joins shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Pair rows that a task makes on average at most; their partial counts take about 1 GB.
PAIR_ROWS_PER_TASK = 8_000_000

_ITEM = "_item"


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value, like ``groupBy`` does."""
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_l.`{c}`").eqNullSafe(F.col(f"_r.`{c}`")) for c in keys])
    joined = lt.join(rt, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    extra = [F.col(f"_r.`{c}`") for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"_l.`{c}`") for c in left.columns], *extra)


def pairs_of_sorted_set(df: DataFrame, keys: list[str], arr: str,
                        p1: str, p2: str) -> DataFrame:
    """All pairs (a, b), a before b, of a sorted distinct array, by two generators."""
    first = df.select(*keys, arr, F.posexplode(arr).alias("_pos", p1))
    rest = F.slice(arr, F.col("_pos") + 2, F.size(arr) - F.col("_pos") - 1)
    return first.select(*keys, p1, F.explode(rest).alias(p2))


def _carried(attrs: list[str]) -> list:
    """Basket attributes taken along an aggregation by basket key (one value per basket)."""
    return [F.min(a).alias(a) for a in attrs]


def dealt_by_pairs(rows: DataFrame, keys: list[str], pair_rows: int | None) -> DataFrame:
    """``rows`` partitioned by ``keys`` so finely that tasks make few of the ``pair_rows`` each.

    Spark merges small partitions, but leaves those alone whose number is given.
    """
    tasks = -(-(pair_rows or 0) // PAIR_ROWS_PER_TASK)
    if tasks <= 1:
        return rows
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def _pairs_small(rows: DataFrame, keys: list[str], attrs: list[str], p1: str, p2: str,
                 pair_rows: int | None) -> DataFrame:
    baskets = dealt_by_pairs(rows, keys, pair_rows).groupBy(*keys).agg(*_carried(attrs),
                                      F.sort_array(F.collect_set(_ITEM)).alias("_items"))
    return pairs_of_sorted_set(baskets, keys + attrs, "_items", p1, p2)


def _pairs_blocked(items: DataFrame, keys: list[str], attrs: list[str], block_size: int,
                   p1: str, p2: str) -> DataFrame:
    """Pairs of big baskets, one group per basket and pair of hash blocks.

    ``items`` holds distinct (basket, product) rows with the basket's distinct size ``_k``.
    A product in block b is sent to the groups (min(b, o), max(b, o)) for every block o, so
    a group holds at most two blocks and each pair of products meets in exactly one group.
    """
    nblocks = F.ceil(F.col("_k") / F.lit(block_size)).cast("int")
    blk = F.pmod(F.xxhash64(_ITEM), nblocks.cast("long")).cast("int")
    spread = items.select(*keys, *attrs, _ITEM, blk.alias("_b"),
                          F.explode(F.sequence(F.lit(0), nblocks - 1)).alias("_o"))
    spread = spread.select(*keys, *attrs, _ITEM, "_b",
                           F.least("_b", "_o").alias("_lo"), F.greatest("_b", "_o").alias("_hi"))
    groups = spread.groupBy(*keys, "_lo", "_hi").agg(
        *_carried(attrs),
        F.sort_array(F.collect_set(F.when(F.col("_b") == F.col("_lo"), F.col(_ITEM)))).alias("_a"),
        F.collect_set(F.when(F.col("_b") == F.col("_hi"), F.col(_ITEM))).alias("_c"),
    )
    out = keys + attrs
    same = pairs_of_sorted_set(groups.where(F.col("_lo") == F.col("_hi")), out, "_a", p1, p2)
    cross = (groups.where(F.col("_lo") != F.col("_hi"))
             .select(*out, "_c", F.explode("_a").alias("_x"))
             .select(*out, "_x", F.explode("_c").alias("_y"))
             .select(*out, F.least("_x", "_y").alias(p1), F.greatest("_x", "_y").alias(p2)))
    return same.unionByName(cross)


def expand_pairs(df: DataFrame, basket_cols: str | Sequence[str] = "order_id",
                 item: str = "product_id", p1: str = "product1", p2: str = "product2",
                 block_size: int = DEFAULT_BLOCK_SIZE,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 carry: str | Sequence[str] = (),
                 bound_rows: DataFrame | None = None) -> DataFrame:
    """One row per basket and unordered pair of distinct products in it, ``p1 < p2``.

    ``basket_cols`` identify a basket.  ``carry`` names attributes of the basket (its
    month, region, store), one value per basket; they are taken along the grouping by basket
    key instead of joining it, so a table already partitioned by the basket key (say by a
    join on ``order_id``) needs no further shuffle.  Null products are ignored and repeats
    count once.  Nothing is capped or sampled.

    ``bound_rows`` may give a cheaper table with the same basket keys whose rows per basket
    are at least the input's (say the raw lines before a join that only drops or annotates
    rows); the search for big baskets then reads it instead of the input.
    """
    keys = _cols(basket_cols)
    attrs = [a for a in _cols(carry) if a not in keys]
    rows = df.select(*keys, *attrs, F.col(item).alias(_ITEM)).where(F.col(_ITEM).isNotNull())

    sized = rows if bound_rows is None else bound_rows.select(*keys)
    line_counts = sized.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lines"))
    n = F.least("_lines", F.lit(block_size))
    largest, pair_rows = line_counts.agg(F.max("_lines"), F.sum((n * (n - 1) / 2).cast("long"))).first()
    # the usual case, no basket above a block, costs one aggregation and nothing written
    if (largest or 0) <= block_size:
        return _pairs_small(rows, keys, attrs, p1, p2, pair_rows)
    over = line_counts.where(F.col("_lines") > block_size).select(*keys)
    candidates, _ = bounded_broadcast(over, broadcast_rows)

    cand_rows = _null_safe_join(rows, candidates, keys, "left_semi")
    cand_items = cand_rows.distinct()
    sizes, _ = bounded_broadcast(
        cand_items.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k")), broadcast_rows)
    big, n_big = bounded_broadcast(sizes.where(F.col("_k") > block_size), broadcast_rows)
    if n_big == 0:
        return _pairs_small(rows, keys, attrs, p1, p2, pair_rows)

    small_rows = _null_safe_join(rows, big, keys, "left_anti")
    big_items = _null_safe_join(cand_items, big, keys, "inner")
    return (_pairs_small(small_rows, keys, attrs, p1, p2, pair_rows)
            .unionByName(_pairs_blocked(big_items, keys, attrs, block_size, p1, p2)))


def count_pairs(pairs: DataFrame, group_cols: str | Sequence[str] = (),
                p1: str = "product1", p2: str = "product2", out: str = "count") -> DataFrame:
    """Orders behind each pair (within each group): the number of pair rows, as a long.

    A partial count runs before the shuffle, so a pair found in many orders costs one row
    per map task.
    """
    keys = _cols(group_cols)
    return pairs.groupBy(*keys, p1, p2).agg(F.count(F.lit(1)).alias(out))


def pair_counts(df: DataFrame, basket_cols: str | Sequence[str] = "order_id",
                item: str = "product_id", group_cols: str | Sequence[str] = (),
                block_size: int = DEFAULT_BLOCK_SIZE,
                bound_rows: DataFrame | None = None) -> DataFrame:
    """For every unordered pair of distinct products, the number of baskets holding both.

    ``group_cols`` are attributes of the basket (one value per basket, such as its month);
    counts are kept apart per group.  Group columns outside ``basket_cols`` are carried
    along the basket grouping rather than added to its key.
    """
    keys = _cols(basket_cols)
    groups = _cols(group_cols)
    carry = [g for g in groups if g not in keys]
    pairs = expand_pairs(df, keys, item, block_size=block_size, carry=carry, bound_rows=bound_rows)
    return count_pairs(pairs, groups)


def pair_result_table(counts: DataFrame, id_type: str = "long", count_type: str = "long",
                      p1: str = "product1", p2: str = "product2", cnt: str = "count") -> DataFrame:
    """The named, typed result table ``product1, product2, count``.

    Casts are checked: under ANSI mode a count that does not fit the target type raises
    instead of wrapping.
    """
    return counts.select(F.col(p1).cast(id_type).alias("product1"),
                         F.col(p2).cast(id_type).alias("product2"),
                         F.col(cnt).cast(count_type).alias("count"))


def rank_order() -> list:
    """Ranking order of pair counts: count descending, then product1, then product2."""
    return [F.col("count").desc(), F.col("product1").asc(), F.col("product2").asc()]


def pair_ranking(counts: DataFrame) -> DataFrame:
    """All pairs sorted by count descending, then product1, then product2 (a total order)."""
    return counts.orderBy(*rank_order())


def with_rank(df: DataFrame, order: Sequence, out: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free rank in ``order`` without gathering rows in one task.

    The rank is computed from a global sort: rows are range-partitioned and sorted, then
    each partition's offset is the sum of the row counts of the partitions before it.
    """
    ranked = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    # materialised so that the sizes and the rows read the very same sorted partitions
    ranked = materialize(ranked.withColumn("_local", F.monotonically_increasing_id()))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_local").alias("_first"))
    # one row per partition, so the offset window is tiny
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out_col = (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long")
    return (ranked.join(F.broadcast(offsets), "_part")
            .select(*df.columns, out_col.alias(out)))


def with_pair_rank(counts: DataFrame, out: str = "rank") -> DataFrame:
    """Add each pair's 1-based rank in ranking order."""
    return with_rank(counts, rank_order(), out)
