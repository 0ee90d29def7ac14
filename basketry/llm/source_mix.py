"""Mixing document sources to target weights by weighted fair queueing, in DataFrame operations.

Every source sends its documents in a random but repeatable order, over and over.  A document
finishes at the virtual time "words its source has sent so far / the source's target", so all
sources reach their targets at the same time.  Sorted by virtual finish time, the documents are
the mix, and it ends where the total budget is spent.

Running sums never pass a whole source through one task: random order is cut into ranges, the
ranges are summed first, and a document needs only its range's start and its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import documents, stored

# A range of the random order, or of virtual time, holds about this many documents.
RANGE_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, budget: float, most: int) -> DataFrame:
    """Share ``budget`` among sources by weight, none above ``most`` times its size.

    ``sizes`` holds ``source, source_size, weight``; the result adds ``target``.  What a capped
    source can't take is shared among the others by weight.  Sources fill up in the order of
    size by weight, and the common level is the highest that any of them sees.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.col("source_size") * most
    level = ((F.lit(float(budget)) - F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(Window.partitionBy()))
            .withColumn("target", F.least(full.cast("double"), F.col("weight") * F.col("_level"))).drop("_level"))


def weights_in_turn(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: int = 2,
        seed: int = 0) -> DataFrame:
    """How often the mix takes each document of ``sizes`` (``doc_id, source, size``).

    The mix holds ``share`` times the words of all documents.  Sources in code-point order, null
    last, weigh ``weights`` in turn, and no document is taken more than ``most`` times.  Adds
    ``source_size``, ``target`` (words wanted from the source) and ``copies``.  Documents are
    taken whole, so a source misses its target by about one document at most.  Rows with the
    same ``doc_id`` are taken separately; an empty document has size 0 and is taken at least once.
    """
    return _queued(sizes, weights, share, most, seed).drop("_turn", "_range", "_ranges")


def _queued(sizes: DataFrame, weights: tuple[float, ...], share: float, most: int, seed: int) -> DataFrame:
    """``mix`` with each document's place in its source's queue: ``_range`` of ``_ranges``, then ``_turn``."""
    total = sizes.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")).first()
    ranges, budget = max(1, total["rows"] // RANGE_ROWS), share * (total["words"] or 0)
    sources = weights_in_turn(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    wanted = stored(targets(sources, budget, most), "source-targets")

    turn = F.xxhash64(F.lit(seed), "doc_id")
    rows = sizes.withColumn("_turn", turn).withColumn("_range", F.pmod("_turn", F.lit(ranges)))
    own = Window.partitionBy("source", "_range").orderBy("_turn", "doc_id", "size")
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
              .withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words"))
    starts = (starts.join(wanted, starts["source"].eqNullSafe(wanted["source"]))
              .select(starts["source"].alias("_source"), F.col("_range").alias("_in"), "_before", "source_size", "target"))
    sent = rows.withColumn("_sent", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    queue = stored(
        sent.join(starts, sent["source"].eqNullSafe(starts["_source"]) & (sent["_range"] == starts["_in"]))
        .withColumn("_sent", F.col("_sent") + F.col("_before"))
        .drop("_source", "_in", "_before"), "virtual-times")

    def finish(copy: int) -> Column:
        return F.coalesce(F.try_divide(F.col("_sent") + copy * F.col("source_size"), F.col("target")), F.lit(0.0))

    # the virtual time at which the budget is spent: first its range, then the document
    times = queue.select("size", F.explode(F.array(*[finish(i) for i in range(most)])).alias("time"))
    times = times.withColumn("_range", F.floor(F.col("time") * ranges))
    line = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    spent = (times.groupBy("_range").agg(F.sum("size").alias("words")).withColumn("spent", F.sum("words").over(line))
             .where(F.col("spent") > budget).orderBy("_range").first())
    end = float("inf")
    if spent:
        one = Window.orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
        last = (times.where(F.col("_range") == spent["_range"]).groupBy("time").agg(F.sum("size").alias("size"))
                .withColumn("spent", F.sum("size").over(one) + (spent["spent"] - spent["words"]))
                .where(F.col("spent") > budget).agg(F.min("time")).first()[0])
        end = last
    copies = sum((F.when(finish(i) < end, 1).otherwise(0) for i in range(most)), F.lit(0))
    return queue.withColumn("copies", copies).withColumn("_ranges", F.lit(ranges).cast("long")).drop("_sent")


def sized(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)`` of documents, stored: the mix reads it several times."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: int = 2,
          seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as ``mix`` takes its document; rows may vanish or repeat.

    A source is taken in the order of its queue, so all that a text has to meet is the last place of its
    source that is taken once, twice and so on.  Texts are not shuffled.  Repeated rows with the same
    ``doc_id`` and source are all taken as often as the first of them.
    """
    queue = _queued(sized(docs), weights, share, most, seed)
    place = F.struct("_range", "_turn", "doc_id")
    last = stored(queue.groupBy(F.col("source").alias("_source")).agg(
        F.max(F.col("_ranges")).alias("_ranges"),
        *(F.max(F.when(F.col("copies") >= n, place)).alias(f"_last{n}") for n in range(1, most + 1))), "last-places")
    turn = F.xxhash64(F.lit(seed), "doc_id")
    own = F.struct(F.pmod(turn, F.col("_ranges")).alias("_range"), turn.alias("_turn"), F.col("doc_id"))
    copies = sum((F.when(own <= F.col(f"_last{n}"), 1).otherwise(0) for n in range(1, most + 1)), F.lit(0))
    return (docs.join(last, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = documents(spark, base, "doc_id", "source", "text")
    return mix(sized(docs)).select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken"))
