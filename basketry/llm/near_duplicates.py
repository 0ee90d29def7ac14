"""Exact n-gram Jaccard join of documents over a token-group matrix.

Two documents link when the Jaccard similarity of their sets of word shingles reaches a
threshold.  The join finds every link without comparing all pairs:

1. The hash space is cut into parts, one more than two linked sets of a size can differ in, so
   linked sets agree on a whole part; the hash of a part is a *mark*.  Marks that only one
   document has are dropped.  Documents with equal sets are one entry from there on.
2. Entries are partitioned into groups of similar documents: each goes with its most frequent
   mark.  Large groups are split, so a group's shingles always fit in a task.
3. An entry queries the groups in which some member shares one of its marks.  The texts of
   members and queries are brought together, and the union of the members' shingles is built
   there.  The overlap with it bounds the overlap with every member, so a query below the
   threshold is not compared with single members.
4. Tasks return a spanning forest of the links they find, never all pairs of a group, and the
   connected components of all forests give the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tokens
from .components import connected_components
from .storage import documents, sent_ids, stored

# A group of similar documents, and a block of queries against it, hold about this many shingles.
GROUP_SHINGLES = 250_000
# Small sets can leave parts of the hash space empty; they are then cut anew, up to this often.
RECUTS = 8
RECUT_PARTS = 16
# A range of set sizes ends at this multiple of the largest set that links with one of its first size.
# Wider ranges overlap less, but cut small sets into more parts.
RANGE_SPAN = 1.4


@lru_cache(maxsize=8)
def _size_ranges(num: int, den: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, ends)`` of overlapping ranges of set sizes; linked sets are in a common range."""
    starts, ends = [1], []
    while True:
        ends.append(int(starts[-1] * den // num * RANGE_SPAN))
        if ends[-1] > 1 << 40:
            return np.array(starts), np.array(ends)
        # the smallest set that links with one beyond the range
        starts.append(-(-(ends[-1] + 1) * num // den))


def marks(shingles: np.ndarray, num: int, den: int) -> np.ndarray:
    """Hashes such that two sets of Jaccard similarity ``num / den`` or more share at least one."""
    n, (starts, ends), found = len(shingles), _size_ranges(num, den), []
    if not n:
        return shingles
    for size_range in np.flatnonzero((starts <= n) & (n <= ends)).tolist():
        parts = int(2 * ends[size_range] * (den - num) // (den + num)) + 1
        edges = (np.arange(parts, dtype=np.float64) * (2.0 ** 64 / parts)).astype(np.uint64)
        for cut in range(RECUTS):
            values = shingles if not cut else np.sort(tokens.mix(shingles, cut))
            sums = np.concatenate([values[:1] * np.uint64(0), np.cumsum(tokens.mix(values, 101))])
            at = np.append(np.searchsorted(values, edges), n)
            filled = at[1:] > at[:-1]
            with np.errstate(over="ignore"):
                content = sums[at[1:]] - sums[at[:-1]]
                label = np.arange(parts, dtype=np.uint64) + np.uint64((size_range * RECUTS + cut) << 32)
                found.append(tokens.mix(content + tokens.mix(label, 3))[filled])
            if filled.all() or parts > RECUT_PARTS:
                break
    return np.concatenate(found)


def _signed(values) -> np.ndarray:
    return np.asarray(values, np.uint64).view(np.int64)


def _describe(width: int, num: int, den: int):
    """Size, hashes and marks of each set; of equal sets in a task only the first has marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            named = batch.column("doc_id").is_valid().to_pylist()
            for row, data, at in tokens.slices(batch.column("text")):
                sizes, first, second, found = [], [], [], []
                for own in tokens.shingle_sets(data, at, width):
                    sizes.append(len(own))
                    first.append(tokens.mix(own, 11).sum())
                    second.append(tokens.mix(own, 12).sum())
                    key = (sizes[-1], int(first[-1]), int(second[-1]))
                    new = named[row + len(sizes) - 1] and key not in seen
                    if new:
                        seen.add(key)
                    found.append(marks(own, num, den) if new else own[:0])
                ends = np.cumsum([0] + [len(x) for x in found]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, len(sizes)).cast(pa.int64()),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_a": pa.array(_signed(first)), "set_b": pa.array(_signed(second)),
                    "marks": pa.ListArray.from_arrays(pa.array(ends), pa.array(_signed(np.concatenate(found))))})
    return run


def _open_group(width: int, num: int, den: int):
    """Compare a block of queries with the members of one group; return a forest of their links."""
    def run(block: pa.Table) -> pa.Table:
        ids = block["node"].to_numpy().tolist()
        member = block["member"].to_numpy(zero_copy_only=False)
        sets = [x for _, data, at in tokens.slices(block["text"]) for x in tokens.shingle_sets(data, at, width)]
        sizes = np.array([len(x) for x in sets])
        inside = np.flatnonzero(member)
        values = np.concatenate([sets[i] for i in inside]) if len(inside) else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(inside)), sizes[inside])
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        union, first = np.unique(values, return_index=True)
        ends = np.append(first[1:], len(values))
        above = {}

        def root(x):
            while above.setdefault(x, x) != x:
                above[x] = x = above[above[x]]
            return x

        links = []
        # members are copied into every block of queries, but ask in the first one only
        asking = range(len(ids)) if block["block"][0].as_py() == 0 else np.flatnonzero(~member).tolist()
        for i in asking:
            query = sets[i]
            if not len(union) or not len(query):
                continue
            at = np.minimum(np.searchsorted(union, query), len(union) - 1)
            at = at[union[at] == query]
            if len(at) * den < num * len(query):
                continue  # no member can share enough
            counts = ends[at] - first[at]
            rows = np.repeat(first[at] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            shared = np.bincount(owner[rows], minlength=len(inside))
            for j in np.flatnonzero(den * shared >= num * (len(query) + sizes[inside] - shared)).tolist():
                a, b = root(ids[i]), root(ids[inside[j]])
                if a != b:
                    above[a] = b
                    links.append((ids[i], ids[inside[j]]))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                         "b": pa.array([x for _, x in links], pa.int64())})
    return run


def _blocks(total, size: int = GROUP_SHINGLES):
    return F.ceil(total / F.lit(size)).cast("int")


def near_duplicate_classes(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """The class of near-duplicates of each document: ``(doc_id, n_shingles, component_id)``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A-Z count as lower case
    and words are split at blanks.  A shingle is ``width`` words, or all words of a shorter text.
    Documents link when ``den * intersection >= num * union``; ``component_id`` is the smallest
    ``doc_id`` reachable by links.  There is one row for each input row: null and blank texts have
    0 shingles and are alone; rows with the same ``doc_id`` are one document; a row without
    ``doc_id`` links only with equal sets, and its class is null if no row of it has an id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(docs.mapInArrow(
        _describe(width, num, den),
        "doc_id long, n_shingles long, set_a long, set_b long, marks array<long>"), "shingle-marks")
    key = ["n_shingles", "set_a", "set_b"]
    sets = rows.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"))
    # most marks are in one document only and go before equal sets from different tasks are joined
    marked = rows.select("doc_id", F.explode("marks").alias("mark"))
    several = marked.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("mark"))).where("n > 1").drop("n")
    nodes = rows.join(sets, key).select("doc_id", "node").distinct()
    entries = stored(several.join(nodes, "doc_id").select("node", "mark").distinct(), "common-marks")
    holders = entries.groupBy("mark").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = stored(entries.join(holders, "mark"), "shared-marks")

    # the group of an entry, split by its hash so that no group outgrows a task
    home = (shared.groupBy("node").agg(F.max(F.struct("holders", "mark"))["mark"].alias("group"))
            .join(sets.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node"))
    split = home.groupBy("group").agg(_blocks(F.sum("n_shingles")).alias("splits"))
    home = stored(home.join(split, "group").select(
        "node", "n_shingles", "group", F.pmod(F.xxhash64("node"), "splits").cast("int").alias("part")), "groups")
    place = F.struct("group", "part")
    at = shared.select("node", "mark").join(home, "node")
    asks = (at.select("node", "mark", "n_shingles", place.alias("own"))
            .join(at.select("mark", place.alias("asked")).distinct(), "mark")
            .where("own <= asked").select("node", "n_shingles", "asked").distinct())
    blocks = asks.groupBy("asked").agg(_blocks(F.sum("n_shingles")).alias("blocks"), F.count(F.lit(1)).alias("n"))
    asks = (asks.join(blocks.where("n > 1"), "asked").join(
                home.select("node", place.alias("own")), "node")
            .where("own <> asked").select(
                "node", "asked", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int").alias("block"),
                F.lit(False).alias("member")))
    members = (home.select("node", place.alias("asked")).join(blocks.where("n > 1"), "asked")
               .select("node", "asked", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                       F.lit(True).alias("member")))
    work = stored(asks.unionByName(members), "comparisons")
    # most texts have no part in any comparison and are not shuffled
    compared = docs.withColumnRenamed("doc_id", "node").join(sent_ids(work.select("node"), "compared"), "node", "left_semi")
    texts = (compared.join(work, "node")
             .select("node", "asked.group", "asked.part", "block", "member", "text"))
    links = texts.groupBy("group", "part", "block").applyInArrow(_open_group(width, num, den), "a long, b long")

    classes = connected_components(links)
    named = sets.join(classes, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    return rows.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_classes(documents(spark, base), width=3, num=90, den=100)


def drop_near_duplicates(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """``docs`` without the documents that are near-duplicates of one with a smaller ``doc_id``.

    Documents without words and rows without ``doc_id`` all stay.
    """
    classes = near_duplicate_classes(docs, width, num, den)
    return docs.join(sent_ids(classes.where("doc_id <> component_id").select("doc_id"), "near-duplicates"), "doc_id", "left_anti")
