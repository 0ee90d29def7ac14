"""Prefix trie of conversations: shared openings counted once, with totals over every subtree.

Each distinct sequence of first turns is a node.  Nodes are found by a running hash over a global
sort of the turns, so a conversation of any length is spread over many tasks.

Totals over subtrees come from a centroid decomposition of the edges to the parents.  A part of the
trie that is too large for one task is split at its centroid, the deepest node with at least half of
the part's weight below it: each child's subtree becomes a part of its own.  What the cut-off subtrees
hold in total is added to the nodes on the path from the centroid to the part's top.  Long chains and
wide nodes alike are so used up in few rounds, and the small parts left are summed in one pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .tokens import mix

# Parts of more nodes are split at their centroid; smaller ones are summed in one task.
PART_NODES = 100_000
ROOT = bytes(16)
_SCANNED = ["conv_id", "task", "depth", "one", "two", "one_before", "two_before", "chars"]
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of sorted keys, the first row with its key, and its place from there."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return first, np.arange(len(keys)) - first


def _powers(upto: int) -> np.ndarray:
    """Powers of both factors, from 0 to ``upto``."""
    steps = np.tile(_FACTORS, (upto + 1, 1))
    steps[0] = 1
    return np.cumprod(steps, axis=0, dtype=np.uint64)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and running hashes of sorted turns, counted from where a conversation starts in this task."""
    task, owner, depth, before = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id").to_numpy()
        first, place = _runs(conv)
        carried = conv == owner
        place = place + np.where(carried, depth, 0)
        value = np.stack([mix(batch.column(k).to_numpy().view(np.uint64)) for k in ("one", "two")], axis=1)
        with np.errstate(over="ignore"):
            power = _powers(int(place.max()))[place]
            total = np.cumsum(value * power, axis=0, dtype=np.uint64)
            total -= np.where(first[:, None] > 0, total[first - 1], 0)
            total[carried] += before
            earlier = total - value * power
        owner, depth, before = conv[-1], int(place[-1]) + 1, total[-1]
        hashes = (pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (*total.T, *earlier.T))
        yield pa.record_batch([batch.column("conv_id"), pa.array(np.full(len(conv), task, np.int32)), pa.array(place + 1),
                               *hashes, batch.column("chars")], _SCANNED)


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, chars`` for every turn: the ids of its prefix and of the one before.

    ``turns`` hold ``conv_id, turn, role, text``.  Turns that share a place are ordered by content.
    Node ids are 128-bit hashes of the whole sequence of turns.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(k, F.lit("")) for k in ("role", "text"))
    narrow = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("one"),
                          F.xxhash64(F.lit(2), text, role).alias("two"), F.char_length(text).cast("long").alias("chars"))
    order = ["conv_id", "turn", "one", "two"]
    local = stored(narrow.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_scan, "conv_id long, task int, depth long, one long, two long, one_before long, two_before long, "
                               "chars long"), "turn-hashes")
    # what a conversation held in earlier tasks is known from the last row of each task
    last = F.max(F.struct("conv_id", "depth", "one", "two"))
    before, owner, depth, total = {}, None, 0, np.zeros(2, np.uint64)
    for x in local.groupBy("task").agg(F.min("conv_id").alias("first"), last.alias("last")).orderBy("task").collect():
        if x["first"] == owner:
            before[x["task"]] = owner, depth, total
        here = np.array([x["last"]["one"], x["last"]["two"]], np.int64).view(np.uint64)
        went_on = x["last"]["conv_id"] == owner
        with np.errstate(over="ignore"):
            total = total + here * _power(depth) if went_on else here
        owner, depth = x["last"]["conv_id"], x["last"]["depth"] + (depth if went_on else 0)
    shared = spark.sparkContext.broadcast(before)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, task, depth = (batch.column(k).to_numpy() for k in ("conv_id", "task", "depth"))
            depth = depth.copy()
            node, parent = (np.stack([batch.column(k).to_numpy() for k in pair], axis=1).view(np.uint64)
                            for pair in (("one", "two"), ("one_before", "two_before")))
            for number in np.unique(task).tolist():
                if number in shared.value:
                    owner, earlier, held = shared.value[number]
                    rows = (task == number) & (conv == owner)
                    depth[rows] += earlier
                    with np.errstate(over="ignore"):
                        for total in (node, parent):
                            total[rows] = total[rows] * _power(earlier) + held
            yield pa.record_batch([batch.column("conv_id"), pa.array(depth), _ids(node), _ids(parent), batch.column("chars")],
                                  ["conv_id", "depth", "node", "parent", "chars"])

    return stored(local.mapInArrow(run, "conv_id long, depth long, node binary, parent binary, chars long"), "prefixes")


def _ids(hashes: np.ndarray) -> pa.Array:
    """Pairs of 64-bit hashes as binary ids."""
    data = pa.py_buffer(np.ascontiguousarray(hashes).tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(hashes), [None, data]).cast(pa.binary())


def _power(n: int) -> np.ndarray:
    """Both factors to the power of ``n``, modulo ``2**64``."""
    return np.array([pow(int(x), int(n), 1 << 64) for x in _FACTORS], np.uint64)



def _parts(nodes: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parts, gains)``: nodes dealt out to small connected parts, and what cut-off subtrees add to nodes.

    A part is named by its top node.  Each round splits all large parts at once.
    """
    parts = stored(nodes.withColumn("part", F.lit(ROOT)), "parts")
    small, gains = [], [parts.select("node", "leaves", "tokens").limit(0)]
    while True:
        large = stored(parts.groupBy("part").agg(F.count(F.lit(1)).alias("nodes"), F.max("weight").alias("total"),
                                                 F.min("depth").alias("top")).where(F.col("nodes") > PART_NODES), "large-parts")
        small.append(parts.join(large, "part", "left_anti"))
        if large.isEmpty():
            break
        parts = parts.join(large.select("part", "total", "top"), "part")
        centre = stored(parts.where("2 * weight >= total").groupBy("part", "top")
                        .agg(F.max(F.struct("depth", "node", "conv_id")).alias("x"))
                        .select("part", "top", F.col("x.depth").alias("centre_depth"), F.col("x.node").alias("centre"),
                                F.col("x.conv_id").alias("through")), "centroids")
        # conversations that go on below a centroid, with the child they take
        cuts = rows.join(centre.select("part", F.col("centre").alias("parent")), "parent").select(
            "part", "conv_id", F.col("node").alias("child"))
        marked = stored(parts.drop("total", "top").join(centre.select("part", "centre", "centre_depth"), "part")
                        .join(cuts, ["part", "conv_id"], "left")
                        .withColumn("child", F.when(F.col("depth") > F.col("centre_depth"), F.col("child"))), "marked-parts")
        off = marked.where("child is not null").groupBy("part").agg(
            F.sum("leaves").alias("leaves"), F.sum("tokens").alias("tokens"),
            F.sum(F.when(F.col("child") == F.col("node"), F.col("weight"))).alias("off"))
        path = rows.join(centre.withColumnRenamed("through", "conv_id"), "conv_id").where(
            "depth between top and centre_depth").select("part", "node")
        path = path.unionByName(centre.where("top = 0").select("part", F.lit(ROOT).alias("node")))
        gain = stored(path.join(off, "part"), "gains")
        gains.append(gain.select("node", "leaves", "tokens"))
        parts = stored(marked.join(gain.select("node", "off"), "node", "left")
                       .withColumn("weight", F.col("weight") - F.coalesce("off", F.lit(0)))
                       .withColumn("part", F.coalesce("child", "part")).select(parts.drop("total", "top").columns), "parts")
    union = lambda tables: tables[0] if len(tables) == 1 else tables[0].unionByName(union(tables[1:]))
    return union(small), union(gains)


def _keys(column: pa.Array) -> np.ndarray:
    column = column.cast(pa.binary(16))
    return np.frombuffer(column.buffers()[1], "S16", len(column), column.offset * 16)


def _summed(table: pa.RecordBatch) -> pa.RecordBatch:
    """Totals over the subtree of every node within its part; each part is whole."""
    node, parent, part = (_keys(table.column(k)) for k in ("node", "parent", "part"))
    totals = np.stack([table.column(k).to_numpy() for k in ("leaves", "tokens")], axis=1).copy()
    order = np.argsort(node)
    up = order[np.searchsorted(node, parent, sorter=order).clip(max=len(node) - 1)]
    depth = table.column("depth").to_numpy()
    inner = np.flatnonzero(node != part)
    inner = inner[np.argsort(-depth[inner], kind="stable")]
    for level in np.split(inner, np.flatnonzero(np.diff(depth[inner])) + 1):
        np.add.at(totals, up[level], totals[level])
    return pa.record_batch([table.column("node"), *map(pa.array, totals.T.copy())], ["node", "leaves", "tokens"])


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_summed`` over rows sorted by part, many parts at a time."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= PART_NODES:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            part = _keys(table.column("part"))
            last = int(np.argmax(part == part[-1]))
            if last:
                yield _summed(table.slice(0, last))
            held = [table.slice(last)]
    if sum(x.num_rows for x in held):
        yield _summed(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, which come in sorted pieces."""
    node, digest = None, None
    for batch in batches:
        found = []
        for owner, ids in zip(*(batch.column(k).to_pylist() for k in ("node", "ids"))):
            if owner == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                found.append((node, digest.hexdigest()))
            node, digest = owner, hashlib.sha256(ids.encode())
        yield _hashes(found)
    if digest:
        yield _hashes([(node, digest.hexdigest())])


def _hashes(found: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.string())],
                           ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` hold ``conv_id, turn, role, text``; ``conversations`` hold every ``conv_id``, also those
    without turns.  Members of a node are the conversations that start with its sequence.

    * ``conv_id``: the smallest member; ``depth``: turns of the sequence; ``parent_conv_id``: the
      ``conv_id`` of the node one turn shorter,
    * ``n_convs``: members; ``n_children``: nodes one turn longer; ``n_leaves``: childless nodes in the
      subtree, the node itself included,
    * ``saved_tokens``: characters not stored again in the subtree, (members - 1) times the last text's,
    * ``ends_sha256``: hash of the comma-joined ids of members that end here, in rising order.

    Turns are ordered by ``turn``, null first, then by content; a repeated row is a turn of its own.
    Null roles and texts are empty.  Rows without ``conv_id`` are left out, as are turns of
    conversations that are not listed.  Without conversations there is no node.
    """
    conversations = conversations.where("conv_id is not null").select("conv_id").distinct()
    rows = prefixes(turns.join(conversations, "conv_id", "left_semi"))
    sizes = stored(rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
                   .join(conversations, "conv_id", "right")
                   .select("conv_id", F.coalesce("last.depth", F.lit(0)).alias("size"), F.coalesce("last.node", F.lit(ROOT)).alias("node")),
                   "conversation-ends")
    count = F.count(F.lit(1))
    nodes = (rows.join(sizes.select("conv_id", "size"), "conv_id").groupBy("node")
             .agg(F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                  count.alias("n_convs"), F.min("chars").alias("chars"), F.sum(F.col("size") - F.col("depth") + 1).alias("weight")))
    root = (sizes.agg(F.min("conv_id").alias("conv_id"), count.alias("n_convs"), F.sum(F.col("size") + 1).alias("weight"))
            .where("n_convs > 0").select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), "conv_id",
                                         F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("chars"), "weight"))
    # no member goes on from a node where its members hold as many turns as there are members
    nodes = stored(nodes.unionByName(root).select(
        "node", "parent", "conv_id", "depth", "n_convs", "weight", (F.col("weight") == F.col("n_convs")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("tokens")), "nodes")
    parts, gains = _parts(nodes.drop("n_convs"), rows)
    totals = (parts.select("node", F.coalesce("parent", F.lit(ROOT)).alias("parent"), "part", "depth", "leaves", "tokens")
              .repartition("part").sortWithinPartitions("part").mapInArrow(_sum_parts, "node binary, leaves long, tokens long")
              .unionByName(gains).groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("tokens").alias("saved_tokens")))
    pieces = (sizes.repartitionByRange("node", "conv_id").groupBy("node", F.spark_partition_id().alias("task"))
              .agg(F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    ends = (pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(_hash_members, "node binary, ends_sha256 string"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(count.alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
