"""Exact de-duplication of arriving documents against an index of all earlier ones.

The index maps the SHA-256 digest of every distinct earlier text to the document that stands
for it.  It is cut into shards by digest, and each shard is a minimal perfect hash: a digest
leads to exactly one slot, and no slot is empty.  A slot holds the whole digest and the locator
of its document, so a digest that was never indexed is recognised by comparing its bytes.

Only distinct digests meet the index, so a text with a billion copies is looked up once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tokens
from .storage import documents, stored

# Digests per shard of the index; a shard is built and searched in one task.
SHARD_DIGESTS = 100_000
# Bits per digest in each level of the perfect hash: more bits, fewer levels.
SPREAD = 2

GROUP = "digest binary, keep_id long, keep_row long, group_size long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, at in tokens.slices(batch.column("text")):
            folded = memoryview(tokens.fold(data))
            at = at.tolist()
            found = [hashlib.sha256(folded[a:b]).digest() for a, b in zip(at, at[1:])]
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(row, len(found)),
                                   "arrived": batch.column("arrived").slice(row, len(found)),
                                   "digest": pa.array(found, pa.binary())})


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    """32-byte digests as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = tokens.mix(digests[:, 0] + tokens.mix(digests[:, 1] + tokens.mix(digests[:, 2] ^ digests[:, 3]), level), level)
    return (mixed % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash over distinct digests.

    On each level a digest that has its place to itself sets the place's bit; the others go on
    to the next level.  A digest's slot is the number of bits set before its own.
    """
    levels, left = [], digests
    while len(left):
        size = SPREAD * len(left) + 1
        place = _place(left, len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[place]]
    return levels


def slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The only slot that can hold each digest, or -1 if no bit leads to one."""
    found = np.full(len(digests), -1)
    left, before = np.arange(len(digests)), 0
    for level, bits in enumerate(levels):
        place = _place(digests[left], level, len(bits))
        hit = bits[place]
        found[left[hit]] = before + np.cumsum(bits)[place[hit]] - 1
        left, before = left[~hit], before + int(bits.sum())
    return found


def _build(shard: pa.Table) -> pa.Table:
    digests = _words(shard["digest"])
    levels = perfect_hash(digests)
    shard = shard.take(pa.array(np.argsort(slots(levels, digests))))
    column = lambda name: shard[name].fill_null(-1).to_numpy().astype(np.int64).tobytes()
    return pa.table({
        "shard": shard["shard"][:1],
        "levels": pa.array([[np.packbits(x).tobytes() for x in levels]], pa.list_(pa.binary())),
        "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
        "digests": [b"".join(shard["digest"].to_pylist())],
        "named": [(shard["keep_id"].is_valid()).to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()],
        "keep_ids": [column("keep_id")], "keep_rows": [column("keep_row")], "counts": [column("group_size")]})


INDEX = ("shard int, levels array<binary>, sizes array<int>, digests binary, named binary, "
         "keep_ids binary, keep_rows binary, counts binary")


def _merge(index: pa.Table, arrivals: pa.Table) -> pa.Table:
    """All groups of a shard: its slots, each with the arrivals that repeat it, and new texts."""
    new = _words(arrivals["digest"])
    new_ids = arrivals["keep_id"].to_pylist()
    new_rows, new_counts = arrivals["keep_row"].to_pylist(), arrivals["group_size"].to_pylist()
    held, ids, rows, counts = np.zeros((0, 4), np.uint64), [], [], []
    at = np.full(len(new), -1)
    if index.num_rows:
        one = index.to_pylist()[0]
        levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
                  for bits, n in zip(one["levels"], one["sizes"])]
        held = np.frombuffer(one["digests"], np.uint64).reshape(-1, 4)
        ids, rows, counts = (np.frombuffer(one[k], np.int64).tolist() for k in ("keep_ids", "keep_rows", "counts"))
        ids = [x if named else None for x, named in zip(ids, one["named"])]
        at = slots(levels, new)
        at[(at >= 0) & (held[at] != new).any(axis=1)] = -1  # another digest's slot
    for i in np.flatnonzero(at >= 0).tolist():
        k = at[i]
        ids[k], rows[k] = max((ids[k], rows[k]), (new_ids[i], new_rows[i]),
                              key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        counts[k] += new_counts[i]
    fresh = np.flatnonzero(at < 0).tolist()
    return pa.table({
        "digest": pa.array([x.tobytes() for x in held] + [new[i].tobytes() for i in fresh], pa.binary()),
        "keep_id": pa.array(ids + [new_ids[i] for i in fresh], pa.int64()),
        "keep_row": pa.array(rows + [new_rows[i] for i in fresh], pa.int64()),
        "group_size": pa.array(counts + [new_counts[i] for i in fresh], pa.int64())})


def exact_duplicate_groups(docs: DataFrame, arrived: str = "false") -> DataFrame:
    """The group of equal texts of each document, and the one document of it that stays.

    ``docs`` needs ``doc_id`` and ``text``; ``arrived`` is an SQL condition on it that tells new
    documents from those already indexed.  Texts are equal if they are identical after A-Z are
    lower-cased; null counts as empty.  Of equal texts the largest ``doc_id`` stays, whether it
    is old or new.  Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  Of repeated rows with that ``doc_id`` exactly one is kept; a
    row without ``doc_id`` stays only if its whole group has none.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                              F.coalesce(F.expr(arrived), F.lit(True)).alias("arrived"))
                  .mapInArrow(_digests, "doc_id long, arrived boolean, digest binary")
                  .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    shards = max(1, -(-rows.count() // SHARD_DIGESTS))
    last = F.max(F.struct("doc_id", "row"))
    groups = (rows.groupBy("arrived", "digest").agg(last.alias("last"), F.count(F.lit(1)).alias("group_size"))
              .select("arrived", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard"), "digest",
                      F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("keep_row"), "group_size"))
    index = groups.where("not arrived").drop("arrived").groupBy("shard").applyInArrow(_build, INDEX)
    new = groups.where("arrived").drop("arrived")
    merged = index.groupBy("shard").cogroup(new.groupBy("shard")).applyInArrow(_merge, GROUP)
    return rows.join(merged, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates among documents, the later half of the ids arriving after the index was built."""
    docs = documents(spark, base, "doc_id", "text")
    ends = docs.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).first()
    middle = ((ends["first"] or 0) + (ends["last"] or 0)) // 2
    return exact_duplicate_groups(docs, f"doc_id > {middle}")
