"""Hard negatives: for an anchor and each of its best rows of the same label, near rows of other labels.

Scores are inner products of integer vectors.  An anchor's first rows of its own label are its
positives.  A row of another label is a hard negative for a positive if its score lies between a
given share of the positive's score and that score.

Anchors are taken in slices of bounded size.  Each slice is sent to all tasks, which score it against
the rows they read and keep, of each anchor, only what can still be among the first rows asked for.
What is kept is dealt out by anchor and sorted by falling score, positives before negatives of equal
score.  One pass over the sorted rows then opens a window at each positive and writes the negatives
that fall into it, holding no more of an anchor than its open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import output_dir
from .storage import stored

# Anchors sent to all tasks together, and scores computed at once.
SLICE_ANCHORS = 16_384
BLOCK_SCORES = 1 << 22
# Components are kept within this range, so that no sum of products overflows a double.
LARGEST = 2.0 ** 60


def integer_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``(usable, vectors)``: rows without a null or non-finite component, and the floors of ``scale * x``.

    Vectors shorter than the longest one of the column end in zeros.
    """
    column = column.cast(pa.large_list(pa.float64()))
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    usable = column.is_valid().to_numpy(zero_copy_only=False)
    usable[row[~np.isfinite(values)]] = False
    vectors = np.zeros((len(sizes), int(sizes.max(initial=0))))
    with np.errstate(invalid="ignore", over="ignore"):
        vectors[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(
            scale * values).clip(-LARGEST, LARGEST)
    return usable, vectors[usable]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two blocks of integer vectors; components that one side lacks are zero.

    They are exact while they stay below ``2**53``.
    """
    size = min(a.shape[1], b.shape[1])
    a, b = a[:, :size], b[:, :size]
    largest = size * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    return a.astype(np.float32) @ b.T.astype(np.float32) if largest < 2 ** 24 else a @ b.T


class Rows:
    """Scored rows of many anchors, sorted by anchor, falling score and id, exact repeats taken once."""

    def __init__(self, anchor: np.ndarray, score: np.ndarray, row: np.ndarray):
        order = np.lexsort((row, -score, anchor))
        anchor, score, row = anchor[order], score[order], row[order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (score[1:] != score[:-1]) | (row[1:] != row[:-1])
        self.anchor, self.score, self.row = anchor[new], score[new], row[new]

    def keep(self, mask: np.ndarray) -> Rows:
        self.anchor, self.score, self.row = self.anchor[mask], self.score[mask], self.row[mask]
        return self

    def place(self, anchors: int) -> np.ndarray:
        """Each row's place among those of its anchor, from 0."""
        counts = np.bincount(self.anchor, minlength=anchors)
        return np.arange(len(self.anchor)) - np.repeat(np.cumsum(counts) - counts, counts)

    def add(self, anchor: np.ndarray, score: np.ndarray, row: np.ndarray) -> Rows:
        return Rows(np.concatenate([self.anchor, anchor]), np.concatenate([self.score, score]),
                    np.concatenate([self.row, row]))


NO_ROWS = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))


class Anchors:
    """A slice of anchors in order of id, with the scores of their positives once these are known."""

    def __init__(self, rows: list, scale: int):
        self.ids = np.array([x["vec_id"] for x in rows], np.int64)
        self.labels = np.array([x["label"] for x in rows], np.int64)
        _, self.vectors = integer_vectors(pa.array([x["embedding"] for x in rows], pa.list_(pa.float64())), scale)
        self.positives = np.full((len(rows), 1), -np.inf)

    def with_positives(self, found: list, wanted: int) -> Anchors:
        self.positives = np.full((len(self.ids), wanted), np.nan)
        for x in found:
            self.positives[np.searchsorted(self.ids, x["anchor_id"]), x["place"] - 1] = x["score"]
        return self


def best_positives(anchors: Anchors, batches: Iterator[tuple], wanted: int) -> Rows:
    """The first rows of each anchor's own label among the rows of ``(ids, labels, vectors)`` batches."""
    best, floor = Rows(*NO_ROWS), np.full(len(anchors.ids), -np.inf)
    for ids, labels, vectors in batches:
        for label in np.unique(labels):
            same, own = np.flatnonzero(labels == label), np.flatnonzero(anchors.labels == label)
            step = max(1, BLOCK_SCORES // len(same))
            for block in (own[i:i + step] for i in range(0, len(own), step)):
                score = inner_products(anchors.vectors[block], vectors[same])
                a, b = np.nonzero((score >= floor[block][:, None]) & (anchors.ids[block][:, None] != ids[same]))
                best = best.add(block[a], score[a, b].astype(float), ids[same][b])
                place = best.place(len(floor))
                best.keep(place < wanted)
                full = place[place < wanted] == wanted - 1
                floor[best.anchor[full]] = best.score[full]
    return best


def best_negatives(anchors: Anchors, batches: Iterator[tuple], wanted: int, share: int) -> Rows:
    """Rows of other labels that are among the first ``wanted`` in the window of some positive."""
    best, high, low = Rows(*NO_ROWS), anchors.positives, np.ceil(share * anchors.positives / 100)
    top, bottom = (np.where(np.isnan(x).all(axis=1), np.nan, f(x, axis=1, initial=y, where=~np.isnan(x)))[:, None]
                   for x, f, y in ((high, np.max, -np.inf), (low, np.min, np.inf)))
    for ids, labels, vectors in batches:
        step = max(1, BLOCK_SCORES // max(len(ids), 1))
        for block in (slice(i, i + step) for i in range(0, len(high), step)):
            score = inner_products(anchors.vectors[block], vectors)
            other = (anchors.labels[block][:, None] != labels) & (anchors.ids[block][:, None] != ids)
            a, b = np.nonzero((score <= top[block]) & (score >= bottom[block]) & other)
            best = best.add(a + block.start, score[a, b].astype(float), ids[b])
            place, needed = best.place(len(high)), np.zeros(len(best.anchor), bool)
            for upper, lower in zip(high.T, low.T):
                inside = best.score <= upper[best.anchor]
                above = np.bincount(best.anchor[best.score > upper[best.anchor]], minlength=len(high))
                needed |= inside & (best.score >= lower[best.anchor]) & (place - above[best.anchor] < wanted)
            best.keep(needed)
    return best


def negatives_in_windows(rows: Iterator[tuple], wanted: int, share: int) -> Iterator[tuple]:
    """``(anchor, positive, rank, negative, positive's score, negative's score)`` of sorted scored rows.

    ``rows`` are ``(anchor, score, is negative, id)``, each anchor's together, by falling score,
    positives before negatives of equal score, then by id.
    """
    anchor, windows = None, []  # of each positive still open: id, score, negatives written
    for owner, score, negative, row in rows:
        if owner != anchor:
            anchor, windows = owner, []
        if not negative:
            windows.append([row, score, 0])
            continue
        windows = [x for x in windows if x[2] < wanted and share * x[1] <= 100 * score]
        for window in windows:
            window[2] += 1
            yield anchor, window[0], window[2], row, window[1], score


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80,
                   scale: int = 256) -> DataFrame:
    """The first ``negatives`` hard negatives of every anchor and each of its first ``positives`` positives.

    ``rows`` hold ``vec_id``, ``label`` and ``embedding``; other columns are ignored.  Higher scores
    come first, ties by smaller id.  A negative's score is at least ``share`` percent of the
    positive's, and at most equal to it.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows with a null id, label or vector or with a null or non-finite component take no part.
    For an anchor, rows of equal id and score count once, and rows of its own id don't count; of
    different rows that share an anchor's id, the first by label and vector is the anchor.  Without
    anchors or rows the result is empty.  Scores from ``2**53`` on are rounded.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        "vec_id is not null and label is not null and embedding is not null")
    valid = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    anchors = stored(usable.where(is_anchor & valid).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("x"))
                     .select("vec_id", "x.*"), "anchors")
    slices = max(1, -(-anchors.count() // SLICE_ANCHORS))
    path = output_dir(spark, "hard-negatives")

    def scored(slice_: Anchors, best) -> DataFrame:
        """Scored rows that each task keeps for the anchors of a slice."""
        shared = spark.sparkContext.broadcast(slice_)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def parts():
                for batch in batches:
                    good, vectors = integer_vectors(batch.column("embedding"), scale)
                    yield (*(batch.column(k).to_numpy()[good] for k in ("vec_id", "label")), vectors)
            kept = best(shared.value, parts())
            yield pa.record_batch([pa.array(shared.value.ids[kept.anchor]), pa.array(_long(kept.score)), pa.array(kept.row)],
                                  ["anchor_id", "score", "id"])

        return usable.mapInArrow(run, "anchor_id long, score long, id long")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = negatives_in_windows((x for b in batches for x in zip(*(c.to_pylist() for c in b.columns))), negatives, share)
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        while part := [x for _, x in zip(range(10_000), found)]:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for number in range(slices):
        slice_ = Anchors(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == number).orderBy("vec_id").collect(), scale)
        first = (scored(slice_, lambda a, parts: best_positives(a, parts, positives)).groupBy("anchor_id")
                 .agg(F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("under"), "id"))), 1, positives).alias("x"))
                 .select("anchor_id", F.posexplode("x").alias("place", "x"))
                 .select("anchor_id", (F.col("place") + 1).alias("place"), (-F.col("x.under")).alias("score"), "x.id"))
        first = stored(first, "positives")
        slice_.with_positives(first.collect(), positives)
        near = scored(slice_, lambda a, parts: best_negatives(a, parts, negatives, share)).distinct()
        both = (first.select("anchor_id", "score", F.lit(0).alias("negative"), "id")
                .unionByName(near.withColumn("negative", F.lit(1)))
                .repartition("anchor_id").sortWithinPartitions("anchor_id", F.col("score").desc(), "negative", "id"))
        both.mapInArrow(windows, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _long(score: np.ndarray) -> np.ndarray:
    """Whole scores as 64-bit integers, those beyond them as the last one that a double holds."""
    return score.clip(-2.0 ** 63 + 1024, 2.0 ** 63 - 1024).astype(np.int64)
