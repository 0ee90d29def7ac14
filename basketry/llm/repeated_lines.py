"""Removal of passages of several lines that repeat anywhere in the corpus.

A passage of two or more lines repeats exactly where all its pairs of neighbouring lines do.  So
the first place of every pair is looked up by a digest of its bytes, and a line goes if it is in a
pair that an earlier place holds too.  That finds each repeated passage whole, however long it is
and whatever stands around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tokens
from .storage import documents, stored

PAIRS = "_id long, _text long, line int, pair binary"
# A document's sketch, stored as if it were a line before the first: the least hash of its word
# shingles in each of so many equal ranges.
SKETCH_LINE = -1
SKETCH_RANGES = 64
SHINGLE_WORDS = 5
# Share of common sketch values from which two documents count as copies of each other.  The share
# scatters around their similarity, so this lies well below the 0.8 of near-duplicates.
COPY_SHARE = 0.65


def line_spans(text: bytes) -> list[tuple[int, int]]:
    """Start and stop of every line that isn't blank, without its line feed."""
    found, at = [], 0
    for line in text.split(b"\n"):
        stop = at + len(line)
        if line and not line.isspace():
            found.append((at, stop))
        at = stop + 1
    return found


def without_lines(text: bytes, gone: set[int]) -> tuple[bytes, int]:
    """The text without the lines of these numbers, and how many lines that takes away.

    Blank lines aren't numbered; they go with the line before them, or with the first one.
    """
    starts = [0, *(start for start, _ in line_spans(text)[1:]), len(text)]
    kept, lines = [], 0
    for i, (start, stop) in enumerate(zip(starts, starts[1:])):
        if i in gone:
            lines += text.count(b"\n", start, stop) + (text[stop - 1:stop] != b"\n")
        else:
            kept.append(text[start:stop])
    return b"".join(kept), lines


def sketches(column: pa.Array) -> Iterator[bytes]:
    """The sketch of each text."""
    edges = (np.arange(SKETCH_RANGES, dtype=np.float64) * (2.0 ** 64 / SKETCH_RANGES)).astype(np.uint64)
    for _, data, at in tokens.slices(column):
        for shingles in tokens.shingle_sets(data, at, SHINGLE_WORDS):
            first = np.searchsorted(shingles, edges)
            filled = np.diff(np.append(first, len(shingles))) > 0
            least = np.zeros(SKETCH_RANGES, np.uint32)
            least[filled] = (shingles[first[filled]] & np.uint64(0xFFFFFFFF)).astype(np.uint32) | np.uint32(1)
            yield least.tobytes()


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents whose sketch is like that of an earlier document with some of their lines."""
    for batch in batches:
        own, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, SKETCH_RANGES)
                      for k in ("own", "other"))
        share = ((own == other) & (own > 0)).sum(axis=1) / ((own > 0) | (other > 0)).sum(axis=1).clip(1)
        yield pa.record_batch([batch.column(k).filter(pa.array(share >= COPY_SHARE)) for k in ("_id", "_text")], ["_id", "_text"])


def _find(sketch: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, lines, pairs = [], [], []
        if sketch:
            rows.append(np.arange(batch.num_rows))
            lines.append(np.full(batch.num_rows, SKETCH_LINE, np.int32))
            pairs += sketches(batch.column("text"))
        for row, text in enumerate(batch.column("text")):
            text = text.as_buffer().to_pybytes() if text.is_valid else b""
            spans = line_spans(text)
            found = [blake2b(text[a:b], digest_size=16).digest() for (a, _), (_, b) in zip(spans, spans[1:])]
            pairs += found
            rows.append(np.full(len(found), row))
            lines.append(np.arange(len(found), dtype=np.int32))
        own = pa.array(np.concatenate(rows) if rows else [], pa.int64())
        yield pa.record_batch({"_id": batch.column("_id").take(own), "_text": batch.column("_text").take(own),
                               "line": pa.array(np.concatenate(lines) if lines else [], pa.int32()),
                               "pair": pa.array(pairs, pa.binary())})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lines = [], []
        for text, cuts, copy in zip(batch.column("text"), *(batch.column(k).to_pylist() for k in ("_cuts", "_copy"))):
            if not cuts:
                texts.append(text.as_py())
                lines.append(0)
                continue
            kept, gone = without_lines(text.as_buffer().to_pybytes(), {*cuts, *(i + 1 for i in cuts)})
            if copy and kept:
                kept, gone = text.as_buffer().to_pybytes(), 0
            texts.append(kept.decode())
            lines.append(gone)
        names = [n for n in batch.schema.names if n not in ("text", "_cuts", "_copy")]
        yield pa.record_batch([*(batch.column(n) for n in names), pa.array(texts, pa.string()), pa.array(lines, pa.int64())],
                              [*names, "text", "removed_lines"])


def remove_repeated_passages(docs: DataFrame, spare_near_copies: bool = False) -> DataFrame:
    """``docs`` with ``text`` freed of repeated passages of two or more lines, and ``removed_lines``.

    ``docs`` needs ``doc_id`` and ``text``; its other columns stay as they are.  A line goes if it
    lies in a passage that begins at an earlier place too, by ``doc_id`` and line, and doesn't
    overlap it there; rows without ``doc_id`` come first.  So every line stays somewhere, and a
    copy of a whole document becomes empty.  Repeated rows (equal in ``doc_id`` and text) count as
    one document and keep the same lines.  Null and empty texts stay as they are.  Single lines are
    never removed, however often they repeat; blank lines don't count as lines of a passage.

    With ``spare_near_copies``, a document that resembles an earlier one as a whole is left as it is,
    unless nothing of it would stay.  Cut down to its changed lines, it would no longer be recognised
    as a near-duplicate.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    key = ["_id", "_text"]
    rows = docs.select(*columns, F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_id"),
                       F.xxhash64("text").alias("_text"))
    found = stored(rows.select(*key, "text").mapInArrow(partial(_find, spare_near_copies), PAIRS), "line-pairs")
    pairs = found.where(F.col("line") != SKETCH_LINE)
    places = F.struct(*key, "line")
    repeated = (pairs.groupBy("pair").agg(F.min(places).alias("first"), F.max(places).alias("last"))
                .where("first <> last").drop("last"))
    # of three equal lines in a row, the second pair overlaps the first
    before = F.struct(*key, (F.col("line") - 1).alias("line"))
    again = pairs.join(repeated, "pair").where((F.col("first") != places) & (F.col("first") != before))
    copies = rows.select(*key).limit(0)
    if spare_near_copies:
        again = stored(again.select(*key, "line", "first"), "repeated-pairs")
        sketch = found.where(F.col("line") == SKETCH_LINE).groupBy(*key).agg(F.first("pair").alias("own"))
        earlier = sketch.select(F.col("_id").alias("_first_id"), F.col("_text").alias("_first_text"), F.col("own").alias("other"))
        copies = (again.select(*key, F.col("first._id").alias("_first_id"), F.col("first._text").alias("_first_text")).distinct()
                  .join(sketch, key).join(earlier, ["_first_id", "_first_text"]).select(*key, "own", "other")
                  .mapInArrow(_alike, "_id long, _text long").distinct())
    cuts = (again.groupBy(*key).agg(F.collect_set("line").alias("_cuts"))
            .join(copies.withColumn("_copy", F.lit(True)), key, "left"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in columns and f.name != "text")
    return rows.join(cuts, key, "left").drop(*key).mapInArrow(_cut, f"{schema}, text string, removed_lines long").select(*columns, "removed_lines")


def line_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier document holds."""
    return remove_repeated_passages(documents(spark, base))
