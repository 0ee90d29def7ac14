"""Removal of long byte strings that occur earlier in the corpus, by sorting suffixes.

Only suffixes that can repeat are sorted.  Every string of the wanted length holds an anchor: a
short gram with the smallest hash in it, the first of several.  Equal strings hold the same anchor, so
a string can only repeat if its anchor's gram does, and all its occurrences meet where that gram is
dealt to.  There the suffixes that the gram anchors are sorted deep-shallow: a multikey sort on machine words to a
shallow depth, then blind tries for the groups that are still tied and not all equal.  Of equal
neighbours all but the earliest are removed.

Grams with very many occurrences are first sorted in portions.  Each portion passes on only its
first occurrence of every surrounding, so copies never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tokens
from .storage import documents, stored

LENGTH = 100
GRAM = 32  # a power of two
# Surroundings of grams that are sorted together, and machine words of the shallow sort.
SORTED_ROWS = 3_000
SHALLOW_WORDS = 6


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    span, out = 1, values
    while 2 * span <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    return pick(out[:len(out) - (width - span)], out[width - span:]) if width > span else out


def anchors(data: np.ndarray, at: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """``(places, gram hashes, first, last)`` of the anchors of all whole strings of ``length`` bytes.

    The strings of an anchor start from ``first`` to ``last`` bytes before it.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, span = tokens.mix(data.astype(np.uint64), 31), 1
    with np.errstate(over="ignore"):
        while span < GRAM:
            grams = (grams[:-span] * np.uint64(0x9E3779B97F4A7C15)) ^ (grams[span:] + (grams[span:] >> np.uint64(29)))
            grams *= np.uint64(0xBF58476D1CE4E5B9)
            span *= 2
    grams = tokens.mix(grams) | np.uint64(1)
    least = _sliding(grams, length - GRAM + 1, np.minimum)
    inside = np.repeat(at[1:], np.diff(at))[:len(least)] - np.arange(len(least)) >= length
    least = np.concatenate([np.zeros(length - GRAM, np.uint64), np.where(inside, least, 0), np.zeros(length - GRAM, np.uint64)])
    reach = length - GRAM
    places = np.flatnonzero(_sliding(least, reach + 1, np.maximum) == grams)
    # a row for each place: does its gram stand there already, and is it the least from there on
    back = lambda x: np.lib.stride_tricks.sliding_window_view(x, reach + 1)[places]
    own = grams[places][:, None]
    again = back(np.concatenate([np.zeros(reach, np.uint64), grams]))[:, :-1] == own
    start = np.where(again.any(axis=1), reach - np.argmax(again[:, ::-1], axis=1), 0)
    mine = (back(least) == own) & (np.arange(reach + 1) >= start[:, None])
    some = mine.any(axis=1)
    first, last = reach - np.argmax(mine, axis=1), np.argmax(mine[:, ::-1], axis=1)
    return places[some], grams[places][some], first[some], last[some]


def _trie_order(strings: list[bytes]) -> list[int]:
    """The order of strings, by a blind trie that keeps only branching places."""
    leaves = [0]
    root: list = [None, {}, 0]  # place of the branch, branches by byte, any leaf below
    for i, own in enumerate(strings[1:], 1):
        node = root
        while node[0] is not None and own[node[0]] in node[1]:  # walk down blindly
            node = node[1][own[node[0]]]
        other = strings[node[2]]
        place = next((k for k in range(len(own)) if own[k] != other[k]), None)
        leaves.append(i)
        if place is None:
            node = root
            while node[0] is not None:
                node = node[1][own[node[0]]]
            node[1].setdefault("same", []).append(i)
            continue
        node = root
        while node[0] is not None and node[0] < place:
            node = node[1][own[node[0]]]
        if node[0] != place:  # a new branch above what stood here
            below = [node[0], node[1], node[2]]
            node[0], node[1] = place, {other[place]: below}
        node[1][own[place]] = [None, {}, i]
    order, stack = [], [root]
    while stack:
        place, below, leaf = stack.pop()
        if place is None:
            order += [leaf, *below.get("same", [])]
        else:
            stack += [below[k] for k in sorted(below, reverse=True)]
    return order


def sorted_suffixes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, class)`` of equally long byte strings, the rows of a matrix; equal strings share a class."""
    wide = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    wide[:, :rows.shape[1]] = rows
    words = wide.view(">u8").astype(np.uint64)
    order = np.lexsort(words[:, :SHALLOW_WORDS][:, ::-1].T)
    words = words[order]
    tied = (words[1:, :SHALLOW_WORDS] == words[:-1, :SHALLOW_WORDS]).all(axis=1)
    equal = tied & (words[1:] == words[:-1]).all(axis=1)
    starts = np.flatnonzero(np.append(True, ~tied))
    for k in np.unique(np.searchsorted(starts, np.flatnonzero(tied & ~equal) + 1, side="right") - 1).tolist():
        a, b = starts[k], starts[k + 1] if k + 1 < len(starts) else len(rows)
        own = order[a:b]
        order[a:b] = own[_trie_order([x.tobytes() for x in rows[own]])]
        words[a:b] = wide[order[a:b]].view(">u8")
        equal[a:b - 1] = (words[a + 1:b] == words[a:b - 1]).all(axis=1)
    return order, np.cumsum(np.append(0, ~equal)) if len(rows) else order


def _key(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_id"),
                       F.xxhash64("text").alias("_text"), "doc_id", "text")


def _find(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in tokens.slices(batch.column("text")):
                places, grams, first, last = anchors(data, at, length)
                text = np.searchsorted(at, places, side="right") - 1
                own = pa.array(text + row)
                yield pa.record_batch({"_id": batch.column("_id").take(own), "_text": batch.column("_text").take(own),
                                       "place": pa.array(places - at[text], pa.int32()), "gram": pa.array(grams.view(np.int64)),
                                       "first": pa.array(first, pa.int16()), "last": pa.array(last, pa.int16())})
    return run


AROUND = "gram long, part int, _id long, _text long, place int, before int, around binary"


def _surround(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("gram", "part", "_id", "_text", "place", "before", "around")}
            for i, text, found in zip(batch.column("_id").to_pylist(), batch.column("text"), batch.column("grams").to_pylist()):
                whole = text.as_buffer().to_pybytes()
                digest = found[0]["_text"]
                for x in found:
                    for k, v in zip(out, (x["gram"], x["part"], i, digest, x["place"], x["first"],
                                          whole[x["place"] - x["first"]:x["place"] - x["last"] + length])):
                        out[k].append(v)
            yield pa.record_batch([pa.array(out["gram"], pa.int64()), pa.array(out["part"], pa.int32()),
                                   pa.array(out["_id"], pa.int64()), pa.array(out["_text"], pa.int64()),
                                   pa.array(out["place"], pa.int32()), pa.array(out["before"], pa.int32()),
                                   pa.array(out["around"], pa.binary())], list(out))
    return run


MARKS = AROUND + ", start int, stop int"


def _sort_portion(length: int):
    """Spans of repeated strings, and the first occurrence of each surrounding."""
    reach = length - GRAM

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_id", "ascending"), ("_text", "ascending"), ("place", "ascending")])
        around, before = table["around"].to_pylist(), table["before"].to_pylist()
        ids, texts, place = (np.asarray(table[k]) for k in ("_id", "_text", "place"))
        first: dict[tuple, int] = {}
        twin = [first.setdefault((b, x), i) for i, (b, x) in enumerate(zip(before, around))]
        own = sorted(first.values())
        padded = np.zeros((len(own), 2 * reach + GRAM), np.uint8)
        valid = np.zeros((len(own), reach + 1), bool)
        for n, i in enumerate(own):
            left = reach - before[i]
            padded[n, left:left + len(around[i])] = np.frombuffer(around[i], np.uint8)
            valid[n, left:max(left, left + len(around[i]) - length + 1)] = True
        row, offset = np.nonzero(valid)
        windows = np.lib.stride_tricks.sliding_window_view(padded, length, axis=1)[row, offset]
        order, kind = sorted_suffixes(windows)
        # of equal strings the earliest is the one whose document and start come first
        begin = place[np.array(own, int)][row] + offset - reach if len(own) else row
        rank = np.empty(len(row), int)
        rank[np.lexsort((begin, row))] = np.arange(len(row))
        by = np.lexsort((begin[order], texts[np.array(own, int)][row][order], ids[np.array(own, int)][row][order], kind)) if len(row) else order
        order, kind = order[by], kind[by]
        head = np.flatnonzero(np.append(True, kind[1:] != kind[:-1])) if len(kind) else kind
        lead = order[np.repeat(head, np.diff(np.append(head, len(kind))))] if len(kind) else order
        o = np.array(own, int)
        same = lambda a, b: (ids[o[row[a]]] == ids[o[row[b]]]) & (texts[o[row[a]]] == texts[o[row[b]]]) & (begin[a] == begin[b])
        repeated = np.zeros(valid.shape, bool)
        later = order[~same(order, lead)] if len(order) else order
        repeated[row[later], offset[later]] = True
        # a surrounding that occurs again repeats all its strings; a first one those found above
        here = np.stack([ids, texts, place])
        twin = np.array(twin, int)
        sizes = np.array([len(x) for x in around], int)
        again = np.flatnonzero((here != here[:, twin]).any(axis=0) & (sizes >= length)) if len(twin) else twin
        first_byte = place - np.array(before, int)
        spans = list(zip(again.tolist(), first_byte[again].tolist(), (first_byte + sizes)[again].tolist()))
        for n in np.flatnonzero(repeated.any(axis=1)).tolist():
            i = own[n]
            edge = np.flatnonzero(np.diff(np.concatenate([[0], repeated[n], [0]])))
            for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
                spans.append((i, int(place[i]) + a - reach, int(place[i]) + b - 1 - reach + length))
        marked = table.take(pa.array([i for i, _, _ in spans], pa.int64()))
        marked = marked.set_column(marked.schema.get_field_index("around"), "around", pa.nulls(len(spans), pa.binary()))
        marked = marked.append_column("start", pa.array([a for _, a, _ in spans], pa.int32()))
        marked = marked.append_column("stop", pa.array([b for _, _, b in spans], pa.int32()))
        kept = table.take(pa.array(own, pa.int64())) if pa.compute.any(pa.compute.greater_equal(table["part"], 0)).as_py() else table[:0]
        for name in ("start", "stop"):
            kept = kept.append_column(name, pa.nulls(kept.num_rows, pa.int32()))
        return pa.concat_tables([marked, kept])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, gone, runs = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            whole = text.as_buffer().to_pybytes() if text.is_valid else b""
            at, parts, merged = 0, [], []
            for x in sorted((x["start"], x["stop"]) for x in spans or []):
                if merged and x[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], x[1])
                else:
                    merged.append(list(x))
            for a, b in merged:
                parts.append(whole[at:a])
                at = b
            kept.append(b"".join(parts) + whole[at:])
            sizes.append(len(whole))
            gone.append(len(whole) - len(kept[-1]))
            runs.append(len(merged))
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                               pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text without the byte strings of ``length`` that also start earlier.

    Earlier means a smaller ``doc_id``, or an earlier start in the same text; strings are judged on
    the input, may overlap and never cross texts.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (bytes, which may cut a character) for each
    input row.  Null counts as empty.  Repeated rows, equal in ``doc_id`` and text, are one document;
    rows without ``doc_id`` come first.
    """
    docs, key = _key(docs), ["_id", "_text"]
    found = stored(docs.select(*key, "text").mapInArrow(_find(length), "_id long, _text long, place int, gram long, first short, last short"), "anchors")
    often = found.groupBy("gram").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    portions = F.ceil(F.col("times") / SORTED_ROWS)
    grams = (found.join(often, "gram").select(
        *key, F.struct("gram", "place", "first", "last", "_text", F.when(portions > 1, F.pmod(F.xxhash64(*key), portions))
                       .otherwise(-1).cast("int").alias("part")).alias("x"))
             .groupBy(*key).agg(F.collect_list("x").alias("grams")))
    around = (docs.join(grams, key).select("_id", "text", "grams").mapInArrow(_surround(length), AROUND))
    # grams that are rare enough to be sorted at once share portions of about the same size
    shares = max(1, found.count() // SORTED_ROWS)
    deal = F.when(F.col("part") < 0, F.pmod("gram", F.lit(shares))).otherwise(F.col("gram"))
    portion = stored(around.groupBy(deal.alias("deal"), "part").applyInArrow(_sort_portion(length), MARKS), "sorted-portions")
    rest = (portion.where("start is null").drop("start", "stop").withColumn("part", F.lit(-1))
            .groupBy("gram").applyInArrow(_sort_portion(length), MARKS))
    spans = (portion.unionByName(rest).where("start is not null").groupBy(*key)
             .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    return docs.join(spans, key, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_strings(spark: SparkSession, base: str) -> DataFrame:
    """Bytes removed from every document because a string of 100 bytes stands earlier in the corpus."""
    found = remove_repeated_strings(documents(spark, base, "doc_id", "text"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
