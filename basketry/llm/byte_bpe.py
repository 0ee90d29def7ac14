"""Byte-level BPE encoding that encodes each distinct word of the corpus once, and decoding.

Texts are split into pre-tokens with their positions.  A block of documents sends each of its
distinct words to the share of all words that its hash names.  There every distinct word is encoded
once, its ids go back to the blocks that hold it, and the blocks are put together by position.
Words and ids travel packed, a row for each block and share; positions are stored in buckets of
blocks and are not shuffled.

Decoding joins ids with the table of token bytes.  That table is the vocabulary, whose size is
fixed, so it goes to every task.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from . import tokens
from .storage import documents, stored_buckets

# How texts are split before encoding; no token crosses a split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# Bytes of text in a block of documents; a block is put together in one task.
BLOCK_BYTES = 4 << 20
# Distinct words whose ids a task remembers; beyond them, the least recently used are encoded again.
KNOWN_WORDS = 1 << 17
# Words whose ids are put together at once.
GATHERED_WORDS = 1 << 18


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _encoding(content: bytes) -> tiktoken.Encoding:
    """Encodes a whole pre-token, without splitting it again."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=_ranks(content), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in the order of their ids, and where each begins."""
    by_id = {rank: token for token, rank in _ranks(content).items()}
    parts = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0] + [len(x) for x in parts])


def _pack(values: np.ndarray) -> bytes:
    """Compress whole numbers below 2**32.  The four bytes of a number are kept apart, which packs better."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 9)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _deal(words: list[bytes], shares: int) -> Iterator[dict]:
    """Pack a block's distinct words by share, each with the steps between their numbers."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    share = tokens.hash_runs(np.frombuffer(b"".join(words), np.uint8), ends - sizes, ends) % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(share[order])) + 1) if words else ():
        yield {"share": int(share[own[0]]), "steps": _pack(np.diff(own, prepend=0)), "sizes": _pack(sizes[own]),
               "text": zstandard.compress(b"".join([words[i] for i in own.tolist()]), 9)}


def _split(shares: int):
    """A row for each block of documents: its distinct words by share, and their places in its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, number = regex.compile(PATTERN).findall, 0
        for batch in batches:
            for row, data, at in tokens.slices(batch.column("text"), BLOCK_BYTES):
                known: dict[str, int] = {}
                places, counts, text, at = [], [], data.tobytes(), at.tolist()
                for a, b in zip(at, at[1:]):
                    words = find(text[a:b].decode())
                    for word in set(words).difference(known):
                        known[word] = len(known)
                    places.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
                    counts.append(len(words))
                # frequent words get low numbers, which pack better
                places = np.concatenate(places)
                by_use = np.argsort(-np.bincount(places, minlength=len(known)), kind="stable")
                rank = np.empty(len(known), np.uint32)
                rank[by_use] = np.arange(len(known))
                names = list(known)
                yield pa.RecordBatch.from_pylist([{
                    "block": (TaskContext.get().partitionId() << 32) + number,
                    "doc_ids": batch.column("doc_id").slice(row, len(counts)).to_pylist(), "counts": counts,
                    "places": _pack(rank[places]),
                    "words": list(_deal([names[i].encode() for i in by_use.tolist()], shares))}], BLOCKS)
                number += 1
    return run


BLOCKS = pa.schema({
    "block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "counts": pa.list_(pa.int32()), "places": pa.binary(),
    "words": pa.list_(pa.struct({"share": pa.int32(), "steps": pa.binary(), "sizes": pa.binary(), "text": pa.binary()}))})


def _encode(content):
    """Replace the words of each share by their ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(content.value).encode_ordinary
        known = lru_cache(KNOWN_WORDS)(lambda word: encode(word.decode()))
        for batch in batches:
            sizes, ids = [], []
            for lengths, text in zip(batch.column("sizes").to_pylist(), batch.column("text").to_pylist()):
                at, text = np.cumsum(np.append(0, _unpack(lengths))).tolist(), zstandard.decompress(text)
                own = [known(text[a:b]) for a, b in zip(at, at[1:])]
                sizes.append(_pack(np.fromiter(map(len, own), np.uint32, len(own))))
                ids.append(_pack(np.fromiter(chain.from_iterable(own), np.uint32)))
            yield pa.record_batch([batch.column("of"), batch.column("steps"), pa.array(sizes, pa.binary()),
                                   pa.array(ids, pa.binary())], ["of", "steps", "sizes", "ids"])
    return run


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts`` and have ``sizes``, one after another."""
    first = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - first, sizes) + np.arange(int(sizes.sum()))]


def _assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of a block's words in the order of its texts, and cut them by document."""
    block, none = blocks.to_pylist()[0], [np.zeros(0, np.int64)]
    places = _unpack(block["places"])
    sizes = np.concatenate([_unpack(x) for x in words["sizes"].to_pylist()] or none).astype(np.int64)
    ids = np.concatenate([_unpack(x) for x in words["ids"].to_pylist()] or none).astype(np.int32)
    by_number = np.argsort(np.concatenate([np.cumsum(_unpack(x)) for x in words["steps"].to_pylist()] or none))
    starts, sizes = (np.cumsum(sizes) - sizes)[by_number], sizes[by_number]
    own = np.concatenate([_gather(ids, starts[part], sizes[part])
                          for part in np.array_split(places, 1 + len(places) // GATHERED_WORDS)])
    ends = np.append(0, np.cumsum(sizes[places]))[np.append(0, np.cumsum(block["counts"]))]
    return pa.table({"doc_id": pa.array(block["doc_ids"], pa.int64()),
                     "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own))})


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The token ids of each document's whole text: ``(doc_id, ids)``.

    ``docs`` needs ``doc_id`` and ``text``; ``ranks`` is the content of a rank file.  There is one
    row for each input row, also for repeated ones; a null or empty text has no ids.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored_buckets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                            .mapInArrow(_split(shares), from_arrow_schema(BLOCKS)), "word-blocks", "block", shares)
    words = blocks.select(F.col("block").alias("of"), F.inline("words")).repartition("share")
    found = words.mapInArrow(_encode(content), "of long, steps binary, sizes binary, ids binary")
    return (blocks.drop("words").groupBy("block").cogroup(found.groupBy("of"))
            .applyInArrow(_assemble, "doc_id long, ids array<int>"))


def _decode(content):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, starts = _token_bytes(content.value)
        sizes = np.diff(starts)
        for batch in batches:
            texts = [_gather(values, starts[ids], sizes[ids]).tobytes() if len(ids) else b""
                     for ids in tokens.int_lists(batch.column("ids"))]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])
    return run


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the tokens in ``ids`` stand for; null ids give no bytes."""
    content = encoded.sparkSession.sparkContext.broadcast(ranks)
    columns = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema) + ", decoded binary"
    return columns.mapInArrow(_decode(content), schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = list(tokens.int_lists(batch.column("ids")))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_tokens": pa.array([len(x) for x in lists], pa.int64()),
            "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in lists],
            "decoded_sha256": [hashlib.sha256(x.as_buffer() or b"").hexdigest() for x in batch.column("decoded")]})


def encoded_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode documents: number of tokens, and digests of the ids and of the decoded bytes."""
    content = docs.sparkSession.sparkContext.broadcast(ranks)
    # one Python worker decodes and hashes, where decode() would start another one
    return encode(docs, ranks).mapInArrow(
        lambda batches: _digest(_decode(content)(batches)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document, by the rank file in the folder ``TOKENIZER_DIR``."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encoded_digests(documents(spark, base, "doc_id", "text"), ranks)
