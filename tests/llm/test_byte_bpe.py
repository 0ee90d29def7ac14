"""Ids against the tiktoken library on whole texts, and the round trip through decoding."""

from __future__ import annotations

import os
import random

import tiktoken

from basketry.llm import byte_bpe as B


def ranks():
    return B.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], B.RANK_FILE))


def test_equals_library(spark, monkeypatch):
    r = random.Random(1)
    parts = ["The", " cat", "'s", "'", "  ", " \n\n", "\t", "123", " 4,5", "é", "ñandú", "日本", "🙂", "…", "<|endoftext|>",
             " ", " x", "\r\n", "aaaaaaaaaaaaaaaa"]
    rows = [(i, "".join(r.choice(parts) for _ in range(r.choice([0, 1, 2, 9, 200])))) for i in range(300)]
    rows += [(1000, None), (None, "no id"), (1001, "a" * 5000), (1002, " " * 3000), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' ids", "1 decoded").repartition(3)
    own = tiktoken.Encoding("own", pat_str=B.PATTERN, mergeable_ranks=B._ranks(ranks()), special_tokens={})
    want = sorted((str(d), own.encode_ordinary(t or ""), (t or "").encode()) for d, t in rows)
    got = B.decode(B.encode(docs, ranks()), ranks())
    assert got.columns == ["doc_id", "ids", "decoded"]
    assert sorted((str(x[0]), x[1], bytes(x[2])) for x in got.collect()) == want
    assert B.encoded_digests(docs.limit(0), ranks()).count() == 0
