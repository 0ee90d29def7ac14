"""Removal of repeated byte strings against a look at every string, and the order of suffixes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketry.llm import repeated_strings as S


def brute(rows, length):
    seen, out = set(), []
    for d, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            own = data[i:i + length]
            if own in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(own)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((d, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("portion", [3_000, 10])
def test_equals_a_look_at_every_string(spark, monkeypatch, portion):
    monkeypatch.setattr(S, "SORTED_ROWS", portion)
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdeé ") for _ in range(9))
    passages = ["".join(word() for _ in range(r.choice([11, 12, 30, 60]))) for _ in range(12)]
    rows = [(i, "".join(r.choice([word(), word(), r.choice(passages)]) for _ in range(r.randrange(8)))) for i in range(150)]
    rows += [(200, "x" * 150), (201, "x" * 120), (202, None), (203, rows[3][1]), (204, "ab" * 90), (205, passages[0][:99])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted((*x[:4], bytes(x[4])) for x in S.remove_repeated_strings(docs).collect())
    assert got == brute(rows, 100)


def test_suffix_order():
    r = np.random.default_rng(9)
    rows = r.integers(97, 99, (600, 100)).astype(np.uint8)
    rows[:, :90] = rows[r.integers(0, 3, 600), :90]  # long common prefixes
    order, kind = S.sorted_suffixes(rows)
    strings = [rows[i].tobytes() for i in order]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (np.diff(kind) == 0).tolist()


def test_odd_rows(spark):
    text = "".join(str(i * i) for i in range(100))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, None, 1), (2, text, 2)], "doc_id long, text string, place int")
    got = sorted((x[0] or 0, x[1], x[2]) for x in S.remove_repeated_strings(docs).collect())
    n = len(text)
    assert got == [(0, 0, 0), (1, n, 0), (1, n, 0), (2, n, n)]
    assert S.remove_repeated_strings(docs.limit(0)).count() == 0
