"""The prefix trie against plain dictionaries: long chains, wide nodes, copies, odd rows, small parts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from basketry.llm import conversation_trie as C

SCHEMA = "conv_id long, turn long, role string, text string, node string, part int"


def trie(convs):
    members, children, leaves, saved = (defaultdict(x) for x in (list, int, int, int))
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, held in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(held) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
                    hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items()), key=str)


@pytest.mark.parametrize("nodes", [100_000, 7])
def test_equals_plain_trie(spark, monkeypatch, nodes):
    monkeypatch.setattr(C, "PART_NODES", nodes)
    r = random.Random(nodes)
    # invented chat turns
    turn = lambda n: (r.choice(["user", "bot", ""]), "é" * r.randrange(n))
    convs = {i: [turn(3) for _ in range(r.randrange(6))] for i in range(120)}
    convs[200] = [turn(4) for _ in range(150)]  # one long chain, and others that leave it on the way
    convs |= {201 + i: convs[200][:r.randrange(150)] + [turn(4)] for i in range(6)}
    convs |= {300 + i: convs[200][:90] for i in range(40)}
    convs |= {400 + i: [("user", f"question {i}")] for i in range(60)}  # many children of one node
    rows = [(c, k, role or None, text or None, "x", 1) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in convs] + [(None,), (1,)], "conv_id long")
    turns = spark.createDataFrame(rows + [(None, 0, "user", "lost", None, None)], SCHEMA).repartition(6)
    assert sorted(map(tuple, C.prefix_trie(turns, ids).collect()), key=str) == trie(convs)


def test_order_of_turns_and_repeated_rows(spark):
    rows = [(1, 5, "a", "last"), (1, None, "a", "first"), (1, 2, "a", "x"), (1, 2, "a", "x")]
    got = C.prefix_trie(spark.createDataFrame([(*x, None, None) for x in rows], SCHEMA), spark.createDataFrame([(1,)], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == trie({1: [("a", "first"), ("a", "x"), ("a", "x"), ("a", "last")]})


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert C.prefix_trie(nothing, nothing.select("conv_id")).count() == 0
    assert C.prefix_trie(nothing, spark.createDataFrame([(4,)], "conv_id long")).count() == 1
