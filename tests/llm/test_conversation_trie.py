"""Conversations in this file are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm import conversation_trie as trie


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """(smallest member, depth) -> parent, members, children, leaves, saved bytes, endings."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for path, who in members.items():
        below = [p for p in members if p[:len(path)] == path]
        out[who[0], len(path)] = (
            members[path[:-1]][0] if path else None, len(who), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:len(p)] == p and len(q) > len(p) for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            [c for c in who if len(conversations[c]) == len(path)],
        )
    return out


@pytest.mark.parametrize("rows_per_shard,segment", [(250_000, 4096), (40, 3)])
def test_equals_brute_force(spark, monkeypatch, rows_per_shard, segment):
    monkeypatch.setattr(trie, "ROWS_PER_SHARD", rows_per_shard)
    monkeypatch.setattr(trie, "TURNS_PER_SEGMENT", segment)
    pick = random.Random(4)
    said = [("user", "hi"), ("user", "où?"), ("userh", "i"), ("assistant", "")]
    made = {c: pick.choices(said, [8, 3, 1, 1], k=pick.choice([0, 1, 2, 3, 5, 9])) for c in range(60)}
    made[70] = made[71] = [("user", "x" * 100_000)] * 2
    rows = [(c, t, None if not text else role, text or None, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    made = {c: [(role if text else "", text) for role, text in turns] for c, turns in made.items()}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    nodes, ends = trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in made], "conv_id long"))
    ending = defaultdict(list)
    for r in ends.collect():
        ending[bytes(r.node)].append(r.conv_id)
    got = {(r.conv_id, r.depth): (*r[3:], sorted(ending[bytes(r.node)])) for r in nodes.collect()}
    assert got == tree_of(made)


def test_ties_and_empty_table(spark):
    kind = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b"), (2, 0, "user", "b")]
    nodes, _ = trie.conversation_trie(spark.createDataFrame(rows, kind))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes.collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 3, 1)]
    nodes, ends = trie.conversation_trie(spark.createDataFrame([], kind))
    assert nodes.count() == ends.count() == 0


def test_slots_have_no_gaps():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = trie.NodeTable(digests)
    assert sorted(table.find(digests)) == list(range(5000))
    assert (table.find(digests + np.uint64(1)) == -1).all()
