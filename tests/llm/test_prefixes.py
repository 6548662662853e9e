"""Shared openings of conversations against a plain dictionary of prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from placesync.llm.batches import Scratch
from placesync.llm.prefixes import DoubleArray, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved, out = {}, {}, set()
    for opening in sorted(members, key=len, reverse=True):
        below = children[opening]
        leaves[opening] = sum(leaves[c] for c in below) or 1
        own = (len(members[opening]) - 1) * len(opening[-1][1]) if opening else 0
        saved[opening] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(members[opening]) if len(conversations[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        out.add(
            (
                min(members[opening]), len(opening), parent, len(members[opening]), len(below), leaves[opening],
                saved[opening], hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return out


def trie(spark, rows, ids, shard_turns):
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' AS k1", "0 AS depth")  # names that the operator uses itself
    known = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return [tuple(r) for r in prefix_trie(turns, known, Scratch(spark, "prefixes"), shard_turns).collect()]


@pytest.mark.parametrize("shard_turns", [4096, 12, 1])
def test_equals_a_dictionary_of_prefixes(spark, shard_turns):
    """Many copies, a common first turn, a long conversation and silent ones, with and without upper nodes."""
    pick = random.Random(5)
    conversations = {i: [("user", pick.choice("ab"))] + [(pick.choice(["user", "bot"]), pick.choice(["x", "yy", ""])) for _ in range(pick.randrange(5))] for i in range(60)}
    conversations |= {i: [("user", "a"), ("bot", "copy")] for i in range(100, 130)}
    conversations |= {200: [("user", "é" * 3)] * 40, -7: [], 300: []}
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    got = trie(spark, rows, conversations, shard_turns)
    want = plain_trie(conversations)
    assert len(got) == len(want) and set(got) == want


def test_odd_rows(spark):
    """NULL turns come first, NULL text is empty, repeated rows are turns, NULL ids take no part."""
    rows = [(1, 0, "a", "b"), (1, None, None, None), (2, 5, "", ""), (2, 6, "a", "b"), (3, 1, "a", "b"), (3, 1, "a", "b"), (None, 1, "a", "b")]
    want = plain_trie({1: [("", ""), ("a", "b")], 2: [("", ""), ("a", "b")], 3: [("a", "b"), ("a", "b")]})
    assert set(trie(spark, rows, [1, 2, 3, None], 4096)) == want
    assert trie(spark, [], [], 4096) == []
    assert trie(spark, [], [4], 4096) == [tuple(r) for r in plain_trie({4: []})]


def test_double_array_keeps_families_apart():
    trie = DoubleArray(50)
    pick = np.random.default_rng(1)
    edges, nodes = {}, np.array([0])
    for _ in range(4):
        parents, symbols = np.repeat(nodes, 6), pick.integers(0, 50, 6 * len(nodes))
        trie.add(parents, symbols)
        found = trie.child(parents, symbols)
        assert (found > 0).all()
        edges.update(zip(zip(parents.tolist(), symbols.tolist()), found.tolist()))
        nodes = np.unique(found)[:200]
    assert len(set(edges.values())) == len(edges)
    assert all(trie.child(np.array([p]), np.array([s]))[0] == node for (p, s), node in edges.items())
    absent = next(s for s in range(50) if (0, s) not in edges)
    assert trie.child(np.array([0]), np.array([absent]))[0] == -1
