"""The trie of conversation beginnings against one built from nested prefixes.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rackline.llm import prefix_trie
from rackline.llm.prefix_trie import build_prefix_trie, choose_splitters

TURNS = "conv_id long, turn long, role string, text string, depth string, words string"


def brute_force(conversations):
    """Rows of all nodes from {conv_id: [(role, text), ...]}."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        rows.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
            sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1]))
                for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.fixture
def shards(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda number: spark.conf.set("spark.sql.shuffle.partitions", number)
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("number, ids_at_once", [(1, 50_000), (3, 2), (40, 7)])
def test_nodes_equal_brute_force(spark, shards, monkeypatch, number, ids_at_once):
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", ids_at_once)
    shards(number)
    rng = random.Random(number)
    common = [("user", "one  two\nthree"), ("assistant", "a b c")]
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["", "x", "x y", " z "]))
                         for _ in range(rng.randint(1, 4))] for i in range(150)}
    # A third of all conversations are equal, and as many share a long beginning.
    conversations |= {i: common for i in range(150, 300)}
    conversations |= {i: common * 20 + [("user", str(i))] for i in range(300, 450)}
    rows = [(c, None if t == 0 else t, r or None, x or None, "d", "w")
            for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    conversations |= {900: [], 901: []}
    rows.append((None, 1, "user", "belongs nowhere", "d", "w"))
    ids = spark.createDataFrame([(c,) for c in [*conversations, 900, None]], "conv_id long")
    got = build_prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(conversations)


def test_one_conversation_and_none(spark):
    turns = spark.createDataFrame([(5, 1, "user", "hi", "", "")], TURNS)
    assert sorted(map(tuple, build_prefix_trie(turns).collect()), key=repr) == \
        brute_force({5: [("user", "hi")]})
    assert build_prefix_trie(turns.limit(0)).collect() == []


def test_splitters_are_short_and_part_equal_conversations():
    one, other = "a" * 32, "b" * 32
    assert choose_splitters([(one * 9, 1), (other * 9, 2)], 2) == [(other, float("-inf"))]
    assert choose_splitters([(one, i) for i in range(4)], 2) == [(one, 2)]
    assert choose_splitters([], 4) == []
