"""Nodes of the prefix trie against a dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from skewkit.llm import prefix_trie
from skewkit.llm.prefix_trie import edges, pack, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def brute_force(chats: list[tuple[int, tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for i, turns in chats:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(i)
    out = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(i for i, turns in chats if turns == prefix))
        out.add(
            (
                min(ids),
                len(prefix),
                min(members[prefix[:-1]]) if prefix else None,
                len(ids),
                sum(len(p) == len(prefix) + 1 for p in below),
                leaves,
                saved,
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return out


def test_double_arrays_lead_to_every_node_and_no_other():
    rng = random.Random(3)
    sequences = sorted({tuple(rng.choices(range(1, 40), k=rng.randint(0, 6))) for _ in range(400)})
    lengths = np.array([len(s) for s in sequences])
    codes = np.array([c for s in sequences for c in s])
    parents, labels = edges(codes, np.cumsum(lengths) - lengths, lengths)
    base, check, places = pack(parents, labels)
    prefixes = {s[:n] for s in sequences for n in range(len(s) + 1)}
    assert len(places) == len(set(places.tolist())) == len(prefixes)
    found = set()
    stack = [((), 0)]
    while stack:
        prefix, state = stack.pop()
        found.add(prefix)
        for code in range(1, 40):
            place = base[state] + code
            if 0 < place < len(check) and check[place] == state:
                stack.append(((*prefix, code), place))
    assert found == prefixes


@pytest.mark.parametrize("shard_turns, partitions", [(1 << 18, 1), (20, 3), (1, 5)])
def test_nodes_equal_brute_force(spark, monkeypatch, shard_turns, partitions):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "CELL_IDS", 7)
    rng = random.Random(4)
    # Made-up turns; the role and text of some would be equal if joined without a mark.
    kinds = [("user", "hi"), ("use", "rhi"), ("", ""), ("assistant", "é"), ("assistant", "1 long answer " * 9)]
    chats = [(i * 3 - 200, tuple(rng.choices(kinds, k=rng.choice([0, 1, 2, 3, 3, 8])))) for i in range(150)]
    chats += [(1000 + i, (kinds[0],) * 3) for i in range(60)] + [(5000, (kinds[4],) * 30)]
    rows = [(i, [(r or None, t or None) for r, t in turns], "x") for i, turns in chats]
    rows.append((None, [("user", "hi")], "x"))
    table = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = [tuple(r) for r in prefix_nodes(table).select("id", "depth", "parent_id", "n_convs", "n_children",
                 "n_leaves", "saved_bytes", "ends_sha256").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    expected = brute_force(chats)
    assert len(found) == len(expected) and set(found) == expected


def test_conversations_without_turns_and_empty_table(spark):
    table = spark.createDataFrame([(4, None, None), (2, [], None), (2, [], None)], SCHEMA)
    (root,) = prefix_nodes(table).collect()
    ends = hashlib.sha256(b"2,2,4").hexdigest()
    assert (root["id"], root["depth"], root["parent_id"], root["n_convs"], root["ends_sha256"]) == (2, 0, None, 3, ends)
    assert (root["n_children"], root["n_leaves"], root["saved_bytes"]) == (0, 1, 0)
    assert prefix_nodes(table.limit(0)).collect() == []
