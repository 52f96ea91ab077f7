"""The tree of conversation openings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from orebody.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = [o for o in below if len(o) == len(node) + 1]
        leaves = [o for o in below if not any(len(x) == len(o) + 1 and x[:-1] == o for x in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        ends = ",".join(str(i) for i in sorted(i for i in ids if tuple(conversations[i]) == node))
        above = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), above, len(ids), len(parents), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize(("seed", "batch"), [(1, 10_000), (2, 7), (3, 1), (4, 3)])
def test_tree_equals_plain_tree(spark, seed, batch):
    made = random.Random(seed)
    lines = [("user", "Hi"), ("user", ""), ("", "Hi there"), ("bot", "H\U0001f600")]  # made-up turns
    conversations = {i: [made.choice(lines[: 1 + i % 4]) for _ in range(made.randrange(6))] for i in range(0, 240, 2)}
    conversations |= {i: [lines[0], lines[2]] for i in range(1, 80, 2)}  # many copies of one
    conversations[500] = [lines[3]] * 300
    rows = [(i, n, role or None, text or None) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    made.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == len(set(got))
    assert set(got) == plain_tree(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a", 9), (1, 0, "user", "b", 9), (2, 0, "user", "a", 9), (None, 0, "user", "a", 9), (3, 5, "x", "y", 9), (3, 5, "x", "y", 9)]
    turns = spark.createDataFrame(rows, TURNS + ", depth int")
    want = plain_tree({1: [("user", "a"), ("user", "b")], 2: [("user", "a")], 3: [("x", "y"), ("x", "y")]})
    assert {tuple(r) for r in prefix_tree(turns).collect()} == want
    assert prefix_tree(turns.limit(0)).count() == 0
    assert {tuple(r) for r in prefix_tree(turns.limit(0), turns.where("conv_id = 3")).collect()} == plain_tree({3: []})
