"""The tree of shared conversation starts, against sets of prefixes in plain Python. All turns are made up for the test."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from betaweave.llm.conversation_tree import shared_starts
from betaweave.llm.radix_tree import Node, insert

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv)
        ends[turns].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for start in members:
        if start:
            children[start[:-1]] += 1
    for start, convs in members.items():
        for depth in range(len(start) + 1):
            saved[start[:depth]] += (len(convs) - 1) * len(start[-1][1]) if start else 0
            leaves[start[:depth]] += not children[start]
    return sorted((
        (min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), children[start], leaves[start], saved[start],
         sha256(",".join(map(str, sorted(ends[start]))).encode()).hexdigest()) for start, convs in members.items()), key=repr)


def found(spark, rows, members=None):
    members = spark.createDataFrame([(m,) for m in members], "conv_id long") if members is not None else None
    return sorted((tuple(row) for row in shared_starts(spark.createDataFrame(rows, SCHEMA), members).collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 8, 40])
def test_equals_sets_of_prefixes(spark, parts):
    rng = np.random.default_rng(parts)
    conversations = {c: tuple(("user" if i % 2 else "", "ab"[:rng.integers(0, 3)] * int(rng.integers(1, 3))) for i in range(rng.integers(0, 7))) for c in range(300)}
    conversations |= {c: conversations[7] for c in range(5000, 5100)}
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert found(spark, rows, list(conversations)) == expected(conversations)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_nested_starts_and_missing_values(spark):
    rows = [(c, turn, "user", f"t{turn}") for c in range(1, 60) for turn in range(c)]
    rows += [(70, 3, "a", "late"), (70, None, "a", "first"), (None, 0, "a", "nobody's")]
    conversations = {c: tuple(("user", f"t{turn}") for turn in range(c)) for c in range(1, 60)} | {70: (("a", "first"), ("a", "late"))}
    assert found(spark, rows) == expected(conversations)


def test_empty_tables_and_clashing_columns(spark):
    assert found(spark, []) == []
    assert found(spark, [], [4, 9]) == expected({4: (), 9: ()})
    row = spark.sql("SELECT 1L AS conv_id, 0L AS turn, 'u' AS role, 'hé' AS text, 5 AS place, 6 AS part, 7 AS sequence, 8 AS node")
    assert sorted((tuple(r) for r in shared_starts(row).collect()), key=repr) == expected({1: (("u", "hé"),)})


def test_radix_tree_holds_what_was_put_in():
    rng = np.random.default_rng(3)
    keys = {rng.integers(0, 256, rng.integers(0, 4), np.uint8).tobytes(): i for i in range(3000)}
    keys |= {bytes([9, 9, 9, i]): i for i in range(40)} | {bytes([9, 9, 8, i]): i for i in range(12)}
    root = Node(b"")
    for key, value in keys.items():
        insert(root, key, value)
    held, layouts, stack = {}, set(), [(root, b"")]
    while stack:
        node, start = stack.pop()
        start += node.path
        layouts.add(node.layout)
        if node.value is not None:
            held[start] = node.value
        stack.extend((child, start) for _, child in node)
    assert held == keys and layouts == {4, 16, 48, 256}
