"""The Merkle manifest, against hashing in plain Python."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from betaweave.llm.merkle_manifest import address, build_manifest, tree_size, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree, at):
    for level in tree[:-1]:
        first = at // 8 * 8
        yield level[first:at], level[at + 1:first + 8]
        at //= 8


def expected(rows, altered=lambda row: row):
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf(row) for row in groups[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    for place, name in enumerate(names):
        for at, row in enumerate(groups[name]):
            steps = [*siblings(trees[name], at), *siblings(top, place)]
            folded = leaf(altered(row))
            for before, after in steps:
                folded = digest(*before, folded, *after)
            proof = digest(*(node for before, after in steps for node in before + after))
            yield row[0], leaf(row), trees[name][-1][0], top[-1][0], proof, folded, folded == top[-1][0]


def checked(spark, rows, altered=lambda df: df):
    table = spark.createDataFrame(rows, SCHEMA)
    found = verify(altered(table), build_manifest(table)).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    return sorted((tuple(row) for row in found.collect()), key=repr)


def test_equals_plain_hashing(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", [None, "en", "dé", "", "zz"][min(i % 11, 4)], i if i % 5 else None, "Été " * (i % 4)) for i in range(700)]
    rows += [(1000, "s", "lone", 0, None), (None, None, None, None, None)]
    assert checked(spark, rows) == sorted(expected(rows), key=repr)


def test_groups_over_several_blocks(spark):
    rows = [(i, "s", "en" if i % 9 else "de", 1, f"text {i}") for i in range(4096 * 9 // 8 + 30)]
    lower = lambda row: (*row[:4], row[4].upper() if row[0] % 3 == 0 else row[4])
    changed = lambda df: df.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    found = checked(spark, rows, changed)
    assert found == sorted(expected(rows, lower), key=repr)
    assert sum(row[-1] for row in found) == sum(row[0] % 3 != 0 for row in rows)


def test_one_row_is_its_own_root(spark):
    row = (5, "s", "en", 3, "abc")
    assert checked(spark, [row]) == [(5, leaf(row), leaf(row), leaf(row), digest(), leaf(row), True)]


def test_repeated_keys_unknown_rows_and_other_groups(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "b", "en", 1, "y"), (2, "a", "de", 1, "z")]
    assert [row[-1] for row in checked(spark, rows)] == [True] * 4
    moved = checked(spark, rows, lambda df: df.withColumn("lang", F.lit("fr")).unionByName(spark.sql("SELECT 9L AS doc_id, 'a' AS source, 'en' AS lang, 1L AS n_chars, 'x' AS text")))
    assert [row[-1] for row in moved] == [False] * 5 and moved[-1] == (9, *[None] * 5, False)


def test_empty_table_and_clashing_columns(spark):
    assert checked(spark, []) == []
    row = spark.sql("SELECT 1L AS doc_id, 's' AS source, 'en' AS lang, 1L AS n_chars, 'x' AS text, 7 AS key, 8 AS tree, 9 AS position, 1 AS digest")
    assert [found["verified"] for found in verify(row, build_manifest(row)).collect()] == [True]


@pytest.mark.parametrize("height", range(5))
def test_every_node_has_its_own_place(height):
    places = np.concatenate([address(height + 1, depth, np.arange(8**depth)) for depth in range(height + 1)])
    assert sorted(places) == list(range(tree_size(height + 1)))


def test_lower_trees_lie_together():
    # Two upper levels come first; each of the 64 trees below takes 73 places in a row: its root, then eight trees of nine nodes.
    assert address(5, 2, np.array([0, 1, 63])).tolist() == [9, 9 + 73, 9 + 63 * 73]
    assert address(5, 4, np.array([0, 63])).tolist() == [9 + 1 + 1, 9 + 72] and address(5, 4, np.array([64])) == 9 + 73 + 2
