"""Exact and near duplicates and repeated passages, against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from betaweave.llm import exact_dedup, near_duplicates, repeated_passages, suffixes

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("weak_hash", [False, True])
def test_exact_groups_even_when_hashes_collide(spark, weak_hash):
    rows = [(5, "a b"), (3, "ab"), (4, "a  b"), (7, "a  b"), (8, None), (9, " "), (1, "ba"), (2, "x"), (2, "x"), (None, "ab")]
    content_hash = (lambda text: F.substring(F.md5(text), 1, 0)) if weak_hash else F.md5
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(table(spark, rows), content_hash).collect()}
    assert found == {(5, 4, 5, False), (3, 4, 5, False), (4, 4, 5, True), (7, 4, 5, False), (None, 4, 5, False),
                     (8, 9, 2, False), (9, 9, 2, True), (1, 1, 1, True), (2, 2, 2, True)}
    kept = exact_dedup.drop_duplicates(table(spark, rows).withColumn("content", F.lit(1)), content_hash)
    assert kept.columns == ["doc_id", "text", "content"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 9]


def components(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = [w for w in SPACES.split((text or "").lower()) if w]
        sets[doc_id] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(x), root(i)) for i, x in sets.items()}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (1, 80)])
def test_near_duplicates_find_every_component(spark, words, percent):
    r = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    bases = [r.choices(vocabulary, k=r.choice([1, 5, 9, 12, 18, 25, 60])) for _ in range(60)]
    rows = [(500, None), (501, ""), (502, " ")]
    for i in range(400):
        text = list(r.choice(bases))
        for _ in range(r.choice([0, 1, 1, 2])):
            text[r.randrange(len(text))] = r.choice(vocabulary)
        rows.append((i, " ".join(text)))
    found = near_duplicates.near_duplicates(table(spark, rows), near_duplicates.Similarity(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, words, percent)


def test_empty_tables(spark):
    none = table(spark, [])
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0


def test_suffixes_are_sorted_with_their_common_prefixes():
    r = random.Random(2)
    for letters in (b"a", b"ab", b"abcdef \n"):
        text = bytes(r.choices(letters, k=700))
        data = np.frombuffer(text, np.uint8)
        order = suffixes.suffix_order(data, 50)
        keys = [text[i : i + 50] for i in order]
        assert sorted(order.tolist()) == list(range(700)) and keys == sorted(keys)
        shared = [0] + [next((k for k in range(min(len(x), len(y))) if x[k] != y[k]), min(len(x), len(y))) for x, y in zip(keys, keys[1:])]
        assert suffixes.common_prefixes(data, order, 50).tolist() == shared


def test_repeated_passages_match_brute_force(spark):
    r = random.Random(3)
    words = ["".join(r.choices("etaoin", k=r.randint(1, 7))) for _ in range(60)] + ["éß"]
    passages = [" ".join(r.choices(words, k=r.choice([6, 10, 40]))) for _ in range(25)]
    rows = [(i, " ".join(r.choice(passages if r.random() < 0.4 else words) for _ in range(r.choice([0, 1, 5, 40])))) for i in range(200)]
    rows += [(600, "a" * 300), (601, "b" + "a" * 200), (602, None), (603, "ab" * 200), (604, "ab" * 150 + "c")]
    first, wanted = {}, {}
    for doc_id, text in rows:
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        covered = np.zeros(len(data), bool)
        for k, string in enumerate(strings):
            if first.setdefault(string, doc_id) < doc_id:
                covered[k : k + 50] = True
        wanted[doc_id] = np.frombuffer(data, np.uint8)[~covered].tobytes()
    found = repeated_passages.remove_repeats(table(spark, rows)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == wanted


def test_phrases_shorter_than_the_length_stay(spark):
    phrase = "the quick brown fox jumps over the lazy dogs. "[:45]
    rows = [(k, f"{a * 60}{phrase}{b * 60}") for k, (a, b) in enumerate(["qx", "zk"])]
    found = repeated_passages.remove_repeats(table(spark, rows)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == dict(rows)
