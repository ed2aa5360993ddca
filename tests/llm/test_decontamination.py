"""Passages of benchmark items in documents, against a search for every passage."""

import re

import numpy as np
import pytest

from betaweave.llm.decontamination import Passage, contaminated_words, word_hashes

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
VOCABULARY = ["red", "blue", "été", "42", "grün", "cat", "dog", "x"]


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def searched(docs, items, size=10):
    passages = {}
    for key, text in items:
        found = words(text)
        n = min(size, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            passages.setdefault(tuple(found[i:i + n]), set()).add(key)
    result = []
    for key, text in docs:
        found, hit, of = words(text), set(), set()
        for passage, keys in passages.items():
            for i in range(len(found) - len(passage) + 1):
                if tuple(found[i:i + len(passage)]) == passage:
                    hit.update(range(i, i + len(passage)))
                    of |= keys
        result.append((key, len(found), len(hit), sorted(str(k) for k in of if k is not None), bool(hit)))
    return sorted(result, key=repr)


def found(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(row) for row in contaminated_words(docs, items, **options).collect()), key=repr)


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY, n))


def test_equals_search_for_every_passage(spark):
    rng = np.random.default_rng(5)
    items = [(i, sentence(rng, 14)) for i in range(12)]
    items += [(20, "  Cat, DOG! "), (21, "red"), (22, "grün-grün x X x"), (2, "42 42"), (None, "dog dog dog dog"), (23, None), (24, "?!"), (3, items[0][1])]
    docs = [(i, f"{sentence(rng, 9)}; {items[i % 12][1][rng.integers(0, 20):]}. {sentence(rng, 6)}") for i in range(40)]
    docs += [(50, None), (51, ""), (52, "..."), (53, "red"), (54, items[5][1].upper()), (54, items[5][1]), (54, items[5][1]), (None, items[1][1])]
    assert found(spark, docs, items) == searched(docs, items)


def test_shared_passage_just_long_enough(spark):
    shared = [f"w{i}" for i in range(10)]
    items = [(1, " ".join(["a", *shared, "b"]))]
    docs = [(1, " ".join(["c", *shared, "d"])), (2, " ".join(["c", *shared[1:], "d"])), (3, " ".join([*shared[:9], "b"]))]
    assert [row[2:] for row in found(spark, docs, items)] == [(10, ["1"], True), (0, [], False), (0, [], False)]


def test_other_lengths_and_a_long_text(spark):
    rng = np.random.default_rng(6)
    items = [(1, sentence(rng, 8)), (2, sentence(rng, 3))]
    docs = [(1, " ".join([sentence(rng, 60_000), items[0][1], sentence(rng, 10)])), (2, "y" * 600_000 + " " + items[0][1])]
    assert found(spark, docs, items, passage=Passage(words=6, gram=3)) == searched(docs, items, 6)


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], []), ([], [])])
def test_empty_tables(spark, docs, items):
    assert found(spark, docs, items) == [(key, 2, 0, [], False) for key, _ in docs]


def test_clashing_columns(spark):
    docs = spark.sql("SELECT 1L AS doc_id, 'a b c' AS text, 7 AS row, 'x' AS key, 9 AS marks, 2 AS n_words, 'y' AS items")
    items = spark.sql("SELECT 5L AS item_id, 'B C' AS text, 'z' AS mark, 3 AS hash")
    assert [tuple(row) for row in contaminated_words(docs, items).collect()] == [(1, 3, 2, ["5"], True)]


def test_hashes_of_words_do_not_depend_on_their_place():
    text = ("Ab " * 100_000 + "c" * 300_000 + " aB").encode()
    start, end, hashes = word_hashes(np.frombuffer(text, np.uint8))
    assert len(start) == 100_002 and len(set(hashes.tolist())) == 2 and hashes[0] == hashes[-1]
    assert text[start[-1]:end[-1]] == b"aB"
