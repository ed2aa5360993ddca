"""Extremely randomised trees on samples made up for the test."""

import numpy as np
import pytest

from betaweave.operators import random_trees
from betaweave.operators.random_trees import grow_trees


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(4)
    label = np.arange(120) % 2
    x = rng.random((120, 30))
    x[:, 7] = 0.3 * x[:, 7] + 0.5 * label
    x[:, 12] = 0.8 * x[:, 12] + 0.2 * label
    x[:, 20] = 0.5
    return x, label


def design(spark, samples, parts):
    rows = [(int(label), row.tolist()) for row, label in zip(*samples)]
    return spark.createDataFrame(rows, "label int, features array<double>").repartition(parts)


def test_trees_part_all_samples_and_find_the_telling_sites(spark, samples):
    x, label = samples
    trees, importance = grow_trees(design(spark, samples, 3), 40)
    assert importance.sum() == pytest.approx(1) and importance[20] == 0
    assert list(np.argsort(-importance)[:2]) == [7, 12]
    for tree in trees:
        leaf = tree.route(x)
        assert all(len(set(label[leaf == node])) == 1 for node in set(leaf)) and (tree.site[leaf] < 0).all()


def test_split_points_are_drawn_not_searched(spark, samples):
    x, label = samples
    trees, _ = grow_trees(design(spark, samples, 2), 60)
    points = [tree.point[0] for tree in trees if tree.site[0] == 7]
    # A searched point would lie in the gap between the classes, the same in every tree.
    assert len(set(points)) == len(points) > 5 and np.std(points) > 0.05
    assert {int(site) for tree in trees for site in tree.site[:1]} > {7, 12}


def test_result_depends_on_the_seed_only(spark, samples):
    first, second, third = (grow_trees(design(spark, samples, parts), 10, seed=seed, trees_at_once=at_once)
                            for parts, seed, at_once in ((1, 1, 1000), (7, 1, 4), (1, 2, 1000)))
    assert all((a.site == b.site).all() and (a.point == b.point).all() for a, b in zip(first[0], second[0]))
    assert first[1] == pytest.approx(second[1]) and first[1] != pytest.approx(third[1])


def test_samples_of_one_class_and_none(spark, samples):
    x, label = samples
    trees, importance = grow_trees(design(spark, (x, label * 0), 2), 3)
    assert importance.sum() == 0 and all(len(tree.site) == 1 for tree in trees)
    assert grow_trees(spark.createDataFrame([], "label int, features array<double>"), 3)[0] == []


def test_a_task_counts_a_bounded_number_of_splits(spark, samples, monkeypatch):
    whole = grow_trees(design(spark, samples, 2), 12)
    counted, count = [], random_trees._count

    def watched(trees, low, high, tries, seed):
        counted.append((len(trees), tries * sum(int((tree.site == -1).sum()) for tree in trees)))
        return count(trees, low, high, tries, seed)

    monkeypatch.setattr(random_trees, "_count", watched)
    monkeypatch.setattr(random_trees, "SPLITS_AT_ONCE", 40, raising=False)
    parts = grow_trees(design(spark, samples, 2), 12)
    assert all(trees == 1 or splits <= 40 for trees, splits in counted)
    assert all((a.site == b.site).all() and (a.point == b.point).all() for a, b in zip(whole[0], parts[0]))
    assert whole[1] == pytest.approx(parts[1])
