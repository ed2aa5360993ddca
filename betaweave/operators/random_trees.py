"""Extremely randomised trees: split points are drawn at random, and the best of a few such draws is kept.

All trees grow by one level with each pass over the samples. A task routes its samples through the trees
as far as they have grown and counts, for every drawn split of every open node, the classes on its left.
Counts are added up per tree, where the best split of each node is chosen. Draws are functions of the seed, so tasks
and driver make them on their own. The driver holds the trees, never samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OPEN, _LEAF = -1, -2

# Drawn splits that one task counts at a time; each takes some 100 bytes.
SPLITS_AT_ONCE = 4_000_000


@dataclass
class Tree:
    """Nodes as arrays: the site that splits a node, its split point, its left child (the right one follows) and its parent."""

    number: int
    site: np.ndarray = field(default_factory=lambda: np.array([_OPEN]))
    point: np.ndarray = field(default_factory=lambda: np.zeros(1))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, int))
    parent: np.ndarray = field(default_factory=lambda: np.array([-1]))
    passes: int = 0

    def route(self, x: np.ndarray) -> np.ndarray:
        """The node that each sample has come to."""
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        while len(rows := rows[self.site[node[rows]] >= 0]):
            at = node[rows]
            node[rows] = self.left[at] + (x[rows, self.site[at]] > self.point[at])
        return node

    def draw(self, lowest: np.ndarray, highest: np.ndarray, tries: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Open nodes with the sites and split points drawn for each, the points between the bounds that earlier splits leave."""
        rng = np.random.default_rng([seed, self.number, self.passes])
        nodes = np.flatnonzero(self.site == _OPEN)
        sites = rng.integers(0, len(lowest), (len(nodes), tries))
        low, high, below = lowest[sites], highest[sites], nodes
        while len(nodes) and (self.parent[below] >= 0).any():
            above = np.maximum(self.parent[below], 0)
            same = (self.site[above][:, None] == sites) & (self.parent[below] >= 0)[:, None]
            went_left = (below == self.left[above])[:, None]
            point = self.point[above][:, None]
            high = np.where(same & went_left, np.minimum(high, point), high)
            low = np.where(same & ~went_left, np.maximum(low, point), low)
            below = above
        return nodes, sites, low + rng.random(sites.shape) * (high - low)

    def split(self, nodes: np.ndarray, sites: np.ndarray, points: np.ndarray) -> None:
        children = len(self.site) + 2 * np.arange(len(nodes))
        self.site[nodes], self.point[nodes], self.left[nodes] = sites, points, children
        more = 2 * len(nodes)
        self.site = np.append(self.site, np.full(more, _OPEN))
        self.point, self.left = np.append(self.point, np.zeros(more)), np.append(self.left, np.zeros(more, int))
        self.parent = np.append(self.parent, np.repeat(nodes, 2))


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = batch.column("features").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), -1), batch.column("label").to_numpy(zero_copy_only=False).astype(int)


def _count(trees: list[Tree], low: np.ndarray, high: np.ndarray, tries: int, seed: int):
    """For each tree: by open node and class, all samples, and those left of each drawn split."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = [tree.draw(low, high, tries, seed) for tree in trees]
        counts = [np.zeros((len(nodes), 2, tries + 1), np.int64) for nodes, _, _ in drawn]
        for batch in batches:
            x, label = _matrix(batch)
            for tree, (nodes, sites, points), total in zip(trees, drawn, counts):
                at = np.full(len(tree.site), -1)
                at[nodes] = np.arange(len(nodes))
                place = at[tree.route(x)]
                rows = np.flatnonzero(place >= 0)
                place = place[rows]
                left = np.ones((len(rows), tries + 1), np.int64)
                left[:, 1:] = x[rows[:, None], sites[place]] <= points[place]
                np.add.at(total, (place, label[rows]), left)
        yield pa.RecordBatch.from_arrays([pa.array([tree.number for tree in trees], pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())],
                                         names=["tree", "counts"])

    return count


def _portions(trees: list[Tree], tries: int) -> Iterator[list[Tree]]:
    """The trees in groups with at most ``SPLITS_AT_ONCE`` drawn splits, or of one tree."""
    portion, splits = [], 0
    for tree in trees:
        drawn = tries * int((tree.site == _OPEN).sum())
        if portion and splits + drawn > SPLITS_AT_ONCE:
            yield portion
            portion, splits = [], 0
        portion.append(tree)
        splits += drawn
    if portion:
        yield portion


def _gini(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of samples."""
    return 2 * n0 * n1 / np.maximum(n0 + n1, 1)


def _choose(tries: int):
    """The best split of each open node: its draw, -1 if none parts the samples, -2 if the node needs none."""
    def choose(key: tuple, parts: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(part, np.int64) for part in parts["counts"].to_pylist()).reshape(-1, 2, tries + 1)
        all0, all1 = counts[:, 0, :1], counts[:, 1, :1]
        left0, left1 = counts[:, 0, 1:], counts[:, 1, 1:]
        gain = _gini(all0, all1) - _gini(left0, left1) - _gini(all0 - left0, all1 - left1)
        parted = (left0 + left1 > 0) & (left0 + left1 < all0 + all1)
        best = np.where(parted, gain, -1).argmax(1)
        rows = np.arange(len(counts))
        chosen = np.where(parted[rows, best], best, _OPEN)
        chosen[((all0 == 0) | (all1 == 0))[:, 0]] = _LEAF
        return pa.table({"tree": [key[0].as_py()], "chosen": [chosen.tolist()], "gain": [gain[rows, best].tolist()]},
                        pa.schema([("tree", pa.int32()), ("chosen", pa.list_(pa.int32())), ("gain", pa.list_(pa.float64()))]))

    return choose


def grow_trees(design: DataFrame, n_trees: int, max_levels: int = 40, seed: int = 42, trees_at_once: int = 1000) -> tuple[list[Tree], np.ndarray]:
    """Grow trees on ``label`` (0 or 1) and ``features`` until every leaf has one class, or for ``max_levels`` passes.

    Each open node gets as many draws as the square root of the number of sites; if none parts its samples it is drawn
    for again in the next pass. Returns the trees and the importance of each site: the impurity that its splits remove,
    as a share of each tree's total, averaged over trees. ``trees_at_once`` and ``SPLITS_AT_ONCE`` bound what a task counts.
    """
    design = design.select("label", "features").filter("label IS NOT NULL")
    ranges = design.select(F.posexplode("features").alias("site", "value")).groupBy("site").agg(F.min("value"), F.max("value")).orderBy("site").collect()
    low, high = (np.array([row[i] for row in ranges], float) for i in (1, 2))
    tries, importance, done = max(1, round(len(low) ** 0.5)), np.zeros(len(low)), []
    for first in range(0, n_trees if len(low) else 0, trees_at_once):
        trees = [Tree(number) for number in range(first, min(first + trees_at_once, n_trees))]
        gains = np.zeros((len(trees), len(low)))
        for _ in range(max_levels):
            growing = [tree for tree in trees if (tree.site == _OPEN).any()]
            if not growing:
                break
            for portion in _portions(growing, tries):
                counts = design.mapInArrow(_count(portion, low, high, tries, seed), "tree int, counts binary")
                for row in counts.groupBy("tree").applyInArrow(_choose(tries), "tree int, chosen array<int>, gain array<double>").collect():
                    tree, chosen = trees[row["tree"] - first], np.array(row["chosen"])
                    nodes, sites, points = tree.draw(low, high, tries, seed)
                    split = np.flatnonzero(chosen >= 0)
                    tree.site[nodes[chosen == _LEAF]] = _LEAF
                    np.add.at(gains[row["tree"] - first], sites[split, chosen[split]], np.array(row["gain"])[split])
                    tree.split(nodes[split], sites[split, chosen[split]], points[split, chosen[split]])
                    tree.passes += 1
        importance += (gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)).sum(0)
        done += trees
    return done, importance / max(n_trees, 1)
