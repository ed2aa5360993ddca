"""Correlation of ranked sites across samples, as sums of matrix products.

Betas are first packed into tiles: dense matrices of some samples by some sites. A task then multiplies
the tiles of two groups of sites, one group of samples after the other, and keeps only the running sums that
a correlation is made of. Sums over different samples are added up in a second step. So neither what a
task holds nor how often a beta is copied depends on the number of samples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betaweave.session import work_partitions

# Sites and samples of a tile, about, and tiles that one task multiplies in a row.
SITES, SAMPLES, RUN = 512, 1024, 64


def _tile(key: tuple, cells: pa.Table) -> pa.Table:
    """A matrix with a row for each sample, sorted by title, and NaN where a site has no beta."""
    samples, row = np.unique(cells["sample_title"].to_numpy(), return_inverse=True)
    betas = np.full((len(samples), cells["width"][0].as_py()), np.nan)
    betas[row, cells["place"].to_numpy()] = cells["beta"].to_numpy()
    return pa.table({"block": [key[0].as_py()], "part": [key[1].as_py()], "samples": [samples.tolist()], "betas": [betas.tobytes()]},
                    pa.schema([("block", pa.int32()), ("part", pa.int32()), ("samples", pa.list_(pa.string())), ("betas", pa.binary())]))


def _products(a: dict, b: dict) -> np.ndarray:
    """Shared samples, sums, sums of squares and of products of each site of ``a`` with each of ``b``."""
    x, y = (np.frombuffer(tile["betas"]).reshape(len(tile["samples"]), -1) for tile in (a, b))
    _, i, j = np.intersect1d(a["samples"], b["samples"], assume_unique=True, return_indices=True)
    x, y = x[i], y[j]
    m, n = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    return np.stack([m.T @ n, x.T @ n, m.T @ y, (x * x).T @ n, m.T @ (y * y), x.T @ y])


_SUMS = pa.schema([("lo", pa.int32()), ("hi", pa.int32()), ("width", pa.int32()), ("sums", pa.binary())])


def _multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the tiles of each ``lo, hi, run``; rows come sorted by these, by part, and the tile of ``lo`` first."""
    key, sums, first = None, None, None

    def done() -> Iterator[pa.RecordBatch]:
        if sums is not None:
            yield pa.RecordBatch.from_pylist([{"lo": key[0], "hi": key[1], "width": sums.shape[2], "sums": sums.tobytes()}], _SUMS)

    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            if (row["lo"], row["hi"], row["run"]) != key:
                yield from done()
                key, sums, first = (row["lo"], row["hi"], row["run"]), None, None
            if row["block"] == row["lo"]:
                first = row
            if row["block"] == row["hi"] and first is not None and first["part"] == row["part"]:
                found = _products(first, row)
                sums = found if sums is None else sums + found
    yield from done()


def _correlations(sums: np.ndarray) -> np.ndarray:
    """|r| of each pair of sites, 0 where it isn't defined."""
    n, sa, sb, saa, sbb, sab = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        va, vb = saa - sa * sa / n, sbb - sb * sb / n
        known = (n >= 2) & (va > 1e-12 * np.maximum(saa, 1e-300)) & (vb > 1e-12 * np.maximum(sbb, 1e-300))
        return np.where(known, np.minimum(np.abs(sab - sa * sb / n) / np.sqrt(np.where(known, va * vb, 1)), 1), 0)


def _add_up(threshold: float, size: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sums = None, None

        def hits() -> Iterator[pa.RecordBatch]:
            if sums is not None:
                r = _correlations(sums)
                i, j = np.nonzero(r > threshold)
                a, b = i + key[0] * size + 1, j + key[1] * size + 1
                kept = a < b
                yield pa.RecordBatch.from_arrays([pa.array(a[kept], pa.int32()), pa.array(b[kept], pa.int32()), pa.array(r[i, j][kept])],
                                                 names=["rank_i", "rank_j", "abs_r"])

        for batch in batches:
            for row in batch.to_pylist():
                found = np.frombuffer(row["sums"]).reshape(6, -1, row["width"])
                if (row["lo"], row["hi"]) != key:
                    yield from hits()
                    key, sums = (row["lo"], row["hi"]), found
                else:
                    sums = sums + found
        yield from hits()

    return add


def correlated_pairs(cells: DataFrame, ranked: DataFrame, n_samples: int, threshold: float = 0.95,
                     sites: int = SITES, samples: int = SAMPLES, run: int = RUN) -> DataFrame:
    """Pairs of ranked sites whose Pearson |r| over the samples that have both exceeds ``threshold``.

    ``cells`` has one beta per ``sample_title`` and ``ilmn_id``; ``ranked`` gives each site a ``rank`` from 1 on.
    Returns ``site_i, site_j, abs_r``, where site_i has the better rank. ``n_samples`` only sizes the tiles.
    """
    spark = cells.sparkSession
    n_sites = ranked.count()
    blocks = max(1, math.ceil(n_sites / sites))
    places = F.broadcast(ranked.select("ilmn_id", "rank"))  # bounded by the top-k that produced it
    known = cells.filter("beta IS NOT NULL").join(places, "ilmn_id")
    means = F.broadcast(known.groupBy("ilmn_id").agg(F.avg("beta").alias("mean")))
    block = F.expr(f"(rank - 1) DIV {sites}").cast("int")
    known = known.join(means, "ilmn_id").select(
        "sample_title", (F.col("beta") - F.col("mean")).alias("beta"), block.alias("block"), ((F.col("rank") - 1) % sites).alias("place"),
        F.least(F.lit(sites), F.lit(n_sites) - block * sites).alias("width"),
        F.pmod(F.xxhash64("sample_title"), F.lit(max(1, math.ceil(n_samples / samples)))).cast("int").alias("part"))
    tiles = known.groupBy("block", "part").applyInArrow(_tile, "block int, part int, samples array<string>, betas binary")
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), F.expr(f"part DIV {run}").alias("run"),
        "part", "block", "samples", "betas")
    pairs = blocks * (blocks + 1) // 2
    runs = math.ceil(n_samples / samples / run)
    tiles = tiles.repartition(work_partitions(spark, pairs * max(1, runs)), "lo", "hi", "run").sortWithinPartitions("lo", "hi", "run", "part", "block")
    sums = tiles.mapInArrow(_multiply, "lo int, hi int, width int, sums binary")
    sums = sums.repartition(work_partitions(spark, pairs), "lo", "hi").sortWithinPartitions("lo", "hi")
    hits = sums.mapInArrow(_add_up(threshold, sites), "rank_i int, rank_j int, abs_r double")
    name = lambda column, rank: F.broadcast(ranked.select(F.col("ilmn_id").alias(column), F.col("rank").alias(rank)))
    return hits.join(name("site_i", "rank_i"), "rank_i").join(name("site_j", "rank_j"), "rank_j").select("site_i", "site_j", "abs_r")
