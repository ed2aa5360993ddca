"""CpG islands: stretches of nucleotide sequences that are rich in C and G and keep their CpG pairs.

Sequences are cut into pieces that tasks share out, so one chromosome spans many tasks. A piece carries the
letters around it that its windows need; islands that cross pieces are joined again from their counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaweave.operators.sequences import nucleotides
from betaweave.session import work_partitions

_RUN = "array<struct<start: bigint, stop: bigint, c: bigint, g: bigint, cpg: bigint>>"


def _sums(marks: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])


def covered_runs(text: str, first: int, last: int, window: int) -> list[dict]:
    """Runs of letters of ``text[first:last]`` that lie in a qualifying window, with their counts.

    A window qualifies when over half of it is C or G and CpG x window > 0.6 x C x G, in whole numbers. A CpG counts
    where its C lies in the run and its G is covered too.
    """
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if len(letters) < window:
        return []
    is_c, is_g = letters == ord("C"), letters == ord("G")
    pair = np.append(is_c[:-1] & is_g[1:], False)
    c, g, cpg = _sums(is_c), _sums(is_g), _sums(pair)
    n_c, n_g = c[window:] - c[:-window], g[window:] - g[:-window]
    n_cpg = cpg[window - 1 : -1] - cpg[: -window]
    good = (2 * (n_c + n_g) > window) & (5 * window * n_cpg > 3 * n_c * n_g)
    # A letter is covered when one of the windows that hold it qualifies.
    edges = np.zeros(len(letters) + 1, np.int64)
    edges[: len(good)] += good
    edges[window:] -= good
    covered = np.cumsum(edges)[:-1] > 0
    inside = pair & covered & np.append(covered[1:], False)
    inner = _sums(inside)
    steps = np.flatnonzero(np.diff(np.concatenate([[False], covered[first:last], [False]]).astype(np.int8))) + first
    return [{"start": a, "stop": b, "c": c[b] - c[a], "g": g[b] - g[a], "cpg": inner[b] - inner[a]} for a, b in steps.reshape(-1, 2).tolist()]


def cpg_islands(catalog: DataFrame, window: int = 200, piece: int = 1_000_000) -> DataFrame:
    """The islands of each nucleotide sequence: unions of qualifying windows that overlap or touch.

    ``island_start`` counts from 0 and ``island_end`` is exclusive. ``gc_share`` is the island's share of C and G;
    ``obs_exp`` compares its CpG pairs with the number that its C and G would give by chance.
    """
    seqs = nucleotides(catalog).select("seq_id", F.upper("seq").alias("seq")).filter(F.length("seq") >= window)
    starts = F.sequence(F.lit(0), F.length("seq") - 1, F.lit(piece))
    pieces = seqs.select("seq_id", "seq", F.explode(starts).alias("at"))
    # The windows of a piece's first letter begin up to window - 1 letters earlier; its last CpG ends one letter later.
    before = F.least("at", F.lit(window))
    pieces = pieces.select("seq_id", "at", before.alias("before"),
                           F.substring("seq", F.col("at") - before + 1, before + piece + window).alias("text"))

    @F.pandas_udf(_RUN)
    def runs(texts: pd.Series, firsts: pd.Series) -> pd.Series:
        return pd.Series([covered_runs(text, first, min(first + piece, len(text)), window) for text, first in zip(texts, firsts)], dtype=object)

    spread = pieces.repartition(work_partitions(catalog.sparkSession), "seq_id", "at")
    found = spread.select("seq_id", (F.col("at") - F.col("before")).alias("shift"), F.explode(runs("text", "before")).alias("run"))
    found = found.select("seq_id", (F.col("run.start") + F.col("shift")).alias("start"), (F.col("run.stop") + F.col("shift")).alias("stop"), "run.c", "run.g", "run.cpg")
    along = Window.partitionBy("seq_id").orderBy("start")
    begins = F.when(F.lag("stop").over(along) == F.col("start"), 0).otherwise(1)
    found = found.withColumn("begins", begins).withColumn("island", F.sum("begins").over(along))
    islands = found.groupBy("seq_id", "island").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), *[F.sum(x).alias(x) for x in ("c", "g", "cpg")])
    length = F.col("stop") - F.col("start")
    return islands.select(
        "seq_id", F.col("start").cast("int").alias("island_start"), F.col("stop").cast("int").alias("island_end"),
        ((F.col("c") + F.col("g")) / length).alias("gc_share"), (F.col("cpg") * length / (F.col("c") * F.col("g"))).alias("obs_exp"))
