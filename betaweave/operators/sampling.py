"""Seeded, exact sampling of labelled samples: splits, folds and draws.

Randomness is a hash of (seed, sample title), so a sample's draw does not depend on how the
rows are partitioned, and the same seed and input always give the same result. Sizes are exact:
per-class quotas are computed from class counts (a handful of numbers) and samples are ranked
within their class by hash, in ranges that keep a large class spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betaweave.operators.running import running_totals


def seeded_hash(key: Column, seed: int) -> Column:
    """A stable pseudo-random order key for a row."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def distinct_samples(cells: DataFrame) -> DataFrame:
    return cells.select("sample_title", "label").dropDuplicates(["sample_title"])


def test_quotas(class_sizes: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(test_size x n) shared by floor, then largest remainders."""
    n = sum(class_sizes.values())
    total = math.ceil(test_size * n)
    base = {c: (total * size) // n for c, size in class_sizes.items()}
    remainders = sorted(class_sizes, key=lambda c: (-((total * class_sizes[c]) % n), c))
    for c in remainders[: total - sum(base.values())]:
        base[c] += 1
    return base


def _class_rank(samples: DataFrame, seed: int) -> DataFrame:
    order = [seeded_hash(F.col("sample_title"), seed), F.col("sample_title")]
    return running_totals(samples, "label", order, {"_rank": F.lit(1)}).withColumn("_rank", F.col("_rank") - 1)


def stratified_split(samples: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """(sample_title, label, split) with exactly ceil(test_size x n) test rows shared by class."""
    sizes = {row["label"]: row["n"] for row in samples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(sizes, test_size)
    quota = F.lit(None).cast("int")
    for label, q in quotas.items():
        quota = F.when(F.col("label").eqNullSafe(F.lit(label)), F.lit(q)).otherwise(quota)
    ranked = _class_rank(samples, seed)
    return ranked.select("sample_title", "label",
                         F.when(F.col("_rank") < quota, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def stratified_folds(samples: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """(sample_title, label, fold): within each class the fold sizes differ by at most one."""
    ranked = _class_rank(samples, seed)
    return ranked.select("sample_title", "label", (F.col("_rank") % k).cast("int").alias("fold"))


def sample_rows(samples: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly min(n, samples) distinct samples, the same for the same seed and input."""
    return samples.orderBy(seeded_hash(F.col("sample_title"), seed), "sample_title").limit(n) \
        .select("sample_title", "label")
