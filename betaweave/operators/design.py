"""Design matrix: samples by selected sites, and the scaler fitted on training rows.

The design is one row per sample holding an array of feature values in manifest order. The
feature manifest and the scaler's means and deviations are model parameters (one number per
selected site), so they are small and travel to tasks as literals; cells and samples never
pass through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaweave.operators.cells import dense_rows
from betaweave.session import stable


def feature_manifest(selected: DataFrame) -> DataFrame:
    """(feature_idx, ilmn_id): selected sites by F descending, ties to the smaller id, from 0.

    The numbering window runs over the selected sites only (the final selection size).
    """
    order = Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("ilmn_id").asc())
    return selected.select((F.row_number().over(order) - 1).cast("int").alias("feature_idx"), "ilmn_id")


def site_means(cells: DataFrame, manifest_rows: list) -> np.ndarray:
    """Mean non-null beta of each manifest site over the given cells (NaN when it has none)."""
    ids = [r["ilmn_id"] for r in manifest_rows]
    # The manifest is the final selection (a model's features), so broadcasting it is bounded.
    wanted = F.broadcast(cells.sparkSession.createDataFrame([(i,) for i in ids], "ilmn_id string"))
    means = {r["ilmn_id"]: r["m"] for r in cells.join(wanted, "ilmn_id", "left_semi").groupBy("ilmn_id")
             .agg(F.avg("beta").alias("m")).collect()}
    return np.array([np.nan if means.get(i) is None else means[i] for i in ids], dtype=float)


def design_matrix(cells: DataFrame, manifest: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """(sample_title, label, features, n_filled): one row per sample, features in manifest order.

    Samples without a cell at any of the manifest's sites have a row too.

    A missing or absent cell takes its site's mean over all the samples of ``measured`` (by default
    ``cells``); a site with no value at all there stays null. ``n_filled`` counts the features that were filled.
    """
    rows = manifest.orderBy("feature_idx").collect()
    width = len(rows)
    found = stable(cells.join(F.broadcast(manifest), "ilmn_id").select("sample_title", "label", "feature_idx", "ilmn_id", "beta"))
    fill = site_means(found if measured is None else measured, rows)
    long = found.select("sample_title", "label", F.col("feature_idx").alias("idx"), F.col("beta").alias("value"))
    samples = cells.select("sample_title", "label", F.lit(None).cast("int").alias("idx"), F.lit(None).cast("double").alias("value"))
    long = long.union(samples.distinct())
    return dense_rows(long, width, fill).select("sample_title", "label", F.col("values").alias("features"),
                                               "n_filled")


def fit_scaler(train: DataFrame, width: int) -> tuple[list[float], list[float]]:
    """Per-feature mean and population sd over the training rows (a zero or undefined sd gives 1).

    Equal values of which some were filled with their mean can differ in the last bits; they count as equal.
    """
    exploded = train.select(F.posexplode("features").alias("idx", "x"))
    stats = {r["idx"]: (r["m"], r["sd"]) for r in exploded.groupBy("idx")
             .agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("sd")).collect()}
    means, sds = [], []
    for i in range(width):
        m, sd = stats.get(i, (None, None))
        means.append(0.0 if m is None else float(m))
        sds.append(1.0 if sd is None or sd <= 1e-12 * abs(m) else float(sd))
    return means, sds


def scale_features(design: DataFrame, means: list[float], sds: list[float], column: str = "features") -> DataFrame:
    """Replace ``column`` by (x - mean) / sd per feature; a null feature becomes 0 after scaling."""
    mean_arr = F.array(*[F.lit(float(m)) for m in means])
    sd_arr = F.array(*[F.lit(float(s)) for s in sds])
    scaled = F.transform(F.col(column), lambda x, i: F.coalesce((x - mean_arr[i]) / sd_arr[i], F.lit(0.0)))
    return design.withColumn(column, scaled)
