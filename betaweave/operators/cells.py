"""Sample sheet, study cells and the site-major / sample-major reshapes.

The study cells are the long table (sample_title, ilmn_id, label, beta) every site statistic
reads. They are built with one shuffle: calls on autosomal probes are hash-partitioned by
``ilmn_id``, and both the current-call aggregate (keyed by slot and probe) and the per-sample
average over slots (keyed by sample and probe) run inside those partitions. Site statistics
downstream group by ``ilmn_id`` as well and reuse the same partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from betaweave.functions.labels import is_autosome, state_label, strip_space, strip_space_and_quotes
from betaweave.operators.calls import CALL_KEY, current_calls, spread_calls
from betaweave.functions.labels import valid_beta
from betaweave.operators.joins import broadcast_if_small
from betaweave.sources.tables import REQUIRED_COLUMNS, require_columns


def clean_sample_sheet(sheet: DataFrame) -> DataFrame:
    """One labelled row per distinct sample title; fails when a required column is missing."""
    require_columns(sheet, REQUIRED_COLUMNS["sample_sheet"], "sample_sheet")
    cleaned = sheet.select(
        "sample_title",
        strip_space_and_quotes(F.col("patient_id")).alias("patient_id"),
        strip_space(F.col("disease_state")).alias("disease_state"),
        state_label(F.col("disease_state")).alias("label"),
    )
    # Rows sharing a sample title are copies of one another, so any one of them stands for all.
    return cleaned.dropDuplicates(["sample_title"])


def class_counts(samples: DataFrame) -> DataFrame:
    """Distinct samples per label of the cleaned sheet (a null label counts as its own class)."""
    return samples.groupBy("label").agg(F.count_distinct("sample_title").cast("bigint").alias("n_samples"))


def autosomal_ids(manifest: DataFrame) -> DataFrame:
    """Distinct probe ids with at least one manifest row on chromosome "1" to "22"."""
    return manifest.filter(is_autosome(F.col("chr"))).select("ilmn_id").distinct()


def _labelled_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("label").isNotNull()).select("sample_title", "label")


def autosomal_current_calls(calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """Current calls on autosomal probes, hash-partitioned by ``ilmn_id`` (no detection p-value)."""
    ids = broadcast_if_small(autosomal_ids(manifest))
    kept = calls.select("sample_title", "ilmn_id", "beta", "sentrix", "scanned_at") \
        .join(ids, "ilmn_id", "left_semi")
    # All calls are counted, not the kept ones: that takes no join, and Parquet files know their rows.
    return current_calls(spread_calls(kept, "ilmn_id", rows=calls.count()), with_detection=False)


def labelled_cells(calls: DataFrame, samples: DataFrame, manifest: DataFrame) -> DataFrame:
    """One beta per labelled sample and autosomal site: the mean valid beta over its slots.

    Calls carry their sample's number instead of its title (null without a label). So the current call is found
    among numbers alone, by hashing; with titles, Spark would sort all calls.
    """
    ids = broadcast_if_small(autosomal_ids(manifest))
    numbered = _labelled_samples(samples).withColumn("sample", F.row_number().over(Window.orderBy("sample_title")))
    labels = broadcast_if_small(numbered)
    kept = (calls.join(ids, "ilmn_id", "left_semi").join(labels.drop("label"), "sample_title", "left")
            .select("ilmn_id", "sentrix", "scanned_at", "sample", valid_beta(F.col("beta")).alias("beta")))
    # All calls are counted, not the kept ones: that takes no join, and Parquet files know their rows.
    current = (spread_calls(kept, "ilmn_id", rows=calls.count()).groupBy(*CALL_KEY)
               .agg(F.max_by("sample", "scanned_at").alias("sample"), F.max_by("beta", "scanned_at").alias("beta")))
    return (current.join(labels, "sample")
            .groupBy("sample_title", "ilmn_id").agg(F.first("label").alias("label"), F.avg("beta").alias("beta"))
            .select("sample_title", "ilmn_id", "label", "beta"))


def dropped_cells_report(calls: DataFrame, samples: DataFrame, manifest: DataFrame) -> DataFrame:
    """Current autosomal calls left out of the study cells, counted by reason."""
    cur = autosomal_current_calls(calls, manifest)
    sheet = broadcast_if_small(samples.select("sample_title", F.lit(True).alias("in_sheet"), "label"))
    reason = (F.when(F.col("in_sheet").isNull(), F.lit("sample_not_in_sheet"))
              .when(F.col("label").isNull(), F.lit("sample_without_label")))
    return (cur.join(sheet, "sample_title", "left")
            .withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n_cells"),
                                   F.count_distinct("sample_title").alias("n_samples")))


def impute_site_mean(cells: DataFrame) -> DataFrame:
    """Fill a null beta with its site's mean over labelled samples; flag what was filled."""
    site_mean = F.avg("beta").over(Window.partitionBy("ilmn_id"))
    return (cells.withColumn("site_mean", site_mean)
            .select("sample_title", "ilmn_id",
                    F.coalesce(F.col("beta"), F.col("site_mean")).alias("beta"),
                    (F.col("beta").isNull() & F.col("site_mean").isNotNull()).alias("imputed")))


def standardize_sites(imputed: DataFrame) -> DataFrame:
    """z-score per site with its mean and population sd.

    A site whose measured betas are all equal has z = 0, filled cells included: their mean may differ
    from the betas in the last bit.
    """
    site = Window.partitionBy("ilmn_id")
    sd = F.stddev_pop("beta").over(site)
    measured = F.when(~F.col("imputed"), F.col("beta"))
    constant = F.min(measured).over(site) == F.max(measured).over(site)
    z = F.try_divide(F.col("beta") - F.avg("beta").over(site), sd)
    return imputed.select("sample_title", "ilmn_id", F.when(constant & F.col("beta").isNotNull(), F.lit(0.0)).otherwise(z).alias("z"))


def site_order(cells: DataFrame) -> DataFrame:
    """(position, ilmn_id) for every distinct site, in plain string order.

    The window runs over one row per site, a list bounded by the probe manifest.
    """
    sites = cells.select("ilmn_id").distinct()
    return sites.select((F.row_number().over(Window.orderBy("ilmn_id")) - 1).cast("int").alias("position"),
                        "ilmn_id")


_DENSE_SCHEMA = StructType([
    StructField("sample_title", StringType()),
    StructField("label", IntegerType()),
    StructField("values", ArrayType(DoubleType())),
    StructField("n_filled", IntegerType()),
])


def _densify(width: int, fill: np.ndarray | None):
    def per_sample(pdf: pd.DataFrame) -> pd.DataFrame:
        dense = np.full(width, np.nan) if fill is None else fill.copy()
        present = pdf["value"].notna().to_numpy()
        idx = pdf["idx"].to_numpy()[present].astype(int)
        dense[idx] = pdf["value"].to_numpy()[present]
        values = [None if np.isnan(v) else float(v) for v in dense]
        return pd.DataFrame({"sample_title": [pdf["sample_title"].iloc[0]],
                             "label": [pdf["label"].iloc[0]],
                             "values": [values],
                             "n_filled": [int(width - present.sum())]})
    return per_sample


def dense_rows(long: DataFrame, width: int, fill: np.ndarray | None = None) -> DataFrame:
    """One row per sample from (sample_title, label, idx, value) cells.

    Each group is one sample's cells, at most ``width`` of them; absent positions take
    ``fill[idx]`` (or null).
    """
    return long.groupBy("sample_title").applyInPandas(_densify(width, fill), _DENSE_SCHEMA)


def transpose_sample_major(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sample-major rows (sample_title, label, betas) and the site-order table they follow."""
    order = site_order(cells)
    width = order.count()
    long = (cells.join(broadcast_if_small(order), "ilmn_id")
            .select("sample_title", "label", F.col("position").alias("idx"), F.col("beta").alias("value")))
    rows = dense_rows(long, width).select("sample_title", "label", F.col("values").alias("betas"))
    return rows, order
