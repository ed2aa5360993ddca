"""Loading jobs for sample-major CSV batches, the form in which samples are handed over for training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.session import job_folder
from betaweave.sources import sample_batches as sb
from betaweave.sources.writers import write_csv, write_parquet


def merge_sample_batches(spark: SparkSession, path: str, label: str = "label", sample: str = "sample_title",
                         max_files: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Append batches by column name and keep their numeric columns as features.

    Writes and returns ``file, sample_title, label, ilmn_id, beta`` with a row for each line and each numeric column
    that any file has; beta is null where the cell is empty or the file lacks the column. Also writes a report of
    how many of these columns each file lacks. A file without the label column is an error.
    """
    files = sb.batch_files(spark, path, max_files)
    folder = job_folder(spark, "merge_sample_batches", out_dir)
    sb.require_label(sb.file_report(files, [], label), label)
    features = sb.column_types(files).filter(F.col("numeric") & ~F.col("name").isin(label, sample))
    sites = [row["name"] for row in features.select("name").orderBy("name").collect()]
    write_csv(sb.file_report(files, sites, label).select("file", "n_missing"), os.path.join(folder, "missing_sites"))
    merged = write_parquet(sb.read_cells(files, sites, label, sample), os.path.join(folder, "samples"))
    return spark.read.parquet(merged)


def load_selected_sites(spark: SparkSession, path: str, sites: DataFrame, label: str = "label", sample: str = "sample_title",
                        max_files: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Read only the listed sites (``ilmn_id``) of some batches and fill what is missing with the site's mean.

    Returns ``sample_title, label, ilmn_id, beta, filled`` with a row for each labelled line and listed site, also
    for a site that no file has. The mean is over the site's cells in all files. Writes a report of how many
    listed sites each file lacks. A file without the label column is an error.
    """
    files = sb.batch_files(spark, path, max_files)
    folder = job_folder(spark, "load_selected_sites", out_dir)
    wanted = [row["ilmn_id"] for row in sites.select("ilmn_id").distinct().orderBy("ilmn_id").collect()]
    report = sb.file_report(files, wanted, label)
    sb.require_label(report, label)
    write_csv(report.select("file", "n_missing"), os.path.join(folder, "missing_sites"))
    cells = spark.read.parquet(write_parquet(sb.read_cells(files, wanted, label, sample), os.path.join(folder, "cells")))
    means = cells.groupBy("ilmn_id").agg(F.avg("beta").alias("mean"))
    return cells.filter("label IS NOT NULL").join(means, "ilmn_id").select(
        "sample_title", "label", "ilmn_id", F.coalesce("beta", "mean").alias("beta"), F.col("beta").isNull().alias("filled"))
