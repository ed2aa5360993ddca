"""Ingest jobs: the published beta matrix, dataset profiles and sample-major exports.

Jobs write their tables under the output folder (``betaweave.output.dir``, else the session's
checkpoint folder), each run into a fresh sub-folder, and return the written table read back,
which also cuts the lineage of what follows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.operators import cells as cells_ops
from betaweave.operators import matrix as mx
from betaweave.operators.joins import broadcast_if_small
from betaweave.plans import study
from betaweave.session import job_folder, stable
from betaweave.sources import storage
from betaweave.sources.tables import STUDY_TABLES, read_any, read_table, table_path
from betaweave.sources.writers import write_csv, write_parquet


def ingest_merged_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep autosomal annotated matrix rows, attach their annotation, and return the long form.

    Writes the wide merged matrix (annotation then samples), the ingest
    summary and the chromosome counts, and returns the long form of the written matrix.
    """
    matrix = read_table(spark, tables_dir, "series_matrix")
    manifest = read_table(spark, tables_dir, "probe_manifest")
    read_table(spark, tables_dir, "sample_sheet")  # validates the sheet's required columns
    wide = mx.merged_matrix(matrix, manifest)
    folder = job_folder(spark, "ingest_merged_matrix", out_dir)
    write_parquet(wide, os.path.join(folder, "merged_matrix"))
    write_csv(mx.ingest_summary(matrix, manifest).coalesce(1), os.path.join(folder, "ingest_summary"))
    write_csv(mx.chromosome_counts(manifest).coalesce(1), os.path.join(folder, "chromosome_counts"))
    wide = spark.read.parquet(os.path.join(folder, "merged_matrix"))
    return mx.merged_long(wide)


def ingest_matrix_text(spark: SparkSession, path: str, manifest: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Ingest a tab-separated matrix: a header line in each file, then one line per site.

    Writes the merged matrix (annotation, then one column per sample) of the lines with an autosomal manifest row,
    and a report of lines read, kept and removed. Returns it with the samples' betas as one array in header order.
    """
    lines = spark.read.text(path)
    header = lines.first()["value"].split("\t")
    rows, places = mx.text_matrix_rows(lines, header), mx.autosomal_manifest(manifest)
    folder = job_folder(spark, "ingest_matrix_text", out_dir)
    wide = rows.join(broadcast_if_small(places), "ilmn_id")
    wide = wide.select("ilmn_id", *mx.ANNOTATION_COLUMNS, *[F.col("betas")[i].alias(name) for i, name in enumerate(header[1:])])
    write_parquet(wide, os.path.join(folder, "merged_matrix"))
    known = places.select("ilmn_id", F.lit(1).alias("known")).distinct()
    report = rows.select("ilmn_id").join(broadcast_if_small(known), "ilmn_id", "left").agg(
        F.count("*").alias("lines_read"), F.count("known").alias("lines_kept"), F.count_if(F.col("known").isNull()).alias("lines_removed"))
    write_csv(report, os.path.join(folder, "report"))
    merged = spark.read.parquet(os.path.join(folder, "merged_matrix"))
    return merged.select("ilmn_id", *mx.ANNOTATION_COLUMNS, F.array(*[F.col(f"`{name}`") for name in header[1:]]).alias("betas"))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.ingest_summary(read_table(spark, tables_dir, "series_matrix"),
                             read_table(spark, tables_dir, "probe_manifest"))


def chromosome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.chromosome_counts(read_table(spark, tables_dir, "probe_manifest"))


def matrix_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.matrix_header(spark, read_table(spark, tables_dir, "series_matrix"),
                            read_table(spark, tables_dir, "sample_sheet"))


def dataset_profile(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Rows, columns, types and non-null counts of every study table (one scan per table)."""
    parts = [mx.table_profile(spark, name, read_any(spark, tables_dir, name)) for name in (tables or STUDY_TABLES)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def storage_report(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Files, row groups, rows, columns and bytes of every study table, from the footers of its Parquet files."""
    names = tables or [*STUDY_TABLES, "dipeptide_weights"]
    return storage.storage_report(spark, {name: table_path(tables_dir, name) for name in names})


def sample_major_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Study cells as sample-major rows in batches of ten samples, betas in single precision.

    Writes one zstd Parquet file per batch and the site-order table.
    """
    rows, order = cells_ops.transpose_sample_major(stable(study.labelled_cells(spark, tables_dir)))
    batches = mx.sample_major_batches(stable(rows))
    folder = job_folder(spark, "sample_major_batches", out_dir)
    write_parquet(order, os.path.join(folder, "site_order"))
    mx.write_batches(batches, os.path.join(folder, "batches"))
    written = spark.read.parquet(os.path.join(folder, "batches"))
    return written.select(F.col("batch_no").cast("int"), "sample_title", "label", "betas")
