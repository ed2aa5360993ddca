"""Jobs that write the study's tables and files, each run into a folder of its own.

Each function computes a table once, writes it with what belongs to it, and returns the written table.
Where the folder lies is described at ``betaweave.session.job_folder``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.operators import alignment, reports
from betaweave.operators import calls as calls_ops
from betaweave.operators import cells as cells_ops
from betaweave.operators import selection as sel
from betaweave.operators.sequences import fasta_text
from betaweave.plans import sequences, study
from betaweave.session import job_folder
from betaweave.sources.fasta import files_without_records, sequence_catalog
from betaweave.sources.tables import read_table
from betaweave.sources.writers import write_csv, write_parquet, write_text


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(write_parquet(df, os.path.join(folder, name)))


def sample_sheet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned sample sheet (``samples``)."""
    return _written(study.sample_sheet(spark, tables_dir), job_folder(spark, "sample_sheet", out_dir), "samples")


def current_calls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current call of every slot and probe (``current_cells``), and those with an invalid beta with the reason (``quarantine``)."""
    folder = job_folder(spark, "current_calls", out_dir)
    current = calls_ops.current_calls(study.raw_calls(spark, tables_dir))
    calls = _written(current.withColumn("beta", calls_ops.valid_beta(F.col("raw_beta"))), folder, "current_cells")
    _written(calls_ops.quarantined_calls(calls.drop("beta")), folder, "quarantine")
    return calls.select("sentrix", "ilmn_id", "sample_title", "scanned_at", "beta", "detection_p")


def study_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the study cells (``cells``) and how many calls their samples cost, by reason (``dropped``)."""
    folder = job_folder(spark, "study_cells", out_dir)
    inputs = study.raw_calls(spark, tables_dir), study.sample_sheet(spark, tables_dir), study.manifest(spark, tables_dir)
    _written(cells_ops.dropped_cells_report(*inputs), folder, "dropped")
    return _written(cells_ops.labelled_cells(*inputs), folder, "cells")


def sample_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per sample with its betas (``samples``), and the sites in their order (``site_order``)."""
    folder = job_folder(spark, "sample_rows", out_dir)
    rows, order = cells_ops.transpose_sample_major(_written(study.labelled_cells(spark, tables_dir), folder, "cells"))
    _written(order, folder, "site_order")
    return _written(rows, folder, "samples")


def preselected_sites(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sites of the first selection pass with F and p (``preselected``)."""
    return _written(study.preselect_sites(spark, tables_dir), job_folder(spark, "preselected_sites", out_dir), "preselected")


def refined_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the statistics of the second selection pass (``statistics``), the selected sites and the sites left after each stage."""
    folder = job_folder(spark, "refined_features", out_dir)
    flagged, stages, _ = study.refine(spark, tables_dir)
    flagged = _written(flagged, folder, "statistics")
    _written(flagged.filter("selected").select("ilmn_id"), folder, "selected_sites")
    write_csv(sel.stage_counts(stages), os.path.join(folder, "stage_counts"))
    return flagged


def biomarker_tiers(features: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write features with their tier (``tiers``)."""
    return _written(reports.biomarker_tiers(features), job_folder(features.sparkSession, "biomarker_tiers", out_dir), "tiers")


def priority_biomarkers(tiers: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the priority biomarkers as a CSV file with a header (``priority``)."""
    folder = job_folder(tiers.sparkSession, "priority_biomarkers", out_dir)
    priority = _written(reports.priority_biomarkers(tiers), folder, "table")
    write_csv(priority.coalesce(1).sortWithinPartitions("rank"), os.path.join(folder, "priority"))
    return priority


def fasta_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records of all landed files, the catalog with one row per accession, and the files without a record."""
    folder = job_folder(spark, "fasta_records", out_dir)
    records = _written(sequences.fasta_records(spark, tables_dir), folder, "records")
    _written(sequence_catalog(records), folder, "catalog")
    write_csv(files_without_records(read_table(spark, tables_dir, "fasta_files"), records), os.path.join(folder, "files_without_records"))
    return records


def fasta_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog as FASTA text files (``fasta``)."""
    folder = job_folder(spark, "fasta_files", out_dir)
    texts = _written(fasta_text(sequences.catalog(spark, tables_dir)), folder, "table")
    write_text(texts, os.path.join(folder, "fasta"))
    return texts


def global_alignments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Align the requested pairs; writes the pairs that name an unknown sequence (``unknown_pairs``)."""
    pairs, catalog = read_table(spark, tables_dir, "seq_pairs"), sequences.catalog(spark, tables_dir)
    _written(alignment.unknown_pairs(pairs, catalog), job_folder(spark, "global_alignments", out_dir), "unknown_pairs")
    return alignment.align_global(pairs, catalog)
