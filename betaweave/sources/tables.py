"""Readers for the study tables, with required-column checks.

Every reader projects to the columns a job needs, so the Parquet scan reads only those
columns, and fails early with a clear message when a required column is missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns each job relies on, per table.
REQUIRED_COLUMNS = {
    "probe_manifest": ["ilmn_id", "chr", "mapinfo", "strand", "infinium_design_type", "genome_build"],
    "series_matrix": ["IID"],
    "sample_sheet": ["patient_id", "disease_state", "sample_title"],
    "array_calls": ["sample_title", "ilmn_id", "beta", "detection_p", "sentrix", "scanned_at"],
    "fasta_files": ["path", "modified_at", "content"],
    "seq_pairs": ["pair_id", "seq_id_a", "seq_id_b"],
    "lookup_requests": ["request_id", "accession", "term", "gene", "organism", "requested_at"],
}

STUDY_TABLES = list(REQUIRED_COLUMNS)


class MissingColumnError(ValueError):
    """A table lacks a column a job needs."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def require_columns(df: DataFrame, required: list[str], table: str) -> DataFrame:
    """Fail when any of ``required`` is absent from ``df``; return ``df`` unchanged otherwise."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"table {table!r} lacks required column(s): {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``, check its required columns, optionally project."""
    df = spark.read.parquet(table_path(tables_dir, name))
    require_columns(df, REQUIRED_COLUMNS.get(name, []), name)
    if columns is not None:
        require_columns(df, columns, name)
        df = df.select(*columns)
    return df


def read_any(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a table with all its columns and no checks (profiling, headers)."""
    return spark.read.parquet(table_path(tables_dir, name))
