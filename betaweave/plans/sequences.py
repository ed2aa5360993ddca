"""Sequence-workbench jobs over a folder of tables (``fasta_files``, ``seq_pairs``, ``lookup_requests``).

Landed FASTA files are parsed into records; the catalog keeps one record per accession. Every
other job reads the catalog.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from betaweave.operators import islands, lookup
from betaweave.operators import proteins as prot_ops
from betaweave.operators import sequences as seq_ops
from betaweave.session import job_folder, stable
from betaweave.sources.fasta import parse_fasta, sequence_catalog
from betaweave.sources.tables import read_any, read_table
from betaweave.sources.writers import write_parquet


def fasta_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per FASTA record of every landed file."""
    return parse_fasta(read_table(spark, tables_dir, "fasta_files"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct accession, from its first record by (path, record_no)."""
    return sequence_catalog(fasta_records(spark, tables_dir))


def write_fasta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq_ops.fasta_text(catalog(spark, tables_dir))


def sequence_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq_ops.sequence_summary(catalog(spark, tables_dir))


def base_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq_ops.base_counts(catalog(spark, tables_dir))


def dimer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq_ops.dimer_counts(catalog(spark, tables_dir))


def codon_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq_ops.codon_usage(catalog(spark, tables_dir))


def encode_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq_ops.encode_sequences(catalog(spark, tables_dir))


def translate_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq_ops.translate_sequences(catalog(spark, tables_dir))


def longest_orfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest open reading frame of every nucleotide sequence, with its protein."""
    return seq_ops.longest_orfs(catalog(spark, tables_dir))


def cpg_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of every nucleotide sequence that are rich in C and G and keep their CpG pairs."""
    return islands.cpg_islands(catalog(spark, tables_dir))


def back_translate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq_ops.back_translate(catalog(spark, tables_dir))


def strand_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq_ops.strand_views(catalog(spark, tables_dir))


def nucleotide_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq_ops.nucleotide_density(catalog(spark, tables_dir))


def atomic_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prot_ops.atomic_composition(catalog(spark, tables_dir))


def protein_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prot_ops.protein_profile(catalog(spark, tables_dir))


def isoelectric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prot_ops.isoelectric_points(catalog(spark, tables_dir))


def instability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unstable each protein is likely to be, by the weights of its neighbouring residues."""
    return prot_ops.instability_index(catalog(spark, tables_dir), read_any(spark, tables_dir, "dipeptide_weights"))


def stable_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stable(catalog(spark, tables_dir))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seq_pairs")


def align_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global alignment of every requested pair under the simple and affine schemes."""
    from betaweave.operators.alignment import align_global as run

    return run(_pairs(spark, tables_dir), catalog(spark, tables_dir))


def align_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local alignment score and spans of every requested pair under both schemes."""
    from betaweave.operators.alignment import align_local as run

    return run(_pairs(spark, tables_dir), catalog(spark, tables_dir))


def unknown_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair requests that name an accession no landed file holds."""
    from betaweave.operators.alignment import unknown_pairs as run

    return run(_pairs(spark, tables_dir), catalog(spark, tables_dir))


def dot_plot_matches(spark: SparkSession, tables_dir: str, window: int = 1,
                     threshold: float | None = None) -> DataFrame:
    """Dot-plot cells of every requested pair with both ids known."""
    from betaweave.operators.dotplot import dot_plot_matches as run

    return run(_pairs(spark, tables_dir), catalog(spark, tables_dir), window, threshold)


def sequence_lookup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve every catalog lookup request; writes the requests without an answer (``misses``)."""
    folder = job_folder(spark, "sequence_lookup", out_dir)
    requests = read_table(spark, tables_dir, "lookup_requests")
    answers = stable(lookup.sequence_lookup(requests, catalog(spark, tables_dir)))
    write_parquet(lookup.lookup_misses(answers, requests), os.path.join(folder, "misses"))
    return answers
