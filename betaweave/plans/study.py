"""Methylation-study jobs over a folder of tables.

Each function takes a session and the folder holding the study tables
(``probe_manifest``, ``sample_sheet``, ``array_calls``, ``series_matrix``) and returns the
job's result as a DataFrame. The chain is: raw calls -> current calls -> study cells ->
site statistics -> selection. Selection ranks are exact over all sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.operators import annotation
from betaweave.operators import calls as calls_ops
from betaweave.operators import cells as cells_ops
from betaweave.operators import selection as sel
from betaweave.operators import stats
from betaweave.session import stable
from betaweave.sources.tables import read_table


def raw_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "array_calls")


def sample_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned sample sheet: one labelled row per sample title."""
    return cells_ops.clean_sample_sheet(read_table(spark, tables_dir, "sample_sheet"))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "probe_manifest")


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells_ops.class_counts(sample_sheet(spark, tables_dir))


def compact_array_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls_ops.compact_array_calls(raw_calls(spark, tables_dir))


def call_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls_ops.call_quality_summary(raw_calls(spark, tables_dir))


def labelled_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells_ops.labelled_cells(raw_calls(spark, tables_dir), sample_sheet(spark, tables_dir),
                                    manifest(spark, tables_dir))


def labelled_sample_count(spark: SparkSession, tables_dir: str) -> int:
    """Labelled samples in the sheet: an upper bound on the samples of any site (sizes blocks)."""
    return sample_sheet(spark, tables_dir).filter(F.col("label").isNotNull()).count()


def site_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.site_variance(labelled_cells(spark, tables_dir))


def anova_f(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.anova_f(labelled_cells(spark, tables_dir))


def t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.t_test(labelled_cells(spark, tables_dir))


def approx_beta_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_beta_quantiles(labelled_cells(spark, tables_dir))


def select_by_variance(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    return sel.select_by_variance(site_variance(spark, tables_dir), threshold, ddof=0)


def select_k_best(spark: SparkSession, tables_dir: str, k: int = 5000) -> DataFrame:
    return sel.select_k_best(anova_f(spark, tables_dir), k)


def select_significant(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    return sel.select_significant(t_test(spark, tables_dir), alpha)


def top_sites(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return sel.top_sites(anova_f(spark, tables_dir), n)


def consensus_sites(spark: SparkSession, tables_dir: str, k: int = 5000, alpha: float = 0.05) -> DataFrame:
    cells = stable(labelled_cells(spark, tables_dir))
    return sel.consensus_sites(sel.select_k_best(stats.anova_f(cells), k),
                               sel.select_significant(stats.t_test(cells), alpha))


def consensus_top(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    cells = stable(labelled_cells(spark, tables_dir))
    return sel.consensus_top(stats.anova_f(cells), stats.t_test(cells), n)


def significance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel.significance_counts(anova_f(spark, tables_dir))


def preselect_sites(spark: SparkSession, tables_dir: str, k: int = 5000, threshold: float = 0.01) -> DataFrame:
    return sel.preselect_sites(labelled_cells(spark, tables_dir), k, threshold)


def correlated_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    cells = stable(labelled_cells(spark, tables_dir))
    ranked = stable(sel.preselect_sites(cells))
    return sel.correlated_pairs(cells, ranked.select("ilmn_id", "rank"),
                                labelled_sample_count(spark, tables_dir), threshold)


def prune_correlated(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    cells = stable(labelled_cells(spark, tables_dir))
    ranked = stable(sel.preselect_sites(cells))
    pairs = sel.correlated_pairs(cells, ranked.select("ilmn_id", "rank"),
                                 labelled_sample_count(spark, tables_dir), threshold)
    return sel.prune_correlated(ranked, pairs)


def refine(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Both selection passes: (selection statistics, per-stage site tables, study cells)."""
    cells = stable(labelled_cells(spark, tables_dir))
    preselected = stable(sel.preselect_sites(cells))
    flagged, stages = sel.refine_features(cells, preselected, labelled_sample_count(spark, tables_dir))
    return stable(flagged), stages, cells


def refine_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine(spark, tables_dir)[0]


def impute_site_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells_ops.impute_site_mean(labelled_cells(spark, tables_dir))


def standardize_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells_ops.standardize_sites(impute_site_mean(spark, tables_dir))


def transpose_sample_major(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells_ops.transpose_sample_major(stable(labelled_cells(spark, tables_dir)))[0]


def probe_call_rate(spark: SparkSession, tables_dir: str, detection_cutoff: float = 0.01) -> DataFrame:
    """Detection call rate of every probe over the current calls of all slots."""
    return calls_ops.probe_call_rate(calls_ops.current_calls(raw_calls(spark, tables_dir)), detection_cutoff)


def replicate_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chips whose betas drift from the other measurements of the same sample."""
    return calls_ops.replicate_concordance(raw_calls(spark, tables_dir))


def differential_methylation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect size and false discovery rate of every site between cases and controls."""
    return annotation.differential_methylation(labelled_cells(spark, tables_dir))


def site_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chromosomes, island regions and genes that hold more significant sites than chance would give."""
    return annotation.site_enrichment(t_test(spark, tables_dir), manifest(spark, tables_dir))


def biomarker_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genes of every significant site, or the nearest ones."""
    return annotation.site_genes(stable(select_significant(spark, tables_dir)), manifest(spark, tables_dir))


def methylated_regions(spark: SparkSession, tables_dir: str, max_gap: int = 1_000_000) -> DataFrame:
    """Runs of neighbouring sites that all shift the same way between cases and controls."""
    return annotation.methylated_regions(differential_methylation(spark, tables_dir), manifest(spark, tables_dir), max_gap)
