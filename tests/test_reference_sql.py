"""Each query with reference SQL returns what the SQL states, on the small and the odd tables."""

from __future__ import annotations

import pytest

from betaweave.plans import ingest, modelling, sequences, study
from betaweave.plans import sequences_sql as seq_sql
from betaweave.plans import study_sql
from tests.compare import compare_with_sql, duckdb_over

CASES = [
    (study.sample_sheet, study_sql.LOAD_SAMPLE_SHEET_SQL),
    (study.class_counts, study_sql.CLASS_COUNTS_SQL),
    (study.compact_array_calls, study_sql.COMPACT_ARRAY_CALLS_SQL),
    (study.call_quality_summary, study_sql.CALL_QUALITY_SUMMARY_SQL),
    (study.labelled_cells, study_sql.LABELLED_CELLS_SQL),
    (study.site_variance, study_sql.SITE_VARIANCE_SQL),
    (study.select_by_variance, study_sql.SELECT_BY_VARIANCE_SQL),
    (study.impute_site_mean, study_sql.IMPUTE_SITE_MEAN_SQL),
    (study.standardize_sites, study_sql.STANDARDIZE_SITES_SQL),
    (ingest.chromosome_counts, study_sql.CHROMOSOME_COUNTS_SQL),
    (ingest.ingest_merged_matrix, study_sql.INGEST_MERGED_MATRIX_SQL),
    (ingest.ingest_summary, study_sql.INGEST_SUMMARY_SQL),
    (ingest.matrix_header, study_sql.MATRIX_HEADER_SQL),
    (study.transpose_sample_major, study_sql.TRANSPOSE_SAMPLE_MAJOR_SQL),
    (modelling.stratified_split, study_sql.STRATIFIED_SPLIT_SQL),
    (modelling.stratified_folds, study_sql.STRATIFIED_FOLDS_SQL),
    (modelling.sample_rows, study_sql.SAMPLE_ROWS_SQL),
    (study.probe_call_rate, study_sql.PROBE_CALL_RATE_SQL),
    (study.correlated_pairs, study_sql.CORRELATED_PAIRS_SQL),
    (sequences.back_translate, seq_sql.BACK_TRANSLATE_SQL),
    (sequences.sequence_lookup, seq_sql.SEQUENCE_LOOKUP_SQL),
    (sequences.fasta_records, seq_sql.FASTA_INGEST_SQL),
    (sequences.sequence_summary, seq_sql.SEQUENCE_SUMMARY_SQL),
    (sequences.write_fasta, seq_sql.WRITE_FASTA_SQL),
    (sequences.strand_views, seq_sql.STRAND_VIEWS_SQL),
    (sequences.base_counts, seq_sql.BASE_COUNTS_SQL),
    (sequences.dimer_counts, seq_sql.DIMER_COUNTS_SQL),
    (sequences.codon_usage, seq_sql.CODON_USAGE_SQL),
    (sequences.nucleotide_density, seq_sql.NUCLEOTIDE_DENSITY_SQL),
    (sequences.encode_sequences, seq_sql.ENCODE_SEQUENCES_SQL),
    (sequences.atomic_composition, seq_sql.ATOMIC_COMPOSITION_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    ok, why = compare_with_sql(job(spark, tables), duckdb_over(tables), sql)
    assert ok, why


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    con = duckdb_over(small_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        ok, why = compare_with_sql(study.labelled_cells(spark, small_dir), con, study_sql.LABELLED_CELLS_SQL)
        assert ok, why
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
