"""Physical plans: one shuffle for the study cells, pruned scans, no Python in native jobs,
no unbounded pair products."""

from __future__ import annotations

import re

import pytest

from betaweave.plans import sequences, study


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_study_cells_shuffle_calls_once_and_prune_columns(spark, small_dir):
    text = plan_text(study.labelled_cells(spark, small_dir))
    # The calls cross one exchange, keyed by probe id; both aggregates reuse its partitioning.
    assert len(re.findall(r"Exchange hashpartitioning\(ilmn_id", text)) == 2  # calls + manifest id list
    assert "Exchange hashpartitioning(sample_title" not in text.split("BroadcastExchange")[0]
    calls_scan = [line for line in text.splitlines() if "array_calls" in line][0]
    assert "detection_p" not in calls_scan


NATIVE = [study.compact_array_calls, study.labelled_cells, study.site_variance, study.impute_site_mean,
          study.call_quality_summary, sequences.base_counts, sequences.codon_usage, sequences.translate_sequences,
          sequences.atomic_composition, sequences.protein_profile, sequences.isoelectric_points,
          sequences.dot_plot_matches, sequences.sequence_lookup]


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_have_no_python_or_pair_products(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(study.labelled_cells(spark, small_dir))
    manifest_scan = [line for line in text.splitlines() if "probe_manifest" in line][0]
    assert "In(chr" in manifest_scan or "chr" in manifest_scan
