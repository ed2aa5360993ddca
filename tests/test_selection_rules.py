"""Selection, consensus and report rules on a few sites built here."""

from __future__ import annotations

import pytest

from betaweave.operators import reports
from betaweave.operators import selection as sel

ANOVA = "ilmn_id string, f_score double, p_value double"


@pytest.fixture()
def anova(spark):
    return spark.createDataFrame([("a", 9.0, 0.01), ("b", float("inf"), 0.0), ("c", None, None), ("d", 9.0, 0.01), ("e", 1.0, 0.4)], ANOVA)


@pytest.fixture()
def tests(spark):
    return spark.createDataFrame([("a", 0.05), ("b", 0.2), ("c", None), ("d", 0.049), ("e", 0.001)], "ilmn_id string, p_value double")


def ids(df):
    return sorted(r["ilmn_id"] for r in df.collect())


def test_significant_means_strictly_below(tests):
    assert ids(sel.select_significant(tests)) == ["d", "e"]


def test_consensus_of_best_and_significant(anova, tests):
    found = sel.consensus_sites(sel.select_k_best(anova, 3), sel.select_significant(tests, 0.1))
    assert {tuple(r) for r in found.collect()} == {("a", 9.0, 0.05), ("d", 9.0, 0.049)}


def test_consensus_of_two_rankings(anova, tests):
    found = {r["ilmn_id"]: (r["rank_f"], r["rank_t"]) for r in sel.consensus_top(anova, tests, 3).collect()}
    assert found == {"a": (2, 3), "d": (3, 2)}


def test_selected_sites_are_flagged(spark):
    betas = {"up": [0.1, 0.2, 0.8, 0.9], "copy": [0.1, 0.2, 0.8, 0.91], "other": [0.1, 0.9, 0.4, 0.95], "flat": [0.5, 0.5, 0.5, 0.51]}
    cells = spark.createDataFrame([(f"s{i}", site, i // 2, beta) for site, row in betas.items() for i, beta in enumerate(row)],
                                  "sample_title string, ilmn_id string, label int, beta double")
    flagged, stages = sel.refine_features(cells, sel.preselect_sites(cells, threshold=0.0), 4)
    found = {r["ilmn_id"]: r["selected"] for r in flagged.collect()}
    assert found == {"up": True, "copy": False, "other": True} or found == {"up": False, "copy": True, "other": True}
    assert [r["n_sites"] for r in sel.stage_counts(stages).orderBy("stage_no").collect()] == [3, 3, 2, 2]


def test_features_without_importance_are_dropped_and_stale_coordinates_ignored(spark):
    selected = spark.createDataFrame([("a", 3.0, 0.1), ("b", 2.0, 0.2), ("c", 1.0, 0.3), ("d", 1.0, 0.3)], ANOVA)
    importance = spark.createDataFrame([("a", 0.5), ("b", None), ("c", 0.1)], "ilmn_id string, importance double")
    manifest = spark.createDataFrame([("a", "1", 5, "F", "36"), ("a", "2", 80, "R", "37"), ("a", "3", 70, "F", None), ("a", "4", None, "F", "37"), ("c", "9", 1, "F", "36")],
                                     "ilmn_id string, chr string, mapinfo long, strand string, genome_build string")
    found = {tuple(r) for r in reports.biomarker_features(selected, importance, manifest).collect()}
    assert found == {("a", "3", 70, "F", 3.0, 0.1, 0.5), ("c", None, None, None, 1.0, 0.3, 0.1)}


def test_distinct_models(spark):
    rated = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 0.0), ("b", "x", 2.0), ("c", "z", None)], "model string, ilmn_id string, importance double")
    assert tuple(reports.distinct_models(rated).first()) == (2, 2)


def test_score_summary(spark):
    features = spark.createDataFrame([(1.0, 10.0), (2.0, 20.0), (3.0, 60.0), (6.0, None)], "importance double, f_score double")
    assert tuple(reports.score_summary(features).first()) == (3.0, 2.5, 1.0, 6.0, 3.75, 30.0, 20.0, 60.0)
