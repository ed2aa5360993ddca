"""Sites whose betas are all equal, and samples without a cell at the selected sites."""

from __future__ import annotations

from pyspark.sql import functions as F

from betaweave.operators import calls, cells, design, selection, stats


def test_constant_site_has_no_score_and_ranks_last(spark):
    rows = [(f"s{i}", i % 2, "cg1", 0.1) for i in range(7)] + [(f"s{i}", i % 2, "cg2", 0.2 + 0.1 * (i % 2) + 0.01 * i) for i in range(7)]
    table = spark.createDataFrame(rows, "sample_title string, label int, ilmn_id string, beta double")
    scores = stats.anova_f(table)
    found = {r.ilmn_id: (r.f_score, r.p_value) for r in scores.collect()}
    assert found["cg1"] == (None, None) and found["cg2"][0] > 0
    assert [r.ilmn_id for r in selection.top_sites(scores).orderBy("rank").collect()] == ["cg2", "cg1"]


def test_constant_site_with_a_filled_cell_has_zero_scores(spark):
    rows = [(f"s{i}", "cg1", 0.1 if i else None) for i in range(8)]
    table = spark.createDataFrame(rows, "sample_title string, ilmn_id string, beta double")
    assert {r.z for r in cells.standardize_sites(cells.impute_site_mean(table)).collect()} == {0.0}


def test_sample_without_selected_cells_keeps_its_row(spark):
    table = spark.createDataFrame(
        [("a", 0, "cg1", 0.2), ("b", 1, "cg1", 0.4), ("c", 1, "cg9", 0.5)], "sample_title string, label int, ilmn_id string, beta double")
    manifest = spark.createDataFrame([(0, "cg1")], "feature_idx int, ilmn_id string")
    found = {r.sample_title: (r.features, r.n_filled) for r in design.design_matrix(table, manifest).collect()}
    assert found["a"] == ([0.2], 0) and found["c"][1] == 1 and abs(found["c"][0][0] - 0.3) < 1e-12


def test_no_task_sorts_more_calls_than_its_share(spark, monkeypatch):
    monkeypatch.setattr(calls, "CALLS_PER_TASK", 100, raising=False)
    rows = [(f"s{i % 9}", f"cg{i // 9}", 0.5, f"slot{i % 9}", i % 9) for i in range(4500)]
    delivered = spark.createDataFrame(rows, "sample_title string, ilmn_id string, beta double, sentrix string, at int") \
        .select("*", F.timestamp_seconds("at").alias("scanned_at"))
    sites = spark.createDataFrame([(f"cg{i}", "1") for i in range(500)], "ilmn_id string, chr string")
    found = cells.autosomal_current_calls(delivered, sites).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 4500 and len(found) > 35 and max(r["count"] for r in found) < 300


def test_tasks_hold_no_more_calls_when_there_are_ten_times_as_many(spark):
    delivered = spark.createDataFrame([("cg1",)], "ilmn_id string")
    for rows in (8_000_000, 80_000_000):
        assert rows / calls.spread_calls(delivered, "ilmn_id", rows=rows).rdd.getNumPartitions() <= 500_000


def test_current_calls_of_the_study_are_found_without_sorting(spark, capsys):
    """The latest scan of a slot counts, also when it names another sample or has no label."""
    rows = [("a", "cg1", 0.2, "x", 1), ("b", "cg1", 0.6, "x", 2), ("b", "cg1", 0.6, "x", 2), ("b", "cg1", 0.8, "y", 1),
            ("a", "cg1", 0.3, "z", 1), ("other", "cg1", 0.9, "z", 2), ("a", "cg2", 0.4, "x", 1), ("a", "cg2", None, "x", 2)]
    delivered = spark.createDataFrame(rows, "sample_title string, ilmn_id string, beta double, sentrix string, at int") \
        .select("*", F.timestamp_seconds("at").alias("scanned_at"))
    samples = spark.createDataFrame([("a", 0), ("b", 1), ("other", None)], "sample_title string, label int")
    sites = spark.createDataFrame([("cg1", "1"), ("cg2", "2")], "ilmn_id string, chr string")
    found = cells.labelled_cells(delivered, samples, sites)
    assert sorted((r.sample_title, r.ilmn_id, r.label, r.beta) for r in found.collect()) == [("a", "cg2", 0, None), ("b", "cg1", 1, 0.7)]
    capsys.readouterr()
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out
