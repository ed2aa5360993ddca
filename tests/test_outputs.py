"""Every table and file that a job writes is read back."""

from __future__ import annotations

import glob
import os

import pytest

from betaweave import session
from betaweave.operators import sequences as seq_ops
from betaweave.plans import ingest, outputs, sequences
from betaweave.sources.fasta import parse_fasta


def read(spark, out, name):
    (path,) = glob.glob(f"{out}/*/*/{name}")
    return spark.read.parquet(path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize(("job", "name"), [
    (outputs.sample_sheet, "samples"), (outputs.study_cells, "cells"), (outputs.sample_rows, "samples"), (outputs.preselected_sites, "preselected"),
])
def test_result_is_written(spark, odd_dir, scratch, job, name):
    found = job(spark, odd_dir, scratch)
    assert found.count() and rows(found) == rows(read(spark, scratch, name))


def test_invalid_calls_are_quarantined(spark, odd_dir, scratch):
    calls = outputs.current_calls(spark, odd_dir, scratch)
    bad = read(spark, scratch, "quarantine")
    assert bad.count() and bad.filter("reason IS NULL OR beta BETWEEN 0 AND 1").isEmpty()
    kept = calls.join(bad, ["sentrix", "ilmn_id"], "left_semi")
    assert kept.count() == bad.count() and kept.filter(calls["beta"].isNotNull()).isEmpty()
    assert read(spark, scratch, "current_cells").count() == calls.count()


def test_dropped_cells_and_site_order(spark, odd_dir, scratch):
    outputs.study_cells(spark, odd_dir, scratch)
    assert {r["reason"] for r in read(spark, scratch, "dropped").collect()} <= {"sample_not_in_sheet", "sample_without_label"}
    samples = outputs.sample_rows(spark, odd_dir, scratch)
    order = [r["ilmn_id"] for r in read(spark, scratch, "site_order").orderBy("position").collect()]
    assert order == sorted(order) and {len(r["betas"]) for r in samples.collect()} == {len(order)}


def test_refined_features_report_their_stages(spark, small_dir, scratch):
    flagged = outputs.refined_features(spark, small_dir, scratch)
    selected = {r["ilmn_id"] for r in flagged.filter("selected").collect()}
    assert {r["ilmn_id"] for r in read(spark, scratch, "selected_sites").collect()} == selected
    stages = spark.read.option("header", True).csv(f"{scratch}/*/*/stage_counts").collect()
    counts = [int(r["n_sites"]) for r in sorted(stages, key=lambda r: int(r["stage_no"]))]
    assert counts == sorted(counts, reverse=True) and counts[1] == flagged.count() and counts[3] == len(selected)


def test_tiers_and_priority_file(spark, scratch):
    features = spark.createDataFrame([(f"cg{i}", "1", i, "F", 1.0, 0.0001 * i, i / 10) for i in range(1, 21)],
                                     "ilmn_id string, chr string, mapinfo long, strand string, f_score double, p_value double, importance double")
    tiers = outputs.biomarker_tiers(features, scratch)
    assert rows(read(spark, scratch, "tiers")) == rows(tiers) and tiers.filter("tier = 'High'").count()
    outputs.priority_biomarkers(tiers, scratch)
    lines = [open(path).read().splitlines() for path in glob.glob(f"{scratch}/*/*/priority/part-*")]
    assert lines[0][0].startswith("ilmn_id,chr,mapinfo") and len(lines) == 1


def test_fasta_records_catalog_and_files(spark, scratch):
    files = spark.createDataFrame([("a.fna", ">s1 one\nACGT\n>s2\n"), ("b.faa", ">s1 again\nMK\n"), ("c.faa", "no record\n")], "path string, content string")
    files.selectExpr("*", "timestamp'2024-01-01' AS modified_at").write.parquet(f"{scratch}/tables/fasta_files.parquet")
    outputs.fasta_records(spark, f"{scratch}/tables", f"{scratch}/out")
    assert [r["description"] for r in read(spark, f"{scratch}/out", "catalog").orderBy("seq_id").collect()] == ["s1 one", "s2"]
    without = spark.read.option("header", True).csv(f"{scratch}/out/*/*/files_without_records").collect()
    assert [r["path"] for r in without] == ["c.faa"]
    outputs.fasta_files(spark, f"{scratch}/tables", f"{scratch}/out")
    text = "".join(open(path).read() for path in glob.glob(f"{scratch}/out/*/*/fasta/part-*"))
    again = parse_fasta(spark.createDataFrame([("x.fna", text)], "path string, content string"))
    assert rows(again.select("seq_id", "description", "seq")) == [("s1", "s1 one", "ACGT"), ("s2", "s2", "")]


def test_pairs_with_an_unknown_sequence_are_reported(spark, odd_dir, scratch):
    aligned = outputs.global_alignments(spark, odd_dir, scratch).select("pair_id").distinct()
    unknown = read(spark, scratch, "unknown_pairs")
    pairs = {r["pair_id"] for r in spark.read.parquet(f"{odd_dir}/seq_pairs.parquet").collect()}
    assert unknown.count() and {r["pair_id"] for r in aligned.union(unknown.select("pair_id")).collect()} == pairs


def test_a_cluster_without_a_folder_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(session, "output_root", lambda spark: None)
    assert os.path.isdir(session.job_folder(spark, "job"))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://somewhere:7077")
    with pytest.raises(RuntimeError, match="betaweave.output.dir"):
        session.job_folder(spark, "job")


def test_storage_report(spark, scratch):
    spark.range(1000).repartition(3).write.option("parquet.block.size", 1024).parquet(f"{scratch}/a.parquet")
    spark.createDataFrame([], "x int, y string").write.parquet(f"{scratch}/b c.parquet")
    found = {r["table_name"]: r for r in ingest.storage_report(spark, scratch, ["a", "b c"]).collect()}
    sizes = [os.path.getsize(path) for path in glob.glob(f"{scratch}/a.parquet/part-*")]
    assert (found["a"]["n_files"], found["a"]["n_rows"], found["a"]["n_columns"], found["a"]["n_bytes"]) == (3, 1000, 1, sum(sizes))
    assert found["a"]["n_row_groups"] >= 3 and (found["b c"]["n_rows"], found["b c"]["n_columns"]) == (0, 2)
