"""Delimited text inputs written here: CSV tables, a site-major matrix and sample-major batches."""

from __future__ import annotations

import os

import pytest

from betaweave.operators import matrix
from betaweave.plans import ingest
from betaweave.sources.tables import MissingColumnError
from betaweave.sources.text_tables import read_csv_table, read_matrix_cells


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_table_checks_and_types(spark, scratch):
    path = _write(scratch, "sites.csv", "IlmnID,CHR,MAPINFO\ncg1,1,123.0\ncg2,X,\ncg3,2,oops\n")
    df = read_csv_table(spark, path, ["IlmnID", "CHR"], {"MAPINFO": "bigint"})
    assert {r["IlmnID"]: r["MAPINFO"] for r in df.collect()} == {"cg1": 123, "cg2": None, "cg3": None}
    with pytest.raises(MissingColumnError):
        read_csv_table(spark, path, ["IlmnID", "Strand"])


def test_matrix_cells_from_text(spark, scratch):
    folder = os.path.join(scratch, "m")
    os.makedirs(folder)
    _write(folder, "a.tsv", "IID\tS1\tS2\ncg1\t0.1\tNA\ncg2\t0.3\t0.4\n")
    _write(folder, "b.tsv", "IID\tS3\ncg1\tnan\n")
    got = {(r["ilmn_id"], r["sample_title"]): r["beta"] for r in read_matrix_cells(spark, folder).collect()}
    assert got == {("cg1", "S1"): 0.1, ("cg1", "S2"): None, ("cg2", "S1"): 0.3, ("cg2", "S2"): 0.4,
                   ("cg1", "S3"): None}


def test_matrix_text_is_merged_with_its_annotation(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    _write(folder, "a.tsv", "IID\tS1\tS2\ncg1\t0.12345678901234567\t\ncg2\t0.3\tNaN\ncg1\t0.5\t0.6\n")
    _write(folder, "b.tsv", "IID\tS1\tS2\ncg3\t0.7\t0.8\nrs9\t0.1\t0.2\n")
    manifest = spark.createDataFrame(
        [("cg1", "1", 5, "F", "I", "37"), ("cg1", "2", 6, "F", "I", "36"), ("cg2", "22", None, "R", "II", None), ("cg3", "X", 9, "F", "I", "37")],
        "ilmn_id string, chr string, mapinfo bigint, strand string, infinium_design_type string, genome_build string")
    out = os.path.join(scratch, "out")
    found = [(r.ilmn_id, r.chr, r.betas) for r in ingest.ingest_matrix_text(spark, folder, manifest, out).collect()]
    rows = [[0.12345678901234567, None], [0.5, 0.6]]
    assert sorted(found, key=str) == sorted([("cg1", c, b) for c in "12" for b in rows] + [("cg2", "22", [0.3, None])], key=str)
    report = spark.read.option("header", True).csv(out + "/ingest_matrix_text/*/report").first()
    assert tuple(report) == ("5", "3", "2")
    assert spark.read.parquet(out + "/ingest_matrix_text/*/merged_matrix").columns[-2:] == ["S1", "S2"]


def test_batches_hold_ten_samples_in_title_order(spark):
    rows = spark.createDataFrame([(f"s{i:02d}", i % 2, [i / 7, None]) for i in range(23)], "sample_title string, label int, betas array<double>")
    found = {r.sample_title: (r.batch_no, r.betas) for r in matrix.sample_major_batches(rows).collect()}
    assert {title: batch for title, (batch, _) in found.items()} == {f"s{i:02d}": i // 10 for i in range(23)}
    assert found["s05"][1] == [pytest.approx(5 / 7, rel=1e-6), None]
