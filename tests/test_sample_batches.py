"""Sample-major CSV batches written here, with columns in different orders and sites that some files lack."""

from __future__ import annotations

import os

import pytest

from betaweave.plans import batches

FILES = {
    "b0.csv": "sample_title,disease_state,cg1,cg2,cg7,label\nA,Control,0.1,0.2,,0\nB,\"Parkinson's, early\",0.30000000000000004,,,1\n",
    "b1.csv": "label,cg9,cg2,plate,sample_title,disease_state\r\n1,0.9,0.5,7,C,x\r\n,1,NaN,7,D,y\r\n",
    "b2.csv": "cg2,label,sample_title,cg1,plate\n1e-3,0,E,2,left\n",
}


@pytest.fixture()
def folder(scratch):
    path = os.path.join(scratch, "csv")
    os.makedirs(path)
    for name, text in FILES.items():
        with open(os.path.join(path, name), "w", newline="") as file:
            file.write(text)
    return path


def missing(spark, out, job):
    rows = spark.read.option("header", True).csv(f"{out}/{job}/*/missing_sites").collect()
    return {os.path.basename(row["file"]): int(row["n_missing"]) for row in rows}


def test_merge_keeps_columns_that_are_numbers_in_all_files(spark, folder, scratch):
    merged = batches.merge_sample_batches(spark, folder, out_dir=scratch)
    found = {(r.sample_title, r.ilmn_id): (os.path.basename(r.file), r.label, r.beta) for r in merged.collect()}
    betas = {"A": (0.1, 0.2, None, None), "B": (0.30000000000000004, None, None, None), "C": (None, 0.5, None, 0.9),
             "D": (None, None, None, 1.0), "E": (2.0, 0.001, None, None)}
    files, labels = dict(zip("ABCDE", ["b0.csv", "b0.csv", "b1.csv", "b1.csv", "b2.csv"])), dict(zip("ABCDE", [0, 1, 1, None, 0]))
    assert found == {(s, site): (files[s], labels[s], beta) for s, row in betas.items() for site, beta in zip(["cg1", "cg2", "cg7", "cg9"], row)}
    assert merged.count() == 20
    assert missing(spark, scratch, "merge_sample_batches") == {"b0.csv": 1, "b1.csv": 2, "b2.csv": 2}


def test_only_the_first_files(spark, folder, scratch):
    merged = batches.merge_sample_batches(spark, folder, max_files=1, out_dir=scratch)
    assert {(r.sample_title, r.ilmn_id) for r in merged.collect()} == {(s, c) for s in "AB" for c in ("cg1", "cg2", "cg7")}


def test_selected_sites_are_filled_with_the_mean_of_all_files(spark, folder, scratch):
    sites = spark.createDataFrame([("cg2",), ("cg9",), ("cg404",), ("cg2",)], "ilmn_id string")
    loaded = batches.load_selected_sites(spark, folder, sites, out_dir=scratch)
    found = {(r.sample_title, r.ilmn_id): (r.label, r.beta, r.filled) for r in loaded.collect()}
    mean = pytest.approx((0.2 + 0.5 + 0.001) / 3)
    assert found == {
        ("A", "cg2"): (0, 0.2, False), ("B", "cg2"): (1, mean, True), ("C", "cg2"): (1, 0.5, False), ("E", "cg2"): (0, 0.001, False),
        ("A", "cg9"): (0, pytest.approx(0.95), True), ("B", "cg9"): (1, pytest.approx(0.95), True), ("C", "cg9"): (1, 0.9, False), ("E", "cg9"): (0, pytest.approx(0.95), True),
        **{(s, "cg404"): (label, None, True) for s, label in zip("ABCE", [0, 1, 1, 0])}}
    assert missing(spark, scratch, "load_selected_sites") == {"b0.csv": 2, "b1.csv": 1, "b2.csv": 2}


def test_a_file_without_the_label_is_an_error(spark, folder):
    with pytest.raises(ValueError, match="b2.csv"):
        batches.merge_sample_batches(spark, folder, label="disease_state")
