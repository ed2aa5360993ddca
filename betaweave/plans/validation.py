"""Validation without leakage: no sample is scored by a model that has seen its patient."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.operators import models as md
from betaweave.operators import selection as sel
from betaweave.operators.design import design_matrix, feature_manifest
from betaweave.operators.running import running_totals
from betaweave.plans import study
from betaweave.plans.modelling import cv_summary
from betaweave.session import job_folder, stable
from betaweave.sources.writers import write_parquet


def patient_folds(samples: DataFrame, k: int = 5) -> DataFrame:
    """Add ``fold`` to samples with a ``patient_id``: patients in plain string order are dealt to folds 0 to k - 1 in turn."""
    patients = samples.select("patient_id", F.lit(0).alias("all")).distinct()
    places = running_totals(patients, "all", [F.col("patient_id")], {"place": F.lit(1)})
    places = places.select(F.col("patient_id").alias("patient"), ((F.col("place") - 1) % k).cast("int").alias("fold"))
    return samples.join(places, F.col("patient_id").eqNullSafe(F.col("patient"))).drop("patient")


def held_out_scores(cells: DataFrame, folds: DataFrame, n_features: int = 1000, concurrent_fits: int = 3) -> DataFrame:
    """``sample_title, fold, label, probability`` of every sample, from a model that never saw its fold.

    Sites are ranked, means taken and weights fitted on the other folds alone. ``cells`` are study cells and ``folds``
    holds ``sample_title, label, fold``. The probability is null where the other folds lack a label.
    """
    sizes = {}
    for row in folds.groupBy("fold", "label").count().collect():
        sizes.setdefault(row["fold"], {})[row["label"]] = row["count"]
    cells = stable(cells.join(folds.select("sample_title", "fold"), "sample_title"))

    def one(fold: int) -> DataFrame:
        held = folds.filter(F.col("fold") == fold).select("sample_title", "fold", "label")
        if len({label for other, labels in sizes.items() if other != fold for label in labels}) < 2:
            return held.withColumn("probability", F.lit(None).cast("double"))
        others = cells.filter(F.col("fold") != fold)
        ranked = sel.top_ranked(sel.with_f_score(sel.site_moments(others)), sel.by_f_desc(), n_features)
        manifest = stable(feature_manifest(ranked))
        design = stable(design_matrix(cells, manifest, others).join(folds.select("sample_title", "fold"), "sample_title"))
        model = md.fit_logistic(design.filter(F.col("fold") != fold), manifest)
        scores = model.score(design.filter(F.col("fold") == fold)).select("sample_title", "probability")
        return stable(held.join(scores, "sample_title"))

    with ThreadPoolExecutor(max_workers=concurrent_fits) as pool:
        parts = list(pool.map(one, sorted(sizes)))
    none = folds.limit(0).select("sample_title", "fold", "label", F.lit(None).cast("double").alias("probability"))
    return reduce(DataFrame.unionByName, parts, none)


def unseen_patient_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every study sample by a model whose sites and weights come from other patients.

    Writes the area under the ROC curve of each fold, with mean and population standard deviation (``report``).
    """
    folder = job_folder(spark, "unseen_patient_validation", out_dir)
    cells = stable(study.labelled_cells(spark, tables_dir))
    patients = study.sample_sheet(spark, tables_dir).select("sample_title", "patient_id")
    samples = cells.select("sample_title", "label").distinct().join(patients, "sample_title")
    scores = held_out_scores(cells, stable(patient_folds(samples).drop("patient_id")))
    scores = spark.read.parquet(write_parquet(scores, os.path.join(folder, "scores")))
    judged = scores.filter("probability IS NOT NULL").withColumn("model", F.concat(F.lit("logistic#"), "fold"))
    write_parquet(cv_summary(judged), os.path.join(folder, "report"))
    return scores
