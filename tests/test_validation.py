"""Held-out patients against a plain computation, and scores of samples whose calls arrive in any order."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from betaweave.operators import models as md
from betaweave.operators.design import design_matrix, feature_manifest
from betaweave.operators.selection import by_f_desc, site_moments, top_ranked, with_f_score
from betaweave.plans.streams import score_arrivals
from betaweave.plans.validation import held_out_scores, patient_folds
from tests.test_models import newton_logistic

CELLS = "sample_title string, ilmn_id string, label int, beta double"


def f_scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """ANOVA F of each column, missing values left out."""
    groups = [x[y == label] for label in (0, 1)]
    counts, means = [(~np.isnan(g)).sum(0) for g in groups], [np.nanmean(g, 0) for g in groups]
    between = sum(n * (m - np.nanmean(x, 0)) ** 2 for n, m in zip(counts, means))
    within = sum(np.nansum((g - m) ** 2, 0) for g, m in zip(groups, means))
    return between / (within / (sum(counts) - 2))


def test_held_out_scores_match_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    y = np.arange(36) % 2
    x = rng.normal(0.5, 0.1, (36, 9)) + 0.1 * y[:, None] * (np.arange(9) < 3)
    x[rng.random(x.shape) < 0.1] = np.nan
    fold = np.arange(36) // 2 % 3

    def scores(labels):
        cells = [(f"s{i}", f"cg{j}", int(labels[i]), None if np.isnan(x[i, j]) else float(x[i, j])) for i in range(36) for j in range(9)]
        folds = spark.createDataFrame([(f"s{i}", int(labels[i]), int(fold[i])) for i in range(36)], "sample_title string, label int, fold int")
        rows = held_out_scores(spark.createDataFrame(cells, CELLS), folds, n_features=4).collect()
        assert len(rows) == 36 and all(r.fold == fold[int(r.sample_title[1:])] for r in rows)
        return np.array([r.probability for r in sorted(rows, key=lambda r: int(r.sample_title[1:]))])

    found = scores(y)
    for k in range(3):
        train = fold != k
        chosen = np.argsort(-f_scores(x[train], y[train]), kind="stable")[:4]
        means = np.nanmean(x[train][:, chosen], 0)
        filled = np.where(np.isnan(x[:, chosen]), means, x[:, chosen])
        w = newton_logistic(filled[train], y[train])
        z = (filled[~train] - filled[train].mean(0)) / filled[train].std(0)
        assert found[~train] == pytest.approx(1 / (1 + np.exp(-z @ w[:-1] - w[-1])), abs=1e-5)
    # Other labels in a fold leave its own scores as they are.
    changed = scores(np.where(fold == 1, 1 - y, y))
    assert changed[fold == 1] == pytest.approx(found[fold == 1], abs=1e-9) and abs(changed - found)[fold != 1].max() > 0.01


def test_no_scores_where_the_other_folds_lack_a_label(spark):
    cells = spark.createDataFrame([(f"s{i}", "cg0", int(i > 3), i / 10) for i in range(6)], CELLS)
    folds = spark.createDataFrame([(f"s{i}", int(i > 3), int(i > 3)) for i in range(6)], "sample_title string, label int, fold int")
    assert {r.probability for r in held_out_scores(cells, folds).collect()} == {None}
    assert held_out_scores(cells.limit(0), folds.limit(0)).count() == 0


def test_patients_are_dealt_in_string_order(spark):
    samples = spark.createDataFrame([(f"s{i}", f"P{i // 2}") for i in range(26)], "sample_title string, patient_id string")
    order = sorted({f"P{i // 2}" for i in range(26)})
    found = {r.sample_title: r.fold for r in patient_folds(samples).collect()}
    assert found == {f"s{i}": order.index(f"P{i // 2}") % 5 for i in range(26)}


def test_arriving_calls_give_the_scores_of_the_design(spark, scratch):
    rng = np.random.default_rng(6)
    # Betas of 20 samples at 5 sites; every fourth sample lacks one.
    betas = {(f"s{i}", f"cg{j}"): None if i % 4 == 0 and j == 2 else float(rng.random()) for i in range(20) for j in range(5)}
    cells = spark.createDataFrame([(s, site, int(s[1:]) % 2, beta) for (s, site), beta in betas.items()], CELLS)
    manifest = feature_manifest(top_ranked(with_f_score(site_moments(cells)), by_f_desc(), 4))
    design = design_matrix(cells, manifest)
    model = md.fit_logistic(design, manifest)

    old, new = datetime(2020, 1, 1), datetime(2020, 1, 1) + timedelta(days=9)
    current = [(s, site, beta, 0.0, f"chip-{s}", new) for (s, site), beta in betas.items()]
    current += [("unlabelled", "elsewhere", 0.5, 0.0, "chip-u", new)]
    earlier = [(s, site, 0.99, 0.0, slot, old) for s, site, _, _, slot, _ in current[::2]]
    schema = "sample_title string, ilmn_id string, beta double, detection_p double, sentrix string, scanned_at timestamp"
    landing, folder = os.path.join(scratch, "landing"), os.path.join(scratch, "run")
    spark.createDataFrame(current[:60] + earlier[30:] + current[:9], schema).repartition(3).write.parquet(landing)
    score_arrivals(spark, landing, folder, model, "first", max_files_per_trigger=1)
    spark.createDataFrame(current[50:] + earlier[:30], schema).repartition(2).write.mode("append").parquet(landing)
    found = {r.sample_title: r for r in score_arrivals(spark, landing, folder, model, "second").collect()}
    expected = {r.sample_title: r.probability for r in model.score(design).collect()}
    assert set(found) == {*expected, "unlabelled"} and found["unlabelled"].n_missing == 4
    assert found["unlabelled"].probability == pytest.approx(1 / (1 + np.exp(-model.intercept)))
    for sample, probability in expected.items():
        assert found[sample].probability == pytest.approx(probability, abs=1e-12)
        assert found[sample].n_missing == sum(betas[sample, site] is None for site in model.manifest)
