"""Classifiers: exact optimum of the logistic objective, scoring, saving and guards."""

from __future__ import annotations

import numpy as np
import pytest

from betaweave.operators import models as md
from betaweave.operators.design import design_matrix, feature_manifest

DESIGN = "sample_title string, label int, features array<double>"


def planted(spark, n=80, d=4, seed=0, shuffle=False):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n)
    x = rng.normal(size=(n, d))
    x[:, 0] += 1.5 * (y - 0.5) * 2
    if shuffle:
        y = rng.permutation(y)
    rows = [(f"s{k:03d}", int(y[k]), [float(v) for v in x[k]]) for k in range(n)]
    manifest = spark.createDataFrame([(i, f"cg{i}") for i in range(d)], "feature_idx int, ilmn_id string")
    return spark.createDataFrame(rows, DESIGN), manifest, x, y


def newton_logistic(x, y, C=1.0):
    xs = (x - x.mean(0)) / x.std(0)
    a = np.hstack([xs, np.ones((len(y), 1))])
    w = np.zeros(a.shape[1])
    reg = np.eye(a.shape[1]) / C
    reg[-1, -1] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - y) + reg @ w
        hess = a.T @ (a * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_reaches_the_unique_optimum(spark):
    design, manifest, x, y = planted(spark)
    model = md.fit_logistic(design, manifest, C=1.0)
    want = newton_logistic(x, y)
    assert model.weights == pytest.approx(list(want[:-1]), abs=1e-5)
    assert model.intercept == pytest.approx(want[-1], abs=1e-5)


def test_planted_signal_and_shuffled_labels(spark):
    from betaweave.operators.evaluation import roc_auc

    design, manifest, _, _ = planted(spark, n=200)
    scores = md.fit_logistic(design, manifest).score(design).selectExpr("'m' AS model", "*")
    assert roc_auc(scores).first()["auc"] > 0.8
    design, manifest, _, _ = planted(spark, n=200, seed=1, shuffle=True)
    train, test = design.filter("sample_title < 's100'"), design.filter("sample_title >= 's100'")
    scores = md.fit_logistic(train, manifest).score(test).selectExpr("'m' AS model", "*")
    assert 0.3 < roc_auc(scores).first()["auc"] < 0.7


def test_roundtrip_scores_identically_and_guards(spark, scratch):
    design, manifest, _, _ = planted(spark)
    model = md.fit_logistic(design, manifest)
    path = model.save(spark, scratch + "/model")
    again = md.LinearClassifier.load(spark, path)
    a = {r["sample_title"]: r["probability"] for r in model.score(design).collect()}
    b = {r["sample_title"]: r["probability"] for r in again.score(again.align(design, manifest)).collect()}
    assert a == b
    with pytest.raises(md.NotFittedError):
        md.LinearClassifier().score(design)
    short = spark.createDataFrame([(0, "cg0")], "feature_idx int, ilmn_id string")
    with pytest.raises(ValueError):
        model.align(design, short)


def test_alignment_reorders_features_by_site(spark):
    design, manifest, _, _ = planted(spark, d=3)
    model = md.fit_logistic(design, manifest)
    swapped = design.selectExpr("sample_title", "label", "array(features[2], features[0], features[1]) AS features")
    swapped_manifest = spark.createDataFrame([(0, "cg2"), (1, "cg0"), (2, "cg1")], "feature_idx int, ilmn_id string")
    a = {r["sample_title"]: r["probability"] for r in model.score(design).collect()}
    b = {r["sample_title"]: r["probability"] for r in model.score(model.align(swapped, swapped_manifest)).collect()}
    assert b == pytest.approx(a)


def test_hinge_margins_separate_planted_signal(spark):
    design, manifest, _, y = planted(spark, n=120)
    model = md.fit_hinge(design, manifest, alpha=1e-4)
    m = {r["sample_title"]: r["margin"] for r in model.margins(design).collect()}
    correct = sum((m[f"s{k:03d}"] > 0) == bool(y[k]) for k in range(120))
    assert correct / 120 > 0.8


def test_design_matrix_fills_absent_cells_with_site_mean(spark):
    cells = spark.createDataFrame([("a", "cg1", 0, 0.2), ("b", "cg1", 1, 0.4), ("a", "cg2", 0, None),
                                   ("b", "cg2", 1, 0.9), ("c", "cg2", 1, 0.5)],
                                  "sample_title string, ilmn_id string, label int, beta double")
    selected = spark.createDataFrame([("cg1", 5.0), ("cg2", 9.0)], "ilmn_id string, f_score double")
    manifest = feature_manifest(selected)
    assert [r["ilmn_id"] for r in manifest.orderBy("feature_idx").collect()] == ["cg2", "cg1"]
    rows = {r["sample_title"]: (r["features"], r["n_filled"]) for r in design_matrix(cells, manifest).collect()}
    assert rows["a"] == ([pytest.approx(0.7), 0.2], 1)
    assert rows["c"] == ([0.5, pytest.approx(0.3)], 1)
    assert rows["b"] == ([0.9, 0.4], 0)


def exact_hinge(x, y, alpha):
    """The least objective by pairwise steps on the dual problem, whose value meets it from below."""
    n, signs = len(y), 2.0 * y - 1
    kernel, dual = x @ x.T / (alpha * n), np.zeros(n)
    for _ in range(500_000):
        slack = signs - kernel @ (dual * signs)
        up = np.where(((signs > 0) & (dual < 1)) | ((signs < 0) & (dual > 0)), slack, -np.inf)
        down = np.where(((signs > 0) & (dual > 0)) | ((signs < 0) & (dual < 1)), slack, np.inf)
        i, j = up.argmax(), down.argmin()
        if up[i] - down[j] < 1e-9:
            break
        most = min(1 - dual[i] if signs[i] > 0 else dual[i], dual[j] if signs[j] > 0 else 1 - dual[j])
        size = min(most, (up[i] - down[j]) / max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12))
        dual[i] += signs[i] * size
        dual[j] -= signs[j] * size
    return dual.mean() - (dual * signs) @ kernel @ (dual * signs) / (2 * n)


@pytest.mark.parametrize("n, d, alpha", [(60, 200, 1e-4), (80, 4, 1e-2)])
def test_hinge_reaches_the_minimum(spark, n, d, alpha):
    design, manifest, x, y = planted(spark, n=n, d=d)
    model = md.fit_hinge(design, manifest, alpha=alpha)
    scaled, weights = (x - x.mean(0)) / x.std(0), np.array(model.weights)
    margins = scaled @ weights + model.intercept
    value = alpha / 2 * weights @ weights + np.maximum(0, 1 - (2 * y - 1) * margins).mean()
    assert value == pytest.approx(exact_hinge(scaled, y, alpha), rel=1e-4)


def test_svm_probabilities_come_from_unseen_margins(spark):
    design, manifest, _, _ = planted(spark, n=60, d=100, shuffle=True)
    scores = md.platt_scores(*md.fit_svm(design, manifest), design).collect()
    # Random labels can be separated in 100 dimensions, yet unseen samples show that margins mean little.
    assert all((r.margin > 0) == (r.label == 1) for r in scores)
    assert max(abs(r.probability - 0.5) for r in scores) < 0.45


def test_principal_components_of_a_wide_design(spark):
    rng = np.random.default_rng(0)
    label = np.arange(700) % 2
    x = rng.normal(size=(700, 1000)) + 0.8 * label[:, None]
    rows = [(f"s{i:03d}", int(label[i]), x[i].tolist()) for i in range(len(x))]
    design = spark.createDataFrame(rows, DESIGN).repartition(4)
    found = md.pca_projection(design).orderBy("sample_title").collect()
    scaled = (x - x.mean(0)) / x.std(0)
    _, lengths, axes = np.linalg.svd(scaled, full_matrices=False)
    for j in (0, 1):
        axis = axes[j] * np.sign(axes[j][np.abs(axes[j]).argmax()])
        assert [r[f"pc{j + 1}"] for r in found] == pytest.approx(scaled @ axis, abs=1e-6)
        assert found[0][f"ratio{j + 1}"] == pytest.approx(lengths[j] ** 2 / (lengths**2).sum())
