"""Models, their selection and whole modelling jobs on a planted design: site cg0 tells the classes apart."""

from __future__ import annotations

import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from betaweave.operators import models as md
from betaweave.operators.evaluation import roc_auc
from betaweave.plans import modelling
from tests.test_models import planted


class Planted:
    """What the jobs otherwise compute from a folder of tables."""

    def __init__(self, spark, tables_dir=None):
        self.design, self.manifest, self.x, self.y = planted(spark, n=160)
        self.split = self.design.select("sample_title", "label", F.when(F.col("sample_title") < "s120", "train").otherwise("test").alias("split"))

    def part(self, name):
        return self.design.join(self.split.filter(F.col("split") == name).select("sample_title"), "sample_title")


@pytest.fixture()
def inputs(spark, monkeypatch):
    monkeypatch.setattr(modelling, "DesignInputs", Planted)
    return Planted(spark)


def auc(scores):
    return roc_auc(scores.withColumn("model", F.lit("m"))).first()["auc"]


def test_penalised_model_is_at_its_optimum(spark, inputs):
    alpha = 0.05
    model = md.fit_penalized_linear(inputs.design, inputs.manifest, alpha=alpha)
    x, w = (inputs.x - inputs.x.mean(0)) / inputs.x.std(0), np.array(model.weights)
    error = 1 / (1 + np.exp(-(x @ w + model.intercept))) - inputs.y
    slope = x.T @ error / len(x)
    assert error.mean() == pytest.approx(0, abs=1e-4) and (w == 0).any() and w[0] > 0
    assert slope[w != 0] == pytest.approx(-alpha * np.sign(w[w != 0]), abs=1e-4) and (abs(slope[w == 0]) <= alpha + 1e-4).all()


def test_tree_models_find_the_telling_site(spark, inputs):
    forest = md.fit_forest(inputs.part("train"), n_trees=30)
    importance = {r["ilmn_id"]: r["importance"] for r in md.tree_importance(spark, forest, inputs.manifest, "forest").collect()}
    assert max(importance, key=importance.get) == "cg0" and sum(importance.values()) == pytest.approx(1)
    boosted = md.fit_boosted(inputs.part("train"), n_trees=15)
    for model in (forest, boosted):
        train, test = (auc(md.tree_scores(model, inputs.part(name), "m")) for name in ("train", "test"))
        assert train > 0.95 and 0.8 < test < 1.0


def test_linear_importance_is_the_size_of_the_weights(spark, inputs):
    model = md.fit_logistic(inputs.design, inputs.manifest)
    found = {r["ilmn_id"]: r["importance"] for r in md.linear_importance(spark, model).collect()}
    assert found == {f"cg{i}": abs(w) for i, w in enumerate(model.weights)}


def test_projection_equals_singular_vectors(spark, inputs):
    rows = md.pca_projection(inputs.design).orderBy("sample_title").collect()
    x = (inputs.x - inputs.x.mean(0)) / inputs.x.std(0)
    _, sizes, axes = np.linalg.svd(x, full_matrices=False)
    for i, name in enumerate(("pc1", "pc2")):
        assert np.abs([r[name] for r in rows]) == pytest.approx(np.abs(x @ axes[i]), abs=1e-6)
        assert rows[0][f"ratio{i + 1}"] == pytest.approx(sizes[i] ** 2 / (sizes**2).sum())


def test_elbow_of_three_clusters(spark):
    rng = np.random.default_rng(2)
    group = np.arange(60) % 3
    x = rng.normal(size=(60, 2)) * 0.1 + np.array([[0, 0], [5, 0], [0, 5]])[group]
    design = spark.createDataFrame([(f"s{i}", 0, row.tolist()) for i, row in enumerate(x)], "sample_title string, label int, features array<double>")
    found = {r["k"]: r["wcss"] for r in md.kmeans_elbow(design, ks=range(1, 5), n_init=3).collect()}
    inside = sum(((x[group == g] - x[group == g].mean(0)) ** 2).sum() for g in range(3))
    assert found[1] == pytest.approx(((x - x.mean(0)) ** 2).sum()) and found[3] == pytest.approx(inside)
    assert found[1] > found[2] > found[3] > found[4]


def test_each_sample_is_held_out_once(spark, inputs):
    scores = modelling.cross_validated_scores(inputs.part("train"), inputs.manifest, names=("logistic", "svm"), k=4)
    held = scores.select(F.split("model", "#")[0].alias("model"), "sample_title").collect()
    assert len(held) == len(set(held)) == 240
    found = {r["model"]: r for r in modelling.cv_summary(scores).collect()}
    folds = {r["model"]: r["auc"] for r in roc_auc(scores).collect()}
    for name, row in found.items():
        assert row["fold_auc"] == pytest.approx([folds[f"{name}#{i}"] for i in range(4)])
        assert (row["cv_auc_mean"], row["cv_auc_std"]) == pytest.approx((np.mean(row["fold_auc"]), np.std(row["fold_auc"]))) and row["cv_auc_mean"] > 0.8


def test_grid_search_prefers_the_model_that_can_learn(spark, inputs):
    assert {name: folds for name, (_, folds, _) in modelling.GRIDS.items()} == {"logistic": 5, "forest": 10, "boosted": 10}
    grid = {"logistic": ("auc", 3, [{"regParam": 100.0, "elasticNetParam": 1.0}, {"regParam": 0.01}])}
    rows = {r["params"]: r for r in modelling.grid_search(spark, "", grid).collect()}
    bad, good = rows["elasticNetParam=1.0, regParam=100.0"], rows["regParam=0.01"]
    assert bad["mean_metric"] == 0.5 and good["mean_metric"] > 0.8 and good["n_folds"] == 3
    assert (bad["best"], good["best"], bad["refit_test_auc"]) == (False, True, None) and good["refit_test_auc"] > 0.8


def test_models_are_compared_on_samples_they_have_not_seen(spark, inputs, scratch):
    table = {r["model"]: r for r in modelling.train_evaluate_models(spark, "", scratch).collect()}
    model = md.fit_logistic(inputs.part("train"), inputs.manifest)
    right = lambda name: model.score(inputs.part(name)).agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0]
    row = table["logistic"]
    assert (row["train_accuracy"], row["test_accuracy"]) == pytest.approx((right("train"), right("test")))
    assert row["test_auc"] == pytest.approx(auc(model.score(inputs.part("test")))) and set(table) == {"logistic", "forest", "svm"}
    assert glob.glob(f"{scratch}/*/*/model_performance/part-*") and glob.glob(f"{scratch}/*/*/logistic_model")
