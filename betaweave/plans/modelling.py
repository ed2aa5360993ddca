"""Modelling jobs: design matrix, splits, classifiers, evaluation, scoring and the whole flows.

The design is built once per job from the selected sites (both selection passes) and cached;
every fit reads it. Folds and splits are exact and seeded, models train on training rows only,
and evaluation runs through the same operators as any scores table.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.functions.labels import nan_to_null
from betaweave.operators import evaluation as ev
from betaweave.operators import models as md
from betaweave.operators import sampling as smp
from betaweave.operators import selection as sel
from betaweave.operators.cells import dense_rows
from betaweave.operators.design import design_matrix as build_design
from betaweave.operators.design import feature_manifest, fit_scaler, scale_features
from betaweave.operators.matrix import sample_columns
from betaweave.operators.models import training_data
from betaweave.operators.random_trees import grow_trees
from betaweave.plans import study
from betaweave.session import job_folder, stable
from betaweave.sources.tables import read_table


class DesignInputs:
    """The study cells, the feature manifest of the selected sites, the design and the split."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        flagged, stages, cells = study.refine(spark, tables_dir)
        self.spark = spark
        self.cells = cells
        self.flagged = flagged
        self.manifest = stable(feature_manifest(flagged.filter(F.col("selected"))))
        self.design = stable(build_design(cells, self.manifest))
        self.split = stable(smp.stratified_split(self.design.select("sample_title", "label")))

    def part(self, name: str) -> DataFrame:
        return self.design.join(self.split.filter(F.col("split") == name).select("sample_title"), "sample_title")


def design_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per labelled sample with its selected-site features; writes design and manifest when asked."""
    inputs = DesignInputs(spark, tables_dir)
    folder = job_folder(spark, "design_matrix", out_dir)
    inputs.manifest.write.parquet(os.path.join(folder, "feature_manifest"))
    inputs.design.write.parquet(os.path.join(folder, "design"))
    return inputs.design


def stratified_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train / test split of the labelled samples (20% test, class shares kept); writes both designs when asked."""
    samples = smp.distinct_samples(study.labelled_cells(spark, tables_dir))
    split = stable(smp.stratified_split(samples))
    folder = job_folder(spark, "stratified_split", out_dir)
    inputs = DesignInputs(spark, tables_dir)
    for name in ("train", "test"):
        inputs.design.join(split.filter(F.col("split") == name).select("sample_title"), "sample_title") \
            .write.parquet(os.path.join(folder, name))
    return split


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.stratified_folds(smp.distinct_samples(study.labelled_cells(spark, tables_dir)))


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.sample_rows(smp.distinct_samples(study.labelled_cells(spark, tables_dir)))


def _fit_logistic(inputs: DesignInputs) -> md.LinearClassifier:
    return md.fit_logistic(inputs.part("train"), inputs.manifest)


def fit_logistic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients (and intercept as feature -1) of the L2 logistic model fitted on the train split."""
    inputs = DesignInputs(spark, tables_dir)
    model = _fit_logistic(inputs)
    folder = job_folder(spark, "fit_logistic", out_dir)
    model.save(spark, os.path.join(folder, "model"))
    return model.coefficients(spark)


def score_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and probability of every labelled sample under the fitted logistic model."""
    inputs = DesignInputs(spark, tables_dir)
    model = _fit_logistic(inputs)
    aligned = model.align(inputs.design, inputs.manifest)
    return model.score(aligned)


def external_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on all study samples, then score the labelled samples of the published matrix that the study lacks.

    Writes accuracy, confusion counts and the area under the ROC curve, and the features that the matrix lacks.
    """
    inputs = DesignInputs(spark, tables_dir)
    model = md.fit_logistic(inputs.design, inputs.manifest)
    matrix = read_table(spark, tables_dir, "series_matrix")
    labelled = study.sample_sheet(spark, tables_dir).filter("label IS NOT NULL").select("sample_title", "label")
    # At most one title for each column of the matrix.
    unseen = labelled.join(inputs.design, "sample_title", "left_anti").filter(F.col("sample_title").isin(sample_columns(matrix))).collect()
    cells = F.array(*[F.struct(F.lit(r["sample_title"]).alias("sample_title"), F.lit(r["label"]).alias("label"),
                               nan_to_null(F.col(f"`{r['sample_title']}`")).alias("beta")) for r in unseen])
    samples = spark.createDataFrame(unseen, "sample_title string, label int")
    rows = matrix.join(F.broadcast(inputs.manifest), matrix["IID"] == inputs.manifest["ilmn_id"])
    if unseen:
        found = rows.select(F.col("feature_idx").alias("idx"), F.inline(cells)).groupBy("sample_title", "label", "idx").agg(F.avg("beta").alias("value"))
        # A sample without any of the features has a row too.
        samples = found.unionByName(samples, allowMissingColumns=True)
    else:
        samples = samples.select("*", F.lit(None).cast("int").alias("idx"), F.lit(None).cast("double").alias("value"))
    design = dense_rows(samples, len(model.manifest)).withColumnRenamed("values", "features")
    scores = stable(model.score(design))
    folder = job_folder(spark, "external_validation", out_dir)
    named = scores.withColumn("model", F.lit("logistic"))
    confusion = ev.confusion_matrix(named)
    report = confusion.join(ev.classification_metrics(confusion), "model").join(ev.roc_auc(named), "model")
    report.write.parquet(os.path.join(folder, "report"))
    lacking = inputs.manifest.join(matrix, matrix["IID"] == inputs.manifest["ilmn_id"], "left_anti")
    lacking.write.parquet(os.path.join(folder, "features_without_cells"))
    return scores


def feature_importance(spark: SparkSession, tables_dir: str, with_forest: bool = False) -> DataFrame:
    """|coefficient| of the logistic model per site; forest impurity importance too when asked."""
    inputs = DesignInputs(spark, tables_dir)
    out = md.linear_importance(spark, _fit_logistic(inputs))
    if with_forest:
        forest = md.fit_forest(inputs.part("train"))
        out = out.unionByName(md.tree_importance(spark, forest, inputs.manifest, "forest"))
    return out.filter(F.col("importance").isNotNull())


def model_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the logistic model with scaler and manifest, reload it, and score with both."""
    inputs = DesignInputs(spark, tables_dir)
    model = _fit_logistic(inputs)
    folder = job_folder(spark, "model_roundtrip", out_dir)
    path = model.save(spark, os.path.join(folder, "model"))
    reloaded = md.LinearClassifier.load(spark, path)
    before = model.score(inputs.design).select("sample_title", F.col("probability").alias("probability_before"))
    after = reloaded.score(reloaded.align(inputs.design, inputs.manifest)) \
        .select("sample_title", F.col("probability").alias("probability_after"))
    return before.join(after, "sample_title")


def fit_hinge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margins, sigmoid probabilities and classes of the train rows under the hinge-loss model."""
    inputs = DesignInputs(spark, tables_dir)
    model = md.fit_hinge(inputs.part("train"), inputs.manifest)
    m = model.margins(inputs.part("train"))
    p = md.sigmoid(F.col("margin"))
    return m.select("sample_title", "margin", p.alias("probability"), (F.col("margin") > 0).cast("int").alias("prediction"))


def fit_penalized_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the L1 log-loss linear model (alpha 1e-4) fitted on the train split."""
    inputs = DesignInputs(spark, tables_dir)
    return md.fit_penalized_linear(inputs.part("train"), inputs.manifest).coefficients(spark)


def fit_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margins and Platt-calibrated probabilities of every sample under the linear SVM (C = 1)."""
    inputs = DesignInputs(spark, tables_dir)
    model, platt = md.fit_svm(inputs.part("train"), inputs.manifest)
    return md.platt_scores(model, platt, inputs.design)


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance per site of the random forest (100 trees, depth 10) fitted on the train split."""
    inputs = DesignInputs(spark, tables_dir)
    forest = md.fit_forest(inputs.part("train"))
    return md.tree_importance(spark, forest, inputs.manifest, "forest")


def fit_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split scores of the boosted trees (100 rounds, depth 6, rate 0.3) fitted on the train split."""
    inputs = DesignInputs(spark, tables_dir)
    model = md.fit_boosted(inputs.part("train"))
    return md.tree_scores(model, inputs.part("test"), "boosted")


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.pca_projection(DesignInputs(spark, tables_dir).design)


def kmeans_elbow(spark: SparkSession, tables_dir: str, n_init: int = 10) -> DataFrame:
    return md.kmeans_elbow(DesignInputs(spark, tables_dir).design, n_init=n_init)


# ---------------------------------------------------------------------------------------------
# Cross-validation, tuning and the whole flows

def _fitted(name: str, train: DataFrame, manifest: DataFrame):
    """A fitted classifier and a function that scores rows with it."""
    if name == "forest":
        forest = md.fit_forest(train)
        return forest, lambda rows: md.tree_scores(forest, rows, name).drop("model")
    # For the SVM, calibration would not change the order of the scores, nor the class that a margin's sign gives.
    model = md.fit_logistic(train, manifest) if name == "logistic" else md.fit_margins(name, train, manifest)
    return model, model.score


def cross_validated_scores(train: DataFrame, manifest: DataFrame, names=("logistic", "forest", "svm"), k: int = 5,
                           seed: int = 42, concurrent_fits: int = 4) -> DataFrame:
    """Held-out scores of every classifier and fold, as one scores table with model ``name#fold``.

    The (classifier, fold) fits are independent and are submitted from a small thread pool, so
    Spark runs them as concurrent jobs over the cached training rows.
    """
    from concurrent.futures import ThreadPoolExecutor

    train = stable(train)
    folds = stable(smp.stratified_folds(train.select("sample_title", "label"), k, seed))

    def one(task):
        fold, name = task
        fit_rows = train.join(folds.filter(F.col("fold") != fold).select("sample_title"), "sample_title")
        held = train.join(folds.filter(F.col("fold") == fold).select("sample_title"), "sample_title")
        scores = _fitted(name, fit_rows, manifest)[1](held)
        # Materialise the held-out scores while the fit's cached inputs are still in use.
        return stable(scores.select(F.lit(f"{name}#{fold}").alias("model"), "sample_title", "label",
                                    "probability", "prediction"))

    with ThreadPoolExecutor(max_workers=concurrent_fits) as pool:
        parts = list(pool.map(one, [(fold, name) for fold in range(k) for name in names]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cv_summary(cv_scores: DataFrame) -> DataFrame:
    """Per classifier: fold AUCs, their mean and population standard deviation."""
    aucs = ev.roc_auc(cv_scores).withColumn("classifier", F.split("model", "#")[0]) \
        .withColumn("fold", F.split("model", "#")[1].cast("int"))
    return (aucs.groupBy("classifier")
            .agg(F.sort_array(F.collect_list(F.struct("fold", "auc"))).alias("folds"),
                 F.avg("auc").alias("cv_auc_mean"), F.stddev_pop("auc").alias("cv_auc_std"))
            .select(F.col("classifier").alias("model"), F.transform("folds", lambda s: s["auc"]).alias("fold_auc"),
                    "cv_auc_mean", "cv_auc_std"))


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated AUC of the logistic, forest and SVM classifiers on the train split."""
    inputs = DesignInputs(spark, tables_dir)
    return cv_summary(cross_validated_scores(inputs.part("train"), inputs.manifest))


GRIDS = {
    # classifier: (metric, folds, settings)
    "logistic": ("accuracy", 5, [{"regParam": r} for r in (0.001, 0.01, 0.1)]),
    "forest": ("f1", 10, [{"numTrees": t, "maxDepth": d} for t in (50, 100) for d in (5, 10)]),
    "boosted": ("auc", 10, [{"maxIter": m, "maxDepth": 3, "stepSize": 0.3} for m in (20, 50)]),
}


def _estimator(name: str, setting: dict):
    from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier

    if name == "logistic":
        return LogisticRegression(featuresCol="vec", labelCol="y", standardization=False, maxIter=200, **setting)
    if name == "forest":
        return RandomForestClassifier(featuresCol="vec", labelCol="y", seed=42, **setting)
    return GBTClassifier(featuresCol="vec", labelCol="y", seed=42, **setting)


def grid_search(spark: SparkSession, tables_dir: str, grids: dict | None = None, concurrent_fits: int = 8) -> DataFrame:
    """Exhaustive search per classifier by cross-validated metric, then a refit of the best setting.

    Logistic regression is ranked by accuracy, the forest by F1 of class 1 and boosted trees by
    AUC, each over stratified folds of the train split; every held-out fold is scored and
    evaluated with this library's evaluators. Features are standardised with the training
    statistics first. The best row of each classifier also carries the refit model's test AUC.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.functions import array_to_vector, vector_to_array

    inputs = DesignInputs(spark, tables_dir)
    train, test = inputs.part("train"), inputs.part("test")
    width = len(inputs.manifest.collect())
    means, sds = fit_scaler(train, width)

    def vectors(df):
        return scale_features(df, means, sds).select("sample_title", "label", array_to_vector("features").alias("vec"),
                                                    F.col("label").cast("double").alias("y"))

    scaled = stable(vectors(train))
    held_test = stable(vectors(test))
    n_train = scaled.count()
    grids = grids or GRIDS

    def scores(model, rows, tag):
        return model.transform(rows).select(F.lit(tag).alias("model"), "sample_title", "label",
                                            vector_to_array("probability")[1].alias("probability"),
                                            F.col("prediction").cast("int").alias("prediction"))

    tasks = []
    for name, (metric, k, settings) in grids.items():
        k = max(2, min(k, n_train))
        folds = stable(smp.stratified_folds(scaled.select("sample_title", "label"), k))
        for i in range(len(settings)):
            for fold in range(k):
                tasks.append((name, i, fold, folds))

    def one(task):
        name, i, fold, folds = task
        fit_rows = scaled.join(folds.filter(F.col("fold") != fold).select("sample_title"), "sample_title")
        held = scaled.join(folds.filter(F.col("fold") == fold).select("sample_title"), "sample_title")
        data = training_data(fit_rows, n_train, width)
        model = _estimator(name, grids[name][2][i]).fit(data)
        data.unpersist()
        return stable(scores(model, held, f"{name}#{i}#{fold}"))

    with ThreadPoolExecutor(max_workers=concurrent_fits) as pool:
        parts = list(pool.map(one, tasks))
    allscores = parts[0]
    for part in parts[1:]:
        allscores = allscores.unionByName(part)
    per_fold = (ev.classification_metrics(ev.confusion_matrix(allscores)).join(ev.roc_auc(allscores), "model")
                .withColumn("classifier", F.split("model", "#")[0])
                .withColumn("setting", F.split("model", "#")[1].cast("int")))
    rows = []
    for name, (metric, k, settings) in grids.items():
        means_by_setting = {r["setting"]: r["m"] for r in per_fold.filter(F.col("classifier") == name)
                            .groupBy("setting").agg(F.avg(metric).alias("m")).collect()}
        best = max(range(len(settings)), key=lambda j: (means_by_setting.get(j) is not None, means_by_setting.get(j) or 0))
        refit = _estimator(name, settings[best]).fit(training_data(scaled, n_train, width))
        test_auc = ev.roc_auc(scores(refit, held_test, name)).first()["auc"]
        for j, setting in enumerate(settings):
            described = ", ".join(f"{key}={value}" for key, value in sorted(setting.items()))
            rows.append((name, described, metric, max(2, min(k, n_train)), means_by_setting.get(j), j == best,
                         test_auc if j == best else None))
    return spark.createDataFrame(rows, "model string, params string, metric string, n_folds int, "
                                       "mean_metric double, best boolean, refit_test_auc double")


def train_evaluate_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, fit logistic, forest and SVM, cross-validate, and tabulate train and test metrics per model."""
    inputs = DesignInputs(spark, tables_dir)
    train = inputs.part("train")
    cv = cv_summary(cross_validated_scores(train, inputs.manifest))
    fitted = {name: _fitted(name, train, inputs.manifest) for name in ("logistic", "forest", "svm")}
    scores = None
    for name, (_, score) in fitted.items():
        rows = score(inputs.design).select(F.lit(name).alias("model"), "sample_title", "label", "probability", "prediction")
        scores = rows if scores is None else scores.unionByName(rows)
    scores = stable(scores.join(inputs.split.select("sample_title", "split"), "sample_title"))
    train_scores, test_scores = (scores.filter(F.col("split") == name) for name in ("train", "test"))
    train_m = ev.classification_metrics(ev.confusion_matrix(train_scores)).select("model", F.col("accuracy").alias("train_accuracy"))
    test_m = ev.classification_metrics(ev.confusion_matrix(test_scores)).select(
        "model", F.col("accuracy").alias("test_accuracy"), F.col("precision").alias("test_precision"),
        F.col("recall").alias("test_recall"), F.col("f1").alias("test_f1"))
    test_auc = ev.roc_auc(test_scores).withColumnRenamed("auc", "test_auc")
    table = (cv.select("model", "cv_auc_mean", "cv_auc_std").join(train_m, "model").join(test_m, "model")
             .join(test_auc, "model"))
    folder = job_folder(spark, "train_evaluate_models", out_dir)
    table.coalesce(1).write.option("header", "true").csv(os.path.join(folder, "model_performance"))
    fitted["logistic"][0].save(spark, os.path.join(folder, "logistic_model"))
    return table


def predict_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """Save and reload the logistic model, draw ``n`` test samples, predict and report them.

    The rows are the prediction report of the drawn samples; the evaluation of the draw
    (confusion counts and metrics) is attached to every row.
    """
    inputs = DesignInputs(spark, tables_dir)
    folder = job_folder(spark, "predict_samples", out_dir)
    path = _fit_logistic(inputs).save(spark, os.path.join(folder, "model"))
    model = md.LinearClassifier.load(spark, path)
    test = inputs.part("test")
    drawn = smp.sample_rows(test.select("sample_title", "label"), n).select("sample_title")
    rows = model.align(test, inputs.manifest).join(drawn, "sample_title")
    scores = model.score(rows).withColumn("model", F.lit("logistic"))
    report = ev.prediction_report(scores)
    metrics = ev.classification_metrics(ev.confusion_matrix(scores)).join(ev.confusion_matrix(scores), "model")
    return report.join(metrics, "model")


# ---------------------------------------------------------------------------------------------
# Tree-importance selection

def _tree_select(design: DataFrame, manifest: DataFrame, n_trees: int) -> DataFrame:
    _, importance = grow_trees(design, n_trees)
    kept = np.flatnonzero(importance >= np.median(importance)) if len(importance) else []
    rows = design.sparkSession.createDataFrame([(int(i), float(importance[i])) for i in kept], "feature_idx int, importance double")
    return manifest.join(rows, "feature_idx").select("ilmn_id", "importance")


def select_by_trees(spark: SparkSession, tables_dir: str, n_trees: int = 400) -> DataFrame:
    """The selected sites whose importance in extremely randomised trees is at least the median."""
    inputs = DesignInputs(spark, tables_dir)
    return _tree_select(inputs.design, inputs.manifest, n_trees)


def tree_cascade(spark: SparkSession, tables_dir: str, k: int = 10_000, n_trees: int = 1000) -> DataFrame:
    """Non-constant sites (population variance above 0), of these the best ``k`` by F, of these the ones that
    extremely randomised trees find at least as important as the median."""
    cells = stable(study.labelled_cells(spark, tables_dir))
    moments = sel.site_moments(cells).filter(F.col("var_pop") > 0)
    best = stable(sel.top_ranked(sel.with_f_score(moments), sel.by_f_desc(), k).select("ilmn_id", "f_score"))
    manifest = stable(feature_manifest(best))
    picked = _tree_select(stable(build_design(cells, manifest)), manifest, n_trees)
    return best.join(picked, "ilmn_id").select("ilmn_id", "f_score", "importance")


# ---------------------------------------------------------------------------------------------
# Feed-forward network

def _network_inputs(spark: SparkSession, tables_dir: str):
    """Scaled train / validation / test designs: validation is 20% of the train split, by class."""
    inputs = DesignInputs(spark, tables_dir)
    train = inputs.part("train")
    width = len(inputs.manifest.collect())
    means, sds = fit_scaler(train, width)
    scaled = stable(scale_features(inputs.design, means, sds))
    inner = stable(smp.stratified_split(train.select("sample_title", "label"), 0.2, seed=7))

    def rows(split_df, name):
        return scaled.join(split_df.filter(F.col("split") == name).select("sample_title"), "sample_title")

    return inputs, rows(inner, "train"), rows(inner, "test"), rows(inputs.split, "test")


def fit_mlp(spark: SparkSession, tables_dir: str, epochs: int = 100) -> DataFrame:
    """Train the 256-128-64 network (dropout 0.3, class-weighted loss) with early stopping on a
    validation fifth of the train split; returns its scores of the test split."""
    from betaweave.operators import network as net

    _, fit_rows, val_rows, test_rows = _network_inputs(spark, tables_dir)
    params, _ = net.fit_network(fit_rows, val_rows, epochs=epochs)
    return net.scores_of(params, test_rows, "mlp")


def training_history(spark: SparkSession, tables_dir: str, epochs: int = 100) -> DataFrame:
    """Per-epoch rate, training loss and validation AUC of the network, with the restored best epoch."""
    from betaweave.operators import network as net

    _, fit_rows, val_rows, _ = _network_inputs(spark, tables_dir)
    _, history = net.fit_network(fit_rows, val_rows, epochs=epochs)
    return net.history_frame(spark, history)


def search_mlp(spark: SparkSession, tables_dir: str, n_trials: int = 50, epochs: int = 30, k: int = 5) -> DataFrame:
    """Random search of network settings by k-fold mean AUC on the train split, then a refit of the best
    setting; returns the trials with ``best`` and the refit's test AUC on the best row."""
    from betaweave.operators import network as net

    inputs = DesignInputs(spark, tables_dir)
    train = inputs.part("train")
    width = len(inputs.manifest.collect())
    means, sds = fit_scaler(train, width)
    scaled = stable(scale_features(inputs.design, means, sds))
    scaled_train = scaled.join(inputs.split.filter(F.col("split") == "train").select("sample_title"), "sample_title")
    folds = smp.stratified_folds(scaled_train.select("sample_title", "label"), k)
    trials = stable(net.search_network(scaled_train, folds, n_trials, epochs))
    best_row = trials.orderBy(F.col("cv_auc_mean").desc_nulls_last(), "trial").first()
    setting = net.sample_settings(n_trials)[best_row["trial"]]
    params, _ = net.fit_network(scaled_train, None, tuple(setting["hidden"]), setting["dropout"], setting["lr"],
                                setting["batch"], epochs)
    test = scaled.join(inputs.split.filter(F.col("split") == "test").select("sample_title"), "sample_title")
    test_auc = ev.roc_auc(net.scores_of(params, test)).first()["auc"]
    is_best = F.col("trial") == best_row["trial"]
    return trials.select("*", is_best.alias("best"),
                         F.when(is_best, F.lit(test_auc).cast("double")).alias("refit_test_auc"))
