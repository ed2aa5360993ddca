"""Classifiers on the design matrix: fitting, scoring, saving, cross-validation and tuning.

Training rows stay distributed: MLlib fits the models (its optimisers aggregate gradients over
partitions). A fitted linear model is a handful of parameters -- weights, intercept, the
scaler's means and deviations, and the feature manifest -- so scoring is a native expression
(a dot product over the feature array) and needs no Python worker.

Objectives are stated per function. The tree ensembles and the calibrated SVM match the
capability of the usual single-machine estimators, not their fitted numbers.
"""

from __future__ import annotations

import functools
import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.operators.design import fit_scaler, scale_features
from betaweave.operators.sampling import stratified_folds
from betaweave.session import stable


def _vectors(design: DataFrame) -> DataFrame:
    return design.withColumn("vec", array_to_vector("features")).withColumn("y", F.col("label").cast("double"))


# Design cells per training partition: iterative optimisers run one job per iteration, so a
# design of a few thousand samples trains fastest in one or two partitions.
CELLS_PER_TRAINING_PARTITION = 5_000_000


def training_data(data: DataFrame, n_rows: int, width: int) -> DataFrame:
    """The training rows in as many partitions as their size needs, cached for the iterations."""
    return data.repartition(n_rows * max(width, 1) // CELLS_PER_TRAINING_PARTITION + 1).cache()


def dot(features, weights: list[float], intercept: float):
    """w . x + b as a native array expression."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    products = F.zip_with(features, w, lambda x, c: x * c)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v) + F.lit(float(intercept))


def sigmoid(z):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


class NotFittedError(RuntimeError):
    """A model was asked to score before it was fitted."""


class LinearClassifier:
    """Scaler + linear model over a feature manifest; scores with a native expression."""

    def __init__(self, name: str = "logistic"):
        self.name = name
        self.weights: list[float] | None = None
        self.intercept: float | None = None
        self.means: list[float] | None = None
        self.sds: list[float] | None = None
        self.manifest: list[str] | None = None

    @property
    def fitted(self) -> bool:
        return self.weights is not None

    def _require_fitted(self):
        if not self.fitted:
            raise NotFittedError(f"model {self.name!r} is not fitted; fit or load it before scoring")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        self._require_fitted()
        rows = [(i, site, float(w)) for i, (site, w) in enumerate(zip(self.manifest, self.weights))]
        rows.append((-1, None, float(self.intercept)))
        return spark.createDataFrame(rows, "feature_idx int, ilmn_id string, coefficient double")

    def align(self, design: DataFrame, design_manifest: DataFrame) -> DataFrame:
        """Reorder a design's features to this model's manifest; fail when a model site is absent."""
        self._require_fitted()
        spark = design.sparkSession
        model_manifest = spark.createDataFrame(list(enumerate(self.manifest)), "model_idx int, ilmn_id string")
        missing = model_manifest.join(design_manifest, "ilmn_id", "left_anti").limit(5).collect()
        if missing:
            raise ValueError("sites of the model manifest are absent from the input: "
                             + ", ".join(r["ilmn_id"] for r in missing))
        mapping = {r["feature_idx"]: r["model_idx"] for r in
                   design_manifest.join(model_manifest, "ilmn_id").select("feature_idx", "model_idx").collect()}
        position = {m: i for i, m in mapping.items()}
        order = [position[j] for j in range(len(self.manifest))]
        if order == list(range(len(order))) and len(mapping) == len(order):
            return design
        picked = F.array(*[F.col("features")[i] for i in order])
        return design.withColumn("features", picked)

    def margins(self, design: DataFrame) -> DataFrame:
        """Adds ``margin`` = w . scaled(x) + b for rows whose features follow the model manifest."""
        self._require_fitted()
        scaled = scale_features(design, self.means, self.sds)
        return scaled.withColumn("margin", dot(F.col("features"), self.weights, self.intercept))

    def score(self, design: DataFrame) -> DataFrame:
        """(sample_title, label, probability, prediction) with probability = sigmoid(margin)."""
        m = self.margins(design)
        p = sigmoid(F.col("margin"))
        return m.select("sample_title", "label", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))

    def score_cells(self, cells: DataFrame) -> DataFrame:
        """(sample_title, n_missing, probability) of every sample with a row in ``sample_title, ilmn_id, beta``.

        A feature is the mean of the sample's betas at its site; without any it is missing and counts as 0 after scaling.
        Cells are summed where they lie, so a sample measured thousands of times is no burden on one task.
        """
        self._require_fitted()
        parameters = list(zip(self.manifest, self.weights, self.means, self.sds))
        # One row per feature of the model.
        sites = F.broadcast(cells.sparkSession.createDataFrame(parameters, "ilmn_id string, weight double, centre double, sd double"))
        found = cells.select("sample_title", "ilmn_id", "beta").join(sites, "ilmn_id", "left")
        site = F.when(F.col("weight").isNotNull(), F.col("ilmn_id"))
        features = found.groupBy("sample_title", site.alias("site")).agg(
            F.avg("beta").alias("x"), *[F.first(name).alias(name) for name in ("weight", "centre", "sd")])
        part = (F.col("x") - F.col("centre")) / F.col("sd") * F.col("weight")
        margin = F.coalesce(F.sum(part), F.lit(0.0)) + F.lit(self.intercept)
        return features.groupBy("sample_title").agg(
            (F.lit(len(self.manifest)) - F.count(part)).cast("int").alias("n_missing"), sigmoid(margin).alias("probability"))

    def to_json(self) -> str:
        self._require_fitted()
        return json.dumps({"name": self.name, "weights": self.weights, "intercept": self.intercept,
                           "scaler": {"means": self.means, "sds": self.sds}, "manifest": self.manifest})

    @classmethod
    def from_json(cls, text: str) -> "LinearClassifier":
        doc = json.loads(text)
        model = cls(doc["name"])
        model.weights, model.intercept = doc["weights"], doc["intercept"]
        model.means, model.sds = doc["scaler"]["means"], doc["scaler"]["sds"]
        model.manifest = doc["manifest"]
        return model

    def save(self, spark: SparkSession, path: str) -> str:
        """Writes model, scaler and feature manifest together, as one document, to any Spark file system."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("errorifexists").text(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearClassifier":
        return cls.from_json(spark.read.text(path, wholetext=True).first()["value"])


def _manifest_ids(manifest: DataFrame) -> list[str]:
    return [r["ilmn_id"] for r in manifest.orderBy("feature_idx").collect()]


def _prepare(train: DataFrame, manifest: DataFrame):
    ids = _manifest_ids(manifest)
    means, sds = fit_scaler(train, len(ids))
    data = _vectors(scale_features(train, means, sds)).select("vec", "y")
    return ids, means, sds, training_data(data, data.count(), len(ids))


def fit_logistic(train: DataFrame, manifest: DataFrame, C: float = 1.0, max_iter: int = 1000) -> LinearClassifier:
    """L2 logistic regression minimising 0.5 |w|^2 + C * sum of log losses (intercept unpenalised).

    In MLlib's per-row-mean form this is ``regParam = 1 / (C n)`` without internal standardisation;
    features are standardised with the training means and population deviations first.
    """
    ids, means, sds, data = _prepare(train, manifest)
    n = data.count()
    lr = LogisticRegression(featuresCol="vec", labelCol="y", regParam=1.0 / (C * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-12)
    fitted = lr.fit(data)
    model = LinearClassifier("logistic")
    model.weights, model.intercept = [float(v) for v in fitted.coefficients], float(fitted.intercept)
    model.means, model.sds, model.manifest = means, sds, ids
    return model


def fit_penalized_linear(train: DataFrame, manifest: DataFrame, alpha: float = 1e-4,
                         penalty: str = "l1") -> LinearClassifier:
    """Log-loss linear classifier: mean log loss + alpha * |w|_1 (or alpha / 2 * |w|^2 for ``l2``)."""
    ids, means, sds, data = _prepare(train, manifest)
    lr = LogisticRegression(featuresCol="vec", labelCol="y", regParam=alpha,
                            elasticNetParam=1.0 if penalty == "l1" else 0.0, standardization=False,
                            maxIter=1000, tol=1e-10)
    fitted = lr.fit(data)
    model = LinearClassifier(f"penalized_{penalty}")
    model.weights, model.intercept = [float(v) for v in fitted.coefficients], float(fitted.intercept)
    model.means, model.sds, model.manifest = means, sds, ids
    return model


def _hinge_block(rows):
    """A partition's rows as one matrix, a column of ones for the intercept included, and their signs."""
    rows = list(rows)
    if rows:
        x = np.array([r["features"] for r in rows], dtype=float)
        yield np.hstack([x, np.ones((len(rows), 1))]), np.array([2.0 * r["label"] - 1.0 for r in rows])


def _slopes(short: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the rounded hinge loss where a margin is ``short`` of 1, and one minus the slope."""
    root = np.hypot(short, 2 * width)
    near, far = 4 * width**2 / (root + np.abs(short)), root + np.abs(short)
    rest, over = np.where(short > 0, near, far), np.where(short > 0, far, near)
    return 2 * width / (2 * width + rest), 2 * width / (2 * width + over)


def _newton_sums(weights: np.ndarray, width: float):
    """Of a block: curvature and, as last column, gradient of the rounded hinge loss."""

    def sums(block):
        x, y = block
        slope, rest = _slopes(1 - y * (x @ weights), width)
        bend = 1 / (width * (1 / slope**2 + 1 / rest**2))
        return np.column_stack([(x * bend[:, None]).T @ x, -(slope * y) @ x])

    return sums


def _losses(weights: np.ndarray, step: np.ndarray, lengths: np.ndarray, width: float):
    """Of a block: the rounded loss after each length of a step."""

    def sums(block):
        x, y = block
        slope, rest = _slopes((1 - y * (x @ weights))[:, None] - (y * (x @ step))[:, None] * lengths, width)
        return (width / rest - width * np.log(width / rest) - width * np.log(width / slope)).sum(axis=0)

    return sums


def minimise_hinge(data: DataFrame, width: int, alpha: float) -> np.ndarray:
    """The minimum of alpha / 2 * |w|^2 + mean hinge loss over ``features, label``: weights, then the intercept.

    An interior-point method: logarithmic barriers round the loss's corner, and Newton's method solves ever
    sharper roundings, each from the last one's result, down to 1e-10. Spark sums curvature and gradient over
    the rows, so the driver holds a matrix of the model's width whatever the number of rows.
    """
    blocks = data.rdd.mapPartitions(_hinge_block).persist(StorageLevel.MEMORY_AND_DISK)
    n = blocks.map(lambda block: len(block[1])).sum()
    weights, penalty = np.zeros(width + 1), np.append(np.full(width, alpha), 0.0)
    # The intercept has no penalty; this much keeps the system solvable.
    ridge = np.diag(np.append(np.full(width, alpha), 1e-13))
    lengths = np.append(0.0, 2.0 ** -np.arange(30))
    for corner in 10.0 ** -np.arange(11):
        decrease, best = np.inf, 1
        while decrease > corner / 10 and best:
            sums = blocks.map(_newton_sums(weights, corner)).treeReduce(np.add) / n
            gradient = sums[:, -1] + penalty * weights
            step = np.linalg.solve(sums[:, :-1] + ridge, -gradient)
            reached = weights[:, None] + step[:, None] * lengths
            values = blocks.map(_losses(weights, step, lengths, corner)).treeReduce(np.add) / n + penalty @ reached**2 / 2
            decrease, best = -gradient @ step, int(values.argmin())
            weights = reached[:, best]
    blocks.unpersist()
    return weights


def fit_margins(name: str, train: DataFrame, manifest: DataFrame, alpha: float | None = None, C: float = 1.0) -> LinearClassifier:
    """A hinge-loss model on standardised features, with penalty ``alpha`` or that of an SVM with ``C``."""
    model = LinearClassifier(name)
    model.manifest = _manifest_ids(manifest)
    model.means, model.sds = fit_scaler(train, len(model.manifest))
    scaled = scale_features(train, model.means, model.sds).select("features", "label")
    n = train.count()
    data = training_data(scaled, n, len(model.manifest))
    weights = minimise_hinge(data, len(model.manifest), 1.0 / (C * n) if alpha is None else alpha)
    data.unpersist()
    model.weights, model.intercept = [float(v) for v in weights[:-1]], float(weights[-1])
    return model


def fit_hinge(train: DataFrame, manifest: DataFrame, alpha: float = 1e-4) -> LinearClassifier:
    """Hinge-loss linear classifier: alpha / 2 * |w|^2 + mean hinge loss; probability = sigmoid(margin)."""
    return fit_margins("hinge", train, manifest, alpha=alpha)


def fit_svm(train: DataFrame, manifest: DataFrame, C: float = 1.0, folds: int = 5) -> tuple[LinearClassifier, tuple[float, float]]:
    """Linear SVM (0.5 |w|^2 + C * sum of hinge losses) with Platt scaling of its margins.

    Returns the margin model and (a, b) such that probability = sigmoid(a * margin + b). A one-feature
    logistic regression fits them on margins of samples that the model behind each margin hasn't seen.
    """
    fold = stratified_folds(train.select("sample_title", "label"), folds).select("sample_title", "fold")
    rows = stable(train.select("sample_title", "label", "features").join(fold, "sample_title"))
    with ThreadPoolExecutor(max_workers=folds + 1) as pool:
        final = pool.submit(fit_margins, "svm", train, manifest, C=C)
        parts = list(pool.map(lambda k: fit_margins("svm", rows.filter(F.col("fold") != k), manifest, C=C)
                              .margins(rows.filter(F.col("fold") == k)), range(folds)))
    margins = functools.reduce(DataFrame.union, [part.select("margin", "label") for part in parts])
    margins = margins.select(array_to_vector(F.array("margin")).alias("vec"), F.col("label").cast("double").alias("y"))
    platt = LogisticRegression(featuresCol="vec", labelCol="y", regParam=0.0, maxIter=200).fit(margins)
    return final.result(), (float(platt.coefficients[0]), float(platt.intercept))


def platt_scores(model: LinearClassifier, platt: tuple[float, float], design: DataFrame) -> DataFrame:
    a, b = platt
    m = model.margins(design)
    p = sigmoid(F.col("margin") * a + b)
    return m.select("sample_title", "label", "margin", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def fit_forest(train: DataFrame, n_trees: int = 100, max_depth: int = 10, min_instances: int = 5, seed: int = 42,
               bootstrap: bool = True, feature_subset: str = "sqrt"):
    """Random forest (MLlib); ``min_instances=5`` per child approximates a minimum split of 10."""
    data = _vectors(train)
    rf = RandomForestClassifier(featuresCol="vec", labelCol="y", numTrees=n_trees, maxDepth=max_depth,
                                minInstancesPerNode=min_instances, seed=seed, bootstrap=bootstrap,
                                featureSubsetStrategy=feature_subset)
    return rf.fit(data)


def fit_boosted(train: DataFrame, n_trees: int = 100, max_depth: int = 6, step: float = 0.3, seed: int = 42):
    """Gradient-boosted trees on log loss (MLlib; first-order boosting)."""
    data = _vectors(train)
    return GBTClassifier(featuresCol="vec", labelCol="y", maxIter=n_trees, maxDepth=max_depth, stepSize=step,
                         seed=seed, lossType="logistic").fit(data)


def tree_scores(model, design: DataFrame, name: str) -> DataFrame:
    """(model, sample_title, label, probability, prediction) from an MLlib tree ensemble."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(_vectors(design))
    p = vector_to_array("probability")[1]
    return out.select(F.lit(name).alias("model"), "sample_title", "label", p.alias("probability"),
                      F.col("prediction").cast("int").alias("prediction"))


def tree_importance(spark: SparkSession, model, manifest: DataFrame, name: str) -> DataFrame:
    values = [float(v) for v in model.featureImportances.toArray()]
    imp = spark.createDataFrame(list(enumerate(values)), "feature_idx int, importance double")
    return imp.join(manifest, "feature_idx").select(F.lit(name).alias("model"), "ilmn_id", "importance")


def linear_importance(spark: SparkSession, model: LinearClassifier) -> DataFrame:
    rows = [(model.name, site, abs(float(w))) for site, w in zip(model.manifest, model.weights)]
    return spark.createDataFrame(rows, "model string, ilmn_id string, importance double")


def pca_projection(design: DataFrame, k: int = 2) -> DataFrame:
    """Leading principal components of the standardised design, each signed so its largest loading is positive.

    Spark sums the covariance of the features; its eigenvectors come from a solver for symmetric matrices, as the
    singular value decomposition behind MLlib's PCA does not converge on some designs of many features.
    """
    width = design.select(F.size("features").alias("w")).first()["w"]
    means, sds = fit_scaler(design, width)
    scaled = _vectors(scale_features(design, means, sds)).select("vec")
    values, axes = np.linalg.eigh(RowMatrix(MLUtils.convertVectorColumnsFromML(scaled, "vec")).computeCovariance().toArray())
    pc = axes[:, ::-1][:, :k]
    signs = [1.0 if pc[abs(pc[:, j]).argmax(), j] >= 0 else -1.0 for j in range(k)]
    ratios = [float(v) for v in values[::-1][:k] / values.sum()]
    cols = [dot(F.col("features"), [float(x) * signs[j] for x in pc[:, j]], 0.0).alias(f"pc{j + 1}") for j in range(k)]
    return scale_features(design, means, sds).select(
        "sample_title", "label", *cols, *[F.lit(ratios[j]).alias(f"ratio{j + 1}") for j in range(k)])


def kmeans_elbow(design: DataFrame, ks=range(1, 11), n_init: int = 10, seed: int = 42,
                 concurrent_fits: int = 8) -> DataFrame:
    """Lowest within-cluster sum of squares for each k over ``n_init`` seeds (k = 1 is the total scatter).

    The (k, seed) fits are independent, so they are submitted from a small thread pool and run as
    concurrent Spark jobs over the cached design.
    """
    spark = design.sparkSession
    data = _vectors(design.withColumn("features", F.transform("features", lambda x: F.coalesce(x, F.lit(0.0)))))
    data = data.select("vec", "features")
    width = design.select(F.size("features").alias("w")).first()["w"]
    data = training_data(data, data.count(), width)
    rows = []
    if 1 in ks:
        scatter = data.select(F.posexplode("features").alias("i", "x")).groupBy("i") \
            .agg((F.var_pop("x") * F.count("x")).alias("s")).agg(F.sum("s")).first()[0]
        rows.append((1, float(scatter or 0.0)))

    def cost(task):
        k, i = task
        model = KMeans(k=k, seed=seed + i, featuresCol="vec", maxIter=300, tol=1e-6).fit(data)
        return k, model.summary.trainingCost

    tasks = [(k, i) for k in ks if k > 1 for i in range(n_init)]
    best: dict[int, float] = {}
    with ThreadPoolExecutor(max_workers=concurrent_fits) as pool:
        for k, c in pool.map(cost, tasks):
            best[k] = min(best.get(k, float("inf")), float(c))
    rows += sorted(best.items())
    data.unpersist()
    return spark.createDataFrame(rows, "k int, wcss double")
