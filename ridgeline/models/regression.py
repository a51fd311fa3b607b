"""Linear regression of the song year: MLlib elastic net, cross-validated
tuning, and full-batch gradient descent as a custom estimator."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel, keyword_only
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.vectors import as_array, dot

# Candidate values of the elastic-net search, in grid order (maxIter varies slowest).
MAX_ITER_GRID = [3, 5, 10, 20, 50]
REG_PARAM_GRID = [0.1, 0.2, 0.3, 0.4, 0.5]


def with_vector(df: DataFrame, features: str = "features", out: str = "fvec") -> DataFrame:
    """Adds the ``array<double>`` features as an MLlib dense vector."""
    return df.withColumn(out, array_to_vector(F.col(features)))


def elastic_net(max_iter: int = 10, reg: float = 0.1, l1_ratio: float = 0.1) -> LinearRegression:
    """MLlib linear regression with intercept and standardised features."""
    return LinearRegression(featuresCol="fvec", labelCol="label", predictionCol="prediction",
                            maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio,
                            fitIntercept=True, standardization=True)


def fit_elastic_net(train: DataFrame, max_iter: int = 10, reg: float = 0.1, l1_ratio: float = 0.1):
    """Fitted ``LinearRegressionModel``; its summary holds the training RMSE."""
    return elastic_net(max_iter, reg, l1_ratio).fit(with_vector(train))


def fold_column(key: Column, folds: int, seed: int = 0) -> Column:
    """Deals rows into ``folds`` folds by a seeded hash of ``key``.

    Random in effect, yet the same on every run and partitioning.
    """
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(folds)).cast("int")


def tune_elastic_net(train: DataFrame, folds: int = 2, seed: int = 0,
                     max_iters: Sequence[int] = MAX_ITER_GRID,
                     reg_params: Sequence[float] = REG_PARAM_GRID,
                     l1_ratio: float = 0.1, parallelism: int = 4):
    """Cross-validated grid search over maxIter x regParam, refit on all rows.

    The lines are featurised once, cached, and only the estimator runs
    inside the search; fits of one fold run ``parallelism`` at a time.
    Returns the ``CrossValidatorModel`` (its ``bestModel`` is the refit).
    """
    lr = elastic_net(l1_ratio=l1_ratio)
    grid = ParamGridBuilder().addGrid(lr.maxIter, list(max_iters)).addGrid(lr.regParam, list(reg_params)).build()
    data = with_vector(train).withColumn("fold", fold_column(F.col("line_id"), folds, seed))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid,
                        evaluator=RegressionEvaluator(labelCol="label", predictionCol="prediction",
                                                      metricName="rmse"),
                        numFolds=folds, foldCol="fold", parallelism=parallelism, seed=seed)
    try:
        model = cv.fit(data)
    finally:
        data.unpersist()
    return model


def rmse_of(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n and the root mean squared error (NULL when n is 0)."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


def errors_by_source(rows: DataFrame, fit: Callable[[], Model]) -> tuple[float | None, float | None]:
    """Root mean squared errors on train and on score rows of the model that ``fit`` returns.

    Both are None where the fit fails: without training rows, or with numbers too large to fit.
    """
    try:
        model = fit()
    except (ValueError, ArithmeticError, IllegalArgumentException, Py4JJavaError):
        return None, None
    scored = model.transform(with_vector(rows)).select("source", "label", "prediction")
    found = {source: rmse_of(scored.where(F.col("source") == source)).first()["rmse"] for source in ("train", "score")}
    return found["train"], found["score"]


def predict_linear(df: DataFrame, weights: Sequence[float] | Column,
                   features: str = "features") -> DataFrame:
    """Appends ``prediction = w . features`` (no intercept); fails on width mismatch."""
    return df.withColumn("prediction", dot(F.col(features), as_array(weights)))


def squared_loss_gradient(df: DataFrame, weights: Sequence[float], features: str = "features",
                          label: str = "label") -> DataFrame:
    """``sum((w.x - y) x_j)`` for every j, one row per index (no factor 2, no 1/n)."""
    w = [float(v) for v in weights]
    x = F.col(features)
    residual = dot(x, as_array(w)) - F.col(label)
    sums = [F.sum(residual * F.get(x, j)) for j in range(len(w))]
    return df.agg(F.array(*sums).alias("g")).select(
        F.posexplode("g").alias("index", "gradient")).select(
        F.col("index").cast("int"), F.col("gradient"))


class GradientDescentRegression(Estimator, HasFeaturesCol, HasLabelCol, HasMaxIter,
                                HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Full-batch least squares from ``w = 0`` without intercept or penalty.

    Iteration i computes the gradient ``g = sum((w.x - y) x)`` and the
    squared error at the current weights in one aggregate (one pass over a
    persisted copy of the data), then steps ``w -= stepSize / (n sqrt(i+1)) g``.
    The error is recorded before the step, so the last weights are never
    scored.  Non-finite weights or loss stop the fit with an error.
    """

    stepSize = Param(Params._dummy(), "stepSize", "initial step size", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction",
                 maxIter=100, stepSize=1.0):
        super().__init__()
        self._setDefault(maxIter=100, stepSize=1.0, featuresCol="features", labelCol="label",
                         predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "GradientDescentModel":
        fc, lc = self.getFeaturesCol(), self.getLabelCol()
        first = dataset.select(F.size(fc).alias("d")).first()
        if first is None:
            raise ValueError("gradient descent needs at least one training row")
        d = int(first["d"])
        base = dataset.select(*[F.get(F.col(fc), j).alias(f"x{j}") for j in range(d)],
                              F.col(lc).cast("double").alias("y"),
                              F.size(fc).alias("_d")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stats = base.agg(F.count(F.lit(1)).alias("n"),
                             F.count_if(F.col("_d") != d).alias("bad")).first()
            n = int(stats["n"])
            if stats["bad"]:
                raise ValueError(f"{stats['bad']} rows do not have {d} features")
            w = [0.0] * d
            errors = []
            step = self.getOrDefault(self.stepSize)
            for i in range(self.getMaxIter()):
                r = sum((F.lit(w[j]) * F.col(f"x{j}") for j in range(d)), F.lit(0.0)) - F.col("y")
                row = base.agg(*[F.sum(r * F.col(f"x{j}")).alias(f"g{j}") for j in range(d)],
                               F.sum(r * r).alias("sse")).first()
                sse = row["sse"]
                if sse is None or not math.isfinite(sse):
                    raise ArithmeticError(f"loss is not finite at iteration {i}")
                errors.append(math.sqrt(sse / n))
                rate = step / (n * math.sqrt(i + 1))
                w = [w[j] - rate * row[f"g{j}"] for j in range(d)]
                if not all(math.isfinite(v) for v in w):
                    raise ArithmeticError(f"weights are not finite after iteration {i}")
        finally:
            base.unpersist()
        return GradientDescentModel(featuresCol=fc, predictionCol=self.getPredictionCol(),
                                    weights=w, trainingErrors=errors)


class GradientDescentModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable,
                           DefaultParamsWritable):
    weights = Param(Params._dummy(), "weights", "fitted weights", TypeConverters.toListFloat)
    trainingErrors = Param(Params._dummy(), "trainingErrors", "RMSE before each step",
                           TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, featuresCol="features", predictionCol="prediction", weights=(),
                 trainingErrors=()):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w = self.getOrDefault(self.weights)
        return dataset.withColumn(self.getPredictionCol(),
                                  dot(F.col(self.getFeaturesCol()), as_array(w)))
