"""Song jobs over the ``song_lines`` table: parsing, profiling, features and regression."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import vectors
from ridgeline.models import features as feat
from ridgeline.models import regression as reg
from ridgeline.operators import songs as ops
from ridgeline.operators.partitioning import spread
from ridgeline.session import table_path, work_path
from ridgeline.sources import songs as src

# Weight vectors used when a job scores songs with given weights.
GIVEN_WEIGHTS_3 = [40.0, -25.0, 30.0]
GIVEN_WEIGHTS_10 = [10.0, -5.0, 8.0, 2.0, -3.0, 4.0, 1.0, -1.0, 6.0, 3.0]
# Vector and scalar of the vector-arithmetic job.
GIVEN_VECTOR = [0.5, -1.0, 2.0]
GIVEN_SCALAR = 1.5


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(src.read_song_lines(spark, table_path(tables_dir, "song_lines")))


def read_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training songs as the ``songs`` view; unparsable lines go to quarantine."""
    lines = _lines(spark, tables_dir).where(F.col("source") == "train")
    return src.load_songs(spark, lines, work_path(spark, "song-quarantine"))


def _songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.parse_songs(_lines(spark, tables_dir).where(F.col("source") == "train"))


def profile_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.profile_songs(_songs(spark, tables_dir))


def songs_per_year(spark: SparkSession, tables_dir: str, first: int = 2001, last: int = 2010) -> DataFrame:
    return ops.songs_per_year(_songs(spark, tables_dir), first, last)


def filter_years(spark: SparkSession, tables_dir: str, lo: float = 1998, hi: float = 2000) -> DataFrame:
    return ops.filter_years(_songs(spark, tables_dir), lo, hi)


def preview_songs(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ops.preview_songs(_songs(spark, tables_dir), n)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.tokenizer("line", "tokens").transform(_lines(spark, tables_dir)).select("line_id", "tokens")


def _features(spark: SparkSession, tables_dir: str, indices=(1, 2, 3), offset=feat.YEAR_OFFSET,
              save: bool = False) -> DataFrame:
    lines = _lines(spark, tables_dir)
    model = feat.fit_song_features(lines, indices, offset)
    if save:
        path = work_path(spark, "song-pipeline")
        model.save(path)
        model = PipelineModel.load(path)
    return model.transform(lines).select("line_id", "source", "label", "features")


def song_features(spark: SparkSession, tables_dir: str, indices=(1, 2, 3),
                  offset: float = feat.YEAR_OFFSET) -> DataFrame:
    """Label and features of every valid line, from a saved and reloaded pipeline.

    Rejected lines (wrong width, non-numeric token) are written to a
    quarantine folder for inspection.
    """
    lines = _lines(spark, tables_dir)
    feat.rejected_lines(lines).write.parquet(work_path(spark, "song-rejects"))
    return _features(spark, tables_dir, indices, offset, save=True)


def function_stages(spark: SparkSession, tables_dir: str, to_year=lambda song: song[0],
                    to_label=lambda year: year - 1922) -> DataFrame:
    """Year and label of every valid line, each derived by a given function inside one chain of stages.

    ``to_year`` takes all numbers of a line, ``to_label`` takes the year.  The
    chain is fitted on the training lines and then applied to all.
    """
    lines = _lines(spark, tables_dir)
    chain = Pipeline(stages=[
        feat.tokenizer("line", "tokens"), feat.TokensToNumbers(inputCol="tokens", outputCol="values"),
        feat.FunctionStage(inputCol="values", outputCol="year", function=to_year),
        feat.FunctionStage(inputCol="year", outputCol="label", function=to_label)])
    return chain.fit(lines.where(F.col("source") == "train")).transform(lines).select("line_id", "source", "year", "label")


def compare_song_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the four release-year models on the songs they were fitted on and on songs they have not seen."""
    wide = _features(spark, tables_dir, indices=tuple(range(1, 11))).persist()
    three = wide.withColumn("features", F.slice("features", 1, 3))
    poly = three.withColumn("features", feat.polynomial_expansion(F.col("features")))

    def train(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("source") == "train")

    fits = {
        "elastic_net": (three, lambda: reg.fit_elastic_net(train(three))),
        "tuned": (three, lambda: reg.tune_elastic_net(train(three)).bestModel),
        "tuned_polynomial": (poly, lambda: reg.tune_elastic_net(train(poly)).bestModel),
        "gradient_descent": (wide, lambda: reg.GradientDescentRegression(maxIter=100, stepSize=1.0).fit(train(wide))),
    }
    try:
        errors = [(name, *reg.errors_by_source(rows, fit)) for name, (rows, fit) in fits.items()]
    finally:
        wide.unpersist()
    return spark.createDataFrame(errors, "model string, train_rmse double, score_rmse double")


def fitted_label_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label = year minus the smallest training year, learnt by the pipeline."""
    return _features(spark, tables_dir, (1, 2, 3), None)


def polynomial_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _features(spark, tables_dir)
    return rows.select("line_id", "source", "label",
                       feat.polynomial_expansion(F.col("features")).alias("poly"))


def vector_ops(spark: SparkSession, tables_dir: str, v=GIVEN_VECTOR, s: float = GIVEN_SCALAR) -> DataFrame:
    rows = _features(spark, tables_dir)
    x, vv = F.col("features"), vectors.as_array(v)
    return rows.select("line_id", vectors.dot(x, vv).alias("dot"), vectors.scale(x, s).alias("scaled"),
                       vectors.add(x, vv).alias("summed"), vectors.fill(x, s).alias("filled"))


def predict_linear(spark: SparkSession, tables_dir: str, w=GIVEN_WEIGHTS_3) -> DataFrame:
    rows = _features(spark, tables_dir)
    return reg.predict_linear(rows, w).select("line_id", "source", "label", "prediction")


def rmse(spark: SparkSession, tables_dir: str, w=GIVEN_WEIGHTS_3, source: str = "train") -> DataFrame:
    scored = predict_linear(spark, tables_dir, w).where(F.col("source") == source)
    return reg.rmse_of(scored)


def squared_loss_gradient(spark: SparkSession, tables_dir: str, w=GIVEN_WEIGHTS_10) -> DataFrame:
    rows = _features(spark, tables_dir, indices=tuple(range(1, 11))).where(F.col("source") == "train")
    return reg.squared_loss_gradient(rows, w)


def _gradient_descent(spark: SparkSession, tables_dir: str, iters: int = 100):
    rows = _features(spark, tables_dir, indices=tuple(range(1, 11))).where(F.col("source") == "train")
    return reg.GradientDescentRegression(maxIter=iters, stepSize=1.0).fit(rows)


def fit_gradient_descent(spark: SparkSession, tables_dir: str, iters: int = 100) -> DataFrame:
    model = _gradient_descent(spark, tables_dir, iters)
    w = model.getOrDefault(model.weights)
    return spark.createDataFrame(list(enumerate(w)), "index int, weight double")


def gradient_descent_errors(spark: SparkSession, tables_dir: str, iters: int = 100) -> DataFrame:
    model = _gradient_descent(spark, tables_dir, iters)
    e = model.getOrDefault(model.trainingErrors)
    return spark.createDataFrame(list(enumerate(e)), "iteration int, rmse double")


def fit_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic net on three features; predictions for the score lines.

    The model is saved and reloaded before scoring, and its training RMSE is
    written beside it as ``report.json``.
    """
    from pyspark.ml.regression import LinearRegressionModel

    rows = _features(spark, tables_dir)
    model = reg.fit_elastic_net(rows.where(F.col("source") == "train"))
    path = work_path(spark, "elastic-net")
    model.save(f"{path}/model")
    spark.createDataFrame([(json.dumps({"train_rmse": model.summary.rootMeanSquaredError}),)],
                          "value string").coalesce(1).write.text(f"{path}/report.json")
    reloaded = LinearRegressionModel.load(f"{path}/model")
    scored = reloaded.transform(reg.with_vector(rows.where(F.col("source") == "score")))
    return scored.select("line_id", "prediction")


def _tune_report(spark: SparkSession, rows: DataFrame, folds: int = 2) -> DataFrame:
    train = rows.where(F.col("source") == "train")
    cv = reg.tune_elastic_net(train, folds=folds)
    best = cv.bestModel
    scored_train = best.transform(reg.with_vector(train))
    train_rmse = reg.rmse_of(scored_train).first()["rmse"]
    best.transform(reg.with_vector(rows.where(F.col("source") == "score"))).select(
        "line_id", "prediction").write.parquet(work_path(spark, "tuned-predictions"))
    return spark.createDataFrame(
        [(int(best.getMaxIter()), float(best.getRegParam()), float(train_rmse), folds)],
        "best_max_iter int, best_reg_param double, train_rmse double, folds int")


def tune_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tune_report(spark, _features(spark, tables_dir))


def tune_polynomial_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _features(spark, tables_dir).withColumn(
        "features", feat.polynomial_expansion(F.col("features")))
    return _tune_report(spark, rows)
