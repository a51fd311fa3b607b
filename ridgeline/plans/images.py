"""Image jobs over the ``images`` and ``class_names`` tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.models import neural as nn
from ridgeline.operators import images as ops
from ridgeline.operators.history import history_summary as summarize
from ridgeline.operators.history import history_tail as tail
from ridgeline.session import table_path, work_path
from ridgeline.sources import images as src

# The networks trained by the jobs below.
SOFTMAX_SGD = nn.NetConfig(layers=(784, 10), activation="none", init="zeros", optimizer="sgd",
                           lr=0.5, steps=1_000)
SOFTMAX_ADAM = nn.NetConfig(layers=(784, 10), activation="none", init="zeros", optimizer="adam",
                            lr=0.005, steps=11_000)
MLP_RELU = nn.NetConfig(layers=(784, 200, 100, 60, 30, 10), activation="relu",
                        init="truncated_normal", optimizer="adam", lr=0.005, steps=10_000)
MLP_SIGMOID = nn.NetConfig(layers=(784, 200, 100, 60, 30, 10), activation="sigmoid", init="normal",
                           optimizer="adam", lr=0.005, decay_every=100, decay_rate=0.99,
                           keep=0.75, steps=10_000)

def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_images(spark, table_path(tables_dir, "images"))


def _image_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.valid_rows(src.read_image_table(spark, table_path(tables_dir, "images")))


def read_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid images; invalid rows are quarantined with a reason."""
    return src.read_images(spark, table_path(tables_dir, "images"), work_path(spark, "image-quarantine"))


def one_hot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.one_hot_labels(_image_rows(spark, tables_dir)).dropDuplicates(["image_id"])


def reshape_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reshape_images(_images(spark, tables_dir))


def label_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = src.read_image_table(spark, table_path(tables_dir, "images"))
    names = spark.read.parquet(table_path(tables_dir, "class_names"))
    return ops.label_names(table, names)


def predicted_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.predicted_class(_image_rows(spark, tables_dir)).dropDuplicates(["image_id"])


def class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.class_accuracy(predicted_class(spark, tables_dir))


def softmax_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.softmax_cross_entropy(predicted_class(spark, tables_dir))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_loss(predicted_class(spark, tables_dir))


def assign_minibatches(spark: SparkSession, tables_dir: str, size: int = 100, seed: int = 0,
                       epoch: int = 0) -> DataFrame:
    return ops.assign_minibatches(src.split_rows(_images(spark, tables_dir), "train"), size, seed, epoch)


def centroid_weights(train: DataFrame, classes: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Linear weights of the nearest-centroid rule: ``W = 2 mu^T``, ``b = -|mu|^2``.

    Class means come from one distributed aggregate; a class without
    training rows gets a bias that never wins.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    means = (train.select("label", array_to_vector("pixels").alias("v")).groupBy("label")
             .agg(Summarizer.mean(F.col("v")).alias("mu")).collect())
    w = np.zeros((784, classes))
    b = np.full(classes, -1e9)
    for r in means:
        mu = r["mu"].toArray()
        w[:, r["label"]] = 2 * mu
        b[r["label"]] = -(mu ** 2).sum()
    return w, b


def predict_classes(spark: SparkSession, tables_dir: str, W=None, b=None) -> DataFrame:
    """Logits and predicted class of every valid image under softmax weights.

    Without weights, the nearest-centroid weights of the training split are used.
    """
    if (W is None) != (b is None):
        raise ValueError("give both W and b, or neither")
    if W is None:
        W, b = centroid_weights(src.split_rows(_images(spark, tables_dir), "train"))
    cfg = nn.NetConfig(layers=(784, 10), activation="none")
    params = [np.asarray(W, dtype=np.float64), np.asarray(b, dtype=np.float64)]
    scored = nn.predict(_image_rows(spark, tables_dir), params, cfg)
    return scored.select("image_id", "split", "logits", "predicted").dropDuplicates(["image_id"])


def _train(spark: SparkSession, tables_dir: str, cfg: nn.NetConfig, init=None, out: str | None = None):
    """Trains on the train split; the tables ``weights`` and ``history`` go to the folder ``out``."""
    images = _images(spark, tables_dir)
    run = nn.fit_network(src.split_rows(images, "train"), src.split_rows(images, "test"), cfg, init=init)
    out = out or work_path(spark, "network")
    nn.weights_table(spark, run.params).write.parquet(f"{out}/weights")
    nn.history_table(spark, run.history).write.parquet(f"{out}/history")
    return run


def _test_predictions(spark: SparkSession, tables_dir: str, run) -> DataFrame:
    test = src.split_rows(_images(spark, tables_dir), "test")
    return nn.predict(test, run.params, run.config).select("image_id", "predicted")


def fit_softmax_sgd(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Predicted class of the test images; ``out`` receives the tables ``weights`` and ``history``."""
    return _test_predictions(spark, tables_dir, _train(spark, tables_dir, SOFTMAX_SGD, out=out))


def class_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which classes the softmax classifier takes for which others on the test images."""
    run = _train(spark, tables_dir, SOFTMAX_SGD)
    test = src.split_rows(_images(spark, tables_dir), "test")
    predicted = nn.predict(test, run.params, run.config, ("image_id", "label"))
    return ops.class_confusion(predicted, spark.read.parquet(table_path(tables_dir, "class_names")))


def fit_softmax_adam(spark: SparkSession, tables_dir: str, weights: str | None = None, out: str | None = None) -> DataFrame:
    """Adam for 11,000 steps from the weights table at the path ``weights``, by default that of a new plain-gradient run."""
    if weights is None:
        start = _train(spark, tables_dir, SOFTMAX_SGD).params
    else:
        start = nn.read_weights(spark.read.parquet(weights))
    return _test_predictions(spark, tables_dir, _train(spark, tables_dir, SOFTMAX_ADAM, start, out))


def fit_mlp(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _test_predictions(spark, tables_dir, _train(spark, tables_dir, MLP_RELU, out=out))


def fit_mlp_regularized(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _test_predictions(spark, tables_dir, _train(spark, tables_dir, MLP_SIGMOID, out=out))


def dropout_accuracy(spark: SparkSession, tables_dir: str, keeps: tuple = (1.0, 0.75)) -> DataFrame:
    """Test accuracy of the ReLU perceptron with each share of its hidden units kept while scoring."""
    images = _images(spark, tables_dir)
    test = src.split_rows(images, "test")
    run = nn.fit_network(src.split_rows(images, "train"), None, MLP_RELU)
    return ops.accuracy_by_keep({keep: nn.predict(test, run.params, run.config, ("image_id", "label"), keep) for keep in keeps})


def training_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Learning curve of the ReLU perceptron: batch and test metrics every 100 steps."""
    return nn.history_table(spark, _train(spark, tables_dir, MLP_RELU, out=out).history)


def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize(training_history(spark, tables_dir))


def history_tail(spark: SparkSession, tables_dir: str, skip: int = 50, every: int = 100) -> DataFrame:
    return tail(training_history(spark, tables_dir), skip, every)
