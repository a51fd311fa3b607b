"""Image-table operators: encodings, names, stand-in scores and metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.arrays import argmax_first, decode_one_hot, log_sum_exp, one_hot, segment_sums, to_grid
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.operators.numbering import dense_index


def one_hot_labels(images: DataFrame, classes: int = 10) -> DataFrame:
    encoded = images.select("image_id", "label", one_hot(F.col("label"), classes).alias("one_hot"))
    return encoded.withColumn("decoded", decode_one_hot(F.col("one_hot")))


def reshape_images(images: DataFrame) -> DataFrame:
    gridded = images.select("image_id", to_grid(F.col("pixels")).alias("grid"))
    return gridded.withColumn("flat", F.flatten("grid"))


def label_names(images: DataFrame, class_names: DataFrame) -> DataFrame:
    """Every image row with its class name (NULL when none matches).

    The class dictionary is broadcast after its size check.
    """
    names = bounded_broadcast(class_names.select(F.col("class_id").alias("label"), "name"))
    return images.select("image_id", "label").join(names, "label", "left").select("image_id", "label", "name")


def predicted_class(images: DataFrame) -> DataFrame:
    """Stand-in scores (sums of ten runs of 78 pixels) and the predicted class."""
    scored = images.select("image_id", "split", "label", segment_sums(F.col("pixels")).alias("scores"))
    return scored.withColumn("predicted", argmax_first(F.col("scores")))


def class_accuracy(predicted: DataFrame, prediction: str = "predicted") -> DataFrame:
    return predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(prediction) == F.col("label")).cast("double")).alias("accuracy"))


def class_confusion(labelled: DataFrame, class_names: DataFrame, classes: int = 10) -> DataFrame:
    """Number of rows for every pair of a true class (``label``) and a ``predicted`` one, pairs without rows included."""
    spark = labelled.sparkSession
    pairs = spark.range(classes * classes).select((F.col("id") / classes).cast("int").alias("label"),
                                                  (F.col("id") % classes).cast("int").alias("predicted"))
    counts = labelled.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    names = class_names.where(F.col("class_id").between(0, classes - 1))
    for side in ("label", "predicted"):
        pairs = pairs.join(names.select(F.col("class_id").alias(side), F.col("name").alias(f"{side}_name")), side, "left")
    return pairs.join(counts, ["label", "predicted"], "left").select(
        "label", "predicted", "label_name", "predicted_name", F.coalesce("n", F.lit(0)).alias("n"))


def accuracy_by_keep(predicted: dict[float, DataFrame]) -> DataFrame:
    """One row per ``keep``: number of rows and share whose ``predicted`` equals ``label`` (NULL without rows)."""
    rows = [df.agg(F.lit(keep).alias("keep"), F.count(F.lit(1)).alias("n"),
                   F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
            for keep, df in predicted.items()]
    return reduce(DataFrame.unionByName, rows)


def cross_entropy(z: F.Column, label: F.Column) -> F.Column:
    """Per-row softmax cross-entropy ``logsumexp(z) - z[label]``."""
    return log_sum_exp(z) - F.get(z, label)


def softmax_cross_entropy(predicted: DataFrame, logits: str = "scores") -> DataFrame:
    return predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(cross_entropy(F.col(logits), F.col("label"))).alias("loss"))


def log_loss(predicted: DataFrame, eps: float = 1e-12) -> DataFrame:
    """Mean ``-ln(max(p[label], eps))`` with ``p = scores / sum(scores)``."""
    total = F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x)
    p = F.get(F.col("scores"), F.col("label")) / total
    return (predicted.where(total != 0)
            .groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                  F.avg(-F.log(F.greatest(p, F.lit(eps)))).alias("loss")))


def assign_minibatches(train: DataFrame, size: int = 100, seed: int = 0, epoch: int = 0) -> DataFrame:
    """Deal rows into batches of ``size`` in an order drawn from (seed, epoch).

    The order is a seeded hash of the image id (ties broken by the id), so
    it depends on nothing but id, seed and epoch; positions come from the
    distributed dense numbering.
    """
    keyed = train.select("image_id", F.xxhash64(F.col("image_id"), F.lit(seed), F.lit(epoch)).alias("_h"))
    ranked = dense_index(keyed, ["_h", "image_id"], out="_i")
    return ranked.select(
        "image_id", F.lit(epoch).cast("int").alias("epoch"),
        (F.col("_i") / size).cast("int").alias("batch"),
        (F.col("_i") % size).cast("int").alias("position"))
