"""Labelled 28x28 grey images stored one per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StringType, StructField, StructType

IMAGES_SCHEMA = StructType([
    StructField("image_id", LongType()),
    StructField("split", StringType()),
    StructField("label", IntegerType()),
    StructField("pixels", ArrayType(FloatType())),
])
N_PIXELS = 784
N_CLASSES = 10


def read_image_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(IMAGES_SCHEMA).parquet(path)


def rejection_reason(n_pixels: int = N_PIXELS, n_classes: int = N_CLASSES):
    """NULL for a valid row, else why it is rejected."""
    px = F.col("pixels")
    in_range = F.forall(px, lambda p: p.isNotNull() & ~F.isnan(p) & (p >= 0.0) & (p <= 1.0))
    return (
        F.when(~F.coalesce(F.col("split").isin("train", "test"), F.lit(False)), F.lit("split"))
        .when(F.col("label").isNull() | ~F.col("label").between(0, n_classes - 1), F.lit("label"))
        .when(px.isNull() | (F.size(px) != n_pixels), F.lit("pixel_count"))
        .when(~in_range, F.lit("pixel_value"))
    )


def valid_rows(images: DataFrame) -> DataFrame:
    """Valid rows, copies included.  Jobs that keep no pixels remove copies at the end, so pixels are not shuffled."""
    return images.where(rejection_reason().isNull()).select("image_id", "split", "label", "pixels")


def valid_images(images: DataFrame) -> DataFrame:
    """Valid rows, one per image_id (rows sharing an id are copies)."""
    return valid_rows(images).dropDuplicates(["image_id"])


def rejected_images(images: DataFrame) -> DataFrame:
    """Invalid rows: image_id and the reason."""
    return (images.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
            .select("image_id", "reason"))


def read_images(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid images; invalid rows go to ``quarantine_path`` with a reason."""
    table = read_image_table(spark, path)
    if quarantine_path is not None:
        rejected_images(table).write.mode("errorifexists").parquet(quarantine_path)
    return valid_images(table)


def split_rows(images: DataFrame, split: str) -> DataFrame:
    return images.where(F.col("split") == split)
