"""Detector metadata: declared schema, Parquet and CSV readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, ShortType, StringType, StructField, StructType,
                               TimestampNTZType)

DETECTOR_SCHEMA = StructType([
    StructField("y", DoubleType()),
    StructField("x", DoubleType()),
    StructField("detector_id", ShortType()),
    StructField("mcs_detector", ShortType()),
    StructField("mcs_ds_refer", StringType()),
    StructField("lane_id", ShortType()),
    StructField("bearing", ShortType()),
    StructField("location", StringType()),
    StructField("region_id", ShortType()),
    StructField("contractor", StringType()),
    StructField("station_id", ShortType()),
    StructField("site_id", ShortType()),
    StructField("site_valid_from", TimestampNTZType()),
    StructField("site_valid_to", TimestampNTZType()),
    StructField("detector_valid_from", TimestampNTZType()),
    StructField("detector_valid_to", TimestampNTZType()),
])

DETECTOR_TIMESTAMP_FORMAT = "yyyy/MM/dd HH:mm:ss.SSS"


def read_detectors(spark: SparkSession, path: str) -> DataFrame:
    """Detector metadata from Parquet, read with the declared schema."""
    return spark.read.schema(DETECTOR_SCHEMA).parquet(path)


def read_detector_csv(spark: SparkSession, path: str) -> DataFrame:
    """Detector metadata from its ``;``-separated export with a header line.

    The 16 column types are declared, never inferred; spaces around fields
    are trimmed, empty fields read as NULL and timestamps are slash-dated.
    """
    return (
        spark.read.schema(DETECTOR_SCHEMA)
        .option("header", "true").option("sep", ";").option("quote", "")
        .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
        .option("timestampNTZFormat", DETECTOR_TIMESTAMP_FORMAT)
        .option("enforceSchema", "true")
        .csv(path)
    )


def load_detectors(detectors: DataFrame) -> DataFrame:
    """Metadata with ``site = struct(road, km_ref)`` parsed from ``mcs_ds_refer``."""
    from pyspark.sql import functions as F

    from ridgeline.functions.sites import parse_site

    return detectors.select(
        "y", "x", "detector_id", parse_site(F.col("mcs_ds_refer")).alias("site"), "lane_id",
        "site_valid_from", "site_valid_to", "detector_valid_from", "detector_valid_to",
    )
