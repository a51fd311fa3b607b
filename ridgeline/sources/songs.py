"""Song records delivered as comma-separated text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridgeline.functions.numbers import parse_decimal

SONG_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("source", StringType()),
    StructField("line", StringType()),
])


def read_song_lines(spark: SparkSession, path: str) -> DataFrame:
    """Song lines from Parquet with the declared schema."""
    return spark.read.schema(SONG_LINES_SCHEMA).parquet(path)


def split_songs(lines: DataFrame, n_features: int = 3) -> DataFrame:
    """Every line with its parsed year and features and a ``valid`` flag.

    A line is valid when its first ``1 + n_features`` comma-separated
    fields are all finite decimals; later fields are ignored.
    """
    fields = F.split(F.col("line"), ",", -1)
    values = [parse_decimal(F.get(fields, i)) for i in range(n_features + 1)]
    names = ["year"] + [f"feature{i}" for i in range(1, n_features + 1)]
    valid = F.lit(True)
    for v in values:
        valid = valid & v.isNotNull()
    return lines.select("line_id", "line", F.coalesce(valid, F.lit(False)).alias("valid"),
                        *[v.alias(n) for v, n in zip(values, names)])


def parse_songs(lines: DataFrame, n_features: int = 3) -> DataFrame:
    """Valid songs: line_id, year, feature1..featureN (doubles)."""
    names = ["year"] + [f"feature{i}" for i in range(1, n_features + 1)]
    return split_songs(lines, n_features).where("valid").select("line_id", *names)


def song_quarantine(lines: DataFrame, n_features: int = 3) -> DataFrame:
    """Lines that cannot be parsed, with their id and text."""
    return split_songs(lines, n_features).where(~F.col("valid")).select("line_id", "line")


def load_songs(spark: SparkSession, lines: DataFrame, quarantine_path: str | None = None,
               view: str = "songs", n_features: int = 3) -> DataFrame:
    """Parse training lines, quarantine the bad ones and register a view.

    The view (``songs`` by default) answers SQL such as
    ``SELECT count(*) FROM songs WHERE year > 2000``.
    """
    if quarantine_path is not None:
        song_quarantine(lines, n_features).write.mode("errorifexists").parquet(quarantine_path)
    songs = parse_songs(lines, n_features)
    songs.createOrReplaceTempView(view)
    return spark.table(view)
