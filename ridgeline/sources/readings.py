"""Road-sensor readings: declared schema, CSV and Parquet sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StringType, StructField, StructType, TimestampNTZType

from ridgeline.functions.sites import lane_from_code, parse_site
from ridgeline.operators.partitioning import open_folders

READING_COLUMNS = [
    "ts", "ds_reference", "detector_number", "traffic_direction", "flow_in",
    "average_speed", "sign_aid_det_comms", "status", "legend_group",
    "legend_sign", "legend_subsign", "protocol_version",
]

READINGS_SCHEMA = StructType(
    [StructField("ts", TimestampNTZType()), StructField("ds_reference", StringType())]
    + [StructField(c, ShortType()) for c in READING_COLUMNS[2:11]]
    + [StructField("protocol_version", StringType())]
)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings from Parquet, read with the declared 12-column schema."""
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def read_flow_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``;``-separated readings export, timestamps ``yyyy-MM-dd HH:mm:ss.SSS``.

    Spaces around fields are trimmed; unparsable fields read as NULL.
    """
    return (
        spark.read.schema(READINGS_SCHEMA)
        .option("sep", ";").option("header", "false").option("quote", "")
        .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSS")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Parse the site into ``struct(road, km_ref)`` and the detector code into a lane.

    One output row per input row; every other column passes unchanged.
    """
    return readings.select(
        "ts",
        parse_site(F.col("ds_reference")).alias("ds_reference"),
        lane_from_code(F.col("detector_number")).alias("detector_number"),
        *READING_COLUMNS[3:],
    )


def write_flow_parquet(cleaned: DataFrame, path: str) -> int:
    """Write cleaned readings as Parquet partitioned by calendar date of ``ts``.

    The rows of a date are brought together first, in parts of moderate size.
    A task so writes few dates and holds little, in whatever order readings come.

    Fails if ``path`` exists.  Returns the number of rows written, taken
    from an observation of the write itself rather than a second scan.
    """
    obs = Observation("flow_parquet_write")
    with open_folders(cleaned.sparkSession):
        (
            cleaned.withColumn("date", F.to_date("ts")).hint("rebalance", "date")
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("errorifexists").partitionBy("date").parquet(path)
        )
    return int(obs.get["rows"])


def read_flow_parquet(spark: SparkSession, path: str, road: str = "E4N",
                      status: int = 3) -> DataFrame:
    """Normal readings of one road from the cleaned Parquet store.

    The status and nested road filters come before the projection, so both
    reach the Parquet scan as pushed filters.
    """
    stored = spark.read.parquet(path)
    return (
        stored.where((F.col("status") == status) & (F.col("ds_reference.road") == road))
        .select(
            "ts",
            F.col("ds_reference.road").alias("road"),
            F.col("ds_reference.km_ref").alias("km_ref"),
            F.col("detector_number").alias("lane"),
            "flow_in",
            "average_speed",
        )
    )


def stored_row_count(spark: SparkSession, path: str) -> int:
    """Row count of a Parquet store (answered from file footers)."""
    return spark.read.parquet(path).count()
