"""Table statistics: counts and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_SCHEMA = "bucket int, lower double, upper double, frequency bigint"


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def histogram(df: DataFrame, column: str, buckets: int = 10) -> DataFrame:
    """Equal-width histogram of a numeric column, empty buckets included.

    Buckets run from the minimum to the maximum; a value falls in
    ``floor((v - lo) / width)``, capped at the last bucket, which is closed.
    NULLs are skipped.  A constant column gives one bucket [lo, lo]; no
    values give no rows.  The two edges come from one aggregate (two numbers
    reach the Spark driver); counting is a ``groupBy`` with map-side partial
    aggregation, and the zero fill joins a ``buckets``-row range.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    edges = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n")).first()
    if edges is None or edges["n"] == 0:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = float(edges["lo"]), float(edges["hi"])
    if lo == hi:
        return spark.createDataFrame([(0, lo, lo, int(edges["n"]))], HISTOGRAM_SCHEMA)
    width = (hi - lo) / buckets
    bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).cast("int")
    counts = values.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("frequency"))
    grid = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    # At most ``buckets`` rows on each side.
    return (
        grid.join(F.broadcast(counts), "bucket", "left")
        .select(
            "bucket",
            (F.lit(lo) + F.col("bucket") * F.lit(width)).alias("lower"),
            F.when(F.col("bucket") == buckets - 1, F.lit(hi))
             .otherwise(F.lit(lo) + (F.col("bucket") + 1) * F.lit(width)).alias("upper"),
            F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
        )
    )
