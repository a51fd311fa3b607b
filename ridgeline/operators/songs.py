"""Profiling of the song table: counts, ranges, extremes, songs per year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_year_range(lo: float, hi: float):
    """``lo < year <= hi``: the lower bound is excluded, the upper one included."""
    return (F.col("year") > lo) & (F.col("year") <= hi)


def filter_years(songs: DataFrame, lo: float = 1998, hi: float = 2000) -> DataFrame:
    return songs.where(in_year_range(lo, hi))


def profile_songs(songs: DataFrame, first: int = 2001, last: int = 2010) -> DataFrame:
    """The whole profile in one scan and one aggregate."""
    per_year = [F.count_if(F.col("year") == y).alias(f"year_{y}") for y in range(first, last + 1)]
    return songs.agg(
        F.count(F.lit(1)).alias("songs"),
        F.count_if(in_year_range(1998, 2000)).alias("in_1998_2000"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.avg("year").alias("mean_year"),
        F.count_if(in_year_range(2000, 2010)).alias("in_2000_2010"),
        *per_year,
    )


def songs_per_year(songs: DataFrame, first: int = 2001, last: int = 2010) -> DataFrame:
    """Songs for every integer year of ``[first, last]``, zero when none."""
    spark = songs.sparkSession
    counts = (songs.where(F.col("year").between(first, last) & (F.col("year") == F.floor("year")))
              .groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("songs")))
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    return years.join(F.broadcast(counts), "year", "left").select(
        "year", F.coalesce("songs", F.lit(0)).cast("bigint").alias("songs"))


def preview_songs(songs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` songs with the smallest line_id (a top-k, not a full sort)."""
    return songs.orderBy("line_id").limit(n)
