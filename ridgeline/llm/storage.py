"""Intermediate tables of jobs with many steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridgeline.session import work_path


def stored(df: DataFrame) -> DataFrame:
    """``df``, written to the shared work folder and read from there.

    Like a checkpoint it cuts the lineage, but the result has its true size.
    A checkpoint keeps the size that Spark estimated, which is a product for
    joins; over the rounds of a loop that number gets so long that planning
    takes minutes.
    """
    path = work_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
