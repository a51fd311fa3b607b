"""SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view of that name and run ``query``.

    ``run_sql(spark, "SELECT count(*) AS n FROM songs WHERE year > 2000", songs=df)``
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
