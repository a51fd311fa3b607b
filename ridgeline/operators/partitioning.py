"""Parallelism of small inputs, and writing into one folder for each value of a column."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session setting: inputs with fewer partitions than this are dealt out again.  Unset, none are.
MIN_PARTITIONS = "spark.ridgeline.minInputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deals ``df`` over more tasks when the session asks for it.

    A small file with one row group is scanned by one task, which would then
    run all of the per-row work (regex parsing, shingling) on one core.
    Sessions for a single machine set ``MIN_PARTITIONS`` (see
    ``build_session``).  On a cluster, large inputs have enough partitions,
    and a shuffle of the whole input would only cost.
    """
    target = int(df.sparkSession.conf.get(MIN_PARTITIONS, "0"))
    if target and df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


@contextmanager
def open_folders(spark: SparkSession, folders: int = 64) -> Iterator[None]:
    """Lets tasks that write with ``partitionBy`` keep the files of up to ``folders`` folders open.

    By default a task first sorts its rows by folder, and holds as many of
    them as fit into its memory.  With open files it sorts only when its rows
    belong to more folders, and then only the rows that are left.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(folders, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)
