"""Dense zero-based numbering in a global order, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import checkpoint_root


def dense_index(df: DataFrame, order: Sequence[str], out: str = "idx") -> DataFrame:
    """Adds ``out`` = number of rows before each row in ascending ``order``.

    The order must be total (unique keys).  Rows are range-partitioned and
    sorted by Spark, then checkpointed to the shared folder so the sampled
    range boundaries are fixed once; per-partition counts (one small row per
    partition) give each partition's starting offset, and a row's position
    inside its partition comes from ``monotonically_increasing_id``, whose
    low 33 bits count rows within the partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranked = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["n"]) for r in ranked.groupBy("_pid").count()
                    .withColumnRenamed("count", "n").collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((int(pid), total))
        total += int(n)
    start = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _start bigint")
    # One row per partition: its size is bounded by the partition count.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ranked.join(F.broadcast(start), "_pid")
            .withColumn(out, F.col("_start") + local)
            .drop("_pid", "_mid", "_start"))
