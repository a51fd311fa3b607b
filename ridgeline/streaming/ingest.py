"""Continuous ingest of late reading lines with quarantine, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.sources.late_lines import LINES_SCHEMA, split_reading_lines
from ridgeline.sources.readings import READING_COLUMNS
from ridgeline.streaming.epochs import EpochNumbers, EpochTable


def start_line_ingest(spark: SparkSession, source_dir: str, output_root: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Stream Parquet files of (batch_id, line_no, line) into typed rows and a quarantine.

    Each micro-batch is parsed once (cached), its good rows go to
    ``<output_root>/readings`` and its bad lines to
    ``<output_root>/quarantine``, one finished folder per micro-batch; the
    checkpoint records progress, so a restart resumes after the last
    finished micro-batch and a replayed one is not counted twice.
    """
    good_table = EpochTable(spark, f"{output_root}/readings")
    bad_table = EpochTable(spark, f"{output_root}/quarantine")
    numbers = EpochNumbers(spark, output_root, checkpoint, [good_table, bad_table])

    def write_batch(batch: DataFrame, query_epoch: int) -> None:
        epoch = numbers.number(query_epoch)
        if good_table.has(epoch) and bad_table.has(epoch):
            return
        parsed = split_reading_lines(batch).persist()
        try:
            good_table.write(parsed.where("good").select("batch_id", "line_no", *READING_COLUMNS), epoch)
            bad_table.write(parsed.where(~F.col("good")).select("batch_id", "line_no", "line"), epoch)
        finally:
            parsed.unpersist()

    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_readings(spark: SparkSession, output_root: str) -> DataFrame:
    """All typed rows ingested so far, each once."""
    table = EpochTable(spark, f"{output_root}/readings").read()
    return table.select("batch_id", "line_no", *READING_COLUMNS)


def quarantined_lines(spark: SparkSession, output_root: str) -> DataFrame:
    table = EpochTable(spark, f"{output_root}/quarantine").read()
    return table.select("batch_id", "line_no", "line")
