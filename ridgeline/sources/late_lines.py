"""Late deliveries of readings as raw text lines: parse, quarantine, merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ridgeline.sources.readings import READING_COLUMNS, READINGS_SCHEMA

LINES_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

# A reading timestamp as delivered: yyyy-MM-dd HH:mm:ss.SSS, nothing more.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
# An optionally signed integer without decimals.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

READING_KEY = ["ds_reference", "detector_number", "ts"]


def read_reading_lines(spark: SparkSession, path: str) -> DataFrame:
    """Late lines from Parquet, read with the declared schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def _trim_spaces(c):
    return F.regexp_replace(c, r"^ +| +\z", "")


def split_reading_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; adds the typed reading columns and ``good``.

    A line is good when it has exactly 12 ``;``-separated fields, field 1 is
    a timestamp ``yyyy-MM-dd HH:mm:ss.SSS`` naming a real instant, and fields
    3 to 11 are integers within the short range.  Spaces around fields are
    trimmed; an empty text field becomes NULL.
    """
    fields = F.split(F.col("line"), ";", -1)
    staged = lines.select(
        "batch_id", "line_no", "line",
        F.transform(fields, _trim_spaces).alias("_f"),
    )
    f = F.col("_f")
    ts_text = F.get(f, 0)
    ts = F.when(ts_text.rlike(TIMESTAMP_TEXT), ts_text.try_cast("timestamp_ntz"))
    shorts = [F.when(F.get(f, i).rlike(INTEGER_TEXT), F.get(f, i).try_cast("short")) for i in range(2, 11)]
    texts = [F.nullif(F.get(f, i), F.lit("")) for i in (1, 11)]
    good = (
        (F.size(f) == 12)
        & ts.isNotNull()
        & reduce(lambda a, b: a & b, [s.isNotNull() for s in shorts])
    )
    return staged.select(
        "batch_id", "line_no", "line",
        F.coalesce(good, F.lit(False)).alias("good"),
        ts.alias("ts"), texts[0].alias("ds_reference"),
        *[s.alias(name) for s, name in zip(shorts, READING_COLUMNS[2:11])],
        texts[1].alias("protocol_version"),
    )


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Typed readings of the good lines, keyed by (batch_id, line_no)."""
    return split_reading_lines(lines).where("good").select("batch_id", "line_no", *READING_COLUMNS)


def bad_reading_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with their batch, number and text."""
    return split_reading_lines(lines).where(~F.col("good")).select("batch_id", "line_no", "line")


def ingest_reading_lines(lines: DataFrame, readings_path: str, quarantine_path: str) -> DataFrame:
    """Append good lines to a typed readings table, quarantine the rest.

    Both writes come from one cached parse, and the rows that they wrote must
    add up to the input rows.  Returns the typed rows appended in this call.
    """
    parsed = split_reading_lines(lines).persist()
    try:
        good = parsed.where("good").select("batch_id", "line_no", *READING_COLUMNS)
        bad = parsed.where(~F.col("good")).select("batch_id", "line_no", "line")
        written = 0
        for rows, path in ((good, readings_path), (bad, quarantine_path)):
            seen = Observation()
            rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
            written += seen.get["rows"]
        if written != lines.count():
            raise RuntimeError("good and quarantined lines do not add up to the input")
    finally:
        parsed.unpersist()
    return good


def merge_late_readings(readings: DataFrame, late: DataFrame) -> DataFrame:
    """Upsert late typed rows into readings by (ds_reference, detector_number, ts).

    For a key with at least one late row, the late row of the largest
    (batch_id, line_no) replaces every stored row of that key.  Stored rows
    whose key has no late row, or has a NULL part, stay as they are, repeats
    included; late rows with a NULL key part are appended.  For a stored table
    that takes many merges, see ``versioned.VersionedReadings``.

    The latest late row per key comes from a hash-partial ``max_by``; the
    replacement is a left anti join, both shuffled on the full minute key, so
    no site or detector concentrates in one task.
    """
    has_key = F.col("ds_reference").isNotNull() & F.col("detector_number").isNotNull() & F.col("ts").isNotNull()
    keyed = late.where(has_key)
    latest = keyed.groupBy(*READING_KEY).agg(
        F.max_by(F.struct(*READING_COLUMNS), F.struct("batch_id", "line_no")).alias("r"))
    latest_rows = latest.select(*[F.col("r")[c].alias(c) for c in READING_COLUMNS])
    kept = readings.join(latest.select(*READING_KEY), on=READING_KEY, how="left_anti")
    unkeyed = late.where(~has_key).select(*READING_COLUMNS)
    return kept.select(*READING_COLUMNS).unionByName(latest_rows).unionByName(unkeyed)
