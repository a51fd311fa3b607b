"""A table of readings that late deliveries change date by date, one version at a time."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ridgeline.operators.partitioning import open_folders
from ridgeline.session import stored
from ridgeline.sources.readings import READING_COLUMNS, READINGS_SCHEMA

READING_KEY = ["ds_reference", "detector_number", "ts"]
# Delivery of a row that came late; NULL for the rows that the table began with.
DELIVERY = ["batch_id", "line_no"]
TABLE_SCHEMA = StructType([*READINGS_SCHEMA, StructField("batch_id", LongType()), StructField("line_no", IntegerType())])
NO_DATE = "none"


def _date() -> F.Column:
    return F.coalesce(F.to_date("ts").cast("string"), F.lit(NO_DATE))


class VersionedReadings:
    """Readings under ``root``: a Parquet table that stays as it is, and newer copies of the dates that changed.

    A version is a small file that names the original table and the folder of
    every changed date.  It appears by one rename that fails if the version
    exists.  Readers therefore see a whole version, and of two writers that
    started from the same version the second gets an error.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path("").getFileSystem(self._conf)

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}" if name else self.root)

    def version(self) -> int:
        """The newest version, or -1 before the first."""
        log = self._path("_versions")
        names = [s.getPath().getName() for s in self._files.listStatus(log)] if self._files.exists(log) else []
        return max((int(n) for n in names if n.isdigit()), default=-1)

    def _content(self, version: int) -> dict:
        stream = self._files.open(self._path(f"_versions/{version:012d}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _publish(self, content: dict, version: int) -> None:
        draft, final = self._path(f"_versions/.{uuid.uuid4().hex}"), self._path(f"_versions/{version:012d}")
        out = self._files.create(draft, False)
        out.write(json.dumps(content).encode())
        out.close()
        rename = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 1)
        rename[0] = self._hadoop.Options.Rename.NONE
        try:
            self._hadoop.FileContext.getFileContext(final.toUri(), self._conf).rename(draft, final, rename)
        except Exception as error:
            self._files.delete(draft, False)
            raise RuntimeError(f"version {version} of {self.root} exists or cannot be written; "
                               "start again from the newest version") from error

    def begin(self, readings_path: str) -> None:
        """Makes the Parquet readings at ``readings_path`` the first version; they are neither copied nor changed."""
        self._publish({"original": readings_path, "dates": {}}, 0)

    def read(self, version: int | None = None, dates: list[str] | None = None) -> DataFrame:
        """Readings of a version (the newest by default) with the delivery they came from, of all or some ``dates``."""
        content = self._content(self.version() if version is None else version)
        rows = self.spark.read.schema(READINGS_SCHEMA).parquet(content["original"])
        if dates is not None:
            rows = rows.where(_date().isin(dates))
            if dates and NO_DATE not in dates:  # a plain range reaches the Parquet scan
                rows = rows.where((F.col("ts") >= F.lit(min(dates)).cast("timestamp_ntz"))
                                  & (F.col("ts") < F.lit(max(dates)).cast("timestamp_ntz") + F.make_dt_interval(days=F.lit(1))))
        changed = content["dates"]
        if changed:
            rows = rows.where(~_date().isin(list(changed)))
        rows = rows.select("*", *[F.lit(None).cast(TABLE_SCHEMA[c].dataType).alias(c) for c in DELIVERY])
        newer = [f"{self.root}/{folder}/date={day}" for day, folder in changed.items()
                 if folder and (dates is None or day in dates)]
        return rows.unionByName(self.spark.read.schema(TABLE_SCHEMA).parquet(*newer)) if newer else rows

    def replace_dates(self, rows: DataFrame, dates: list[str], base: int) -> int:
        """Publishes version ``base + 1``, in which ``rows`` are all readings of ``dates``; fails if it exists."""
        folder = f"dates-{uuid.uuid4().hex}"
        with open_folders(self.spark):
            dated = rows.select(*TABLE_SCHEMA.names, _date().alias("date")).hint("rebalance", "date")
            dated.write.partitionBy("date").parquet(f"{self.root}/{folder}")
        written = {s.getPath().getName() for s in self._files.listStatus(self._path(folder))}
        changed = {day: folder if f"date={day}" in written else None for day in dates}  # None: no readings are left
        content = self._content(base)
        self._publish({**content, "dates": {**content["dates"], **changed}}, base + 1)
        return base + 1

    def merge(self, late: DataFrame, base: int | None = None) -> int:
        """Merges typed late readings (with ``batch_id`` and ``line_no``) and returns the version that holds them.

        The newest delivery of a (site, detector, minute) replaces all stored
        rows of that key; a delivery older than the stored one changes
        nothing.  Late rows without a whole key are added once.  Only dates
        with such changes are written again.
        """
        base = self.version() if base is None else base
        dates = [r[0] for r in late.select(_date()).distinct().collect()]
        # Only rows that came late have a delivery, so this reads no part of the original table.
        before = self.read(base, dates).where(F.col("batch_id").isNotNull())
        delivery = F.struct(*DELIVERY)
        whole = F.col("ds_reference").isNotNull() & F.col("detector_number").isNotNull() & F.col("ts").isNotNull()
        newest = late.where(whole).groupBy(*READING_KEY).agg(F.max_by(F.struct(*TABLE_SCHEMA.names), delivery).alias("row"))
        known = before.select(*READING_KEY, delivery.alias("known"))
        newer = newest.join(known, READING_KEY, "left").where(
            F.col("known").isNull() | (F.struct("row.batch_id", "row.line_no") > F.col("known"))).select("row.*")
        added = late.where(~whole).join(before.select(*DELIVERY), DELIVERY, "left_anti").select(*TABLE_SCHEMA.names)
        fresh = stored(newer.unionByName(added), "late-readings")
        dates = [r[0] for r in fresh.select(_date()).distinct().collect()]
        if not dates:
            return base
        kept = self.read(base, dates).join(fresh.select(*READING_KEY), READING_KEY, "left_anti")
        return self.replace_dates(kept.unionByName(fresh), dates, base)


def current_readings(table: VersionedReadings) -> DataFrame:
    """The newest readings, in the twelve columns of the original table."""
    return table.read().select(*READING_COLUMNS)
