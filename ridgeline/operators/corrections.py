"""What late readings change about queue ends that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.sites import parse_site
from ridgeline.operators import traffic
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.sources.late_lines import merge_late_readings


def _at_minute(rows: DataFrame) -> DataFrame:
    site = parse_site(F.col("ds_reference"))
    return rows.withColumn("_at", F.struct(site.alias("site"), "detector_number", F.date_trunc("minute", "ts").alias("minute")))


def readings_near(readings: DataFrame, late: DataFrame) -> DataFrame:
    """Readings of the detectors and minutes that ``late`` touches, with the minute before and the one after.

    A queue end depends on its own reading and on the one exactly a minute
    before.  These minutes therefore decide every queue end that ``late`` can
    change.
    """
    around = F.explode(F.array(*[F.make_dt_interval(mins=F.lit(m)) for m in (-1, 0, 1)]))
    touched = _at_minute(late).select("_at", around.alias("shift")).select(
        F.struct("_at.site", "_at.detector_number", (F.col("_at.minute") + F.col("shift")).alias("minute")).alias("_at"))
    touched = touched.where(F.col("_at.site").isNotNull() & F.col("_at.minute").isNotNull()).distinct()
    return _at_minute(readings).join(bounded_broadcast(touched), "_at", "left_semi").select(*readings.columns)


def compare_queue_ends(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per queue end that is ``added``, ``removed`` or ``changed`` between two results."""
    key = [*traffic.DETECTOR_KEY, "ts"]
    old, new = (rows.select(*key, F.struct("density", "density_diff").alias(name)) for rows, name in ((before, "old"), (after, "new")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (old.join(new, key, "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select("ts", *traffic.DETECTOR_KEY, "change",
                    F.col("old.density").alias("old_density"), F.col("old.density_diff").alias("old_density_diff"),
                    F.col("new.density").alias("new_density"), F.col("new.density_diff").alias("new_density_diff")))


def queue_end_corrections(readings: DataFrame, late: DataFrame, road: str = "E4N", status: int = 3) -> DataFrame:
    """Queue ends of a road that were wrong, missing or changed once ``late`` is merged into ``readings``.

    ``late`` holds typed readings with ``batch_id`` and ``line_no``.  Only the
    minutes that they touch are computed again, before and after the merge.
    """
    near = readings_near(readings, late)
    before, after = (traffic.queue_ends(traffic.density_changes(traffic.valid_readings(rows, road, status)))
                     for rows in (near, merge_late_readings(near, late)))
    return compare_queue_ends(before, after)
