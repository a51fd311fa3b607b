"""Traffic quantities derived per reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def density(flow: Column, speed: Column) -> Column:
    """Vehicles per kilometre, ``flow * 60 / speed``; NULL when speed is 0 or NULL."""
    return F.try_divide(flow * F.lit(60), speed).cast("double")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970 of a wall-clock timestamp, milliseconds cut.

    Computed against a zone-free origin, so the session time zone and its
    daylight-saving changes never alter a gap between two readings.
    """
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), ts)
