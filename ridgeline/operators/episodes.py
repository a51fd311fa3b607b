"""Queue ends over time: episodes of one detector, and jams that spread over neighbouring detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.traffic import epoch_seconds
from ridgeline.operators.groups import connected_groups
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.operators.traffic import DETECTOR_KEY, day_bucket
from ridgeline.operators.windows import previous_row
from ridgeline.session import stored

SLOT_S = 3600


def queue_episodes(queues: DataFrame, gap_s: int = 180) -> DataFrame:
    """Groups the queue ends of a detector into episodes.

    A queue end at most ``gap_s`` whole seconds after the one before belongs
    to the same episode, across midnight too.  Returns the first and last
    ``ts``, the number of queue ends and the highest density of each episode.

    Queue ends are grouped per detector and day.  What an episode left open
    at midnight is then joined through one row per detector and day, so no
    task holds the history of a busy detector.
    """
    linked = previous_row(queues.select("ts", *DETECTOR_KEY, "density", epoch_seconds(F.col("ts")).alias("_secs")),
                          DETECTOR_KEY, day_bucket(), ["ts"], ["_secs"])
    begins = F.col("prev__secs").isNull() | (F.col("_secs") - F.col("prev__secs") > gap_s)
    so_far = Window.partitionBy(*DETECTOR_KEY, "_day").orderBy("ts")
    numbered = linked.withColumn("_day", day_bucket()).withColumn("_number", F.sum(begins.cast("int")).over(so_far))
    # Number 0 is what continues from an earlier day.
    pieces = numbered.groupBy(*DETECTOR_KEY, "_day", "_number").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("queue_ends"), F.max("density").alias("peak_density"))
    earlier = Window.partitionBy(*DETECTOR_KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = pieces.groupBy(*DETECTOR_KEY, "_day").agg(F.max("_number").alias("_last"))
    opened = days.select(*DETECTOR_KEY, "_day", F.last(
        F.when(F.col("_last") > 0, F.struct("_day", F.col("_last").alias("_number"))), ignorenulls=True).over(earlier).alias("_open"))
    named = pieces.join(opened, [*DETECTOR_KEY, "_day"]).withColumn(
        "_episode", F.when(F.col("_number") > 0, F.struct("_day", "_number")).otherwise(F.col("_open")))
    return named.groupBy(*DETECTOR_KEY, "_episode").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("queue_ends").alias("queue_ends"), F.max("peak_density").alias("peak_density")).drop("_episode")


def neighbouring_episodes(episodes: DataFrame, topology: DataFrame, within_s: int = 300) -> DataFrame:
    """Pairs of episodes (``a``, ``b``: their ``id``) of neighbouring detectors that overlap or follow each other.

    Each of the two starts at most ``within_s`` seconds after the other ends.
    Episodes are compared only within the hours that they touch.  Those of a
    detector lie minutes apart, so an episode has few partners.
    """
    timed = episodes.select("id", *DETECTOR_KEY, epoch_seconds(F.col("start_ts")).alias("first"),
                            (epoch_seconds(F.col("end_ts")) + within_s).alias("last"))
    slots = timed.withColumn("slot", F.explode(F.sequence(F.floor(F.col("first") / SLOT_S), F.floor(F.col("last") / SLOT_S))))
    sites = bounded_broadcast(topology.where(F.col("next_km_ref").isNotNull()).select(*DETECTOR_KEY, "next_km_ref"))
    here = slots.join(sites, DETECTOR_KEY).select(
        F.col("id").alias("a"), "road", "lane", F.col("next_km_ref").alias("km_ref"), "slot",
        F.col("first").alias("a_first"), F.col("last").alias("a_last"))
    met = here.join(slots, ["road", "lane", "km_ref", "slot"]).where(
        (F.col("first") <= F.col("a_last")) & (F.col("a_first") <= F.col("last"))
        # A pair meets in many hours; the one in which the later of the two starts counts.
        & (F.col("slot") == F.floor(F.greatest("first", "a_first") / SLOT_S)))
    return met.select("a", F.col("id").alias("b"))


def queue_jams(episodes: DataFrame, topology: DataFrame, within_s: int = 300) -> DataFrame:
    """Joins episodes of neighbouring detectors on a lane into jams.

    ``topology`` links detectors to the next one (see ``detector_topology``).
    A jam is a chain of episodes linked as in ``neighbouring_episodes``; an
    episode without links is a jam of its own.  Returns where and when each
    jam began, when it ended, how far it reached, its number of episodes and
    its highest density.
    """
    numbered = stored(episodes.withColumn("id", F.monotonically_increasing_id()), "episodes")
    groups = connected_groups(neighbouring_episodes(numbered, topology, within_s))
    jams = numbered.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("_jam", F.coalesce("group", "id"))
    start = F.min(F.struct("start_ts", "km_ref"))
    return jams.groupBy("road", "lane", "_jam").agg(
        start["km_ref"].alias("start_km_ref"), start["start_ts"].alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.min("km_ref").alias("from_km_ref"), F.max("km_ref").alias("to_km_ref"),
        F.count(F.lit(1)).alias("episodes"), F.max("peak_density").alias("peak_density")).drop("_jam")
