"""Queue detection on road-sensor readings.

The chain is: parse the site and lane, keep normal readings of one road,
derive density, difference it against the detector's previous valid reading,
and keep sharp jumps one minute apart.  All of it is built-in expressions and
one skew-safe window, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.sites import lane_from_code, parse_site
from ridgeline.functions.traffic import EPOCH_NTZ as EPOCH_NTZ_SQL
from ridgeline.functions.traffic import density, epoch_seconds
from ridgeline.operators.windows import previous_row

DETECTOR_KEY = ["road", "km_ref", "lane"]
QUEUE_COLUMNS = ["ts", "road", "km_ref", "lane", "flow_in", "average_speed",
                 "density", "density_diff", "time_diff"]


def valid_readings(readings: DataFrame, road: str = "E4N", status: int = 3) -> DataFrame:
    """Normal readings of one road: ts, road, km_ref, lane, flow_in, average_speed.

    Rows whose site does not parse drop out; road comparison is exact, so
    ``e4n`` is another road.  Repeated rows stay.
    """
    site = parse_site(F.col("ds_reference"))
    return (
        readings.where(F.col("status") == status)
        .select("ts", site.alias("_site"), "detector_number", "flow_in", "average_speed")
        .where(F.col("_site.road") == road)
        .select(
            "ts",
            F.col("_site.road").alias("road"),
            F.col("_site.km_ref").alias("km_ref"),
            lane_from_code(F.col("detector_number")).alias("lane"),
            "flow_in",
            "average_speed",
        )
    )


def with_density(valid: DataFrame) -> DataFrame:
    """Append ``density = flow_in * 60 / average_speed`` (NULL at zero speed)."""
    return valid.withColumn("density", density(F.col("flow_in"), F.col("average_speed")))


CHANGE_ORDER = ["ts", "flow_in", "average_speed"]
CHANGE_CARRY = ["density", "_secs"]


def day_bucket():
    return F.to_date("ts")


def prepared_readings(valid: DataFrame) -> DataFrame:
    """Valid readings with non-NULL ts and lane, density and epoch seconds."""
    return (
        with_density(valid.where(F.col("ts").isNotNull() & F.col("lane").isNotNull()))
        .withColumn("_secs", epoch_seconds(F.col("ts")))
    )


_SHIFT_SPEED = 2 ** 17          # room for a short value plus a NULL code
_SHIFT_TS = 2 ** 34


def _code(v):
    # NULL sorts first: code 0; a short value v maps to v + 32769 (1 .. 65536).
    return F.coalesce(v.cast("long") + F.lit(32769), F.lit(0))


def _decode(c):
    return F.when(c > 0, c - F.lit(32769))


def last_reading_per_day(prepared: DataFrame) -> DataFrame:
    """The last reading of every (detector, day) in (ts, flow_in, average_speed) order.

    The order is packed into one ``decimal(38,0)`` key (microseconds, then
    the two shorts with NULL lowest), so the largest key is found by a hash
    aggregate with map-side partial combine instead of a sort; density and
    epoch seconds are decoded from it.  ``_last`` keeps the key first, so
    summaries of several batches also combine with a plain ``max``.
    """
    us = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ_SQL), F.col("ts")).cast("decimal(38,0)")
    key = (us * F.lit(_SHIFT_TS).cast("decimal(38,0)")
           + _code(F.col("flow_in")) * F.lit(_SHIFT_SPEED) + _code(F.col("average_speed")))
    packed = prepared.groupBy(*DETECTOR_KEY, day_bucket().alias("_bucket")).agg(F.max(key).alias("_key"))
    ts_us = F.floor(F.col("_key") / F.lit(_SHIFT_TS)).cast("long")
    rest = (F.col("_key") - ts_us.cast("decimal(38,0)") * F.lit(_SHIFT_TS)).cast("long")
    flow = _decode(F.floor(rest / F.lit(_SHIFT_SPEED)).cast("long"))
    speed = _decode(rest % F.lit(_SHIFT_SPEED))
    secs = ((ts_us - ts_us % F.lit(1_000_000)) / F.lit(1_000_000)).cast("long")
    return packed.select(*DETECTOR_KEY, "_bucket", F.struct(
        F.col("_key"), density(flow, speed).alias("density"), secs.alias("_secs")).alias("_last"))


def changes_from_prepared(base: DataFrame, last_rows: DataFrame | None = None) -> DataFrame:
    last = last_rows if last_rows is not None else last_reading_per_day(base)
    linked = previous_row(base, keys=DETECTOR_KEY, bucket=day_bucket(), order=CHANGE_ORDER,
                          carry=CHANGE_CARRY, last_rows=last)
    return linked.select(
        "ts", "road", "km_ref", "lane", "flow_in", "average_speed", "density",
        (F.col("density") - F.col("prev_density")).alias("density_diff"),
        (F.col("_secs") - F.col("prev__secs")).alias("time_diff"),
    )


def density_changes(valid: DataFrame) -> DataFrame:
    """Density, its change from the detector's previous valid reading, and the gap.

    Per detector (road, km_ref, lane), rows are ordered by ts, flow_in and
    average_speed.  ``time_diff`` is the difference of whole epoch seconds;
    both differences are NULL on a detector's first row.  The window is split
    by calendar day (see :func:`previous_row`), so a detector holding a large
    share of all readings still spreads over many tasks.
    """
    return changes_from_prepared(prepared_readings(valid))


def consecutive_readings(changes: DataFrame, gap_s: int = 60) -> DataFrame:
    """Readings exactly ``gap_s`` seconds after their predecessor (a detector's
    first reading has no gap and drops out)."""
    return changes.where(F.col("time_diff") == gap_s)


def queue_ends(changes: DataFrame, density_min: float = 30.0, jump_min: float = 20.0,
               gap_s: int = 60) -> DataFrame:
    """Readings exactly ``gap_s`` after their predecessor whose density exceeds
    ``density_min`` and rose by more than ``jump_min`` (all strict)."""
    return consecutive_readings(changes, gap_s).where(
        (F.col("density") > density_min) & (F.col("density_diff") > jump_min))


def fundamental_diagram(valid: DataFrame) -> DataFrame:
    """Flow, speed and density of every valid reading, with the wall-clock hour."""
    return with_density(valid).withColumn("hour", F.hour("ts").cast("int"))


def detector_series(points: DataFrame, km_ref: int, road: str = "E4N", lane: int = 1) -> DataFrame:
    """One detector's rows of the fundamental diagram."""
    return points.where(
        (F.col("road") == road) & (F.col("km_ref") == km_ref) & (F.col("lane") == lane))


def parsed_detectors(detectors: DataFrame) -> DataFrame:
    """Detector metadata with its site reference parsed like the readings' one."""
    return detectors.withColumn("site", parse_site(F.col("mcs_ds_refer")))


def _detector_sites(detectors: DataFrame) -> DataFrame:
    parsed = parsed_detectors(detectors).where(F.col("site").isNotNull())
    return parsed.select(
        F.col("site.road").alias("road"), F.col("site.km_ref").alias("km_ref"),
        F.col("lane_id").alias("lane"), "detector_id", "y", "x",
    )


def locate_queues(queues: DataFrame, detectors: DataFrame) -> DataFrame:
    """Inner join of queue ends to detector positions on site and lane.

    A detector listed twice doubles its queue ends; queue ends without
    metadata vanish.  Detector metadata describes the fixed road network, so
    it is broadcast when its size check passes (see :func:`bounded_broadcast`).
    """
    from ridgeline.operators.joins import bounded_broadcast

    sites = bounded_broadcast(_detector_sites(detectors))
    return queues.join(sites, on=DETECTOR_KEY, how="inner").select(
        "ts", "road", "km_ref", "lane", "density", "density_diff", "detector_id", "y", "x")


def unlocated_queue_ends(queues: DataFrame, detectors: DataFrame) -> DataFrame:
    """Queue ends that no detector metadata row matches (a left anti join)."""
    from ridgeline.operators.joins import bounded_broadcast

    sites = bounded_broadcast(_detector_sites(detectors).select(*DETECTOR_KEY))
    return queues.join(sites, on=DETECTOR_KEY, how="left_anti").select(*queues.columns)


# Marker colours and opacities of a queue end by its age in minutes (0 to 3).
AGE_STYLES = [
    (0, "#000080", 1.0),
    (1, "#6495ed", 0.9),
    (2, "#b0c4de", 0.8),
    (3, "#e0ffff", 0.7),
]
QUEUE_MARKER_SIZE = 0.0005
QUEUE_MARKER_WEIGHT = 5


def queue_map_frames(located: DataFrame, start: str | None = None, end: str | None = None, trail: int = 3) -> DataFrame:
    """Per-minute animation frames of located queue ends, aged 0 to ``trail``.

    Frames are ``start + trail`` minutes, then every minute up to ``end``.
    Without ``start`` or ``end`` that side is open and frames are whole
    minutes.  Markers older than the last styled age keep its style.
    Each located row is copied once per age (a bounded interval join written
    as an ``explode``), so no frame-by-row product is ever formed.
    """
    from ridgeline.functions.geo import triangle_ring

    styles = F.array(*[F.struct(F.lit(a).alias("age"), F.lit(c).alias("color"), F.lit(o).alias("opacity"))
                       for a in range(trail + 1) for _, c, o in [AGE_STYLES[min(a, len(AGE_STYLES) - 1)]]])
    aged = located.select("*", F.explode(styles).alias("_style"))
    framed = aged.select(
        (F.col("ts") + F.make_dt_interval(mins=F.col("_style.age"))).alias("frame_ts"),
        F.col("_style.age").cast("int").alias("age"),
        "ts", "road", "km_ref", "lane", "detector_id", "x", "y", "density",
        F.col("_style.color").alias("color"),
        F.col("_style.opacity").cast("double").alias("opacity"),
        F.lit(QUEUE_MARKER_WEIGHT).alias("weight"),
        triangle_ring(F.col("x"), F.col("y"), QUEUE_MARKER_SIZE).alias("ring"),
    )
    first = F.lit(start or "1970-01-01 00:00:00").cast("timestamp_ntz")
    framed = framed.where(F.pmod(F.timestamp_diff("MICROSECOND", first, F.col("frame_ts")), F.lit(60_000_000)) == 0)
    if start is not None:
        framed = framed.where(F.col("frame_ts") >= first + F.make_dt_interval(mins=F.lit(trail)))
    if end is not None:
        framed = framed.where(F.col("frame_ts") <= F.lit(end).cast("timestamp_ntz"))
    return framed


def queue_snapshot(located: DataFrame, at: str) -> DataFrame:
    """Located queue ends whose timestamp equals ``at`` exactly."""
    return located.where(F.col("ts") == F.lit(at).cast("timestamp_ntz"))


def speed_histogram(valid: DataFrame, buckets: int = 10) -> DataFrame:
    """Equal-width histogram of average speed, empty buckets included."""
    from ridgeline.operators.stats import histogram

    return histogram(valid, "average_speed", buckets)


def detector_topology(detectors: DataFrame) -> DataFrame:
    """Previous and next detector position on the same road and lane.

    Distinct (road, lane, km_ref) sites of the metadata, linked with ``lag``
    and ``lead`` along km_ref.  The input is the road network's metadata,
    one row per detector, so a window per (road, lane) stays small.
    """
    sites = _detector_sites(detectors).select("road", "lane", "km_ref").distinct()
    w = Window.partitionBy("road", "lane").orderBy("km_ref")
    return sites.select(
        "road", "lane", "km_ref",
        F.lag("km_ref").over(w).alias("prev_km_ref"),
        F.lead("km_ref").over(w).alias("next_km_ref"),
    )


def confirmed_queues(queues: DataFrame, changes: DataFrame, topology: DataFrame,
                     density_min: float = 30.0, within_min: int = 5) -> DataFrame:
    """Queue ends checked against the neighbouring detectors of the same lane.

    A queue end at minute t is *confirmed* when the next detector downstream
    (the next km_ref on the same road and lane) or the previous one upstream
    reads a density above ``density_min`` at some minute from t to
    ``t + within_min``: congestion that propagates between neighbouring
    sensors, as a graph-based detector would require.  The neighbour lookup
    is an equi-join on (road, lane, neighbour km_ref, minute), with the
    queue side exploded over the few minutes of the window; both sides
    shuffle on the full key, so a busy detector spreads by minute.
    """
    q = queues.join(topology, on=["road", "lane", "km_ref"], how="left")
    probes = q.select(
        "road", "lane", "km_ref", "ts",
        F.explode(F.array(
            F.struct(F.lit("next").alias("side"), F.col("next_km_ref").alias("nb")),
            F.struct(F.lit("prev").alias("side"), F.col("prev_km_ref").alias("nb")),
        )).alias("_n"),
    ).where(F.col("_n.nb").isNotNull())
    probes = probes.select(
        "road", "lane", "km_ref", "ts", F.col("_n.side").alias("side"), F.col("_n.nb").alias("nb_km_ref"),
        F.explode(F.sequence(F.lit(0), F.lit(within_min))).alias("_k"),
    ).withColumn("minute", F.date_trunc("minute", F.col("ts")) + F.make_dt_interval(mins=F.col("_k")))
    dense = (
        changes.where(F.col("density") > density_min)
        .select(F.col("road"), F.col("lane"), F.col("km_ref").alias("nb_km_ref"),
                F.date_trunc("minute", F.col("ts")).alias("minute"))
        .distinct()
    )
    hits = (
        probes.join(dense, on=["road", "lane", "nb_km_ref", "minute"], how="inner")
        .groupBy("road", "lane", "km_ref", "ts")
        .agg(F.bool_or(F.col("side") == "next").alias("downstream_dense"),
             F.bool_or(F.col("side") == "prev").alias("upstream_dense"))
    )
    out = q.join(hits, on=["road", "lane", "km_ref", "ts"], how="left")
    return out.select(
        *[c for c in queues.columns],
        "prev_km_ref", "next_km_ref",
        F.coalesce("downstream_dense", F.lit(False)).alias("downstream_dense"),
        F.coalesce("upstream_dense", F.lit(False)).alias("upstream_dense"),
        (F.coalesce("downstream_dense", F.lit(False)) | F.coalesce("upstream_dense", F.lit(False))).alias("confirmed"),
    )


def detector_hourly_profile(points: DataFrame) -> DataFrame:
    """Mean flow, speed and density per detector and hour of day.

    Input: fundamental-diagram points.  Readings with NULL density (zero
    speed) count for flow and speed but not for density.  A plain
    ``groupBy`` with map-side partial aggregation: the output has at most
    24 rows per detector, whatever the number of days covered.
    """
    return points.groupBy("road", "km_ref", "lane", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("flow_in").alias("mean_flow"),
        F.avg("average_speed").alias("mean_speed"),
        F.avg("density").alias("mean_density"),
    )


def detector_capacity(points: DataFrame) -> DataFrame:
    """Largest flow of every detector, and the smallest density at which it was reached.

    Input: fundamental-diagram points.  One aggregate with map-side combine.
    """
    best = F.max(F.struct("flow_in", (-F.col("density")).alias("sparse")))
    return points.where(F.col("lane").isNotNull() & F.col("density").isNotNull()).groupBy(*DETECTOR_KEY).agg(
        best["flow_in"].alias("max_flow"), (-best["sparse"]).alias("density_at_max"))


def lane_changes(valid: DataFrame) -> DataFrame:
    """Neighbouring sites of a road whose lanes differ, with the lanes that end and begin between them.

    A site's lanes are those that ever report there.  Readings are first
    reduced to distinct lanes, so the window sees one row per site.
    """
    sites = valid.where(F.col("lane").isNotNull()).select(*DETECTOR_KEY).distinct().groupBy("road", "km_ref").agg(
        F.array_sort(F.collect_list("lane")).alias("here"))
    along = Window.partitionBy("road").orderBy("km_ref")
    pairs = sites.select("*", F.lead("km_ref").over(along).alias("next_km_ref"), F.lead("here").over(along).alias("there"))
    return pairs.where(F.col("here") != F.col("there")).select(
        "road", "km_ref", "next_km_ref", F.size("here").alias("lanes"), F.size("there").alias("next_lanes"),
        F.array_except("here", "there").alias("ended"), F.array_except("there", "here").alias("begun"))


def site_speeds(valid: DataFrame) -> DataFrame:
    """Mean speed of every site and minute over all lanes, weighted by flow; repeated readings count once."""
    moving = valid.where(F.col("ts").isNotNull() & (F.col("flow_in") > 0) & (F.col("average_speed") > 0)).distinct()
    vehicles = F.sum(F.col("flow_in").cast("long"))
    return moving.groupBy("road", "km_ref", F.date_trunc("minute", "ts").alias("minute")).agg(
        (F.sum(F.col("flow_in").cast("long") * F.col("average_speed")) / vehicles).alias("speed"))


def travel_times(valid: DataFrame) -> DataFrame:
    """Time of the drive along a road in every minute, from the speeds measured at its sites.

    Between two neighbouring sites with a speed, the mean of both counts.
    The window holds one minute's sites, so it stays small on any road.
    """
    along = Window.partitionBy("road", "minute").orderBy("km_ref")
    legs = site_speeds(valid).select("*", F.lag("km_ref").over(along).alias("from_km"), F.lag("speed").over(along).alias("from_speed"))
    metres = (F.col("km_ref") - F.col("from_km")).cast("double")
    seconds = metres / ((F.col("speed") + F.col("from_speed")) / 2 / 3.6)
    return legs.groupBy("road", "minute").agg(
        F.min("km_ref").alias("from_km_ref"), F.max("km_ref").alias("to_km_ref"),
        F.count(F.lit(1)).cast("int").alias("sites"), F.sum(seconds).alias("travel_seconds")).where(F.col("sites") > 1)
