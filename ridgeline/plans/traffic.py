"""Traffic jobs over the ``readings`` and ``detectors`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import corrections, episodes, markers, traffic
from ridgeline.operators.partitioning import spread
from ridgeline.session import table_path, work_path
from ridgeline.sources import detectors as det_src
from ridgeline.sources import readings as rd_src


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(rd_src.read_readings(spark, table_path(tables_dir, "readings")))


def _detectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det_src.read_detectors(spark, table_path(tables_dir, "detectors"))


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings with parsed site struct and lane; also stored as Parquet.

    The cleaned rows are written to a fresh folder of the shared work area
    (the write fails rather than overwrite) and returned from that store.
    """
    cleaned = rd_src.clean_readings(_readings(spark, tables_dir))
    path = work_path(spark, "clean-readings")
    rd_src.write_flow_parquet(cleaned, path)
    return spark.read.parquet(path).drop("date")


def valid_readings(spark: SparkSession, tables_dir: str, road: str = "E4N",
                   status: int = 3) -> DataFrame:
    return traffic.valid_readings(_readings(spark, tables_dir), road, status)


def density_changes(spark: SparkSession, tables_dir: str, road: str = "E4N",
                    status: int = 3) -> DataFrame:
    return traffic.density_changes(valid_readings(spark, tables_dir, road, status))


def queue_ends(spark: SparkSession, tables_dir: str, road: str = "E4N", status: int = 3,
               density_min: float = 30.0, jump_min: float = 20.0, gap_s: int = 60) -> DataFrame:
    """Where and when queues formed on a road: the flagship job."""
    return traffic.queue_ends(density_changes(spark, tables_dir, road, status),
                              density_min, jump_min, gap_s)


def queue_episodes(spark: SparkSession, tables_dir: str, road: str = "E4N", gap_s: int = 180) -> DataFrame:
    """When each detector saw queues: its queue ends grouped into episodes."""
    return episodes.queue_episodes(queue_ends(spark, tables_dir, road), gap_s)


def queue_jams(spark: SparkSession, tables_dir: str, road: str = "E4N", within_s: int = 300) -> DataFrame:
    """Where jams began, how far they spread over neighbouring detectors, and how long they lasted."""
    return episodes.queue_jams(queue_episodes(spark, tables_dir, road), detector_topology(spark, tables_dir), within_s)


def queue_end_corrections(spark: SparkSession, tables_dir: str, road: str = "E4N") -> DataFrame:
    """Reported queue ends that late readings add, remove or change."""
    from ridgeline.sources import late_lines

    lines = late_lines.read_reading_lines(spark, table_path(tables_dir, "reading_lines"))
    return corrections.queue_end_corrections(_readings(spark, tables_dir), late_lines.parse_reading_lines(lines), road)


def locate_queues(spark: SparkSession, tables_dir: str, road: str = "E4N") -> DataFrame:
    return traffic.locate_queues(queue_ends(spark, tables_dir, road), _detectors(spark, tables_dir))


def unlocated_queue_ends(spark: SparkSession, tables_dir: str, road: str = "E4N") -> DataFrame:
    return traffic.unlocated_queue_ends(queue_ends(spark, tables_dir, road),
                                        _detectors(spark, tables_dir))


def queue_map_frames(spark: SparkSession, tables_dir: str,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Animation frames of all located queue ends, or of those between ``start`` and ``end``."""
    return traffic.queue_map_frames(locate_queues(spark, tables_dir), start, end)


def queue_snapshot(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Located queue ends at ``at``; by default the busiest instant.

    The default instant is the one with the most located queue ends, the
    earliest on a tie, found by one aggregate.
    """
    located = locate_queues(spark, tables_dir)
    if at is None:
        top = (located.groupBy("ts").count()
               .orderBy(F.col("count").desc(), F.col("ts").asc()).first())
        if top is None:
            return located.limit(0)
        at = top["ts"].strftime("%Y-%m-%d %H:%M:%S.%f")
    return traffic.queue_snapshot(located, at)


def speed_histogram(spark: SparkSession, tables_dir: str, road: str = "E4N",
                    buckets: int = 10) -> DataFrame:
    return traffic.speed_histogram(valid_readings(spark, tables_dir, road), buckets)


def fundamental_diagram(spark: SparkSession, tables_dir: str, road: str = "E4N") -> DataFrame:
    return traffic.fundamental_diagram(valid_readings(spark, tables_dir, road))


def detector_series(spark: SparkSession, tables_dir: str, km_ref: int = 44130,
                    road: str = "E4N", lane: int = 1) -> DataFrame:
    return traffic.detector_series(fundamental_diagram(spark, tables_dir, road), km_ref, road, lane)


def load_detectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det_src.load_detectors(_detectors(spark, tables_dir))


def detector_topology(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.detector_topology(_detectors(spark, tables_dir))


def confirmed_queues(spark: SparkSession, tables_dir: str, road: str = "E4N") -> DataFrame:
    changes = density_changes(spark, tables_dir, road)
    return traffic.confirmed_queues(traffic.queue_ends(changes), changes,
                                    detector_topology(spark, tables_dir))


def detector_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markers.detector_markers(_detectors(spark, tables_dir))


def validate_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markers.validate_markers(detector_markers(spark, tables_dir))


def map_geojson_export(spark: SparkSession, tables_dir: str,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """GeoJSON collections: one of detector markers, one per animation frame."""
    return markers.geojson_collections(
        detector_markers(spark, tables_dir), queue_map_frames(spark, tables_dir, start, end))


def flow_parquet_roundtrip(spark: SparkSession, tables_dir: str, road: str = "E4N",
                           status: int = 3) -> DataFrame:
    """Store all cleaned readings by date, then read back one road's normal readings."""
    cleaned = rd_src.clean_readings(_readings(spark, tables_dir))
    path = work_path(spark, "flow-parquet")
    written = rd_src.write_flow_parquet(cleaned, path)
    stored = rd_src.stored_row_count(spark, path)
    if stored != written:
        raise RuntimeError(f"flow store holds {stored} rows, {written} were written")
    return rd_src.read_flow_parquet(spark, path, road, status)


def ingest_reading_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse the late lines, append good ones to a typed table, quarantine the rest.

    The tables ``readings`` and ``quarantine`` go to the folder ``out``, by
    default a fresh one in the shared work area.
    """
    from ridgeline.sources import late_lines

    lines = late_lines.read_reading_lines(spark, table_path(tables_dir, "reading_lines"))
    root = out or work_path(spark, "late-readings")
    late_lines.ingest_reading_lines(lines, f"{root}/readings", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/readings")


def merge_late_readings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge the late lines into the readings and return the newest version.

    ``out`` holds the versioned table (``readings``), the typed late rows
    (``late``) and the lines that do not parse (``quarantine``); by default it
    is a fresh folder in the shared work area.  Running the job again on the
    same ``out`` continues from its newest version.
    """
    from ridgeline.sources import late_lines, versioned

    lines = late_lines.read_reading_lines(spark, table_path(tables_dir, "reading_lines"))
    root = out or work_path(spark, "merged-readings")
    late = late_lines.ingest_reading_lines(lines, f"{root}/late", f"{root}/quarantine")
    table = versioned.VersionedReadings(spark, f"{root}/readings")
    if table.version() < 0:
        table.begin(table_path(tables_dir, "readings"))
    table.merge(late)
    return versioned.current_readings(table)


def detector_hourly_profile(spark: SparkSession, tables_dir: str, road: str = "E4N") -> DataFrame:
    """Typical daily pattern of every detector: means per hour of day."""
    return traffic.detector_hourly_profile(fundamental_diagram(spark, tables_dir, road))


def detector_capacity(spark: SparkSession, tables_dir: str, road: str = "E4N") -> DataFrame:
    """Maximum flow of every detector and its density there, to choose thresholds for queue detection."""
    return traffic.detector_capacity(fundamental_diagram(spark, tables_dir, road))


def lane_changes(spark: SparkSession, tables_dir: str, road: str = "E4N") -> DataFrame:
    """Where lanes begin or end between neighbouring sites of a road."""
    return traffic.lane_changes(valid_readings(spark, tables_dir, road))


def travel_times(spark: SparkSession, tables_dir: str, road: str = "E4N") -> DataFrame:
    """How long the drive along a road takes in every minute."""
    return traffic.travel_times(valid_readings(spark, tables_dir, road))
