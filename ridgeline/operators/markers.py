"""Map markers for detectors and queue frames, and their GeoJSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.geo import ring_is_valid, triangle_ring

# Style of a detector marker on the map.
DETECTOR_MARKER_SIZE = 0.000001
DETECTOR_COLOR = "#0000cd"
DETECTOR_FILL_OPACITY = 1.0
DETECTOR_WEIGHT = 6


def detector_markers(detectors: DataFrame) -> DataFrame:
    """One styled triangle marker per metadata row, with a validity flag."""
    ring = triangle_ring(F.col("x"), F.col("y"), DETECTOR_MARKER_SIZE)
    return detectors.select(
        "detector_id", "mcs_ds_refer", "lane_id",
        ring.alias("ring"),
        F.lit(DETECTOR_COLOR).alias("color"),
        F.lit(DETECTOR_COLOR).alias("fill_color"),
        F.lit(DETECTOR_FILL_OPACITY).alias("fill_opacity"),
        F.lit(DETECTOR_WEIGHT).alias("weight"),
    ).withColumn("valid", ring_is_valid(F.col("ring")))


def validate_markers(marker_rows: DataFrame) -> DataFrame:
    """One row: number of markers, number invalid, and whether all are valid."""
    return marker_rows.agg(
        F.count(F.lit(1)).alias("markers"),
        F.count_if(~F.col("valid")).alias("invalid"),
    ).select("markers", "invalid", (F.col("invalid") == 0).alias("all_valid"))


def _feature(ring, props) -> F.Column:
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("MultiPolygon").alias("type"),
                 F.array(F.array(ring)).alias("coordinates")).alias("geometry"),
        props.alias("properties"),
    )


def geojson_collections(marker_rows: DataFrame, frames: DataFrame) -> DataFrame:
    """GeoJSON ``FeatureCollection`` text per map layer.

    Rows: ``layer`` ('detectors' or 'queues'), ``frame_ts`` (NULL for the
    detector layer), ``features`` (count) and ``geojson``.  A collection
    gathers the markers of one frame, which is bounded by the number of
    detectors times four ages; the detector layer is bounded by the network.
    """
    det = marker_rows.select(_feature(F.col("ring"), F.struct(
        F.col("detector_id"), F.col("color"), F.col("fill_color"),
        F.col("fill_opacity").alias("fillOpacity"), F.col("weight"))).alias("f"))
    det_fc = det.agg(F.collect_list("f").alias("fs")).select(
        F.lit("detectors").alias("layer"), F.lit(None).cast("timestamp_ntz").alias("frame_ts"), "fs")
    q = frames.select("frame_ts", _feature(F.col("ring"), F.struct(
        F.col("detector_id"), F.col("age"), F.col("density"), F.col("color"),
        F.col("opacity"), F.col("weight"))).alias("f"))
    q_fc = q.groupBy("frame_ts").agg(F.collect_list("f").alias("fs")).select(
        F.lit("queues").alias("layer"), "frame_ts", "fs")
    def as_text(fc: DataFrame) -> DataFrame:
        return fc.select(
            "layer", "frame_ts", F.size("fs").cast("bigint").alias("features"),
            F.to_json(F.struct(F.lit("FeatureCollection").alias("type"),
                               F.col("fs").alias("features"))).alias("geojson"),
        )

    return as_text(det_fc).unionByName(as_text(q_fc))


def write_geojson(collections: DataFrame, path: str) -> None:
    """Write each collection as one line of GeoJSON text, by layer."""
    collections.select("layer", "geojson").write.mode("errorifexists").partitionBy("layer").text(path)
