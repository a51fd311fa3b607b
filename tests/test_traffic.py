import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridgeline.operators import traffic
from ridgeline.sources import readings

VALID = "ts timestamp_ntz, road string, km_ref int, lane smallint, flow_in smallint, average_speed smallint"


def _valid(spark, rows):
    return spark.createDataFrame(rows, VALID)


def _ts(s):
    import datetime

    return datetime.datetime.fromisoformat(s)


def test_queue_end_cases(spark):
    # (flow, speed) pairs give densities flow * 60 / speed.
    rows = [
        (_ts("2016-06-06 05:00:00"), "E4N", 1000, 1, 10, 60),   # 10
        (_ts("2016-06-06 05:01:00"), "E4N", 1000, 1, 31, 60),   # 31 after 10: queue end
        (_ts("2016-06-06 05:00:00"), "E4N", 2000, 1, 5, 60),    # 5
        (_ts("2016-06-06 05:01:00"), "E4N", 2000, 1, 30, 60),   # 30 is not > 30
        (_ts("2016-06-06 05:00:00"), "E4N", 3000, 1, 11, 60),   # 11
        (_ts("2016-06-06 05:01:00"), "E4N", 3000, 1, 31, 60),   # jump of 20 is not > 20
        (_ts("2016-06-06 05:00:00"), "E4N", 4000, 1, 10, 60),   # 10
        (_ts("2016-06-06 05:02:00"), "E4N", 4000, 1, 60, 60),   # 120 s apart
    ]
    ends = traffic.queue_ends(traffic.density_changes(_valid(spark, rows))).collect()
    assert [(r.km_ref, r.density, r.density_diff, r.time_diff) for r in ends] == [(1000, 31.0, 21.0, 60)]


def test_previous_row_equals_plain_lag(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        det = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)      # one detector holds most rows
        day = rnd.randint(1, 9)
        ts = _ts(f"2016-06-0{day} {rnd.randint(0, 23):02d}:{rnd.randint(0, 59):02d}:00")
        rows.append((ts, "E4N", det, 1, rnd.choice([None, 1, 2, 3]), rnd.randint(0, 3)))
    df = _valid(spark, rows)
    got = traffic.density_changes(df)
    base = traffic.with_density(df).withColumn("_s", F.unix_timestamp("ts"))
    w = Window.partitionBy("road", "km_ref", "lane").orderBy("ts", "flow_in", "average_speed")
    want = base.select("ts", "road", "km_ref", "lane", "flow_in", "average_speed", "density",
                       (F.col("density") - F.lag("density").over(w)).alias("density_diff"),
                       (F.col("_s") - F.lag("_s").over(w)).alias("time_diff"))
    assert Counter(got.collect()) == Counter(want.collect())


def test_locate_and_unlocated(spark):
    queues = spark.createDataFrame(
        [(_ts("2016-06-06 05:01:00"), "E4N", 26050, 1, 40.0, 25.0),
         (_ts("2016-06-06 05:01:00"), "E4N", 26500, 1, 40.0, 25.0)],
        "ts timestamp_ntz, road string, km_ref int, lane smallint, density double, density_diff double")
    dets = spark.createDataFrame(
        [(59.1, 18.1, 1, "E4N 26,050", 1), (59.2, 18.2, 1, "E4N 26,050", 1), (59.3, 18.3, 2, "E4N 26.500", 1)],
        "y double, x double, detector_id smallint, mcs_ds_refer string, lane_id smallint")
    assert traffic.locate_queues(queues, dets).count() == 2
    assert [r.km_ref for r in traffic.unlocated_queue_ends(queues, dets).collect()] == [26500]


def test_queue_frames(spark):
    located = spark.createDataFrame(
        [(_ts("2016-06-06 05:01:00"), "E4N", 26050, 1, 40.0, 25.0, 1, 59.0, 18.0),
         (_ts("2016-06-06 05:01:00.500"), "E4N", 26050, 1, 40.0, 25.0, 1, 59.0, 18.0)],
        "ts timestamp_ntz, road string, km_ref int, lane smallint, density double, density_diff double, "
        "detector_id smallint, y double, x double")
    frames = traffic.queue_map_frames(located, "2016-06-06 05:00:00", "2016-06-06 06:00:00").orderBy("frame_ts").collect()
    assert [(r.frame_ts.minute, r.age, r.color) for r in frames] == [(3, 2, "#b0c4de"), (4, 3, "#e0ffff")]
    assert frames[0].ring == [[18.0, 59.0], [18.0005, 59.0005], [17.9995, 59.0005], [18.0, 59.0]]
    every = traffic.queue_map_frames(located, trail=5).orderBy("frame_ts").collect()
    assert [(r.frame_ts.minute, r.age) for r in every] == [(1 + age, age) for age in range(6)]
    assert every[5].color == "#e0ffff"
    later = located.withColumn("ts", F.col("ts") + F.expr("INTERVAL 11 YEARS"))
    assert traffic.queue_map_frames(later).count() == 4


def test_speed_histogram(spark):
    def hist(values):
        df = spark.createDataFrame([(v,) for v in values], "average_speed smallint")
        return [(r.bucket, r.frequency) for r in traffic.speed_histogram(df).orderBy("bucket").collect()]

    assert [f for _, f in hist([0, 1, 5, 10])] == [1, 1, 0, 0, 0, 1, 0, 0, 0, 1]
    assert hist([5, 5, None]) == [(0, 2)]
    assert hist([None]) == []


def test_detector_topology(spark):
    dets = spark.createDataFrame(
        [(1, "E4N 1,000", 1), (2, "E4N 2,000", 1), (3, "E4N 3,000", 1), (4, "E4N 2,000", 2), (5, "bad", 1)],
        "detector_id smallint, mcs_ds_refer string, lane_id smallint").withColumn("y", F.lit(0.0)).withColumn("x", F.lit(0.0))
    out = {(r.lane, r.km_ref): (r.prev_km_ref, r.next_km_ref) for r in traffic.detector_topology(dets).collect()}
    assert out == {(1, 1000): (None, 2000), (1, 2000): (1000, 3000), (1, 3000): (2000, None), (2, 2000): (None, None)}


def test_run_sql_and_counts(spark):
    from ridgeline.operators.stats import row_count
    from ridgeline.sources.sql import run_sql

    songs = spark.createDataFrame([(1998.0,), (1999.0,), (2000.0,), (2001.0,)], "year double")
    n = run_sql(spark, "SELECT count(*) AS n FROM songs WHERE year > 1998 AND year <= 2000", songs=songs).first().n
    assert n == 2
    assert row_count(songs).first().rows == 4


def test_flow_csv_round_trip(spark, tmp_path):
    from ridgeline.sources.readings import read_flow_csv

    # Made-up export lines: padded fields, a bad number, milliseconds.
    text = ("2016-06-06 05:00:00.900; E4N 26,050 ;49;1;20;40;0;3;0;0;0;MCS-3.1\n"
            "2016-06-06 05:01:00.000;E4N 26,050;49;1;x;40;0;3;0;0;0;MCS-3.1\n")
    (tmp_path / "flow.csv").write_text(text)
    rows = read_flow_csv(spark, str(tmp_path)).orderBy("ts").collect()
    assert rows[0].ds_reference == "E4N 26,050" and rows[0].flow_in == 20 and rows[0].ts.microsecond == 900000
    assert rows[1].flow_in is None and rows[1].status == 3


def test_confirmed_queues(spark):
    topo_rows = [(1, "E4N 1,000", 1), (2, "E4N 2,000", 1), (3, "E4N 3,000", 1)]
    dets = spark.createDataFrame(topo_rows, "detector_id smallint, mcs_ds_refer string, lane_id smallint") \
        .withColumn("y", F.lit(59.0)).withColumn("x", F.lit(18.0))
    topology = traffic.detector_topology(dets)
    cols = "ts timestamp_ntz, road string, km_ref int, lane smallint, flow_in smallint, " \
           "average_speed smallint, density double, density_diff double, time_diff bigint"
    queues = spark.createDataFrame(
        [(_ts("2016-06-06 05:01:00"), "E4N", 1000, 1, 40, 60, 40.0, 25.0, 60),
         (_ts("2016-06-06 05:01:00"), "E4N", 3000, 1, 40, 60, 40.0, 25.0, 60)], cols)
    changes = spark.createDataFrame(
        [(_ts("2016-06-06 05:03:00"), "E4N", 2000, 1, 40, 60, 40.0, 0.0, 60),      # dense, 2 min later
         (_ts("2016-06-06 05:30:00"), "E4N", 2000, 1, 40, 60, 40.0, 0.0, 60)], cols)  # too late
    out = {r.km_ref: (r.downstream_dense, r.upstream_dense, r.confirmed)
           for r in traffic.confirmed_queues(queues, changes, topology).collect()}
    assert out == {1000: (True, False, True), 3000: (False, True, True)}


def test_geojson_collections(spark):
    import json

    from ridgeline.operators import markers

    dets = spark.createDataFrame([(1, "E4N 1,000", 1, 59.0, 18.0), (2, "E4N 2,000", 1, 59.1, 18.1)],
                                 "detector_id smallint, mcs_ds_refer string, lane_id smallint, y double, x double")
    marks = markers.detector_markers(dets)
    assert markers.validate_markers(marks).first().all_valid
    located = spark.createDataFrame(
        [(_ts("2016-06-06 05:01:00"), "E4N", 1000, 1, 40.0, 25.0, 1, 59.0, 18.0)],
        "ts timestamp_ntz, road string, km_ref int, lane smallint, density double, density_diff double, "
        "detector_id smallint, y double, x double")
    frames = traffic.queue_map_frames(located, "2016-06-06 05:00:00", "2016-06-06 05:10:00")
    out = markers.geojson_collections(marks, frames).collect()
    layers = {}
    for r in out:
        doc = json.loads(r.geojson)
        assert doc["type"] == "FeatureCollection" and len(doc["features"]) == r.features
        assert all(f["geometry"]["type"] == "MultiPolygon" for f in doc["features"])
        layers.setdefault(r.layer, 0)
        layers[r.layer] += 1
    assert layers == {"detectors": 1, "queues": 2}     # frames 05:03 and 05:04 (ages 2 and 3)


def test_capacity_lane_changes_and_travel_times(spark):
    at = _ts("2016-06-06 05:00:00")
    rows = [(at, "E4N", 1000, 1, 30, 90), (at, "E4N", 1000, 1, 30, 60), (at, "E4N", 1000, 1, 20, 10)]
    best = traffic.detector_capacity(traffic.fundamental_diagram(_valid(spark, rows))).first()
    assert (best.max_flow, best.density_at_max) == (30, 20.0)
    lanes = [(at, "E4N", km, lane, 10, speed) for km, speed, count in ((1000, 50, 3), (2000, 70, 2), (3000, 70, 2)) for lane in range(1, count + 1)]
    change = traffic.lane_changes(_valid(spark, lanes)).collect()
    assert [tuple(r) for r in change] == [("E4N", 1000, 2000, 3, 2, [3], [])]
    # Sites 1,000 m apart with speeds 50 and 70 take 60 seconds; the second leg is driven at 70.
    drive = traffic.travel_times(_valid(spark, lanes + lanes[:2])).first()
    assert drive.sites == 3 and abs(drive.travel_seconds - 60 - 3600 / 70) < 1e-9


def test_stored_readings_of_a_date_come_from_one_task(spark, tmp_path):
    # Every partition holds readings of all thirty dates.
    cleaned = spark.range(0, 240, 1, 4).select(F.expr("timestamp_ntz'2021-05-01' + make_dt_interval(cast(id % 30 as int))").alias("ts"), "id")
    path = str(tmp_path / "store")
    assert readings.write_flow_parquet(cleaned, path) == 240
    stored = spark.read.parquet(path)
    assert {r.id for r in stored.collect()} == set(range(240)) and len(stored.inputFiles()) == 30


def test_a_write_by_date_keeps_all_rows_with_few_open_folders(spark, tmp_path):
    import datetime

    from pyspark.sql import functions as F

    from ridgeline.operators import partitioning

    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    start = datetime.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(i, start + datetime.timedelta(days=i % 7)) for i in range(700)], "i int, ts timestamp_ntz")
    with partitioning.open_folders(spark, 3):
        assert spark.conf.get(name) == "3"
        rows.coalesce(1).withColumn("date", F.to_date("ts")).write.partitionBy("date").parquet(str(tmp_path / "few"))
    assert spark.conf.get(name) == before
    back = spark.read.parquet(str(tmp_path / "few"))
    assert sorted((r.i, r.date) for r in back.collect()) == [(i, (start + datetime.timedelta(days=i % 7)).date()) for i in range(700)]
