from pyspark.sql import functions as F

from ridgeline.functions.sites import lane_from_code, parse_site
from ridgeline.functions.traffic import density, epoch_seconds


def test_site_parsing(spark):
    rows = [("E4S 61,036",), ("E4N 26,5",), ("E4N",), ("E4N 26.050",), ("E4N  26,050",), (None,),
            ("e4n 26,050",), ("E4N 26,050\n",), ("E4N 99999999,999",), ("E4N +3,-7",)]
    out = spark.createDataFrame(rows, "s string").select(parse_site(F.col("s")).alias("p")).collect()
    got = [None if r.p is None else (r.p.road, r.p.km_ref) for r in out]
    assert got == [("E4S", 61036), ("E4N", 26005), None, None, None, None, ("e4n", 26050), None, None,
                   ("E4N", 2993)]


def test_lane_and_density(spark):
    df = spark.createDataFrame([(49, 20, 40), (52, 20, 0), (None, None, None)],
                               "d smallint, f smallint, v smallint")
    out = df.select(lane_from_code(F.col("d")).alias("lane"),
                    density(F.col("f"), F.col("v")).alias("k")).collect()
    assert [(r.lane, r.k) for r in out] == [(1, 30.0), (4, None), (None, None)]


def test_epoch_seconds_cut_milliseconds(spark):
    df = spark.sql("SELECT timestamp_ntz'2016-06-06 05:00:00.900' AS a, timestamp_ntz'2016-06-06 05:01:00.100' AS b")
    row = df.select((epoch_seconds(F.col("b")) - epoch_seconds(F.col("a"))).alias("d")).first()
    assert row.d == 60


def test_epoch_seconds_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")
    try:
        # 02:30 does not exist in Stockholm on this day; wall-clock readings still differ by 60 s.
        df = spark.sql("SELECT timestamp_ntz'2016-03-27 02:30:00' AS a, timestamp_ntz'2016-03-27 02:31:00' AS b")
        row = df.select((epoch_seconds(F.col("b")) - epoch_seconds(F.col("a"))).alias("d"),
                        F.hour("a").alias("h")).first()
        assert row.d == 60 and row.h == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lane_code_too_small_gives_null(spark):
    from ridgeline.functions.sites import lane_from_code

    codes = spark.createDataFrame([(49,), (-32768,)], "code short")
    assert [r[0] for r in codes.select(lane_from_code(codes["code"])).collect()] == [1, None]
