import os

from ridgeline.sources.readings import READINGS_SCHEMA
from ridgeline.streaming.ingest import ingested_readings, quarantined_lines, start_line_ingest


def test_stream_ingest_restarts_without_repeats(spark, tmp_path):
    # Made-up late lines: one good, one with a trailing separator.
    good = "2016-06-06 05:00:00.000;E4N 1,000;49;1;10;60;0;3;0;0;0;MCS"
    lines = [(1, 1, good), (1, 2, good + ";"), (2, 1, good.replace("05:00", "05:01"))]
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    schema = "batch_id bigint, line_no int, line string"
    spark.createDataFrame(lines[:2], schema).write.parquet(os.path.join(src, "a"))
    start_line_ingest(spark, src, out, ckpt).awaitTermination()
    spark.createDataFrame(lines[2:], schema).write.parquet(os.path.join(src, "b"))
    start_line_ingest(spark, src, out, ckpt).awaitTermination()
    start_line_ingest(spark, src, out, ckpt).awaitTermination()      # nothing new
    assert sorted((r.batch_id, r.line_no) for r in ingested_readings(spark, out).collect()) == [(1, 1), (2, 1)]
    assert [(r.batch_id, r.line_no) for r in quarantined_lines(spark, out).collect()] == [(1, 2)]


def test_a_new_checkpoint_adds_to_the_output(spark, tmp_path):
    # Made-up late lines, one batch for each of two checkpoints.
    schema, out = "batch_id bigint, line_no int, line string", str(tmp_path / "out")
    for batch in (1, 2, 2):
        source = str(tmp_path / f"source-{batch}")
        if not os.path.exists(source):
            line = f"2016-06-06 05:0{batch}:00.000;E4N 1,000;49;1;10;60;0;3;0;0;0;MCS"
            spark.createDataFrame([(batch, 1, line)], schema).write.parquet(source + "/a")
        start_line_ingest(spark, source, out, str(tmp_path / f"checkpoint-{batch}")).awaitTermination()
    assert sorted(r.batch_id for r in ingested_readings(spark, out).collect()) == [1, 2]


def test_merge_keeps_latest_delivery(spark):
    from collections import Counter
    import datetime

    from ridgeline.sources.late_lines import merge_late_readings

    t1 = datetime.datetime(2016, 6, 6, 5, 0)
    t2 = datetime.datetime(2016, 6, 6, 5, 1)

    def reading(ts, site, flow):
        return (ts, site, 49, 1, flow, 60, 0, 3, 0, 0, 0, "MCS")

    stored = spark.createDataFrame([reading(t1, "E4N 1,000", 10), reading(t1, "E4N 1,000", 10),
                                    reading(t2, "E4N 1,000", 11), reading(t1, None, 12)], READINGS_SCHEMA)
    late_schema = "batch_id bigint, line_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                              for f in READINGS_SCHEMA.fields)
    late = spark.createDataFrame([(1, 1, *reading(t1, "E4N 1,000", 20)), (2, 5, *reading(t1, "E4N 1,000", 30)),
                                  (2, 6, *reading(t1, None, 40))], late_schema)
    merged = merge_late_readings(stored, late)
    flows = Counter((r.ts, r.ds_reference, r.flow_in) for r in merged.collect())
    assert flows == Counter({(t1, "E4N 1,000", 30): 1, (t2, "E4N 1,000", 11): 1, (t1, None, 12): 1, (t1, None, 40): 1})
