"""Physical-plan properties of the traffic jobs."""

import os


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_queue_plan_pushes_filters_and_stays_in_the_jvm(spark, data_root):
    from ridgeline.plans import traffic

    df = traffic.queue_ends(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "EqualTo(status,3)" in plan                      # status filter reaches the Parquet scan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # The window shuffles by detector and day, never by detector alone.
    window_exchanges = [line for line in plan.splitlines()
                        if "Exchange hashpartitioning(road" in line and "_bucket" in line]
    assert window_exchanges
    assert "ReadSchema" in plan and "legend_group" not in plan   # unused columns are pruned


def test_stored_readings_read_pushes_nested_road(spark, data_root, tmp_path):
    from ridgeline.sources import readings

    raw = readings.read_readings(spark, os.path.join(data_root, "sf0.001", "readings.parquet"))
    path = str(tmp_path / "flow")
    readings.write_flow_parquet(readings.clean_readings(raw), path)
    plan = _plan(readings.read_flow_parquet(spark, path))
    assert "EqualTo(ds_reference.road,E4N)" in plan and "EqualTo(status,3)" in plan


def test_image_scores_do_not_shuffle_pixels(spark, data_root):
    from ridgeline.plans import images

    plan = _plan(images.class_accuracy(spark, os.path.join(data_root, "sf0.001")))
    assert "Exchange" in plan and "pixels" not in plan[:plan.rindex("Exchange")]
