"""Late merges into a stored table: repeated, out of order, and two at once."""

import datetime
import os
from collections import Counter

import pytest

from ridgeline.plans import traffic
from ridgeline.sources.late_lines import merge_late_readings, parse_reading_lines, read_reading_lines
from ridgeline.sources.readings import READINGS_SCHEMA, read_readings
from ridgeline.sources.versioned import TABLE_SCHEMA, VersionedReadings, current_readings

DAY = datetime.datetime(2016, 6, 6, 5)


def reading(day, minute, site, flow, *delivery):
    ts = None if day is None else DAY + datetime.timedelta(days=day, minutes=minute)
    return (ts, site, 49, 1, flow, 60, 0, 3, 0, 0, 0, "MCS", *delivery)


@pytest.fixture
def table(spark, tmp_path):
    rows = [reading(0, 0, "E4N 1,000", 1), reading(0, 0, "E4N 1,000", 1), reading(0, 1, "E4N 1,000", 2),
            reading(1, 0, "E4N 1,000", 3), reading(2, 0, None, 4), reading(None, 0, "E4N 1,000", 5)]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(str(tmp_path / "original"))
    made = VersionedReadings(spark, str(tmp_path / "table"))
    made.begin(str(tmp_path / "original"))
    return made


def flows(table):
    return sorted(r.flow_in for r in current_readings(table).collect())


def late(spark, *rows):
    return spark.createDataFrame(rows, TABLE_SCHEMA)


def test_merging_again_or_an_older_batch_changes_nothing(spark, table):
    assert flows(table) == [1, 1, 2, 3, 4, 5]
    first = late(spark, reading(0, 0, "E4N 1,000", 10, 1, 1), reading(2, 0, None, 40, 1, 2), reading(None, 0, None, 50, 1, 3))
    second = late(spark, reading(0, 0, "E4N 1,000", 20, 2, 1), reading(0, 0, "E4N 1,000", 21, 2, 2), reading(3, 0, "E4N 2,000", 60, 2, 3))
    assert table.merge(first) == 1 and flows(table) == [2, 3, 4, 5, 10, 40, 50]
    assert table.merge(second) == 2 and flows(table) == [2, 3, 4, 5, 21, 40, 50, 60]
    for batch in (first, second, first.unionByName(second)):
        assert table.merge(batch) == 2
    assert flows(table) == [2, 3, 4, 5, 21, 40, 50, 60]
    assert sorted(r.flow_in for r in current_readings(table).collect() if r.ts and r.ts.day == 7) == [3]


def test_only_touched_dates_are_written(spark, table):
    table.merge(late(spark, reading(1, 0, "E4N 1,000", 30, 1, 1)))
    folders = [name for name in os.listdir(table.root) if name.startswith("dates-")]
    assert [sorted(n for n in os.listdir(os.path.join(table.root, f)) if n.startswith("date=")) for f in folders] == [["date=2016-06-07"]]


def test_the_second_of_two_merges_from_one_version_fails(spark, table):
    base = table.version()
    table.merge(late(spark, reading(0, 0, "E4N 1,000", 10, 1, 1)), base)
    with pytest.raises(RuntimeError, match="newest version"):
        table.merge(late(spark, reading(1, 0, "E4N 1,000", 30, 2, 1)), base)
    assert flows(table) == [2, 3, 4, 5, 10]
    table.merge(late(spark, reading(1, 0, "E4N 1,000", 30, 2, 1)))
    assert flows(table) == [2, 4, 5, 10, 30]


def test_a_date_may_lose_all_readings(spark, table):
    table.replace_dates(late(spark, reading(0, 0, "E4N 1,000", 10, None, None)), ["2016-06-06", "2016-06-07"], 0)
    assert flows(table) == [4, 5, 10]


def test_the_job_equals_one_merge_and_can_run_again(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    want = Counter(merge_late_readings(
        read_readings(spark, os.path.join(tables, "readings.parquet")),
        parse_reading_lines(read_reading_lines(spark, os.path.join(tables, "reading_lines.parquet")))).collect())
    for _ in range(2):
        assert Counter(traffic.merge_late_readings(spark, tables, str(tmp_path / "out")).collect()) == want
    assert VersionedReadings(spark, str(tmp_path / "out" / "readings")).version() == 1
