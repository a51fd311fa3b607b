"""Episodes, jams and corrections of queue ends on hand-worked rows."""

import datetime
import random
from collections import Counter

import pytest

from ridgeline.operators import episodes, traffic
from ridgeline.operators.corrections import compare_queue_ends, queue_end_corrections
from ridgeline.operators.groups import connected_groups
from ridgeline.sources.late_lines import merge_late_readings
from ridgeline.sources.readings import READINGS_SCHEMA

MIDNIGHT = datetime.datetime(2016, 6, 7)
TOPOLOGY = "road string, lane smallint, km_ref int, prev_km_ref int, next_km_ref int"


def ends(spark, rows):
    """Queue ends from (km_ref, seconds after midnight, density)."""
    return spark.createDataFrame([(MIDNIGHT + datetime.timedelta(seconds=s), "E4N", km, 1, float(d)) for km, s, d in rows],
                                 "ts timestamp_ntz, road string, km_ref int, lane smallint, density double")


def seconds(ts):
    return (ts - MIDNIGHT).total_seconds()


def test_episodes_join_up_to_the_gap_and_across_midnight(spark):
    rows = [(1, -400, 40), (1, -220.5, 35), (1, -60, 50), (1, 119.9, 31), (1, 300, 33), (2, 0, 60), (2, 181, 61)]
    got = sorted((r.km_ref, seconds(r.start_ts), seconds(r.end_ts), r.queue_ends, r.peak_density)
                 for r in episodes.queue_episodes(ends(spark, rows)).collect())
    # 119.9 to 300 are 181 whole seconds; -220.5 counts as -221, which is 179 after -400.
    assert got == [(1, -400, 119.9, 4, 50), (1, 300, 300, 1, 33), (2, 0, 0, 1, 60), (2, 181, 181, 1, 61)]


def test_an_episode_may_last_for_days(spark):
    rows = [(1, s, 40) for s in range(-600, 3 * 86400, 180)] + [(2, s, 40) for s in range(-600, 86400, 40000)]
    got = episodes.queue_episodes(ends(spark, rows)).collect()
    assert sorted((r.km_ref, r.queue_ends) for r in got) == [(1, 1444), (2, 1), (2, 1), (2, 1)]


def test_connected_groups_of_chains_stars_and_pairs(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 440)] + [(7, 3), (3, 7), (9, 9)]
    links = [p if rng.random() < 0.5 else p[::-1] for p in links]
    rng.shuffle(links)
    groups = {r.node: r.group for r in connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert groups == {**{i: 100 for i in range(100, 161)}, **{i: 400 for i in [*range(400, 440), 500]}, 3: 3, 7: 3}
    assert connected_groups(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_a_chain_of_episodes_is_one_jam(spark):
    # Detector 3 is missing from the road network, so it has no neighbours.
    topology = spark.createDataFrame([("E4N", 1, 1, None, 2), ("E4N", 1, 2, 1, 4), ("E4N", 1, 4, 2, 5), ("E4N", 1, 5, 4, None)], TOPOLOGY)
    rows = [(1, 0, 40), (2, 300, 45), (4, 600, 90), (5, 901, 41), (1, 1500, 42), (3, 0, 50), (5, 5000, 43), (5, 5100, 44), (4, 4700, 32)]
    found = episodes.queue_episodes(ends(spark, rows))
    got = sorted((r.start_km_ref, seconds(r.start_ts), seconds(r.end_ts), r.from_km_ref, r.to_km_ref, r.episodes, r.peak_density)
                 for r in episodes.queue_jams(found, topology).collect())
    assert got == [(1, 0, 600, 1, 4, 3, 90), (1, 1500, 1500, 1, 1, 1, 42), (3, 0, 0, 3, 3, 1, 50),
                   (4, 4700, 5100, 4, 5, 2, 44), (5, 901, 901, 5, 5, 1, 41)]


@pytest.mark.parametrize("seed", [1, 2])
def test_corrections_equal_a_full_recomputation(spark, seed):
    rng = random.Random(seed)

    def reading():
        at = MIDNIGHT + datetime.timedelta(minutes=rng.randrange(-40, 40), milliseconds=rng.choice([0, 0, 0, 30000, 990]))
        site = rng.choice(["E4N 1,000", "E4N 1,000", "E4N 1,0", "E4S 1,000", "unknown"])
        return (at, site, 49, 1, rng.choice([5, 10, 60, 70]), 60, 0, rng.choice([3, 3, 3, 3, 0]), 0, 0, 0, "MCS")

    readings = spark.createDataFrame([reading() for _ in range(220)], READINGS_SCHEMA)
    late_schema = "batch_id bigint, line_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READINGS_SCHEMA)
    late = spark.createDataFrame([(1, i, *reading()) for i in range(50)] + [(2, 1, None, *reading()[1:])], late_schema)
    before, after = (traffic.queue_ends(traffic.density_changes(traffic.valid_readings(r)))
                     for r in (readings, merge_late_readings(readings, late)))
    want = Counter(compare_queue_ends(before, after).collect())
    assert want and Counter(queue_end_corrections(readings, late).collect()) == want
    assert queue_end_corrections(readings, late.limit(0)).count() == 0
