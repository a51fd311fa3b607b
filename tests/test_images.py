import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridgeline.functions.arrays import argmax_first, log_sum_exp
from ridgeline.operators import history, images as ops
from ridgeline.sources.images import rejected_images, valid_images


def test_argmax_and_logsumexp(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([0.0] * 10,), ([1000.0] + [0.0] * 9,)], "z array<double>")
    out = df.select(argmax_first(F.col("z")).alias("p"), log_sum_exp(F.col("z")).alias("l")).collect()
    assert out[0].p == 1
    assert out[1].l == pytest.approx(math.log(10))
    assert out[2].l - 1000.0 == pytest.approx(0.0)


def test_validation_and_one_hot(spark):
    good = [0.5] * 784
    rows = [(1, "train", 3, good), (1, "train", 3, good), (2, "test", 10, good), (3, "train", None, good),
            (4, "train", 1, good[:783]), (5, "train", 2, good[:783] + [float("nan")]), (6, "valid", 1, good)]
    df = spark.createDataFrame(rows, "image_id bigint, split string, label int, pixels array<float>")
    assert [r.image_id for r in valid_images(df).collect()] == [1]
    reasons = {r.image_id: r.reason for r in rejected_images(df).collect()}
    assert reasons == {2: "label", 3: "label", 4: "pixel_count", 5: "pixel_value", 6: "split"}
    hot = ops.one_hot_labels(valid_images(df)).first()
    assert hot.one_hot[3] == 1.0 and sum(hot.one_hot) == 1.0 and hot.decoded == 3
    grid = ops.reshape_images(valid_images(df)).first()
    assert len(grid.grid) == 28 and all(len(r) == 28 for r in grid.grid) and len(grid.flat) == 784


def test_history_summary_and_tail(spark):
    h = spark.createDataFrame([(0, "test", 0.5, 1.2), (100, "test", 0.9, 0.4), (200, "test", 0.8, 0.6),
                               (200, "batch", 1.0, 0.1)], "step int, split string, accuracy double, loss double")
    s = history.history_summary(h).first()
    assert (s.best_accuracy, s.lowest_loss, s.final_accuracy, s.final_loss) == (0.9, 0.4, 0.8, 0.6)
    assert [r.step for r in history.history_tail(h, skip=1, every=100).collect()] == [100, 200, 200]


@pytest.fixture(scope="module")
def blocks_of_light(spark):
    # Made-up, linearly separable images: class c lights up pixel block c.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(600):
        c = int(rng.integers(0, 10))
        px = rng.random(784) * 0.2
        px[c * 78:(c + 1) * 78] += 0.6
        rows.append((i, "train" if i % 5 else "test", c, [float(v) for v in np.clip(px, 0, 1)]))
    return spark.createDataFrame(rows, "image_id bigint, split string, label int, pixels array<float>").persist()


def test_minibatches_cover_each_row_once_and_ignore_partitioning(spark):
    rows = [(i, "train", i % 10, [0.0] * 784) for i in range(250)]
    df = spark.createDataFrame(rows, "image_id bigint, split string, label int, pixels array<float>")
    a = {r.image_id: (r.batch, r.position) for r in ops.assign_minibatches(df, size=100, seed=3).collect()}
    b = {r.image_id: (r.batch, r.position)
         for r in ops.assign_minibatches(df.repartition(7), size=100, seed=3).collect()}
    assert a == b and sorted(a) == list(range(250))
    sizes = {}
    for batch, pos in a.values():
        sizes[batch] = sizes.get(batch, 0) + 1
    assert sizes == {0: 100, 1: 100, 2: 50}
    assert sorted(a.values()) == [(bt, p) for bt in range(3) for p in range(sizes[bt])]
    other = {r.image_id: r.batch for r in ops.assign_minibatches(df, size=100, seed=3, epoch=1).collect()}
    assert other != {k: v[0] for k, v in a.items()}


def test_confusion_has_every_pair_of_classes(spark):
    rows = spark.createDataFrame([(0, 0), (0, 1), (0, 1), (2, 2)], "label int, predicted int")
    names = spark.createDataFrame([(0, "zero"), (1, "one"), (7, "seven")], "class_id int, name string")
    got = {(r.label, r.predicted): (r.label_name, r.predicted_name, r.n) for r in ops.class_confusion(rows, names, 3).collect()}
    assert len(got) == 9 and got[0, 1] == ("zero", "one", 2) and got[2, 2] == (None, None, 1) and got[1, 0] == ("one", "zero", 0)
