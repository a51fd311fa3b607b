import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ridgeline.functions import vectors
from ridgeline.models import features as feat
from ridgeline.models import regression as reg
from ridgeline.operators import songs as ops
from ridgeline.sources.songs import parse_songs


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, source string, line string")


def test_parse_and_profile(spark):
    lines = _lines(spark, [(1, "train", "1998,0.1,0.2,0.3"), (2, "train", "1999, 4.8E-01,0.2,0.3,9"),
                           (3, "train", "2000.0,0.1,0.2,0.3"), (4, "train", "2001,0.1,NA,0.3"),
                           (5, "train", ""), (6, "train", "2001,0.1,0.2")])
    songs = parse_songs(lines)
    assert sorted(r.line_id for r in songs.collect()) == [1, 2, 3]
    assert songs.where(F.col("line_id") == 2).first().feature1 == 0.48
    assert ops.filter_years(songs, 1998, 2000).count() == 2


def test_songs_per_year_zero_fill(spark):
    songs = spark.createDataFrame([(1, 2001.0), (2, 2001.0), (3, 2003.0), (4, 2003.5)], "line_id bigint, year double")
    got = [r.songs for r in ops.songs_per_year(songs).orderBy("year").collect()]
    assert got == [2, 0, 1, 0, 0, 0, 0, 0, 0, 0]


def test_tokenizer(spark):
    df = _lines(spark, [(1, "train", "1,,2E3,"), (2, "train", "")])
    out = {r.line_id: r.tokens for r in feat.tokenizer().transform(df).collect()}
    assert out == {1: ["1", "2e3"], 2: []}


def test_pipeline_label_and_save(spark, tmp_path):
    line = "2001,0.1,0.2,0.3," + ",".join(["0.5"] * 9)
    lines = _lines(spark, [(1, "train", line), (2, "score", "2001,0.1,,0.3," + ",".join(["0.5"] * 9))])
    model = feat.fit_song_features(lines, indices=(1, 2, 3))
    rows = model.transform(lines).collect()
    assert [(r.line_id, r.label, r.features) for r in rows] == [(1, 79.0, [0.1, 0.2, 0.3])]
    leak = feat.fit_song_features(lines, indices=(0, 1, 2)).transform(lines).first()
    assert leak.features == [2001.0, 0.1, 0.2]
    model.save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m")).transform(lines).collect()
    assert again == rows
    assert [r.line_id for r in feat.rejected_lines(lines).collect()] == [2]


def test_polynomial_order(spark):
    df = spark.createDataFrame([([2.0, 3.0, 5.0],)], "f array<double>")
    assert df.select(feat.polynomial_expansion(F.col("f"))).first()[0] == [2, 4, 3, 6, 9, 5, 10, 15, 25]


def test_vector_ops_width_check(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "f array<double>")
    assert df.select(vectors.dot(F.col("f"), vectors.as_array([3.0, 4.0]))).first()[0] == 11.0
    with pytest.raises(Exception):
        df.select(vectors.dot(F.col("f"), vectors.as_array([3.0]))).collect()
    with pytest.raises(Exception):
        df.select(vectors.add(F.col("f"), vectors.as_array([3.0]))).collect()


def test_gradient_descent_hand_case(spark):
    df = spark.createDataFrame([([1.0], 2.0), ([2.0], 4.0)], "features array<double>, label double")
    model = reg.GradientDescentRegression(maxIter=2).fit(df)
    errors = model.getOrDefault(model.trainingErrors)
    assert errors[0] == pytest.approx(math.sqrt(10)) and errors[1] == pytest.approx(math.sqrt(22.5))
    assert model.getOrDefault(model.weights)[0] == pytest.approx(5 - 7.5 / math.sqrt(2))


def test_gradient_descent_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.random((200, 4))
    y = x @ np.array([3.0, -1.0, 2.0, 0.5]) + rng.normal(0, 0.1, 200)
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)],
                               "features array<double>, label double")
    model = reg.GradientDescentRegression(maxIter=20).fit(df)
    w = np.zeros(4)
    for i in range(20):
        g = x.T @ (x @ w - y)
        w = w - g / (len(y) * math.sqrt(i + 1))
    assert np.allclose(model.getOrDefault(model.weights), w, rtol=1e-9, atol=1e-9)
    grad = {r["index"]: r["gradient"] for r in reg.squared_loss_gradient(df, [1.0, 1.0, 1.0, 1.0]).collect()}
    assert np.allclose([grad[i] for i in range(4)], x.T @ (x @ np.ones(4) - y))


def test_empty_gradient_descent_fails(spark):
    df = spark.createDataFrame([], "features array<double>, label double")
    with pytest.raises(ValueError):
        reg.GradientDescentRegression(maxIter=2).fit(df)


def test_elastic_net_near_least_squares(spark):
    rng = np.random.default_rng(2)
    x = rng.random((400, 3))
    y = 80 + x @ np.array([30.0, -20.0, 10.0]) + rng.normal(0, 3, 400)
    df = spark.createDataFrame([(i, list(map(float, a)), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "line_id bigint, features array<double>, label double")
    model = reg.fit_elastic_net(df)
    a = np.c_[np.ones(len(y)), x]
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    ols = math.sqrt(np.mean((a @ coef - y) ** 2))
    assert model.summary.rootMeanSquaredError <= 1.05 * ols
    cv = reg.tune_elastic_net(df, max_iters=[3, 10], reg_params=[0.1, 0.5], parallelism=2)
    best = cv.bestModel
    rmse = reg.rmse_of(best.transform(reg.with_vector(df))).first().rmse
    assert rmse <= 1.05 * ols


def test_profile_of_no_songs(spark):
    empty = spark.createDataFrame([], "line_id bigint, year double, feature1 double, feature2 double, feature3 double")
    row = ops.profile_songs(empty).first()
    assert row.songs == 0 and row.in_1998_2000 == 0 and row.year_2005 == 0
    assert row.min_year is None and row.max_year is None and row.mean_year is None
    assert [r.songs for r in ops.songs_per_year(empty).collect()] == [0] * 10
    assert ops.preview_songs(empty).count() == 0


def test_load_songs_registers_view_and_quarantine(spark, tmp_path):
    from ridgeline.sources.songs import load_songs

    lines = _lines(spark, [(1, "train", "2001,0.1,0.2,0.3"), (2, "train", "NA,0.1,0.2,0.3"),
                           (3, "train", "2005, 1e-1 ,0.2,0.3")])
    load_songs(spark, lines, str(tmp_path / "q"))
    assert spark.sql("SELECT count(*) AS n FROM songs WHERE year > 2000").first().n == 2
    assert [r.line_id for r in spark.read.parquet(str(tmp_path / "q")).collect()] == [2]


def test_function_stages_take_any_function_and_survive_saving(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel

    from ridgeline.models.features import FunctionStage

    rows = spark.createDataFrame([(1, [3.0, 4.0]), (2, [6.0, 8.0]), (3, None)], "id int, v array<double>")
    shift = 2.5
    chain = Pipeline(stages=[FunctionStage(inputCol="v", outputCol="length", function=lambda v: sum(x * x for x in v) ** 0.5),
                             FunctionStage(inputCol="length", outputCol="out", function=lambda x: x - shift)]).fit(rows.limit(1))
    chain.save(str(tmp_path / "chain"))
    loaded = PipelineModel.load(str(tmp_path / "chain")).transform(rows).orderBy("id").collect()
    assert [(r.length, r.out) for r in loaded] == [(5.0, 2.5), (10.0, 7.5), (None, None)]


def test_song_models_are_compared_on_seen_and_unseen_songs(spark, data_root):
    import os

    import numpy as np

    from ridgeline.plans import songs

    tables = os.path.join(data_root, "sf0.01")
    errors = {r.model: (r.train_rmse, r.score_rmse) for r in songs.compare_song_models(spark, tables).collect()}
    assert sorted(errors) == ["elastic_net", "gradient_descent", "tuned", "tuned_polynomial"]
    rows = songs.song_features(spark, tables).toPandas()

    def least_squares():
        x = np.c_[np.ones(len(rows)), np.stack(rows["features"])]
        train = (rows["source"] == "train").to_numpy()
        w = np.linalg.lstsq(x[train], rows["label"][train], rcond=None)[0]
        squares = (x @ w - rows["label"].to_numpy()) ** 2
        return squares[train].mean() ** 0.5, squares[~train].mean() ** 0.5

    seen, unseen = least_squares()
    for model in ("elastic_net", "tuned"):
        assert seen <= errors[model][0] <= 1.05 * seen and errors[model][1] <= 1.05 * unseen
    last = songs.gradient_descent_errors(spark, tables).orderBy("iteration").collect()[-1].rmse
    assert errors["gradient_descent"][0] <= last
