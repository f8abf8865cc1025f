import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.operators.gradient_descent import (GradientDescentRegression,
                                                GradientDescentRegressionModel)
from tessera.plans import gradient as G
from tests.conftest import compare_with_sql, data_dir


def _numpy_gd(scale, max_iter, step):
    import pandas as pd
    pdf = pd.read_parquet(os.path.join(data_dir(scale), "regression_points.parquet"))
    X = np.column_stack([np.vstack(pdf.features.to_numpy()), np.ones(len(pdf))])
    y = pdf.label.to_numpy()
    w = np.zeros(4)
    for _ in range(max_iter):
        w = w - step * (X.T @ (X @ w - y)) / len(y)
    return w


@pytest.mark.parametrize("query,sql", [(G.gd_gradient, G.GD_GRADIENT_SQL),
                                       (G.gd_predict, G.GD_PREDICT_SQL),
                                       (G.gd_sql_scoring_function, G.GD_SQL_SCORING_FUNCTION_SQL)])
def test_matches_sql(spark, query, sql):
    compare_with_sql(query(spark, data_dir()), sql)


def test_default_fit_matches_numpy(spark):
    got = [r.weight for r in G.gd_fit(spark, data_dir()).orderBy("component").collect()]
    np.testing.assert_allclose(got, _numpy_gd("sf0.01", 1000, 0.01), rtol=1e-9)


def test_weight_recovery(spark):
    got = [r.weight for r in G.gd_weight_recovery(spark, data_dir()).orderBy("component").collect()]
    np.testing.assert_allclose(got, _numpy_gd("sf0.01", 100, 1.0), rtol=1e-9)
    np.testing.assert_allclose(got, [1.5, 0.3, -0.7, 1.0], atol=0.01)
    again = [r.weight for r in G.gd_estimator_save_load(spark, data_dir()).orderBy("component").collect()]
    np.testing.assert_allclose(again, got, rtol=1e-12)


def test_stats_path_equals_per_step_path(spark):
    pts = G.points(spark, data_dir())
    fast = GradientDescentRegression(maxIter=20, stepSize=1.0).fit(pts)
    slow_est = GradientDescentRegression(maxIter=20, stepSize=1.0)
    slow_est._set(statsMaxDim=0)
    slow = slow_est.fit(pts)
    np.testing.assert_allclose(slow.coefficients.toArray(), fast.coefficients.toArray(), rtol=1e-9)
    assert slow.intercept == pytest.approx(fast.intercept, rel=1e-9)


def test_wide_vectors_use_per_step_path(spark):
    emb = spark.read.parquet(os.path.join(data_dir(), "embeddings.parquet"))
    df = emb.select(array_to_vector(emb.embedding.cast("array<double>")).alias("features"),
                    emb.label.cast("double").alias("label"))
    model = GradientDescentRegression(maxIter=3, stepSize=0.1).fit(df)
    pdf = emb.toPandas()
    X = np.column_stack([np.vstack(pdf.embedding.to_numpy()).astype(float), np.ones(len(pdf))])
    y = pdf.label.to_numpy(float)
    w = np.zeros(X.shape[1])
    for _ in range(3):
        w = w - 0.1 * (X.T @ (X @ w - y)) / len(y)
    np.testing.assert_allclose(model.coefficients.toArray(), w[:-1], rtol=1e-6, atol=1e-12)


def test_model_save_load_predicts_the_same(spark, scratch):
    pts = G.points(spark, data_dir())
    model = GradientDescentRegression(maxIter=100, stepSize=1.0, predictionCol="p").fit(pts)
    model.write().save(scratch + "/m")
    loaded = GradientDescentRegressionModel.load(scratch + "/m")
    assert loaded.getPredictionCol() == "p" and loaded.getMaxIter() == 100
    a = {r.point_id: r.p for r in model.transform(pts).collect()}
    b = {r.point_id: r.p for r in loaded.transform(pts).collect()}
    assert a == b
    via_query = {r.point_id: r.prediction for r in G.gd_model_save_load(spark, data_dir()).collect()}
    assert via_query.keys() == a.keys()
    for k in a:
        assert via_query[k] == pytest.approx(a[k], rel=1e-12)


def test_pipeline_stage(spark):
    out = G.gd_stage_fit_transform(spark, data_dir())
    assert out.columns == ["point_id", "label", "prediction"]
    w = _numpy_gd("sf0.01", 100, 1.0)
    r = out.orderBy("point_id").first()
    raw = spark.read.parquet(os.path.join(data_dir(), "regression_points.parquet"))
    f = raw.where(raw.point_id == r.point_id).first().features
    assert r.prediction == pytest.approx(np.dot(w[:3], f) + w[3], rel=1e-9)


def test_params_validation(spark):
    est = GradientDescentRegression()
    assert (est.getMaxIter(), est.getStepSize()) == (1000, 0.01)
    raw = spark.read.parquet(os.path.join(data_dir(), "regression_points.parquet"))
    with pytest.raises(TypeError):
        est.transformSchema(raw.schema)
    with pytest.raises(TypeError):
        est.fit(raw)
    copied = est.copy({est.maxIter: 7})
    assert copied.getMaxIter() == 7 and est.getMaxIter() == 1000
    rows = dict(G.gd_estimator_params(spark, data_dir()).collect())
    assert rows["param maxIter"] == "100" and rows["param predictionCol"] == "score"
    assert rows["schema raw"].startswith("rejected")
    assert rows["scored rows"] == str(raw.count())


def test_divergence_is_an_error(spark):
    pts = G.points(spark, data_dir())
    with pytest.raises(ArithmeticError):
        GradientDescentRegression(maxIter=2000, stepSize=50.0).fit(pts)


def test_pipeline_model_save_load(spark, scratch):
    from pyspark.ml import PipelineModel
    raw = spark.read.parquet(os.path.join(data_dir(), "regression_points.parquet"))
    fitted = G.staged_pipeline().fit(raw)
    fitted.write().save(scratch + "/pipe")
    loaded = PipelineModel.load(scratch + "/pipe")
    a = {r.point_id: r.prediction for r in fitted.transform(raw).collect()}
    b = {r.point_id: r.prediction for r in loaded.transform(raw).collect()}
    assert a == b


def test_rows_with_missing_values_are_left_out(spark):
    from pyspark.ml.linalg import Vectors
    from pyspark.sql.types import DoubleType, StructField, StructType
    from pyspark.ml.linalg import VectorUDT
    schema = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType())])
    clean = [(Vectors.dense([float(i % 7) / 7, float(i % 5) / 5]), 2.0 * (i % 7) / 7 + 1.0)
             for i in range(50)]
    dirty = clean + [(None, 1.0), (Vectors.dense([0.5, 0.5]), None)]
    for solver_dim in (64, 0):
        a = GradientDescentRegression(maxIter=30, stepSize=0.5)
        b = GradientDescentRegression(maxIter=30, stepSize=0.5)
        a._set(statsMaxDim=solver_dim)
        b._set(statsMaxDim=solver_dim)
        wa = a.fit(spark.createDataFrame(clean, schema))
        wb = b.fit(spark.createDataFrame(dirty, schema))
        np.testing.assert_allclose(wa.coefficients.toArray(), wb.coefficients.toArray(), rtol=1e-12)
        assert wa.intercept == pytest.approx(wb.intercept, rel=1e-12)


def test_prediction_as_vector(spark):
    pts = G.points(spark, data_dir())
    model = G.given_model()
    as_double = {r.point_id: r.prediction for r in model.transform(pts).collect()}
    vec_model = G.given_model().setPredictionAsVector(True)
    out = vec_model.transform(pts)
    from pyspark.ml.linalg import VectorUDT
    assert isinstance(out.schema["prediction"].dataType, VectorUDT)
    for r in out.collect():
        assert r.prediction.toArray().tolist() == [as_double[r.point_id]]
    with pytest.raises(TypeError):
        vec_model.transformSchema(model.transform(pts).schema)


def test_per_step_path_stops_early_on_divergence(spark):
    import time
    pts = G.points(spark, data_dir())
    est = GradientDescentRegression(maxIter=2000, stepSize=50.0)
    est._set(statsMaxDim=0)
    start = time.perf_counter()
    with pytest.raises(ArithmeticError):
        est.fit(pts)
    # Diverging weights overflow within a few hundred steps, far short of 2,000 passes.
    assert time.perf_counter() - start < 120


def test_random_starts_reach_the_same_weights(spark):
    rows = G.gd_random_starts(spark, data_dir("sf0.001")).collect()
    assert [(r.seed, r.component) for r in rows] == [(s, c) for s in range(1, 6) for c in range(4)]
    assert all(0 <= r.start < 1 for r in rows) and len({r.start for r in rows}) == 20
    expected = _numpy_gd("sf0.001", 3000, 1.0)
    assert all(r.weight == pytest.approx(expected[r.component], rel=1e-9) for r in rows)


def test_random_start_without_steps_is_the_start(spark):
    estimator = GradientDescentRegression(maxIter=0).setStartSeed(9)
    by_sums = estimator.fit(G.points(spark, data_dir("sf0.001")))
    by_passes = estimator.copy({estimator.statsMaxDim: 1}).fit(G.points(spark, data_dir("sf0.001")))
    for model in (by_sums, by_passes):
        assert [*model.coefficients.toArray(), model.intercept] == list(estimator.starting_weights(3))


def test_wide_sparse_features_match_numpy(spark):
    rng = np.random.default_rng(4)
    n, width = 60, 8192
    dense = np.zeros((n, width))
    for row in dense[:-1]:
        row[rng.choice(width, 12, replace=False)] = rng.random(12)
    dense[-1] = rng.random(width) / 100
    y = rng.random(n)
    vectors = [Vectors.sparse(width, np.flatnonzero(x), x[np.flatnonzero(x)]) for x in dense[:-1]] + [Vectors.dense(dense[-1])]
    rows = [(v, float(label)) for v, label in zip(vectors, y)] + [(None, 1.0), (vectors[0], None)]
    frame = spark.createDataFrame(rows, StructType([StructField("features", VectorUDT()), StructField("label", DoubleType())]))
    model = GradientDescentRegression(maxIter=5, stepSize=0.5).fit(frame)

    x, w = np.hstack([dense, np.ones((n, 1))]), np.zeros(width + 1)
    for _ in range(5):
        w -= 0.5 * x.T @ (x @ w - y) / n
    assert np.allclose(model.coefficients.toArray(), w[:-1], atol=1e-12) and np.isclose(model.intercept, w[-1])
    found = [r.prediction for r in model.transform(frame).collect()]
    assert np.allclose(found[:n], x @ w) and found[n] is None and np.isclose(found[n + 1], found[0])
