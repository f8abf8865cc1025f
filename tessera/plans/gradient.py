"""Gradient-descent linear regression over the regression points."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.gradient_descent import (ArrayToVector, GradientDescentRegression,
                                                GradientDescentRegressionModel, mean_gradient)
from tessera.session import read_table, work_dir

# The planted relation behind the points: weights and intercept.
GIVEN_WEIGHTS = (1.5, 0.3, -0.7)
GIVEN_INTERCEPT = 1.0


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(point_id, features vector, label)``."""
    raw = read_table(spark, data_dir, "regression_points")
    return raw.select("point_id", array_to_vector("features").alias("features"), "label")


def weight_rows(spark: SparkSession, model: GradientDescentRegressionModel) -> DataFrame:
    w = list(model.coefficients.toArray()) + [model.intercept]
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)],
                                 "component int, weight double")


def gd_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared-error gradient at zero weights; component 3 is the intercept."""
    g = mean_gradient(points(spark, data_dir), "features", "label", [0.0, 0.0, 0.0], 0.0)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(g)],
                                 "component int, value double")


GD_GRADIENT_SQL = """
SELECT 0 AS component, avg(features[1] * (0 - label)) AS value FROM regression_points
UNION ALL SELECT 1, avg(features[2] * (0 - label)) FROM regression_points
UNION ALL SELECT 2, avg(features[3] * (0 - label)) FROM regression_points
UNION ALL SELECT 3, avg(0 - label) FROM regression_points
"""


def gd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with the estimator's defaults (1000 steps of size 0.01)."""
    model = GradientDescentRegression().fit(points(spark, data_dir))
    return weight_rows(spark, model)


def gd_weight_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with 100 steps of size 1.0, which recovers the planted weights."""
    model = GradientDescentRegression(maxIter=100, stepSize=1.0).fit(points(spark, data_dir))
    return weight_rows(spark, model)


def gd_random_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits from five random starts, which all reach the same weights."""
    data, rows = points(spark, data_dir), []
    for seed in range(1, 6):
        estimator = GradientDescentRegression(maxIter=1000, stepSize=1.0).setStartSeed(seed)
        model = estimator.fit(data)
        weights = [*model.coefficients.toArray(), model.intercept]
        starts = estimator.starting_weights(len(weights) - 1)
        rows += [(seed, i, float(s), float(w)) for i, (s, w) in enumerate(zip(starts, weights))]
    return spark.createDataFrame(rows, "seed int, component int, start double, weight double")


def given_model() -> GradientDescentRegressionModel:
    return GradientDescentRegressionModel(coefficients=list(GIVEN_WEIGHTS),
                                          intercept=GIVEN_INTERCEPT)


def gd_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every point with a model built from given weights."""
    return given_model().transform(points(spark, data_dir)).select("point_id", "prediction")


GD_PREDICT_SQL = """
SELECT point_id,
       1.5e0 * features[1] + 0.3e0 * features[2] - 0.7e0 * features[3] + 1.0e0 AS prediction
FROM regression_points
"""


def gd_sql_scoring_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every point through SQL with the model registered as a session function."""
    name = given_model().register_sql_function(spark, "linear_score")
    points_table = read_table(spark, data_dir, "regression_points")
    return spark.sql(f"SELECT point_id, {name}(features) AS prediction FROM {{points}}",
                     points=points_table)


GD_SQL_SCORING_FUNCTION_SQL = GD_PREDICT_SQL


def staged_pipeline(max_iter: int = 100, step: float = 1.0) -> Pipeline:
    """Array features to a vector, then the estimator."""
    to_vector = ArrayToVector(inputCol="features", outputCol="features")
    return Pipeline(stages=[to_vector, GradientDescentRegression(maxIter=max_iter,
                                                                 stepSize=step)])


def gd_stage_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the estimator as a pipeline stage and add predictions to every point."""
    raw = read_table(spark, data_dir, "regression_points")
    fitted = staged_pipeline().fit(raw)
    return fitted.transform(raw).select("point_id", "label", "prediction")


def gd_model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, load and score every point with the loaded model."""
    pts = points(spark, data_dir)
    model = GradientDescentRegression(maxIter=100, stepSize=1.0).fit(pts)
    path = work_dir(spark, "gd-model")
    model.write().save(path)
    loaded = GradientDescentRegressionModel.load(path)
    return loaded.transform(pts).select("point_id", "prediction")


def gd_estimator_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an unfitted estimator with non-default settings, load it and fit it."""
    est = GradientDescentRegression(featuresCol="features", labelCol="label",
                                    predictionCol="prediction", maxIter=100, stepSize=1.0)
    path = work_dir(spark, "gd-estimator")
    est.write().save(path)
    loaded = GradientDescentRegression.load(path)
    return weight_rows(spark, loaded.fit(points(spark, data_dir)))


def gd_estimator_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set, copy and validate the estimator's parameters against the points table.

    Returns ``(check, outcome)`` rows: the copied estimator's parameters, the
    schema check on the raw table (array features are rejected) and on the
    vector-converted table (a double prediction column is appended), and the
    number of points scored by a model fitted with the copied parameters.
    """
    est = GradientDescentRegression().setMaxIter(100).setStepSize(1.0)
    copied = est.copy({est.predictionCol: "score"})
    rows = [(f"param {p.name}", str(copied.getOrDefault(p)))
            for p in sorted(copied.params, key=lambda p: p.name) if copied.isDefined(p)]
    raw = read_table(spark, data_dir, "regression_points")
    try:
        copied.transformSchema(raw.schema)
        rows.append(("schema raw", "accepted"))
    except TypeError as err:
        rows.append(("schema raw", f"rejected: {err}"))
    pts = points(spark, data_dir)
    out = copied.transformSchema(pts.schema)
    rows.append(("schema vector", f"accepted: {out['score'].dataType.simpleString()} score"))
    scored = copied.fit(pts).transform(pts)
    rows.append(("scored rows", str(scored.where(F.col("score").isNotNull()).count())))
    return spark.createDataFrame(rows, "check string, outcome string")
