"""Feature stages and the staged admission model."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tessera.operators.features import Standardizer, StandardizerModel, VectorColumns
from tessera.plans.admission import FEATURES, LABEL, SCORE_FEATURES, run_descent_job


def test_columns_join_in_order_and_missing_values_give_no_vector(spark):
    rows = [(1, 2.5, [3.0, 4.0], Vectors.dense(5.0)), (1, None, [3.0, 4.0], Vectors.dense(5.0)),
            (1, math.nan, [3.0, 4.0], Vectors.dense(5.0)), (1, 2.5, None, Vectors.dense(5.0)),
            (1, 2.5, [3.0, None], Vectors.dense(5.0)), (1, 2.5, [3.0, 4.0], None)]
    df = spark.createDataFrame(rows[:1], ["a", "b", "c", "d"])
    df = spark.createDataFrame(rows, df.schema)
    found = [r.v for r in VectorColumns(inputCols=["d", "a", "c", "b"], outputCol="v").transform(df).collect()]
    assert found == [Vectors.dense(5.0, 1.0, 3.0, 4.0, 2.5), None, None, None, None, None]


def test_standardizer_learns_from_complete_rows_and_keeps_all(spark, scratch):
    values = [[1.0, 7.1, 1e9], [2.0, 7.1, 1e9 + 1], [4.0, 7.1, 1e9 + 5], None]
    df = spark.createDataFrame([(v,) for v in values], "x array<double>")
    df = VectorColumns(
        inputCols=["x"], outputCol="features").transform(df)
    model = Standardizer(inputCol="features", outputCol="z").fit(df)
    model.write().save(f"{scratch}/model")
    data = np.array(values[:3])
    deviation = data.std(0)
    expected = (data - data.mean(0)) / np.where(deviation > 0, deviation, 1)
    expected[:, 1] = 0  # all values are equal
    for fitted in (model, StandardizerModel.load(f"{scratch}/model")):
        *rows, missing = [r.z for r in fitted.transform(df).collect()]
        assert missing is None
        assert np.allclose([r.toArray() for r in rows], expected, rtol=1e-9, atol=1e-12)
    with pytest.raises(ValueError):
        Standardizer(inputCol="features").fit(df.where("x IS NULL"))


def plain_predictions(train: np.ndarray, test: np.ndarray) -> np.ndarray:
    x, y = train[:, :-1], train[:, -1]
    mean, deviation = x.mean(0), x.std(0)
    z = np.column_stack([(x - mean) / deviation, np.ones(len(x))])
    weights = np.zeros(z.shape[1])
    for _ in range(1000):
        weights -= 0.01 * z.T @ (z @ weights - y) / len(y)
    return np.column_stack([(test - mean) / deviation, np.ones(len(test))]) @ weights


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_descent_job_predicts_each_applicant(spark, scratch, kind):
    rng = np.random.default_rng(1)
    train = np.column_stack([rng.normal(size=(40, 7)) * 10 + 300, rng.random(40)])
    test = rng.normal(size=(9, 7)) * 10 + 300
    expected = plain_predictions(train, test)
    schema = "serial_no bigint, " + ", ".join(f"{c} double" for c in [*SCORE_FEATURES, LABEL])
    rows = [(i, *map(float, row)) for i, row in enumerate(train)]
    rows += [(100, None, *rows[0][2:]), (101, *rows[0][1:-1], None), (102, *rows[0][1:-1], math.nan)]
    new = [(i, *map(float, row), None) for i, row in enumerate(test)]
    new += [(50, *new[0][1:4], None, *new[0][5:]), (51, math.nan, *new[0][2:])]
    for name, table in (("train", rows), ("test", new)):
        df = spark.createDataFrame(table, schema).select(*FEATURES, LABEL)
        df.write.option("header", True).format(kind).save(f"{scratch}/{name}.{kind}")
    found = run_descent_job(spark, f"{scratch}/train.{kind}", f"{scratch}/test.{kind}", scratch).collect()
    predictions = {r.serial_no: r.prediction for r in found}
    assert len(found) == len(new) and predictions[50] is None and predictions[51] is None
    assert np.allclose([predictions[i] for i in range(len(test))], expected, rtol=1e-9)
