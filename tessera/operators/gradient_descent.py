"""Linear regression fitted by full-batch gradient descent, as a ``pyspark.ml`` stage.

With x = (features, 1) and weights w whose last entry is the intercept, one
step is ``w <- w - stepSize * mean(x * (x.w - y))`` (no factor 2), repeated
exactly ``maxIter`` times from zero weights, with no scaling, regularisation
or early stop.

The mean gradient equals ``(X'X w - X'y) / n``.  For narrow features the fit
therefore reads the data once, aggregating X'X and X'y in the JVM, and takes
the steps on those (d+1)^2 numbers; the result is the same sequence of
iterates as a pass per step.  Wider features take one aggregate pass per step
over a cached projection, whose cost follows the vectors' stored entries.  Rows with a NULL label or features are left out;
non-finite weights raise an error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (HasFeaturesCol, HasInputCol, HasLabelCol, HasMaxIter,
                                     HasOutputCol, HasPredictionCol, HasStepSize)
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


class _GradientDescentParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter,
                             HasStepSize):
    statsMaxDim: Param[int] = Param(
        Params._dummy(), "statsMaxDim",
        "largest feature count fitted from one pass of X'X and X'y sums", TypeConverters.toInt)

    predictionAsVector: Param[bool] = Param(
        Params._dummy(), "predictionAsVector",
        "write the prediction as a one-element vector instead of a double",
        TypeConverters.toBoolean)

    startSeed: Param[int] = Param(
        Params._dummy(), "startSeed",
        "seed of random starting weights between 0 and 1; without it they are zero",
        TypeConverters.toInt)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(maxIter=1000, stepSize=0.01, statsMaxDim=64, predictionAsVector=False)

    def setPredictionAsVector(self, value: bool):
        return self._set(predictionAsVector=value)

    def setStartSeed(self, value: int):
        return self._set(startSeed=value)

    def starting_weights(self, n_features: int) -> np.ndarray:
        """The weights before the first step, the intercept's last."""
        if not self.isSet(self.startSeed):
            return np.zeros(n_features + 1)
        return np.random.default_rng(self.getOrDefault(self.startSeed)).random(n_features + 1)

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str):
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def setMaxIter(self, value: int):
        return self._set(maxIter=value)

    def setStepSize(self, value: float):
        return self._set(stepSize=value)

    def _validate_schema(self, schema: StructType) -> StructType:
        """Features must be a vector; an existing prediction column must have the
        prediction's type (double, or vector with ``predictionAsVector``)."""
        name = self.getFeaturesCol()
        if name not in schema.names:
            raise ValueError(f"features column {name!r} is missing")
        if not isinstance(schema[name].dataType, VectorUDT):
            raise TypeError(f"features column {name!r} must be a vector, "
                            f"not {schema[name].dataType.simpleString()}")
        pred = self.getPredictionCol()
        kind = VectorUDT() if self.getOrDefault(self.predictionAsVector) else DoubleType()
        if pred in schema.names:
            if type(schema[pred].dataType) is not type(kind):
                raise TypeError(f"prediction column {pred!r} must be {kind.simpleString()}")
            return schema
        return StructType(schema.fields + [StructField(pred, kind, True)])


def mean_gradient(df: DataFrame, features: str, label: str, weights, intercept: float) -> np.ndarray:
    """``mean(x * (x.w - y))`` over all rows with features and label, x = (features, 1); one pass.

    The last entry is the intercept's component.  Only the stored entries of sparse
    vectors are read.  Partitions add them up per feature before the shuffle, and one
    number per feature comes back.  Without rows every component is NaN.
    """
    index, value = _entries(F.col(features))
    rows = df.where(F.col(features).isNotNull() & F.col(label).isNotNull()).select(
        index.alias("index"), value.alias("value"), F.col(label).cast("double").alias("y"))
    sums = (rows.mapInArrow(_gradient_sums(np.asarray(weights, float), float(intercept)), "index int, g double, n long")
                .groupBy("index").agg(F.sum("g").alias("g"), F.sum("n").alias("n")).toPandas())
    total, n = np.zeros(len(weights) + 1), sums["n"].sum()
    total[sums["index"]] = sums["g"]
    return total / n if n else np.full(len(total), np.nan)


def _gradient_sums(weights: np.ndarray, intercept: float):
    """Per-partition function: the sums of ``x * (x.w - y)``, one row per feature that occurs.

    The intercept's row has the number of rows that were added up.
    """
    def run(batches):
        total, n, last = np.zeros(len(weights) + 1), 0, len(weights)
        for batch in batches:
            row = pc.list_parent_indices(batch.column("index")).to_numpy()
            index, value = (batch.column(c).flatten().to_numpy() for c in ("index", "value"))
            r = np.bincount(row, value * weights[index], len(batch)) + intercept - batch.column("y").to_numpy()
            total[:last] += np.bincount(index, value * r[row], last)
            total[last] += r.sum()
            n += len(batch)
        found = np.append(np.flatnonzero(total[:last]), last)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(total[found]), pa.array(np.where(found == last, n, 0))], ["index", "g", "n"])
    return run


def _entries(features: Column) -> tuple[Column, Column]:
    """Positions and values of a vector's stored entries; a dense vector stores all."""
    vector = F.unwrap_udt(features)
    positions = F.slice(F.sequence(F.lit(0), F.size(vector["values"])), F.lit(1), F.size(vector["values"]))
    return F.coalesce(vector["indices"], positions), vector["values"]


def _dot(features: Column, weights) -> Column:
    w = [float(v) for v in weights]
    if len(w) <= 64:
        x, expr = vector_to_array(features), F.lit(0.0)
        for i, wi in enumerate(w):
            expr = expr + x[i] * F.lit(wi)
        return expr
    # One text constant, which Spark turns into an array once per query.
    lit_w = F.split(F.lit(" ".join(map(repr, w))), " ").cast("array<double>")
    index, value = _entries(features)
    return F.aggregate(F.zip_with(index, value, lambda i, v: v * F.get(lit_w, i)), F.lit(0.0),
                       lambda acc, v: acc + v)


def _steps_from_stats(gram: np.ndarray, xty: np.ndarray, n: int, w: np.ndarray, max_iter: int,
                      step: float) -> np.ndarray:
    a, c = gram / n, xty / n
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(max_iter):
            w = w - step * (a @ w - c)
            if not np.all(np.isfinite(w)):
                break
    return w


class GradientDescentRegression(Estimator, _GradientDescentParams, DefaultParamsReadable,
                                DefaultParamsWritable):
    """Estimator for :class:`GradientDescentRegressionModel`."""

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction", maxIter: int = 1000, stepSize: float = 0.01):
        super().__init__()
        self._set(**self._input_kwargs)

    def transformSchema(self, schema: StructType) -> StructType:
        return self._validate_schema(schema)

    def _fit(self, dataset: DataFrame) -> "GradientDescentRegressionModel":
        self._validate_schema(dataset.schema)
        fcol, lcol = self.getFeaturesCol(), self.getLabelCol()
        dataset = dataset.where(F.col(fcol).isNotNull() & F.col(lcol).isNotNull())
        rows = dataset.select(vector_to_array(F.col(fcol)).alias("x"),
                              F.col(lcol).cast("double").alias("y"))
        first = rows.select(F.size("x").alias("d")).first()
        if first is None:
            raise ValueError("cannot fit on an empty dataset")
        d = int(first["d"])
        if d + 1 <= self.getOrDefault(self.statsMaxDim):
            w = self._fit_from_stats(rows, d)
        else:
            w = self._fit_by_passes(dataset, d)
        if not np.all(np.isfinite(w)):
            raise ArithmeticError("gradient descent diverged: weights are not finite")
        model = GradientDescentRegressionModel(coefficients=w[:-1], intercept=float(w[-1]))
        return self._copyValues(model)

    def _fit_from_stats(self, rows: DataFrame, d: int) -> np.ndarray:
        xs = [F.col("x")[i] for i in range(d)] + [F.lit(1.0)]
        y = F.col("y")
        aggs = [F.count(F.lit(1)).alias("n")]
        for i in range(d + 1):
            for j in range(i, d + 1):
                aggs.append(F.sum(xs[i] * xs[j]).alias(f"g_{i}_{j}"))
            aggs.append(F.sum(xs[i] * y).alias(f"t_{i}"))
        row = rows.agg(*aggs).first()
        gram = np.zeros((d + 1, d + 1))
        for i in range(d + 1):
            for j in range(i, d + 1):
                gram[i, j] = gram[j, i] = row[f"g_{i}_{j}"]
        xty = np.array([row[f"t_{i}"] for i in range(d + 1)])
        return _steps_from_stats(gram, xty, int(row["n"]), self.starting_weights(d),
                                 self.getMaxIter(), self.getStepSize())

    def _fit_by_passes(self, dataset: DataFrame, d: int) -> np.ndarray:
        fcol, lcol = self.getFeaturesCol(), self.getLabelCol()
        rows, cores = dataset.select(fcol, lcol), dataset.sparkSession.sparkContext.defaultParallelism
        # A small table can be a single partition; every pass then would leave the other cores idle.
        cached = (rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows).persist()
        try:
            w = self.starting_weights(d)
            with np.errstate(over="ignore", invalid="ignore"):
                for _ in range(self.getMaxIter()):
                    g = mean_gradient(cached, fcol, lcol, w[:-1], w[-1])
                    w = w - self.getStepSize() * g
                    if not np.all(np.isfinite(w)):
                        break
            return w
        finally:
            cached.unpersist()


class GradientDescentRegressionModel(Model, _GradientDescentParams, MLReadable, MLWritable):
    """A fitted linear model: ``prediction = coefficients . features + intercept``.

    Scoring is a plain column expression, so it stays inside generated code.
    """

    def __init__(self, coefficients=None, intercept: float = 0.0):
        super().__init__()
        self.coefficients = DenseVector(np.asarray(coefficients if coefficients is not None
                                                   else [], dtype=float))
        self.intercept = float(intercept)

    def transformSchema(self, schema: StructType) -> StructType:
        return self._validate_schema(schema)

    def predict_column(self, features: Column) -> Column:
        return _dot(features, self.coefficients.toArray()) + F.lit(self.intercept)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self._validate_schema(dataset.schema)
        pred = self.predict_column(F.col(self.getFeaturesCol()))
        if self.getOrDefault(self.predictionAsVector):
            pred = array_to_vector(F.array(pred))
        # A row without features keeps its place with a NULL prediction.
        present = F.col(self.getFeaturesCol()).isNotNull()
        return dataset.withColumn(self.getPredictionCol(), F.when(present, pred))

    def sql_body(self, arg: str = "x") -> str:
        terms = [f"{arg}[{i}] * CAST('{w!r}' AS DOUBLE)"
                 for i, w in enumerate(self.coefficients.toArray().tolist())]
        terms.append(f"CAST('{self.intercept!r}' AS DOUBLE)")
        return " + ".join(terms)

    def register_sql_function(self, spark: SparkSession, name: str | None = None) -> str:
        """Register ``name(x ARRAY<DOUBLE>) -> DOUBLE`` for this session and return the name.

        The function is a SQL expression, inlined into each query that calls it.
        """
        name = name or f"{self.uid}_transform"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x ARRAY<DOUBLE>) "
                  f"RETURNS DOUBLE RETURN {self.sql_body('x')}")
        return name

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, instance: GradientDescentRegressionModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        schema = StructType([StructField("coefficients", VectorUDT(), False),
                             StructField("intercept", DoubleType(), False)])
        (self.sparkSession.createDataFrame(
            [(self.instance.coefficients, self.instance.intercept)], schema)
            .coalesce(1).write.parquet(f"{path}/data"))


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> GradientDescentRegressionModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        row = self.sparkSession.read.parquet(f"{path}/data").first()
        model = self.cls(coefficients=row["coefficients"].toArray(), intercept=row["intercept"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                    DefaultParamsWritable):
    """Pipeline stage turning an ``array<double>`` column into a dense vector."""

    @keyword_only
    def __init__(self, *, inputCol: str = "features", outputCol: str = "features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))
