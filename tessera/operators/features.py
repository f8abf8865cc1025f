"""Pipeline stages that turn table columns into feature vectors.

Missing values do not remove rows or stop a job: a row with a missing input keeps
its place with a NULL vector, and so gets a NULL prediction.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame, functions as F


def _entries(df: DataFrame, name: str) -> Column:
    """A column's numbers as array<double>: of a vector, of an array, or of a single number."""
    kind = df.schema[name].dataType
    if isinstance(kind, VectorUDT):
        return F.when(F.col(name).isNotNull(), vector_to_array(name))
    column = F.col(name)
    return column.cast("array<double>") if kind.typeName() == "array" else F.array(column.cast("double"))


class VectorColumns(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Joins number, array and vector columns into one dense vector, in the order of ``inputCols``.

    The vector is NULL if any input is NULL or holds a NULL or NaN.
    """

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCol: str = "features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        entries = F.concat(*(_entries(dataset, name) for name in self.getInputCols()))
        complete = F.forall(entries, lambda v: v.isNotNull() & ~F.isnan(v))
        # An array that is known to hold no NULL is needed, even where it is not used.
        filled = F.transform(entries, lambda v: F.coalesce(v, F.lit(0.0)))
        return dataset.withColumn(self.getOutputCol(), F.when(complete, array_to_vector(filled)))


class Standardizer(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the mean and the population standard deviation of each vector entry.

    Rows with a NULL vector are not learned from.
    """

    @keyword_only
    def __init__(self, *, inputCol: str = "features", outputCol: str = "standardized"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        rows = dataset.where(F.col(self.getInputCol()).isNotNull())
        if rows.isEmpty():
            raise ValueError("cannot standardise without a complete row")
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        found = rows.select(metrics.summary(F.col(self.getInputCol())).alias("s")).first()["s"]
        # The summary's variance has the divisor n - 1.
        deviations = np.sqrt(found["variance"].toArray() * (found["count"] - 1) / found["count"])
        # Rounding may give equal values a tiny variance, which must not pass for a deviation.
        equal = found["min"].toArray() == found["max"].toArray()
        return self._copyValues(StandardizerModel(found["mean"].toArray(), np.where(equal, 0.0, deviations)))


class StandardizerModel(Model, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """(value - mean) / deviation of each vector entry, or 0 where the deviation is 0.

    A NULL vector stays NULL.
    """

    def __init__(self, means=(), deviations=()):
        super().__init__()
        self.means = DenseVector(np.asarray(means, dtype=float))
        self.deviations = DenseVector(np.asarray(deviations, dtype=float))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        known = F.array(*(F.struct(F.lit(float(m)).alias("mean"), F.lit(float(d)).alias("deviation"))
                          for m, d in zip(self.means, self.deviations)))
        scaled = F.zip_with(vector_to_array(self.getInputCol()), known, lambda value, k: F.when(
            k["deviation"] == 0, 0.0).otherwise((value - k["mean"]) / k["deviation"]))
        present = F.col(self.getInputCol()).isNotNull()
        return dataset.withColumn(self.getOutputCol(), F.when(present, array_to_vector(scaled)))

    def write(self) -> MLWriter:
        return _StandardizerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StandardizerReader(cls)


class _StandardizerWriter(MLWriter):
    def __init__(self, model: StandardizerModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        row = (self.model.means.toArray().tolist(), self.model.deviations.toArray().tolist())
        data = self.sparkSession.createDataFrame([row], "means array<double>, deviations array<double>")
        data.coalesce(1).write.parquet(f"{path}/data")


class _StandardizerReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> StandardizerModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        row = self.sparkSession.read.parquet(f"{path}/data").first()
        model = self.cls(row["means"], row["deviations"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
