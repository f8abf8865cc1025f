"""Data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n_missing)`` per column from a single scan.

    Missing means NULL, or NaN in floating-point columns; empty strings are
    values.
    """
    names = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = []
    for name in names:
        c = F.col(name)
        missing = c.isNull()
        if isinstance(types[name], (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).alias(name))
    wide = df.agg(*counts)
    return wide.unpivot([], names, "column_name", "n_missing")
