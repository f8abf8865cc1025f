"""Count, mean and population variance, per key or overall, and their merge.

Spark's ``var_pop`` keeps (n, mean, M2) partial buffers and merges them with
the pairwise update, so it does not cancel the way ``E[x^2] - mean^2`` does on
large values that sit close together.  Partial aggregation runs before the
shuffle, so a key holding a third of the rows costs one small buffer per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def moment_columns(value: str | Column) -> list[Column]:
    v = F.col(value) if isinstance(value, str) else value
    return [F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.var_pop(v).alias("variance")]


def moments(df: DataFrame, value: str | Column, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., n, mean, variance)`` over non-null values; variance has divisor n.

    Without keys the result is one row, with n = 0 and NULL mean and variance
    when no value is present.
    """
    if keys:
        return df.groupBy(*keys).agg(*moment_columns(value))
    return df.agg(*moment_columns(value))


def merge_moments(summaries: DataFrame) -> DataFrame:
    """Combine ``(n, mean, variance)`` summary rows into one overall summary.

    mean = sum(n * mean) / sum(n) and
    variance = sum(n * (variance + (mean_i - mean)^2)) / sum(n),
    the population variance of the union of the summarised rows.  The pooled
    mean is a scalar subquery, so the summaries are read twice and never
    joined.  Empty input gives n = 0 and NULL mean and variance.
    """
    s = summaries.where(F.col("n") > 0)
    pooled = s.agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mu"))
    mu = pooled.scalar()
    total = F.sum("n")
    spread = F.sum(F.col("n") * (F.col("variance") + F.pow(F.col("mean") - mu, 2)))
    return s.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / total).alias("mean"),
        (spread / total).alias("variance"),
    )
