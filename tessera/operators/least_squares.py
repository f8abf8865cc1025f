"""Ordinary least squares from sufficient statistics, and contiguous k-fold CV.

The rows stay distributed: one aggregate pass yields the Gram matrix X'X, the
vector X'y and the row count, per group if asked (a few hundred numbers for a
handful of features).  Only those reach the driver, where the normal
equations are solved after scaling each feature to unit norm.  Cross
validation aggregates the Gram sums per fold in one pass; fold f trains on
the total minus fold f, so k models cost one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType

from tessera.operators.ranking import row_index


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no NULL, and no NaN in floating-point columns, among ``columns``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        ok = F.col(c).isNotNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.where(cond)


def design_columns(features: Sequence[str], intercept: bool) -> list[Column]:
    cols = [F.col(f).cast("double") for f in features]
    if intercept:
        cols.append(F.lit(1.0))
    return cols


def gram_sums(df: DataFrame, features: Sequence[str], label: str, group: str | None = None,
              intercept: bool = False) -> DataFrame:
    """One row (per ``group`` value) of n, X'X (upper triangle), X'y and y'y."""
    xs = design_columns(features, intercept)
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    d = len(xs)
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"t_{i}"))
    aggs.append(F.sum(y * y).alias("yy"))
    return df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)


class Normal:
    """Sufficient statistics of one least-squares problem."""

    def __init__(self, n: int, gram: np.ndarray, xty: np.ndarray):
        self.n, self.gram, self.xty = n, gram, xty

    @classmethod
    def from_row(cls, row, d: int) -> "Normal":
        g = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
        t = np.array([row[f"t_{i}"] or 0.0 for i in range(d)])
        return cls(int(row["n"]), g, t)

    def __sub__(self, other: "Normal") -> "Normal":
        return Normal(self.n - other.n, self.gram - other.gram, self.xty - other.xty)

    def __add__(self, other: "Normal") -> "Normal":
        return Normal(self.n + other.n, self.gram + other.gram, self.xty + other.xty)

    def without(self, feature: int) -> "Normal":
        """The same problem with one feature left out."""
        keep = np.delete(np.arange(len(self.xty)), feature)
        return Normal(self.n, self.gram[np.ix_(keep, keep)], self.xty[keep])

    def solve(self) -> np.ndarray:
        """A minimiser of ||Xw - y||^2; the minimum-norm one if X is rank deficient."""
        if self.n == 0:
            raise ValueError("no rows to fit")
        scale = np.sqrt(np.diag(self.gram))
        scale[scale == 0] = 1.0
        scaled = self.gram / np.outer(scale, scale)
        w, *_ = np.linalg.lstsq(scaled, self.xty / scale, rcond=None)
        return w / scale


def fit(df: DataFrame, features: Sequence[str], label: str, intercept: bool = False) -> np.ndarray:
    """Least-squares weights (the intercept last when ``intercept``)."""
    d = len(features) + (1 if intercept else 0)
    row = gram_sums(df, features, label, intercept=intercept).first()
    return Normal.from_row(row, d).solve()


def prediction(features: Sequence[str], weights, intercept: bool = False) -> Column:
    """``x . w`` as a plain column expression (NULL if a feature is NULL)."""
    w = [float(v) for v in weights]
    expr = F.lit(w[len(features)]) if intercept else F.lit(0.0)
    for f, wj in zip(features, w):
        expr = expr + F.col(f).cast("double") * F.lit(wj)
    return expr


def mse(df: DataFrame, label: str, predicted: Column) -> DataFrame:
    """``(n, mse)``: mean squared error over the rows; NULL when there are none."""
    err = predicted - F.col(label).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))


def assign_folds(df: DataFrame, order_col: str, k: int = 5, index_col: str = "row_index",
                 fold_col: str = "fold") -> DataFrame:
    """Contiguous, unshuffled folds in ``order_col`` order (values must be unique).

    Rows are numbered i = 0..n-1; fold = i div (n div k) for the first
    k * (n div k) rows, and NULL for the last n mod k rows, which only train.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    n = df.count()
    if n < k:
        raise ValueError(f"{n} rows cannot form {k} folds")
    size = n // k
    indexed = row_index(df, [F.col(order_col).asc()], out=index_col)
    i = F.col(index_col)
    return indexed.withColumn(fold_col, F.when(i < k * size, (i / size).cast("int")))


def cross_validate(folded: DataFrame, features: Sequence[str], label: str, k: int,
                   fold_col: str = "fold", intercept: bool = False):
    """Per-fold held-out MSE, training each fold on every other row.

    Returns ``(scores, weights)``: a DataFrame ``(fold, n_train, n_test, mse)``
    and the list of per-fold weight vectors.  Rows outside every fold always
    train.
    """
    d = len(features) + (1 if intercept else 0)
    rows = gram_sums(folded, features, label, group=fold_col, intercept=intercept).collect()
    parts = {r[fold_col]: Normal.from_row(r, d) for r in rows}
    total = None
    for part in parts.values():
        total = part if total is None else total + part
    weights = []
    for f in range(k):
        held = parts.get(f)
        train = total - held if held is not None else total
        weights.append(train.solve())
    fold = F.col(fold_col)
    pred = None
    for f, w in enumerate(weights):
        branch = prediction(features, w, intercept)
        pred = F.when(fold == f, branch) if pred is None else pred.when(fold == f, branch)
    err = pred - F.col(label).cast("double")
    scores = (folded.where(fold.isNotNull())
                    .groupBy(fold.alias("fold"))
                    .agg(F.count(F.lit(1)).alias("n_test"), F.avg(err * err).alias("mse"))
                    .select(F.col("fold").cast("int"),
                            (F.lit(total.n) - F.col("n_test")).cast("bigint").alias("n_train"),
                            F.col("n_test").cast("bigint"), "mse"))
    return scores, weights
