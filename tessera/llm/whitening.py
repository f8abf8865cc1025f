"""Whitening of embeddings by the principal components of their covariance.

Entries are first put on an integer grid, so that sums and products are exact and
do not depend on how Spark deals the rows.  The covariance is gathered by Spark; it
has the size of one vector squared.  Its eigenvectors are found in single precision
and then corrected by Ogita-Aishima iterations, which only multiply matrices, in
extended precision.  Eigenvalues too close to tell apart are solved among themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import stored
from tessera.session import read_table

COMPONENTS = 16
GRID_STEPS = 64  # steps per unit
GRID_OFFSET = 1_000_000
_ITERATIONS = 30
_LONG_MAX = (1 << 63) - 1
_EXACT = 1 << 53  # doubles hold whole numbers up to here


def on_grid(vector: Column, steps: int = GRID_STEPS, offset: int = GRID_OFFSET) -> Column:
    """Entries rounded down to whole steps; null if the vector or an entry is null or not finite."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * steps) + offset))


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix."""
    a = np.asarray(matrix, np.longdouble)
    size, scale = len(a), np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(size, np.longdouble), np.eye(size, dtype=np.longdouble)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one, small = np.eye(size, dtype=np.longdouble), size * np.finfo(np.longdouble).eps
    length = np.linalg.norm(a.astype(float))
    for _ in range(_ITERATIONS):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        apart = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + length * np.linalg.norm(r.astype(float)))
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= apart
        change = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, gaps))
        x = x + x @ change
        x = _solve_clusters(a, x, values, apart, small)
        if np.abs(change).max() <= small:
            break
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order] / np.sqrt(np.diag(x.T @ x))[order]


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, apart: float, small: float) -> np.ndarray:
    """Rotate the vectors of each run of eigenvalues within ``apart`` so that they are told apart."""
    order = np.argsort(-values, kind="stable")
    for some in np.split(order, np.flatnonzero(-np.diff(values[order]) > apart) + 1):
        if len(some) > 1:
            own = x[:, some]
            # Less their mean, close eigenvalues differ by much of what is left.
            block = own.T @ (a @ own) - values[some].mean() * (own.T @ own)
            size = np.abs(block).max()
            if np.abs(block - np.diag(np.diag(block))).max() > small:
                x[:, some] = own @ np.linalg.eigh((block / size).astype(float))[1][:, ::-1].astype(x.dtype)
    return x


@dataclass(frozen=True)
class Whitening:
    """What is known of the fitted vectors, and how to whiten others."""

    n: int
    sums: tuple[int, ...]
    vectors: np.ndarray  # one column per component
    variances: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; whole numbers cancel before the fraction is taken."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sums)^2 of each row, exactly; None where a long cannot hold it."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        lengths = ((self.n * (x - whole).astype(float) - rest) ** 2).sum(1)
        if lengths.max(initial=0) < _LONG_MAX / 2:
            return ((self.n * (x - whole) - rest) ** 2).sum(1).tolist()
        exact = [sum((self.n * v - s) ** 2 for v, s in zip(row, self.sums)) for row in x.tolist()]
        return [length if length <= _LONG_MAX else None for length in exact]


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, products, kind: str) -> dict[tuple[int, int], float | Decimal]:
    """Sum the matrices that ``products`` makes of each batch of column x, entry by entry."""
    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = products(_rows(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            values = total.reshape(-1).tolist()
            if kind != "double":
                values = [Decimal(int(v)) for v in values]
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array(values, pa.float64() if kind == "double" else pa.decimal128(38, 0))], ["i", "j", "value"])

    parts = rows.select("x").mapInArrow(run, f"i int, j int, value {kind}")
    return {(i, j): value for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect()}


def _exact_products(x: np.ndarray) -> np.ndarray:
    """The matrix x'x of whole numbers, as Python integers."""
    most = max(1, int(np.abs(x).max(initial=0)) ** 2)
    step = max(1, _EXACT // most)
    values = x.astype(float) if most < _EXACT else x.astype(object)
    parts = (values[at:at + step] for at in range(0, len(x), step))
    return sum((part.T @ part).astype(object) for part in parts)


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the rows of ``fit``, whose column x has vectors of whole numbers of one length.

    Components without variance are left out.  No rows, or none but copies, give None.
    """
    n = fit.count()
    sums = _summed(fit, lambda x: x.sum(0, keepdims=True).astype(object), "decimal(38,0)")
    if not sums:
        return None
    sums = [int(sums[0, j]) for j in range(len(sums))]
    centre = np.array([s // n for s in sums], np.int64)
    products = _summed(fit, lambda x: _exact_products(x - centre), "decimal(38,0)")
    rest = [s % n for s in sums]
    # Products were taken from the whole part of the mean; its fraction is exact here.
    size = range(len(sums))
    covariance = np.array([[np.longdouble(n * int(products[i, j]) - rest[i] * rest[j]) / n / n for j in size] for i in size])
    variances, vectors = refined_eigenvectors(covariance)
    kept = min(components, int((variances > variances[0] * len(sums) * np.finfo(float).eps).sum()))
    if not kept:
        return None
    return Whitening(n, tuple(sums), vectors[:, :kept].astype(float), variances[:kept].astype(float),
                     float(np.trace(covariance)))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    def products(x):
        rows = np.column_stack([model.whitened(x), np.ones(len(x))])
        return rows.T @ rows

    found = _summed(fit, products, "double")
    size = len(model.variances)
    total = np.array([[found[i, j] for j in range(size + 1)] for i in range(size + 1)]) / model.n
    covariance = total[:size, :size] - np.outer(total[size, :size], total[size, :size])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten_embeddings(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every embedding, one row per embedding and component.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors fitted),
    deviation (see ``Whitening.deviations``), whitened, explained (the component's share of all
    variance) and identity_error (of the whole fit).  Vectors that are null or hold a null, NaN or
    infinite entry are left out, as are those of another length than most.  Copies are fitted once
    but returned each.  A table whose vectors do not vary gives no rows.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), on_grid(F.col(vector_col)).alias("x"))
    rows = rows.where("x IS NOT NULL AND size(x) > 0")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (usual["size"] if usual else 0))
    fit = stored(rows.select("x").distinct(), "vectors")
    model = fit_whitening(fit, components)
    error = identity_error(fit, model) if model else 0.0

    def run(batches):
        for batch in batches:
            if not model or not batch.num_rows:
                continue
            x, kept = _rows(batch.column("x")), len(model.variances)
            again = np.repeat(np.arange(len(x)), kept)
            deviations = pa.array(model.deviations(x), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(again)), pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                 pa.array(np.full(len(again), model.n)), deviations.take(pa.array(again)),
                 pa.array(model.whitened(x).reshape(-1)), pa.array(np.tile(model.variances / model.trace, len(x))),
                 pa.array(np.full(len(again), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, "
                                "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sixteen whitened components of all embeddings."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings"))
