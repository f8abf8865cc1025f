"""Global positions and running totals without a single-partition window.

A window ordered over the whole table runs in one task.  Here rows are range
partitioned on the ordering instead: each range is ordered on its own, the
per-range totals (one row per range) give every range its starting offset,
and the two are added.  The range assignment is checkpointed once so both
uses of it agree even if tasks are retried.  Values summed are integers
(counts), so the totals are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.session import checkpoint

_PART = "_range_part"


def _exclusive_sums(group_by: Sequence[str], value: str, out: str):
    """Per-partition function: running sums of ``value`` before each row, restarting
    whenever the ``group_by`` values change.  Rows arrive sorted; batches carry
    the running sum across their boundary."""

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        last_key, carry = None, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                yield batch.append_column(out, pa.array([], pa.int64()))
                continue
            v = np.asarray(batch.column(value).to_numpy(zero_copy_only=False), dtype=np.int64)
            starts = np.zeros(n, dtype=bool)
            starts[0] = True
            for g in group_by:
                col = batch.column(g)
                if n > 1:
                    after, before = col.slice(1), col.slice(0, n - 1)
                    differ = pc.or_(pc.fill_null(pc.not_equal(after, before), False),
                                    pc.xor(pc.is_null(after), pc.is_null(before)))
                    starts[1:] |= np.asarray(differ.to_numpy(zero_copy_only=False), dtype=bool)
            segment = np.cumsum(starts) - 1
            first_rows = np.flatnonzero(starts)
            inclusive = np.cumsum(v)
            before_segment = inclusive[first_rows] - v[first_rows]
            exclusive = inclusive - v - before_segment[segment]
            first_key = tuple(batch.column(g)[0].as_py() for g in group_by)
            if last_key is not None and first_key == last_key:
                exclusive[segment == 0] += carry
            carry = int(exclusive[-1] + v[-1])
            last_key = tuple(batch.column(g)[n - 1].as_py() for g in group_by)
            yield batch.append_column(out, pa.array(exclusive, pa.int64()))

    return run


def running_total_before(df: DataFrame, order_by: Sequence[Column], value: str,
                         out: str, group_by: Sequence[str] = (),
                         num_ranges: int | None = None) -> DataFrame:
    """Add ``out``: the sum of the integer ``value`` over rows ordered before each row.

    Rows are ordered by ``order_by`` within each ``group_by`` group.  The
    ordering must be unique within a group (aggregate ties first), so "before"
    is well defined.  A large group spreads over several ranges.

    Each stored range is one partition, so the within-range sums are a local
    sort and one pass over Arrow batches; the only other work is the
    per-range totals.  No step moves the rows again after the range split.
    """
    group_cols = [F.col(g) for g in group_by]
    # Without a fixed count, adaptive execution may merge neighbouring small
    # ranges; merged ranges stay contiguous, so the offsets remain right.
    keys = [*group_cols, *order_by]
    split = (df.repartitionByRange(num_ranges, *keys) if num_ranges
             else df.repartitionByRange(*keys))
    ranged = split.withColumn(_PART, F.spark_partition_id())
    ranged = checkpoint(ranged)

    totals = ranged.groupBy(_PART, *group_by).agg(F.sum(value).alias("_range_total"))
    ahead = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per (range, group); without groups this is at most n rows.
    offsets = totals.select(_PART, *group_by, F.coalesce(F.sum("_range_total").over(ahead),
                                                         F.lit(0)).alias("_offset"))
    if not group_by:
        offsets = F.broadcast(offsets)

    schema = StructType(ranged.schema.fields + [StructField("_within", LongType(), False)])
    local = (ranged.sortWithinPartitions(*group_cols, *order_by)
                   .mapInArrow(_exclusive_sums(list(group_by), value, "_within"), schema))
    cond = [local[_PART] == offsets[_PART]] + [local[g].eqNullSafe(offsets[g]) for g in group_by]
    joined = local.join(offsets, cond, "inner")
    keep = [local[c] for c in df.columns]
    return joined.select(*keep, (offsets["_offset"] + local["_within"]).alias(out))


def row_index(df: DataFrame, order_by: Sequence[Column], out: str = "row_index",
              num_ranges: int | None = None) -> DataFrame:
    """Add a 0-based index in a unique ordering of the rows."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    return running_total_before(ones, order_by, "_one", out, num_ranges=num_ranges).drop("_one")


def positions(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
              out: str = "position", num_ranges: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + the number of rows strictly ahead in the ordering.

    ``keys`` are the columns the ordering reads; rows equal in all of them tie
    and share a position.  Ties are counted once per distinct key before the
    ranking, so a key repeated on a third of the rows is one ranked row, and
    the join back to the rows is a plain equi-join on the keys.
    """
    distinct_keys = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_total_before(distinct_keys, order_by, "_n", "_ahead",
                                  num_ranges=num_ranges)
    ranked = ranked.select(*keys, (F.col("_ahead") + 1).alias(out))
    cond = [df[k].eqNullSafe(ranked[k]) for k in keys]
    return df.join(ranked, cond, "inner").select(*[df[c] for c in df.columns], ranked[out])


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of an ordering; each task keeps at most ``k`` rows."""
    return df.orderBy(*order_by).limit(k)


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the column's maximum, ties included."""
    top = df.agg(F.max(value)).scalar()
    return df.where(F.col(value) == top)


def _first_rows(k: int):
    """Per-partition function: keep the first ``k`` rows of a sorted partition."""

    def run(batches):
        left = k
        for batch in batches:
            if left > 0:
                head = batch.slice(0, left)
                left -= head.num_rows
                yield head

    return run


def smallest_values(df: DataFrame, column: str, k: int, fan_in: int = 64) -> DataFrame:
    """The ``k`` smallest non-null values of ``column``, as a one-column DataFrame.

    Each partition keeps its own ``k`` smallest values; while more than
    ``fan_in`` partitions remain, the survivors are shuffled into ``fan_in``
    times fewer partitions and cut to ``k`` again.  The final merge therefore
    reads at most ``fan_in * k`` values, however many partitions the input has.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    parts = values.rdd.getNumPartitions()
    while parts > fan_in:
        values = (values.sortWithinPartitions(column)
                        .mapInArrow(_first_rows(k), values.schema))
        parts = -(-parts // fan_in)
        values = values.repartition(parts)
    return values.orderBy(F.col(column).asc()).limit(k)


def kth_smallest(df: DataFrame, column: str, k: int, fan_in: int = 64) -> Column:
    """A scalar column: the k-th smallest value of ``column`` (the largest if fewer rows).

    Only the one column takes part, through :func:`smallest_values`.
    """
    return smallest_values(df, column, k, fan_in).agg(F.max(column)).scalar()
