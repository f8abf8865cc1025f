"""Properties: merges equal direct aggregates, and results ignore partitioning."""

import os

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from tessera.operators.moments import merge_moments, moments

values = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 4)), min_size=1,
                  max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values)
def test_merged_moments_equal_direct(spark, rows):
    df = spark.createDataFrame([(str(c), v) for v, c in rows], "chunk string, price bigint")
    direct = moments(df, "price").first()
    merged = merge_moments(moments(df, "price", ["chunk"])).first()
    assert merged.n == direct.n == len(rows)
    assert merged.mean == pytest.approx(direct.mean, rel=1e-9, abs=1e-6)
    assert merged.variance == pytest.approx(direct.variance, rel=1e-6, abs=1e-3)
