import pytest

from tessera.operators.quality import missing_counts
from tessera.plans import listings as L
from tests.conftest import data_dir


def test_missing_counts_rules(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("", float("nan"), None), (None, None, 3),
                                ("  ", 2.0, 4)], "s string, d double, i int")
    got = {r.column_name: r.n_missing for r in missing_counts(df).collect()}
    assert got == {"s": 1, "d": 2, "i": 1}


def test_host_shares_sum_to_one(spark):
    rows = L.listing_host_concentration(spark, data_dir()).collect()
    assert sum(r.share for r in rows) == pytest.approx(1.0, rel=1e-12)
    counts = [r.n_listings for r in rows]
    assert counts == sorted(counts, reverse=True)
