import pytest
from pyspark.sql import functions as F

from tessera.operators import ranking


def _rank_by_hand(rows):
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    pos, out = {}, {}
    for i, r in enumerate(order):
        key = (r[0], r[1])
        if key not in pos:
            pos[key] = i + 1
    for r in rows:
        out.setdefault((r[0], r[1]), pos[(r[0], r[1])])
    return out


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_positions_with_a_hot_key(spark, ranges):
    # A third of the rows share one key; they must tie and share one position.
    rows = [(5, "hot")] * 300 + [(i % 17 if i % 11 else None, f"k{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "s bigint, k string")
    got = ranking.positions(df, ["s", "k"], [F.col("s").desc_nulls_last(), F.col("k").asc()],
                            num_ranges=ranges).collect()
    assert len(got) == len(rows)
    want = _rank_by_hand(rows)
    assert all(r.position == want[(r.s, r.k)] for r in got)
    assert {r.position for r in got if r.k == "hot"} == {want[(5, "hot")]}


@pytest.mark.parametrize("ranges", [1, 5])
def test_row_index_is_dense_and_ordered(spark, ranges):
    df = spark.createDataFrame([(i * 7 % 1009,) for i in range(1009)], "v bigint")
    got = sorted((r.v, r.row_index) for r in
                 ranking.row_index(df, [F.col("v").asc()], num_ranges=ranges).collect())
    assert [i for _, i in got] == list(range(1009))


def test_rows_at_max_keeps_ties_and_ignores_null(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", None)], "n string, v bigint")
    assert sorted(r.n for r in ranking.rows_at_max(df, "v").collect()) == ["a", "b"]
    empty = spark.createDataFrame([("d", None)], "n string, v bigint")
    assert ranking.rows_at_max(empty, "v").count() == 0


def test_kth_smallest(spark):
    df = spark.createDataFrame([(f"{i:03d}",) for i in range(50)], "id string")
    assert df.where(F.col("id") <= ranking.kth_smallest(df, "id", 10)).count() == 10
    assert df.where(F.col("id") <= ranking.kth_smallest(df, "id", 500)).count() == 50


@pytest.mark.parametrize("fan_in", [2, 64])
def test_smallest_values_tree(spark, fan_in):
    df = spark.createDataFrame([(f"{(i * 37) % 1000:04d}",) for i in range(1000)],
                               "id string").repartition(9)
    got = [r.id for r in ranking.smallest_values(df, "id", 25, fan_in=fan_in).collect()]
    assert sorted(got) == [f"{i:04d}" for i in range(25)]
    cut = ranking.kth_smallest(df, "id", 25, fan_in=fan_in)
    assert df.where(F.col("id") <= cut).count() == 25
