"""Gap-free indexes and surrogate keys over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from obsmart.operators.dimensions import dense_index


def test_dense_index_over_many_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(13)
    rows = dense_index(df, [F.col("k").asc()], "idx", start=1).collect()
    assert sorted(r.idx for r in rows) == list(range(1, 5001))
    assert all(r.idx == r.k + 1 for r in rows)


def test_dense_index_with_ties_and_nulls(spark):
    data = [(None,), (3,), (3,), (1,), (None,), (2,)] * 50
    df = spark.createDataFrame(data, "k int").repartition(5)
    rows = dense_index(df, [F.col("k").asc_nulls_first()], "idx").collect()
    assert sorted(r.idx for r in rows) == list(range(len(data)))
    by_idx = [r.k for r in sorted(rows, key=lambda r: r.idx)]
    assert by_idx == sorted(by_idx, key=lambda k: (k is not None, k or 0))


def test_dense_index_spreads_a_large_tie(spark):
    df = spark.range(0, 6000).select(F.lit(1).alias("k"), F.col("id").alias("v")).repartition(7)
    rows = dense_index(df, [F.col("k").asc()], "idx").collect()
    assert sorted(r.idx for r in rows) == list(range(6000))
    assert sorted(r.v for r in rows) == list(range(6000))
    assert "_tie" not in rows[0].asDict()
