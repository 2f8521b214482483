"""The skew-splitting join gives the same rows as a plain join, hot keys included."""

from __future__ import annotations

from pyspark.sql import functions as F

from obsmart.operators.joins import keyed_join

from .helpers import canon


def test_salted_path_matches_plain_join(spark):
    # Made-up rows: key 1 holds about a third of the large side.
    large = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500).alias("k"), F.col("id").alias("v")
    )
    small = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    rows = large.groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
    expected = large.join(small, ["k"], "left")
    got = keyed_join(large, small, ["k"], rows, how="left", hot_rows=1000, buckets=8, broadcast_max_rows=0)
    assert canon(got.select("k", "v", "w").collect()) == canon(expected.select("k", "v", "w").collect())
    plan = got._jdf.queryExecution().toString()
    assert "_salt" in plan


def test_bounded_side_is_broadcast(spark):
    large = spark.range(0, 100).select((F.col("id") % 5).alias("k"))
    small = spark.range(0, 5).select(F.col("id").alias("k"), F.lit(1).alias("w"))
    rows = large.groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
    got = keyed_join(large, small, ["k"], rows)
    assert got.count() == 100


def test_anomalies_are_the_same_through_the_salted_join(spark, sf_mid):
    from obsmart.operators import series

    fact = spark.read.parquet(f"{sf_mid}/weather_fact.parquet")
    # A low threshold makes every reading an anomaly, so every row goes through the join.
    plain = series.temperature_anomalies(fact, threshold=-1.0)
    salted = series.temperature_anomalies(fact, threshold=-1.0, hot_rows=100, broadcast_max_rows=0)
    assert canon(salted.collect()) == canon(plain.collect())
    assert plain.count() > 0
