"""Streaming jobs: restarts append nothing twice, bad batches are refused, results match batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from obsmart.functions.conform import conform_landed
from obsmart.operators import rollup
from obsmart.sinks.tables import append_fact
from obsmart.streaming import jobs as streams
from obsmart.streaming.landing import landed_stream

from .helpers import canon


def _split_landing(spark, src, parts=2):
    """Copy the landed rows into a fresh landing folder as ``parts`` files, by batch id."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = spark.read.parquet(src)
    ids = sorted(r.batch_id for r in landed.select("batch_id").distinct().collect())
    cut = ids[len(ids) // parts]
    return root, landed, [landed.where(F.col("batch_id") < cut), landed.where(F.col("batch_id") >= cut)]


def _drop(df, folder, name):
    """Land ``df`` as new files directly in the landing folder (``name`` is for the reader)."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_incremental_ingest_restarts_without_repeats(spark, sf_small):
    root, landed, parts = _split_landing(spark, os.path.join(sf_small, "landed_readings.parquet"))
    landing, fact, ckpt = f"{root}/landing", f"{root}/fact", f"{root}/ckpt"
    _drop(parts[0], landing, "a")
    streams.incremental_ingest(landed_stream(spark, landing), fact, ckpt)
    first = streams.read_ingested_fact(spark, fact).count()
    streams.incremental_ingest(landed_stream(spark, landing), fact, ckpt)
    assert streams.read_ingested_fact(spark, fact).count() == first
    _drop(parts[1], landing, "b")
    streams.incremental_ingest(landed_stream(spark, landing), fact, ckpt)
    got = streams.read_ingested_fact(spark, fact)
    assert canon(got.collect()) == canon(conform_landed(landed).collect())


def test_incremental_ingest_refuses_null_coordinates(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = spark.read.parquet(os.path.join(sf_small, "landed_readings.parquet"))
    # Made-up fault: one row loses its latitude.
    bad = landed.limit(5).withColumn("lat", F.when(F.col("batch_id") >= 0, F.lit(None).cast("double")))
    _drop(bad, f"{root}/landing", "a")
    with pytest.raises(Exception, match="micro-batch refused"):
        streams.incremental_ingest(landed_stream(spark, f"{root}/landing"), f"{root}/fact", f"{root}/ckpt")
    assert not os.path.exists(f"{root}/fact") or not [
        f for f in os.listdir(f"{root}/fact") if f.startswith("observation_date")
    ]


def test_streaming_summary_over_two_arrivals_equals_batch(spark, sf_small):
    root, landed, parts = _split_landing(spark, os.path.join(sf_small, "landed_readings.parquet"))
    locs = spark.read.parquet(os.path.join(sf_small, "location_dim.parquet"))
    landing, out, ckpt = f"{root}/landing", f"{root}/summary", f"{root}/ckpt"
    for name, part in zip("ab", parts):
        _drop(part, landing, name)
        streams.streaming_daily_summary(landed_stream(spark, landing), locs, out, ckpt)
    got = spark.read.parquet(out).select(*rollup.DAILY_SUMMARY_COLUMNS)
    expected = rollup.daily_summary(conform_landed(landed), locs)
    assert canon(got.collect()) == canon(expected.collect())


def test_dedup_keeps_earliest_landing_across_arrivals(spark, odd_dir):
    root, landed, parts = _split_landing(spark, os.path.join(odd_dir, "landed_readings.parquet"))
    landing, out, ckpt = f"{root}/landing", f"{root}/dedup", f"{root}/ckpt"
    for name, part in zip("ab", parts):
        _drop(part, landing, name)
        streams.streaming_dedup_readings(landed_stream(spark, landing), out, ckpt)
    got = streams.read_epoch_table(spark, out, streams.DEDUP_COLUMNS)
    keys = got.groupBy("location_id", "validdate").count()
    assert keys.where("count > 1").count() == 0
    conformed = conform_landed(landed, keep=("batch_id", "fetched_at")).where("location_id IS NOT NULL")
    assert got.count() == conformed.select("location_id", "validdate").distinct().count()


def test_dedup_single_arrival_takes_earliest_landing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = spark.read.parquet(os.path.join(odd_dir, "landed_readings.parquet"))
    _drop(landed, f"{root}/landing", "a")
    streams.streaming_dedup_readings(landed_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt")
    got = streams.read_epoch_table(spark, f"{root}/out", streams.DEDUP_COLUMNS)
    conformed = conform_landed(landed, keep=("batch_id", "fetched_at")).where("location_id IS NOT NULL")
    first = conformed.groupBy("location_id", "validdate").agg(
        F.min(F.struct("fetched_at", "batch_id")).alias("f")
    ).select("location_id", "validdate", "f.fetched_at", "f.batch_id")
    assert canon(got.select("location_id", "validdate", "fetched_at", "batch_id").collect()) == canon(first.collect())


def test_streaming_summary_rerun_without_input_changes_nothing(spark, sf_small):
    root, landed, parts = _split_landing(spark, os.path.join(sf_small, "landed_readings.parquet"))
    locs = spark.read.parquet(os.path.join(sf_small, "location_dim.parquet"))
    landing, out, ckpt = f"{root}/landing", f"{root}/summary", f"{root}/ckpt"
    _drop(landed, landing, "a")
    streams.streaming_daily_summary(landed_stream(spark, landing), locs, out, ckpt)
    first = canon(spark.read.parquet(out).collect())
    streams.streaming_daily_summary(landed_stream(spark, landing), locs, out, ckpt)
    assert canon(spark.read.parquet(out).collect()) == first


def _landings(landed):
    """The landed rows as one frame for each landing time, in order of landing."""
    times = [r[0] for r in landed.select("fetched_at").distinct().orderBy("fetched_at").limit(4).collect()]
    return [landed.where(F.col("fetched_at") == F.lit(t)) for t in times]


def test_incremental_ingest_joins_rows_that_are_there(spark, sf_small):
    root, landed, parts = _split_landing(spark, os.path.join(sf_small, "landed_readings.parquet"))
    landing, fact, ckpt = f"{root}/landing", f"{root}/fact", f"{root}/ckpt"
    batch = conform_landed(landed.limit(50))
    append_fact(spark, batch, fact)
    for name, part in zip("ab", parts):
        _drop(part, landing, name)
        streams.incremental_ingest(landed_stream(spark, landing), fact, ckpt)
    append_fact(spark, batch, fact)
    expected = conform_landed(landed).unionByName(batch).unionByName(batch)
    assert canon(streams.read_ingested_fact(spark, fact).collect()) == canon(expected.collect())


@pytest.mark.parametrize("backwards", [False, True])
def test_dedup_takes_earliest_landing_in_any_order(spark, odd_dir, backwards):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _landings(spark.read.parquet(os.path.join(odd_dir, "landed_readings.parquet")))
    # Made up: the last landing repeats the first one's hours with a later time.
    parts.append(parts[0].withColumn("fetched_at", F.expr("fetched_at + interval 900 days")))
    for part in reversed(parts) if backwards else parts:
        _drop(part, f"{root}/landing", "a")
        streams.streaming_dedup_readings(landed_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt")
    rows = [conform_landed(p, keep=("batch_id", "fetched_at")).where("location_id is not null") for p in parts]
    first = {}
    for r in (x for part in rows for x in part.collect()):
        key = (r.location_id, r.validdate)
        first[key] = min(first.get(key, (r.fetched_at, r.batch_id)), (r.fetched_at, r.batch_id))
    got = streams.read_epoch_table(spark, f"{root}/out", streams.DEDUP_COLUMNS).collect()
    assert {(r.location_id, r.validdate): (r.fetched_at, r.batch_id) for r in got} == first and len(got) == len(first)


def test_summary_replaces_the_group_without_location(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = spark.read.parquet(os.path.join(sf_small, "landed_readings.parquet")).limit(6)
    nameless = landed.withColumn("location_id", F.lit(None).cast("long")).coalesce(1)
    locs = spark.read.parquet(os.path.join(sf_small, "location_dim.parquet"))
    for _ in range(2):
        _drop(nameless, f"{root}/landing", "a")
        streams.streaming_daily_summary(landed_stream(spark, f"{root}/landing"), locs, f"{root}/out", f"{root}/ckpt")
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == got.select("observation_date").distinct().count()


def test_late_rows_compare_with_earlier_landings_only(spark):
    # Made-up landings: the one fetched last arrives first.
    schema = "batch_id long, fetched_at timestamp, validdate timestamp"
    late = spark.createDataFrame([(2, dt.datetime(2025, 1, 20), dt.datetime(2025, 1, 19))], schema)
    early = spark.createDataFrame([(1, dt.datetime(2025, 1, 10), dt.datetime(2025, 1, 9))], schema)
    known = streams.late_rows(late).groupBy("_f").agg(F.max("_v").alias("_m"))
    assert [r.is_late for r in streams.late_rows(early, known).collect()] == [False]
    old = late.withColumn("fetched_at", F.expr("fetched_at + interval 1 day")).withColumn("validdate", F.expr("validdate - interval 5 days"))
    assert [r.lag_hours for r in streams.late_rows(old, known).collect()] == [120.0]
