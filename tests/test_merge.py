"""Keyed merges: batch order, re-application and incremental state."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from obsmart.operators import merge, rollup

from .helpers import canon


def _canon(df):
    return canon(df.collect())


def test_upsert_one_batch_at_a_time_equals_all_at_once(spark, sf_small):
    landed = spark.read.parquet(os.path.join(sf_small, "landed_readings.parquet"))
    # The first eight landings, in landing order, are the batches merged.
    order = (
        landed.groupBy("batch_id", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
        .orderBy("fetched_at", "batch_id").limit(8).collect()
    )
    chosen = F.lit(False)
    for b in order:
        chosen = chosen | ((F.col("batch_id") == b.batch_id) & (F.col("fetched_at") == b.fetched_at))
    landed = landed.where(chosen)
    step = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current"
    for b in order:
        merge.upsert_hourly_readings(
            spark, step, landed.where((F.col("batch_id") == b.batch_id) & (F.col("fetched_at") == b.fetched_at))
        )
    once = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current"
    all_at_once = _canon(merge.upsert_hourly_readings(spark, once, landed))
    assert _canon(merge.read_current(spark, step)) == all_at_once
    again = merge.upsert_hourly_readings(spark, once, landed.where(F.col("batch_id") == order[0].batch_id))
    assert _canon(again) == all_at_once


def test_revision_report_rows_are_real_changes(spark, odd_dir):
    landed = spark.read.parquet(os.path.join(odd_dir, "landed_readings.parquet"))
    report = merge.forecast_revision_report(landed).collect()
    assert report
    for r in report:
        assert r.landing_no > 1
        assert (r.prev_fetched_at, r.prev_batch_id) < (r.fetched_at, r.batch_id)


def test_incremental_state_equals_full_rebuild(spark, odd_dir):
    fact = spark.read.parquet(os.path.join(odd_dir, "weather_fact.parquet"))
    locs = spark.read.parquet(os.path.join(odd_dir, "location_dim.parquet"))
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    for part in fact.randomSplit([0.3, 0.3, 0.4], seed=7):
        current = merge.apply_changes(spark, state, part)
    inc = merge.summary_from_state(current, locs)
    full = rollup.daily_summary(fact, locs)

    assert canon(inc.collect()) == canon(full.collect())


def test_revision_report_matches_brute_force(spark, odd_dir):
    import math

    import pandas as pd

    path = os.path.join(odd_dir, "landed_readings.parquet")
    pdf = pd.read_parquet(path)
    pdf = pdf[pdf.location_id.notna()].copy()
    pdf["validdate"] = pd.to_datetime(pdf.validdate, utc=True).dt.tz_localize(None)
    pdf["weather_symbol_1h_idx"] = pdf.weather_symbol_1h_idx.map(lambda v: None if pd.isna(v) else math.trunc(v))
    measures = list(merge.ALL_MEASURES)
    per = (
        pdf.groupby(["location_id", "validdate", "fetched_at", "batch_id"], dropna=False)[measures]
        .max()
        .reset_index()
        .sort_values(["location_id", "validdate", "fetched_at", "batch_id"])
    )
    keys = ["location_id", "validdate"]
    prev = per.groupby(keys)[measures].shift(1)
    has_prev = per.groupby(keys).cumcount() > 0
    same = pd.concat(
        [(per[m] == prev[m]) | (per[m].isna() & prev[m].isna()) for m in measures], axis=1
    ).all(axis=1)
    changed = per[has_prev & ~same]
    expected = {
        (int(r.location_id), r.validdate.to_pydatetime(), int(r.batch_id)) for r in changed.itertuples(index=False)
    }
    landed = spark.read.parquet(path)
    got = {
        (r.location_id, r.validdate, r.batch_id)
        for r in merge.forecast_revision_report(landed).select("location_id", "validdate", "batch_id").collect()
    }
    assert got == expected
