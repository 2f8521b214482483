"""Recovery, backfill, merged locations, store weather and retried loads, on small cases with known answers."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pandas as pd
import pytest

from obsmart.operators import merge, quality, repair, rollup
from obsmart.plans import jobs
from obsmart.plans import repair as plans
from obsmart.schemas import FACT_SCHEMA, LOCATION_SCHEMA
from obsmart.sources.fetch import fetch_points, fetch_window


def _hour(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


def _fact(spark, keys):
    return spark.createDataFrame([(i, t, 52.0, 4.0, 1.0, 1000.0, 0.5, 1.0, 90.0, 1) for i, t in keys], FACT_SCHEMA)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def steady_provider(points, start, end, step, parameters, model):
    """Made-up readings, the same at every hour; a latitude of 66 stands for a point without data."""
    if points.lat.iloc[0] == 66:
        raise ValueError("no data")
    hours = pd.date_range(start, end, freq=step)
    return pd.DataFrame({"validdate": hours, "lat": points.lat.iloc[0], "lon": points.lon.iloc[0]} | dict.fromkeys(parameters, 1.0))


def test_backfill_fetches_only_missing_hours_and_only_once(spark):
    fact = _fact(spark, [(1, _hour(1, 0)), (1, _hour(1, 1)), (1, _hour(1, 5)), (2, _hour(1, 0)), (2, _hour(1, 2)),
                         (3, _hour(1, 7)), (None, _hour(1, 0)), (None, _hour(1, 9)), (4, _hour(1, 0)), (4, _hour(1, 2))])
    places = spark.createDataFrame(
        [(1, "a", "a", 53.0, 5.0, "x"), (1, "a", "a", 52.0, 6.0, "x"), (2, "b", "b", 95.0, 5.0, "x"), (4, "d", "d", 66.0, 5.0, "x")], LOCATION_SCHEMA
    )
    root = _folder()
    run = lambda: plans.backfill_missing_hours(spark, fact, places, steady_provider, f"{root}/fact", f"{root}/landing")
    first = run()
    rows = {(r.location_id, r.validdate, r.lat, r.lon) for r in first.appended.collect()}
    assert rows == {(1, _hour(1, h), 52.0, 6.0) for h in (2, 3, 4)}
    assert {(r.location_id, r.error) for r in first.left_out.collect()} == {(2, "no valid coordinates"), (4, "ValueError: no data")}
    assert run().appended.count() == 0


def test_neighbouring_gaps_share_a_call(spark):
    gaps = [(1, _hour(1, 2), _hour(1, 4)), (1, _hour(1, 9), _hour(1, 9)), (1, _hour(3, 9), _hour(3, 10)), (2, _hour(1, 5), _hour(1, 5))]
    spans = spark.createDataFrame(gaps, "location_id long, start timestamp_ntz, end timestamp_ntz")
    joined = {tuple(r) for r in repair.neighbouring_spans(spans).select("location_id", "start", "end").collect()}
    assert joined == {(1, _hour(1, 2), _hour(1, 9)), *gaps[2:]}


def test_hours_between_gaps_are_not_appended_again(spark):
    fact = _fact(spark, [(1, _hour(1, h)) for h in (0, 2, 3, 6)])
    places = spark.createDataFrame([(1, "a", "a", 52.0, 6.0, "x")], LOCATION_SCHEMA)
    root = _folder()
    done = plans.backfill_missing_hours(spark, fact, places, steady_provider, f"{root}/fact", f"{root}/landing")
    assert sorted(r.validdate for r in done.appended.collect()) == [_hour(1, h) for h in (1, 4, 5)]


def test_recovery_appends_once(spark, sf_small):
    target = _folder() + "/weather_fact"
    assert jobs.recover_unloaded_job(spark, sf_small, target).count() > 0
    assert jobs.recover_unloaded_job(spark, sf_small, target).count() == 0


def test_places_join_in_chains(spark):
    rows = [(5, "Ghent ", "Main 1"), (3, "ghent", "MAIN 1"), (3, "Lund", "Ö 2"), (9, "lund", "ö 2"), (7, "Lund", None), (8, None, None)]
    places = spark.createDataFrame([(i, c, a, 1.0, 1.0, "x") for i, c, a in rows], LOCATION_SCHEMA)
    fact = _fact(spark, [(9, _hour(1, 0)), (9, _hour(1, 0)), (5, _hour(1, 0)), (7, _hour(1, 0)), (None, _hour(1, 0))])
    fact_path, places_path = plans.merge_duplicate_locations(spark, fact, places, _folder())
    merged = spark.read.parquet(fact_path)
    assert sorted(r.location_id or 0 for r in merged.collect()) == [0, 3, 3, 3, 7]
    left = spark.read.parquet(places_path)
    assert sorted(r.location_id for r in left.collect()) == [3, 3, 7, 8]
    assert repair.place_ids(left).count() == 0


def test_a_repeated_load_changes_nothing(spark):
    first, second = _fact(spark, [(1, _hour(1, 0)), (None, _hour(1, 1))]), _fact(spark, [(1, _hour(1, 2))])
    state = _folder() + "/state"
    merge.apply_changes(spark, state, first, "first")
    for _ in range(2):
        current = merge.apply_changes(spark, state, second, "second")
    assert {(r.location_id, r.n_t_2m_c, r.sum_precip_1h_mm) for r in current.collect()} == {(1, 2, 1.0), (None, 1, 0.5)}


def test_quarantine_of_an_empty_fact_is_empty(spark):
    root = _folder() + "/checked"
    quality.write_quarantine(_fact(spark, []), root)
    assert quality.read_quarantine(spark, root).count() == 0


def test_labels_differing_in_case_count_once(spark):
    fact = _fact(spark, [(1, _hour(1, 0)), (1, _hour(1, 0)), (None, _hour(1, 0)), (None, _hour(1, 0))])
    labels = spark.createDataFrame([(1, 1, "Clear", ""), (2, 1, " clear ", ""), (3, 1, "Sunny", "")], "condition_id long, symbol_code int, main_condition string, description string")
    got = {tuple(r) for r in rollup.condition_hours_by_label(fact, labels).collect()}
    assert got == {("clear", 2, 4), ("sunny", 2, 4)}


def test_one_call_serves_many_points(spark):
    calls = _folder()

    def counting(points, start, end, step, parameters, model):
        """Made-up readings; leaves a file behind for every call."""
        tempfile.mkstemp(dir=calls)
        return points[["lat", "lon"]].assign(validdate=start, **dict.fromkeys(parameters, 1.0))

    import os

    points = spark.range(40).selectExpr("1.0D + id as latitude", "2.0D as longitude")
    start, end = fetch_window(_hour(2, 10))
    assert len(fetch_points(points, counting, start, end).collect()) == 40
    assert len(os.listdir(calls)) <= spark.sparkContext.defaultParallelism
