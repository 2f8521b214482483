"""The parallel fetch and the hourly ingest, with stand-in providers built here."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest

from obsmart.sinks.tables import read_fact
from obsmart.plans.ingest import ingest_observations
from obsmart.schemas import LOCATION_SCHEMA
from obsmart.sources.fetch import MAIN_PARAMETERS

AS_OF = dt.datetime(2025, 3, 2, 10, 37, 11)


def flaky_provider(points, start, end, step, parameters, model):
    """Made-up readings; location 3 always fails, as an unreachable provider would."""
    lid = int(points.location_id.iloc[0])
    if lid == 3:
        raise ConnectionError("provider unreachable")
    hours = pd.date_range(start, end, freq="1h")
    frame = pd.DataFrame({"validdate": hours, "lat": points.lat.iloc[0], "lon": points.lon.iloc[0]})
    for p in parameters:
        frame[p] = float("nan") if p == "t_2m:C" and lid == 2 else 1.0
    return frame


def failing_provider(points, start, end, step, parameters, model):
    raise TimeoutError("no answer")


def _locations(spark):
    rows = [(i, f"c{i}", f"a{i}", 50.0 + i, 4.0, "X") for i in (1, 2, 3, 4)]
    return spark.createDataFrame(rows, LOCATION_SCHEMA)


def test_one_failed_location_is_rejected_and_the_rest_load(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = ingest_observations(spark, _locations(spark), flaky_provider, AS_OF, f"{root}/fact", f"{root}/landing")
    assert result.appended.count() == 75
    rejects = result.rejects.collect()
    assert [(r.location_id, r.error.split(":")[0]) for r in rejects] == [(3, "ConnectionError")]
    assert result.metrics == {"locations_found": 4, "rows_fetched": 75, "locations_rejected": 1, "rows_loaded": 75}
    nan_rows = result.appended.where("location_id = 2").select("t_2m_c").distinct().collect()
    assert [r.t_2m_c for r in nan_rows] == [None]
    hours = sorted(r.validdate for r in result.appended.where("location_id = 1").collect())
    assert hours[0] == dt.datetime(2025, 3, 1, 10) and hours[-1] == dt.datetime(2025, 3, 2, 10)


def test_all_failures_write_nothing_and_succeed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = ingest_observations(spark, _locations(spark), failing_provider, AS_OF, f"{root}/fact", f"{root}/landing")
    assert result.appended is None
    assert result.rejects.count() == 4
    import os

    assert not os.path.exists(f"{root}/fact")


def test_missing_parameter_is_a_failed_fetch(spark):
    def partial(points, start, end, step, parameters, model):
        frame = flaky_provider(points, start, end, step, parameters, model)
        return frame.drop(columns=["precip_1h:mm"])

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = ingest_observations(spark, _locations(spark), partial, AS_OF, f"{root}/fact", f"{root}/landing")
    assert result.appended is None
    assert all("precip_1h:mm" in r.error or "Connection" in r.error for r in result.rejects.collect())
    assert len(MAIN_PARAMETERS) == 6


def test_point_fetch_is_all_or_nothing(spark):
    from obsmart.sources.fetch import fetch_points, fetch_window

    start, end = fetch_window(AS_OF)
    params = ("t_2m:C", "precip_1h:mm", "wind_speed_10m:ms")
    points = spark.createDataFrame([(52.0, 4.0), (53.0, 5.0)], "latitude double, longitude double")
    rows = fetch_points(points, flaky_provider_points, start, end, parameters=params)
    assert rows.count() == 50
    assert rows.columns == ["lat", "lon", "validdate", *params]
    bad = spark.createDataFrame([(52.0, 4.0), (-1.0, 5.0)], "latitude double, longitude double")
    with pytest.raises(Exception, match="no data for this point"):
        fetch_points(bad, flaky_provider_points, start, end, parameters=params).collect()


def flaky_provider_points(points, start, end, step, parameters, model):
    """Made-up point readings; a negative latitude stands for a point the provider rejects."""
    if (points.lat < 0).any():
        raise ValueError("no data for this point")
    hours = pd.DataFrame({"validdate": pd.date_range(start, end, freq="1h")})
    frame = points[["lat", "lon"]].merge(hours, how="cross")
    for p in parameters:
        frame[p] = 0.5
    return frame


def test_point_ingest_round_trips_through_json_lines(spark):
    from obsmart.plans.ingest import ingest_points_via_handoff

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    points = spark.createDataFrame([(52.0, 4.0), (53.5, 5.25)], "latitude double, longitude double")
    raw = ingest_points_via_handoff(spark, points, flaky_provider_points, AS_OF, f"{root}/handoff", f"{root}/raw")
    rows = raw.collect()
    assert len(rows) == 50
    assert raw.columns == ["lat", "lon", "validdate", "t_2m:C", "precip_1h:mm", "wind_speed_10m:ms"]
    assert dict(raw.dtypes)["validdate"] == "timestamp_ntz" and dict(raw.dtypes)["t_2m:C"] == "double"
    assert min(r.validdate for r in rows) == dt.datetime(2025, 3, 1, 10)
    again = ingest_points_via_handoff(spark, points, flaky_provider_points, AS_OF, f"{root}/handoff2", f"{root}/raw")
    assert again.count() == 100


def test_overlapping_daily_runs_keep_the_shared_hour_twice(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    one = _locations(spark).where("location_id = 1")
    for as_of in (AS_OF, AS_OF + dt.timedelta(days=1)):
        result = ingest_observations(spark, one, flaky_provider, as_of, f"{root}/fact", f"{root}/landing")
        assert result.appended.count() == result.metrics["rows_loaded"] == 25
    fact = read_fact(spark, f"{root}/fact")
    assert fact.count() == 50
    assert fact.select("validdate").distinct().count() == 49
