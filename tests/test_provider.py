"""The provider as a table and the schedule as a stream, with a stand-in that notes what it is asked for."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from obsmart.functions.time import wall_time_literal
from obsmart.plans.repair import stored_fact
from obsmart.sources.fetch import MAIN_PARAMETERS, fetch_per_location
from obsmart.sources.provider import read_provider
from obsmart.streaming.schedule import catch_up, due_runs

from .helpers import canon

START, END = dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 2, 10)


@pytest.fixture
def provider(tmp_path):
    log = str(tmp_path / "calls")

    def noting(points, start, end, step, parameters, model):
        """Made-up readings; each call is noted as a line with its place and window."""
        point = points.iloc[0]
        with open(log, "a") as f:
            f.write(f"{int(point.location_id)} {start} {end}\n")
        if pd.isna(point.lat):
            raise ValueError("no coordinates")
        hours = pd.date_range(start, end, freq=step)
        return pd.DataFrame({"lat": point.lat, "lon": point.lon, "validdate": hours} | {p: float(point.location_id) for p in parameters})

    def calls():
        with open(log) as f:
            return sorted(f.read().splitlines())

    return noting, calls


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame([(1, 48.0, 9.0), (2, 47.0, 8.0), (3, None, 7.0)], "location_id long, latitude double, longitude double")


def test_same_rows_as_the_fetch(spark, places, provider):
    rows = read_provider(spark, places, provider[0], START, END)
    assert canon(rows.collect()) == canon(fetch_per_location(places, provider[0], START, END).collect())
    assert rows.where("error is not null").count() == 1 and rows.where("error is null").count() == 50


def test_filters_shorten_what_is_asked_for(spark, places, provider):
    noting, calls = provider
    rows = read_provider(spark, places, noting, START, END)
    bound = wall_time_literal(END - dt.timedelta(hours=2, minutes=30))
    got = rows.where((F.col("validdate") >= bound) & (F.col("location_id") == 2)).collect()
    assert [r.validdate.hour for r in got] == [8, 9, 10]
    assert calls() == ["2 2025-03-02 08:00:00 2025-03-02 10:00:00"]
    assert rows.where(F.col("validdate") > wall_time_literal(END)).count() == 0


def test_a_start_after_an_outage_makes_each_missed_run_once(spark, places, provider, tmp_path):
    noting, calls = provider

    def start(now):
        due = due_runs(spark, dt.datetime(2025, 3, 1, 7, 30), now)
        catch_up(due, places, noting, f"{tmp_path}/fact", f"{tmp_path}/rejects", f"{tmp_path}/landing", f"{tmp_path}/checkpoint")
        return stored_fact(spark, f"{tmp_path}/fact")

    first = start(dt.datetime(2025, 3, 4, 9))
    assert first.count() == 3 * 25 * 2
    assert [c for c in calls() if c[0] == "1"] == [f"1 2025-03-0{d - 1} 00:00:00 2025-03-0{d} 00:00:00" for d in (2, 3, 4)]
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 3
    # Nothing new is due; then one more run is.
    assert start(dt.datetime(2025, 3, 4, 23)).count() == 150
    assert start(dt.datetime(2025, 3, 5, 0)).count() == 200 and len(calls()) == 12
    assert set(first.columns) >= {p.replace(":", "_").lower() for p in MAIN_PARAMETERS}


def test_without_a_last_success_only_the_newest_run_is_due(spark, tmp_path):
    due = due_runs(spark, None, dt.datetime(2025, 3, 4, 9))
    seen = []
    query = due.writeStream.foreachBatch(lambda b, _: seen.extend(b.collect())).option("checkpointLocation", f"{tmp_path}/c")
    query.trigger(availableNow=True).start().awaitTermination()
    assert [r.due_at for r in seen] == [dt.datetime(2025, 3, 4)]
