"""Physical plans: one shuffle for the rollup, broadcast labels, pushed filters, pruned reads."""

from __future__ import annotations

import datetime as dt
import io
import re
from contextlib import redirect_stdout

from obsmart.operators import quality, rollup
from obsmart.plans import jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_summary_plan(spark, sf_small):
    fact = spark.read.parquet(f"{sf_small}/weather_fact.parquet")
    locs = spark.read.parquet(f"{sf_small}/location_dim.parquet")
    plan = _plan(rollup.daily_summary(fact, locs))
    assert plan.count("Arguments: hashpartitioning(") == 1
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan
    assert "partial_avg" in plan or "partial_sum" in plan


def test_date_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.filter_date_bound_job(spark, sf_small))
    assert "PushedFilters: [IsNotNull(validdate), LessThan(validdate" in plan


def test_location_scan_reads_three_columns(spark, sf_small):
    plan = _plan(jobs.scan_locations_job(spark, sf_small))
    assert "ReadSchema: struct<location_id:bigint,latitude:double,longitude:double>" in plan


def test_no_raw_readings_are_placed_by_location(spark, sf_small):
    """Raw rows meet by all their values; only partial results are placed by location."""
    from obsmart.operators import quality

    fact = spark.read.parquet(f"{sf_small}/weather_fact.parquet")
    locs = spark.read.parquet(f"{sf_small}/location_dim.parquet")
    for df in (rollup.dedup_daily_summary(fact, locs), quality.duplicate_hours_report(fact)):
        plan = _plan(df)
        placed = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
        assert len(placed) == 2
        assert any("wind_dir_10m_d" in line for line in placed)
        assert plan.count("partial_") >= 1 and "REPARTITION" not in plan


def test_series_windows_run_on_collapsed_hours(spark, sf_small):
    from obsmart.operators import series

    plan = _plan(series.wet_spells(spark.read.parquet(f"{sf_small}/weather_fact.parquet")))
    # The window's input is the per-location-hour aggregate, not raw readings.
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:]
    assert "Python" not in plan


def test_coverage_groups_days_not_hours(spark):
    times = [dt.datetime(2024, 5, 1, 0), dt.datetime(2024, 5, 1, 0), dt.datetime(2024, 5, 1, 0, 30), dt.datetime(2024, 5, 1, 23), dt.datetime(2024, 5, 2, 7)]
    fact = spark.createDataFrame([(1, t) for t in times] + [(None, times[0])], "location_id long, validdate timestamp_ntz")
    found = quality.hourly_coverage(fact)
    assert sorted(map(tuple, found.collect())) == [(1, dt.date(2024, 5, 1), 3, 21, 4), (1, dt.date(2024, 5, 2), 1, 23, 1)]
    assert not re.search(r"Keys.*validdate#", _plan(found))
