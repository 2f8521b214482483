"""Small hand-built cases with known answers: rollup, calendar, windows, conforming."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from obsmart.functions import conform
from obsmart.operators import dimensions, rollup
from obsmart.schemas import FACT_SCHEMA, LANDED_SCHEMA, LOCATION_SCHEMA


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


FACT_ROWS = [
    (1, "2025-03-01 22:00", 4.0, 1010.0, 0.5, 2.0, 350.0),
    (1, "2025-03-01 23:00", 6.0, 1012.0, None, 4.0, 10.0),
    (1, "2025-03-02 00:00", 2.0, 1008.0, 1.0, 3.0, 90.0),
    (1, "2025-03-02 00:00", 2.0, 1008.0, 1.0, 3.0, 90.0),
    (1, "2025-03-02 01:00", 5.0, 1011.0, 0.25, 6.0, 180.0),
    (2, "2025-03-01 12:00", None, None, None, None, None),
    (9, "2025-03-01 12:00", -1.5, 1000.0, 0.0, 1.0, 270.0),
    (None, "2025-03-01 12:00", 7.0, 1005.0, 0.75, 5.0, 45.0),
]


@pytest.fixture
def golden_fact(spark):
    rows = [(i, _ts(t), 52.0, 4.0, a, b, c, d, e, 1) for i, t, a, b, c, d, e in FACT_ROWS]
    return spark.createDataFrame(rows, FACT_SCHEMA)


@pytest.fixture
def golden_locations(spark):
    rows = [
        (1, "Northport", "Quay 1", 52.0, 4.0, "XX"),
        (2, "Southport", "Quay 2", 51.0, 4.0, "XX"),
        (3, "Westport", "Quay 3", 51.5, 3.0, "XX"),
    ]
    return spark.createDataFrame(rows, LOCATION_SCHEMA)


def test_daily_summary_golden(golden_fact, golden_locations):
    got = {
        (r.location_id, r.observation_date): tuple(r)[1:3] + tuple(r)[4:]
        for r in rollup.daily_summary(golden_fact, golden_locations).collect()
    }
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    assert got == {
        (1, d1): ("Northport", "XX", 5.0, 1011.0, 0.5, 3.0, 180.0),
        (1, d2): ("Northport", "XX", 3.0, 1009.0, 2.25, 4.0, 120.0),
        (2, d1): ("Southport", "XX", None, None, None, None, None),
        (9, d1): (None, None, -1.5, 1000.0, 0.0, 1.0, 270.0),
        (None, d1): (None, None, 7.0, 1005.0, 0.75, 5.0, 45.0),
    }


def test_precipitation_total_is_conserved(golden_fact):
    total = golden_fact.agg(F.sum("precip_1h_mm")).first()[0]
    daily = rollup.daily_precip_total(golden_fact).agg(F.sum("total_precip_1h_mm")).first()[0]
    assert daily == total


def test_duplicate_dimension_key_doubles_rows(spark, golden_fact, golden_locations):
    doubled = golden_locations.unionByName(golden_locations.where("location_id = 1"))
    n = rollup.daily_summary(golden_fact, doubled).where("location_id = 1").count()
    assert n == 4


def test_circular_mean_across_north(spark):
    rows = [(1, _ts("2025-03-01 00:00"), 0.0, 0.0, None, None, None, None, d, None) for d in (350.0, 10.0)]
    out = rollup.circular_wind_daily(spark.createDataFrame(rows, FACT_SCHEMA)).first()
    assert min(out.mean_dir, 360 - out.mean_dir) < 1e-9
    assert out.n_values == 2


def test_calendar_2025(spark):
    cal = dimensions.date_dim(spark, dt.date(2025, 1, 1), dt.date(2025, 12, 31))
    rows = {r.date_id: r for r in cal.collect()}
    assert len(rows) == 365
    assert sum(r.is_weekend for r in rows.values()) == 104
    expect = {
        1: (dt.date(2025, 1, 1), 3, 1, False),
        4: (dt.date(2025, 1, 4), 6, 1, True),
        5: (dt.date(2025, 1, 5), 0, 1, True),
        6: (dt.date(2025, 1, 6), 1, 2, False),
        362: (dt.date(2025, 12, 28), 0, 52, True),
        363: (dt.date(2025, 12, 29), 1, 1, False),
        365: (dt.date(2025, 12, 31), 3, 1, False),
    }
    for k, (d, dow, week, weekend) in expect.items():
        r = rows[k]
        assert (r.date, r.day_of_week, r.week_of_year, r.is_weekend) == (d, dow, week, weekend)
        assert r.year == 2025


def _landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def _landed_row(**over):
    base = dict(
        batch_id=1,
        fetched_at=dt.datetime(2025, 3, 2, 11, tzinfo=dt.timezone.utc),
        lat=52.0,
        lon=4.0,
        validdate=dt.datetime(2025, 3, 2, 10, tzinfo=dt.timezone.utc),
        t_2m_c=1.0,
        msl_pressure_hpa=1000.0,
        precip_1h_mm=0.0,
        wind_speed_10m_ms=2.0,
        wind_dir_10m_d=90.0,
        weather_symbol_1h_idx=3.7,
        location_id=1,
    )
    base.update(over)
    return tuple(base[f.name] for f in LANDED_SCHEMA.fields)


def test_nan_becomes_null_and_symbol_truncates(spark):
    df = _landed(spark, [_landed_row(t_2m_c=math.nan, weather_symbol_1h_idx=math.nan), _landed_row()])
    rows = conform.enforce_schema(df).orderBy(F.col("t_2m_c").asc_nulls_first()).collect()
    assert rows[0].t_2m_c is None and rows[0].weather_symbol_1h_idx is None
    assert rows[1].weather_symbol_1h_idx == 3
    assert rows[1].validdate == dt.datetime(2025, 3, 2, 10)


def test_null_coordinate_rejects_whole_load(spark):
    df = _landed(spark, [_landed_row(), _landed_row(lat=None)])
    with pytest.raises(conform.RejectedLoadError):
        conform.enforce_schema(df)


def test_select_required_fails_on_missing_column(spark):
    df = _landed(spark, [_landed_row()]).drop("precip_1h_mm")
    with pytest.raises(conform.MissingColumnsError):
        conform.select_required(df)


def test_rename_raw_parameter_names(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "`t_2m:C` double, `msl_pressure:hPa` double")
    assert conform.rename_parameters(df).columns == ["T_2M_C", "MSL_PRESSURE_HPA"]


def test_uppercase_names_still_resolve_lower_case(spark, golden_locations):
    up = conform.uppercase_columns(golden_locations)
    assert up.columns == ["LOCATION_ID", "CITY", "ADDRESS", "LATITUDE", "LONGITUDE", "COUNTRY"]
    assert up.select("city").count() == 3


def test_filter_date_bound_is_inclusive(spark):
    rows = [(1, _ts(t), 0.0, 0.0, None, None, None, None, None, None)
            for t in ("2024-12-31 23:00", "2025-01-01 00:00")]
    kept = dimensions.filter_date_bound(spark.createDataFrame(rows, FACT_SCHEMA), "2024-12-31").collect()
    assert [r.validdate for r in kept] == [_ts("2024-12-31 23:00")]


def test_unknown_column_is_an_error_not_a_pass(golden_fact):
    from obsmart.operators import quality

    with pytest.raises(quality.UnknownColumnError):
        quality.not_null_report({"weather_fact": (golden_fact, ("validdate", "no_such_column"))})


def test_condition_insert_skips_present_codes(spark):
    from obsmart.schemas import CONDITION_SCHEMA

    existing = spark.createDataFrame([(7, 1, "Clear", "Clear sky"), (9, 2, "Mainly Clear", "Mainly clear")], CONDITION_SCHEMA)
    # Made-up lookup rows: code 2 is already present, code 3 is listed twice.
    new = spark.createDataFrame(
        [(2, "Mainly Clear", "Mainly clear"), (3, "Partly Cloudy", "Partly cloudy"), (3, "Partly Cloudy", "Partly cloudy"), (4, "Overcast", "Overcast")],
        "symbol_code int, main_condition string, description string",
    )
    got = sorted(tuple(r) for r in dimensions.insert_conditions(new, existing).collect())
    assert got == [(10, 3, "Partly Cloudy", "Partly cloudy"), (11, 4, "Overcast", "Overcast")]


def test_quarantine_splits_in_one_pass(spark, golden_fact):
    import tempfile

    from obsmart.operators import quality

    # Made-up faults on top of the golden rows: a sentinel and a NULL coordinate.
    extra = spark.createDataFrame(
        [(5, _ts("2025-03-03 00:00"), 52.0, 4.0, -999.0, 1000.0, 0.0, 1.0, 1.0, 1),
         (6, _ts("2025-03-03 00:00"), None, 4.0, 1.0, 1000.0, 0.0, 1.0, 1.0, 1)],
        FACT_SCHEMA,
    )
    fact = golden_fact.unionByName(extra)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/checked"
    clean_path, _ = quality.write_quarantine(fact, root)
    bad = {(r.location_id, r.reason) for r in quality.read_quarantine(spark, root).collect()}
    assert bad == {(None, "null_location"), (5, "invalid_value"), (6, "null_coordinate")}
    assert spark.read.parquet(clean_path).count() == fact.count() - 3


def test_freshness_of_an_empty_source_is_an_error(spark, golden_fact):
    from obsmart.operators import quality

    empty = golden_fact.where(F.lit(False))
    rows = {
        r.source: r
        for r in quality.source_freshness(
            {"fact": (golden_fact, "validdate"), "empty": (empty, "validdate")},
            as_of=dt.datetime(2025, 3, 3, 0, 0),
        ).collect()
    }
    assert rows["empty"].newest is None and rows["empty"].status == "error"
    assert rows["fact"].age_hours == pytest.approx(23.0) and rows["fact"].status == "pass"
