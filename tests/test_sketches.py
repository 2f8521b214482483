"""Approximate aggregates checked against exact brute-force answers and their stated bounds."""

from __future__ import annotations

import os

import duckdb
import pytest

from obsmart.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def _path(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_locations_within_bound(spark, folder):
    exact = dict(
        (d, (n, r))
        for d, n, r in duckdb.sql(
            f"SELECT CAST(validdate AS DATE), count(DISTINCT location_id), count(*) "
            f"FROM '{_path(folder)}/weather_fact.parquet' GROUP BY 1"
        ).fetchall()
    )
    got = {r.observation_date: r for r in jobs.approx_daily_locations_job(spark, _path(folder)).collect()}
    assert set(got) == set(exact)
    for d, (n, rows) in exact.items():
        est = got[d].est_locations
        assert got[d].rows == rows
        assert abs(est - n) <= 0.05 * n
        if n <= 100:
            assert est == n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, folder):
    values = {}
    for lid, month, t in duckdb.sql(
        f"SELECT location_id, CAST(date_trunc('month', validdate) AS DATE), t_2m_c "
        f"FROM '{_path(folder)}/weather_fact.parquet' "
        f"WHERE location_id IS NOT NULL AND t_2m_c IS NOT NULL"
    ).fetchall():
        values.setdefault((lid, month), []).append(t)
    got = {(r.location_id, r.month): r for r in jobs.approx_temperature_quantiles_job(spark, _path(folder)).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        r = got[key]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, "quantile must be a value of the group"
            slack = 0.01 * n + 1
            assert any(abs(k - q * n) <= slack for k in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    path = _path(folder)
    total = duckdb.sql(f"SELECT count(*) FROM '{path}/weather_fact.parquet'").fetchall()[0][0]
    counts = dict(
        duckdb.sql(
            f"SELECT location_id, count(*) FROM '{path}/weather_fact.parquet' "
            f"WHERE location_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.location_id: r for r in jobs.heavy_hitter_locations_job(spark, path).collect()}
    for lid, c in counts.items():
        if c >= 0.01 * total:
            assert lid in got
    for lid, r in got.items():
        assert counts[lid] >= 0.005 * total
        assert abs(r.est_rows - counts[lid]) <= 0.001 * total
        assert r.share == pytest.approx(r.est_rows / total)


def test_daily_locations_are_exact_on_every_day(spark):
    from obsmart.operators.sketches import approx_daily_locations

    path = _path("sf0.1")
    exact = dict(
        duckdb.sql(
            f"SELECT CAST(validdate AS DATE), count(DISTINCT location_id) "
            f"FROM '{path}/weather_fact.parquet' GROUP BY 1"
        ).fetchall()
    )
    fact = spark.read.parquet(f"{path}/weather_fact.parquet")
    got = {r.observation_date: r.est_locations for r in approx_daily_locations(fact).collect()}
    assert got == exact
