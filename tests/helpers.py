"""Shared test helpers: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "weather_fact",
    "landed_readings",
    "location_dim",
    "weather_condition_dim",
    "point_batches",
    "store_seed",
    "store_files",
    "ingest_runs",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def canon(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def utc_rows(df) -> list[tuple]:
    """Collect rows, turning zoned timestamps into UTC wall times (session zone aside)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.to_utc_timestamp(F.col(f"`{f.name}`"), df.sparkSession.conf.get("spark.sql.session.timeZone")).cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return [tuple(r) for r in df.select(*cols).collect()]


def assert_matches_sql(df, con, sql: str) -> None:
    got = canon(utc_rows(df))
    exp_rows = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert list(df.columns) == names
    exp = canon(exp_rows)
    assert len(got) == len(exp)
    assert got == exp
