"""Conforming provider batches to the fact table's names and types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart.functions.time import column_utc_wall_time
from obsmart.schemas import (
    MEASURES,
    PARAMETER_RENAMES,
    REQUIRED_LANDED_COLUMNS,
    SYMBOL,
)


class MissingColumnsError(ValueError):
    """A batch lacks columns the fact table needs."""


class RejectedLoadError(ValueError):
    """A batch holds rows the fact table cannot store (NULL time or coordinate)."""


def nan_to_null(c: Column | str) -> Column:
    """NaN (pandas' missing value) becomes SQL NULL; other values are kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def symbol_code(c: Column | str) -> Column:
    """Condition code as an integer: NaN to NULL, fraction dropped."""
    col = F.col(c) if isinstance(c, str) else c
    return nan_to_null(col).cast("int")


def conformed_columns(df: DataFrame) -> list[Column]:
    """Fact columns of a landed batch.

    ``validdate`` becomes UTC wall time, every measure turns NaN into NULL and
    the symbol becomes an integer. Ids and coordinates pass unchanged.
    """
    cols: list[Column] = [
        F.col("location_id").cast("long").alias("location_id"),
        column_utc_wall_time(df, "validdate").alias("validdate"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
    ]
    cols += [nan_to_null(F.col(m).cast("double")).alias(m) for m in MEASURES]
    cols.append(symbol_code(F.col(SYMBOL).cast("double")).alias(SYMBOL))
    return cols


def conform_landed(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """A landed batch in fact-table shape, plus any ``keep`` columns after them."""
    require_columns(df, REQUIRED_LANDED_COLUMNS)
    return df.select(*conformed_columns(df), *[F.col(k) for k in keep])


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail when any required column is absent (names compare case-insensitively)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"batch lacks required columns: {', '.join(missing)}")


def select_required(df: DataFrame, required: Iterable[str] = REQUIRED_LANDED_COLUMNS) -> DataFrame:
    """Keep exactly the required columns, in order; extras are dropped.

    A missing column is an error raised before any data is read.
    """
    required = list(required)
    require_columns(df, required)
    return df.select(*required)


def rename_parameters(df: DataFrame, renames: Mapping[str, str] = PARAMETER_RENAMES) -> DataFrame:
    """Rename provider parameter columns, then upper-case every column name.

    ``t_2m:C`` becomes ``T_2M_C``; a column already named ``t_2m_c`` becomes
    ``T_2M_C`` too. Values and column order are kept.
    """
    names = [renames.get(c, c).upper() for c in df.columns]
    return df.toDF(*names)


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name, keeping values and order."""
    return df.toDF(*[c.upper() for c in df.columns])


def missing_key_filter() -> Column:
    """Rows the fact cannot store: NULL time or coordinate."""
    return F.col("validdate").isNull() | F.col("lat").isNull() | F.col("lon").isNull()


def enforce_schema(df: DataFrame) -> DataFrame:
    """Conform a landed batch to the fact's declared types and validate it.

    Raises ``RejectedLoadError`` when any row lacks its time or a coordinate,
    so nothing from the batch can reach a table. The check reads only the
    three key columns.
    """
    conformed = conform_landed(df)
    validate_keys(conformed)
    return conformed


def validate_keys(conformed: DataFrame) -> None:
    """Raise when any row has a NULL ``validdate``, ``lat`` or ``lon``."""
    bad = conformed.select("validdate", "lat", "lon").where(missing_key_filter())
    if bad.limit(1).count() > 0:
        counts = bad.agg(
            F.count_if(F.col("validdate").isNull()).alias("validdate"),
            F.count_if(F.col("lat").isNull()).alias("lat"),
            F.count_if(F.col("lon").isNull()).alias("lon"),
        ).first()
        raise RejectedLoadError(
            "load rejected, NULL keys: "
            + ", ".join(f"{k}={counts[k]}" for k in ("validdate", "lat", "lon"))
        )


# Reference SQL (DuckDB). NaN is recognised through its text form because
# DuckDB may fold isnan() using Parquet statistics, which leave NaN out.


def _nan_null_sql(c: str) -> str:
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END"


CONFORMED_LANDED_SQL = (
    "SELECT location_id, timezone('UTC', validdate) AS validdate, lat, lon, "
    + ", ".join(f"{_nan_null_sql(m)} AS {m}" for m in MEASURES)
    + f", TRY_CAST(trunc({_nan_null_sql(SYMBOL)}) AS INTEGER) AS {SYMBOL}"
    + "{extra} FROM landed_readings"
)

ENFORCE_SCHEMA_SQL = CONFORMED_LANDED_SQL.format(extra="")

APPEND_FACT_SQL = "SELECT * FROM weather_fact UNION ALL " + ENFORCE_SCHEMA_SQL

UNION_BATCHES_SQL = (
    "SELECT *, CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS TIMESTAMPTZ) AS fetched_at "
    "FROM weather_fact UNION ALL " + CONFORMED_LANDED_SQL.format(extra=", batch_id, fetched_at")
)

SELECT_REQUIRED_SQL = "SELECT " + ", ".join(REQUIRED_LANDED_COLUMNS) + " FROM landed_readings"

RENAME_PARAMETERS_SQL = (
    "SELECT batch_id AS BATCH_ID, fetched_at AS FETCHED_AT, lat AS LAT, lon AS LON, "
    "validdate AS VALIDDATE, t_2m_c AS T_2M_C, msl_pressure_hpa AS MSL_PRESSURE_HPA, "
    "precip_1h_mm AS PRECIP_1H_MM, wind_speed_10m_ms AS WIND_SPEED_10M_MS, "
    "wind_dir_10m_d AS WIND_DIR_10M_D, weather_symbol_1h_idx AS WEATHER_SYMBOL_1H_IDX, "
    "location_id AS LOCATION_ID FROM landed_readings"
)

UPPERCASE_COLUMNS_SQL = (
    "SELECT location_id AS LOCATION_ID, city AS CITY, address AS ADDRESS, latitude AS LATITUDE, "
    "longitude AS LONGITUDE, country AS COUNTRY FROM location_dim"
)

TO_OBSERVATION_DATE_SQL = (
    "SELECT batch_id, validdate, CAST(timezone('UTC', validdate) AS DATE) AS observation_date "
    "FROM landed_readings"
)
