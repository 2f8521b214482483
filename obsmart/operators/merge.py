"""Keyed merges of landed batches, revision reports and incremental rollups.

Parquet has no MERGE, so the current readings are stored partitioned by UTC day
and a merge rewrites only the partitions its new rows touch: it reads those
partitions, reduces them together with the new rows and overwrites just
them. The reduction gives the same table for batches applied one by one, all at
once, or twice (latest landing wins, ties broken by batch id, per-measure
maximum within a landing). The daily state needs no merge: each load writes its
own sums, which add up when read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart.functions.conform import conform_landed
from obsmart.operators.rollup import DAY_KEYS, MEAN_MEASURES, enrich_location, with_observation_date
from obsmart.schemas import ALL_MEASURES, DAILY_SUMMARY_COLUMNS, MEASURES
from obsmart.sinks.tables import LOAD_PARTITION, by_date, merge_into_partitions

CURRENT_KEY = ("location_id", "validdate")
CURRENT_COLUMNS = ("location_id", "validdate", "lat", "lon") + ALL_MEASURES + ("batch_id", "fetched_at")


def landed_current_rows(landed: DataFrame) -> DataFrame:
    """Landed rows in current-table shape: conformed, NULL ids dropped."""
    conformed = conform_landed(landed, keep=("batch_id", "fetched_at"))
    return conformed.where(F.col("location_id").isNotNull()).select(*CURRENT_COLUMNS)


def reduce_current(rows: DataFrame) -> DataFrame:
    """One row per (location, hour): the latest landing, per-measure maximum within it.

    Two partial-aggregating steps: rows of one landing fold into their
    per-measure maxima, then landings fold into the greatest
    (fetched_at, batch_id).
    """
    per_landing = rows.groupBy(*CURRENT_KEY, "fetched_at", "batch_id").agg(
        *[F.max(c).alias(c) for c in ("lat", "lon") + ALL_MEASURES]
    )
    latest = per_landing.groupBy(*CURRENT_KEY).agg(
        F.max(
            F.struct("fetched_at", "batch_id", *[F.col(c) for c in ("lat", "lon") + ALL_MEASURES])
        ).alias("r")
    )
    return latest.select(*CURRENT_KEY, *[F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS[2:]])


CURRENT_PARTITION = "observation_date"


def _dated_current(rows: DataFrame) -> DataFrame:
    return reduce_current(rows).withColumn(CURRENT_PARTITION, F.to_date("validdate"))


def upsert_hourly_readings(spark: SparkSession, path: str, landed: DataFrame) -> DataFrame:
    """Merge landed batches into the current-readings table at ``path``; return the table.

    Matched (location, hour) keys are updated and new keys inserted, by
    rewriting only the dates the batches touch.
    """
    rows = landed_current_rows(landed).withColumn(CURRENT_PARTITION, F.to_date("validdate"))
    merge_into_partitions(
        spark,
        rows,
        path,
        CURRENT_PARTITION,
        lambda both: _dated_current(both.drop(CURRENT_PARTITION)),
        order_keys=CURRENT_KEY,
    )
    return read_current(spark, path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current-readings table without its partition column."""
    return spark.read.parquet(path).select(*CURRENT_COLUMNS)


# --- revision report -------------------------------------------------------


def forecast_revision_report(landed: DataFrame) -> DataFrame:
    """How later landings revised values already landed for the same location and hour.

    Each landing of a key is reduced to one row (per-measure maximum, NaN as
    NULL), landings of a key are ordered by (fetched_at, batch_id), and every
    landing after the first is compared with the one before it. A row is
    reported when any measure changed (NULL to value counts as a change);
    ``delta_*`` is new minus previous. Window partitions are one key's
    landings, a handful of rows.
    """
    rows = landed_current_rows(landed)
    per_landing = rows.groupBy(*CURRENT_KEY, "fetched_at", "batch_id").agg(
        *[F.max(c).alias(c) for c in ALL_MEASURES]
    )
    w = Window.partitionBy(*CURRENT_KEY).orderBy("fetched_at", "batch_id")
    prev = {c: F.lag(c).over(w) for c in ALL_MEASURES}
    with_prev = per_landing.select(
        *CURRENT_KEY,
        "batch_id",
        "fetched_at",
        F.lag("batch_id").over(w).alias("prev_batch_id"),
        F.lag("fetched_at").over(w).alias("prev_fetched_at"),
        F.row_number().over(w).alias("landing_no"),
        *[F.col(c) for c in ALL_MEASURES],
        *[prev[c].alias(f"_prev_{c}") for c in ALL_MEASURES],
    )
    changed = None
    for c in ALL_MEASURES:
        diff = ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
        changed = diff if changed is None else (changed | diff)
    deltas = [(F.col(c) - F.col(f"_prev_{c}")).cast("double").alias(f"delta_{c}") for c in ALL_MEASURES]
    return with_prev.where((F.col("landing_no") > 1) & changed).select(
        *CURRENT_KEY,
        "landing_no",
        "prev_batch_id",
        "prev_fetched_at",
        "batch_id",
        "fetched_at",
        *deltas,
        F.greatest(*[F.abs(F.col(f"delta_{c}")) for c in MEASURES if c != "wind_dir_10m_d"]).alias(
            "max_abs_delta"
        ),
    )


# --- incremental daily summary ---------------------------------------------

_STATE_SUMS = {m: (f"sum_{m}", f"n_{m}") for m in MEAN_MEASURES + ("precip_1h_mm",)}


STATE_PARTITION = "month"


def daily_state(fact_rows: DataFrame) -> DataFrame:
    """Additive state per location and UTC day: sum and count of each measure.

    States of disjoint row sets add up, so new rows update the state without
    rereading old ones. Each row also carries its month, the state table's
    partition, which keeps the number of folders low.
    """
    aggs = []
    for m, (s, n) in _STATE_SUMS.items():
        aggs += [F.sum(m).alias(s), F.count(m).alias(n)]
    state = with_observation_date(fact_rows).groupBy(*DAY_KEYS).agg(*aggs)
    return state.withColumn(STATE_PARTITION, F.trunc("observation_date", "month"))


def summary_from_state(state: DataFrame, locations: DataFrame) -> DataFrame:
    """The daily summary from the additive state (means are sum / count)."""
    cols = [F.col(k) for k in DAY_KEYS]
    for m in MEAN_MEASURES:
        s, n = _STATE_SUMS[m]
        cols.append(F.when(F.col(n) > 0, F.col(s) / F.col(n)).alias(f"avg_{m}"))
    s, n = _STATE_SUMS["precip_1h_mm"]
    cols.append(F.when(F.col(n) > 0, F.col(s)).alias("total_precip_1h_mm"))
    return enrich_location(state.select(*cols), locations).select(*DAILY_SUMMARY_COLUMNS)


def apply_changes(spark: SparkSession, state_path: str, new_fact_rows: DataFrame, load: str | None = None) -> DataFrame:
    """Add new fact rows to the stored daily state and return the whole state.

    Every load keeps its own additive rows, one per location-day, in its own
    folders. Applying a load again under the same name replaces what it wrote
    before, so a retried run doesn't count anything twice. Without a name,
    every call adds its rows.
    """
    write_changes(new_fact_rows, state_path, load or f"changes-{uuid.uuid4().hex}")
    return _sum_states(_stored_states(spark, state_path))


def write_changes(new_fact_rows: DataFrame, state_path: str, load: str) -> None:
    """Store the additive state of new fact rows as one load, which replaces an earlier one of that name."""
    rows = by_date(daily_state(new_fact_rows), STATE_PARTITION)
    (
        rows.withColumn(LOAD_PARTITION, F.lit(load))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(STATE_PARTITION, LOAD_PARTITION)
        .parquet(state_path)
    )


def changed_state(spark: SparkSession, state_path: str, load: str) -> DataFrame:
    """The whole state of the location-days that a load touched; other months are not read."""
    stored = _stored_states(spark, state_path)
    touched = stored.where(F.col(LOAD_PARTITION) == load)
    months = [r[0] for r in touched.select(STATE_PARTITION).distinct().collect()]
    days = touched.select(*(F.col(k).alias(f"_{k}") for k in DAY_KEYS))
    same_day = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in DAY_KEYS]
    return _sum_states(stored.where(F.col(STATE_PARTITION).isin(months)).join(days, same_day, "left_semi"))


def _stored_states(spark: SparkSession, state_path: str) -> DataFrame:
    return spark.read.schema(f"{_state_columns()}, {LOAD_PARTITION} string").parquet(state_path)


def _state_columns() -> str:
    sums = ", ".join(f"{s} double, {n} long" for s, n in _STATE_SUMS.values())
    return f"location_id long, observation_date date, {sums}, {STATE_PARTITION} date"


def _sum_states(rows: DataFrame) -> DataFrame:
    aggs = []
    for s, n in _STATE_SUMS.values():
        aggs += [F.sum(s).alias(s), F.sum(n).alias(n)]
    # The month follows from the day, so grouping by it too changes nothing.
    return rows.groupBy(*DAY_KEYS, STATE_PARTITION).agg(*aggs)


# Reference SQL (DuckDB).

UPSERT_HOURLY_READINGS_SQL = """
WITH l AS (
  SELECT location_id, timezone('UTC', validdate) AS validdate, fetched_at, batch_id,
         max(lat) AS lat, max(lon) AS lon,
         max(t_2m_c) FILTER (WHERE NOT isnan(t_2m_c)) AS t_2m_c,
         max(msl_pressure_hpa) FILTER (WHERE NOT isnan(msl_pressure_hpa)) AS msl_pressure_hpa,
         max(precip_1h_mm) FILTER (WHERE NOT isnan(precip_1h_mm)) AS precip_1h_mm,
         max(wind_speed_10m_ms) FILTER (WHERE NOT isnan(wind_speed_10m_ms)) AS wind_speed_10m_ms,
         max(wind_dir_10m_d) FILTER (WHERE NOT isnan(wind_dir_10m_d)) AS wind_dir_10m_d,
         max(TRY_CAST(trunc(weather_symbol_1h_idx) AS INTEGER))
           FILTER (WHERE NOT isnan(weather_symbol_1h_idx)) AS weather_symbol_1h_idx
  FROM landed_readings WHERE location_id IS NOT NULL GROUP BY 1, 2, 3, 4),
r AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, validdate
                               ORDER BY fetched_at DESC, batch_id DESC) AS rn
  FROM l)
SELECT location_id, validdate, lat, lon, t_2m_c, msl_pressure_hpa, precip_1h_mm,
       wind_speed_10m_ms, wind_dir_10m_d, weather_symbol_1h_idx, batch_id, fetched_at
FROM r WHERE rn = 1
"""
