"""Data-quality checks and reports on the fact, landings and dimensions.

Checks are aggregates: each one reads only the columns it tests, aggregates
map-side before its shuffle, and returns a small report table rather than
collecting rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart.functions.time import column_utc_date, column_utc_wall_time, hours_between, wall_time_literal
from obsmart.schemas import FACT_SCHEMA, INVALID_SENTINEL, MEASURES, SYMBOL

# --- not-null checks -------------------------------------------------------


class UnknownColumnError(ValueError):
    """A check names a column its table does not have."""


def null_counts(df: DataFrame, table: str, columns: Sequence[str], label: str = "table_name") -> DataFrame:
    """One row per column: NULLs in it and whether the check passes (zero NULLs).

    NaN is a value, not NULL. Every column is counted in one pass, then the
    single result row is unpivoted.
    """
    present = {c.lower() for c in df.columns}
    unknown = [c for c in columns if c.lower() not in present]
    if unknown:
        raise UnknownColumnError(f"{table} has no column(s) {', '.join(unknown)}")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "null_count")
    return long.select(
        F.lit(table).alias(label),
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        (F.col("null_count") == 0).alias("passed"),
    )


def not_null_report(checks: Mapping[str, tuple[DataFrame, Sequence[str]]], label: str = "table_name") -> DataFrame:
    """Not-null checks over several tables: ``{name: (frame, columns)}``."""
    parts = [null_counts(df, name, cols, label) for name, (df, cols) in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- keys ------------------------------------------------------------------


def primary_key_check(keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that repeat, and NULL keys, per table: ``{name: (frame, key)}``.

    An empty result means every key is valid. Identical repeated rows count
    as separate occurrences.
    """
    parts = []
    for name, (df, key) in keys.items():
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counts.where((F.col("occurrences") > 1) | F.col("key_value").isNull()).select(
                F.lit(name).alias("table_name"),
                F.col("key_value").cast("long").alias("key_value"),
                "occurrences",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- freshness -------------------------------------------------------------


def source_freshness(
    sources: Mapping[str, tuple[DataFrame, str]],
    as_of: dt.datetime,
    warn_after_hours: float = 24.0,
    error_after_hours: float = 48.0,
) -> DataFrame:
    """Age of each source's newest reading against ``as_of`` (UTC wall time).

    ``status`` is 'error' beyond ``error_after_hours``, 'warn' beyond
    ``warn_after_hours``, else 'pass'; an empty source is an error.
    """
    ref = wall_time_literal(as_of)
    parts = []
    for name, (df, col) in sources.items():
        newest = df.agg(F.max(column_utc_wall_time(df, col)).alias("newest"))
        parts.append(newest.select(F.lit(name).alias("source"), "newest"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = hours_between(ref, F.col("newest"))
    status = (
        F.when(F.col("newest").isNull(), F.lit("error"))
        .when(age > error_after_hours, F.lit("error"))
        .when(age > warn_after_hours, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return out.select("source", "newest", age.alias("age_hours"), status.alias("status"))


def source_load_times(sources: Mapping[str, DataFrame]) -> DataFrame:
    """When each source's files were last written, and how many there are.

    A load that stopped shows here even if its last readings look recent. Only
    file properties are read, no columns. A source without rows has no files.
    """
    parts = []
    for name, df in sources.items():
        files = df.groupBy("_metadata.file_path").agg(F.max("_metadata.file_modification_time").alias("written"))
        parts.append(files.agg(F.lit(name).alias("source"), F.max("written").alias("last_written"), F.count("written").alias("files")))
    return reduce(DataFrame.unionByName, parts)


# --- duplicates ------------------------------------------------------------

VALUE_COLUMNS = ("lat", "lon") + MEASURES + (SYMBOL,)


def duplicate_hours_report(fact: DataFrame) -> DataFrame:
    """Location-hours held more than once, and how many distinct versions they have.

    Rows first collapse to distinct value tuples (NULL equals NULL in
    grouping), before and after a shuffle on all values; then the tuples of a
    location-hour are counted. So no hour's copies, nor all readings without
    an id, are gathered in one task.
    """
    versions = fact.groupBy("location_id", "validdate", *VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_hour = versions.groupBy("location_id", "validdate").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_hour.where(F.col("copies") > 1).select(
        "location_id", "validdate", F.col("copies").cast("long"), F.col("versions").cast("long")
    )


def normalise_text(c: Column) -> Column:
    """Trim surrounding white space (any Unicode space) and lower-case."""
    return F.lower(trim_space(c))


def trim_space(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def duplicate_location_report(locations: DataFrame) -> DataFrame:
    """Places entered more than once under different ids.

    City and address are compared trimmed and lower-cased; rows missing
    either are ignored. The id list of a place is bounded by how often that
    one place was entered.
    """
    norm = locations.where(F.col("city").isNotNull() & F.col("address").isNotNull()).select(
        normalise_text(F.col("city")).alias("city_norm"),
        normalise_text(F.col("address")).alias("address_norm"),
        "location_id",
    )
    per_id = norm.groupBy("city_norm", "address_norm", "location_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_id.groupBy("city_norm", "address_norm").agg(
        F.count("location_id").alias("id_count"),
        F.sum("n").alias("row_count"),
        F.array_sort(F.collect_list("location_id")).alias("ids"),
    )
    return grouped.where(F.col("id_count") >= 2).select(
        "city_norm", "address_norm", F.col("id_count").cast("long"), F.col("row_count").cast("long"), "ids"
    )


# --- referential checks ----------------------------------------------------


def unknown_location_report(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Fact location ids with no dimension row (and the NULL id), with counts and range.

    The fact is aggregated to one row per id before the anti-join, so the
    join sees ids, not readings.
    """
    per_id = fact.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("validdate").alias("first_validdate"),
        F.max("validdate").alias("last_validdate"),
    )
    known = locations.select("location_id").distinct()
    return per_id.join(known, "location_id", "left_anti")


def unmapped_condition_codes(fact: DataFrame, conditions: DataFrame) -> DataFrame:
    """Condition codes used by readings that have no label in the condition dimension."""
    per_code = (
        fact.where(F.col(SYMBOL).isNotNull())
        .groupBy(F.col(SYMBOL).alias("symbol_code"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = conditions.select("symbol_code").distinct()
    return per_code.join(known, "symbol_code", "left_anti").select(
        F.col("symbol_code").cast("int"), "row_count"
    )


def duplicate_condition_codes(conditions: DataFrame) -> DataFrame:
    """Condition codes listed more than once, with every label they carry.

    A code entered twice (say with a trailing space or different case) makes
    any join on the code double its readings.
    """
    return (
        conditions.groupBy("symbol_code")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.array_sort(F.collect_list("main_condition")).alias("labels"),
        )
        .where(F.col("entries") > 1)
        .select(F.col("symbol_code").cast("int"), F.col("entries").cast("long"), "labels")
    )


# --- quarantine ------------------------------------------------------------


def bad_reading_reason() -> Column:
    """Why a fact row is unusable, by the first failing rule; NULL for a clean row."""
    invalid = None
    for m in MEASURES + (SYMBOL,):
        c = F.col(m).cast("double")
        cond = (c == F.lit(INVALID_SENTINEL)) | F.isnan(c)
        invalid = cond if invalid is None else (invalid | cond)
    return (
        F.when(F.col("location_id").isNull(), F.lit("null_location"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("null_coordinate"))
        .when(F.coalesce(invalid, F.lit(False)), F.lit("invalid_value"))
    )


CLEAN = "clean"


def write_quarantine(fact: DataFrame, root: str) -> tuple[str, str]:
    """Tag and store readings in one pass: clean rows and quarantined rows by reason.

    One scan and one write: rows land in ``<root>/status=clean`` (the clean
    table) or ``<root>/status=<reason>`` (the quarantine partitions), so the
    fact is read once however many outputs there are. Returns the clean
    table's path and the root whose non-clean partitions form the
    quarantine table (see ``read_quarantine``).
    """
    tagged = fact.withColumn("status", F.coalesce(bad_reading_reason(), F.lit(CLEAN)))
    tagged.write.mode("overwrite").partitionBy("status").parquet(root)
    return f"{root}/status={CLEAN}", root


def read_quarantine(spark, root: str) -> DataFrame:
    """Quarantined readings with their reason (partition-pruned read of the root)."""
    # The declared columns also fit a table without any rows.
    schema = T.StructType([*FACT_SCHEMA.fields, T.StructField("status", T.StringType())])
    rows = spark.read.schema(schema).parquet(root).where(F.col("status") != F.lit(CLEAN))
    return rows.withColumnRenamed("status", "reason")


# --- coverage and landings -------------------------------------------------


def hourly_coverage(fact: DataFrame) -> DataFrame:
    """Hours present and missing out of 24 per location and UTC day, with row counts.

    The hours of a day are bits of one number, so that tasks hold a group for
    each day and not for each hour. Readings off the full hour have a number for
    each minute and second they fall on, as every distinct time counts.
    """
    time = column_utc_wall_time(fact, "validdate")
    hour = F.call_function("shiftleft", F.lit(1), F.coalesce(F.hour(time), F.lit(0)))
    times = fact.where(F.col("location_id").isNotNull()).select(
        "location_id",
        F.to_date(time).alias("observation_date"),
        F.minute(time).alias("minute"),
        F.extract(F.lit("SECOND"), time).alias("second"),
        hour.alias("hour"),
    )
    per_time = times.groupBy("location_id", "observation_date", "minute", "second").agg(
        F.bit_count(F.bit_or("hour")).alias("hours"), F.count(F.lit(1)).alias("rows")
    )
    per_day = per_time.groupBy("location_id", "observation_date").agg(F.sum("hours").alias("hours"), F.sum("rows").alias("rows"))
    return per_day.select(
        "location_id",
        "observation_date",
        F.col("hours").cast("int").alias("hours_present"),
        (F.lit(24) - F.col("hours")).cast("int").alias("hours_missing"),
        F.col("rows").cast("long"),
    )


def batch_retry_report(landed: DataFrame) -> DataFrame:
    """Batches that landed more than once, comparing first and all landings."""
    landings = landed.groupBy("batch_id", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    per_batch = landings.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by("n", "fetched_at").alias("rows_first"),
        F.sum("n").alias("rows_total"),
    )
    return per_batch.where(F.col("landings") > 1).select(
        "batch_id",
        F.col("landings").cast("long"),
        "first_fetched_at",
        "last_fetched_at",
        F.col("rows_first").cast("long"),
        F.col("rows_total").cast("long"),
    )


def load_metrics(landed: DataFrame) -> DataFrame:
    """Per landed batch: locations found, rows fetched, rows loadable, batch width."""
    width = len(landed.columns)
    loadable = F.col("validdate").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return landed.groupBy("batch_id").agg(
        F.count_distinct("location_id").alias("locations_found"),
        F.count(F.lit(1)).alias("rows_fetched"),
        F.count_if(loadable).alias("rows_loaded"),
        F.lit(width).cast("int").alias("column_count"),
        F.min("fetched_at").alias("first_fetched_at"),
    ).select(
        "batch_id",
        F.col("locations_found").cast("long"),
        F.col("rows_fetched").cast("long"),
        F.col("rows_loaded").cast("long"),
        "column_count",
        "first_fetched_at",
    )


def late_arrival_report(landed: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Per landed batch: rows, rows landing more than ``late_after_hours`` after their hour."""
    delay = (F.unix_micros("fetched_at") - F.unix_micros("validdate")) / F.lit(3_600_000_000.0)
    return (
        landed.select("batch_id", delay.alias("delay_hours"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_hours") > late_after_hours).alias("late_rows"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
        .select("batch_id", F.col("rows").cast("long"), F.col("late_rows").cast("long"), "max_delay_hours")
    )


# Reference SQL (DuckDB) for the checks.

NOT_NULL_REPORT_SQL = """
SELECT 'weather_fact' AS table_name, column_name, null_count, null_count = 0 AS passed
FROM (UNPIVOT (SELECT count(*) - count(location_id) AS location_id,
                      count(*) - count(validdate) AS validdate,
                      count(*) - count(lat) AS lat, count(*) - count(lon) AS lon,
                      count(*) - count(t_2m_c) AS t_2m_c,
                      count(*) - count(msl_pressure_hpa) AS msl_pressure_hpa,
                      count(*) - count(precip_1h_mm) AS precip_1h_mm,
                      count(*) - count(wind_speed_10m_ms) AS wind_speed_10m_ms,
                      count(*) - count(wind_dir_10m_d) AS wind_dir_10m_d,
                      count(*) - count(weather_symbol_1h_idx) AS weather_symbol_1h_idx
               FROM weather_fact)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'location_dim', column_name, null_count, null_count = 0
FROM (UNPIVOT (SELECT count(*) - count(location_id) AS location_id,
                      count(*) - count(city) AS city, count(*) - count(address) AS address,
                      count(*) - count(latitude) AS latitude,
                      count(*) - count(longitude) AS longitude,
                      count(*) - count(country) AS country
               FROM location_dim)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

PRIMARY_KEY_CHECK_SQL = """
SELECT 'location_dim' AS table_name, location_id AS key_value, count(*) AS occurrences
FROM location_dim GROUP BY location_id HAVING count(*) > 1 OR location_id IS NULL
UNION ALL
SELECT 'weather_condition_dim', condition_id, count(*)
FROM weather_condition_dim GROUP BY condition_id HAVING count(*) > 1 OR condition_id IS NULL
"""

SOURCE_FRESHNESS_SQL = """
WITH s AS (
  SELECT 'weather_fact' AS source, max(validdate) AS newest FROM weather_fact
  UNION ALL
  SELECT 'landed_readings', max(timezone('UTC', validdate)) FROM landed_readings),
a AS (SELECT source, newest,
             epoch_us(TIMESTAMP '2026-01-02 00:00:00' - newest) / 3600000000.0 AS age_hours
      FROM s)
SELECT source, newest, age_hours,
       CASE WHEN newest IS NULL OR age_hours > 48 THEN 'error'
            WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

DUPLICATE_HOURS_REPORT_SQL = """
WITH v AS (
  SELECT location_id, validdate, count(*) AS n FROM weather_fact
  GROUP BY location_id, validdate, lat, lon, t_2m_c, msl_pressure_hpa, precip_1h_mm,
           wind_speed_10m_ms, wind_dir_10m_d, weather_symbol_1h_idx)
SELECT location_id, validdate, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM v GROUP BY location_id, validdate HAVING sum(n) > 1
"""

UNKNOWN_LOCATION_REPORT_SQL = """
SELECT location_id, count(*) AS row_count, min(validdate) AS first_validdate,
       max(validdate) AS last_validdate
FROM weather_fact f
WHERE location_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM location_dim l WHERE l.location_id = f.location_id)
GROUP BY location_id
"""

UNMAPPED_CONDITION_CODES_SQL = """
SELECT weather_symbol_1h_idx AS symbol_code, count(*) AS row_count
FROM weather_fact f
WHERE weather_symbol_1h_idx IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weather_condition_dim c
                  WHERE c.symbol_code = f.weather_symbol_1h_idx)
GROUP BY 1
"""

QUARANTINE_BAD_READINGS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN location_id IS NULL THEN 'null_location'
    WHEN lat IS NULL OR lon IS NULL THEN 'null_coordinate'
    WHEN t_2m_c = -999 OR msl_pressure_hpa = -999 OR precip_1h_mm = -999
      OR wind_speed_10m_ms = -999 OR wind_dir_10m_d = -999 OR weather_symbol_1h_idx = -999
      OR lower(CAST(t_2m_c AS VARCHAR)) = 'nan' OR lower(CAST(msl_pressure_hpa AS VARCHAR)) = 'nan'
      OR lower(CAST(precip_1h_mm AS VARCHAR)) = 'nan'
      OR lower(CAST(wind_speed_10m_ms AS VARCHAR)) = 'nan'
      OR lower(CAST(wind_dir_10m_d AS VARCHAR)) = 'nan' THEN 'invalid_value' END AS reason
  FROM weather_fact)
WHERE reason IS NOT NULL
"""

RUN_MODEL_TESTS_SQL = """
WITH s AS (
  SELECT a.location_id, a.observation_date
  FROM (SELECT location_id, CAST(validdate AS DATE) AS observation_date FROM weather_fact
        GROUP BY 1, 2) a
  LEFT JOIN location_dim l ON a.location_id = l.location_id)
SELECT m AS model, c AS column_name, n AS null_count, n = 0 AS passed FROM (
  SELECT 'staging_weather_fact_base' AS m, 'validdate' AS c, count(*) - count(validdate) AS n FROM weather_fact
  UNION ALL SELECT 'staging_weather_fact_base', 'lat', count(*) - count(lat) FROM weather_fact
  UNION ALL SELECT 'staging_weather_fact_base', 'lon', count(*) - count(lon) FROM weather_fact
  UNION ALL SELECT 'base_prod_weather_fact', 'validdate', count(*) - count(validdate) FROM weather_fact
  UNION ALL SELECT 'base_prod_weather_fact', 'lat', count(*) - count(lat) FROM weather_fact
  UNION ALL SELECT 'base_prod_weather_fact', 'lon', count(*) - count(lon) FROM weather_fact
  UNION ALL SELECT 'ops_staging_weather_daily', 'location_id', count(*) - count(location_id) FROM s
  UNION ALL SELECT 'ops_staging_weather_daily', 'observation_date', count(*) - count(observation_date) FROM s)
"""

HOURLY_COVERAGE_SQL = """
SELECT location_id, CAST(validdate AS DATE) AS observation_date,
       CAST(count(DISTINCT validdate) AS INTEGER) AS hours_present,
       CAST(24 - count(DISTINCT validdate) AS INTEGER) AS hours_missing,
       count(*) AS rows
FROM weather_fact WHERE location_id IS NOT NULL GROUP BY 1, 2
"""

BATCH_RETRY_REPORT_SQL = """
WITH l AS (SELECT batch_id, fetched_at, count(*) AS n FROM landed_readings GROUP BY 1, 2)
SELECT batch_id, count(*) AS landings, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at, arg_min(n, fetched_at) AS rows_first,
       CAST(sum(n) AS BIGINT) AS rows_total
FROM l GROUP BY batch_id HAVING count(*) > 1
"""

LOAD_METRICS_SQL = """
SELECT batch_id, count(DISTINCT location_id) AS locations_found, count(*) AS rows_fetched,
       count(*) FILTER (WHERE validdate IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
         AS rows_loaded,
       12 AS column_count, min(fetched_at) AS first_fetched_at
FROM landed_readings GROUP BY batch_id
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT batch_id, (epoch_us(fetched_at) - epoch_us(validdate)) / 3600000000.0 AS h
           FROM landed_readings)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE h > 48) AS late_rows,
       max(h) AS max_delay_hours
FROM d GROUP BY batch_id
"""

DUPLICATE_LOCATION_REPORT_SQL = """
WITH n AS (
  SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_norm,
         lower(regexp_replace(address, '^\\s+|\\s+$', '', 'g')) AS address_norm, location_id
  FROM location_dim WHERE city IS NOT NULL AND address IS NOT NULL)
SELECT city_norm, address_norm, count(DISTINCT location_id) AS id_count, count(*) AS row_count,
       list_sort(list(DISTINCT location_id)) AS ids
FROM n GROUP BY 1, 2 HAVING count(DISTINCT location_id) >= 2
"""

DUPLICATE_CONDITION_CODES_SQL = """
SELECT symbol_code, count(*) AS entries, list_sort(list(main_condition)) AS labels
FROM weather_condition_dim GROUP BY symbol_code HAVING count(*) > 1
"""
