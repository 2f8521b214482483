"""Dimensions: dense indexes, surrogate keys, calendars and location loads.

A gap-free index in a global order cannot come from an unpartitioned window
(one task would hold every row). ``dense_index`` instead range-partitions
the rows by the order, numbers rows inside each partition, and adds the
running row count of the partitions before it, which is a table with one row
per partition. The numbered rows are checkpointed once so both passes see
the same partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart.functions.time import calendar_columns, column_utc_date, floor_hour, wall_time_literal
from obsmart.operators.quality import trim_space
from obsmart.session import ensure_checkpoint_dir


def dense_index(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "idx",
    start: int = 0,
    offset: Column | int | None = None,
) -> DataFrame:
    """Add a gap-free index in the given order, from ``start`` (plus ``offset``).

    Works for any number of rows: each task numbers only its own range of
    the order; per-partition counts (one row per partition) give each range
    its first index.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Rows tied on every order key may take their indexes in any order; a last key
    # from the row's own columns spreads a large tie over several ranges, and stays
    # the same when a task is retried.
    keyed = df.withColumn("_tie", F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)))
    full_order = [*order, F.col("_tie")]
    ranged = keyed.repartitionByRange(*full_order).sortWithinPartitions(*full_order)
    # monotonically_increasing_id holds the partition id in its upper bits and
    # the row's position inside the partition in the lower 33 bits.
    numbered = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_rn", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    # Reliable checkpoint: both uses below read the same stored partitioning.
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a single-partition window is fine.
    firsts = sizes.withColumn(
        "_first",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_first"), F.lit(0)).alias("_first"))
    if offset is None:
        base = F.lit(start)
    else:
        base = F.lit(start) + (offset if isinstance(offset, Column) else F.lit(offset))
    idx = (base + F.col("_first") + F.col("_rn")).cast("long")
    return (
        numbered.join(F.broadcast(firsts), "_part")
        .withColumn(name, idx)
        .drop("_part", "_rn", "_first", "_tie")
    )


def _asc_nulls_first(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def row_number_index(locations: DataFrame) -> DataFrame:
    """Zero-based, gap-free index of location rows ordered by every column, NULLs first."""
    cols = ["location_id", "city", "address", "latitude", "longitude", "country"]
    indexed = dense_index(locations.select(*cols), _asc_nulls_first(cols), "idx", start=0)
    return indexed.select("idx", *cols)


def surrogate_key(locations: DataFrame) -> DataFrame:
    """A key 1..n for each distinct (city, address) pair, ordered by city then address."""
    places = locations.select("city", "address").distinct()
    keyed = dense_index(places, _asc_nulls_first(["city", "address"]), "place_key", start=1)
    return keyed.select("city", "address", "place_key")


def next_ids_after_max(
    new_rows: DataFrame, existing: DataFrame, key: str, order: Sequence[Column]
) -> DataFrame:
    """Give ``new_rows`` ids max(existing key) + 1, + 2, ... in the given order."""
    current = existing.agg(F.max(key).alias("m")).first()["m"]
    start = (current or 0) + 1
    return dense_index(new_rows, order, key, start=int(start))


def insert_columns(seed_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Every parsed seed row as a new location, ids generated after the current maximum."""
    cols = ["city", "address", "latitude", "longitude", "country"]
    rows = seed_rows.select("line_no", *cols)
    keyed = next_ids_after_max(rows, locations, "location_id", [F.col("line_no").asc()])
    return keyed.select("location_id", *cols)


def new_places(seed_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Seed rows whose trimmed (city, address) is not yet a location; first line per pair.

    Pairs compare after trimming surrounding white space, case-sensitively.
    Rows with NULL city or address are never new. Values are kept untrimmed.
    """
    seed = seed_rows.where(F.col("city").isNotNull() & F.col("address").isNotNull()).withColumns(
        {"_c": trim_space(F.col("city")), "_a": trim_space(F.col("address"))}
    )
    known = (
        locations.where(F.col("city").isNotNull() & F.col("address").isNotNull())
        .select(trim_space(F.col("city")).alias("_c"), trim_space(F.col("address")).alias("_a"))
        .distinct()
    )
    unseen = seed.join(known, ["_c", "_a"], "left_anti")
    first = unseen.groupBy("_c", "_a").agg(
        F.min_by(F.struct("line_no", "city", "address", "latitude", "longitude", "country"), "line_no").alias("r")
    )
    return first.select("r.*")


def load_location_dim(seed_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """New places from the seed as location rows, ids after the current maximum."""
    cols = ["city", "address", "latitude", "longitude", "country"]
    fresh = new_places(seed_rows, locations)
    keyed = next_ids_after_max(fresh, locations, "location_id", [F.col("line_no").asc()])
    return keyed.select("location_id", *cols)


def insert_conditions(new_codes: DataFrame, conditions: DataFrame) -> DataFrame:
    """Condition rows for codes not yet in the dimension, ids after the current maximum.

    ``new_codes`` has ``symbol_code``, ``main_condition`` and ``description``;
    a code already present (or listed twice in ``new_codes``) is inserted
    once at most, with ids following code order.
    """
    fresh = (
        new_codes.join(conditions.select("symbol_code").distinct(), "symbol_code", "left_anti")
        .groupBy("symbol_code")
        .agg(F.min(F.struct("main_condition", "description")).alias("r"))
        .select("symbol_code", "r.main_condition", "r.description")
    )
    keyed = next_ids_after_max(fresh, conditions, "condition_id", [F.col("symbol_code").asc()])
    return keyed.select("condition_id", F.col("symbol_code").cast("int"), "main_condition", "description")


def reading_dates(fact: DataFrame) -> DataFrame:
    """Distinct UTC dates that have readings."""
    return fact.select(column_utc_date(fact, "validdate").alias("observation_date")).distinct()


def calendar_parts(fact: DataFrame) -> DataFrame:
    """Calendar attributes of every date with readings."""
    dates = reading_dates(fact)
    d = F.col("observation_date")
    return dates.select("observation_date", *[c.alias(n) for n, c in calendar_columns(d).items()])


def weekend_days(fact: DataFrame) -> DataFrame:
    """Weekend and weekday dates per (year, month), over the dates with readings."""
    cal = calendar_parts(fact)
    return cal.groupBy("year", "month").agg(
        F.count_if(F.col("is_weekend")).alias("weekend_days"),
        F.count_if(~F.col("is_weekend")).alias("weekday_days"),
    )


def date_dim(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, ``date_id`` from 1.

    Rows come from ``spark.range`` (whose id is already a gap-free index),
    shifted by days and filtered by the inclusive end bound.
    """
    n = (end - start).days + 1
    days = spark.range(0, max(n, 0) + 1).select(
        (F.col("id") + 1).alias("date_id"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"),
    )
    days = filter_date_bound(days, end.isoformat(), "date")
    d = F.col("date")
    return days.select("date_id", "date", *[c.alias(n) for n, c in calendar_columns(d).items()])


def date_dim_for_readings(fact: DataFrame) -> DataFrame:
    """Calendar dimension over the span of dates that have readings."""
    bounds = fact.agg(
        F.min(column_utc_date(fact, "validdate")).alias("lo"), F.max(column_utc_date(fact, "validdate")).alias("hi")
    ).first()
    if bounds["lo"] is None:
        return date_dim(fact.sparkSession, dt.date(2000, 1, 1), dt.date(1999, 12, 31))
    return date_dim(fact.sparkSession, bounds["lo"], bounds["hi"])


def filter_date_bound(df: DataFrame, bound: str, column: str = "validdate") -> DataFrame:
    """Rows whose (UTC) date is on or before the inclusive ``bound`` ('YYYY-MM-DD').

    For a timestamp column the bound becomes ``column < bound + 1 day``, a
    comparison the Parquet scan can push down.
    """
    limit = dt.date.fromisoformat(bound)
    dtype = df.schema[column].dataType.typeName()
    if dtype == "date":
        return df.where(F.col(column) <= F.lit(limit))
    nxt = dt.datetime.combine(limit + dt.timedelta(days=1), dt.time())
    if dtype == "timestamp_ntz":
        return df.where(F.col(column) < wall_time_literal(nxt))
    return df.where(column_utc_date(df, column) <= F.lit(limit))


def run_calendar(runs: DataFrame) -> DataFrame:
    """Calendar attributes of each run's window-end date, with the normalised target."""
    run_date = F.to_date(floor_hour("as_of"))
    cal = calendar_columns(run_date)
    return runs.select(
        "run_id",
        run_date.alias("run_date"),
        cal["day_of_week"].alias("day_of_week"),
        cal["week_of_year"].alias("week_of_year"),
        cal["is_weekend"].alias("is_weekend"),
        F.lower(trim_space(F.col("target"))).alias("target_norm"),
    )


# Reference SQL (DuckDB).

ROW_NUMBER_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY location_id ASC NULLS FIRST, city ASC NULLS FIRST,
         address ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST,
         country ASC NULLS FIRST) - 1 AS idx, *
FROM location_dim
"""

SURROGATE_KEY_SQL = """
SELECT city, address,
       row_number() OVER (ORDER BY city ASC NULLS FIRST, address ASC NULLS FIRST) AS place_key
FROM (SELECT DISTINCT city, address FROM location_dim)
"""

CALENDAR_PARTS_SQL = """
SELECT d AS observation_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CAST(validdate AS DATE) AS d FROM weather_fact)
"""

WEEKEND_DAYS_SQL = """
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) FILTER (WHERE dayofweek(d) IN (0, 6)) AS weekend_days,
       count(*) FILTER (WHERE dayofweek(d) NOT IN (0, 6)) AS weekday_days
FROM (SELECT DISTINCT CAST(validdate AS DATE) AS d FROM weather_fact) GROUP BY 1, 2
"""

FILTER_DATE_BOUND_SQL = """
SELECT * FROM weather_fact WHERE CAST(validdate AS DATE) <= DATE '2024-12-31'
"""

RUN_CALENDAR_SQL = """
SELECT run_id, CAST(as_of AS DATE) AS run_date, CAST(dayofweek(as_of) AS INTEGER) AS day_of_week,
       CAST(weekofyear(as_of) AS INTEGER) AS week_of_year, dayofweek(as_of) IN (0, 6) AS is_weekend,
       lower(trim(target)) AS target_norm
FROM ingest_runs
"""

DATE_DIM_SQL = """
WITH b AS (SELECT min(CAST(validdate AS DATE)) AS lo, max(CAST(validdate AS DATE)) AS hi FROM weather_fact)
SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS date_id, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayofweek(d) IN (0, 6) AS is_weekend
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d)
"""


def load_condition_sql(codes) -> str:
    """Reference SQL (DuckDB) inserting the codes absent from the condition dimension."""
    values = ", ".join(
        "({}, '{}', '{}')".format(c, m.replace("'", "''"), d.replace("'", "''")) for c, m, d in codes
    )
    return (
        "WITH v(symbol_code, main_condition, description) AS (VALUES " + values + "), "
        "n AS (SELECT * FROM v WHERE symbol_code NOT IN "
        "(SELECT symbol_code FROM weather_condition_dim WHERE symbol_code IS NOT NULL)) "
        "SELECT CAST((SELECT coalesce(max(condition_id), 0) FROM weather_condition_dim) "
        "+ row_number() OVER (ORDER BY symbol_code) AS BIGINT) AS condition_id, "
        "CAST(symbol_code AS INTEGER) AS symbol_code, main_condition, description FROM n"
    )
