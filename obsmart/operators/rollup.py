"""Daily and monthly rollups of hourly readings.

Each rollup groups on (location, UTC day) first and joins labels afterwards:
the aggregate shrinks the fact to one row per location-day before any join,
a partial (map-side) aggregate runs before the only shuffle, and a hot
location costs one partial row per task rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart.functions.time import column_utc_date
from obsmart.operators.quality import normalise_text
from obsmart.schemas import DAILY_SUMMARY_COLUMNS
from obsmart.session import broadcast_if_bounded

MEAN_MEASURES = ("t_2m_c", "msl_pressure_hpa", "wind_speed_10m_ms", "wind_dir_10m_d")
DAY_KEYS = ("location_id", "observation_date")


def with_observation_date(fact: DataFrame) -> DataFrame:
    """Add ``observation_date``, the UTC calendar date of ``validdate``, unless the fact stores it."""
    if "observation_date" in fact.columns:
        return fact
    return fact.withColumn("observation_date", column_utc_date(fact, "validdate"))


def _daily_measures() -> list[Column]:
    return [
        F.avg("t_2m_c").alias("avg_t_2m_c"),
        F.avg("msl_pressure_hpa").alias("avg_msl_pressure_hpa"),
        F.sum("precip_1h_mm").alias("total_precip_1h_mm"),
        F.avg("wind_speed_10m_ms").alias("avg_wind_speed_10m_ms"),
        F.avg("wind_dir_10m_d").alias("avg_wind_dir_10m_d"),
    ]


def daily_aggregates(fact: DataFrame) -> DataFrame:
    """Means of four measures and the precipitation total per location and UTC day.

    NULL values are skipped and an all-NULL measure gives NULL, never 0; a
    NULL location id is its own group; repeated rows count each time.
    """
    return with_observation_date(fact).groupBy(*DAY_KEYS).agg(*_daily_measures())


def daily_means(fact: DataFrame) -> DataFrame:
    """Unrounded daily means of temperature, pressure, wind speed and direction."""
    return (
        with_observation_date(fact)
        .groupBy(*DAY_KEYS)
        .agg(*[F.avg(m).alias(f"avg_{m}") for m in MEAN_MEASURES])
    )


def daily_precip_total(fact: DataFrame) -> DataFrame:
    """Daily precipitation total; NULL when the day has no known value."""
    return (
        with_observation_date(fact)
        .groupBy(*DAY_KEYS)
        .agg(F.sum("precip_1h_mm").alias("total_precip_1h_mm"))
    )


def location_labels(locations: DataFrame) -> DataFrame:
    """The id, city and country of each location row, broadcast when bounded."""
    return broadcast_if_bounded(locations.select("location_id", "city", "country"))


def enrich_location(aggregates: DataFrame, locations: DataFrame) -> DataFrame:
    """Left-join aggregates to the location dimension for city and country.

    Unknown or NULL ids keep their row with NULL labels; an id listed k times
    in the dimension yields k rows.
    """
    return aggregates.join(location_labels(locations), "location_id", "left")


def daily_summary(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per location and UTC day, with city and country: the daily summary."""
    return enrich_location(daily_aggregates(fact), locations).select(*DAILY_SUMMARY_COLUMNS)


def dedup_daily_summary(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """The daily summary after keeping one copy of each fully repeated fact row.

    Rows that share location and hour but differ in any value all stay; only
    exact copies (a retried run appended twice) collapse. Copies meet by all
    their values, so a location with very many readings is spread over all
    tasks; the daily aggregate then shuffles partial results only.
    """
    return daily_summary(fact.distinct(), locations)


def row_counts_by_day(fact: DataFrame) -> DataFrame:
    """Fact rows per location and UTC day."""
    return with_observation_date(fact).groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("row_count"))


def enrich_day_counts(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows per location-day, labelled with city and country."""
    return enrich_location(row_counts_by_day(fact), locations).select(
        "location_id", "observation_date", "row_count", "city", "country"
    )


def circular_wind_daily(fact: DataFrame, min_resultant: float = 1e-9) -> DataFrame:
    """Daily mean wind direction taken on the circle.

    The means of sine and cosine are algebraic, so they aggregate map-side
    like any average; 350 and 10 degrees average to 0, not 180.
    """
    theta = F.radians("wind_dir_10m_d")
    agg = with_observation_date(fact).groupBy(*DAY_KEYS).agg(
        F.avg(F.sin(theta)).alias("s"),
        F.avg(F.cos(theta)).alias("c"),
        F.count("wind_dir_10m_d").alias("n_values"),
    )
    resultant = F.sqrt(F.col("s") * F.col("s") + F.col("c") * F.col("c"))
    mean_dir = F.when(
        (F.col("n_values") > 0) & (resultant >= F.lit(min_resultant)),
        F.pmod(F.degrees(F.atan2(F.col("s"), F.col("c"))), F.lit(360.0)),
    )
    return agg.select(
        "location_id",
        "observation_date",
        mean_dir.alias("mean_dir"),
        resultant.alias("resultant"),
        "n_values",
    )


def daily_condition_mix(fact: DataFrame, conditions: DataFrame) -> DataFrame:
    """Hours per condition label for each location and UTC day.

    Readings first fold to counts per (location, day, code); only those rows
    meet the (broadcast) condition lookup. A code listed k times gives k
    labelled copies of its count, an unknown or NULL code a NULL label.
    """
    labels = broadcast_if_bounded(conditions.select("symbol_code", "main_condition"))
    per_code = with_observation_date(fact).groupBy(*DAY_KEYS, "weather_symbol_1h_idx").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = per_code.join(labels, F.col("weather_symbol_1h_idx") == F.col("symbol_code"), "left")
    return joined.groupBy("location_id", "observation_date", "main_condition").agg(
        F.sum("n").cast("long").alias("hours")
    )


def condition_hours_by_label(fact: DataFrame, conditions: DataFrame) -> DataFrame:
    """Hours and readings per condition label, whatever the labels' case and surrounding spaces.

    A reading counts once for each distinct label of its code; a code that is
    NULL or has no label counts under the NULL label. ``hours`` counts distinct
    (location, hour) pairs, NULL being one location.
    """
    labels = conditions.select("symbol_code", normalise_text(F.col("main_condition")).alias("label")).distinct()
    named = fact.join(broadcast_if_bounded(labels), F.col("weather_symbol_1h_idx") == F.col("symbol_code"), "left")
    per_hour = named.groupBy("label", "location_id", "validdate").agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy("label").agg(F.count(F.lit(1)).alias("hours"), F.sum("n").cast("long").alias("readings"))


def monthly_country_summary(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Readings, mean temperature and precipitation per country and month, with subtotals.

    Readings fold to one row per (location, month) of sums and counts before
    anything else; the country labels join to those rows (a location listed
    k times contributes k times, as a row-level join would), and a single
    ROLLUP over the small table gives the (country, month), per-country and
    overall levels. ``grouping_id`` tells a subtotal's NULL from a NULL
    country in the data.
    """
    month = F.trunc(column_utc_date(fact, "validdate"), "month")
    per_location = fact.groupBy("location_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("t_2m_c").alias("_st"),
        F.count("t_2m_c").alias("_ct"),
        F.sum("precip_1h_mm").alias("_sp"),
        F.count("precip_1h_mm").alias("_cp"),
    )
    labels = broadcast_if_bounded(locations.select("location_id", "country"))
    joined = per_location.join(labels, "location_id", "left")
    rolled = joined.rollup("country", "month").agg(
        F.sum("_n").alias("readings"),
        F.sum("_st").alias("_st"),
        F.sum("_ct").alias("_ct"),
        F.sum("_sp").alias("_sp"),
        F.sum("_cp").alias("_cp"),
        F.count_distinct("location_id").alias("locations"),
        F.grouping_id("country", "month").alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("month"))
        .when(F.col("gid") == 1, F.lit("country"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"),
        "country",
        "month",
        F.col("readings").cast("long"),
        F.when(F.col("_ct") > 0, F.col("_st") / F.col("_ct")).alias("avg_t_2m_c"),
        F.when(F.col("_cp") > 0, F.col("_sp")).alias("total_precip_1h_mm"),
        "locations",
    )


# Reference SQL (DuckDB, over views named like the tables) for the rollups.

DAILY_SUMMARY_SQL = """
WITH agg AS (
  SELECT location_id, CAST(validdate AS DATE) AS observation_date,
         avg(t_2m_c) AS avg_t_2m_c, avg(msl_pressure_hpa) AS avg_msl_pressure_hpa,
         sum(precip_1h_mm) AS total_precip_1h_mm,
         avg(wind_speed_10m_ms) AS avg_wind_speed_10m_ms,
         avg(wind_dir_10m_d) AS avg_wind_dir_10m_d
  FROM weather_fact GROUP BY 1, 2)
SELECT a.location_id, l.city, l.country, a.observation_date, a.avg_t_2m_c,
       a.avg_msl_pressure_hpa, a.total_precip_1h_mm, a.avg_wind_speed_10m_ms,
       a.avg_wind_dir_10m_d
FROM agg a LEFT JOIN location_dim l ON a.location_id = l.location_id
"""

DEDUP_DAILY_SUMMARY_SQL = DAILY_SUMMARY_SQL.replace(
    "FROM weather_fact GROUP BY 1, 2", "FROM (SELECT DISTINCT * FROM weather_fact) GROUP BY 1, 2"
)

DAILY_MEANS_SQL = """
SELECT location_id, CAST(validdate AS DATE) AS observation_date,
       avg(t_2m_c) AS avg_t_2m_c, avg(msl_pressure_hpa) AS avg_msl_pressure_hpa,
       avg(wind_speed_10m_ms) AS avg_wind_speed_10m_ms, avg(wind_dir_10m_d) AS avg_wind_dir_10m_d
FROM weather_fact GROUP BY 1, 2
"""

DAILY_PRECIP_TOTAL_SQL = """
SELECT location_id, CAST(validdate AS DATE) AS observation_date,
       sum(precip_1h_mm) AS total_precip_1h_mm
FROM weather_fact GROUP BY 1, 2
"""

ENRICH_LOCATION_SQL = """
WITH a AS (SELECT location_id, CAST(validdate AS DATE) AS observation_date,
                  count(*) AS row_count FROM weather_fact GROUP BY 1, 2)
SELECT a.location_id, a.observation_date, a.row_count, l.city, l.country
FROM a LEFT JOIN location_dim l ON a.location_id = l.location_id
"""

CIRCULAR_WIND_DAILY_SQL = """
WITH g AS (
  SELECT location_id, CAST(validdate AS DATE) AS observation_date,
         avg(sin(radians(wind_dir_10m_d))) AS s, avg(cos(radians(wind_dir_10m_d))) AS c,
         count(wind_dir_10m_d) AS n_values
  FROM weather_fact GROUP BY 1, 2)
SELECT location_id, observation_date,
       CASE WHEN n_values > 0 AND sqrt(s*s + c*c) >= 1e-9
            THEN ((degrees(atan2(s, c)) % 360) + 360) % 360 END AS mean_dir,
       sqrt(s*s + c*c) AS resultant, n_values
FROM g
"""

DAILY_CONDITION_MIX_SQL = """
SELECT f.location_id, CAST(f.validdate AS DATE) AS observation_date, c.main_condition,
       count(*) AS hours
FROM weather_fact f LEFT JOIN weather_condition_dim c ON f.weather_symbol_1h_idx = c.symbol_code
GROUP BY 1, 2, 3
"""

CONDITION_HOURS_BY_LABEL_SQL = """
WITH l AS (SELECT DISTINCT symbol_code, lower(trim(main_condition)) AS label FROM weather_condition_dim),
h AS (SELECT l.label, f.location_id, f.validdate, count(*) AS n
      FROM weather_fact f LEFT JOIN l ON f.weather_symbol_1h_idx = l.symbol_code GROUP BY 1, 2, 3)
SELECT label, count(*) AS hours, CAST(sum(n) AS BIGINT) AS readings FROM h GROUP BY 1
"""

MONTHLY_COUNTRY_SUMMARY_SQL = """
WITH j AS (
  SELECT l.country, CAST(date_trunc('month', f.validdate) AS DATE) AS month, f.location_id,
         f.t_2m_c, f.precip_1h_mm
  FROM weather_fact f LEFT JOIN location_dim l ON f.location_id = l.location_id)
SELECT CASE GROUPING(country, month) WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'all' END
         AS level,
       country, month, count(*) AS readings, avg(t_2m_c) AS avg_t_2m_c,
       sum(precip_1h_mm) AS total_precip_1h_mm, count(DISTINCT location_id) AS locations
FROM j GROUP BY ROLLUP (country, month)
"""

DAILY_INPUT_SQL = """
SELECT location_id, CAST(validdate AS DATE) AS observation_date, t_2m_c, msl_pressure_hpa,
       precip_1h_mm, wind_speed_10m_ms, wind_dir_10m_d
FROM weather_fact
"""
