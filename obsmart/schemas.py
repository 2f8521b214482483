"""Declared table schemas, column lists and the provider parameter map."""

from __future__ import annotations

from pyspark.sql import types as T

# Measures of a reading, in fact-table order.
MEASURES = (
    "t_2m_c",
    "msl_pressure_hpa",
    "precip_1h_mm",
    "wind_speed_10m_ms",
    "wind_dir_10m_d",
)
SYMBOL = "weather_symbol_1h_idx"
ALL_MEASURES = MEASURES + (SYMBOL,)

# Columns of the fact table and of both base models, in table order.
FACT_COLUMNS = ("location_id", "validdate", "lat", "lon") + ALL_MEASURES

FACT_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("validdate", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("t_2m_c", T.DoubleType()),
        T.StructField("msl_pressure_hpa", T.DoubleType()),
        T.StructField("precip_1h_mm", T.DoubleType()),
        T.StructField("wind_speed_10m_ms", T.DoubleType()),
        T.StructField("wind_dir_10m_d", T.DoubleType()),
        T.StructField("weather_symbol_1h_idx", T.IntegerType()),
    ]
)

# A landed provider batch: instants are zoned, the symbol is still a float.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("validdate", T.TimestampType()),
        T.StructField("t_2m_c", T.DoubleType()),
        T.StructField("msl_pressure_hpa", T.DoubleType()),
        T.StructField("precip_1h_mm", T.DoubleType()),
        T.StructField("wind_speed_10m_ms", T.DoubleType()),
        T.StructField("wind_dir_10m_d", T.DoubleType()),
        T.StructField("weather_symbol_1h_idx", T.DoubleType()),
        T.StructField("location_id", T.LongType()),
    ]
)

# The ten columns a landed batch must carry, in the order they are kept.
REQUIRED_LANDED_COLUMNS = ("validdate", "lat", "lon") + ALL_MEASURES + ("location_id",)

LOCATION_COLUMNS = ("location_id", "city", "address", "latitude", "longitude", "country")

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

CONDITION_SCHEMA = T.StructType(
    [
        T.StructField("condition_id", T.LongType()),
        T.StructField("symbol_code", T.IntegerType()),
        T.StructField("main_condition", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

DATE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("state", T.StringType()),
    ]
)

# Columns of the CSV seed of stores, in file order.
STORE_COLUMNS = ("city", "address", "latitude", "longitude", "country")

STORE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

DAILY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("avg_t_2m_c", T.DoubleType()),
        T.StructField("avg_msl_pressure_hpa", T.DoubleType()),
        T.StructField("total_precip_1h_mm", T.DoubleType()),
        T.StructField("avg_wind_speed_10m_ms", T.DoubleType()),
        T.StructField("avg_wind_dir_10m_d", T.DoubleType()),
    ]
)
DAILY_SUMMARY_COLUMNS = tuple(f.name for f in DAILY_SUMMARY_SCHEMA.fields)

# Provider parameters as requested ("name:unit") and the fact column each
# becomes: colon to underscore, then upper case.
PARAMETER_RENAMES = {
    "t_2m:C": "T_2M_C",
    "msl_pressure:hPa": "MSL_PRESSURE_HPA",
    "precip_1h:mm": "PRECIP_1H_MM",
    "wind_speed_10m:ms": "WIND_SPEED_10M_MS",
    "wind_dir_10m:d": "WIND_DIR_10M_D",
    "weather_symbol_1h:idx": "WEATHER_SYMBOL_1H_IDX",
}

# The three parameters of the point fetch, kept under their raw names.
POINT_PARAMETERS = ("t_2m:C", "precip_1h:mm", "wind_speed_10m:ms")

POINT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("validdate", T.LongType()),
        T.StructField("t_2m:C", T.DoubleType()),
        T.StructField("precip_1h:mm", T.DoubleType()),
        T.StructField("wind_speed_10m:ms", T.DoubleType()),
    ]
)

# The provider's marker for an invalid value.
INVALID_SENTINEL = -999.0

# Tables kept in a warehouse folder, one Parquet table each.
TABLE_SCHEMAS = {
    "weather_fact": FACT_SCHEMA,
    "landed_readings": LANDED_SCHEMA,
    "location_dim": LOCATION_SCHEMA,
    "weather_condition_dim": CONDITION_SCHEMA,
    "ingest_runs": RUNS_SCHEMA,
    "staging_weather_fact_base": FACT_SCHEMA,
    "base_prod_weather_fact": FACT_SCHEMA,
    "ops_staging_weather_daily": DAILY_SUMMARY_SCHEMA,
    "date_dim": DATE_DIM_SCHEMA,
    "stores": STORE_SCHEMA,
}

# The condition lookup a fresh deployment loads: (symbol code, main condition,
# description), codes 1 to 27 in order.
CONDITION_CODES = (
    (1, "Clear", "Clear sky"),
    (2, "Mainly Clear", "Mainly clear"),
    (3, "Partly Cloudy", "Partly cloudy"),
    (4, "Overcast", "Overcast"),
    (5, "Fog", "Fog"),
    (6, "Depositing Rime Fog", "Depositing rime fog"),
    (7, "Drizzle", "Drizzle"),
    (8, "Freezing Drizzle", "Freezing drizzle"),
    (9, "Rain", "Rain"),
    (10, "Freezing Rain", "Freezing rain"),
    (11, "Snow Fall", "Snow fall"),
    (12, "Snow Grains", "Snow grains"),
    (13, "Rain Showers", "Rain showers"),
    (14, "Snow Showers", "Snow showers"),
    (15, "Thunderstorm", "Thunderstorm"),
    (16, "Thunderstorm with Hail", "Thunderstorm with hail"),
    (17, "Isolated Rain Shower", "Isolated rain shower"),
    (18, "Scattered Rain Showers", "Scattered rain showers"),
    (19, "Heavy Rain Shower", "Heavy rain shower"),
    (20, "Isolated Snow Shower", "Isolated snow shower"),
    (21, "Scattered Snow Showers", "Scattered snow showers"),
    (22, "Heavy Snow Shower", "Heavy snow shower"),
    (23, "Isolated Thunderstorm", "Isolated thunderstorm"),
    (24, "Scattered Thunderstorms", "Scattered thunderstorms"),
    (25, "Heavy Thunderstorm", "Heavy thunderstorm"),
    (26, "Hail", "Hail"),
    (27, "Unknown", "Unknown weather type"),
)
