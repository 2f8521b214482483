"""Setting up a named warehouse: its namespace, typed tables, lookups and first locations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obsmart.operators import dimensions
from obsmart.schemas import CONDITION_CODES, CONDITION_SCHEMA, DATE_DIM_SCHEMA, LOCATION_SCHEMA
from obsmart.sinks import catalog
from obsmart.sources import seed

FACT, LOCATIONS, CONDITIONS, CALENDAR = "weather_fact", "location_dim", "weather_condition_dim", "date_dim"


def set_up(spark: SparkSession, namespace: str, folder: str, first_day: dt.date, last_day: dt.date) -> None:
    """Create a namespace below ``folder`` with its fact, location, condition and calendar tables.

    The condition table gets the standard codes that it lacks, and the calendar
    the days from ``first_day`` to ``last_day`` if it has none. Setting up an
    existing warehouse again keeps everything that is in it.
    """
    catalog.create_namespace(spark, namespace, folder)
    catalog.create_fact(spark, f"{namespace}.{FACT}")
    for name, schema in ((LOCATIONS, LOCATION_SCHEMA), (CONDITIONS, CONDITION_SCHEMA), (CALENDAR, DATE_DIM_SCHEMA)):
        catalog.create_table(spark, f"{namespace}.{name}", schema)
    codes = spark.createDataFrame(list(CONDITION_CODES), "symbol_code int, main_condition string, description string")
    catalog.append_rows(dimensions.insert_conditions(codes, spark.table(f"{namespace}.{CONDITIONS}")), f"{namespace}.{CONDITIONS}")
    if spark.table(f"{namespace}.{CALENDAR}").isEmpty():
        catalog.append_rows(dimensions.date_dim(spark, first_day, last_day), f"{namespace}.{CALENDAR}")


def load_stores(spark: SparkSession, lines: DataFrame, namespace: str) -> DataFrame:
    """Add the stores in the lines of a CSV file as locations, unless their city and address are known.

    Returns the lines that could not be read, with the reason.
    """
    parsed = seed.parse_seed_lines(lines)
    table = f"{namespace}.{LOCATIONS}"
    catalog.append_rows(dimensions.load_location_dim(parsed.where("status = 'row'"), spark.table(table)), table)
    return parsed.where("status = 'rejected'").select("line_no", "reason")
