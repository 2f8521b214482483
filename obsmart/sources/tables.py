"""Reading tables from a warehouse folder of Parquet tables.

A table ``name`` lives at ``<folder>/<name>.parquet`` (one file or a folder of
part files) or ``<folder>/<name>``. Reads are lazy: column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    folder = folder.rstrip("/")
    local = folder.removeprefix("file:")
    if "://" not in local and not os.path.exists(f"{local}/{name}.parquet"):
        if os.path.exists(f"{local}/{name}"):
            return f"{folder}/{name}"
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` as stored."""
    return spark.read.parquet(table_path(folder, name))


def with_declared_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast and order the columns as the table's declared schema says."""
    schema = TABLE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Every row of a source or model table, with its declared column order and types.

    No filter, order or de-duplication is applied.
    """
    df = read_table(spark, folder, name)
    if name in TABLE_SCHEMAS:
        return with_declared_schema(df, name)
    return df


def scan_locations(locations: DataFrame) -> DataFrame:
    """Id and coordinates of every location row, repeats and bad coordinates kept."""
    return locations.select("location_id", "latitude", "longitude")


# Reference SQL (DuckDB) for the two scans.
SCAN_TABLE_SQL = "SELECT * FROM weather_fact"
SCAN_LOCATIONS_SQL = "SELECT location_id, latitude, longitude FROM location_dim"
