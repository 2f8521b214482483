"""Jobs that complete or correct a fact table: recovery, backfill and merged locations."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.functions.conform import CONFORMED_LANDED_SQL, conform_landed
from obsmart.functions.time import hourly_grid
from obsmart.operators import repair
from obsmart.plans.ingest import conform_fetched, land_batch
from obsmart.schemas import FACT_COLUMNS, FACT_SCHEMA
from obsmart.session import ensure_checkpoint_dir
from obsmart.sinks.tables import LOAD_PARTITION, append_fact, existing_schema, overwrite_fact, overwrite_table
from obsmart.sources.fetch import Provider, fetch_spans


@dataclass
class RepairResult:
    """The rows that a repair appended, and what it had to leave out."""

    appended: DataFrame
    left_out: DataFrame


def stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table at ``path``; empty if nothing has been written there yet."""
    if existing_schema(spark, path) is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def append_and_read(spark: SparkSession, rows: DataFrame, path: str, kind: str) -> DataFrame:
    """Append rows to the fact table at ``path`` as one load and return that load as stored."""
    load = f"{kind}-{uuid.uuid4().hex}"
    append_fact(spark, rows, path, load)
    if existing_schema(spark, path) is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.parquet(path).where(F.col(LOAD_PARTITION) == load).select(*FACT_COLUMNS)


def recover_unloaded(spark: SparkSession, landed: DataFrame, fact: DataFrame, path: str) -> RepairResult:
    """Append landed readings whose location and hour never reached the fact.

    ``fact`` holds what was loaded before; what already lies at ``path``, where
    the rows go, counts as loaded too, so a second run appends nothing.
    Readings without a location id are left out and returned apart.
    """
    conformed = conform_landed(landed)
    missing = repair.unloaded_rows(conformed, fact, stored_fact(spark, path))
    nameless = conformed.where(F.col("location_id").isNull())
    return RepairResult(append_and_read(spark, missing, path, "recovered"), nameless)


def backfill_missing_hours(
    spark: SparkSession, fact: DataFrame, locations: DataFrame, provider: Provider, path: str, landing_root: str
) -> RepairResult:
    """Fetch the hours that each location's history lacks and append them to the fact at ``path``.

    Rows already at ``path`` count as present, so a second run appends
    nothing. One call asks for neighbouring gaps of a location together; of its
    readings, only the missing hours are appended. Locations with missing hours
    but no valid coordinates, and calls that failed, are returned apart with the
    reason.
    """
    ensure_checkpoint_dir(spark)
    present = fact.select(*FACT_COLUMNS).unionByName(stored_fact(spark, path))
    gaps = repair.missing_spans(present).checkpoint(eager=True)
    asked = repair.neighbouring_spans(gaps).join(repair.fetch_points_of(locations), "location_id", "left")
    fetchable = F.col("latitude").isNotNull()
    landed, _ = land_batch(fetch_spans(asked.where(fetchable), provider), landing_root)
    missing = gaps.select("location_id", F.explode(hourly_grid(F.col("start"), F.col("end"))).alias("validdate"))
    fetched = conform_fetched(landed.where("error is null").drop("error"))
    readings = fetched.join(missing, list(repair.HOUR_KEYS), "left_semi").select(*fetched.columns)
    unknown = asked.where(~fetchable).select("location_id", F.lit("no valid coordinates").alias("error")).distinct()
    failed = landed.where("error is not null").select("location_id", "error").distinct()
    return RepairResult(append_and_read(spark, readings, path, "backfill"), unknown.unionByName(failed))


def merge_duplicate_locations(spark: SparkSession, fact: DataFrame, locations: DataFrame, root: str) -> tuple[str, str]:
    """Write the fact and the location table with one id for each place; return both paths.

    Both tables below ``root`` are replaced, so ``fact`` and ``locations`` must
    not be read from there.
    """
    replaced = repair.place_ids(locations).checkpoint(eager=True)
    fact_path, locations_path = f"{root}/weather_fact", f"{root}/location_dim"
    overwrite_fact(repair.with_place_ids(fact, replaced), fact_path)
    overwrite_table(locations.join(replaced, F.col("location_id") == F.col("id"), "left_anti"), locations_path)
    return fact_path, locations_path


# Reference SQL (DuckDB).

RECOVER_UNLOADED_READINGS_SQL = (
    "SELECT l.* FROM (" + CONFORMED_LANDED_SQL.format(extra="") + ") l WHERE location_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM weather_fact f WHERE f.location_id = l.location_id AND f.validdate = l.validdate)"
)
