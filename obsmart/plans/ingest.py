"""Ingest pipelines: the hourly fetch into the fact table, and the raw point load.

``ingest_observations`` fetches the trailing day for every location in
parallel, lands the fetched batch once (so no later step calls the provider
again), splits failed locations from readings, conforms and validates the
readings, and appends them to the fact table by column name. A run in which
every fetch failed appends nothing and still succeeds.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from obsmart.functions.conform import (
    MissingColumnsError,
    conformed_columns,
    missing_key_filter,
    rename_parameters,
    validate_keys,
)
from obsmart.schemas import FACT_COLUMNS, POINT_PARAMETERS, REQUIRED_LANDED_COLUMNS
from obsmart.sinks.tables import LOAD_PARTITION, append_by_name, append_fact, read_merged
from obsmart.sources.fetch import (
    DEFAULT_MODEL,
    HOUR,
    MAIN_PARAMETERS,
    Provider,
    fetch_per_location,
    fetch_points,
    fetch_window,
)
from obsmart.sources.json_records import parse_point_batches, point_rows_to_json, read_point_json_lines, write_json_lines
from obsmart.sources.tables import scan_locations


@dataclass
class IngestResult:
    """What one ingest run did: the appended rows, the rejected locations and counts."""

    appended: DataFrame | None
    rejects: DataFrame
    metrics: dict[str, int]
    batch_path: str


def land_batch(fetched: DataFrame, landing_root: str) -> tuple[DataFrame, str]:
    """Write a fetched batch once to its own folder and read it back."""
    path = f"{landing_root.rstrip('/')}/batch-{uuid.uuid4().hex[:12]}"
    fetched.write.mode("errorifexists").parquet(path)
    return fetched.sparkSession.read.parquet(path), path


def conform_fetched(readings: DataFrame) -> DataFrame:
    """Fetched readings in fact shape: required columns, renamed, upper-cased, typed.

    Parameter columns are renamed (``t_2m:C`` to ``T_2M_C``), every name is
    upper-cased as the warehouse stores it, and the columns are then matched
    case-insensitively to the fact's declared types.
    """
    named = rename_parameters(readings)
    present = {c.lower(): c for c in named.columns}
    missing = [c for c in REQUIRED_LANDED_COLUMNS if c not in present]
    if missing:
        raise MissingColumnsError(f"batch lacks required columns: {', '.join(missing)}")
    lowered = named.select(*[F.col(present[c]).alias(c) for c in REQUIRED_LANDED_COLUMNS])
    return lowered.select(*conformed_columns(lowered))


def ingest_observations(
    spark: SparkSession,
    locations: DataFrame,
    provider: Provider,
    as_of: dt.datetime,
    fact_path: str,
    landing_root: str,
    parameters: Sequence[str] = MAIN_PARAMETERS,
    model: str = DEFAULT_MODEL,
    partitions: int | None = None,
) -> IngestResult:
    """Fetch the trailing day of hourly readings for every location and append them.

    Failed locations are reported in ``rejects`` with their error; a batch
    with a NULL time or coordinate is refused before anything is written.
    """
    start, end = fetch_window(as_of)
    # All counts are taken while the batch and the fact are written.
    asked, got, loaded = Observation("asked"), Observation("got"), Observation("loaded")
    points = scan_locations(locations).observe(asked, F.count(F.lit(1)).alias("locations"))
    fetched = fetch_per_location(points, provider, start, end, HOUR, parameters, model, partitions)
    fetched = fetched.observe(
        got,
        F.count_if(F.col("error").isNull()).alias("rows"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"),
        F.count_if(F.col("error").isNull() & missing_key_filter()).alias("keyless"),
    )
    landed, batch_path = land_batch(fetched, landing_root)
    rejects = landed.where(F.col("error").isNotNull()).select("location_id", "lat", "lon", "error")
    readings = landed.where(F.col("error").isNull()).drop("error")
    metrics = {
        "locations_found": asked.get["locations"],
        "rows_fetched": got.get["rows"],
        "locations_rejected": got.get["rejected"],
        "rows_loaded": 0,
    }
    if not metrics["rows_fetched"]:
        return IngestResult(None, rejects, metrics, batch_path)
    rows = conform_fetched(readings)
    if got.get["keyless"]:
        validate_keys(rows)
    load = f"fetch-{uuid.uuid4().hex}"
    append_fact(spark, rows, fact_path, load, loaded)
    appended = spark.read.parquet(fact_path).where(F.col(LOAD_PARTITION) == load).select(*FACT_COLUMNS)
    metrics["rows_loaded"] = loaded.get["rows"]
    return IngestResult(appended, rejects, metrics, batch_path)


def ingest_points_via_handoff(
    spark: SparkSession,
    points: DataFrame,
    provider: Provider,
    as_of: dt.datetime,
    handoff_dir: str,
    raw_table: str,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Fetch points (all or nothing), hand the rows over as JSON lines, load them raw.

    The fetch fails as a whole if any point fails, so nothing is handed over
    or loaded. The hand-off folder holds one JSON object per line, in gzipped
    files that later readers share out; it is read back with the declared
    record schema, restoring the timestamp, and appended to the raw table
    (created on first load) under the raw parameter names.
    """
    start, end = fetch_window(as_of)
    rows = fetch_points(points, provider, start, end, HOUR, POINT_PARAMETERS, model)
    write_json_lines(point_rows_to_json(rows), handoff_dir, "errorifexists")
    append_by_name(spark, read_point_json_lines(spark, handoff_dir), raw_table, keep_new=True)
    return read_merged(spark, raw_table)


def read_json_records(batches: DataFrame) -> DataFrame:
    """Rows of the point hand-off: each batch's JSON array of records, typed."""
    return parse_point_batches(batches)


def ingest_raw_points(spark: SparkSession, batches: DataFrame, raw_table: str) -> DataFrame:
    """Load parsed point records under their raw names into the raw table.

    The table is created from the rows' schema on the first load and
    appended to (by column name) afterwards; columns that are new to it are kept.
    """
    append_by_name(spark, read_json_records(batches), raw_table, keep_new=True)
    return read_merged(spark, raw_table)


# Reference SQL (DuckDB) for the point hand-off rows; payloads that are not
# valid JSON give no rows.
READ_JSON_RECORDS_SQL = """
WITH p AS (
  SELECT batch_id, run_at,
         try(from_json(payload, '[{"lat":"DOUBLE","lon":"DOUBLE","validdate":"BIGINT",
                                   "t_2m:C":"DOUBLE","precip_1h:mm":"DOUBLE",
                                   "wind_speed_10m:ms":"DOUBLE"}]')) AS arr
  FROM point_batches),
u AS (SELECT batch_id, run_at, unnest(arr) AS r FROM p WHERE arr IS NOT NULL)
SELECT batch_id, run_at, r.lat AS lat, r.lon AS lon,
       make_timestamp(r.validdate * 1000) AS validdate,
       r."t_2m:C" AS "t_2m:C", r."precip_1h:mm" AS "precip_1h:mm",
       r."wind_speed_10m:ms" AS "wind_speed_10m:ms"
FROM u
"""

INFER_POINT_RECORDS_SQL = f"""
SELECT batch_id, run_at, lat, lon, "precip_1h:mm", "t_2m:C", validdate, "wind_speed_10m:ms" FROM ({READ_JSON_RECORDS_SQL})
"""

POINT_BATCH_REJECTS_SQL = """
SELECT batch_id, run_at FROM point_batches
WHERE try(from_json(payload, '[{"lat":"DOUBLE","lon":"DOUBLE","validdate":"BIGINT",
                                "t_2m:C":"DOUBLE","precip_1h:mm":"DOUBLE",
                                "wind_speed_10m:ms":"DOUBLE"}]')) IS NULL
"""
