"""End-to-end jobs over a warehouse folder of Parquet tables.

Each ``*_job(spark, data_dir)`` reads the tables it needs from ``data_dir``,
runs the operators and returns the result as a DataFrame. Jobs whose purpose
is to write (a model refresh, an append, a quarantine) write below a fresh
run folder inside ``spark.checkpoint.dir`` and return what they stored, read
back from storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.functions import conform
from obsmart.functions.time import column_utc_date
from obsmart.operators import dimensions, merge, quality, rollup, series, sketches, spatial
from obsmart.operators import runs as runs_ops
from obsmart.plans import ingest, models, repair
from obsmart.schemas import CONDITION_CODES, FACT_COLUMNS, LOCATION_COLUMNS, STORE_COLUMNS
from obsmart.session import new_run_dir
from obsmart.sinks import catalog
from obsmart.sinks.tables import append_by_name, overwrite_table, read_fact
from obsmart.sources import json_records, seed
from obsmart.sources.tables import read_table, scan_locations, scan_table, table_path
from obsmart.streaming import jobs as streams
from obsmart.streaming.landing import landed_stream


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "weather_fact")


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "location_dim")


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "landed_readings")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "ingest_runs")


# Scans


def scan_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table as declared: ten columns, table order, declared types."""
    return scan_table(spark, data_dir, "weather_fact")


def scan_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, latitude and longitude of every location row."""
    return scan_locations(read_table(spark, data_dir, "location_dim"))


# Rollups


def daily_summary_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the daily summary and replace its table with the full result.

    ``target`` names the table in the catalog; without it, the table goes to a
    fresh run folder.
    """
    summary = rollup.daily_summary(_fact(spark, data_dir), _locations(spark, data_dir))
    if target:
        catalog.replace_table(summary, target)
        return spark.table(target)
    path = new_run_dir(spark, "daily_summary") + "/ops_staging_weather_daily"
    overwrite_table(summary, path)
    return spark.read.parquet(path)


def daily_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of temperature, pressure, wind speed and direction."""
    return rollup.daily_means(_fact(spark, data_dir))


def daily_precip_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precipitation totals per location."""
    return rollup.daily_precip_total(_fact(spark, data_dir))


def enrich_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per location-day, labelled with city and country."""
    return rollup.enrich_day_counts(_fact(spark, data_dir), _locations(spark, data_dir))


def dedup_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary with exact repeated fact rows removed first."""
    return rollup.dedup_daily_summary(_fact(spark, data_dir), _locations(spark, data_dir))


def circular_wind_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily circular mean of wind direction."""
    return rollup.circular_wind_daily(_fact(spark, data_dir))


def daily_condition_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per condition label per location and day."""
    conditions = scan_table(spark, data_dir, "weather_condition_dim")
    return rollup.daily_condition_mix(_fact(spark, data_dir), conditions)


def condition_hours_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per condition label, whatever its case and surrounding spaces."""
    conditions = scan_table(spark, data_dir, "weather_condition_dim")
    return rollup.condition_hours_by_label(_fact(spark, data_dir), conditions)


def monthly_country_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly country figures with per-country and overall subtotals."""
    return rollup.monthly_country_summary(_fact(spark, data_dir), _locations(spark, data_dir))


# Quality checks


def not_null_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for every column of the fact and location tables."""
    fact, locs = _fact(spark, data_dir), _locations(spark, data_dir)
    return quality.not_null_report(
        {"weather_fact": (fact, FACT_COLUMNS), "location_dim": (locs, LOCATION_COLUMNS)}
    )


def primary_key_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL keys of the location and condition dimensions."""
    return quality.primary_key_check(
        {
            "location_dim": (_locations(spark, data_dir), "location_id"),
            "weather_condition_dim": (scan_table(spark, data_dir, "weather_condition_dim"), "condition_id"),
        }
    )


FRESHNESS_AS_OF = dt.datetime(2026, 1, 2, 0, 0)


def source_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the newest reading of the fact and of the landings, classed 24 h / 48 h."""
    return quality.source_freshness(
        {
            "weather_fact": (_fact(spark, data_dir), "validdate"),
            "landed_readings": (_landed(spark, data_dir), "validdate"),
        },
        as_of=FRESHNESS_AS_OF,
        warn_after_hours=24.0,
        error_after_hours=48.0,
    )


def source_load_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the files of the fact and of the landings were last written."""
    return quality.source_load_times({name: read_table(spark, data_dir, name) for name in ("weather_fact", "landed_readings")})


def duplicate_hours_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-hours held more than once and whether the copies agree."""
    return quality.duplicate_hours_report(_fact(spark, data_dir))


def duplicate_location_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places entered more than once under different ids."""
    return quality.duplicate_location_report(_locations(spark, data_dir))


def unknown_location_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact location ids missing from the location dimension."""
    return quality.unknown_location_report(_fact(spark, data_dir), _locations(spark, data_dir))


def unmapped_condition_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition codes in readings without a label."""
    conditions = scan_table(spark, data_dir, "weather_condition_dim")
    return quality.unmapped_condition_codes(_fact(spark, data_dir), conditions)


def quarantine_bad_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean readings and quarantined readings (with reason) in one pass.

    Returns the quarantine table as stored.
    """
    root = new_run_dir(spark, "quarantine") + "/weather_fact_checked"
    quality.write_quarantine(_fact(spark, data_dir), root)
    return quality.read_quarantine(spark, root).select(*FACT_COLUMNS, "reason")


def hourly_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with readings per location and UTC day."""
    return quality.hourly_coverage(_fact(spark, data_dir))


def batch_retry_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed batches that arrived more than once."""
    return quality.batch_retry_report(_landed(spark, data_dir))


def load_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations found, rows fetched and rows loadable per landed batch."""
    return quality.load_metrics(_landed(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per batch that landed more than two days after their hour."""
    return quality.late_arrival_report(_landed(spark, data_dir))


def run_model_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared not-null tests of the two base models and the daily summary."""
    fact, locs = _fact(spark, data_dir), _locations(spark, data_dir)
    summary = rollup.daily_summary(fact, locs)
    return quality.not_null_report(
        {
            "staging_weather_fact_base": (fact, ("validdate", "lat", "lon")),
            "base_prod_weather_fact": (fact, ("validdate", "lat", "lon")),
            "ops_staging_weather_daily": (summary, ("location_id", "observation_date")),
        },
        label="model",
    )


# Dimensions and calendars


def row_number_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free zero-based index of location rows."""
    return dimensions.row_number_index(_locations(spark, data_dir))


def surrogate_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys 1..n for the distinct (city, address) places."""
    return dimensions.surrogate_key(_locations(spark, data_dir))


def calendar_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every date with readings."""
    return dimensions.calendar_parts(_fact(spark, data_dir))


def weekend_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend and weekday dates per month with readings."""
    return dimensions.weekend_days(_fact(spark, data_dir))


def date_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the span of dates with readings."""
    return dimensions.date_dim_for_readings(_fact(spark, data_dir))


DATE_BOUND = "2024-12-31"


def filter_date_bound_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows dated on or before the inclusive bound."""
    return dimensions.filter_date_bound(_fact(spark, data_dir), DATE_BOUND)


def run_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each run's window-end date."""
    return dimensions.run_calendar(_runs(spark, data_dir))


def load_store_seed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the seed into the stores table and a table of rejected lines.

    Returns the stores table as stored.
    """
    lines = read_table(spark, data_dir, "store_seed")
    parsed = seed.parse_seed_lines(lines)
    run = new_run_dir(spark, "store_seed")
    overwrite_table(parsed.where("status = 'row'").select("line_no", *STORE_COLUMNS), f"{run}/stores")
    overwrite_table(parsed.where("status = 'rejected'").select("line_no", "reason"), f"{run}/stores_rejected")
    return spark.read.parquet(f"{run}/stores")


def store_seed_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the seed and of later store files that a store load rejects, with the reason."""
    found = [
        seed.seed_faults(read_table(spark, data_dir, name)).select(F.lit(name).alias("source"), "line_no", "line", "reason")
        for name in ("store_seed", "store_files")
    ]
    return found[0].unionByName(found[1])


def _location_copy(spark: SparkSession, data_dir: str, label: str) -> str:
    path = new_run_dir(spark, label) + "/location_dim"
    overwrite_table(_locations(spark, data_dir), path)
    return path


def insert_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every seed row into the location table with generated ids; return them."""
    path = _location_copy(spark, data_dir, "insert_columns")
    current = spark.read.parquet(path)
    rows = seed.seed_rows(read_table(spark, data_dir, "store_seed"))
    inserted = dimensions.insert_columns(rows, current)
    append_by_name(spark, inserted, path)
    return inserted


def load_location_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unseen seed places to the location table with new ids; return them."""
    path = _location_copy(spark, data_dir, "load_location_dim")
    current = spark.read.parquet(path)
    rows = seed.seed_rows(read_table(spark, data_dir, "store_seed"))
    inserted = dimensions.load_location_dim(rows, current)
    append_by_name(spark, inserted, path)
    return inserted


# Runs and windows


def trailing_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch window of each run."""
    return runs_ops.run_windows(_runs(spark, data_dir))


def hourly_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 hourly instants each run requests."""
    return runs_ops.run_hourly_grid(_runs(spark, data_dir))


def fetch_request_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider request of the hourly fetch runs."""
    return runs_ops.fetch_request_plan(_runs(spark, data_dir), _locations(spark, data_dir))


def latest_request_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider requests of the newest hourly fetch run."""
    return runs_ops.latest_request_plan(_runs(spark, data_dir), _locations(spark, data_dir))


def run_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each hourly fetch run's window the fact table holds."""
    return runs_ops.run_outcomes(_runs(spark, data_dir), _fact(spark, data_dir))


def missed_run_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a successful run per job and target."""
    return runs_ops.missed_run_days(_runs(spark, data_dir))


# Conforming landed batches


def select_required_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten required columns of the landed batches."""
    return conform.select_required(_landed(spark, data_dir))


def rename_parameters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed batches with parameter and other column names upper-cased."""
    return conform.rename_parameters(_landed(spark, data_dir))


def uppercase_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location table with upper-case column names."""
    return conform.uppercase_columns(_locations(spark, data_dir))


def enforce_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed batches conformed to fact types; fails on a NULL time or coordinate."""
    return conform.enforce_schema(_landed(spark, data_dir))


def union_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and conformed landed rows together, matched by column name."""
    landed = conform.conform_landed(_landed(spark, data_dir), keep=("batch_id", "fetched_at"))
    return _fact(spark, data_dir).unionByName(landed, allowMissingColumns=True)


def to_observation_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar date of each landed reading."""
    landed = _landed(spark, data_dir)
    return landed.select("batch_id", "validdate", column_utc_date(landed, "validdate").alias("observation_date"))


# Sinks


def append_landed_job(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Append the conformed landed batches to the named fact table; return the whole table."""
    catalog.append_fact(conform.enforce_schema(_landed(spark, data_dir)), target)
    return catalog.read_fact(spark, target).select(*FACT_COLUMNS)


def overwrite_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base model over its table twice; the table holds one copy."""
    path = new_run_dir(spark, "overwrite_table") + "/staging_weather_fact_base"
    for _ in range(2):
        overwrite_table(_fact(spark, data_dir).select(*FACT_COLUMNS), path)
    return spark.read.parquet(path)


def write_json_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact as gzipped JSON lines and return the lines as stored."""
    path = new_run_dir(spark, "json_records") + "/weather_fact_json"
    records = json_records.fact_to_json_records(_fact(spark, data_dir))
    json_records.write_json_lines(records, path)
    return spark.read.text(path).withColumnRenamed("value", "json")


def refresh_models_job(spark: SparkSession, data_dir: str, namespace: str = "staging", folder: str | None = None) -> DataFrame:
    """Rebuild both base tables and then the daily summary as named tables of ``namespace``.

    A namespace that doesn't exist yet is created below ``folder``, by default
    a fresh run folder; calling the job again replaces the same tables.
    """
    catalog.create_namespace(spark, namespace, folder or new_run_dir(spark, "models"))
    models.refresh_models(_fact(spark, data_dir), _locations(spark, data_dir), namespace)
    return spark.table(f"{namespace}.{models.DAILY_SUMMARY}")


# Repairs


def recover_unloaded_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append landed readings that never reached the fact; return the appended rows.

    They go to the fact table at ``target`` (a fresh one by default), whose
    rows count as loaded too. Readings without a location id are set aside in
    a table beside it.
    """
    target = target or new_run_dir(spark, "recovered") + "/weather_fact"
    result = repair.recover_unloaded(spark, _landed(spark, data_dir), _fact(spark, data_dir), target)
    overwrite_table(result.left_out, f"{target.rstrip('/')}_without_location")
    return result.appended


def merge_duplicate_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fact and location tables with one id for each place; return the fact."""
    root = new_run_dir(spark, "merged_locations")
    fact_path, _ = repair.merge_duplicate_locations(spark, _fact(spark, data_dir), _locations(spark, data_dir), root)
    return read_fact(spark, fact_path).select(*FACT_COLUMNS)


# Sketches


def approx_daily_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting locations per UTC day."""
    return sketches.approx_daily_locations(_fact(spark, data_dir))


def approx_temperature_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile temperature per location and month."""
    return sketches.approx_temperature_quantiles(_fact(spark, data_dir))


def heavy_hitter_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations holding at least 1 % of all readings."""
    return sketches.heavy_hitter_locations(_fact(spark, data_dir))


# Series


def wet_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive wet hours per location."""
    return series.wet_spells(_fact(spark, data_dir))


def fill_hourly_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature series with gaps filled by linear interpolation."""
    return series.fill_hourly_gaps(_fact(spark, data_dir))


def temperature_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their location-month mean."""
    return series.temperature_anomalies(_fact(spark, data_dir))


# Spatial


def location_proximity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of locations chained by neighbours under one kilometre apart."""
    return spatial.location_proximity_clusters(_locations(spark, data_dir))


def stores_nearest_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fetchable location for each store of the seed."""
    stores = seed.seed_rows(read_table(spark, data_dir, "store_seed"))
    return spatial.nearest_location(stores, _locations(spark, data_dir))


def store_daily_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather at each store of the seed, from the nearest location with readings."""
    stores = seed.seed_rows(read_table(spark, data_dir, "store_seed"))
    return spatial.store_daily_weather(stores, _locations(spark, data_dir), _fact(spark, data_dir))


# Merges


def upsert_hourly_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed batches into a current-readings table keyed by location and hour."""
    path = new_run_dir(spark, "current_readings") + "/current_readings"
    return merge.upsert_hourly_readings(spark, path, _landed(spark, data_dir))


def forecast_revision_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions of stored location-hours by later landings."""
    return merge.forecast_revision_report(_landed(spark, data_dir))


# Streaming


def _landing_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed-readings table.

    A landing is normally a folder that batches drop files into; a table kept
    as a single local file is streamed from its folder with a file-name filter.
    """
    path = table_path(data_dir, "landed_readings")
    if os.path.isfile(path.removeprefix("file:")):
        return landed_stream(spark, data_dir, file_glob=path.rsplit("/", 1)[-1])
    return landed_stream(spark, path)


def incremental_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed batches into a fresh fact table exactly once; return the table."""
    run = new_run_dir(spark, "incremental_ingest")
    streams.incremental_ingest(_landing_source(spark, data_dir), f"{run}/weather_fact", f"{run}/_checkpoint")
    return streams.read_ingested_fact(spark, f"{run}/weather_fact")


def streaming_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed batches into a continuously updated daily summary; return it."""
    run = new_run_dir(spark, "streaming_daily_summary")
    path = f"{run}/ops_staging_weather_daily"
    streams.streaming_daily_summary(
        _landing_source(spark, data_dir), _locations(spark, data_dir), path, f"{run}/_checkpoint"
    )
    return spark.read.parquet(path).select(*rollup.DAILY_SUMMARY_COLUMNS)


def streaming_dedup_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed batches, passing each location-hour once; return what passed."""
    run = new_run_dir(spark, "streaming_dedup")
    path = f"{run}/readings_first_landing"
    streams.streaming_dedup_readings(_landing_source(spark, data_dir), path, f"{run}/_checkpoint")
    return streams.read_epoch_table(spark, path, streams.DEDUP_COLUMNS)


def streaming_late_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed batches, routing late rows to their own table; return the late rows."""
    run = new_run_dir(spark, "streaming_late_rows")
    streams.streaming_late_rows(
        _landing_source(spark, data_dir),
        f"{run}/late_readings",
        f"{run}/weather_fact",
        f"{run}/_progress",
        f"{run}/_checkpoint",
    )
    return streams.read_epoch_table(
        spark, f"{run}/late_readings", ("batch_id", "location_id", "validdate", "fetched_at", "lag_hours")
    )


def streaming_arrival_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed batches and count arrivals per hour; return the counts."""
    run = new_run_dir(spark, "streaming_arrivals")
    streams.streaming_arrival_counts(_landing_source(spark, data_dir), f"{run}/arrival_pairs", f"{run}/_checkpoint")
    return streams.arrival_counts(spark.read.parquet(f"{run}/arrival_pairs"))


# Point hand-off


def read_json_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the JSON point batches handed over by the point fetch."""
    return ingest.read_json_records(read_table(spark, data_dir, "point_batches"))


def infer_point_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the JSON point batches with the columns and types that the payloads themselves have."""
    return json_records.parse_untyped_batches(read_table(spark, data_dir, "point_batches"))


def ingest_raw_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the point batches' rows under raw names into a created-or-appended raw table."""
    raw_table = new_run_dir(spark, "raw_points") + "/weather_raw"
    return ingest.ingest_raw_points(spark, read_table(spark, data_dir, "point_batches"), raw_table)


def point_batch_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point hand-off batches whose payload is not a valid JSON array of records."""
    return json_records.invalid_point_batches(read_table(spark, data_dir, "point_batches"))


def duplicate_condition_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition codes entered more than once in the condition dimension."""
    return quality.duplicate_condition_codes(scan_table(spark, data_dir, "weather_condition_dim"))


# Base projections and the condition lookup


def base_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base model: every fact row with its ten columns, unchanged."""
    return models.base_model(_fact(spark, data_dir))


def daily_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup's input: id, UTC date and the five measures of every reading."""
    fact = _fact(spark, data_dir)
    return rollup.with_observation_date(fact).select(
        "location_id", "observation_date", *rollup.MEAN_MEASURES[:2], "precip_1h_mm", *rollup.MEAN_MEASURES[2:]
    )


def load_condition_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the standard condition lookup into a copy of the condition table; return new rows.

    Codes already present keep their rows; absent codes get ids after the
    current maximum, in code order.
    """
    path = new_run_dir(spark, "condition_dim") + "/weather_condition_dim"
    overwrite_table(scan_table(spark, data_dir, "weather_condition_dim"), path)
    current = spark.read.parquet(path)
    codes = spark.createDataFrame(list(CONDITION_CODES), "symbol_code int, main_condition string, description string")
    inserted = dimensions.insert_conditions(codes, current)
    append_by_name(spark, inserted, path)
    return inserted
