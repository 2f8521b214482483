"""Streaming jobs over landed provider batches.

Every job runs with ``trigger(availableNow=True)``: it processes all input
available at start in bounded micro-batches and stops, and its checkpoint
records which files are done, so a restart resumes without repeating input.
Sinks are ``foreachBatch`` writers that either merge by key or write to folders
named by the micro-batch, so a micro-batch that is re-run after a failure
replaces its own output instead of adding to it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart.functions.conform import conform_landed, missing_key_filter
from obsmart.operators.joins import keyed_join
from obsmart.operators.merge import STATE_PARTITION, changed_state, summary_from_state, write_changes
from obsmart.operators.rollup import DAY_KEYS
from obsmart.schemas import ALL_MEASURES, FACT_COLUMNS
from obsmart.sinks.tables import (
    FACT_PARTITION,
    append_fact,
    existing_schema,
    merge_into_partitions,
    read_fact,
    upsert_partitions,
)
from obsmart.session import ensure_checkpoint_dir
from obsmart.streaming.landing import run_to_completion

REFUSED = "micro-batch refused: a row has NULL validdate, lat or lon"


def _guard_keys(conformed: DataFrame) -> DataFrame:
    """Fail the micro-batch (nothing of it is committed) when a key column is NULL."""
    return conformed.withColumn(
        "validdate",
        F.when(missing_key_filter(), F.raise_error(F.lit(REFUSED))).otherwise(F.col("validdate")),
    )


def load_name(checkpoint: str, epoch_id: int) -> str:
    """The name of a micro-batch's load in the fact table, the same whenever it runs again."""
    return f"stream-{zlib.crc32(checkpoint.encode()):08x}-{epoch_id:012d}"


def incremental_ingest(stream: DataFrame, fact_path: str, checkpoint: str) -> None:
    """Conform landed batches and append each exactly once to the fact table.

    The table may already have rows, and batch jobs may append to it too. Each
    micro-batch is a load of its own, named by the checkpoint and the
    micro-batch's number; if it runs again after a failure, it replaces what
    it had written.
    """
    def append(batch: DataFrame, epoch_id: int) -> None:
        append_fact(batch.sparkSession, batch, fact_path, load=load_name(checkpoint, epoch_id))

    query = (
        _guard_keys(conform_landed(stream))
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def read_ingested_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact's rows, however they were appended."""
    return read_fact(spark, fact_path).select(*FACT_COLUMNS)


def streaming_daily_summary(
    stream: DataFrame, locations: DataFrame, summary_path: str, checkpoint: str, sums_path: str | None = None
) -> None:
    """Keep the daily summary table up to date as batches land.

    Late rows must count however old their day is, so the sums and counts
    behind the means are kept in a table (``sums_path``, by default beside the
    summary) and not in the stream's memory. Each micro-batch adds its own
    sums there, under a name that it has again if it is repeated, and then
    renews the location-days it touched. Both tables are partitioned by month.
    """
    spark = stream.sparkSession
    sums_path = sums_path or f"{summary_path.rstrip('/')}_sums"

    def renew(batch: DataFrame, epoch_id: int) -> None:
        load = load_name(checkpoint, epoch_id)
        write_changes(batch, sums_path, load)
        if existing_schema(spark, sums_path) is None:
            return
        labelled = summary_from_state(changed_state(spark, sums_path, load), locations)
        dated = labelled.withColumn(STATE_PARTITION, F.trunc("observation_date", "month"))
        upsert_partitions(spark, dated, summary_path, DAY_KEYS, STATE_PARTITION)

    query = (
        conform_landed(stream)
        .writeStream.foreachBatch(renew)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def _epoch_path(root: str, epoch_id: int) -> str:
    return f"{root}/epoch={epoch_id:012d}"


DEDUP_COLUMNS = ("location_id", "validdate", "batch_id", "fetched_at") + ALL_MEASURES


def streaming_dedup_readings(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Pass each (location, hour) through once, from its earliest landing.

    The output is one table by date. A micro-batch is merged into the dates it
    touches, and the smallest (fetched_at, batch_id) stays, so the order in
    which landings arrive does not matter and a repeated micro-batch changes
    nothing.
    """
    spark = stream.sparkSession
    conformed = conform_landed(stream, keep=("batch_id", "fetched_at")).where(F.col("location_id").isNotNull())

    def earliest(rows: DataFrame) -> DataFrame:
        first = rows.groupBy("location_id", "validdate", FACT_PARTITION).agg(
            F.min(F.struct("fetched_at", "batch_id", *ALL_MEASURES)).alias("r")
        )
        kept = [F.col(f"r.{c}").alias(c) for c in ("batch_id", "fetched_at", *ALL_MEASURES)]
        return first.select("location_id", "validdate", *kept, FACT_PARTITION)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        dated = batch.select(*DEDUP_COLUMNS, F.to_date("validdate").alias(FACT_PARTITION))
        merge_into_partitions(spark, dated, out_path, FACT_PARTITION, earliest, ("location_id", "validdate"))

    query = (
        conformed.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def read_epoch_table(spark: SparkSession, path: str, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows written by a per-micro-batch writer, without the epoch column."""
    return spark.read.parquet(path).select(*columns)


LATE_AFTER_HOURS = 48.0


def late_rows(batch: DataFrame, known: DataFrame | None = None, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Tag rows with the stream's event-time progress at their landing and lateness.

    progress(f) is the largest validdate among rows landed strictly before f,
    in this batch or among ``known`` landings (``_f`` and ``_m``: a landing's
    time and largest validdate, in microseconds).
    Landings fold to one row per fetched_at; the running maximum over them is
    taken per landing day (a window over that day's landings) plus the
    maximum of all earlier days (a window over days, one row each), so no
    task sees more than a day of landings or the list of days.
    """
    us = batch.withColumns(
        {"_f": F.unix_micros("fetched_at"), "_v": F.unix_micros("validdate")}
    )
    landings = us.groupBy("_f").agg(F.max("_v").alias("_m"), F.count(F.lit(1)).alias("_n"))
    if known is not None:
        landings = landings.unionByName(known.select("_f", "_m", F.lit(0).cast("long").alias("_n")))
        landings = landings.groupBy("_f").agg(F.max("_m").alias("_m"), F.sum("_n").alias("_n"))
    landings = landings.withColumn(
        "_day", F.floor(F.col("_f") / F.lit(86_400_000_000)).cast("long")
    )
    days = landings.groupBy("_day").agg(F.max("_m").alias("_dm")).withColumn(
        "_before_day", F.max("_dm").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    )
    within = landings.withColumn(
        "_before_in_day",
        F.max("_m").over(Window.partitionBy("_day").orderBy("_f").rowsBetween(Window.unboundedPreceding, -1)),
    )
    parts = [F.col("_before_day"), F.col("_before_in_day")]
    progress = within.join(days.select("_day", "_before_day"), "_day").select(
        "_f", F.greatest(*parts).alias("_progress")
    )
    tagged = keyed_join(us, progress, ["_f"], landings.select("_f", F.col("_n").alias("rows")), how="left")
    lag = (F.col("_progress") - F.col("_v")) / F.lit(3_600_000_000.0)
    late = F.col("_progress").isNotNull() & (F.col("_v") < F.col("_progress") - F.lit(int(late_after_hours * 3_600_000_000)))
    return tagged.withColumn("lag_hours", lag).withColumn("is_late", F.coalesce(late, F.lit(False)))


def streaming_late_rows(stream: DataFrame, late_path: str, fact_path: str, state_path: str, checkpoint: str) -> None:
    """Route landed rows more than two days behind the stream's progress to a late table.

    On-time rows are conformed and appended to the fact table, which may already
    have rows. A small state
    table keeps each landing's largest validdate, so progress is that of the
    earlier landings, not of whatever arrived first.
    """
    spark = stream.sparkSession

    def route(batch: DataFrame, epoch_id: int) -> None:
        known = None
        if existing_schema(spark, state_path) is not None:
            known = spark.read.parquet(state_path).where(F.col("epoch") < epoch_id).select("_f", "_m")
        tagged = late_rows(batch, known).checkpoint(eager=True)
        tagged.where("is_late").select(
            "batch_id", "location_id", "validdate", "fetched_at", "lag_hours"
        ).write.mode("overwrite").parquet(_epoch_path(late_path, epoch_id))
        on_time = tagged.where(~F.col("is_late")).select(*batch.columns)
        append_fact(spark, conform_landed(on_time), fact_path, load=load_name(checkpoint, epoch_id))
        landings = tagged.groupBy("_f").agg(F.max("_v").alias("_m"))
        landings.write.mode("overwrite").parquet(_epoch_path(state_path, epoch_id))

    query = (
        stream.writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def streaming_arrival_counts(stream: DataFrame, pairs_path: str, checkpoint: str) -> None:
    """Count landed rows, batches and locations per hour of arrival.

    Each micro-batch folds its rows into counts per (arrival hour, batch,
    location), written to its own folder; the distinct counts per hour are
    exact because they are taken over all micro-batches' pairs at read time
    (``arrival_counts``).
    """
    hourly = stream.select(
        F.window("fetched_at", "1 hour").start.alias("window_start"), "batch_id", "location_id"
    )

    def write_pairs(batch: DataFrame, epoch_id: int) -> None:
        batch.groupBy("window_start", "batch_id", "location_id").agg(
            F.count(F.lit(1)).alias("rows")
        ).write.mode("overwrite").parquet(_epoch_path(pairs_path, epoch_id))

    query = (
        hourly.writeStream.foreachBatch(write_pairs)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def arrival_counts(pairs: DataFrame) -> DataFrame:
    """Rows, distinct batches and distinct locations per arrival hour from the stored pairs."""
    return pairs.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("location_id").alias("locations"),
    )


# Reference SQL (DuckDB) for the streaming results.

STREAMING_DAILY_SUMMARY_SQL = """
WITH a AS (
  SELECT location_id, CAST(timezone('UTC', validdate) AS DATE) AS observation_date,
         avg(t_2m_c) FILTER (WHERE NOT isnan(t_2m_c)) AS avg_t_2m_c,
         avg(msl_pressure_hpa) FILTER (WHERE NOT isnan(msl_pressure_hpa)) AS avg_msl_pressure_hpa,
         sum(precip_1h_mm) FILTER (WHERE NOT isnan(precip_1h_mm)) AS total_precip_1h_mm,
         avg(wind_speed_10m_ms) FILTER (WHERE NOT isnan(wind_speed_10m_ms)) AS avg_wind_speed_10m_ms,
         avg(wind_dir_10m_d) FILTER (WHERE NOT isnan(wind_dir_10m_d)) AS avg_wind_dir_10m_d
  FROM landed_readings GROUP BY 1, 2)
SELECT a.location_id, l.city, l.country, a.observation_date, a.avg_t_2m_c, a.avg_msl_pressure_hpa,
       a.total_precip_1h_mm, a.avg_wind_speed_10m_ms, a.avg_wind_dir_10m_d
FROM a LEFT JOIN location_dim l ON a.location_id = l.location_id
"""

STREAMING_ARRIVAL_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS rows,
       count(DISTINCT batch_id) AS batches, count(DISTINCT location_id) AS locations
FROM landed_readings GROUP BY 1
"""

STREAMING_LATE_ROWS_SQL = """
WITH l AS (SELECT fetched_at, max(validdate) AS m FROM landed_readings GROUP BY 1),
p AS (SELECT fetched_at, max(m) OVER (ORDER BY fetched_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
      FROM l)
SELECT r.batch_id, r.location_id, r.validdate, r.fetched_at,
       (epoch_us(p.progress) - epoch_us(r.validdate)) / 3600000000.0 AS lag_hours
FROM landed_readings r JOIN p USING (fetched_at)
WHERE r.validdate < p.progress - INTERVAL 48 HOUR
"""
