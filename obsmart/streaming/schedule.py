"""Scheduled fetches as a stream: each run that falls due is one row, handed out once.

The stream's position is the due time of the last run, kept in its checkpoint.
After an outage, one start makes every run that was missed and none twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F

from obsmart.functions.conform import validate_keys
from obsmart.functions.time import wall_time_literal
from obsmart.plans.ingest import conform_fetched, land_batch
from obsmart.sinks.tables import append_fact
from obsmart.sources.fetch import Provider, fetch_spans
from obsmart.streaming.jobs import load_name
from obsmart.streaming.landing import run_to_completion

DAY = dt.timedelta(days=1)
_EPOCH = dt.datetime(1970, 1, 1)


class ScheduleReader(source.DataSourceStreamReader):
    """Offsets are due times, in seconds since 1970."""

    def __init__(self, after: int, now: int | None, every: int):
        self.after, self.now, self.every = after, now, every

    def initialOffset(self) -> dict:
        return {"due": self.after}

    def latestOffset(self) -> dict:
        now = self.now
        if now is None:
            now = int((dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - _EPOCH).total_seconds())
        return {"due": max(now // self.every * self.every, self.after)}

    def partitions(self, start: dict, end: dict) -> Sequence[source.InputPartition]:
        first = (start["due"] // self.every + 1) * self.every
        due = range(first, end["due"] + 1, self.every)
        return [source.InputPartition(due)] if due else []

    def read(self, partition: source.InputPartition) -> Iterator[tuple]:
        for due in partition.value:
            yield (_EPOCH + dt.timedelta(seconds=due),)


class Schedule(source.DataSource):
    """Options: ``after`` (runs due up to then were made), ``now`` (default: the clock) and ``every``, all in seconds."""

    @classmethod
    def name(cls) -> str:
        return "fetch_schedule"

    def schema(self) -> str:
        return "due_at timestamp_ntz"

    def streamReader(self, schema) -> ScheduleReader:
        now = self.options.get("now")
        return ScheduleReader(int(self.options["after"]), None if now is None else int(now), int(self.options["every"]))


def _seconds(moment: dt.datetime) -> int:
    return int((moment - _EPOCH).total_seconds())


def due_runs(
    spark: SparkSession, last_success: dt.datetime | None, now: dt.datetime | None = None, every: dt.timedelta = DAY
) -> DataFrame:
    """A stream of the due times after ``last_success``, up to ``now`` or the clock.

    Runs fall due at every multiple of ``every`` since 1970-01-01 00:00 UTC.
    Without a last success, the newest due run is the first.
    """
    spark.dataSource.register(Schedule)
    step = int(every.total_seconds())
    if last_success is None:
        newest = _seconds(now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) // step * step
        after = newest - step
    else:
        after = _seconds(last_success)
    reader = spark.readStream.format("fetch_schedule").option("after", after).option("every", step)
    return (reader if now is None else reader.option("now", _seconds(now))).load()


def catch_up(
    due: DataFrame, locations: DataFrame, provider: Provider, fact_path: str, rejects_path: str, landing_root: str, checkpoint: str, hours: int = 24
) -> None:
    """Make every due run once: fetch the ``hours`` before it, both ends included, for each location row.

    Readings are appended to the fact table by column name. Locations whose call
    failed are written to ``rejects_path`` with the run and the error.
    """
    spark = due.sparkSession

    def fetch(batch: DataFrame, epoch_id: int) -> None:
        # One row for each missed run.
        runs = sorted(r.due_at for r in batch.collect())
        if not runs:
            return
        windows = F.explode(F.array(*(wall_time_literal(r) for r in runs)))
        asked = locations.select("location_id", "latitude", "longitude", windows.alias("end"))
        asked = asked.withColumn("start", F.col("end") - F.expr(f"INTERVAL {hours} HOURS"))
        landed, _ = land_batch(fetch_spans(asked, provider), landing_root)
        failed = landed.where("error is not null").select("location_id", "lat", "lon", "error")
        failed.write.mode("overwrite").parquet(f"{rejects_path}/epoch={epoch_id:012d}")
        readings = conform_fetched(landed.where("error is null").drop("error"))
        validate_keys(readings)
        append_fact(spark, readings, fact_path, load_name(checkpoint, epoch_id))

    query = due.writeStream.foreachBatch(fetch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_completion(query)
