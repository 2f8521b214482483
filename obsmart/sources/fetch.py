"""Fetching readings from a weather provider, in parallel on the executors.

A provider is any picklable callable

    provider(points, start, end, step, parameters, model) -> pandas.DataFrame

where ``points`` is a pandas frame with ``location_id``, ``lat`` and ``lon``
and the result has ``lat``, ``lon``, ``validdate`` and one column per
requested parameter (named ``name:unit``). The HTTP client of a real
provider lives outside this library; tests use stand-ins.

Locations are spread over tasks with ``repartition`` and each task calls the
provider through ``mapInPandas`` (Arrow batches in and out), so the fan-out
scales with the cluster and ``partitions`` caps concurrent calls. Every
action on the result would call the provider again, so callers land the
fetched batch once and work from the landing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Provider = Callable[[pd.DataFrame, dt.datetime, dt.datetime, dt.timedelta, Sequence[str], str], pd.DataFrame]

# Parameters of the main hourly fetch, as the provider names them.
MAIN_PARAMETERS = (
    "t_2m:C",
    "msl_pressure:hPa",
    "precip_1h:mm",
    "wind_speed_10m:ms",
    "wind_dir_10m:d",
    "weather_symbol_1h:idx",
)
DEFAULT_MODEL = "mix"
HOUR = dt.timedelta(hours=1)
# Fetched rows that a task gathers before it passes them on.
ROWS_AT_ONCE = 50_000


def fetch_window(as_of: dt.datetime, hours: int = 24) -> tuple[dt.datetime, dt.datetime]:
    """(start, end): end is ``as_of`` floored to the hour, start ``hours`` earlier."""
    end = as_of.replace(minute=0, second=0, microsecond=0)
    return end - dt.timedelta(hours=hours), end


def fetched_schema(parameters: Sequence[str]) -> T.StructType:
    """Schema of fetched rows: id, point, hour, raw parameters and the error of a failed call."""
    fields = [
        T.StructField("location_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("validdate", T.TimestampNTZType()),
    ]
    fields += [T.StructField(p, T.DoubleType()) for p in parameters]
    fields.append(T.StructField("error", T.StringType()))
    return T.StructType(fields)


def call_provider(
    provider: Provider,
    start: dt.datetime | None,
    end: dt.datetime | None,
    step: dt.timedelta,
    parameters: Sequence[str],
    model: str,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function from frames of points to their readings: one call for each point, a failed one giving its error."""
    columns = [f.name for f in fetched_schema(parameters).fields]
    dtypes = {c: "float64" for c in columns}
    dtypes.update(location_id="Int64", validdate="datetime64[ns]", error="object")

    def typed(frame: pd.DataFrame) -> pd.DataFrame:
        return frame[columns].astype(dtypes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            failures = []
            for row in batch.itertuples(index=False):
                if sum(map(len, out)) >= ROWS_AT_ONCE:
                    yield pd.concat(out, ignore_index=True)
                    out = []
                point = pd.DataFrame({"location_id": [row.location_id], "lat": [row.lat], "lon": [row.lon]})
                # A row may bring its own window.
                first, last = getattr(row, "start", start), getattr(row, "end", end)
                try:
                    got = provider(point, first, last, step, parameters, model)
                    got = got.reset_index() if "validdate" not in got.columns else got
                    got = got.assign(location_id=row.location_id, error=None)
                    missing = [c for c in columns if c not in got.columns]
                    if missing:
                        raise KeyError(f"provider result lacks {missing}")
                    out.append(typed(got))
                except Exception as exc:
                    failures.append(
                        {"location_id": row.location_id, "lat": row.lat, "lon": row.lon,
                         "error": f"{type(exc).__name__}: {exc}"}
                    )
            if failures:
                out.append(typed(pd.DataFrame(failures).reindex(columns=columns)))
            if out:
                yield pd.concat(out, ignore_index=True)

    return run


def fetch_per_location(
    locations: DataFrame,
    provider: Provider,
    start: dt.datetime,
    end: dt.datetime,
    step: dt.timedelta = HOUR,
    parameters: Sequence[str] = MAIN_PARAMETERS,
    model: str = DEFAULT_MODEL,
    partitions: int | None = None,
) -> DataFrame:
    """One provider call per location row, readings tagged with the requesting id.

    A call that raises yields one row carrying the error and no readings;
    the other locations are unaffected. ``locations`` has ``location_id``,
    ``latitude`` and ``longitude``. Calls wait on the network, so locations
    are spread round-robin over ``partitions`` tasks (by default the
    cluster's parallelism), which also caps concurrent calls.
    """
    points = locations.select(
        F.col("location_id").cast("long").alias("location_id"),
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
    )
    points = points.repartition(partitions or points.sparkSession.sparkContext.defaultParallelism)
    fn = call_provider(provider, start, end, step, list(parameters), model)
    return points.mapInPandas(fn, fetched_schema(parameters))


def fetch_spans(
    spans: DataFrame,
    provider: Provider,
    step: dt.timedelta = HOUR,
    parameters: Sequence[str] = MAIN_PARAMETERS,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """One provider call per row, each for its own window from ``start`` to ``end``.

    ``spans`` has ``location_id``, ``latitude``, ``longitude``, ``start`` and
    ``end``; the result is that of ``fetch_per_location``.
    """
    asked = spans.select("location_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "start", "end")
    # Spread by content, so that a repeated task gets the same rows again.
    asked = asked.repartition(spans.sparkSession.sparkContext.defaultParallelism, "location_id", "start")
    return asked.mapInPandas(call_provider(provider, None, None, step, list(parameters), model), fetched_schema(parameters))


def fetch_points(
    points: DataFrame,
    provider: Provider,
    start: dt.datetime,
    end: dt.datetime,
    step: dt.timedelta = HOUR,
    parameters: Sequence[str] = ("t_2m:C", "precip_1h:mm", "wind_speed_10m:ms"),
    model: str = DEFAULT_MODEL,
    points_per_call: int = 100,
) -> DataFrame:
    """Readings for a list of points, all or nothing: any failed call fails the job.

    ``points`` has ``latitude`` and ``longitude``. Each task asks for up to
    ``points_per_call`` of its points in one call.
    """
    columns = [f.name for f in fetched_schema(parameters).fields if f.name not in ("location_id", "error")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), points_per_call):
                got = provider(batch.iloc[at : at + points_per_call].reset_index(drop=True), start, end, step, list(parameters), model)
                yield (got if "validdate" in got.columns else got.reset_index())[columns]

    asked = points.select(
        F.lit(None).cast("long").alias("location_id"), F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")
    )
    asked = asked.repartition(points.sparkSession.sparkContext.defaultParallelism, "lat", "lon")
    schema = T.StructType([f for f in fetched_schema(parameters).fields if f.name in columns])
    return asked.mapInPandas(run, schema)
