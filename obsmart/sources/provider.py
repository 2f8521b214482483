"""The weather provider as a table that Spark reads from.

``read_provider`` gives a frame with a row for each location and hour. Nothing
is fetched before the frame is used. The source plans one task for each group
of locations, and takes filters on ``validdate`` and ``location_id`` before it
plans: a filter for the last three hours asks the provider for three hours, not
for the whole window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from obsmart.sources.fetch import DEFAULT_MODEL, HOUR, MAIN_PARAMETERS, Provider, call_provider, fetched_schema

# Locations that a source can list; more are fetched with ``fetch_per_location``, which never collects them.
MOST_LOCATIONS = 1_000_000


@dataclass
class Request:
    """What to ask of a provider: points with their ids, and hours from ``start`` to ``end``."""

    provider: Provider
    points: list[tuple[int | None, float | None, float | None]]
    start: dt.datetime
    end: dt.datetime
    step: dt.timedelta
    parameters: Sequence[str]
    model: str
    points_per_task: int


@dataclass
class Part(source.InputPartition):
    """One task's share of the points."""

    points: list[tuple[int | None, float | None, float | None]]


class ProviderReader(source.DataSourceReader):
    """Narrows the request by the query's filters, then fetches it in parts."""

    def __init__(self, request: Request):
        self.request = request
        self.start, self.end, self.points = request.start, request.end, request.points

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        for f in filters:
            column, value = getattr(f, "attribute", None), getattr(f, "value", None)
            if column == ("validdate",):
                if isinstance(f, (source.GreaterThan, source.GreaterThanOrEqual, source.EqualTo)):
                    # The first instant of the grid that isn't before the value.
                    late = max(value - self.request.start, dt.timedelta())
                    self.start = max(self.start, self.request.start - (-late // self.request.step) * self.request.step)
                if isinstance(f, (source.LessThan, source.LessThanOrEqual, source.EqualTo)):
                    self.end = min(self.end, value)
            elif column == ("location_id",) and isinstance(f, (source.EqualTo, source.In)):
                wanted = {value} if isinstance(f, source.EqualTo) else set(value)
                self.points = [p for p in self.points if p[0] in wanted]
            # Spark still checks every row: an open bound or a generous provider may leave one too many.
            yield f

    def partitions(self) -> Sequence[source.InputPartition]:
        if self.start > self.end:
            return []
        size = self.request.points_per_task
        return [Part(self.points[at : at + size]) for at in range(0, len(self.points), size)]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        if not isinstance(partition, Part):
            return
        r = self.request
        schema = to_arrow_schema(fetched_schema(r.parameters))
        points = pd.DataFrame(partition.points, columns=["location_id", "lat", "lon"])
        points = points.astype({"location_id": "Int64", "lat": "float64", "lon": "float64"})
        for frame in call_provider(r.provider, self.start, self.end, r.step, r.parameters, r.model)(iter([points])):
            yield pa.RecordBatch.from_pandas(frame, schema, preserve_index=False)


def read_provider(
    spark: SparkSession,
    locations: DataFrame,
    provider: Provider,
    start: dt.datetime,
    end: dt.datetime,
    step: dt.timedelta = HOUR,
    parameters: Sequence[str] = MAIN_PARAMETERS,
    model: str = DEFAULT_MODEL,
    points_per_task: int = 100,
) -> DataFrame:
    """Readings of every location row, one provider call for each, as ``fetch_per_location`` returns them.

    Each use of the frame fetches anew. The locations are listed once, on the
    driver; a longer list than ``MOST_LOCATIONS`` is refused.
    """
    rows = locations.selectExpr("cast(location_id as long)", "cast(latitude as double)", "cast(longitude as double)")
    points = [tuple(r) for r in rows.limit(MOST_LOCATIONS + 1).collect()]
    if len(points) > MOST_LOCATIONS:
        raise ValueError(f"more than {MOST_LOCATIONS} locations; use fetch_per_location")
    request = Request(provider, points, start, end, step, list(parameters), model, points_per_task)

    class ProviderSource(source.DataSource):
        @classmethod
        def name(cls) -> str:
            return "weather_provider"

        def schema(self) -> T.StructType:
            return fetched_schema(request.parameters)

        def reader(self, schema: T.StructType) -> ProviderReader:
            return ProviderReader(request)

    # Spark refuses Python sources that take filters unless this is on.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ProviderSource)
    return spark.read.format("weather_provider").load()
