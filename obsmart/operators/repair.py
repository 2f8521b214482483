"""Finding what a fact table lacks or holds under the wrong id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmart.functions.geo import valid_coordinates
from obsmart.functions.time import floor_hour
from obsmart.operators.components import connected_components
from obsmart.operators.quality import normalise_text
from obsmart.session import broadcast_if_bounded

HOUR_KEYS = ("location_id", "validdate")


def unloaded_rows(conformed: DataFrame, *facts: DataFrame) -> DataFrame:
    """Conformed rows whose location and hour none of the fact tables has; repeats stay.

    Rows without a location id can't be matched and are left out.
    """
    missing = conformed.where(F.col("location_id").isNotNull())
    for fact in facts:
        missing = missing.join(fact.select(*HOUR_KEYS), list(HOUR_KEYS), "left_anti")
    return missing.select(*conformed.columns)


def missing_spans(fact: DataFrame) -> DataFrame:
    """Runs of full hours without a row, between each location's first and last reading.

    Returns ``location_id``, ``start`` and ``end`` (first and last missing
    hour). Readings are folded to distinct hours first, so the window over a
    location holds no more rows than its time span has hours.
    """
    hours = fact.where(F.col("location_id").isNotNull()).select(*HOUR_KEYS).distinct()
    following = F.lead("validdate").over(Window.partitionBy("location_id").orderBy("validdate"))
    hour = F.expr("INTERVAL 1 HOUR")
    last = floor_hour("next")
    spans = hours.withColumn("next", following).where("next is not null").select(
        "location_id",
        (floor_hour("validdate") + hour).alias("start"),
        F.when(last == F.col("next"), last - hour).otherwise(last).alias("end"),
    )
    return spans.where(F.col("start") <= F.col("end"))


def neighbouring_spans(spans: DataFrame, apart_hours: int = 24) -> DataFrame:
    """Spans of a location that lie no further apart than ``apart_hours``, joined into one.

    A request costs more than a few hours too many, so one request covers them all.
    """
    own = Window.partitionBy("location_id").orderBy("start")
    begins = F.col("start") > F.lag("end").over(own) + F.expr(f"INTERVAL {int(apart_hours)} HOURS")
    numbered = spans.withColumn("begins", F.coalesce(begins.cast("int"), F.lit(0)))
    joined = numbered.withColumn("part", F.sum("begins").over(own)).groupBy("location_id", "part")
    return joined.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("part")


def fetch_points_of(locations: DataFrame) -> DataFrame:
    """One valid coordinate pair per location id: the smallest latitude, then longitude."""
    valid = locations.where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    first = valid.groupBy("location_id").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
    return first.select("location_id", "p.latitude", "p.longitude")


def place_ids(locations: DataFrame) -> DataFrame:
    """``id`` and ``kept`` for every location id that gives way to a smaller one of the same place.

    Ids name the same place when rows of theirs agree in city and address, but
    for case and surrounding spaces; such matches join in chains. Rows missing
    either text match nothing. Each id is linked to the smallest one entered
    under its text, so a text entered very often needs no pairs.
    """
    named = locations.where(F.col("city").isNotNull() & F.col("address").isNotNull()).select(
        F.col("location_id").alias("src"), normalise_text(F.col("city")).alias("city"), normalise_text(F.col("address")).alias("address")
    )
    lowest = named.groupBy("city", "address").agg(F.min("src").alias("dst"))
    links = named.join(lowest, ["city", "address"]).select("src", "dst")
    return connected_components(links).where("id <> label").select("id", F.col("label").alias("kept"))


def with_place_ids(fact: DataFrame, replaced: DataFrame) -> DataFrame:
    """The fact with every given-up id replaced (see ``place_ids``); all other values stay."""
    joined = fact.join(broadcast_if_bounded(replaced), F.col("location_id") == F.col("id"), "left")
    return joined.withColumn("location_id", F.coalesce("kept", "location_id")).select(*fact.columns)


# Reference SQL (DuckDB).

MERGE_DUPLICATE_LOCATIONS_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT location_id AS id, lower(trim(city)) AS c, lower(trim(address)) AS a
  FROM location_dim WHERE city IS NOT NULL AND address IS NOT NULL),
e AS (SELECT DISTINCT x.id AS src, y.id AS dst FROM p x JOIN p y USING (c, a)),
reach AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src),
k AS (SELECT src, min(dst) AS kept FROM reach GROUP BY 1)
SELECT coalesce(k.kept, f.location_id) AS location_id, f.* EXCLUDE (location_id)
FROM weather_fact f LEFT JOIN k ON f.location_id = k.src
"""
