"""Hourly series per location: wet spells, gap filling, temperature anomalies.

Readings are first collapsed to one row per location-hour with a partial
aggregate. Windows then run over those hours, so a location's window
partition is bounded by the hours in its time span, not by how many
readings (or retried copies) it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmart.functions.time import ntz_epoch_micros
from obsmart.schemas import INVALID_SENTINEL
from obsmart.operators.joins import HOT_ROWS, keyed_join
from obsmart.session import BROADCAST_MAX_ROWS, ensure_checkpoint_dir

_HOUR_MICROS = 3_600_000_000


def _hour_number(c: str) -> F.Column:
    return F.floor(ntz_epoch_micros(c) / F.lit(_HOUR_MICROS)).cast("long")


def wet_spells(fact: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet hours per location, with length and rainfall.

    An hour's rainfall is the largest non-NULL value among its rows; an hour
    is wet above zero. Consecutive wet hours share ``hour number - rank``,
    the usual gaps-and-islands key.
    """
    hours = (
        fact.where(F.col("location_id").isNotNull())
        .groupBy("location_id", "validdate")
        .agg(F.max("precip_1h_mm").alias("hour_precip"))
        .where(F.col("hour_precip") > 0)
    )
    w = Window.partitionBy("location_id").orderBy("validdate")
    islands = hours.withColumn("_island", _hour_number("validdate") - F.row_number().over(w))
    return (
        islands.groupBy("location_id", "_island")
        .agg(
            F.min("validdate").alias("spell_start"),
            F.max("validdate").alias("spell_end"),
            F.count(F.lit(1)).cast("int").alias("hours"),
            F.sum("hour_precip").alias("precip_mm"),
        )
        .drop("_island")
    )


def fill_hourly_gaps(fact: DataFrame) -> DataFrame:
    """Each location's hourly temperature from its first to last known hour.

    Known hours carry the mean of their valid readings; each gap between two
    known hours is filled by linear interpolation. Each known hour emits
    itself and the hours up to the next known one, so the output is
    generated inside the tasks, in parallel.
    """
    valid = (
        fact.where(F.col("location_id").isNotNull())
        .where(F.col("t_2m_c").isNotNull() & (F.col("t_2m_c") != F.lit(INVALID_SENTINEL)))
    )
    known = valid.groupBy("location_id", "validdate").agg(F.avg("t_2m_c").alias("v"))
    w = Window.partitionBy("location_id").orderBy("validdate")
    spans = known.select(
        "location_id",
        "validdate",
        "v",
        F.lead("validdate").over(w).alias("next_at"),
        F.lead("v").over(w).alias("next_v"),
    )
    hours_to_next = (ntz_epoch_micros("next_at") - ntz_epoch_micros("validdate")) / F.lit(_HOUR_MICROS)
    gap = F.coalesce(F.floor(hours_to_next).cast("int"), F.lit(1))
    steps = spans.select(
        "location_id",
        "validdate",
        "v",
        "next_v",
        gap.alias("gap"),
        F.explode(F.sequence(F.lit(0), gap - 1)).alias("k"),
    )
    frac = F.col("k").cast("double") / F.col("gap").cast("double")
    value = F.when(F.col("k") == 0, F.col("v")).otherwise(F.col("v") + (F.col("next_v") - F.col("v")) * frac)
    return steps.select(
        "location_id",
        (F.col("validdate") + F.make_dt_interval(hours=F.col("k"))).alias("validdate"),
        value.alias("t_2m_c"),
        (F.col("k") > 0).alias("filled"),
    )


def temperature_anomalies(
    fact: DataFrame,
    threshold: float = 3.0,
    hot_rows: int = HOT_ROWS,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their
    location's mean for that calendar month.

    Statistics are one row per (location, month 1..12) and are joined back
    to the readings: a broadcast when bounded, so the readings never shuffle;
    beyond that, a join that splits hot (location, month) groups over many
    tasks, using the group sizes the statistics already counted.
    """
    used = fact.where(
        F.col("location_id").isNotNull()
        & F.col("t_2m_c").isNotNull()
        & (F.col("t_2m_c") != F.lit(INVALID_SENTINEL))
    ).select("location_id", "validdate", "t_2m_c", F.month("validdate").alias("_m"))
    stats = used.groupBy("location_id", "_m").agg(
        F.avg("t_2m_c").alias("_mean"), F.stddev_pop("t_2m_c").alias("_sd"), F.count(F.lit(1)).alias("rows")
    ).where(F.col("_sd") > 0)
    # Stored, as the join looks at their number, at the large groups and at the statistics themselves.
    ensure_checkpoint_dir(fact.sparkSession)
    stats = stats.checkpoint(eager=True)
    z = (F.col("t_2m_c") - F.col("_mean")) / F.col("_sd")
    return (
        keyed_join(
            used,
            stats.drop("rows"),
            ["location_id", "_m"],
            stats.select("location_id", "_m", "rows"),
            hot_rows=hot_rows,
            broadcast_max_rows=broadcast_max_rows,
        )
        .select("location_id", "validdate", "t_2m_c", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


# Reference SQL (DuckDB).

WET_SPELLS_SQL = """
WITH h AS (
  SELECT location_id, validdate, max(precip_1h_mm) AS p FROM weather_fact
  WHERE location_id IS NOT NULL GROUP BY 1, 2 HAVING max(precip_1h_mm) > 0),
i AS (
  SELECT *, epoch_us(validdate) // 3600000000
            - row_number() OVER (PARTITION BY location_id ORDER BY validdate) AS g
  FROM h)
SELECT location_id, min(validdate) AS spell_start, max(validdate) AS spell_end,
       CAST(count(*) AS INTEGER) AS hours, sum(p) AS precip_mm
FROM i GROUP BY location_id, g
"""

FILL_HOURLY_GAPS_SQL = """
WITH k AS (
  SELECT location_id, validdate, avg(t_2m_c) AS v FROM weather_fact
  WHERE location_id IS NOT NULL AND t_2m_c IS NOT NULL AND t_2m_c <> -999
  GROUP BY 1, 2),
s AS (
  SELECT *, lead(validdate) OVER w AS next_at, lead(v) OVER w AS next_v
  FROM k WINDOW w AS (PARTITION BY location_id ORDER BY validdate)),
g AS (
  SELECT *, coalesce(CAST(datediff('hour', validdate, next_at) AS INTEGER), 1) AS gap FROM s)
SELECT location_id, validdate + j * INTERVAL 1 HOUR AS validdate,
       CASE WHEN j = 0 THEN v ELSE v + (next_v - v) * (CAST(j AS DOUBLE) / gap) END AS t_2m_c,
       j > 0 AS filled
FROM g, range(0, gap) AS t(j)
"""

TEMPERATURE_ANOMALIES_SQL = """
WITH u AS (
  SELECT location_id, validdate, t_2m_c, month(validdate) AS m FROM weather_fact
  WHERE location_id IS NOT NULL AND t_2m_c IS NOT NULL AND t_2m_c <> -999),
s AS (SELECT location_id, m, avg(t_2m_c) AS mu, stddev_pop(t_2m_c) AS sd FROM u GROUP BY 1, 2)
SELECT u.location_id, u.validdate, u.t_2m_c, (u.t_2m_c - s.mu) / s.sd AS z
FROM u JOIN s USING (location_id, m)
WHERE s.sd > 0 AND abs((u.t_2m_c - s.mu) / s.sd) > 3
"""
