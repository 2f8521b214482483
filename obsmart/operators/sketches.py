"""Approximate aggregates: distinct locations per day, quantiles, heavy hitters.

All three aggregate map-side: each task folds its rows into a small summary
(distinct pairs, a quantile summary, a count per id) and only those summaries
cross the shuffle, so a location holding a third of the rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.functions.time import column_utc_date


def approx_daily_locations(fact: DataFrame) -> DataFrame:
    """Distinct reporting locations per UTC day.

    Each task folds its readings to distinct (day, location) pairs before the
    shuffle, which leaves so few rows that counting them exactly costs no more
    than merging sketches, for a day of any size.
    """
    dated = fact.select(column_utc_date(fact, "validdate").alias("observation_date"), "location_id")
    pairs = dated.groupBy("observation_date", "location_id").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.groupBy("observation_date").agg(
        F.count("location_id").cast("double").alias("est_locations"), F.sum("rows").cast("long").alias("rows")
    )


# Quantile summaries keep a rank error of at most n / ACCURACY, ten times
# inside the 0.01 n + 1 the estimate must meet.
QUANTILE_ACCURACY = 1_000


def approx_temperature_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of temperature per location and month.

    ``percentile_approx`` returns values of the group, with rank error at most
    n / ``accuracy``; its summaries merge map-side.
    """
    used = fact.where(F.col("location_id").isNotNull() & F.col("t_2m_c").isNotNull())
    month = F.trunc(column_utc_date(fact, "validdate"), "month")
    q = F.percentile_approx("t_2m_c", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        used.groupBy("location_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "location_id",
            "month",
            F.col("n").cast("long"),
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
        )
    )


def heavy_hitter_locations(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Locations holding at least ``min_share`` of all readings, with their counts.

    Counts per id are folded map-side (one partial count per id per task), so
    the result is exact; the total comes from the table's row count.
    """
    total = fact.count()
    if total == 0:
        return fact.sparkSession.createDataFrame([], "location_id bigint, est_rows double, share double")
    counts = fact.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    return counts.where(F.col("c") >= F.lit(min_share * total)).select(
        "location_id",
        F.col("c").cast("double").alias("est_rows"),
        (F.col("c") / F.lit(float(total))).alias("share"),
    )
