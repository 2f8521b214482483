"""Model refresh: rebuild the base tables, then the daily summary, in a namespace.

Each model is a full replacement of its named table. The summary is built from
the stored staging base table rather than the source, so it always reflects
what the base model holds, and no table is overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from obsmart.operators.rollup import DAY_KEYS, daily_summary, with_observation_date
from obsmart.schemas import FACT_COLUMNS
from obsmart.sinks.catalog import replace_table

STAGING_BASE = "staging_weather_fact_base"
PROD_BASE = "base_prod_weather_fact"
DAILY_SUMMARY = "ops_staging_weather_daily"


def base_model(fact: DataFrame) -> DataFrame:
    """The base model: every fact row with its ten columns, no filter, cast or de-duplication."""
    return fact.select(*FACT_COLUMNS)


def store_daily_input(fact: DataFrame, table: str, buckets: int) -> None:
    """Store readings with their UTC date, bucketed by location and date.

    ``daily_summary`` of the table then needs no shuffle of the readings, which
    pays off where several summaries are built from one load.
    """
    replace_table(with_observation_date(fact), table, bucket_by=DAY_KEYS, buckets=buckets)


def refresh_models(fact: DataFrame, locations: DataFrame, namespace: str) -> None:
    """Replace both base tables of an existing namespace, then its daily summary."""
    base = base_model(fact)
    for name in (STAGING_BASE, PROD_BASE):
        replace_table(base, f"{namespace}.{name}")
    staged = fact.sparkSession.table(f"{namespace}.{STAGING_BASE}")
    replace_table(daily_summary(staged, locations), f"{namespace}.{DAILY_SUMMARY}")
