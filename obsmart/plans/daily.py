"""One scheduled day on a named warehouse: fetch and append, then rebuild the summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obsmart.operators.rollup import daily_summary
from obsmart.plans.ingest import IngestResult, ingest_observations
from obsmart.plans.models import DAILY_SUMMARY
from obsmart.sinks import catalog
from obsmart.sources.fetch import Provider


def run_day(
    spark: SparkSession, locations: DataFrame, provider: Provider, as_of: dt.datetime, namespace: str, landing_root: str
) -> IngestResult:
    """Append the trailing day's readings to the namespace's ``weather_fact`` and replace its daily summary.

    Rejected locations and counts are in the result. Calling it again for the
    next day goes on with the same tables.
    """
    fact = f"{namespace}.weather_fact"
    result = ingest_observations(spark, locations, provider, as_of, catalog.folder_of(spark, fact), landing_root)
    catalog.publish(spark, fact)
    catalog.replace_table(daily_summary(catalog.read_fact(spark, fact), locations), f"{namespace}.{DAILY_SUMMARY}")
    return result
