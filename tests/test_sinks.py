"""Sinks: append by name, overwrite, create modes, empty batches and JSON round trips."""

from __future__ import annotations

import os
import tempfile
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from obsmart.schemas import FACT_COLUMNS, FACT_SCHEMA
from obsmart.sinks import tables as sinks
from obsmart.sources.json_records import json_records_to_fact
from obsmart.plans import jobs

from .helpers import canon


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_append_matches_columns_by_name(spark, sf_small):
    fact = spark.read.parquet(f"{sf_small}/weather_fact.parquet").limit(50)
    path = _tmp() + "/fact"
    sinks.append_fact(spark, fact, path)
    shuffled = fact.select(*reversed(FACT_COLUMNS))
    sinks.append_fact(spark, shuffled, path)
    got = sinks.read_fact(spark, path).select(*FACT_COLUMNS)
    assert canon(got.collect()) == canon(fact.unionAll(fact).collect())
    assert sorted(spark.read.parquet(path).columns) == sorted(FACT_COLUMNS + ("observation_date", "load"))


def test_overwrite_twice_keeps_one_copy(spark, sf_small):
    out = jobs.overwrite_table_job(spark, sf_small)
    assert out.count() == spark.read.parquet(f"{sf_small}/weather_fact.parquet").count()


def test_create_modes(spark):
    path = _tmp() + "/t"
    sinks.create_table(spark, FACT_SCHEMA, path, "keep")
    sinks.create_table(spark, FACT_SCHEMA, path, "keep")
    with pytest.raises(AnalysisException):
        sinks.create_table(spark, FACT_SCHEMA, path, "fail")
    sinks.create_table(spark, FACT_SCHEMA, path, "replace")
    assert spark.read.parquet(path).count() == 0


def test_empty_batch_writes_nothing(spark, sf_small):
    path = _tmp() + "/fact"
    empty = spark.read.parquet(f"{sf_small}/weather_fact.parquet").where(F.lit(False))
    assert sinks.append_unless_empty(spark, empty, path) is False
    assert sinks.existing_schema(spark, path) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_json_records_round_trip(spark, folder):
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    records = jobs.write_json_records_job(spark, path)
    back = json_records_to_fact(records).select(*FACT_COLUMNS)
    fact = spark.read.parquet(f"{path}/weather_fact.parquet")
    assert canon(back.collect()) == canon(fact.collect())
    sample = records.first().json
    assert '"validdate":' in sample and "null" in "".join(r.json for r in records.limit(200).collect())


def test_json_records_are_stored_compressed(spark, sf_small):
    records = jobs.write_json_records_job(spark, sf_small)
    stored = sum(os.path.getsize(unquote(urlparse(f).path)) for f in records.inputFiles())
    assert stored < records.agg(F.sum(F.octet_length("json"))).first()[0] / 4
