"""Named tables: namespaces, creation modes, appends by name and loads that stay visible."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from obsmart.operators import rollup
from obsmart.plans import jobs, models, repair, warehouse
from obsmart.schemas import FACT_COLUMNS
from obsmart.sinks import catalog, tables
from obsmart.streaming import jobs as streams
from obsmart.streaming.landing import landed_stream

from .helpers import canon


@pytest.fixture
def namespace(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    catalog.create_namespace(spark, name, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return name


@pytest.fixture(scope="module")
def fact(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/weather_fact.parquet")


def test_creation_modes_and_rows_kept(spark, namespace):
    table = f"{namespace}.places"
    row = spark.createDataFrame([(1, "x")], "id long, name string")
    catalog.create_table(spark, table, row.schema)
    catalog.append_rows(row, table)
    catalog.create_table(spark, table, row.schema, "keep")
    assert spark.table(table).count() == 1
    with pytest.raises(AnalysisException):
        catalog.create_table(spark, table, row.schema, "fail")
    catalog.create_table(spark, table, row.schema, "replace")
    assert spark.table(table).count() == 0 and spark.table(table).schema == row.schema


def test_append_matches_names_and_keeps_new_columns(spark, namespace):
    table = f"{namespace}.raw_points"
    catalog.append_rows(spark.createDataFrame([(1.0, 2.0)], "lat double, `t_2m:C` double"), table)
    catalog.append_rows(spark.createDataFrame([(7, 1)], "`uv:idx` int, lat int"), table)
    assert canon(spark.table(table).select("lat", "t_2m:C", "uv:idx").collect()) == canon([(1.0, 2.0, None), (1.0, None, 7)])


def test_named_fact_survives_a_new_catalog_and_repeated_loads(spark, namespace, fact):
    table, some = f"{namespace}.weather_fact", fact.limit(40).checkpoint()
    catalog.create_fact(spark, table)
    catalog.append_fact(some, table, "first")
    catalog.append_fact(some.withColumn("uv_idx", F.lit(3)), table, "second")
    catalog.append_fact(some.withColumn("uv_idx", F.lit(3)), table, "second")
    assert catalog.read_fact(spark, table).count() == 80
    assert catalog.read_fact(spark, table, "second").where("uv_idx = 3").count() == 40
    # A session that starts with an empty catalog creates its tables again.
    spark.sql(f"DROP TABLE {table}")
    catalog.create_fact(spark, table)
    assert catalog.read_fact(spark, table).count() == 80
    assert spark.table(table).where("uv_idx = 3").count() == 40
    days = spark.table(table).where("observation_date = date'2024-05-01'")
    assert "PartitionFilters: [isnotnull(observation_date" in days._jdf.queryExecution().toString()


def test_appends_never_hide_rows(spark, fact, sf_small, tmp_path):
    some = fact.limit(30).checkpoint()
    plain = f"{tmp_path}/plain"
    some.write.parquet(plain)
    tables.append_fact(spark, some.limit(2), plain)
    assert tables.read_fact(spark, plain).count() == 32

    locations = spark.read.parquet(f"{sf_small}/location_dim.parquet")
    merged, _ = repair.merge_duplicate_locations(spark, some, locations, f"{tmp_path}/merged")
    tables.append_fact(spark, some.limit(2), merged)
    assert tables.read_fact(spark, merged).count() == 32

    # From streams, into a fact that was written without partitions.
    landed = spark.read.parquet(f"{sf_small}/landed_readings.parquet").limit(20).checkpoint()
    landed.write.parquet(f"{tmp_path}/landing")
    streamed = f"{tmp_path}/streamed"
    some.write.parquet(streamed)
    streams.incremental_ingest(landed_stream(spark, f"{tmp_path}/landing"), streamed, f"{tmp_path}/c1")
    assert tables.read_fact(spark, streamed).count() == 50
    streams.streaming_late_rows(landed_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/late", streamed, f"{tmp_path}/state", f"{tmp_path}/c2")
    late = streams.read_epoch_table(spark, f"{tmp_path}/late", ["validdate"]).count()
    assert tables.read_fact(spark, streamed).count() == 70 - late
    assert set(FACT_COLUMNS) <= set(tables.read_fact(spark, streamed).columns)


def test_jobs_update_their_named_tables(spark, namespace, sf_small, fact):
    for _ in range(2):
        summary = jobs.daily_summary_job(spark, sf_small, f"{namespace}.summary")
        refreshed = jobs.refresh_models_job(spark, sf_small, namespace)
    assert canon(summary.collect()) == canon(refreshed.collect())
    assert spark.table(f"{namespace}.{models.PROD_BASE}").count() == fact.count()
    catalog.create_fact(spark, f"{namespace}.weather_fact")
    landed = spark.read.parquet(f"{sf_small}/landed_readings.parquet").count()
    for n in (1, 2):
        assert jobs.append_landed_job(spark, sf_small, f"{namespace}.weather_fact").count() == n * landed


def test_warehouse_set_up_twice_keeps_its_rows(spark):
    name, folder = f"test_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up store lines: a header, a repeated place, a decimal comma and a store without coordinates.
    lines = ["city,address,latitude,longitude,country", "Ulm,A 1,48.4,9.9,DE", " Ulm ,A 1,1,1,DE", 'Bern,B 2,"46,9",7.4,CH', "Graz,C 3,,,AT"]
    seed = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    for _ in range(2):
        warehouse.set_up(spark, name, folder, dt.date(2025, 1, 1), dt.date(2025, 12, 31))
        assert [r.line_no for r in warehouse.load_stores(spark, seed, name).collect()] == [3]
    assert canon(spark.table(f"{name}.location_dim").select("location_id", "city").collect()) == canon([(1, "Ulm"), (2, "Graz")])
    assert [spark.table(f"{name}.{t}").count() for t in (warehouse.CONDITIONS, warehouse.CALENDAR, warehouse.FACT)] == [27, 365, 0]


def test_summary_of_bucketed_readings_needs_no_shuffle(spark, namespace, fact, sf_small):
    table = f"{namespace}.readings_by_day"
    models.store_daily_input(fact, table, 4)
    aggregates = rollup.daily_aggregates(spark.table(table))
    assert "Exchange" not in aggregates._jdf.queryExecution().executedPlan().toString()
    locations = spark.read.parquet(f"{sf_small}/location_dim.parquet")
    assert canon(rollup.daily_summary(spark.table(table), locations).collect()) == canon(rollup.daily_summary(fact, locations).collect())
