"""JSON hand-offs whose columns no schema names, and raw tables that gain columns."""

from __future__ import annotations

from obsmart.plans.ingest import ingest_raw_points
from obsmart.sinks.tables import append_by_name, read_merged
from obsmart.sources.json_records import infer_record_type, parse_untyped_batches

from .helpers import canon

# Made-up payloads: whole and fractional numbers, a nested value, a new parameter, an empty and a broken batch.
PAYLOADS = [
    '[{"lat": 1, "validdate": 1735689600000, "uv:idx": 3, "note": null}]',
    '[{"lat": 1.5, "validdate": 1735693200000, "place": {"name": "x"}}, {"lat": null}]',
    "[]",
    '[{"lat": 2',
    None,
]


def test_types_come_from_the_payloads(spark):
    batches = spark.createDataFrame(list(enumerate(PAYLOADS)), "batch_id int, payload string")
    rows = parse_untyped_batches(batches)
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    assert types == {
        "batch_id": "int", "lat": "double", "note": "string", "place": "struct<name:string>", "uv:idx": "bigint", "validdate": "timestamp_ntz",
    }
    assert canon(rows.selectExpr("batch_id", "lat", "`uv:idx`", "place.name", "hour(validdate)").collect()) == canon(
        [(0, 1.0, 3, None, 0), (1, 1.5, None, "x", 1), (1, None, None, None, None)]
    )


def test_batches_without_records_have_no_columns(spark):
    batches = spark.createDataFrame([(1, "[]"), (2, "{")], "batch_id int, payload string")
    assert infer_record_type(batches).startswith("ARRAY<")
    assert parse_untyped_batches(batches).collect() == []


def test_a_raw_table_keeps_new_parameters(spark, tmp_path, sf_small):
    batches = spark.read.parquet(f"{sf_small}/point_batches.parquet")
    before = ingest_raw_points(spark, batches, f"{tmp_path}/raw").count()
    append_by_name(spark, spark.createDataFrame([(1.0, 7)], "lat double, `uv:idx` int"), f"{tmp_path}/raw", keep_new=True)
    after = ingest_raw_points(spark, batches, f"{tmp_path}/raw")
    assert after.count() == 2 * before + 1
    assert read_merged(spark, f"{tmp_path}/raw").where("`uv:idx` = 7 and lat = 1").count() == 1
