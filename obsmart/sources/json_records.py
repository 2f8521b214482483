"""JSON record hand-offs: fact rows to JSON lines, and arrays of point records back.

Both directions are built-in expressions (``to_json`` / ``from_json``), so the
work runs in the executors' JVMs and a large hand-off splits across tasks:
one JSON object per line, and one payload per row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart.functions.time import ntz_epoch_millis, ntz_from_epoch_millis
from obsmart.schemas import FACT_COLUMNS, FACT_SCHEMA, POINT_RECORD_SCHEMA

_JSON_OPTIONS = {"ignoreNullFields": "false"}
# Lines in a file at most.
FILE_RECORDS = 1_000_000


def fact_to_json_records(fact: DataFrame) -> DataFrame:
    """One JSON object per fact row, in a column ``json``.

    ``validdate`` is written as integer epoch milliseconds of its UTC wall
    time; NULLs appear as explicit ``null``.
    """
    fields = [
        ntz_epoch_millis("validdate").alias("validdate") if c == "validdate" else F.col(c)
        for c in FACT_COLUMNS
    ]
    return fact.select(F.to_json(F.struct(*fields), _JSON_OPTIONS).alias("json"))


def write_json_lines(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a column of JSON objects to ``path`` as gzipped lines.

    Field names make up most of each line, and compress well. As a gzipped file
    can only be read from its start, large ones are split.
    """
    records.write.mode(mode).option("maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip")


def json_records_to_fact(records: DataFrame, column: str = "json") -> DataFrame:
    """Parse fact JSON lines back into typed fact rows, restoring ``validdate``."""
    wire = T.StructType(
        [
            T.StructField(f.name, T.LongType() if f.name == "validdate" else f.dataType)
            for f in FACT_SCHEMA.fields
        ]
    )
    parsed = records.select(F.from_json(F.col(column), wire).alias("r")).select("r.*")
    return parsed.withColumn("validdate", ntz_from_epoch_millis("validdate"))


def parse_point_batches(batches: DataFrame, payload: str = "payload") -> DataFrame:
    """Rows of each batch's JSON array of point records, with their batch columns.

    Whole-valued numbers read as doubles, explicit nulls as NULL, and the
    epoch-millisecond ``validdate`` becomes a UTC wall time. An empty array
    yields no rows; a payload that is not valid JSON yields none either and
    is reported by ``invalid_point_batches``.
    """
    arr = F.from_json(F.col(payload), T.ArrayType(POINT_RECORD_SCHEMA))
    others = [c for c in batches.columns if c != payload]
    rows = batches.select(*others, F.inline(arr))
    return rows.withColumn("validdate", ntz_from_epoch_millis("validdate"))


_DECIMAL = re.compile(r"DECIMAL\(\d+,\d+\)")


def infer_record_type(batches: DataFrame, payload: str = "payload") -> str:
    """The type that holds every valid JSON payload, as Spark's type string.

    Numbers with a fraction are doubles, and a name that only ever holds null
    is a string. Every payload is read, so a parameter that occurs once counts.
    Without arrays of objects, there are no columns.
    """
    found = batches.agg(F.schema_of_variant_agg(F.try_parse_json(payload))).first()[0] or ""
    if not found.startswith("ARRAY<OBJECT<"):
        return "ARRAY<STRUCT<>>"
    # Names that need it stand in backticks; only what is outside them are types.
    parts = found.split("`")
    parts[::2] = [_DECIMAL.sub("DOUBLE", p).replace("OBJECT<", "STRUCT<").replace("VOID", "STRING").replace("VARIANT", "STRING") for p in parts[::2]]
    return "`".join(parts)


def parse_untyped_batches(batches: DataFrame, payload: str = "payload") -> DataFrame:
    """As ``parse_point_batches``, with the columns and types that the payloads themselves have.

    A parameter that no schema names arrives typed. ``validdate``, where there is
    one, becomes a UTC wall time.
    """
    others = [c for c in batches.columns if c != payload]
    rows = batches.select(*others, F.inline(F.from_json(F.col(payload), infer_record_type(batches, payload))))
    return rows.withColumn("validdate", ntz_from_epoch_millis("validdate")) if "validdate" in rows.columns else rows


def invalid_point_batches(batches: DataFrame, payload: str = "payload") -> DataFrame:
    """Batches whose payload does not parse as a JSON array of records."""
    arr = F.from_json(F.col(payload), T.ArrayType(POINT_RECORD_SCHEMA))
    return batches.where(arr.isNull()).drop(payload)


def point_rows_to_json(rows: DataFrame) -> DataFrame:
    """Point readings as JSON objects (one per line), ``validdate`` as epoch milliseconds."""
    fields = [
        ntz_epoch_millis("validdate").alias("validdate") if c == "validdate" else F.col(f"`{c}`")
        for c in rows.columns
    ]
    return rows.select(F.to_json(F.struct(*fields), _JSON_OPTIONS).alias("json"))


def read_point_json_lines(spark, path: str) -> DataFrame:
    """Point readings back from JSON lines, typed by the record schema (no inference)."""
    rows = spark.read.schema(POINT_RECORD_SCHEMA).json(path)
    return rows.withColumn("validdate", ntz_from_epoch_millis("validdate"))
