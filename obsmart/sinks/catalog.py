"""Named tables: namespaces and Parquet tables in Spark's catalog.

A table is called by its name, such as ``staging.weather_fact``. The catalog
remembers its columns and how it is partitioned, so appends match columns by
name, always use the table's own layout and can add columns. Each table has a
folder of its own below its namespace's folder. A session whose catalog starts
empty therefore finds the tables again: creating them with ``keep`` takes over
the rows that lie there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart.schemas import FACT_SCHEMA
from obsmart.sinks.tables import FACT_PARTITION, LOAD_PARTITION, aligned, existing_schema, write_load

FACT_TABLE_SCHEMA = T.StructType(
    [*FACT_SCHEMA.fields, T.StructField(FACT_PARTITION, T.DateType()), T.StructField(LOAD_PARTITION, T.StringType())]
)


def create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    """Create a namespace whose tables lie below ``folder``; an existing one stays as it is."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{folder.rstrip('/')}'")


def _quoted(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


def _new_folder(spark: SparkSession, table: str) -> str:
    namespace, name = table.split(".")
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{name}"


def folder_of(spark: SparkSession, table: str) -> str:
    """Where the files of a named table lie."""
    return spark.sql(f"DESCRIBE EXTENDED {_quoted(table)}").where("col_name = 'Location'").first().data_type


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def publish(spark: SparkSession, table: str) -> None:
    """Let readers of the name see what was written to the table's folder."""
    if partition_columns(spark, table):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def create_table(
    spark: SparkSession, table: str, schema: T.StructType, if_exists: str = "keep", partition_by: Sequence[str] = ()
) -> None:
    """Create an empty typed table; if there is one, ``keep`` it, ``fail`` or ``replace`` it with an empty one."""
    if if_exists == "replace":
        replace_table(spark.createDataFrame([], schema), table, partition_by)
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    guard = {"keep": "IF NOT EXISTS ", "fail": ""}[if_exists]
    known, folder = spark.catalog.tableExists(table), _new_folder(spark, table)
    spark.sql(f"CREATE TABLE {guard}{_quoted(table)} ({columns}) USING parquet {parts} LOCATION '{folder}'")
    if not known and existing_schema(spark, folder) is not None:
        # Rows from an earlier session, which may have added columns.
        _add_columns(spark, spark.read.option("mergeSchema", "true").parquet(folder), table)
        publish(spark, table)


def create_fact(spark: SparkSession, table: str, if_exists: str = "keep") -> None:
    """Create a fact table, partitioned by the readings' UTC date and by load."""
    create_table(spark, table, FACT_TABLE_SCHEMA, if_exists, (FACT_PARTITION, LOAD_PARTITION))


def _add_columns(spark: SparkSession, rows: DataFrame, table: str) -> None:
    known = {c.lower() for c in spark.table(table).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {_quoted(table)} ADD COLUMNS ({', '.join(new)})")


def append_rows(rows: DataFrame, table: str) -> None:
    """Append to a named table by column name; the table is created if it is absent.

    Columns are cast to the table's types, and ones that the rows lack are
    NULL. A column that the table lacks is added to it, so a new parameter is
    kept; earlier rows have NULL there.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        create_table(spark, table, rows.schema)
    _add_columns(spark, rows, table)
    out = aligned(rows, spark.table(table).schema)
    out.write.mode("append").partitionBy(*partition_columns(spark, table)).saveAsTable(table)


def append_fact(rows: DataFrame, table: str, load: str | None = None) -> None:
    """Append readings to a named fact table as one load; a load that is repeated replaces itself."""
    spark = rows.sparkSession
    _add_columns(spark, rows, table)
    schema = T.StructType([f for f in spark.table(table).schema.fields if f.name not in (FACT_PARTITION, LOAD_PARTITION)])
    write_load(rows, folder_of(spark, table), load, schema)
    publish(spark, table)


def replace_table(
    rows: DataFrame, table: str, partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (), buckets: int = 0
) -> None:
    """Replace a named table, or create it, with the full result of a query that doesn't read it.

    With ``buckets``, rows with equal ``bucket_by`` columns lie in one of so many
    buckets, and later aggregates and joins on these columns need no shuffle.
    """
    spark = rows.sparkSession
    folder = folder_of(spark, table) if spark.catalog.tableExists(table) else _new_folder(spark, table)
    writer = rows.write.mode("overwrite").option("path", folder).partitionBy(*partition_by)
    if buckets:
        writer = writer.bucketBy(buckets, list(bucket_by))
    writer.saveAsTable(table)


def read_fact(spark: SparkSession, table: str, load: str | None = None) -> DataFrame:
    """The readings of a named fact table, or of one load, without its partition columns."""
    rows = spark.table(table)
    if load is not None:
        rows = rows.where(F.col(LOAD_PARTITION) == load)
    return rows.drop(FACT_PARTITION, LOAD_PARTITION)
