"""Writing tables: append by name, overwrite, create, and JSON lines.

Tables are Parquet folders. Appends match columns by name (never by
position), and the fact is stored partitioned by the UTC date of its
reading so that date filters prune whole folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart.functions.time import column_utc_date
from obsmart.schemas import FACT_SCHEMA
from obsmart.session import ensure_checkpoint_dir, new_run_dir

FACT_PARTITION = "observation_date"

_CREATE_MODES = {"keep": "ignore", "fail": "errorifexists", "replace": "overwrite"}


def aligned(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` taken from ``df`` by name and cast to the declared types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` with the columns of all its files, which may differ."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def existing_schema(spark: SparkSession, path: str, merged: bool = False) -> T.StructType | None:
    """Schema of the table at ``path`` (``merged``: of all its files), or None when there is no table yet."""
    try:
        return (read_merged(spark, path) if merged else spark.read.parquet(path)).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def append_by_name(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    schema: T.StructType | None = None,
    keep_new: bool = False,
) -> None:
    """Append ``df`` to the table at ``path``, matching columns by name.

    The table's schema wins: columns are reordered and cast to it, and an absent
    column is written as NULL. An extra column is dropped, or with ``keep_new``
    written too; ``read_merged`` then shows it for all rows. The schema is
    the declared one when given, else read from the table (which lists its
    files); a table that does not exist yet is created from the frame.
    """
    if schema is None:
        schema = existing_schema(spark, path, merged=keep_new)
    out = df
    if schema is not None:
        known = {name.lower() for name in schema.names}
        new = [f for f in df.schema.fields if keep_new and f.name.lower() not in known]
        out = aligned(df, T.StructType([*schema.fields, *new]))
    out.write.mode("append").partitionBy(*partition_by).parquet(path)


def by_date(df: DataFrame, date_col: str) -> DataFrame:
    """Bring the rows of each date together before a write that is partitioned by date.

    Each task then writes one file per date it has, not one per date in the
    whole batch. Spark sizes the tasks once it has seen the rows: a date larger
    than ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` is spread over
    several tasks, and small dates share one, however large the batch is.
    """
    return df.hint("rebalance", date_col)


# Second partition level of the fact: one value for each load.
LOAD_PARTITION = "load"


def write_load(
    rows: DataFrame, path: str, load: str | None = None, schema: T.StructType = FACT_SCHEMA, counted: Observation | None = None
) -> None:
    """Write readings into the fact's layout: by UTC date of ``validdate``, then by load.

    ``counted`` learns the number of ``rows`` written, without another look at them.

    A load that is named can be repeated: it replaces its own folders and
    touches no other rows. Without a name, every call adds its rows.
    """
    with_day = rows.withColumn(FACT_PARTITION, column_utc_date(rows, "validdate"))
    out = aligned(with_day, T.StructType([*schema.fields, T.StructField(FACT_PARTITION, T.DateType())]))
    out = by_date(out, FACT_PARTITION)
    if counted is not None:
        out = out.observe(counted, F.count(F.lit(1)).alias("rows"))
    (
        out.withColumn(LOAD_PARTITION, F.lit(load or f"batch-{uuid.uuid4().hex}"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FACT_PARTITION, LOAD_PARTITION)
        .parquet(path)
    )


def partition_fact(spark: SparkSession, path: str) -> None:
    """Bring a fact table that was written in another layout into the fact's own.

    Spark doesn't see files that lie beside partition folders, so appending to
    such a table would hide its rows. They are copied to the shared folder
    first, and then replace the table; the copy stays if that fails.
    """
    schema = existing_schema(spark, path)
    if schema is None or {FACT_PARTITION, LOAD_PARTITION} <= set(schema.names):
        return
    copy = new_run_dir(spark, "fact_copy")
    spark.read.parquet(path).write.parquet(copy)
    rows = spark.read.schema(schema).parquet(copy).drop(FACT_PARTITION, LOAD_PARTITION)
    try:
        overwrite_fact(rows, path)
    except Exception as exc:
        raise RuntimeError(f"the fact table at {path} could not be partitioned; its rows are at {copy}") from exc


def overwrite_fact(rows: DataFrame, path: str) -> None:
    """Replace the fact table at ``path``, in the layout that appends expect."""
    dated = rows.withColumn(FACT_PARTITION, column_utc_date(rows, "validdate")).withColumn(LOAD_PARTITION, F.lit("whole"))
    overwrite_table(by_date(dated, FACT_PARTITION), path, (FACT_PARTITION, LOAD_PARTITION))


def append_fact(
    spark: SparkSession, fact_rows: DataFrame, path: str, load: str | None = None, counted: Observation | None = None
) -> None:
    """Append readings to the fact table at ``path``; see ``write_load``. Rows already there stay visible."""
    partition_fact(spark, path)
    write_load(fact_rows, path, load, counted=counted)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with the full result of ``df``.

    Plain Parquet overwrite is not atomic and cannot read its own target, so
    callers never overwrite a table the query reads.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def create_table(spark: SparkSession, schema: T.StructType, path: str, if_exists: str = "keep") -> None:
    """Create an empty typed table; ``if_exists`` is ``keep``, ``fail`` or ``replace``."""
    spark.createDataFrame([], schema).write.mode(_CREATE_MODES[if_exists]).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table back without its partition columns."""
    return spark.read.parquet(path).drop(FACT_PARTITION, LOAD_PARTITION)


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
) -> None:
    """Replace the rows of ``keys`` present in ``updates``, rewriting only their partitions.

    Existing rows of the touched partitions whose key is not updated are
    kept. The merged partitions are checkpointed before the write, so the
    dynamic partition overwrite never reads the files it replaces, and
    repeating the same update gives the same table.
    """
    ensure_checkpoint_dir(spark)
    schema = existing_schema(spark, path)
    merged = updates
    if schema is not None:
        touched = updates.select(partition_col).distinct()
        current = spark.read.parquet(path).join(F.broadcast(touched), partition_col, "left_semi")
        # Null-safe, so that a row without a key value is replaced like any other.
        changed = updates.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
        kept = current.join(changed, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    merged = by_date(merged, partition_col)
    if schema is not None:
        merged = merged.checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def append_unless_empty(
    spark: SparkSession, batch: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> bool:
    """Append a batch by column name; an empty batch writes nothing and is not an error.

    Returns whether anything was appended. The emptiness check reads at
    most one row.
    """
    if batch.isEmpty():
        return False
    append_by_name(spark, batch, path, partition_by)
    return True


def merge_into_partitions(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    partition_col: str,
    combine,
    order_keys: Sequence[str] = (),
) -> None:
    """Merge rows into a date-partitioned keyed table, rewriting only touched partitions.

    ``combine(rows)`` reduces the touched partitions' current rows together
    with ``new_rows`` to the merged rows (it must keep ``partition_col``).
    The merged partitions are checkpointed before the dynamic partition
    overwrite, so the write never reads the files it replaces, and a merge
    whose ``combine`` is idempotent can be repeated safely.
    """
    ensure_checkpoint_dir(spark)
    rows = new_rows
    exists = existing_schema(spark, path) is not None
    if exists:
        touched = new_rows.select(partition_col).distinct()
        current = spark.read.parquet(path).join(F.broadcast(touched), partition_col, "left_semi")
        rows = current.unionByName(new_rows.select(*current.columns))
    merged = by_date(combine(rows), partition_col)
    if exists:
        merged = merged.checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
