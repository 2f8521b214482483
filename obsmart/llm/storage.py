"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmart.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a table and return a frame that reads it.

    Later steps then see the same rows, in the same files, however often they
    read them and whichever executors are lost meanwhile.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_base(df: DataFrame, part: str, count: Column, name: str = "base") -> DataFrame:
    """Add what all earlier partitions hold together: the second pass of a two-pass prefix sum.

    ``part`` numbers the partitions in order; ``count`` summed over a
    partition is its total. The totals are one row per partition, so one task
    can add them up and every executor can hold them.
    """
    totals = df.groupBy(part).agg(F.sum(count).alias("_total"))
    before = F.sum("_total").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select(part, F.coalesce(before, F.lit(0)).cast("long").alias(name))
    return df.join(F.broadcast(bases), part)
