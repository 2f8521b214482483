"""Joins that stay balanced when one key holds a large share of the rows.

``keyed_join`` joins a large side to a side with one row (or a few) per key.
A bounded small side is broadcast. Otherwise the keys whose row count on
the large side exceeds ``hot_rows`` are split: their large-side rows get a
salt in [0, buckets) and their small-side rows are repeated once per
salt, so each hot key is spread over ``buckets`` tasks. The hot-key list
holds at most (large-side rows / hot_rows) entries, a proven bound, so it is
broadcast. The salt is a hash of the row itself: a retried task deals its rows
out as before, and none is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.session import BROADCAST_MAX_ROWS

HOT_ROWS = 5_000_000
SALT_BUCKETS = 64


def keyed_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    key_rows: DataFrame,
    how: str = "inner",
    hot_rows: int = HOT_ROWS,
    buckets: int = SALT_BUCKETS,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``large`` to ``small`` on ``keys``, splitting hot keys across tasks.

    ``key_rows`` has ``keys`` and ``rows``, the large side's row count per key
    (usually a by-product of the aggregate that built ``small``).
    """
    keys = list(keys)
    if small.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows:
        return large.join(F.broadcast(small), keys, how)
    hot = key_rows.where(F.col("rows") > hot_rows).select(*keys).withColumn("_hot", F.lit(True))
    hot = F.broadcast(hot)
    # Maps and variants have no hash.
    own = [F.col(f"`{name}`") for name, kind in large.dtypes if "map<" not in kind and "variant" not in kind]
    salt = F.pmod(F.xxhash64(*own), F.lit(buckets)).cast("int")
    salted_large = large.join(hot, keys, "left").withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0))).drop("_hot")
    spread = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = (
        small.join(hot, keys, "left")
        .withColumn("_salt", F.explode(spread))
        .drop("_hot")
    )
    return salted_large.join(salted_small, [*keys, "_salt"], how).drop("_salt")
