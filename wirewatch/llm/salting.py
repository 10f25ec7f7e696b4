"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
excludes joining rows to an aggregate on the same key, which the corpus operators often do.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wirewatch.session import get_parallelism


def join_salted(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join, salting hot keys to spread their rows across tasks.

    ``sizes`` has two columns, the join key and its left-side row count; it is computed if omitted.
    It affects only load balancing, never the result.
    """
    hot_keys = find_hot_keys(
        left.groupBy(key).count() if sizes is None else sizes.toDF(key, "count")
    )
    max_salt = coalesce("_lanes", lit(1)) - 1
    replicated = right.join(hot_keys, key, "left")
    replicated = replicated.withColumn(
        "_lane", explode(sequence(lit(0), max_salt))
    ).drop("_lanes")
    return (
        add_salt(left, hot_keys, key)
        .join(replicated, [key, "_lane"], how)
        .drop("_lane")
    )


def find_hot_keys(sizes: DataFrame) -> DataFrame:
    """Return the keys whose ``count`` exceeds the average number of rows per task.

    ``_lanes`` holds each key's number of salt buckets. There are always fewer hot keys than tasks,
    which bounds the broadcast size.
    """
    row_fraction = try_divide("count", sizes.agg(F.sum("count")).scalar())
    bucket_counts = sizes.withColumn(
        "_lanes", ceil(row_fraction * get_parallelism(sizes.sparkSession))
    )
    return broadcast(bucket_counts.where("_lanes > 1").drop("count"))


def add_salt(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add a salt column, ``_lane``, based on a row hash so that task retries are deterministic.

    Null keys never match, so their rows can take any salt value.
    """
    row_hash = xxhash64(*df.columns)
    salt = when(isnull(key), row_hash).otherwise(zeroifnull(pmod(row_hash, "_lanes")))
    return df.join(hot_keys, key, "left").withColumn("_lane", salt).drop("_lanes")
