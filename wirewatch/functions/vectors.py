"""Vectors as stored in Parquet: a struct of ``type``, ``size``, ``indices`` and ``values``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    expr,
    get,
    lit,
    struct,
    transform,
    when,
)

SPARSE, DENSE = 0, 1


def dense_vector(values: Column) -> Column:
    """Build a dense vector struct from an array of doubles."""
    constant_fields = (
        f"{DENSE}Y AS type",
        "int(NULL) AS size",
        "cast(NULL AS array<int>) AS indices",
    )
    return struct(*map(expr, constant_fields), values.alias("values"))


def to_dense_array(vector: Column) -> Column:
    """Convert a vector struct to a dense array, zero-filling sparse vectors."""

    def value_at(zero: Column, index: Column) -> Column:
        position = array_position(vector["indices"], index).cast("int")
        return when(position > 0, get(vector["values"], position - 1)).otherwise(zero)

    expanded = transform(array_repeat(lit(0.0), vector["size"]), value_at)
    return when(vector["type"] == SPARSE, expanded).otherwise(vector["values"])


def attack_score() -> Column:
    """Return the attack probability from the stored ``probability`` vector, which must be dense."""
    return get(col("probability.values"), 1)
