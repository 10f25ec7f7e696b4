"""General DataFrame helpers shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, least, lit, sequence

from wirewatch.session import get_parallelism

_MAX_BROADCAST_ROWS = 1_000_000
_COPIES_PER_CHUNK = 10_000


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it. It cannot
    inline through a generator, so the columns are passed through a single-row generator. They are
    computed before the generator because only a projection is guaranteed to use code generation.
    """
    projected = df.withColumns(
        {f"_once_{name}": column for name, column in columns.items()}
    )
    fields = ", ".join(f"_once_{name} AS {name}" for name in columns)
    with_barrier = projected.selectExpr("*", f"inline(array(struct({fields})))")
    return with_barrier.drop(*(f"_once_{name}" for name in columns))


def broadcast_if_small(
    narrow_rows: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count the rows and add a broadcast hint if there are at most ``max_rows``.

    Assumes fixed-width rows. Larger inputs are returned unchanged for a shuffle join.
    """
    return broadcast(narrow_rows) if narrow_rows.count() <= max_rows else narrow_rows


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks to avoid skew."""
    count = col(count_col)
    chunks = df.where(count > 0).withColumn(
        "_done", explode(sequence(lit(0), count - 1, lit(_COPIES_PER_CHUNK)))
    )
    chunk_size = least(count - col("_done"), lit(_COPIES_PER_CHUNK))
    return (
        chunks.repartition(get_parallelism(df.sparkSession), *chunks.columns)
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count_col, "_done", "_copy")
    )


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use in another DataFrame's expressions."""
    return df.agg(F.count("*")).scalar()
