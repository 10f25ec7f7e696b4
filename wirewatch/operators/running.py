"""Exact running aggregates that avoid sending an entire key or table to a single task.

A standard window sorts all rows for a key in one task. Here the sort order is split into range
buckets (*spans*). Each bucket is aggregated to one row, a window over those few rows computes each
bucket's prefix aggregate, and the buckets are then processed in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    first,
    lit,
    shiftright,
)

from wirewatch.session import get_parallelism
from wirewatch.sources.scratch import materialize

_BUCKETS_PER_TASK = 4


def with_running_aggregates(
    df: DataFrame,
    measures: Sequence[str],
    *,
    keys: Sequence[str] = (),
    order: Sequence[Column | str],
    span: Column,
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``<measure>_so_far`` and ``<measure>_overall`` for each measure, partitioned by ``keys``.

    A running value includes the current row and its ties in ``order``. The bucket expression
    ``span`` must be non-decreasing in that order. ``combine`` is ``F.sum``, ``F.max`` or ``F.min``.
    """
    bucketed_df = df.withColumn("_span", span)
    bucket_window = Window.partitionBy(*keys).orderBy("_span")
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_df = (
        bucketed_df.groupBy(*keys, "_span")
        .agg(*(combine(name).alias(name) for name in measures))
        .select(
            *keys,
            "_span",
            lit(True).alias("_carried"),
            *(combine(name).over(preceding_buckets).alias(name) for name in measures),
            *(
                combine(name).over(all_buckets).alias(f"{name}_overall")
                for name in measures
            ),
        )
    )

    # Prepend each bucket's prefix aggregate as an extra row to avoid a join.
    row_window = Window.partitionBy(*keys, "_span").orderBy(
        asc_nulls_last("_carried"), *order
    )
    running_cols = {
        f"{name}_so_far": combine(name).over(row_window) for name in measures
    }
    overall_cols = {
        f"{name}_overall": first(f"{name}_overall").over(row_window)
        for name in measures
    }
    return (
        bucketed_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumns(running_cols | overall_cols)
        .where(col("_carried").isNull())
        .drop("_span", "_carried")
    )


def integer_range_bucket(value_col: str) -> Column:
    """Assign 32-bit integers to at most 65,536 range buckets of up to 65,536 distinct values each."""
    return shiftright(value_col, 16)


def cumulative_counts(
    histogram: DataFrame,
    value_col: str,
    count_cols: Sequence[str],
    keys: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Apply :func:`with_running_aggregates` to counts per key and value, ordered by value.

    Doubles can be arbitrarily skewed, so bucket boundaries come from the histogram's own quantiles.
    The quantiles are approximate, which affects task balance but not the result.
    """
    histogram = materialize(histogram)
    n_buckets = _BUCKETS_PER_TASK * get_parallelism(histogram.sparkSession)
    quantiles = histogram.approxQuantile(
        value_col, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({float("-inf"), 0.0, float("inf"), *quantiles})
    bucketizer = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="_part", handleInvalid="keep"
    )
    return with_running_aggregates(
        bucketizer.transform(histogram),
        count_cols,
        keys=keys,
        order=[
            desc_nulls_first(value_col) if descending else asc_nulls_first(value_col)
        ],
        span=col("_part").cast("int") * (-1 if descending else 1),
    ).drop("_part")


def exact_percentile(df: DataFrame, value_col: str, percent: int) -> float | None:
    """Return the smallest value with at least ``percent`` of the rows at or below it (nearest rank)."""
    histogram = df.groupBy(value_col).agg(count("*").alias("rows"))
    meets_rank = col("rows_so_far") * 100 >= col("rows_overall") * percent
    return (
        cumulative_counts(histogram, value_col, ["rows"])
        .where(meets_rank)
        .agg(F.min(value_col))
        .first()[0]
    )
