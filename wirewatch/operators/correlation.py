"""Pearson correlations between many columns, using pairwise-complete observations.

MLlib's correlation matrix does not support pairwise deletion of missing values, and hundreds of
``corr`` aggregates are too many for code generation. Instead, each task computes the moments of all
pairs with a few matrix products, and Spark merges them using the Chan-Golub-LeVeque formula.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, sqrt, when

from wirewatch.functions.numbers import safe_divide
from wirewatch.sources.scratch import materialize
from wirewatch.sources.tables import create_local_dataframe

_MOMENTS_SCHEMA = (
    "a bigint, b bigint, pairs bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double, "
    "low_a double, low_b double, high_a double, high_b double"
)


class _PairMoments:
    """Per-partition moment accumulator. Entry ``[a, b]`` covers column a where b is also present."""

    def __init__(self, first_batch: np.ndarray):
        num_cols = first_batch.shape[1]
        # Centre on the median to avoid catastrophic cancellation in the variance of large values.
        self.origin = np.ma.median(np.ma.masked_invalid(first_batch), axis=0).filled(
            0.0
        )
        self.pairs, self.sums, self.squares, self.products = np.zeros(
            (4, num_cols, num_cols)
        )
        self.low = np.full((num_cols, num_cols), np.inf)
        self.high = np.full((num_cols, num_cols), -np.inf)

    def add(self, rows: np.ndarray) -> None:
        is_present = ~np.isnan(rows)
        weights = is_present.astype(float)
        centred = np.where(is_present, rows - self.origin, 0.0)
        self.pairs += weights.T @ weights
        self.sums += centred.T @ weights
        self.squares += (centred * centred).T @ weights
        self.products += centred.T @ centred

        # Complete rows update min/max for all pairs at once; only incomplete rows need a column loop.
        is_complete = is_present.all(axis=1)
        self._widen(rows[is_complete], slice(None))
        incomplete_rows = rows[~is_complete]
        for col_index, column in enumerate(incomplete_rows.T):
            self._widen(
                incomplete_rows[~np.isnan(column)], slice(col_index, col_index + 1)
            )

    def _widen(self, rows: np.ndarray, paired_cols: slice) -> None:
        col_min = np.fmin.reduce(rows, axis=0, initial=np.inf)
        col_max = np.fmax.reduce(rows, axis=0, initial=-np.inf)
        self.low[:, paired_cols] = np.minimum(
            self.low[:, paired_cols], col_min[:, None]
        )
        self.high[:, paired_cols] = np.maximum(
            self.high[:, paired_cols], col_max[:, None]
        )

    def to_batch(self) -> pa.RecordBatch:
        a, b = np.triu_indices(len(self.origin), 1)
        offset = self.sums / np.maximum(self.pairs, 1)
        mean = offset + self.origin[:, None]
        squares = self.squares - offset * self.sums
        products = self.products - offset * self.sums.T
        return pa.record_batch(
            {
                "a": a,
                "b": b,
                "pairs": self.pairs[a, b].astype(np.int64),
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "squares_a": squares[a, b],
                "squares_b": squares[b, a],
                "products": products[a, b],
                "low_a": self.low[a, b],
                "low_b": self.low[b, a],
                "high_a": self.high[a, b],
                "high_b": self.high[b, a],
            }
        )


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = None
    for batch in filter(len, batches):
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        rows = np.array(columns, dtype=float).T
        moments = moments or _PairMoments(rows)
        moments.add(rows)
    if moments:
        yield moments.to_batch()


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each pair of numeric columns, excluding null and NaN pairwise.

    ``correlation`` is null if either column is constant over the rows where both are present.
    """
    sorted_cols = sorted(columns)
    moments = materialize(
        df.select(*sorted_cols).mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    )
    zero_count_pairs = [(a, b, 0) for b in range(len(sorted_cols)) for a in range(b)]
    moments = moments.unionByName(
        create_local_dataframe(
            df.sparkSession, zero_count_pairs, "a bigint, b bigint, pairs bigint"
        ),
        allowMissingColumns=True,
    )

    pair_window = Window.partitionBy("a", "b")
    row_count = col("pairs")
    for side in "ab":
        mean = col(f"mean_{side}")
        global_mean = safe_divide(
            F.sum(row_count * mean).over(pair_window),
            F.sum(row_count).over(pair_window),
        )
        moments = moments.withColumn(f"off_{side}", mean - global_mean)
    delta_a, delta_b = col("off_a"), col("off_b")
    products = F.sum(col("products") + row_count * delta_a * delta_b)
    squares_a = F.sum(col("squares_a") + row_count * delta_a * delta_a)
    squares_b = F.sum(col("squares_b") + row_count * delta_b * delta_b)
    both_non_constant = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    return (
        moments.groupBy("a", "b")
        .agg(
            F.sum(row_count).alias("pairs"),
            when(
                both_non_constant, safe_divide(products, sqrt(squares_a * squares_b))
            ).alias("correlation"),
        )
        .select(
            get(lit(sorted_cols), col("a").cast("int")).alias("feature_a"),
            get(lit(sorted_cols), col("b").cast("int")).alias("feature_b"),
            "pairs",
            "correlation",
        )
    )
