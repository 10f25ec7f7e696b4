"""Novelty detection for connections, trained on normal traffic only.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel: each feature is binned,
and a record's novelty is the sum of its bins' surprisal (negative log frequency in normal records).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    concat,
    from_json,
    get,
    greatest,
    isnan,
    least,
    lit,
    log2,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from wirewatch.models.all_features import distinct_values
from wirewatch.operators.frames import evaluate_once
from wirewatch.operators.running import exact_percentile
from wirewatch.schemas import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES, column_type

# Bin 0 holds missing values. Rates use ten equal-width bins and counts use log2 bins. Categorical
# features use one bin per value seen in normal traffic, plus one for all unseen values.
_NUMERIC_BINS = 66


def _bins(categories: dict[str, list[str]]) -> Column:
    """Return an array with the bin index of each feature."""

    def category_bin(name: str) -> Column:
        known_values = lit(categories[name]).cast("array<string>")
        return zeroifnull(array_position(known_values, col(name)) + 1).cast("int")

    def rate_bin(rate: Column) -> Column:
        scaled_rate = greatest(least(rate, lit(1.0)), lit(0.0)) * 10
        return when(rate.isNull() | isnan(rate), 0).otherwise(
            1 + scaled_rate.cast("int")
        )

    def count_bin(count: Column) -> Column:
        log_count = log2(greatest(count, lit(-1)) + 2.0)
        return when(count.isNull(), 0).otherwise(1 + log_count.cast("int"))

    rate_features = [name for name in NUMERIC_FEATURES if column_type(name) == "double"]
    count_features = [name for name in NUMERIC_FEATURES if name not in rate_features]
    return concat(
        array(*map(category_bin, categories)),
        transform(array(*rate_features), rate_bin),
        transform(array(*count_features), count_bin),
    )


@dataclass(frozen=True)
class NoveltyModel:
    """A histogram model of normal traffic. Its size depends on feature count, not record count."""

    categories: dict[str, list[str]]
    surprise: list[list[float]]
    threshold: float = math.inf

    @classmethod
    def fit(cls, normal_records: DataFrame, percentile: int = 95) -> "NoveltyModel":
        """Fit on normal records and set the threshold at the given percentile of their scores."""
        normal_records = normal_records.select(*FEATURES)
        categories = distinct_values(normal_records, TEXT_FEATURES)
        binned = normal_records.select(_bins(categories).alias("bins"))
        # A non-outer explode would add a filter for empty arrays, which recomputes the bins.
        histograms = (
            binned.select(posexplode_outer("bins")).groupBy("pos", "col").count()
        )
        counts = [[0] * (len(known_values) + 2) for known_values in categories.values()]
        counts += [[0] * _NUMERIC_BINS for _ in NUMERIC_FEATURES]
        for feature_index, bin_index, count in histograms.collect():
            counts[feature_index][bin_index] = count
        total = sum(counts[0])
        if not total:
            raise ValueError("there are no normal records to learn from")

        # A pseudocount of 0.5 keeps the surprisal of empty bins finite.
        surprisals = [
            [math.log((total + 0.5) / (count + 0.5)) for count in row] for row in counts
        ]
        scored = cls(categories, surprisals).score(normal_records)
        return cls(
            categories, surprisals, exact_percentile(scored, "novelty", percentile)
        )

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``novelty`` (higher is more anomalous) and ``flagged`` (above the threshold)."""
        lookup_table = from_json(lit(str(self.surprise)), "array<array<double>>")
        surprisals = zip_with(lookup_table, "_bins", get)
        novelty = aggregate(surprisals, lit(0.0), lambda acc, x: acc + x)
        binned = evaluate_once(records, _bins=_bins(self.categories))
        scored = evaluate_once(binned, novelty=novelty).drop("_bins")
        return scored.withColumn("flagged", col("novelty") > self.threshold)
