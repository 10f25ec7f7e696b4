"""Approximate aggregates from mergeable, bounded-size sketches. Raw rows are never shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    from_json,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from wirewatch.functions.clock import utc_day
from wirewatch.functions.verdicts import is_blocked
from wirewatch.schemas import MODEL_FEATURES, SIGNATURE_COLUMNS, TRAFFIC_TYPES, to_ddl

PERCENTILES = (50, 90, 99)
HEAVY_HITTER_SHARE = 0.002

# 2**15 registers take 16 KiB and have a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def _serialise_signature() -> Column:
    """Serialise a signature to unambiguous JSON, distinguishing nulls from empty strings."""
    return to_json(struct(*SIGNATURE_COLUMNS))


def daily_quantiles(
    predictions: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate daily percentiles of each feature, separately for allowed and blocked traffic."""
    quantiles = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    estimates = (
        percentile_approx(name, quantiles, accuracy).alias(name)
        for name in MODEL_FEATURES
    )
    return (
        predictions.groupBy(
            utc_day("timestamp").alias("day"), is_blocked().alias("blocked")
        )
        .agg(count("*").alias("connections"), *estimates)
        .unpivot(
            ["day", "blocked", "connections"],
            list(MODEL_FEATURES),
            "feature",
            "estimates",
        )
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumn("percentile", get(lit(list(percentiles)), "place"))
        .select("day", "blocked", "feature", "percentile", "connections", "estimate")
    )


def daily_signature_sketches(df: DataFrame) -> DataFrame:
    """Aggregate each day into a row count and a HyperLogLog sketch of its signatures."""
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    digest = xxhash64(
        *SIGNATURE_COLUMNS, *(col(name).isNull() for name in SIGNATURE_COLUMNS)
    )
    return df.groupBy(utc_day("timestamp").alias("day")).agg(
        count("*").alias("connections"),
        hll_sketch_agg(digest, _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_signatures(
    sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct signatures per day and over a trailing window, using daily sketches."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.max(when(is_current_day, col("connections"))).alias("connections"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "day_signatures"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_signatures"),
        )
        .where(col("connections").isNotNull())
    )


def heavy_hitter_signatures(
    df: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every signature with at least ``min_share`` of the rows, and none with under half that.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the row count,
    regardless of arrival order. Here that is at most an eighth of ``min_share``, so a threshold of
    ``0.75 * min_share`` satisfies both guarantees. In a streaming query, the state is this one sketch.
    """
    n_counters = math.ceil(8 * 3.5 / min_share)
    max_items = math.ceil(2 / min_share)
    top_k = call_function(
        "approx_top_k", _serialise_signature(), lit(max_items), lit(n_counters)
    )
    signature = from_json(
        "item", to_ddl({name: TRAFFIC_TYPES[name] for name in SIGNATURE_COLUMNS})
    )
    return (
        df.agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top"), "total_rows")
        .where(col("count") >= 0.75 * min_share * col("total_rows"))
        .select(inline(array(signature)), col("count").alias("estimate"), "total_rows")
    )
