"""Exact profiling statistics for labelled records, and drift metrics for live traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    posexplode,
    sqrt,
    when,
    zeroifnull,
)

from wirewatch.functions.clock import utc_day
from wirewatch.functions.numbers import safe_divide, nan_to_null
from wirewatch.operators.records import with_label
from wirewatch.operators.running import (
    cumulative_counts,
    integer_range_bucket,
    with_running_aggregates,
)
from wirewatch.schemas import MODEL_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from wirewatch.sources.scratch import materialize


def attack_distribution(
    records: DataFrame, levels: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Count records and attacks per dataset, with rollup subtotals over ``levels``."""
    # Pre-aggregate so that the grouping sets expand groups rather than individual records.
    counts = with_label(records.groupBy("dataset", *levels, "label_name").count())
    grouping_sets = [["dataset", *levels[:depth]] for depth in range(len(levels) + 1)]
    return (
        counts.groupingSets(grouping_sets, "dataset", *levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("count").alias("records"),
            F.sum(col("count") * col("label")).alias("attacks"),
            count_distinct(when(col("label") == 1, col("label_name"))).alias("names"),
        )
        .select(
            "dataset",
            "depth",
            *levels,
            "records",
            "attacks",
            safe_divide("attacks", "records").alias("attack_share"),
            col("names").alias("attack_names"),
        )
    )


def label_conflicts(
    examples: DataFrame, extra_features: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Compute the accuracy upper bound for the model features, alone and with each extra feature.

    Records with identical inputs get the same prediction, so no model can make fewer errors than
    their minority class count. ``added_feature`` is null for the model features alone.
    """
    counts = examples.groupBy(*MODEL_FEATURES, *extra_features).agg(
        count("*").alias("records"), F.sum("label").alias("attacks")
    )
    stack_args = ["NULL, NULL", *(f"'{name}', {name}" for name in extra_features)]
    stack_expr = expr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (added_feature, value)"
    )
    errors = least("attacks", col("records") - col("attacks"))
    return (
        counts.select("*", stack_expr)
        .groupBy("added_feature", "value", *MODEL_FEATURES)
        .agg(F.sum("records").alias("records"), F.sum("attacks").alias("attacks"))
        .groupBy("added_feature")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("shapes"),
            count_if(errors > 0).alias("conflicting_shapes"),
            F.sum(errors).alias("unavoidable_errors"),
        )
        .withColumn("best_accuracy", 1 - safe_divide("unavoidable_errors", "records"))
    )


def unpivot_features(features: Sequence[str]) -> Column:
    """Unpivot features into index (``place``) and ``value`` rows; indexes group faster than names."""
    return posexplode(array(*features)).alias("place", "value")


def feature_name(features: Sequence[str]) -> Column:
    """Map the ``place`` index from :func:`unpivot_features` back to its feature name."""
    return get(lit(list(features)), "place").alias("feature")


def numeric_profile(
    records: DataFrame, by: Sequence[str], features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute counts, range, mean, sample standard deviation and exact median per group and feature.

    Null and NaN count as missing. The input is scanned once to build a histogram of distinct values.
    """
    keys = [*by, "place"]
    value = col("value")
    non_null_count = col("present")
    histogram = (
        records.select(*by, unpivot_features(features))
        .groupBy(*keys, nan_to_null(value).alias("value"))
        .count()
        .withColumn("present", when(value.isNull(), 0).otherwise(col("count")))
        .withColumn("sum", value * non_null_count)
    )
    cumulative_df = cumulative_counts(histogram, "value", ["present", "sum"], keys)

    total = col("present_overall")
    running_count = col("present_so_far")
    deviation = value - safe_divide("sum_overall", total)
    # Matches one value, or two when an even count splits exactly between them.
    is_median_value = (2 * (running_count - non_null_count) <= total) & (
        total <= 2 * running_count
    )
    is_constant = F.min(value) == F.max(value)
    sum_of_squares = when(is_constant, 0.0).otherwise(
        F.sum(non_null_count * deviation * deviation)
    )
    profile = cumulative_df.groupBy(*keys).agg(
        F.sum(non_null_count).alias("present"),
        F.sum(col("count") - non_null_count).alias("missing"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        safe_divide(F.sum("sum"), F.sum(non_null_count)).alias("mean"),
        sqrt(safe_divide(sum_of_squares, F.sum(non_null_count) - 1)).alias("stddev"),
        avg(when(is_median_value, value)).alias("median"),
    )
    return profile.select(*by, feature_name(features), *profile.columns[len(keys) :])


def daily_drift(
    baseline: DataFrame, traffic: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each day's traffic and a baseline.

    Features must be non-null 32-bit integers. A day's empirical CDF is constant between its observed
    values, so the distance peaks at or just below one of them. This avoids replicating the baseline
    values for every day.
    """
    combined_df = traffic.select(
        utc_day("sent_at").alias("day"), *features
    ).unionByName(baseline.select(*features), allowMissingColumns=True)
    is_baseline = col("day").isNull()
    histogram = materialize(
        combined_df.select("day", unpivot_features(features))
        .groupBy("day", "place", "value")
        .agg(
            count_if(is_baseline).alias("training"),
            count_if(~is_baseline).alias("live"),
        )
    )
    window_args = {"order": ["value"], "span": integer_range_bucket("value")}
    live_df = with_running_aggregates(
        histogram, ["training"], keys=["place"], **window_args
    ).where(~is_baseline)
    cumulative_df = with_running_aggregates(
        live_df, ["live"], keys=["day", "place"], **window_args
    )

    baseline_counts = histogram.where(is_baseline).select("place", "value", "training")
    cumulative_df = cumulative_df.drop("training").join(
        baseline_counts, ["place", "value"], "left"
    )

    def cdf_distance(live: Column, training: Column) -> Column:
        return F.abs(
            safe_divide(live, "live_overall")
            - safe_divide(training, "training_overall")
        )

    running_live = col("live_so_far")
    running_training = col("training_so_far")
    distance_at_value = cdf_distance(running_live, running_training)
    distance_below = cdf_distance(
        running_live - col("live"), running_training - zeroifnull("training")
    )
    return cumulative_df.groupBy("day", feature_name(features)).agg(
        F.max("training_overall").alias("training_rows"),
        F.max("live_overall").alias("live_rows"),
        F.max(greatest(distance_at_value, distance_below)).alias("drift"),
    )
