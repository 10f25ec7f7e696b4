"""Threat hunting over blocked traffic: spikes, top signatures, campaigns and possible missed attacks.

Every operator first aggregates rows to counts, so the size of each per-sensor or per-signature
sort is bounded by the time range rather than by traffic volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
)

from wirewatch.functions.clock import (
    HOUR,
    MILLISECOND,
    duration_micros,
    period_index,
    period_start,
    utc_day,
)
from wirewatch.functions.numbers import floor_div, trunc_div, safe_divide
from wirewatch.functions.verdicts import is_blocked, is_labelled
from wirewatch.operators.dashboard import blocked
from wirewatch.schemas import SIGNATURE_COLUMNS


def filter_known_sensors(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ``sensor_id``."""
    return df.where(col("sensor_id").isNotNull())


def detect_spikes(
    predictions: DataFrame,
    min_blocked: int = 5,
    factor: int = 10,
    lookback_hours: int = 24,
) -> DataFrame:
    """Find the hours in which a sensor blocked over ``factor`` times its trailing hourly mean."""
    hourly_counts = (
        filter_known_sensors(blocked(predictions))
        .groupBy("sensor_id", period_index("timestamp", HOUR).alias("hour"))
        .agg(count("*").alias("blocked"))
    )
    lookback_window = (
        Window.partitionBy("sensor_id")
        .orderBy("hour")
        .rangeBetween(-lookback_hours, -1)
    )
    current_count = col("blocked")
    lookback_count = col("before")
    return (
        hourly_counts.withColumn(
            "before", coalesce(F.sum("blocked").over(lookback_window), lit(0))
        )
        .where(
            (current_count >= min_blocked)
            & (current_count * lookback_hours > lookback_count * factor)
        )
        .select(
            "sensor_id",
            period_start(col("hour"), HOUR).alias("hour_start"),
            "blocked",
            (lookback_count / lookback_hours).alias("baseline"),
        )
    )


def top_signatures(predictions: DataFrame, shown: int = 10) -> DataFrame:
    """Rank each day's most blocked signatures, with their sensor and false alarm counts."""
    per_sensor = (
        blocked(predictions)
        .groupBy(utc_day("timestamp").alias("day"), *SIGNATURE_COLUMNS, "sensor_id")
        .agg(
            count("*").alias("blocked"),
            count_if(col("label") == 0).alias("false_alarms"),
        )
    )
    per_signature = per_sensor.groupBy("day", *SIGNATURE_COLUMNS).agg(
        F.sum("blocked").alias("blocked"),
        count("sensor_id").alias("sensors"),
        F.sum("false_alarms").alias("false_alarms"),
    )
    per_day = blocked(predictions).groupBy(utc_day("timestamp").alias("day")).count()
    rank_window = Window.partitionBy("day").orderBy(
        desc("blocked"), *map(asc_nulls_last, SIGNATURE_COLUMNS)
    )
    return (
        per_signature.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= shown)
        .join(per_day, "day")
        .select(
            "day",
            "position",
            *SIGNATURE_COLUMNS,
            "blocked",
            "sensors",
            "false_alarms",
            safe_divide("blocked", "count").alias("share"),
        )
    )


def override_rules(
    predictions: DataFrame, min_gain: int = 3, min_percent: int = 90
) -> DataFrame:
    """Suggest ``block`` or ``allow`` rules for signatures that the model repeatedly misclassifies.

    At least ``min_percent`` of a signature's labels must agree with the rule, and the rule must have
    ``fixed`` at least ``min_gain`` more predictions than it would have ``broken``.
    """
    is_attack = col("label") == 1
    signature_counts = (
        predictions.where(is_labelled())
        .groupBy(*SIGNATURE_COLUMNS)
        .agg(
            count("*").alias("connections"),
            count_if(is_attack).alias("attacks"),
            count_if(is_attack & ~is_blocked()).alias("misses"),
            count_if(~is_attack & is_blocked()).alias("false_alarms"),
        )
    )
    connections = col("connections")
    attacks = col("attacks")
    should_block = 2 * attacks > connections
    return (
        signature_counts.where(
            100 * greatest(attacks, connections - attacks) >= min_percent * connections
        )
        .select(
            *SIGNATURE_COLUMNS,
            when(should_block, "block").otherwise("allow").alias("action"),
            "connections",
            when(should_block, col("misses"))
            .otherwise(col("false_alarms"))
            .alias("fixed"),
            when(should_block, connections - attacks - col("false_alarms"))
            .otherwise(attacks - col("misses"))
            .alias("broken"),
        )
        .where(col("fixed") - col("broken") >= min_gain)
    )


def detect_campaigns(quarantine: DataFrame, min_sensors: int = 3) -> DataFrame:
    """Find runs of consecutive hours where a signature hit at least ``min_sensors`` sensors per hour."""
    hourly_counts = (
        filter_known_sensors(quarantine)
        .groupBy(
            *SIGNATURE_COLUMNS,
            period_index("timestamp", HOUR).alias("hour"),
            "sensor_id",
        )
        .count()
        .select(
            struct(*SIGNATURE_COLUMNS).alias("signature"), "hour", "sensor_id", "count"
        )
        # The join would infer this filter on one side only, which would prevent exchange reuse.
        .where(col("hour").isNotNull())
    )
    # Gaps and islands: hour minus rank is constant within a run of consecutive hours.
    rank = row_number().over(Window.partitionBy("signature").orderBy("hour"))
    active_hours = (
        hourly_counts.groupBy("signature", "hour")
        .agg(count_if(col("count") > 0).alias("sensors"))
        .where(col("sensors") >= min_sensors)
        .select("signature", "hour", (col("hour") - rank).alias("run"))
    )
    return (
        hourly_counts.join(active_hours, ["signature", "hour"])
        .groupBy("signature", "run")
        .agg(
            period_start(F.min("hour"), HOUR).alias("first_hour"),
            period_start(F.max("hour"), HOUR).alias("last_hour"),
            F.sum("count").alias("connections"),
            count_distinct("sensor_id").alias("sensors"),
        )
        .select("signature.*", "first_hour", "last_hour", "connections", "sensors")
    )


def find_passed_near_blocked(
    predictions: DataFrame, tolerance: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return passed connections within ``tolerance`` of a blocked connection on the same sensor.

    Adds the count ``blocks_nearby`` and the time to the closest, ``nearest_ms``. To avoid a range
    join, both use running aggregates over each sensor's distinct timestamps, partitioned into short
    time buckets that also include blocked timestamps just outside their bounds. The final join is
    many-to-one, and adaptive query execution handles skew from a very large batch on one sensor.
    """
    tolerance_micros = duration_micros(tolerance)
    bucket_micros = 10 * max(tolerance_micros, MILLISECOND)
    connections = filter_known_sensors(predictions).withColumn(
        "time", unix_micros("timestamp")
    )
    time = col("time")
    blocked_count = col("blocks")

    overlap = when(blocked_count > 0, tolerance_micros).otherwise(0)
    bucket_ids = sequence(
        floor_div(time - overlap, bucket_micros),
        floor_div(time + overlap, bucket_micros),
    )
    bucketed_counts = (
        connections.groupBy("sensor_id", "time")
        .agg(
            count_if(is_blocked()).alias("blocks"),
            count_if(~is_blocked()).alias("passes"),
        )
        .withColumn("stretch", explode(bucket_ids))
    )

    asc_window = Window.partitionBy("sensor_id", "stretch").orderBy("time")
    desc_window = Window.partitionBy("sensor_id", "stretch").orderBy(desc("time"))
    count_to_end = F.sum(blocked_count).over(
        asc_window.rangeBetween(Window.unboundedPreceding, tolerance_micros)
    )
    count_before_start = F.sum(blocked_count).over(
        asc_window.rangeBetween(Window.unboundedPreceding, -tolerance_micros - 1)
    )
    blocked_time = when(blocked_count > 0, time)
    nearest_micros = least(
        time - F.max(blocked_time).over(asc_window),
        F.min(blocked_time).over(desc_window) - time,
    )
    matched_times = (
        bucketed_counts.withColumns(
            {
                "blocks_nearby": count_to_end - coalesce(count_before_start, lit(0)),
                "nearest_ms": trunc_div(nearest_micros, MILLISECOND),
            }
        )
        .where(col("stretch") == floor_div(time, bucket_micros))
        .where((col("passes") > 0) & (col("blocks_nearby") > 0))
        .select("sensor_id", "time", "blocks_nearby", "nearest_ms")
    )
    return (
        connections.where(col("prediction") == 0.0)
        .join(matched_times, ["sensor_id", "time"])
        .drop("time")
    )
