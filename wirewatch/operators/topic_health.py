"""Topic health metrics: offset gaps, duplicate messages and out-of-order delivery.

A topic has few partitions and they may be heavily skewed, so order-dependent reports process
buckets of consecutive offsets instead of whole partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    shiftright,
    struct,
    unix_micros,
)

from wirewatch.functions.clock import HOUR, MILLISECOND, MINUTE
from wirewatch.functions.numbers import trunc_div, safe_divide
from wirewatch.operators.messages import message_digest
from wirewatch.operators.running import with_running_aggregates

_OFFSET_BUCKET_BITS = 14


def _offset_bucket() -> Column:
    return shiftright("topic_offset", _OFFSET_BUCKET_BITS)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets, with the send times of the messages before and after it."""
    bucket_window = Window.partitionBy("topic_partition", _offset_bucket()).orderBy(
        "topic_offset", "sent_at"
    )
    position = struct("topic_offset", "sent_at")
    lagged_df = messages.select(
        "topic_partition",
        "topic_offset",
        "sent_at",
        lag(position).over(bucket_window).alias("before"),
        lead("topic_offset").over(bucket_window).isNull().alias("ends_span"),
    )

    # A bucket's first message is preceded by the last message of the previous non-empty bucket.
    is_bucket_start = col("before").isNull()
    boundary_window = Window.partitionBy("topic_partition").orderBy(
        "topic_offset", "sent_at", "ends_span"
    )
    boundary_df = (
        lagged_df.where(is_bucket_start | col("ends_span"))
        .withColumn("edge_before", lag(position).over(boundary_window))
        .where(is_bucket_start)
        .withColumn("before", col("edge_before"))
        .drop("edge_before")
    )

    prev_offset = col("before.topic_offset")
    offset = col("topic_offset")
    return (
        lagged_df.unionByName(boundary_df)
        .where(offset - prev_offset > 1)
        .select(
            "topic_partition",
            (prev_offset + 1).alias("first_lost"),
            (offset - 1).alias("last_lost"),
            (offset - prev_offset - 1).alias("lost"),
            col("before.sent_at").alias("sent_before"),
            col("sent_at").alias("sent_after"),
        )
    )


def lateness_by_sensor(messages: DataFrame) -> DataFrame:
    """Summarise message lateness per sensor, relative to each partition's running maximum send time."""
    send_times = messages.select(
        "sensor_id",
        "topic_partition",
        "topic_offset",
        unix_micros("sent_at").alias("sent"),
    )
    running_max_df = with_running_aggregates(
        send_times,
        ["sent"],
        keys=["topic_partition"],
        order=["topic_offset"],
        span=_offset_bucket(),
        combine=F.max,
    )
    lateness = col("sent_so_far") - col("sent")
    return running_max_df.groupBy("sensor_id").agg(
        count("*").alias("messages"),
        count_if(lateness > MINUTE).alias("over_minute"),
        count_if(lateness > HOUR).alias("over_hour"),
        trunc_div(F.max(lateness), MILLISECOND).alias("max_lateness_ms"),
    )


def retries_by_sensor(messages: DataFrame) -> DataFrame:
    """Count retries per sensor: messages with the same send time and payload as an earlier one.

    Only message digests are shuffled, after map-side aggregation of duplicates.
    """
    message_counts = messages.groupBy("sensor_id", "sent_at", message_digest()).count()
    return (
        message_counts.groupBy("sensor_id")
        .agg(
            F.sum("count").alias("messages"),
            F.sum(col("count") - 1).alias("retries"),
            F.max("count").alias("most_copies"),
        )
        .withColumn("retry_share", safe_divide("retries", "messages"))
    )
