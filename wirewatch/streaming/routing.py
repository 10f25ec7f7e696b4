"""Streaming jobs that route messages: publishing, archiving, dead letters and scoring variants."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from wirewatch.functions.clock import timestamp_literal, utc_day
from wirewatch.models.detector import Detector
from wirewatch.operators.messages import (
    encode_messages,
    decode_full_records,
    message_digest,
    rejected_messages,
    decode_scorable_traffic,
    with_ingest_timestamp,
)
from wirewatch.operators.records import parse_captured_lines
from wirewatch.schemas import TRAFFIC_TYPES
from wirewatch.sources.predictions import read_committed
from wirewatch.sources.topics import Topic
from wirewatch.sources.versions import BatchTable
from wirewatch.streaming.job import Job
from wirewatch.streaming.sinks import batch_sink, parquet_sink


def append_to_table(
    stream: DataFrame, folder: str, table_name: str, partition_by: Sequence[str] = ()
) -> Job:
    """Append a stream to the Parquet table ``table_name`` under ``folder``, exactly once."""
    spark = stream.sparkSession
    path = f"{folder}/{table_name}"
    outputs = {table_name: parquet_sink(stream, path, partition_by)}
    read_output = partial(
        read_committed, spark, path, stream.schema, bool(partition_by)
    )
    return Job(spark, folder, outputs, read_output)


def aggregate_with_new_key_flag(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream for update mode, with ``is_new`` true in a key's first micro-batch.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas partial
    aggregation merges duplicates before the shuffle. A key is new if it has been seen at only one
    batch timestamp.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(*agg_exprs, is_new.alias("is_new"))


def publish_lines(lines: DataFrame, topic: Topic, strict: bool = False) -> None:
    """Publish one JSON message for each captured line that has enough fields."""
    topic.publish(encode_messages(parse_captured_lines(lines, strict)))


def publish_stream(messages: DataFrame, topic: Topic, folder: str) -> Job:
    """Publish a stream of messages at least once. An interrupted batch is resent on restart."""
    spark = messages.sparkSession
    writer = messages.writeStream.foreachBatch(
        lambda batch_df, _: topic.publish(batch_df)
    )
    return Job(spark, folder, {"feed": writer}, partial(topic.read, spark))


def archive_messages(messages: DataFrame, folder: str) -> Job:
    """Archive all 42 fields of every message as typed columns, partitioned by ``sent_date``."""
    records = decode_full_records(messages.withColumn("sent_date", utc_day("sent_at")))
    return append_to_table(records, folder, "archive", partition_by=["sent_date"])


def keep_dead_letters(messages: DataFrame, folder: str) -> Job:
    """Write messages the detector rejects to a dead-letter table, with raw payload and reason."""
    return append_to_table(rejected_messages(messages), folder, "dead_letters")


def score_with_model_cutover(
    messages: DataFrame,
    models: Mapping[str, Detector],
    old_name: str,
    new_name: str,
    cutover_time: datetime,
    folder: str,
) -> Job:
    """Score messages, switching from model ``old_name`` to ``new_name`` at ``cutover_time``.

    The model is selected by event time (``sent_at``), so a late or replayed message gets the same
    prediction.
    """
    traffic = with_ingest_timestamp(decode_scorable_traffic(messages))
    # Scoring with both models is far cheaper than reading and parsing the topic once per model.
    dual_scored_df = models[new_name].judge(
        models[old_name].judge(traffic, "old"), "new"
    )

    def pick_active(before: Column, after: Column) -> Column:
        return when(col("sent_at") < timestamp_literal(cutover_time), before).otherwise(
            after
        )

    scored_df = dual_scored_df.select(
        *traffic.columns,
        pick_active(lit(old_name), lit(new_name)).alias("model_name"),
        pick_active(col("old_probability"), col("new_probability")).alias(
            "attack_probability"
        ),
        pick_active(col("old_prediction"), col("new_prediction")).alias("prediction"),
    )
    return append_to_table(scored_df, folder, "predictions")


def score_deduplicated(
    messages: DataFrame, model: Detector, folder: str, remember_for: str | None = None
) -> Job:
    """Deduplicate messages by sensor, event time and payload, then score each connection once.

    By default, each connection's digest stays in state indefinitely, so retries are deduplicated
    however late they arrive. ``remember_for``, such as ``"7 days"``, sets a watermark delay that
    bounds the state and drops older messages.
    """
    traffic = decode_scorable_traffic(messages.withColumn("digest", message_digest()))
    if remember_for:
        traffic = traffic.withWatermark("sent_at", remember_for)
    connections = aggregate_with_new_key_flag(
        traffic, ["sensor_id", "sent_at", "digest", *TRAFFIC_TYPES]
    )
    scored_df = model.score(
        with_ingest_timestamp(connections.where("is_new").drop("is_new", "digest"))
    )

    table = BatchTable(messages.sparkSession, f"{folder}/predictions", scored_df.schema)
    outputs = {"predictions": batch_sink(scored_df, table, "update")}
    return Job(messages.sparkSession, folder, outputs, table.read, large_state=True)
