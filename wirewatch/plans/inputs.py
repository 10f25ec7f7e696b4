"""Helpers that load job inputs from the tables in a data directory."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wirewatch.models.forest import SavedForest
from wirewatch.operators.messages import decode_scorable_traffic
from wirewatch.operators.records import drop_incomplete, with_label
from wirewatch.sources.files import StoragePath
from wirewatch.sources.lines import LineFiles
from wirewatch.sources.objects import ArchivedStore
from wirewatch.sources.scratch import create_scratch_folder
from wirewatch.sources.tables import (
    cluster_batch_bytes,
    read_table,
    stream_table,
    table_path,
)
from wirewatch.sources.topics import FolderTopic
from wirewatch.streaming.job import Job
from wirewatch.streaming.sinks import parquet_sink

MESSAGE_TAGS = ("message_id", "sensor_id")

_REPLAY_FILE_BYTES = 128 << 20

# Small row groups let all cores read a micro-batch in parallel even when it has few files.
# Dictionary encoding is disabled because messages rarely repeat.
# The streaming file sink reads these from the session config and ignores them as writer options.
_REPLAY_PARQUET_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.enable.dictionary": "false",
}


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, defaulting to a new scratch folder."""
    return output or create_scratch_folder(spark)


def line_files(spark: SparkSession, data_dir: str, table: str) -> LineFiles:
    """Export a table of raw lines to a scratch folder, recreating its source text files."""
    return LineFiles.export(
        read_table(spark, data_dir, table), f"{create_scratch_folder(spark)}/{table}"
    )


def read_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training lines as headerless CSV."""
    return line_files(spark, data_dir, "training_lines").read_csv(spark)


def records(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Return the labelled connection records, optionally filtered to one dataset."""
    labelled = with_label(read_table(spark, data_dir, "connection_records"))
    return labelled.where(col("dataset") == dataset) if dataset else labelled


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training records that have all three model features."""
    return drop_incomplete(records(spark, data_dir, "train"))


def forest(spark: SparkSession, data_dir: str, name: str = "current") -> SavedForest:
    """Load a saved random forest model by name."""
    return SavedForest.named(read_table(spark, data_dir, "saved_forests"), name)


def read_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the topic's scorable messages."""
    return decode_scorable_traffic(read_table(spark, data_dir, "traffic_messages"))


def topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the recorded traffic topic."""
    path = table_path(data_dir, "traffic_messages")
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"there is no table {path}")
    return FolderTopic(path, MESSAGE_TAGS)


def read_message_stream(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Subscribe the job in ``folder`` to the traffic topic from the earliest offset."""
    return topic(spark, data_dir).subscribe(spark, folder, "earliest")


def with_batch_byte_limit(
    spark: SparkSession, source_topic: FolderTopic, batches: int
) -> FolderTopic:
    """Return a copy of the topic with a byte limit per micro-batch.

    The limit is the topic's current size divided by ``batches``, capped at the cluster's limit.
    """
    total_bytes = max(StoragePath(spark, source_topic.path).size(), 1)
    batch_bytes = min(math.ceil(total_bytes / batches), cluster_batch_bytes(spark))
    return FolderTopic(source_topic.path, source_topic.tags, batch_bytes)


def replay(
    spark: SparkSession, data_dir: str, folder: str, batches: int
) -> tuple[Job, FolderTopic]:
    """Return a job that republishes the recorded messages, along with its target topic.

    A streaming file source reads whole files, so rewriting the table lets a job get several
    micro-batches regardless of the original file layout. The byte limit per micro-batch is the
    table's size divided by ``batches``, capped at the cluster's limit.
    """
    source_topic = topic(spark, data_dir)
    total_bytes = max(StoragePath(spark, source_topic.path).size(), 1)
    row_count = source_topic.read(spark).count()
    batch_bytes = with_batch_byte_limit(spark, source_topic, batches).batch_bytes
    target_topic = FolderTopic(f"{folder}/replay", MESSAGE_TAGS, batch_bytes)

    rows_per_file = math.ceil(
        row_count * min(batch_bytes, _REPLAY_FILE_BYTES) / total_bytes
    )
    writer = parquet_sink(
        stream_table(spark, data_dir, "traffic_messages"), target_topic.path
    )
    outputs = {"replay": writer.options(maxRecordsPerFile=rows_per_file)}
    return (
        Job(
            spark,
            folder,
            outputs,
            partial(target_topic.read, spark),
            settings=_REPLAY_PARQUET_OPTIONS,
        ),
        target_topic,
    )


def open_archived_store(spark: SparkSession, data_dir: str) -> ArchivedStore:
    """Open the object store archived in the ``store_objects`` table."""
    return ArchivedStore(read_table(spark, data_dir, "store_objects"))
