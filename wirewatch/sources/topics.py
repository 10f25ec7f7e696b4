"""Traffic topic backed by a Kafka cluster or by a directory of Parquet files.

Both transports provide ``topic_partition``, ``topic_offset``, ``sent_at`` and the binary
``value``. Integer *tags*, such as the sensor ID, are attached as message metadata.
"""

from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from wirewatch import schemas
from wirewatch.functions.clock import MILLISECOND, epoch_micros, timestamp_literal
from wirewatch.operators.frames import broadcast_if_small
from wirewatch.session import get_parallelism
from wirewatch.sources.files import StoragePath
from wirewatch.sources.tables import create_local_dataframe, stream_parquet
from wirewatch.sources.versions import OverwriteTable

DEFAULT_TOPIC = "network_traffic"

StartPosition = Literal["latest", "earliest"] | datetime

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

# Above this many partitions, the filter's planning overhead outweighs the scan savings.
_MAX_PUSHDOWN_PARTITIONS = 256


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    tags: tuple[str, ...]

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` as a message without a key."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all messages currently in the topic."""

    def subscribe(
        self, spark: SparkSession, job_dir: str, start: StartPosition = "latest"
    ) -> DataFrame:
        """Stream messages, adding the time they reached the topic as ``arrived_at``.

        If ``start`` is a timestamp, each partition starts at its first message sent at or after it.
        ``start`` only applies to the first run of the job in ``job_dir``; later runs resume from
        the checkpoint. Offsets that are no longer available are skipped.
        """


def _validate_start_position(start: StartPosition) -> None:
    if not isinstance(start, datetime) and start not in ("latest", "earliest"):
        raise ValueError(f"start must be 'latest', 'earliest' or a time, not {start!r}")


def _get_or_record_start_time(spark: SparkSession, job_dir: str) -> datetime:
    """Return the job's first start time, persisted so all its outputs start at the same offsets."""
    start_time_file = StoragePath(spark, f"{job_dir}/start_time")
    if not start_time_file.exists():
        start_time_file.write_text(datetime.now(UTC).isoformat())
    return datetime.fromisoformat(start_time_file.read_text())


def _push_down_start_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Apply start offsets as a pushdown predicate so Parquet can skip earlier row groups."""
    highest_offsets = (
        offsets.dropna().orderBy(desc("first_offset")).take(_MAX_PUSHDOWN_PARTITIONS)
    )
    predicates = (
        f"(topic_partition != {partition} OR topic_offset >= {offset})"
        for partition, offset in highest_offsets
    )
    return messages.where(" AND ".join(predicates) or "true")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with tags as record headers. Needs Spark's Kafka connector on the classpath."""

    servers: str
    name: str = DEFAULT_TOPIC
    tags: tuple[str, ...] = ()
    messages_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        self.to_records(messages).write.format("kafka").options(**options).save()

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.read_options("earliest", get_parallelism(spark))
        return self.from_records(spark.read.format("kafka").options(**options).load())

    def subscribe(
        self, spark: SparkSession, job_dir: str, start: StartPosition = "latest"
    ) -> DataFrame:
        start = (
            _get_or_record_start_time(spark, job_dir) if start == "latest" else start
        )
        options = self.read_options(start, get_parallelism(spark))
        records = spark.readStream.format("kafka").options(**options).load()
        return self.from_records(records).withColumn("arrived_at", col("sent_at"))

    def read_options(self, start: StartPosition, tasks: int) -> dict[str, str]:
        """Build the Kafka source options. Large partitions are split across several ``tasks``."""
        _validate_start_position(start)
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "minPartitions": str(tasks),
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(epoch_micros(start) // MILLISECOND)
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink's record schema."""
        if not self.tags:
            return messages.select("value")
        headers = [
            struct(
                lit(tag).alias("key"),
                col(tag).cast("string").cast("binary").alias("value"),
            )
            for tag in self.tags
        ]
        return messages.select("value", array(*headers).alias("headers"))

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message schema."""

        def extract_tag(tag: str) -> Column:
            header = get(F.filter("headers", lambda entry: entry["key"] == tag), 0)
            return header["value"].cast("string").try_cast("bigint").alias(tag)

        return records.select(
            *map(extract_tag, self.tags),
            col("partition").cast("bigint").alias("topic_partition"),
            col("offset").alias("topic_offset"),
            col("timestamp").alias("sent_at"),
            "value",
        )


class _PartitionEndOffsets:
    """Publisher-side cache of the next offset for each partition of a ``FolderTopic``."""

    def __init__(self):
        self._ends: dict[int, int] = {}
        self._newest_file = 0

    def refresh(self, stored_df: DataFrame) -> DataFrame:
        """Return end offsets as ``first_offset``, reading only files new since the last refresh."""
        modified_at = col("_metadata.file_modification_time")
        recent_df = stored_df.where(
            modified_at >= timestamp_micros(lit(self._newest_file))
        )
        agg_exprs = (F.max("topic_offset") + 1).alias("end"), unix_micros(
            F.max(modified_at)
        ).alias("at")
        for partition, end_offset, modified_micros in (
            recent_df.groupBy("topic_partition").agg(*agg_exprs).dropna().collect()
        ):
            self._ends[partition] = max(
                end_offset, self._ends.get(partition, end_offset)
            )
            self._newest_file = max(self._newest_file, modified_micros)
        schema = "topic_partition bigint, first_offset bigint"
        return create_local_dataframe(
            stored_df.sparkSession, self._ends.items(), schema
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, used to archive or substitute for a Kafka topic."""

    path: str
    tags: tuple[str, ...] = ()
    batch_bytes: int | None = None
    _ends: _PartitionEndOffsets = field(
        default_factory=_PartitionEndOffsets, init=False, compare=False
    )

    @property
    def schema(self) -> str:
        return ", ".join(
            [*(f"{tag} bigint" for tag in self.tags), schemas.TOPIC_SCHEMA]
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages. Those from another topic keep their partition, offset and timestamp."""
        if "topic_offset" not in messages.columns:
            messages = self._placed(messages)
        columns = (*self.tags, "topic_partition", "topic_offset", "sent_at", "value")
        messages.select(*columns).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if not StoragePath(spark, self.path).exists():
            return create_local_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(self.path)

    def subscribe(
        self, spark: SparkSession, job_dir: str, start: StartPosition = "latest"
    ) -> DataFrame:
        _validate_start_position(start)
        topic_dir = StoragePath(spark, self.path)
        if not topic_dir.exists():
            topic_dir.make_folder()
        messages = stream_parquet(
            spark, self.path, self.schema, self.batch_bytes
        ).withColumn("arrived_at", col("_metadata.file_modification_time"))
        if start == "earliest":
            return messages

        # Resolve the start offsets once and persist them so they stay the same across restarts.
        offsets_table = OverwriteTable(spark, f"{job_dir}/start_offsets")
        if offsets_table.latest() is None:
            offsets_table.replace(self._first_offsets(spark, start))
        offsets = offsets_table.read()
        return (
            _push_down_start_offsets(messages, offsets)
            .join(broadcast_if_small(offsets), "topic_partition", "left")
            .where(col("topic_offset") >= coalesce("first_offset", "topic_offset"))
            .select(*messages.columns)
        )

    def _first_offsets(self, spark: SparkSession, start: StartPosition) -> DataFrame:
        first_offset = F.max("topic_offset") + 1
        if isinstance(start, datetime):
            eligible_offset = when(
                col("sent_at") >= timestamp_literal(start), col("topic_offset")
            )
            first_offset = coalesce(F.min(eligible_offset), first_offset)
        return (
            self.read(spark)
            .groupBy("topic_partition")
            .agg(first_offset.alias("first_offset"))
        )

    def _placed(self, messages: DataFrame) -> DataFrame:
        """Assign offsets without a shuffle: each task appends to its own topic partition."""
        spark = messages.sparkSession
        assigned_df = messages.withColumns(
            {
                "topic_partition": spark_partition_id().cast("bigint"),
                "topic_offset": monotonically_increasing_id().bitwiseAND(
                    _ROW_INDEX_MASK
                ),
                "sent_at": current_timestamp(),
            }
        )
        if not StoragePath(spark, self.path).exists():
            return assigned_df
        end_offsets = broadcast_if_small(self._ends.refresh(self.read(spark)))
        return assigned_df.join(end_offsets, "topic_partition", "left").withColumn(
            "topic_offset", col("topic_offset") + zeroifnull("first_offset")
        )


def open_topic(
    transport: str,
    name: str = DEFAULT_TOPIC,
    tags: tuple[str, ...] = (),
    batch_size: int | None = None,
) -> Topic:
    """Open a topic on ``transport``: either ``kafka://host:port[,host:port]`` or a directory.

    ``batch_size`` limits a subscriber's micro-batches, in messages (Kafka) or bytes (directory).
    """
    if transport.startswith("kafka://"):
        return KafkaTopic(transport.removeprefix("kafka://"), name, tags, batch_size)
    return FolderTopic(f"{transport.rstrip('/')}/{name}", tags, batch_size)
