"""Jobs that ingest records and messages and report rejected or lost data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wirewatch.operators import messages, records, topic_health
from wirewatch.plans import inputs
from wirewatch.plans.catalog import table_job
from wirewatch.schemas import FEATURES, MESSAGE_KEYS, TRAFFIC_TYPES
from wirewatch.sources.tables import read_table
from wirewatch.sources.topics import DEFAULT_TOPIC, open_topic
from wirewatch.sources.versions import OverwriteTable
from wirewatch.streaming import routing


@table_job
def publish_traffic_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic_name: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish the captured lines as labelled JSON messages, and read them back from the topic.

    ``output`` is the transport: ``kafka://host:port`` or a folder.
    """
    capture_files = inputs.line_files(spark, data_dir, "capture_lines")
    topic = open_topic(
        inputs.output_folder(spark, output), topic_name, capture_files.tags
    )
    routing.publish_lines(capture_files.read(spark), topic)

    field_types = dict.fromkeys(FEATURES[:6], "string") | messages.WIDE_TRAFFIC_TYPES
    published = messages.decode_messages(topic.read(spark), field_types)
    return published.select(
        "line_id", col("value").cast("string").alias("message"), *field_types
    )


@table_job
def capture_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the captured lines that would be rejected before scoring, by sensor and reason."""
    return records.count_capture_outcomes(read_table(spark, data_dir, "capture_lines"))


@table_job
def infer_training_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the training CSV's schema to reveal numeric columns that contain malformed values."""
    return records.infer_column_types(inputs.read_training_csv(spark, data_dir))


@table_job
def load_training_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the training CSV into a typed, labelled table.

    Lines with the wrong field count are written to a separate table of rejected lines.
    """
    folder = inputs.output_folder(spark, output)
    training_files = inputs.line_files(spark, data_dir, "training_lines")
    rejected = records.rejected_lines(training_files.read(spark))
    OverwriteTable(spark, f"{folder}/rejected_lines").replace(rejected)
    labelled = records.with_label(
        records.cast_record_columns(training_files.read_csv(spark))
    )
    return OverwriteTable(spark, f"{folder}/records").replace(labelled)


@table_job
def decode_traffic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into the detector's five fields and flag whether it can be scored."""
    decoded = messages.decode_messages(read_table(spark, data_dir, "traffic_messages"))
    return decoded.select(
        "message_id", *TRAFFIC_TYPES, messages.is_scorable().alias("scorable")
    )


@table_job
def archive_full_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all 42 fields of the live messages into a typed table partitioned by date."""
    folder = inputs.output_folder(spark, output)
    job = routing.archive_messages(
        inputs.read_message_stream(spark, data_dir, folder), folder
    )
    return job.drain().select(*inputs.MESSAGE_TAGS, "sent_date", *MESSAGE_KEYS)


@table_job
def stream_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream messages the detector drops into a dead-letter table, with the rejection reason."""
    folder = inputs.output_folder(spark, output)
    job = routing.keep_dead_letters(
        inputs.read_message_stream(spark, data_dir, folder), folder
    )
    payload_size = length("value").alias("value_bytes")
    return job.drain().select(*inputs.MESSAGE_TAGS, "reason", payload_size)


@table_job
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in the topic's offsets, which consumers skip silently."""
    return topic_health.find_offset_gaps(
        read_table(spark, data_dir, "traffic_messages")
    )


@table_job
def message_lateness_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each sensor's messages arrive."""
    return topic_health.lateness_by_sensor(
        read_table(spark, data_dir, "traffic_messages")
    )


@table_job
def message_retries_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's message retries, which inflate its counters and alerts."""
    return topic_health.retries_by_sensor(
        read_table(spark, data_dir, "traffic_messages")
    )
