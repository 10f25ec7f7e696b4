"""Jobs that run each detection pipeline step in isolation, listed in processing order."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, size

from wirewatch.models import training
from wirewatch.models.detector import VECTOR_COLUMNS
from wirewatch.models.registry import load_model, save_model
from wirewatch.operators import dashboard, evaluation, messages, records, store
from wirewatch.operators.frames import row_count_subquery
from wirewatch.plans import inputs
from wirewatch.plans.catalog import table_job
from wirewatch.schemas import MODEL_FEATURES, TRAFFIC_TYPES
from wirewatch.sources.tables import read_table, stream_table
from wirewatch.sources.topics import open_topic
from wirewatch.streaming.detection import (
    DetectionPipeline,
    raise_alerts,
    score_messages,
    track_accuracy,
)
from wirewatch.streaming.routing import append_to_table
from wirewatch.streaming.sinks import MAX_PRINTED_ROWS

_SCORED_COLUMNS = ("message_id", *TRAFFIC_TYPES, "attack_probability", "prediction")
_STORED_COLUMNS = ("sensor_id", *TRAFFIC_TYPES, "timestamp", "prediction")


def _read_capture_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.split_lines(
        read_table(spark, data_dir, "capture_lines").drop("sensor_id")
    )


def _scored_stream(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    stream = inputs.read_message_stream(spark, data_dir, folder)
    return score_messages(stream, inputs.forest(spark, data_dir))


@table_job
def scan_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw captured lines from text files."""
    return inputs.line_files(spark, data_dir, "capture_lines").read(spark)


@table_job
def split_record_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each captured line and split it into fields."""
    return _read_capture_fields(spark, data_dir)


@table_job
def filter_short_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the captured lines that have enough fields to be published."""
    valid_lines = records.drop_short_lines(_read_capture_fields(spark, data_dir))
    return valid_lines.select("line_id", size("fields").alias("field_count"))


@table_job
def project_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the first 42 fields of each valid line into named columns and drop the rest."""
    return records.extract_message_fields(
        records.drop_short_lines(_read_capture_fields(spark, data_dir))
    )


@table_job
def cast_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the three model features of each valid line to integers, or null if the cast fails."""
    typed = records.cast_model_features(project_record_fields(spark, data_dir))
    return typed.select("line_id", *MODEL_FEATURES)


@table_job
def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the captured lines as JSON messages."""
    parsed = records.parse_captured_lines(read_table(spark, data_dir, "capture_lines"))
    message_json = col("value").cast("string").alias("message")
    return messages.encode_messages(parsed).select("line_id", message_json)


@table_job
def publish_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish archived messages to another topic and return each delivered payload's SHA-256."""
    topic = open_topic(inputs.output_folder(spark, output), tags=inputs.MESSAGE_TAGS)
    topic.publish(
        read_table(spark, data_dir, "traffic_messages").select(*topic.tags, "value")
    )
    return topic.read(spark).select(*topic.tags, sha2("value", 256).alias("digest"))


@table_job
def subscribe_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Subscribe to the topic from the earliest offset and log each delivered message."""
    folder = inputs.output_folder(spark, output)
    payload_size = length("value").alias("value_bytes")
    deliveries = inputs.read_message_stream(spark, data_dir, folder).select(
        "message_id", "topic_partition", "topic_offset", "sent_at", payload_size
    )
    return append_to_table(deliveries, folder, "deliveries").drain()


@table_job
def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the detector's five fields from each JSON message."""
    decoded = messages.decode_messages(read_table(spark, data_dir, "traffic_messages"))
    return decoded.select("message_id", *TRAFFIC_TYPES)


@table_job
def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ingest timestamp to scorable messages, using the latest send time as the batch time."""
    batch_time = (
        read_table(spark, data_dir, "traffic_messages").agg(F.max("sent_at")).scalar()
    )
    timestamped = messages.with_ingest_timestamp(
        inputs.read_traffic(spark, data_dir), batch_time
    )
    return timestamped.select("message_id", "sent_at", "timestamp")


@table_job
def scan_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training CSV with an inferred schema."""
    return records.with_inferred_types(inputs.read_training_csv(spark, data_dir))


@table_job
def name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training CSV as strings and name its columns by position, requiring exactly 43."""
    return inputs.line_files(spark, data_dir, "training_lines").read_checked_csv(spark)


@table_job
def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's label name to a binary label: normal (0) or attack (1)."""
    return inputs.records(spark, data_dir).select("record_id", "label_name", "label")


@table_job
def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records that are missing any of the three model features."""
    complete_records = records.drop_incomplete(inputs.records(spark, data_dir))
    return complete_records.select("record_id", *TRAFFIC_TYPES)


@table_job
def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the MLlib feature vector for each complete record."""
    assembled = training.build_feature_assembler().transform(
        inputs.records(spark, data_dir)
    )
    return assembled.select(
        "record_id", vector_to_array(col("features")).alias("features")
    )


@table_job
def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default random forest on the training set and score the test set."""
    model = training.fit_forest(inputs.read_examples(spark, data_dir))
    scored = model.score(inputs.records(spark, data_dir, "test"))
    return scored.select("record_id", "label", "attack_probability", "prediction")


@table_job
def persist_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a fitted model and score the test set with both the original and the reloaded copy."""
    model_path = f"{inputs.output_folder(spark, output)}/model"
    model = training.fit_forest(inputs.read_examples(spark, data_dir))
    save_model(spark, model, model_path)
    test_records = inputs.records(spark, data_dir, "test").select(
        "record_id", *MODEL_FEATURES
    )
    scored = load_model(spark, model_path).judge(
        model.judge(test_records, "fitted"), "reloaded"
    )
    return scored.drop(*MODEL_FEATURES)


@table_job
def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score the messages with the current model, returning all three vector columns."""
    scored = inputs.forest(spark, data_dir).score(inputs.read_traffic(spark, data_dir))
    vectors = (col(f"{name}.values").alias(name) for name in VECTOR_COLUMNS)
    return scored.select("message_id", *vectors, "prediction")


@table_job
def sink_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every scored message to a Parquet table."""
    folder = inputs.output_folder(spark, output)
    scored = _scored_stream(spark, data_dir, folder)
    return (
        append_to_table(scored, folder, "predictions").drain().select(*_SCORED_COLUMNS)
    )


@table_job
def sink_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append only the predicted attacks to a Parquet table."""
    folder = inputs.output_folder(spark, output)
    attacks = dashboard.blocked(_scored_stream(spark, data_dir, folder))
    return (
        append_to_table(attacks, folder, "quarantine").drain().select(*_SCORED_COLUMNS)
    )


@table_job
def sink_console(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shown: int = MAX_PRINTED_ROWS,
) -> DataFrame:
    """Stream the stored predictions, print alerts to the console, and return all raised alerts."""
    predictions = stream_table(spark, data_dir, "stored_predictions").select(
        *_STORED_COLUMNS
    )
    return raise_alerts(predictions, inputs.output_folder(spark, output), shown).drain()


@table_job
def stream_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all four detector sinks with the current model and return final counts and accuracy."""
    folder = inputs.output_folder(spark, output)
    stream = inputs.read_message_stream(spark, data_dir, folder)
    pipeline = DetectionPipeline(stream, inputs.forest(spark, data_dir), folder)
    predictions = pipeline.job().drain()
    return pipeline.accuracy().select(
        row_count_subquery(predictions).alias("predictions"),
        row_count_subquery(pipeline.quarantine()).alias("quarantined"),
        "correct",
        "live_accuracy",
    )


@table_job
def flag_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each stored prediction as correct (1) or incorrect (0)."""
    predictions = read_table(spark, data_dir, "stored_predictions").select(
        *_STORED_COLUMNS
    )
    return evaluation.with_correct_flag(predictions)


@table_job
def running_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored predictions and report cumulative accuracy after every micro-batch."""
    predictions = stream_table(spark, data_dir, "stored_predictions")
    return track_accuracy(predictions, inputs.output_folder(spark, output)).drain()


@table_job
def scan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files in the prediction folder, skipping empty and corrupt ones."""
    return store.read_flattened_rows(
        inputs.open_archived_store(spark, data_dir)
    ).select(*_STORED_COLUMNS, "attack_score")


@table_job
def union_prediction_files(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Union all prediction files, or the first ``max_files``, keeping every non-vector column."""
    archived_store = inputs.open_archived_store(spark, data_dir)
    return store.all_columns(archived_store, max_files).drop(*VECTOR_COLUMNS)


@table_job
def filter_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored predictions to blocked connections."""
    return dashboard.blocked(read_table(spark, data_dir, "stored_predictions")).select(
        *_STORED_COLUMNS
    )


@table_job
def threat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count, blocked count and threat status of the stored predictions."""
    return dashboard.summarise_threats(
        read_table(spark, data_dir, "stored_predictions")
    )


@table_job
def latest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten latest blocked connections."""
    latest = dashboard.get_latest_blocked(
        read_table(spark, data_dir, "stored_predictions")
    )
    return latest.select("position", "timestamp", *dashboard.INCIDENT_HEADINGS)


@table_job
def project_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all blocked connections with the dashboard's column names."""
    return dashboard.format_incident_log(filter_attacks(spark, data_dir))
