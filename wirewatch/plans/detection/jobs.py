"""Streaming and batch jobs that score network traffic."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wirewatch.functions.verdicts import verdict
from wirewatch.models.training import DEFAULT_SEED, train_from_csv
from wirewatch.operators.messages import decode_oversized_traffic
from wirewatch.plans import inputs
from wirewatch.plans.catalog import table_job
from wirewatch.schemas import MODEL_FEATURES, TRAFFIC_TYPES
from wirewatch.sources.scratch import create_scratch_folder
from wirewatch.sources.tables import read_table
from wirewatch.sources.topics import StartPosition, open_topic
from wirewatch.streaming import routing
from wirewatch.streaming.detection import (
    DetectionPipeline,
    raise_alerts,
    score_messages,
    track_accuracy,
)
from wirewatch.streaming.latency import LATENCY_WARNING_THRESHOLD, LatencyMonitor
from wirewatch.streaming.sinks import MAX_PRINTED_ROWS
from wirewatch.system import run_system

REPLAY_FROM = datetime(2026, 3, 23, tzinfo=UTC)
MODEL_CUTOVER_TIME = datetime(2026, 3, 22, tzinfo=UTC)

_PREDICTION_COLUMNS = ("attack_probability", "prediction")


@table_job
def detect_intrusions_live(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    shown: int = MAX_PRINTED_ROWS,
) -> DataFrame:
    """Train a model, score the live stream, quarantine attacks, and print alerts and accuracy.

    Returns the stored predictions with a quarantine flag and the latest accuracy. All alerts are
    stored, and the first ``shown`` of each micro-batch are printed.
    """
    folder = inputs.output_folder(spark, output)
    training_files = inputs.line_files(spark, data_dir, "training_lines")
    model = train_from_csv(spark, training_files, f"{folder}/model", seed)
    pipeline = DetectionPipeline(
        inputs.read_message_stream(spark, data_dir, folder), model, folder
    )
    pipeline.job(shown=shown).drain()
    return pipeline.with_quarantine_copies("message_id").select(
        "message_id",
        *TRAFFIC_TYPES,
        *_PREDICTION_COLUMNS,
        (col("quarantine_copies") > 0).alias("quarantined"),
        pipeline.accuracy().select("live_accuracy").scalar().alias("live_accuracy"),
    )


@table_job
def resume_detection_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise checkpoint recovery by stopping the detector mid-topic and restarting it.

    Returns the stored predictions, each with its number of copies in the quarantine table.
    """
    folder = create_scratch_folder(spark)
    replay_job, topic = inputs.replay(spark, data_dir, folder, batches=2)
    replay_job.drain()
    messages = topic.subscribe(spark, folder, "earliest")
    pipeline = DetectionPipeline(
        messages, inputs.forest(spark, data_dir), folder, chained=True
    )

    # The first micro-batch runs immediately; the long trigger interval ensures we stop before the next.
    first_run = pipeline.job(report=False).start(interval="100000 days")
    first_run.wait(
        until=lambda: first_run.queries["quarantine"].lastProgress is not None
    )
    pipeline.job(report=False).drain()
    return pipeline.with_quarantine_copies("message_id").select(
        *inputs.MESSAGE_TAGS,
        *MODEL_FEATURES,
        "label",
        *_PREDICTION_COLUMNS,
        "quarantine_copies",
    )


@table_job
def capture_to_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish captured lines, train, detect, store and summarise."""
    folder = inputs.output_folder(spark, output)
    training_files = inputs.line_files(spark, data_dir, "training_lines")
    capture_files = inputs.line_files(spark, data_dir, "capture_lines")
    return run_system(
        spark,
        training_files,
        capture_files,
        open_topic(folder, tags=capture_files.tags),
        folder,
    )


@table_job
def score_connection_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stored records with the current model, returning features, votes and predictions."""
    scored = inputs.forest(spark, data_dir).score(inputs.records(spark, data_dir))
    votes = col("raw_prediction.values")
    return scored.select(
        "record_id",
        "label",
        col("features.values").alias("features"),
        votes[0].alias("normal_votes"),
        votes[1].alias("attack_votes"),
        *_PREDICTION_COLUMNS,
    )


@table_job
def score_oversized_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the transfers that overflow the detector's 32-bit fields."""
    oversized = decode_oversized_traffic(
        read_table(spark, data_dir, "traffic_messages")
    )
    scored = inputs.forest(spark, data_dir).score(oversized)
    return scored.select(*inputs.MESSAGE_TAGS, *MODEL_FEATURES, *_PREDICTION_COLUMNS)


@table_job
def explain_blocked_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to the prediction for each blocked message."""
    traffic = inputs.read_traffic(spark, data_dir).select("message_id", *MODEL_FEATURES)
    contributions = inputs.forest(spark, data_dir).explain(traffic)
    return contributions.where(verdict(col("attack_probability")) == 1).drop(
        *MODEL_FEATURES
    )


@table_job
def stream_running_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the current model's cumulative accuracy after every micro-batch."""
    folder = inputs.output_folder(spark, output)
    messages = inputs.read_message_stream(spark, data_dir, folder)
    return track_accuracy(
        score_messages(messages, inputs.forest(spark, data_dir)), folder
    ).drain()


@table_job
def replay_topic_from_time(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: StartPosition = REPLAY_FROM,
    shown: int = MAX_PRINTED_ROWS,
) -> DataFrame:
    """Replay the topic from the ``start`` position and raise alerts for predicted attacks."""
    folder = inputs.output_folder(spark, output)
    messages = inputs.topic(spark, data_dir).subscribe(spark, folder, start)
    scored = score_messages(messages, inputs.forest(spark, data_dir)).select(
        "message_id",
        "topic_partition",
        "topic_offset",
        "sent_at",
        *MODEL_FEATURES,
        *_PREDICTION_COLUMNS,
    )
    return raise_alerts(scored, folder, shown).drain().drop("prediction")


@table_job
def stream_drop_retries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate producer retries and score the stream, keeping similar but distinct connections."""
    folder = inputs.output_folder(spark, output)
    messages = inputs.read_message_stream(spark, data_dir, folder)
    job = routing.score_deduplicated(messages, inputs.forest(spark, data_dir), folder)
    return job.drain().select(
        "sensor_id", "sent_at", *MODEL_FEATURES, *_PREDICTION_COLUMNS
    )


@table_job
def stream_swap_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    old: str = "current",
    new: str = "candidate",
    changeover: datetime = MODEL_CUTOVER_TIME,
) -> DataFrame:
    """Cut over to a new model at a given time, recording which model scored each message."""
    folder = inputs.output_folder(spark, output)
    messages = inputs.read_message_stream(spark, data_dir, folder)
    models = {name: inputs.forest(spark, data_dir, name) for name in (old, new)}
    job = routing.score_with_model_cutover(
        messages, models, old, new, changeover, folder
    )
    return job.drain().select("message_id", "model_name", *_PREDICTION_COLUMNS)


@table_job
def stream_detection_latency(
    spark: SparkSession,
    data_dir: str,
    portions: int = 8,
    longest_wait: timedelta = LATENCY_WARNING_THRESHOLD,
) -> DataFrame:
    """Replay recorded messages to a running detector and measure topic-to-quarantine latency.

    Returns one row per micro-batch committed to quarantine, with latency measured from each
    attack's actual arrival on the topic. If any latency exceeds ``longest_wait``, ``behind`` is
    set and a warning is logged.
    """
    folder = create_scratch_folder(spark)
    replay_job, topic = inputs.replay(spark, data_dir, folder, portions)
    # Clear the replay's batch size limit so the detector reads all available input at once.
    messages = replace(topic, batch_bytes=None).subscribe(spark, folder, "earliest")
    detection_job = DetectionPipeline(
        messages, inputs.forest(spark, data_dir), folder
    ).job(report=False)
    monitor = LatencyMonitor(detection_job, longest_wait)
    with detection_job.start():
        replay_job.drain(watch=monitor.poll)
        detection_job.catch_up()
        monitor.poll()
    return monitor.reports.read()
