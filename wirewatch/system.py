"""End-to-end pipeline run, from captured lines to dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from wirewatch.functions.verdicts import is_blocked, is_correct
from wirewatch.models.training import DEFAULT_SEED, train_from_csv
from wirewatch.operators.dashboard import summarise_threats
from wirewatch.operators.frames import row_count_subquery
from wirewatch.sources.lines import LineFiles
from wirewatch.sources.topics import Topic
from wirewatch.streaming.detection import DetectionPipeline
from wirewatch.streaming.routing import publish_lines


def run_system(
    spark: SparkSession,
    training_files: LineFiles,
    capture_files: LineFiles,
    topic: Topic,
    folder: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the captured lines, train a model and run detection until the topic is drained.

    Return a single-row summary computed from the topic and the tables written under ``folder``.
    """
    lines = capture_files.read(spark)
    publish_lines(lines, topic)
    model = train_from_csv(spark, training_files, f"{folder}/model", seed)
    pipeline = DetectionPipeline(
        topic.subscribe(spark, folder, "earliest"), model, folder
    )
    predictions = pipeline.job(report=False).drain()

    is_attack = col("label") == 1
    summary = summarise_threats(
        predictions,
        count_if(is_attack).alias("labelled_attacks"),
        count_if(is_attack & is_blocked()).alias("attacks_blocked"),
        avg(is_correct().cast("int")).alias("live_accuracy"),
    )
    return summary.select(
        row_count_subquery(lines).alias("lines_read"),
        row_count_subquery(topic.read(spark)).alias("messages_published"),
        "traffic_scanned",
        "labelled_attacks",
        "blocked_threats",
        "attacks_blocked",
        row_count_subquery(pipeline.quarantine()).alias("quarantined"),
        "live_accuracy",
        "status",
    )
