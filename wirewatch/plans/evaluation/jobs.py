"""Jobs that evaluate the detector's predictions."""

from pyspark.sql import DataFrame, SparkSession

from wirewatch.models import selection
from wirewatch.operators import episodes, evaluation, profiling
from wirewatch.plans import inputs
from wirewatch.plans.catalog import table_job
from wirewatch.sources.tables import read_table, stream_table
from wirewatch.streaming import monitors


@table_job
def confusion_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix metrics by protocol, with an overall total row."""
    return evaluation.confusion_metrics(
        read_table(spark, data_dir, "stored_predictions"), "protocol_type"
    )


@table_job
def find_noisy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors with a statistically significant excess of false positives."""
    return evaluation.false_alarms_by_sensor(
        read_table(spark, data_dir, "stored_predictions")
    )


@table_job
def time_to_first_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from the start of each burst of labelled attacks to its first block."""
    return episodes.reaction_times(read_table(spark, data_dir, "stored_predictions"))


@table_job
def accuracy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the cumulative accuracy as of each historical batch."""
    return evaluation.cumulative_accuracy_by_batch(
        read_table(spark, data_dir, "stored_predictions")
    )


@table_job
def stream_sliding_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track accuracy and blocking in sliding hour windows to expose changes a running total hides."""
    scored = stream_table(spark, data_dir, "stored_predictions")
    return monitors.sliding_accuracy(
        scored, inputs.output_folder(spark, output)
    ).drain()


@table_job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve: true and false positive rates at every blocking threshold."""
    return evaluation.roc(read_table(spark, data_dir, "stored_predictions"))


@table_job
def threshold_for_alarm_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select per-sensor thresholds that cap the false positive rate at 1, 5 or 10%."""
    return evaluation.find_budget_thresholds(
        read_table(spark, data_dir, "stored_predictions")
    )


@table_job
def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve of predicted probability against observed attack rate."""
    return evaluation.calibration_curve(
        read_table(spark, data_dir, "stored_predictions")
    )


@table_job
def detection_rate_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's detection rate by attack type, flagging types unseen in training."""
    scored = inputs.forest(spark, data_dir).score(
        inputs.records(spark, data_dir, "test")
    )
    return evaluation.detection_rate_by_label_name(
        scored, inputs.records(spark, data_dir, "train")
    )


@table_job
def compare_saved_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the candidate model in shadow mode and compare it with the current model by day."""
    return selection.compare_by_day(
        inputs.read_traffic(spark, data_dir),
        inputs.forest(spark, data_dir, "current"),
        inputs.forest(spark, data_dir, "candidate"),
    )


@table_job
def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift between live traffic and the training data."""
    return profiling.daily_drift(
        inputs.read_examples(spark, data_dir), inputs.read_traffic(spark, data_dir)
    )
