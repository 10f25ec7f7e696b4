"""Metrics for evaluating predictions and scores against the labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sqrt,
    window,
    zeroifnull,
)

from wirewatch.functions.clock import HOUR, period_index
from wirewatch.functions.numbers import sum_columns, safe_divide
from wirewatch.functions.vectors import attack_score
from wirewatch.functions.verdicts import (
    binary_label,
    is_blocked,
    is_correct,
    is_labelled,
)
from wirewatch.operators.frames import join_null_safe
from wirewatch.operators.running import cumulative_counts, with_running_aggregates

FALSE_ALARM_BUDGETS = (1, 5, 10)


def with_correct_flag(scored: DataFrame) -> DataFrame:
    """Add ``is_correct``: 1 where the prediction equals the label, else 0."""
    return scored.withColumn("is_correct", is_correct().cast("int"))


def _accuracy_aggs() -> list[Column]:
    return [count("*").alias("scored"), count_if(is_correct()).alias("correct")]


def overall_accuracy(scored: DataFrame) -> DataFrame:
    """Return one row with ``scored``, ``correct`` and ``live_accuracy`` (null for empty input).

    In a streaming query, the only state is the two counts.
    """
    return scored.agg(*_accuracy_aggs()).withColumn(
        "live_accuracy", safe_divide("correct", "scored")
    )


def accuracy_by_window(
    scored: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute accuracy and blocked counts for sliding windows over ``timestamp``.

    Streaming state is only one row per window, so no watermark is needed and late rows are kept.
    """
    return (
        scored.groupBy(
            window("timestamp", window_duration, slide_duration)["start"].alias(
                "window_start"
            )
        )
        .agg(*_accuracy_aggs(), count_if(is_blocked()).alias("blocked"))
        .select("window_start", "scored", "blocked", "correct")
        .withColumn("accuracy", safe_divide("correct", "scored"))
    )


def cumulative_accuracy_by_batch(predictions: DataFrame) -> DataFrame:
    """Recompute cumulative accuracy from stored predictions, identifying batches by timestamp."""
    batches = predictions.groupBy(col("timestamp").alias("batch_time")).agg(
        *_accuracy_aggs()
    )
    running_totals = with_running_aggregates(
        batches,
        ["scored", "correct"],
        order=["batch_time"],
        span=period_index("batch_time", HOUR),
    )
    return running_totals.select(
        *batches.columns,
        "scored_so_far",
        "correct_so_far",
        safe_divide("correct_so_far", "scored_so_far").alias("live_accuracy"),
    )


def confusion_metrics(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute confusion matrix counts and derived metrics per ``group_col`` value and overall."""
    # The (label, prediction) pair for each confusion matrix cell.
    cells = {
        "true_positives": (1, 1),
        "false_positives": (0, 1),
        "false_negatives": (1, 0),
        "true_negatives": (0, 0),
    }
    group_counts = scored.groupBy(group_col).agg(
        *(
            count_if((col("label") == label) & (col("prediction") == prediction)).alias(
                name
            )
            for name, (label, prediction) in cells.items()
        ),
        (count("*") - count_if(is_labelled())).alias("unlabelled"),
    )
    count_cols = [*cells, "unlabelled"]
    total = group_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
    counts_with_total = group_counts.select(
        lit(False).alias("is_total"), "*"
    ).unionByName(total.withColumn("is_total", lit(True)), allowMissingColumns=True)
    tp, fp, fn, tn = map(col, cells)
    return counts_with_total.withColumns(
        {
            "accuracy": safe_divide(tp + tn, sum_columns(map(col, count_cols))),
            "attack_precision": safe_divide(tp, tp + fp),
            "attack_recall": safe_divide(tp, tp + fn),
            "false_alarm_rate": safe_divide(fp, fp + tn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def false_alarms_by_sensor(predictions: DataFrame, z_score: float = 3.0) -> DataFrame:
    """Compare each sensor's false alarm rate with the pooled rate across all sensors.

    A sensor is ``noisy`` if the lower bound of its Wilson interval exceeds the pooled rate, which
    guards against flagging a low-volume sensor for a single false alarm.
    """
    sensor_counts = (
        predictions.where((col("label") == 0) & col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(count("*").alias("normals"), count_if(is_blocked()).alias("false_alarms"))
    )
    normals = col("normals")
    false_alarms = col("false_alarms")
    z_squared = z_score**2
    margin = z_score * sqrt(false_alarms * (1 - false_alarms / normals) + z_squared / 4)
    rates = {
        "false_alarm_rate": false_alarms / normals,
        "lowest_likely_rate": (false_alarms + z_squared / 2 - margin)
        / (normals + z_squared),
        "common_rate": sensor_counts.agg(F.sum(false_alarms) / F.sum(normals)).scalar(),
    }
    is_noisy = col("lowest_likely_rate") > col("common_rate")
    return sensor_counts.withColumns(rates).withColumn("noisy", is_noisy)


def _labelled_scores(predictions: DataFrame) -> DataFrame:
    return predictions.where(is_labelled()).withColumn("score", attack_score())


def _cumulative_counts_by_score(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``attacks``, ``normals`` and distinct ``scores`` at or above each score."""
    histogram = (
        _labelled_scores(predictions)
        .groupBy(*group_cols, "score")
        .agg(
            count_if(col("label") == 1).alias("attacks"),
            count_if(col("label") == 0).alias("normals"),
            lit(1).alias("scores"),
        )
    )
    count_cols = ["attacks", "normals", "scores"]
    return cumulative_counts(
        histogram, "score", count_cols, group_cols, descending=True
    )


def roc(predictions: DataFrame) -> DataFrame:
    """Compute the ROC curve (detection and false alarm rates per distinct score) and its AUC."""
    curve = _cumulative_counts_by_score(predictions)
    midpoint_attacks = col("attacks_so_far") - col("attacks") / 2
    trapezoid_area = safe_divide("normals", "normals_overall") * safe_divide(
        midpoint_attacks, "attacks_overall"
    )
    return curve.select(
        col("scores_so_far").alias("position"),
        col("score").alias("threshold"),
        col("attacks_so_far").alias("attacks_blocked"),
        col("normals_so_far").alias("normals_blocked"),
        safe_divide("attacks_so_far", "attacks_overall").alias("detection_rate"),
        safe_divide("normals_so_far", "normals_overall").alias("false_alarm_rate"),
        curve.agg(F.sum(trapezoid_area)).scalar().alias("auc"),
    )


def find_budget_thresholds(
    predictions: DataFrame, budgets: Sequence[int] = FALSE_ALARM_BUDGETS
) -> DataFrame:
    """Find each sensor's lowest threshold within each false alarm budget, given as a percentage."""
    if not all(0 <= budget < 100 for budget in budgets):
        raise ValueError("budgets are percentages from 0 to 99")
    counts = _cumulative_counts_by_score(
        predictions.where(col("sensor_id").isNotNull()), ["sensor_id"]
    )
    normals_above = col("normals_so_far") - col("normals")
    scaled_budget = col("normals_overall") * col("budget_percent")
    # For exactly one score, blocking above it meets the budget but including it would exceed it.
    is_lowest = (normals_above * 100 <= scaled_budget) & (
        col("normals_so_far") * 100 > scaled_budget
    )
    return (
        counts.withColumn("budget_percent", explode(lit(list(budgets))))
        .where(is_lowest)
        .select(
            "sensor_id",
            "budget_percent",
            col("score").alias("threshold"),
            col("normals_overall").alias("normals"),
            col("attacks_overall").alias("attacks"),
            normals_above.alias("normals_blocked"),
            (col("attacks_so_far") - col("attacks")).alias("attacks_blocked"),
        )
    )


def calibration_curve(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean score with the observed attack rate in equal-width score bins."""
    score = col("score")
    error = score - col("label")
    return (
        _labelled_scores(predictions)
        .groupBy(
            least(floor(score * num_bins), lit(num_bins - 1)).cast("int").alias("bin")
        )
        .agg(
            count("*").alias("connections"),
            avg(score).alias("mean_score"),
            avg("label").alias("attack_rate"),
            avg(error * error).alias("brier"),
        )
    )


def detection_rate_by_label_name(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return the blocked fraction and the training record count for each ``label_name``."""
    scored_counts = scored.groupBy("label_name").agg(
        count("*").alias("records"), count_if(is_blocked()).alias("blocked")
    )
    training_counts = training.groupBy("label_name").agg(
        count("*").alias("training_records")
    )
    return join_null_safe(
        scored_counts, training_counts, ["label_name"], "left"
    ).select(
        "label_name",
        binary_label(col("label_name")).alias("label"),
        "records",
        "blocked",
        safe_divide("blocked", "records").alias("blocked_share"),
        zeroifnull("training_records").alias("training_records"),
    )
