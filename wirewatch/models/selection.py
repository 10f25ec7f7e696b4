"""Model evaluation, selection and promotion to serving."""

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wirewatch.functions.clock import DAY, timestamp_literal, period_index, utc_day
from wirewatch.functions.verdicts import is_blocked, is_correct, is_labelled
from wirewatch.models.detector import Detector
from wirewatch.models.forest import FittedForest, SavedForest
from wirewatch.models.registry import load_model, save_model
from wirewatch.models.training import (
    DEFAULT_SEED,
    EXAMPLES_PER_TASK,
    build_feature_assembler,
    fit_forest,
)
from wirewatch.operators.dashboard import deduplicate_with_counts
from wirewatch.schemas import MODEL_FEATURES
from wirewatch.session import run_concurrently
from wirewatch.sources.scratch import materialize
from wirewatch.sources.tables import create_local_dataframe

# Concurrent forest fits each cache their examples. This is the approximate total budget per core.
_EXAMPLES_PER_CORE = 4 * EXAMPLES_PER_TASK


def count_correct(forests: Sequence[FittedForest], examples: DataFrame) -> list[int]:
    """Count each forest's correct predictions. Duplicate examples are scored only once."""
    scored = build_feature_assembler().transform(
        deduplicate_with_counts(examples, [*MODEL_FEATURES, "label"])
    )
    count_exprs = []
    for index, forest in enumerate(forests):
        scored = forest.predict_assembled(scored, f"prediction{index}")
        count_exprs.append(F.sum(when(is_correct(f"prediction{index}"), col("copies"))))
    return [count or 0 for count in scored.agg(*count_exprs).first()]


def compare_by_day(
    traffic: DataFrame, current: Detector, candidate: Detector
) -> DataFrame:
    """Score the same traffic with two models in one pass, and compare their correctness per day."""
    scored = candidate.judge(current.judge(traffic, "current"), "candidate")
    current_correct = is_correct("current_prediction")
    candidate_correct = is_correct("candidate_prediction")
    predictions_differ = col("current_prediction") != col("candidate_prediction")
    return scored.groupBy(utc_day("sent_at").alias("day")).agg(
        F.count("*").alias("scored"),
        count_if(current_correct & candidate_correct).alias("both_right"),
        count_if(current_correct & ~candidate_correct).alias("only_current_right"),
        count_if(~current_correct & candidate_correct).alias("only_candidate_right"),
        count_if(~current_correct & ~candidate_correct).alias("both_wrong"),
        count_if(predictions_differ).alias("disagreements"),
    )


def rescore(predictions: DataFrame, model: Detector) -> DataFrame:
    """Add ``new_probability`` and ``new_prediction`` to stored rows, preserving their columns."""
    nested = predictions.select(*MODEL_FEATURES, struct("*").alias("stored"))
    return model.judge(nested, "new").select(
        "stored.*", "new_probability", "new_prediction"
    )


def count_prediction_changes(rescored: DataFrame) -> DataFrame:
    """Count changed predictions, and correct ones before and after, per day and sensor."""
    blocked_before = is_blocked()
    blocked_after = is_blocked("new_prediction")
    return rescored.groupBy(utc_day("timestamp").alias("day"), "sensor_id").agg(
        F.count("*").alias("scanned"),
        count_if(~blocked_before & blocked_after).alias("newly_blocked"),
        count_if(blocked_before & ~blocked_after).alias("released"),
        count_if(is_correct()).alias("correct_before"),
        count_if(is_correct("new_prediction")).alias("correct_after"),
    )


def update_leaf_weights(
    forest: SavedForest, traffic: DataFrame, model_path: str
) -> DataFrame:
    """Add labelled traffic to a forest's weights, save it as a new model and report each leaf."""
    spark = traffic.sparkSession
    leaf_counts = forest.count_arrivals(traffic.where(is_labelled()))
    updated_forest = forest.reweighted(leaf_counts)
    save_model(spark, updated_forest, model_path)
    return create_local_dataframe(
        spark,
        (
            (
                old.tree,
                old.node,
                *leaf_counts[old.tree, old.node],
                old.attack_share,
                new.attack_share,
            )
            for old, new in zip(forest.nodes, updated_forest.nodes, strict=True)
            if old.is_leaf
        ),
        "tree int, node int, live_normals bigint, live_attacks bigint, "
        "old_share double, new_share double",
    )


def cross_validate(
    examples: DataFrame,
    model_path: str,
    tree_counts: Sequence[int] = (10, 20),
    depths: Sequence[int] = (5, 8),
    num_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid-search tree count and depth on the same folds, then refit and save the best forest.

    Folds are assigned by a hash of ``record_id``, so they are stable if a partition is recomputed.
    Ties are broken by fewer trees and then by lower depth.
    """
    spark = examples.sparkSession
    param_grid = sorted(product(tree_counts, depths))
    fold = pmod(xxhash64("record_id", lit(seed)), lit(num_folds)).alias("fold")
    with_folds = materialize(examples.select(*MODEL_FEATURES, "label", fold), "fold")
    num_records = with_folds.count()
    parallelism = max(
        spark.sparkContext.defaultParallelism
        * _EXAMPLES_PER_CORE
        // max(num_records, 1),
        1,
    )

    def evaluate_fold(fold_index: int) -> list[int]:
        is_held_out = col("fold") == fold_index
        train_df = with_folds.where(~is_held_out)
        forests = run_concurrently(
            spark,
            lambda params: fit_forest(train_df, *params, seed),
            param_grid,
            parallelism,
        )
        return count_correct(forests, with_folds.where(is_held_out))

    correct_by_fold = run_concurrently(
        spark, evaluate_fold, range(num_folds), max(parallelism // len(param_grid), 1)
    )
    correct_counts = dict(zip(param_grid, map(sum, zip(*correct_by_fold))))
    best_params = max(param_grid, key=correct_counts.get)
    save_model(spark, fit_forest(with_folds, *best_params, seed), model_path)
    return create_local_dataframe(
        spark,
        (
            (
                *p,
                num_records,
                correct_counts[p],
                correct_counts[p] / num_records,
                p == best_params,
            )
            for p in param_grid
        ),
        "trees int, max_depth int, records bigint, correct bigint, accuracy double, chosen boolean",
    )


def retrain_and_promote(
    records: DataFrame,
    traffic: DataFrame,
    holdout_from: datetime,
    serving_path: str,
    challenger_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a challenger, and promote it if it outperforms the serving model on holdout traffic.

    It is trained on ``records`` and on the labelled traffic sent before ``holdout_from``. The
    holdout traffic is returned with both models' predictions and a ``promoted`` flag.
    """
    spark = traffic.sparkSession
    labelled = materialize(traffic.where(is_labelled()))
    is_held_out = col("sent_at") >= timestamp_literal(holdout_from)
    columns = (*MODEL_FEATURES, "label")
    examples = (
        labelled.where(~is_held_out).select(*columns).union(records.select(*columns))
    )
    forest = fit_forest(examples, seed=seed)
    save_model(spark, forest, challenger_path)

    serving = load_model(spark, serving_path)
    challenger = load_model(spark, challenger_path)
    scored = materialize(
        challenger.judge(serving.judge(labelled.where(is_held_out), "current"), "new")
    )
    count_exprs = [
        count_if(is_correct(f"{prefix}_prediction")) for prefix in ("new", "current")
    ]
    new_correct, current_correct = scored.agg(*count_exprs).first()
    promoted = new_correct > current_correct
    if promoted:
        save_model(spark, forest, serving_path)
    return scored.withColumn("promoted", lit(promoted))


def walk_forward_validate(
    predictions: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare each day's stored predictions with those of a forest fitted on all earlier days.

    The table is scanned once, and only the required columns are materialized, partitioned by day.
    """
    spark = predictions.sparkSession
    day = col("day")
    with_day = predictions.where(is_labelled()).withColumn(
        "day", period_index("timestamp", DAY)
    )
    examples = with_day.select(
        day, *MODEL_FEATURES, "label", is_correct().alias("stored_correct")
    )
    examples = materialize(examples, "day")
    daily_counts = examples.groupBy(day).agg(
        F.count("*").alias("rows"), count_if("stored_correct")
    )
    days = sorted(daily_counts.collect())

    def evaluate_day(test_day: int) -> int:
        forest = fit_forest(examples.where(day < test_day), seed=seed)
        return count_correct([forest], examples.where(day == test_day))[0]

    correct_counts = run_concurrently(
        spark, evaluate_day, [row.day for row in days[1:]]
    )
    train_sizes = accumulate(row.rows for row in days)
    report = create_local_dataframe(
        spark,
        (
            (test_day, train_size, test_size, stored, retrained)
            for (test_day, test_size, stored), train_size, retrained in zip(
                days[1:], train_sizes, correct_counts
            )
        ),
        "day int, training_rows bigint, test_rows bigint, stored_correct bigint, "
        "retrained_correct bigint",
    )
    return report.withColumn("day", date_from_unix_date(day))
