"""Jobs for profiling labelled records, training models and model selection."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wirewatch.models import all_features, selection, training
from wirewatch.models.detector import FittedDetector
from wirewatch.models.novelty import NoveltyModel
from wirewatch.models.portable import publish_forest
from wirewatch.models.registry import has_model, save_model
from wirewatch.models.rule_tree import fit_decision_tree
from wirewatch.models.training import DEFAULT_SEED
from wirewatch.operators import profiling
from wirewatch.operators.correlation import pairwise_correlations
from wirewatch.operators.records import training_examples
from wirewatch.plans import inputs
from wirewatch.plans.catalog import table_job
from wirewatch.schemas import MODEL_FEATURES, NUMERIC_FEATURES
from wirewatch.sources.tables import create_local_dataframe, read_table

HOLDOUT_FROM = datetime(2026, 3, 24, tzinfo=UTC)

_OUTCOME_COLUMNS = ("label", "attack_probability", "prediction")


def _model_path(spark: SparkSession, output: str | None) -> str:
    return f"{inputs.output_folder(spark, output)}/model"


@table_job
def attack_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up labelled attacks by protocol, service and flag, with subtotals."""
    return profiling.attack_distribution(inputs.records(spark, data_dir))


@table_job
def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare normal and attack records on all 38 numeric features."""
    return profiling.numeric_profile(
        inputs.records(spark, data_dir), by=["dataset", "label"]
    )


@table_job
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label."""
    train_df = inputs.records(spark, data_dir, "train")
    return pairwise_correlations(train_df, [*NUMERIC_FEATURES, "label"])


@table_job
def measure_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the upper bound on accuracy with the live features, and what would raise it."""
    return profiling.label_conflicts(inputs.read_examples(spark, data_dir))


@table_job
def train_and_save_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the detector from CSV, save it, and score the training data with the reloaded model."""
    files = inputs.line_files(spark, data_dir, "training_lines")
    path = _model_path(spark, output)
    model = training.train_from_csv(spark, files, path, seed)
    return model.score(training_examples(files.read_csv(spark))).select(
        "line_id", *_OUTCOME_COLUMNS
    )


@table_job
def publish_portable_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each saved forest in turn, in a format that any Spark application can load.

    All forests are published to ``output``. After each publish, the model is reloaded using only
    MLlib and used to score the records.
    """
    output_path = inputs.output_folder(spark, output)
    forests_df = read_table(spark, data_dir, "saved_forests").orderBy(
        "saved_at", "model_name"
    )
    records_df = inputs.records(spark, data_dir).select("record_id", *MODEL_FEATURES)
    schema = "model_name string, record_id bigint, attack_probability double, prediction double"
    all_scores_df = create_local_dataframe(spark, [], schema)
    for (name,) in forests_df.select("model_name").collect():
        publish_forest(spark, inputs.forest(spark, data_dir, name), output_path)
        scored_df = FittedDetector.read(spark, output_path).score(records_df)
        all_scores_df = all_scores_df.union(
            scored_df.select(lit(name), *all_scores_df.columns[1:])
        )
    return all_scores_df


@table_job
def refresh_forest_leaves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the current forest's leaf weights from labelled live traffic and report stale leaves."""
    forest = inputs.forest(spark, data_dir)
    traffic_df = inputs.read_traffic(spark, data_dir)
    return selection.update_leaf_weights(forest, traffic_df, _model_path(spark, output))


@table_job
def fit_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression as a baseline for the forest, and score the test records."""
    model = training.fit_logistic(inputs.read_examples(spark, data_dir))
    scored_df = model.score(inputs.records(spark, data_dir, "test"))
    return scored_df.select("record_id", "label", "attack_probability")


@table_job
def grow_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a reproducible decision tree to derive a few interpretable blocking rules."""
    return fit_decision_tree(inputs.read_examples(spark, data_dir))


@table_job
def cross_validate_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the forest's tree count and depth by cross-validation, and save the best model."""
    return selection.cross_validate(
        inputs.read_examples(spark, data_dir), _model_path(spark, output)
    )


@table_job
def train_all_feature_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a forest on all 41 features, and score the test records with it."""
    model = all_features.fit_all_features_forest(
        inputs.records(spark, data_dir, "train")
    )
    save_model(spark, model, _model_path(spark, output))
    return model.score(inputs.records(spark, data_dir, "test")).select(
        "record_id", *_OUTCOME_COLUMNS
    )


@table_job
def train_boosted_detector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save boosted trees as a challenger to the forest, and score the live messages."""
    model = training.fit_boosted_trees(inputs.read_examples(spark, data_dir))
    save_model(spark, model, _model_path(spark, output))
    return model.score(inputs.read_traffic(spark, data_dir)).select(
        "message_id", *_OUTCOME_COLUMNS
    )


@table_job
def classify_attack_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the attack type of each test record with a multiclass classifier."""
    classifier = all_features.AttackNamer.fit(inputs.records(spark, data_dir, "train"))
    is_known = coalesce(col("label_name").isin(classifier.names), lit(False)).alias(
        "known"
    )
    classified_df = classifier.classify(inputs.records(spark, data_dir, "test"))
    return classified_df.select(
        "record_id", "label_name", is_known, "predicted_name", "confidence"
    )


@table_job
def rank_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 41 features by forest feature importance to find candidates for the live model."""
    return all_features.rank_features(inputs.records(spark, data_dir, "train"))


@table_job
def score_novel_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag test records that deviate from normal traffic, to detect unseen attack types."""
    model = NoveltyModel.fit(
        inputs.records(spark, data_dir, "train").where(col("label") == 0)
    )
    scored_df = model.score(inputs.records(spark, data_dir, "test"))
    return scored_df.select("record_id", "label", "novelty", "flagged")


@table_job
def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Retrain with live traffic, and promote the challenger only if it wins on the holdout set."""
    output_dir = inputs.output_folder(spark, output)
    serving_path = f"{output_dir}/model"
    challenger_path = f"{output_dir}/challenger"
    if not has_model(spark, serving_path):
        save_model(spark, inputs.forest(spark, data_dir), serving_path)
    traffic_df = inputs.read_traffic(spark, data_dir)
    evaluation_df = selection.retrain_and_promote(
        inputs.read_examples(spark, data_dir),
        traffic_df.select("message_id", "sent_at", *MODEL_FEATURES, "label"),
        holdout_from,
        serving_path,
        challenger_path,
    )
    return evaluation_df.select(
        "message_id", "label", "current_prediction", "new_prediction", "promoted"
    )


@table_job
def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining against the production model's stored predictions."""
    return selection.walk_forward_validate(
        read_table(spark, data_dir, "stored_predictions")
    )
