"""Detector training on the three features used to score live messages.

Throughout this module, *examples* are rows with those features and a ``label`` of 0 or 1.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from wirewatch.models.detector import Detector, FittedDetector
from wirewatch.models.forest import FittedForest
from wirewatch.models.registry import load_model, save_model
from wirewatch.operators.records import training_examples
from wirewatch.schemas import MODEL_FEATURES, RECORD_COLUMNS
from wirewatch.session import cached
from wirewatch.sources.lines import LineFiles
from wirewatch.sources.scratch import materialize, configure_shared_folder

NUM_TREES = 10
MAX_DEPTH = 5

# MLlib's own default seed varies between Python processes.
DEFAULT_SEED = 7

# MLlib caches a few hundred bytes per example, compared with only a few bytes in Parquet.
EXAMPLES_PER_TASK = 250_000


def binary_label() -> Column:
    """Mark ``label`` as binary, so MLlib skips a pass and can still fit single-class data."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return col("label").cast("double").alias("label", metadata=metadata)


def build_feature_assembler(columns: Sequence[str] = MODEL_FEATURES) -> VectorAssembler:
    """Return the stage that builds the ``features`` vector, skipping rows with null or NaN."""
    return VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid="skip"
    )


def repartition_if_oversized(examples: DataFrame) -> DataFrame:
    """Repartition evenly if any partition has more than ``EXAMPLES_PER_TASK`` rows.

    Each partition is then sorted, so seeded sampling does not depend on shuffle output order.
    """
    partition_sizes = examples.groupBy(spark_partition_id()).count()
    total_rows, max_partition_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rows or max_partition_size <= EXAMPLES_PER_TASK:
        return examples
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(total_rows / EXAMPLES_PER_TASK / num_cores) * num_cores
    return examples.repartition(num_partitions).sortWithinPartitions(*examples.columns)


def _fit_tree_pipeline(classifier: Estimator, examples: DataFrame) -> PipelineModel:
    train_df = repartition_if_oversized(
        examples.select(*MODEL_FEATURES, binary_label())
    )
    return Pipeline(stages=[build_feature_assembler(), classifier]).fit(train_df)


def fit_forest(
    examples: DataFrame,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = DEFAULT_SEED,
) -> FittedForest:
    """Fit a random forest on all examples, without scaling. The input is scanned several times."""
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, impurity="gini", seed=seed
    )
    return FittedForest(_fit_tree_pipeline(classifier, examples))


def fit_boosted_trees(
    examples: DataFrame,
    num_trees: int = 20,
    max_depth: int = 4,
    seed: int = DEFAULT_SEED,
) -> FittedDetector:
    """Fit gradient-boosted trees. MLlib checkpoints to the shared folder to truncate lineage."""
    configure_shared_folder(examples.sparkSession)
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    )
    return FittedDetector(_fit_tree_pipeline(classifier, examples))


def fit_logistic(examples: DataFrame, l2_penalty: float = 0.0005) -> FittedDetector:
    """Fit a logistic regression on ``ln(1 + max(feature, 0))`` to convergence.

    It minimises the mean log loss plus ``l2_penalty`` times the squared weights. Duplicates are
    first aggregated into weighted rows, which gives the same optimum and makes every pass cheaper.
    """
    weighted_examples = materialize(examples.groupBy(*MODEL_FEATURES, "label").count())
    if tuple(weighted_examples.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("a logistic regression needs both normal and attack examples")
    log_features = {
        f"_log_{name}": f"log1p(greatest(double({name}), 0))" for name in MODEL_FEATURES
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in log_features.items())
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in MODEL_FEATURES)
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {select_list} FROM __THIS__ WHERE {not_null_filter}"
        ),
        build_feature_assembler(list(log_features)),
        # MLlib halves regParam in its objective.
        LogisticRegression(
            weightCol="count",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-14,
            maxIter=1000,
        ),
    ]
    return FittedDetector(Pipeline(stages=stages).fit(weighted_examples))


def train_from_csv(
    spark: SparkSession, files: LineFiles, model_path: str, seed: int = DEFAULT_SEED
) -> Detector:
    """Fit the default forest on all valid rows of the training CSV, then save and reload it."""
    csv_df = files.read_csv(spark)
    examples = training_examples(csv_df).select(*MODEL_FEATURES, "label")
    if examples.isEmpty():
        requirement = (
            f"{len(RECORD_COLUMNS)} fields"
            if csv_df.isEmpty()
            else "numbers as its features"
        )
        raise ValueError(
            f"there is no usable line in {files.path}: none has {requirement}"
        )
    with cached(examples):
        save_model(spark, fit_forest(examples, seed=seed), model_path)
    return load_model(spark, model_path)
