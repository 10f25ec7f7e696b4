"""Random forests on all 41 features, treating string features as unordered categories.

No records are dropped. Missing numbers are imputed with a sentinel below all real values, so trees
can split on it. All training categories are indexed; missing and unseen ones share an extra index.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from wirewatch.models.detector import FittedDetector
from wirewatch.models.training import DEFAULT_SEED, NUM_TREES, binary_label
from wirewatch.operators.profiling import unpivot_features
from wirewatch.schemas import FEATURES, MODEL_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from wirewatch.session import cached
from wirewatch.sources.tables import create_local_dataframe

_MISSING_VALUE_SENTINEL = -1e12
_NUMERIC_BINS = 128


def distinct_values(records: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's distinct strings, most frequent first, to be stored in a model."""
    value_counts = (
        records.select(unpivot_features(columns))
        .dropna()
        .groupBy("place", "value")
        .count()
    )
    values: dict[str, list[str]] = {name: [] for name in columns}
    for column_index, value, _ in sorted(
        value_counts.collect(), key=lambda row: (-row["count"], row.value)
    ):
        values[columns[column_index]].append(value)
    return values


def _build_feature_stages(categories: dict[str, list[str]]) -> list[Transformer]:
    """Return the stages that convert a record to a feature vector in ``FEATURES`` order."""
    imputation_sql = ", ".join(
        f"coalesce(nanvl(double(`{name}`), NULL), {_MISSING_VALUE_SENTINEL}D) AS _{name}"
        for name in NUMERIC_FEATURES
    )
    indexers = (
        StringIndexerModel.from_labels(
            labels or [""], name, f"_{name}", handleInvalid="keep"
        )
        for name, labels in categories.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {imputation_sql} FROM __THIS__"),
        *indexers,
        VectorAssembler(
            inputCols=[f"_{name}" for name in FEATURES], outputCol="features"
        ),
    ]


def _fit_stages(
    training: DataFrame, num_trees: int, max_depth: int, seed: int
) -> list[Transformer]:
    """Return the feature stages and a fitted random forest.

    The feature vectors are cached because MLlib reads its input three times.
    """
    categories = distinct_values(training, TEXT_FEATURES)
    feature_stages = _build_feature_stages(categories)
    max_bins = max(_NUMERIC_BINS, *(len(labels) + 1 for labels in categories.values()))
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    featurized = PipelineModel(feature_stages).transform(training)
    with cached(featurized.select("features", "label")) as vectors:
        return [*feature_stages, forest.fit(vectors)]


def fit_all_features_forest(
    labelled: DataFrame,
    num_trees: int = NUM_TREES,
    max_depth: int = 8,
    seed: int = DEFAULT_SEED,
) -> FittedDetector:
    """Fit feature preprocessing and a binary random forest as a single pipeline."""
    training = labelled.select(*FEATURES, binary_label())
    return FittedDetector(
        PipelineModel(_fit_stages(training, num_trees, max_depth, seed))
    )


def rank_features(
    labelled: DataFrame, num_trees: int = 30, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank features by their impurity-based importance in a random forest.

    Each split samples only a few features, so a stable ranking needs more trees than detection.
    """
    forest = fit_all_features_forest(labelled, num_trees, seed=seed).pipeline.stages[-1]
    importances = dict(
        zip(FEATURES, forest.featureImportances.toArray().tolist(), strict=True)
    )
    ranking = sorted(FEATURES, key=lambda name: (-importances[name], name))
    return create_local_dataframe(
        labelled.sparkSession,
        (
            (name, importances[name], rank, name in MODEL_FEATURES)
            for rank, name in enumerate(ranking, 1)
        ),
        "feature string, importance double, position int, in_live_model boolean",
    )


class AttackNamer:
    """A multiclass random forest that predicts a connection's traffic type."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        num_trees: int = NUM_TREES,
        max_depth: int = 8,
        seed: int = DEFAULT_SEED,
    ) -> "AttackNamer":
        """Train on records with a non-null ``label_name``. Each distinct name is a class."""
        labelled = records.where(col("label_name").isNotNull()).select(
            *FEATURES, "label_name"
        )
        class_names = distinct_values(labelled, ["label_name"])["label_name"]
        if not class_names:
            raise ValueError("no record has a name to learn")
        training = StringIndexerModel.from_labels(
            class_names, "label_name", "label"
        ).transform(labelled)
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_name", labels=class_names
        )
        return cls(
            PipelineModel(
                [*_fit_stages(training, num_trees, max_depth, seed), label_decoder]
            )
        )

    @property
    def names(self) -> list[str]:
        """The class names seen during training."""
        return self.pipeline.stages[-1].getLabels()

    def classify(self, records: DataFrame) -> DataFrame:
        """Add the most probable class, ``predicted_name``, and its probability, ``confidence``."""
        confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
        predictions = self.pipeline.transform(records)
        return predictions.select(*records.columns, "predicted_name", confidence)
