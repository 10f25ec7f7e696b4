"""The common interface for binary classifiers used by batch and streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from wirewatch.functions.vectors import dense_vector
from wirewatch.functions.verdicts import verdict
from wirewatch.operators.frames import evaluate_once

VECTOR_COLUMNS = ("features", "raw_prediction", "probability")


class Detector(ABC):
    """A model that classifies connections as attack or normal."""

    # Name of the folder that this model type is saved in.
    FOLDER: ClassVar[str]

    @abstractmethod
    def score(self, records: DataFrame) -> DataFrame:
        """Add the ``VECTOR_COLUMNS``, ``attack_probability`` and ``prediction``.

        Rows missing a required feature are dropped.
        """

    @abstractmethod
    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""

    @classmethod
    @abstractmethod
    def read(cls, spark: SparkSession, folder: str) -> "Detector":
        """Load a model that produces the same scores as the one written to ``folder``."""

    def judge(self, records: DataFrame, prefix: str) -> DataFrame:
        """Add only ``<prefix>_probability`` and ``<prefix>_prediction``, so calls can be chained."""
        return self.score(records).select(
            *records.columns,
            col("attack_probability").alias(f"{prefix}_probability"),
            col("prediction").alias(f"{prefix}_prediction"),
        )


def score_columns(
    features: Column, raw_prediction: Column, probability: Column
) -> list[Column]:
    """Build the scoring output columns from two arrays and the attack probability."""
    return [
        dense_vector(features).alias("features"),
        dense_vector(raw_prediction).alias("raw_prediction"),
        dense_vector(array(1 - probability, probability)).alias("probability"),
        probability.alias("attack_probability"),
        verdict(probability).alias("prediction"),
    ]


class FittedDetector(Detector):
    """An MLlib pipeline of feature preprocessing followed by a binary classifier."""

    FOLDER = "pipeline"

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Detector:
        return cls(PipelineModel.read().session(spark).load(folder))

    def write(self, spark: SparkSession, folder: str) -> None:
        self.pipeline.write().session(spark).save(folder)

    def score(self, records: DataFrame) -> DataFrame:
        scored = evaluate_once(
            self.pipeline.transform(records),
            _attack=vector_to_array(col("probability"))[1],
        )
        features, raw_prediction = (
            vector_to_array(col(name)) for name in ("features", "rawPrediction")
        )
        return scored.select(
            *records.columns, *score_columns(features, raw_prediction, col("_attack"))
        )
