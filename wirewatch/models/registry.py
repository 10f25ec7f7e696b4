"""Versioned model storage. Saves are atomic, so a model folder can be loaded at any time."""

from pyspark.sql import SparkSession

from wirewatch.models.detector import Detector, FittedDetector
from wirewatch.models.forest import FittedForest, SavedForest
from wirewatch.sources.files import StoragePath
from wirewatch.sources.versions import VersionedFolders

_MODEL_CLASSES = {
    model_cls.FOLDER: model_cls
    for model_cls in (FittedDetector, FittedForest, SavedForest)
}


def save_model(spark: SparkSession, model: Detector, path: str) -> None:
    """Save ``model`` as the latest version at ``path``, superseding any previous one."""
    with VersionedFolders(spark, path).commit() as version_path:
        model.write(spark, f"{version_path}/{model.FOLDER}")


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a model has been saved to ``path``."""
    return VersionedFolders(spark, path).latest() is not None


def load_model(spark: SparkSession, path: str) -> Detector:
    """Load the latest model version at ``path``, falling back to a standard MLlib pipeline."""
    if version_path := VersionedFolders(spark, path).latest():
        (model_type,) = StoragePath(spark, version_path).child_names()
        return _MODEL_CLASSES[model_type].read(spark, f"{version_path}/{model_type}")
    if StoragePath(spark, f"{path}/metadata").exists():
        return FittedDetector.read(spark, path)
    raise FileNotFoundError(f"no model has been saved to {path}")
