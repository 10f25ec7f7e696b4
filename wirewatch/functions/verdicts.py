"""Column expressions for interpreting labels and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

NORMAL_LABEL = "normal"
BLOCKING_THRESHOLD = 0.5


def binary_label(label_name: Column) -> Column:
    """Return 0 for ``normal`` (case-sensitive) and 1 for anything else, including null."""
    return when(label_name == NORMAL_LABEL, 0).otherwise(1)


def verdict(attack_probability: Column) -> Column:
    """Return 1.0 (block) if the probability is strictly above the threshold, else 0.0 (allow)."""
    return when(attack_probability > BLOCKING_THRESHOLD, 1.0).otherwise(0.0)


def is_blocked(prediction_col: str = "prediction") -> Column:
    """Check whether a row was predicted to be an attack."""
    return col(prediction_col) == 1.0


def is_labelled() -> Column:
    """Check whether a row is labelled as normal (0) or an attack (1)."""
    return col("label").isin(0, 1)


def is_correct(prediction_col: str = "prediction") -> Column:
    """Check whether the prediction equals the label. Unlabelled rows count as incorrect."""
    return coalesce(col("label") == col(prediction_col), lit(False))


def threat_status(scanned: Column, blocked: Column) -> Column:
    """Map scanned and blocked counts to ``attack_detected``, ``secure`` or ``waiting`` if idle."""
    return (
        when(blocked > 0, "attack_detected")
        .when(scanned > 0, "secure")
        .otherwise("waiting")
    )
