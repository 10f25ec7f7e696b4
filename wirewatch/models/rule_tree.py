"""A small, deterministic decision tree that serves as a set of human-readable rules.

MLlib tries only sampled thresholds, so its trees depend on row order. Here every value is a
candidate threshold and splits are compared exactly. Spark finds the best split for all nodes of a
level at once, and only those few splits are collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, when

from wirewatch.functions.numbers import trunc_div, safe_divide
from wirewatch.operators.frames import evaluate_once
from wirewatch.operators.profiling import unpivot_features
from wirewatch.operators.running import integer_range_bucket, with_running_aggregates
from wirewatch.schemas import MODEL_FEATURES
from wirewatch.sources.scratch import materialize
from wirewatch.sources.tables import create_local_dataframe

_NODE_SCHEMA = "node int, feature string, threshold int, records bigint, attacks bigint, blocked boolean"

# Two distinct fractions with denominators below 10**24 differ within 48 decimal places. That is
# enough precision for nodes of up to 2 * 10**12 records.
_COUNT_TYPE = "decimal(13, 0)"
_FRACTION_TYPE = "decimal(25, 0)"
_DIGIT_BASE = 10**12
_NUM_DIGITS = 4


@dataclass
class _Node:
    records: int
    attacks: int
    feature: str | None = None
    threshold: int | None = None


def fit_decision_tree(examples: DataFrame, max_depth: int = 4) -> DataFrame:
    """Fit a tree on 32-bit integer features using Gini impurity, and return one row per node.

    Node 1 is the root. Node k sends records at or below its threshold to 2k and the rest to
    2k + 1. Ties are broken by feature order and then by the lower threshold.
    """
    points = materialize(
        examples.groupBy(*MODEL_FEATURES).agg(
            count("*").alias("records"), F.sum("label").alias("attacks")
        )
    )
    num_records, num_attacks = points.agg(F.sum("records"), F.sum("attacks")).first()
    nodes = {1: _Node(num_records or 0, num_attacks or 0)}
    for level in range(max_depth):
        impure_ids = [
            k
            for k, node in nodes.items()
            if k >> level and 0 < node.attacks < node.records
        ]
        if not impure_ids:
            break
        points_to_split = points.withColumn("node", _leaf_node_id(nodes)).where(
            col("node").isin(impure_ids)
        )
        for k, split in _find_best_splits(points_to_split).collect():
            parent = nodes[k]
            parent.feature, parent.threshold = MODEL_FEATURES[split.place], split.value
            left = nodes[2 * k] = _Node(split.records_so_far, split.attacks_so_far)
            nodes[2 * k + 1] = _Node(
                parent.records - left.records, parent.attacks - left.attacks
            )

    rows = (
        (k, n.feature, n.threshold, n.records, n.attacks, 2 * n.attacks > n.records)
        for k, n in sorted(nodes.items())
    )
    return create_local_dataframe(examples.sparkSession, rows, _NODE_SCHEMA)


def _leaf_node_id(nodes: dict[int, _Node], k: int = 1) -> Column:
    """Return the ID of the leaf that a record reaches from node ``k`` in the current tree."""
    node = nodes[k]
    if node.feature is None:
        return lit(k)
    goes_left = col(node.feature) <= node.threshold
    return when(goes_left, _leaf_node_id(nodes, 2 * k)).otherwise(
        _leaf_node_id(nodes, 2 * k + 1)
    )


def _find_best_splits(points: DataFrame) -> DataFrame:
    """Return the best split for each node whose impurity can be strictly reduced."""
    histogram = (
        points.select("node", "records", "attacks", unpivot_features(MODEL_FEATURES))
        .groupBy("node", "place", "value")
        .agg(F.sum("records").alias("records"), F.sum("attacks").alias("attacks"))
    )
    candidates = with_running_aggregates(
        histogram,
        ["records", "attacks"],
        keys=["node", "place"],
        order=["value"],
        span=integer_range_bucket("value"),
    )
    split = struct("impurity", "place", "value", "records_so_far", "attacks_so_far")
    return (
        with_impurity_sort_key(_prune_split_candidates(candidates))
        .groupBy("node")
        .agg(F.min(split))
    )


def _prune_split_candidates(candidates: DataFrame) -> DataFrame:
    """Drop splits that score below the best in their bucket by far more than rounding error."""
    left_count = col("records_so_far")
    left_attacks = col("attacks_so_far")
    right_count = col("records_overall") - left_count
    right_attacks = col("attacks_overall") - left_attacks
    bucket_window = Window.partitionBy("node", "place", integer_range_bucket("value"))
    return (
        candidates.withColumn(
            "merit",
            left_attacks**2 / left_count + safe_divide(right_attacks**2, right_count),
        )
        .withColumn("best", F.max("merit").over(bucket_window))
        .where(col("merit") >= col("best") * (1 - 1e-12))
        .drop("merit", "best")
    )


def with_impurity_sort_key(candidates: DataFrame) -> DataFrame:
    """Keep the splits that reduce impurity, and add a key that sorts them exactly by impurity.

    The children's weighted impurity decreases as the sum of their ``attacks**2 / records`` grows.
    Floating-point rounding would break ties arbitrarily, so that sum is computed by long division.
    """
    left_count, left_attacks = (
        col(f"{name}_so_far").cast(_COUNT_TYPE) for name in ("records", "attacks")
    )
    right_count, right_attacks = (
        (col(f"{name}_overall") - col(f"{name}_so_far")).cast(_COUNT_TYPE)
        for name in ("records", "attacks")
    )
    improving_splits = candidates.where(
        left_attacks * right_count != right_attacks * left_count
    )

    left_square = left_attacks * left_attacks
    right_square = right_attacks * right_attacks
    with_fraction = evaluate_once(
        improving_splits,
        _whole=trunc_div(left_square, left_count)
        + trunc_div(right_square, right_count),
        _rest=(
            left_square % left_count * right_count
            + right_square % right_count * left_count
        ).cast(_FRACTION_TYPE),
        _divisor=(left_count * right_count).cast(_FRACTION_TYPE),
    )
    remainder = col("_rest")
    divisor = col("_divisor")
    digits = [col("_whole") + trunc_div(remainder, divisor)]
    for _ in range(_NUM_DIGITS):
        remainder = remainder % divisor * _DIGIT_BASE
        digits.append(trunc_div(remainder, divisor))
    return with_fraction.select(
        *candidates.columns, array(*(-d for d in digits)).alias("impurity")
    )
