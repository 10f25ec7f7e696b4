"""Random forests stored as a table of nodes and evaluated as native Spark SQL expressions.

A typical forest has a few hundred comparisons. Compiled to nested conditionals, it runs inside the
scan's generated code, with no join, shuffle or Python UDF.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    zeroifnull,
)

from wirewatch.functions.numbers import sum_columns
from wirewatch.models.detector import Detector, FittedDetector, score_columns
from wirewatch.models.trees import (
    MAX_NODES_PER_METHOD,
    LeafValueFn,
    Node,
    Subtree,
    Tree,
    compile_subtrees,
)
from wirewatch.operators.frames import evaluate_once
from wirewatch.operators.records import drop_incomplete
from wirewatch.schemas import FOREST_NODE_SCHEMA, MODEL_FEATURES
from wirewatch.sources.files import StoragePath
from wirewatch.sources.tables import create_local_dataframe

MAX_NODES = 200_000

# The subset of MLlib's Parquet schema that is needed to load a saved forest.
_MLLIB_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
    >
"""


class SavedForest(Detector):
    """A forest over duration, source bytes and destination bytes.

    The attack probability is the mean attack share of the leaves that a record reaches.
    """

    FOLDER = "nodes"

    def __init__(self, nodes: Iterable[Node]):
        self.nodes = sorted(nodes)
        self.trees: dict[int, Tree] = {}
        for node in self.nodes:
            self.trees.setdefault(node.tree, {})[node.node] = node

    @classmethod
    def named(cls, forests: DataFrame, name: str) -> "SavedForest":
        """Load a model by name from a table of ``model_name`` and ``nodes``."""
        nodes = forests.where(col("model_name") == name).select(inline("nodes"))
        return cls.from_table(nodes, name)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SavedForest":
        return cls.from_table(
            spark.read.schema(FOREST_NODE_SCHEMA).parquet(folder), folder
        )

    @classmethod
    def from_table(cls, nodes: DataFrame, name: str) -> "SavedForest":
        """Load a table of nodes, which must be small enough to be serialized with every task."""
        rows = nodes.select(*Node._fields).take(MAX_NODES + 1)
        if not rows:
            raise LookupError(f"there is no saved forest {name!r}")
        if len(rows) > MAX_NODES:
            raise ValueError(f"forest {name!r} has more than {MAX_NODES} nodes")
        return cls(Node(*row) for row in rows)

    def write(self, spark: SparkSession, folder: str) -> None:
        create_local_dataframe(spark, self.nodes, FOREST_NODE_SCHEMA).coalesce(
            1
        ).write.parquet(folder)

    def score(self, records: DataFrame) -> DataFrame:
        evaluated, attack_shares = self._walk(
            records, lambda path: path[-1].attack_share
        )
        features = array(*(col(name).cast("double") for name in MODEL_FEATURES))
        num_trees = len(self.trees)
        votes = col("_votes")
        return evaluated.withColumn("_votes", sum_columns(attack_shares)).select(
            *records.columns,
            *score_columns(
                features, array(num_trees - votes, votes), votes / num_trees
            ),
        )

    def explain(self, records: DataFrame) -> DataFrame:
        """Add ``attack_probability``, decomposed into a ``baseline`` and feature contributions.

        Each split on the decision path attributes the change in attack share to its feature.
        """

        def compute_share_and_contributions(path: list[Node]) -> list[float]:
            contributions = [0.0] * len(MODEL_FEATURES)
            for parent, child in pairwise(path):
                contributions[parent.feature] += (
                    child.attack_share - parent.attack_share
                )
            return [path[-1].attack_share, *contributions]

        evaluated, leaf_values = self._walk(records, compute_share_and_contributions)
        probability, *effects = (
            sum_columns(leaf_value[index] for leaf_value in leaf_values)
            / len(self.trees)
            for index in range(1 + len(MODEL_FEATURES))
        )
        baseline = sum(tree[0].attack_share for tree in self.trees.values()) / len(
            self.trees
        )
        return evaluated.select(
            *records.columns,
            probability.alias("attack_probability"),
            lit(baseline).alias("baseline"),
            *(
                effect.alias(f"{name}_effect")
                for name, effect in zip(MODEL_FEATURES, effects)
            ),
        )

    def count_arrivals(
        self, labelled: DataFrame
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Count the normal and attack rows that reach each leaf, keyed by tree and node ID."""
        evaluated, leaf_values = self._walk(labelled, lambda path: path[-1].node)
        leaf_ids = array(*(leaf_value.cast("int") for leaf_value in leaf_values))
        counts_df = (
            evaluated.select("label", posexplode(leaf_ids).alias("place", "node"))
            .groupBy("place", "node")
            .agg(count_if(col("label") == 0), count_if(col("label") == 1))
        )
        tree_ids = list(self.trees)
        leaf_counts = {
            (node.tree, node.node): (0, 0) for node in self.nodes if node.is_leaf
        }
        for tree_index, node_id, normals, attacks in counts_df.collect():
            leaf_counts[tree_ids[tree_index], node_id] = normals, attacks
        return leaf_counts

    def reweighted(
        self, leaf_counts: dict[tuple[int, int], tuple[int, int]]
    ) -> "SavedForest":
        """Return a copy with ``leaf_counts`` added to the weights of leaves and their ancestors."""
        nodes = []

        def update_weights(node: Node) -> tuple[int, int]:
            if node.is_leaf:
                normals, attacks = leaf_counts[node.tree, node.node]
            else:
                tree = self.trees[node.tree]
                left = update_weights(tree[node.left_child])
                right = update_weights(tree[node.right_child])
                normals = left[0] + right[0]
                attacks = left[1] + right[1]
            nodes.append(
                node._replace(
                    normal_weight=node.normal_weight + normals,
                    attack_weight=node.attack_weight + attacks,
                )
            )
            return normals, attacks

        for tree in self.trees.values():
            update_weights(tree[0])
        return SavedForest(nodes)

    def _walk(
        self, records: DataFrame, leaf_value_fn: LeafValueFn
    ) -> tuple[DataFrame, list[Column]]:
        """Drop incomplete records and evaluate every tree, adding one output column per tree."""
        inputs = {
            # Non-nullable inputs halve the size of the generated code.
            f"_x{index}": coalesce(col(name).cast("double"), lit(0.0))
            for index, name in enumerate(MODEL_FEATURES)
        }
        evaluated = evaluate_once(drop_incomplete(records), **inputs)
        output_names = [f"_tree{index}" for index in range(len(self.trees))]
        subtrees = (
            subtree
            for name, tree in zip(output_names, self.trees.values())
            for subtree in compile_subtrees(tree, name, list(inputs), leaf_value_fn)
        )
        for group in _group_subtrees_for_codegen(subtrees):
            evaluated = evaluate_once(
                evaluated, **{subtree.name: expr(subtree.sql) for subtree in group}
            )
        return evaluated, [col(name) for name in output_names]


def _group_subtrees_for_codegen(subtrees: Iterable[Subtree]) -> Iterator[list[Subtree]]:
    """Group subtrees so each group fits one generated method and depends only on earlier groups."""
    group: list[Subtree] = []
    for subtree in subtrees:
        exceeds_limit = (
            sum(member.nodes for member in [*group, subtree]) > MAX_NODES_PER_METHOD
        )
        if group and (
            exceeds_limit or any(member.name in subtree.below for member in group)
        ):
            yield group
            group = []
        group.append(subtree)
    yield group


class FittedForest(FittedDetector):
    """An MLlib pipeline that assembles the three model features and applies a random forest.

    It is saved as a standard pipeline but loaded as a :class:`SavedForest`, which scores without
    assembling a vector for every row and supports explanations and leaf weight updates.
    """

    FOLDER = "forest"

    def predict_assembled(self, records: DataFrame, output_column: str) -> DataFrame:
        """Add only the prediction, as ``output_column``, to rows that have a feature vector."""
        forest = self.pipeline.stages[-1]
        params = {
            forest.predictionCol: output_column,
            forest.rawPredictionCol: "",
            forest.probabilityCol: "",
        }
        return forest.transform(records, params)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> SavedForest:
        last_stage = StoragePath(spark, f"{folder}/stages").child_names()[-1]
        mllib_nodes = spark.read.schema(_MLLIB_NODES_SCHEMA).parquet(
            f"{folder}/stages/{last_stage}/data"
        )
        nodes = mllib_nodes.select("treeID", "nodeData.*").select(
            col("treeID").alias("tree"),
            col("id").alias("node"),
            col("split.featureIndex").alias("feature"),
            zeroifnull(get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
            col("leftChild").alias("left_child"),
            col("rightChild").alias("right_child"),
            get("impurityStats", 0).alias("normal_weight"),
            get("impurityStats", 1).alias("attack_weight"),
        )
        # With very few examples, a tree's bootstrap sample may be empty. MLlib gives it no vote.
        has_weight = col("normal_weight") + col("attack_weight") > 0
        return SavedForest.from_table(nodes.where(has_weight), folder)
