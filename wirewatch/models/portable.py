"""Export of a forest as a standard MLlib pipeline that can be loaded without this library."""

import json
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from wirewatch.models.forest import SavedForest
from wirewatch.models.training import build_feature_assembler
from wirewatch.models.trees import Node, Tree
from wirewatch.schemas import MODEL_FEATURES
from wirewatch.sources.files import StoragePath
from wirewatch.sources.tables import create_local_dataframe

# Schemas of the two tables in which MLlib saves a forest.
_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int
        >
    >
"""


def publish_forest(spark: SparkSession, forest: SavedForest, path: str) -> None:
    """Save the feature assembler and forest so that ``PipelineModel.load(path)`` can load them.

    The stages are written to new folders before the single-line pipeline metadata is rewritten to
    reference them. Until then the previous model loads; afterwards its folders are never read.
    """
    assembler = build_feature_assembler()
    forest_uid = _generate_uid("RandomForestClassifier")
    assembler.write().session(spark).save(f"{path}/stages/0_{assembler.uid}")
    _write_forest(spark, forest, forest_uid, f"{path}/stages/1_{forest_uid}")

    params = {"stageUids": [assembler.uid, forest_uid]}
    metadata = _metadata(spark, "PipelineModel", _generate_uid("PipelineModel"), params)
    existing_files = StoragePath(spark, f"{path}/metadata/part-*").matches()
    metadata_path = (
        existing_files[0] if existing_files else f"{path}/metadata/part-00000"
    )
    StoragePath(spark, metadata_path).write_text(metadata, replace=True)


def _generate_uid(kind: str) -> str:
    return f"{kind}_{uuid.uuid4().hex[:12]}"


def _metadata(
    spark: SparkSession, kind: str, uid: str, params: dict, **extra_metadata: int
) -> str:
    header = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": uid,
        "sparkVersion": spark.version,
    }
    param_maps = {"paramMap": params, "defaultParamMap": {}}
    return json.dumps(
        {**header, "timestamp": int(time.time() * 1000), **param_maps, **extra_metadata}
    )


def _write_forest(
    spark: SparkSession, forest: SavedForest, uid: str, folder: str
) -> None:
    trees = list(forest.trees.values())
    params = {"impurity": "gini"}
    extra_metadata = {
        "numFeatures": len(MODEL_FEATURES),
        "numClasses": 2,
        "numTrees": len(trees),
    }
    class_name = "classification.RandomForestClassificationModel"
    metadata = _metadata(
        spark, class_name, uid, params | {"numTrees": len(trees)}, **extra_metadata
    )
    StoragePath(spark, f"{folder}/metadata/part-00000").write_text(metadata)

    class_name = "classification.DecisionTreeClassificationModel"
    metadata = _metadata(
        spark, class_name, _generate_uid("DecisionTreeClassifier"), params
    )
    tree_rows = ((tree_id, metadata, 1.0) for tree_id in range(len(trees)))
    create_local_dataframe(spark, tree_rows, _TREES_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/treesMetadata"
    )
    nodes = (
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _node_rows(tree)
    )
    create_local_dataframe(spark, nodes, _NODES_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/data"
    )


def _node_rows(tree: Tree) -> Iterator[tuple]:
    """Yield a ``nodeData`` row per node, numbered from 0 in preorder as MLlib expects."""
    nodes = list(_preorder(tree, tree[0]))
    preorder_ids = {node.node: index for index, node in enumerate(nodes)}
    for index, node in enumerate(nodes):
        weights = [node.normal_weight, node.attack_weight]
        common_fields = (
            index,
            float(node.attack_share > 0.5),
            _gini(node),
            weights,
            round(sum(weights)),
        )
        if node.is_leaf:
            yield *common_fields, -1.0, -1, -1, (-1, [], -1)
            continue
        children = tree[node.left_child], tree[node.right_child]
        weighted_impurity = sum(
            _gini(child) * (child.normal_weight + child.attack_weight)
            for child in children
        )
        gain = max(_gini(node) - weighted_impurity / sum(weights), 0.0)
        split = (node.feature, [node.threshold], -1)
        yield *common_fields, gain, *(
            preorder_ids[child.node] for child in children
        ), split


def _preorder(tree: Tree, node: Node) -> Iterator[Node]:
    yield node
    if not node.is_leaf:
        yield from _preorder(tree, tree[node.left_child])
        yield from _preorder(tree, tree[node.right_child])


def _gini(node: Node) -> float:
    return 2 * node.attack_share * (1 - node.attack_share)
