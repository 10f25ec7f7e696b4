"""Tests for random forest scoring and model persistence."""

import shutil

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.tables import make_df
from wirewatch.models import training, trees
from wirewatch.models.forest import SavedForest
from wirewatch.models.portable import publish_forest
from wirewatch.models.registry import load_model, save_model
from wirewatch.models.trees import Node
from wirewatch.operators import dashboard
from wirewatch.plans import inputs
from wirewatch.plans.detection.jobs import (
    explain_blocked_connections,
    score_connection_records,
)
from wirewatch.plans.training.jobs import refresh_forest_leaves
from wirewatch.schemas import MODEL_FEATURES
from wirewatch.sources.tables import read_table

# A decision stump on src_bytes and a single-leaf tree. Tree IDs are non-zero and non-consecutive.
FOREST = SavedForest(
    [
        Node(3, 0, 1, 100.0, 7, 2, 4.0, 4.0),
        Node(3, 7, -1, 0.0, -1, -1, 3.0, 1.0),
        Node(3, 2, -1, 0.0, -1, -1, 0.0, 4.0),
        Node(8, 0, -1, 0.0, -1, -1, 1.0, 3.0),
    ]
)


def connections(spark, *src_bytes):
    rows = ({"duration": 0, "src_bytes": size, "dst_bytes": 0} for size in src_bytes)
    return make_df(spark, "connection_records", rows).select(*MODEL_FEATURES)


def test_value_at_threshold_takes_left_branch_and_tie_predicts_normal(spark):
    scored_df = FOREST.score(connections(spark, 100, 101, None))
    expected = [(100, 0.5, 0.0), (101, 0.875, 1.0)]
    assert (
        to_sorted_tuples(scored_df, "src_bytes", "attack_probability", "prediction")
        == expected
    )


def test_only_split_features_have_nonzero_contributions(spark):
    contributions_df = FOREST.explain(connections(spark, 101)).drop(*MODEL_FEATURES)
    assert to_sorted_tuples(contributions_df) == [(0.875, 0.625, 0.0, 0.25, 0.0)]


def test_deep_tree_is_scored_without_python_udfs(spark, capsys):
    def build_tree(node_id: int, low: int, high: int) -> list[Node]:
        if low == high:
            return [Node(0, node_id, -1, 0.0, -1, -1, 256.0 - low, float(low))]
        middle = (low + high) // 2
        left = 2 * node_id + 1
        right = 2 * node_id + 2
        descendants = build_tree(left, low, middle) + build_tree(
            right, middle + 1, high
        )
        return [Node(0, node_id, 1, float(middle), left, right, 1.0, 1.0), *descendants]

    scored_df = SavedForest(build_tree(0, 0, 255)).score(
        connections(spark, *range(256))
    )
    expected = [(size, size / 256) for size in range(256)]
    assert to_sorted_tuples(scored_df, "src_bytes", "attack_probability") == expected
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_save_model_overwrites_atomically(spark, tmp_path):
    class FailingForest(SavedForest):
        def write(self, spark, folder):
            super().write(spark, folder)
            raise InterruptedError

    path = str(tmp_path)
    leaf_nodes = FOREST.nodes[-1:]
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    save_model(spark, SavedForest(leaf_nodes), path)
    save_model(spark, FOREST, path)
    with pytest.raises(InterruptedError):
        save_model(spark, FailingForest(leaf_nodes), path)
    assert load_model(spark, path).nodes == FOREST.nodes


def test_unknown_forest_raises_lookup_error(spark, small_dir):
    with pytest.raises(LookupError, match="retired"):
        inputs.forest(spark, small_dir, "retired")


def test_reloaded_forest_matches_fitted_forest_scores(spark, odd_dir, tmp_path):
    fitted = training.fit_forest(inputs.read_examples(spark, odd_dir))
    save_model(spark, fitted, f"{tmp_path}/ours")
    fitted.pipeline.save(f"{tmp_path}/plain")
    df = inputs.records(spark, odd_dir).select("record_id", *MODEL_FEATURES)
    for model_dir in ("ours", "plain"):
        reloaded = load_model(spark, f"{tmp_path}/{model_dir}")
        assert_same_rows(
            reloaded.judge(df, "m"), fitted.judge(df, "m"), tolerance=1e-12
        )


def test_newly_fitted_model_scores_after_dashboard_refresh(spark, small_dir):
    # A fitted model serializes its session into tasks, which a batch Observation would break.
    dashboard.build_snapshot(read_table(spark, small_dir, "stored_predictions"))
    train_df = inputs.read_examples(spark, small_dir)
    assert (
        len(training.fit_forest(train_df).score(train_df).collect()) == train_df.count()
    )


@pytest.mark.parametrize("label", [0, 1])
def test_forest_fits_on_two_examples_of_single_class(spark, tmp_path, label):
    train_df = connections(spark, 1, 2).withColumn("label", lit(label))
    save_model(spark, training.fit_forest(train_df), str(tmp_path))
    scored_df = load_model(spark, str(tmp_path)).score(connections(spark, 5))
    assert to_sorted_tuples(scored_df, "attack_probability") == [(label,)]


def test_leaf_refresh_saves_reported_probabilities(spark, small_dir, tmp_path):
    report_df = refresh_forest_leaves(spark, small_dir, str(tmp_path))
    model = load_model(spark, f"{tmp_path}/model")
    leaves = [
        (node.tree, node.node, node.attack_share)
        for node in model.nodes
        if node.is_leaf
    ]
    assert to_sorted_tuples(report_df, "tree", "node", "new_share") == leaves


def test_published_forest_overwrites_previous_and_loads_from_copy(spark, tmp_path):
    publish_forest(spark, SavedForest(FOREST.nodes[-1:]), f"{tmp_path}/served")
    publish_forest(spark, FOREST, f"{tmp_path}/served")
    copy_path = shutil.copytree(tmp_path / "served", tmp_path / "elsewhere")
    rows = (
        PipelineModel.load(str(copy_path))
        .transform(connections(spark, 100, 101))
        .collect()
    )
    predictions = sorted(
        (row.src_bytes, row.probability[1], row.prediction) for row in rows
    )
    assert predictions == [(100, 0.5, 0.0), (101, 0.875, 1.0)]
