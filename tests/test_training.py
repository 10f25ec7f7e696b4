"""Tests for training jobs, using exact solutions where available and held-out data otherwise."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import by_hand
from tests.support.compare import assert_same_rows, to_dicts, to_sorted_tuples
from tests.support.tables import (
    START,
    at,
    make_df,
    message_bytes,
    prediction,
    read_rows,
    write_table,
)
from wirewatch.models import training
from wirewatch.models.all_features import fit_all_features_forest
from wirewatch.models.clusters import cluster_connections
from wirewatch.models.forest import SavedForest
from wirewatch.models.novelty import NoveltyModel
from wirewatch.models.registry import load_model, save_model
from wirewatch.models.rule_tree import fit_decision_tree, with_impurity_sort_key
from wirewatch.models.trees import Node
from wirewatch.operators.records import with_label
from wirewatch.plans import inputs
from wirewatch.plans.steps.jobs import persist_model, train_forest
from wirewatch.plans.threats.jobs import cluster_quarantined_traffic
from wirewatch.plans.training import jobs
from wirewatch.schemas import FEATURES, MODEL_FEATURES
from wirewatch.sources.tables import create_local_dataframe


@pytest.fixture(scope="module")
def records(sample_dir) -> list[dict]:
    return read_rows(sample_dir, "connection_records")


@pytest.fixture(scope="module")
def tested(records) -> dict[int, dict]:
    """Return test records by ID, flagging those whose label name appears in the training set."""
    train_names = {
        row["label_name"] for row in records if row["dataset"] == "train"
    } - {None}
    return {
        row["record_id"]: dict(
            row, label=by_hand.get_label(row), known=row["label_name"] in train_names
        )
        for row in records
        if row["dataset"] == "test"
    }


def assert_predictions_match_probabilities(rows: list[dict]) -> None:
    assert all(0 <= row["attack_probability"] <= 1 for row in rows)
    assert all(row["prediction"] == (row["attack_probability"] > 0.5) for row in rows)


def test_forest_from_csv_scores_every_valid_line(spark, sample_dir):
    lines = read_rows(sample_dir, "training_lines")
    examples = {
        row["line_id"]: parsed
        for row in lines
        if (parsed := by_hand.parse_training_example(row["line"]))
    }
    rows = to_dicts(jobs.train_and_save_forest(spark, sample_dir))
    labels = sorted(
        (line_id, example["label"]) for line_id, example in examples.items()
    )
    assert to_sorted_tuples(rows, "line_id", "label") == labels
    assert_predictions_match_probabilities(rows)
    assert by_hand.accuracy(rows) >= 0.85
    scores = {
        (by_hand.features_of(examples[r["line_id"]]), r["attack_probability"])
        for r in rows
    }
    assert len(scores) == len(dict(scores))


def test_forest_detects_known_attacks_in_held_out_records(spark, sample_dir, tested):
    rows = to_dicts(train_forest(spark, sample_dir))
    assert (
        by_hand.accuracy([row for row in rows if tested[row["record_id"]]["known"]])
        >= 0.8
    )


def test_reloaded_model_returns_same_predictions(spark, small_dir):
    rows = to_dicts(persist_model(spark, small_dir))
    assert rows and all(
        row["fitted_prediction"] == row["reloaded_prediction"] for row in rows
    )


def test_logistic_fit_matches_newtons_method(spark, sample_dir, records):
    def build_design_matrix(rows: list[dict]) -> np.ndarray:
        log_features = np.log1p(
            np.maximum([by_hand.features_of(row) for row in rows], 0)
        )
        return np.column_stack([log_features, np.ones(len(rows))])

    train, test = (
        by_hand.filter_complete_records(records, dataset)
        for dataset in ("train", "test")
    )
    x = build_design_matrix(train)
    y = np.array([row["label"] for row in train])
    weights, penalty = np.zeros(4), np.diag([0.001, 0.001, 0.001, 0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * p * (1 - p) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)

    expected = [
        {
            "record_id": row["record_id"],
            "label": row["label"],
            "attack_probability": float(p),
        }
        for row, p in zip(test, 1 / (1 + np.exp(-build_design_matrix(test) @ weights)))
    ]
    assert_same_rows(
        jobs.fit_logistic_baseline(spark, sample_dir), expected, tolerance=1e-7
    )


def test_logistic_fit_requires_both_classes(spark, small_dir):
    with pytest.raises(ValueError, match="both"):
        training.fit_logistic(inputs.read_examples(spark, small_dir).where("label = 1"))


def build_reference_tree(rows: list[dict], node_id: int = 1) -> list[tuple]:
    """Build a reference decision tree by exhaustive split search, using exact fractions."""

    def impurity(*subsets: list[dict]) -> Fraction:
        counts = [
            (len(subset), sum(row["label"] for row in subset)) for subset in subsets
        ]
        return sum(
            Fraction(attacks * (size - attacks), size) for size, attacks in counts
        )

    def split_rows(feature_index: int, threshold: int) -> tuple[list[dict], list[dict]]:
        name = MODEL_FEATURES[feature_index]
        return [r for r in rows if r[name] <= threshold], [
            r for r in rows if r[name] > threshold
        ]

    splits = [
        (impurity(*split_rows(feature_index, threshold)), feature_index, threshold)
        for feature_index, name in enumerate(MODEL_FEATURES)
        for threshold in sorted({row[name] for row in rows})[:-1]
    ]
    attacks = sum(row["label"] for row in rows)
    counts = (len(rows), attacks, 2 * attacks > len(rows))
    if node_id >= 16 or not splits or min(splits)[0] >= impurity(rows):
        return [(node_id, None, None, *counts)]
    _, feature_index, threshold = min(splits)
    left, right = split_rows(feature_index, threshold)
    descendants = build_reference_tree(left, 2 * node_id) + build_reference_tree(
        right, 2 * node_id + 1
    )
    return sorted(
        [(node_id, MODEL_FEATURES[feature_index], threshold, *counts), *descendants]
    )


def test_rule_tree_matches_exhaustive_split_search(spark, odd_dir):
    examples = by_hand.filter_complete_records(
        read_rows(odd_dir, "connection_records"), "train"
    )
    assert to_sorted_tuples(
        jobs.grow_rule_tree(spark, odd_dir)
    ) == build_reference_tree(examples)


@pytest.mark.parametrize(
    "shapes",
    [
        [],
        [(a, b, 0, a ^ b) for a in (0, 1) for b in (0, 1)],
        [(0, n << 15, n << 15, n % 2) for n in range(-6, 7)],
    ],
    ids=["no records", "no split improves", "ties"],
)
def test_rule_tree_handles_edge_cases(spark, shapes):
    rows = [
        dict(
            zip(MODEL_FEATURES, features),
            label=label,
            label_name="worm" if label else "normal",
        )
        for *features, label in shapes
    ]
    tree = fit_decision_tree(with_label(make_df(spark, "connection_records", rows)))
    assert to_sorted_tuples(tree) == build_reference_tree(rows)


def test_split_ordering_is_exact_beyond_double_precision(spark):
    size, attacks = 10**12, 5 * 10**11
    splits = [(4 * 10**11 + i, 2 * 10**11 + j) for i in (1, 3, 5) for j in (3, 4, 7)]
    schema = "records_so_far long, attacks_so_far long, records_overall long, attacks_overall long"
    candidates = create_local_dataframe(
        spark, [(*split, size, attacks) for split in splits], schema
    )
    ordered = with_impurity_sort_key(candidates).orderBy("impurity").collect()

    def score_split(split: tuple[int, int]) -> Fraction:
        left_size, left_attacks = split
        return Fraction(left_attacks**2, left_size) + Fraction(
            (attacks - left_attacks) ** 2, size - left_size
        )

    assert [tuple(row[:2]) for row in ordered] == sorted(
        splits, key=score_split, reverse=True
    )


def test_cross_validation_saves_most_accurate_model(
    spark, sample_dir, records, tmp_path
):
    rows = to_dicts(jobs.cross_validate_forest(spark, sample_dir, str(tmp_path)))
    assert to_sorted_tuples(rows, "trees", "max_depth") == [
        (10, 5),
        (10, 8),
        (20, 5),
        (20, 8),
    ]
    assert {row["records"] for row in rows} == {
        len(by_hand.filter_complete_records(records, "train"))
    }
    assert all(
        0.8 <= row["accuracy"] == row["correct"] / row["records"] for row in rows
    )
    best = min(rows, key=lambda row: (-row["correct"], row["trees"], row["max_depth"]))
    assert [row for row in rows if row["chosen"]] == [best]
    assert len(load_model(spark, f"{tmp_path}/model").trees) == best["trees"]


def test_all_features_forest_scores_every_record_and_round_trips(
    spark, sample_dir, tested, tmp_path
):
    result = jobs.train_all_feature_forest(spark, sample_dir, str(tmp_path))
    rows = to_dicts(result)
    assert to_sorted_tuples(rows, "record_id", "label") == to_sorted_tuples(
        tested.values(), "record_id", "label"
    )
    assert_predictions_match_probabilities(rows)
    assert (
        by_hand.accuracy([row for row in rows if tested[row["record_id"]]["known"]])
        >= 0.78
    )
    reloaded = load_model(spark, f"{tmp_path}/model")
    rescored_df = reloaded.score(inputs.records(spark, sample_dir, "test"))
    assert_same_rows(rescored_df.select(*result.columns), rows)


def test_boosted_trees_are_drop_in_replacement_for_forest(spark, sample_dir, tmp_path):
    result = jobs.train_boosted_detector(spark, sample_dir, str(tmp_path))
    rows = to_dicts(result)
    messages = by_hand.scorable(read_rows(sample_dir, "traffic_messages"))
    assert to_sorted_tuples(rows, "message_id", "label") == to_sorted_tuples(
        messages, "message_id", "label"
    )
    assert_predictions_match_probabilities(rows)
    assert by_hand.accuracy(rows) >= 0.7
    rescored_df = load_model(spark, f"{tmp_path}/model").score(
        inputs.read_traffic(spark, sample_dir)
    )
    assert_same_rows(rescored_df.select(*result.columns), rows)


def test_attack_name_classifier_is_accurate_on_known_classes(spark, sample_dir, tested):
    rows = to_dicts(jobs.classify_attack_names(spark, sample_dir))
    columns = ("record_id", "label_name", "known")
    assert to_sorted_tuples(rows, *columns) == to_sorted_tuples(
        tested.values(), *columns
    )
    assert all(0 < row["confidence"] <= 1 for row in rows)
    is_correct = [
        row["predicted_name"] == row["label_name"] for row in rows if row["known"]
    ]
    assert np.mean(is_correct) >= 0.75


def test_importance_ranks_all_features(spark, sample_dir):
    rows = sorted(
        to_dicts(jobs.rank_feature_importance(spark, sample_dir)), key=_position
    )
    importances = {row["feature"]: row["importance"] for row in rows}
    assert list(importances) == sorted(
        FEATURES, key=lambda name: (-importances[name], name)
    )
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["num_outbound_cmds"] < 0.01
    )
    assert {row["feature"] for row in rows if row["in_live_model"]} == set(
        MODEL_FEATURES
    )
    assert any(row["in_live_model"] for row in rows[:15])


def _position(row: dict) -> int:
    return row["position"]


def test_attacks_have_higher_novelty_scores_than_normal_records(
    spark, sample_dir, tested
):
    rows = to_dicts(jobs.score_novel_connections(spark, sample_dir))
    assert to_sorted_tuples(rows, "record_id", "label") == to_sorted_tuples(
        tested.values(), "record_id", "label"
    )
    novelty, label, flagged = map(
        np.array, zip(*to_sorted_tuples(rows, "novelty", "label", "flagged"))
    )
    assert (
        np.isfinite(novelty).all() and novelty[flagged].min() > novelty[~flagged].max()
    )
    pairwise_signs = np.sign(
        np.subtract.outer(novelty[label == 1], novelty[label == 0])
    )
    assert (pairwise_signs.mean() + 1) / 2 >= 0.75
    assert flagged[label == 0].mean() < 0.15


@pytest.mark.parametrize("tables", ["small_dir", "sample_dir"])
def test_clusters_have_low_inertia_and_converged_centroids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = to_dicts(cluster_quarantined_traffic(spark, data_dir))
    counts = Counter(map(by_hand.features_of, read_rows(data_dir, "quarantine_log")))
    assert {by_hand.features_of(row): row["connections"] for row in rows} == counts

    points = np.log1p(np.maximum([by_hand.features_of(row) for row in rows], 0))
    weights, clusters = np.array(
        [(row["connections"], row["cluster"]) for row in rows]
    ).T
    assigned_centroids = np.array(
        [[row[f"centre_{name}"] for name in MODEL_FEATURES] for row in rows]
    )
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    for cluster in range(8):
        members = clusters == cluster
        centroid = assigned_centroids[members][0]
        assert (
            np.linalg.norm(np.average(points[members], 0, weights[members]) - centroid)
            <= 0.05
        )
        assert (
            squared_distances <= ((points - centroid) ** 2).sum(axis=1) + 1e-9
        ).all()
    squared_distances_to_mean = ((points - np.average(points, 0, weights)) ** 2).sum(
        axis=1
    )
    assert squared_distances @ weights <= 0.2 * squared_distances_to_mean @ weights


@pytest.mark.parametrize(
    "sizes, expected", [([], []), ([-1, 0, 9, 9], [(-1, 0), (0, 0), (9, 1)])]
)
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, sizes, expected):
    df = make_df(
        spark, "quarantine_log", [prediction(src_bytes=size) for size in sizes]
    )
    assert to_sorted_tuples(cluster_connections(df), "src_bytes", "cluster") == expected


def test_near_identical_points_leave_no_empty_clusters(spark):
    df = make_df(
        spark, "quarantine_log", [prediction(src_bytes=10**6 + n) for n in range(5)]
    )
    assert set(to_sorted_tuples(cluster_connections(df, k=3), "cluster")) == {
        (0,),
        (1,),
        (2,),
    }


def test_challenger_is_promoted_only_if_strictly_better(spark, sample_dir, tmp_path):
    serving_path = f"{tmp_path}/model"
    save_model(
        spark, SavedForest([Node(0, 0, -1, 0.0, -1, -1, 1.0, 0.0)]), serving_path
    )
    rows = to_dicts(jobs.retrain_and_promote(spark, sample_dir, str(tmp_path)))
    messages = by_hand.scorable(read_rows(sample_dir, "traffic_messages"))
    holdout = [
        m
        for m in messages
        if m["sent_at"] >= jobs.HOLDOUT_FROM and m["label"] in (0, 1)
    ]
    assert to_sorted_tuples(rows, "message_id", "label") == to_sorted_tuples(
        holdout, "message_id", "label"
    )
    assert (
        all(row["promoted"] for row in rows)
        and by_hand.accuracy(rows, "new_prediction") >= 0.7
    )
    assert (
        load_model(spark, serving_path).nodes
        == load_model(spark, f"{tmp_path}/challenger").nodes
    )

    # The same data and seed produce an identical forest, so it ties and is not promoted.
    versions = sorted((tmp_path / "model").iterdir())
    rows = to_dicts(jobs.retrain_and_promote(spark, sample_dir, str(tmp_path)))
    assert all(row["new_prediction"] == row["current_prediction"] for row in rows)
    assert not any(row["promoted"] for row in rows)
    assert sorted((tmp_path / "model").iterdir()) == versions


def test_backtest_does_not_leak_test_day_into_training(spark, tmp_path):
    # Large transfers are attacks for two days. The labels then flip, in a much larger set of rows.
    rows = [
        prediction(
            timestamp=at(days=day, hours=23),
            src_bytes=1000 * large,
            label=large ^ flipped,
        )
        for day, flipped, copies in [(0, 0, 20), (1, 0, 10), (5, 1, 200), (6, 1, 5)]
        for large in (0, 1) * copies
    ]
    unlabelled = prediction(timestamp=at(days=3), label=None)
    write_table(tmp_path, "stored_predictions", [*rows, unlabelled])
    days = [(START + timedelta(days=day)).date() for day in (1, 5, 6)]
    expected = [
        (days[0], 40, 20, 10, 20),
        (days[1], 60, 400, 200, 0),
        (days[2], 460, 10, 5, 10),
    ]
    assert (
        to_sorted_tuples(jobs.walk_forward_retraining(spark, str(tmp_path))) == expected
    )


def test_training_jobs_separate_close_feature_values(spark, small_dir, tmp_path):
    samples = [
        {"src_bytes": size, "label": int(size == 1032)} for size in (1022, 1032, 1042)
    ] * 40
    defaults = {"dataset": "train", "duration": 0, "dst_bytes": 0}
    days = [jobs.HOLDOUT_FROM - timedelta(days=1), jobs.HOLDOUT_FROM]
    tables = {
        "connection_records": [
            defaults
            | sample
            | {"record_id": n, "label_name": "worm" if sample["label"] else "normal"}
            for n, sample in enumerate(samples)
        ],
        "traffic_messages": [
            {"sent_at": days[1], "value": message_bytes(**s)} for s in samples
        ],
        "stored_predictions": [
            prediction(timestamp=day, **s) for day in days for s in samples
        ],
        "saved_forests": read_rows(small_dir, "saved_forests"),
    }
    for name, rows in tables.items():
        write_table(tmp_path, name, rows)
    data_dir = str(tmp_path)
    assert (
        to_sorted_tuples(jobs.cross_validate_forest(spark, data_dir), "accuracy")
        == [(1.0,)] * 4
    )
    assert by_hand.accuracy(to_dicts(jobs.train_boosted_detector(spark, data_dir))) == 1
    assert (
        by_hand.accuracy(
            to_dicts(jobs.retrain_and_promote(spark, data_dir)), "new_prediction"
        )
        == 1
    )
    assert jobs.walk_forward_retraining(
        spark, data_dir
    ).first().retrained_correct == len(samples)


def test_models_learn_rare_service_despite_high_cardinality(spark):
    def make_records(*services: str):
        rows = [
            {"service": s, "label_name": "worm" if s == "rare" else "normal"}
            for s in services
        ]
        return with_label(make_df(spark, "connection_records", rows))

    train_df = make_records(
        *[f"service{number}" for number in range(300)] * 9, *["rare"] * 8
    )
    test_df = make_records("rare", "service99", "unseen")
    probabilities = to_sorted_tuples(
        fit_all_features_forest(train_df).score(test_df),
        "service",
        "attack_probability",
    )
    assert probabilities[0][1] > probabilities[1][1]
    novelty_scores = to_sorted_tuples(
        NoveltyModel.fit(train_df).score(test_df), "service", "novelty"
    )
    assert novelty_scores[1][1] < novelty_scores[0][1] < novelty_scores[2][1]


def test_nightly_retraining_meets_accuracy_threshold(spark, sample_dir):
    rows = to_dicts(jobs.walk_forward_retraining(spark, sample_dir))
    assert sum(r["retrained_correct"] for r in rows) >= 0.65 * sum(
        r["test_rows"] for r in rows
    )


def test_forest_trains_on_all_examples_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(training, "EXAMPLES_PER_TASK", 500, raising=False)
    features = "id % 7 AS duration", "id AS src_bytes", "id % 11 AS dst_bytes"
    examples = spark.range(6000, numPartitions=1).selectExpr(
        *features, "int(id > 99) AS label"
    )
    partition_sizes = []
    original_fit = training.RandomForestClassifier._fit

    def record_sizes_and_fit(forest, df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(forest, df)

    monkeypatch.setattr(training.RandomForestClassifier, "_fit", record_sizes_and_fit)
    training.fit_forest(examples)
    assert sum(partition_sizes) == 6000 and max(partition_sizes) <= 500
