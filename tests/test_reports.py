"""Tests for report jobs on small inputs with manually calculated expected results."""

import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.tables import START, at, message_bytes, prediction, write_table
from wirewatch.plans.catalog import all_jobs


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        job_name: str, table_name: str, rows: list[dict], *columns: str
    ) -> list[tuple]:
        write_table(tmp_path, table_name, rows)
        return to_sorted_tuples(all_jobs()[job_name](spark, str(tmp_path)), *columns)

    return run_report


def test_replay_is_detected_when_duplicate_counts_share_common_divisor(report):
    counts_by_batch = [(4, 6), (2, 3), (6,), (9, 6, 15)]
    rows = [
        prediction(timestamp=at(seconds=batch_id), src_bytes=size)
        for batch_id, counts in enumerate(counts_by_batch)
        for size, copies in enumerate(counts)
        for _ in range(copies)
    ]
    expected = [(START, 2, 10, 5), (at(seconds=3), 3, 30, 20)]
    assert report("find_replayed_batches", "stored_predictions", rows) == expected


def test_retries_are_identified_by_sensor_timestamp_and_payload(report):
    messages = [(1, 0, 5)] * 3 + [(1, 1, 5), (1, 0, 6), (2, 0, 5)]
    rows = [
        {
            "sensor_id": sensor,
            "sent_at": at(seconds=time),
            "value": message_bytes(src_bytes=size),
        }
        for sensor, time, size in messages
    ]
    expected = [(1, 5, 2, 3, 0.4), (2, 1, 0, 1, 0.0)]
    assert report("message_retries_by_sensor", "traffic_messages", rows) == expected


def test_override_rules_require_label_agreement_and_minimum_gain(report):
    cases = [
        (1, 0.2, 1, 9),
        (1, 0.2, 0, 1),
        (2, 0.8, 0, 3),
        (3, 0.8, 0, 2),
        (4, 0.2, 1, 8),
    ]
    rows = [
        prediction(score, src_bytes=size, label=label)
        for size, score, label, copies in [*cases, (4, 0.2, 0, 2)]
        for _ in range(copies)
    ]
    columns = ("src_bytes", "action", "connections", "fixed", "broken")
    rules = report("suggest_override_rules", "stored_predictions", rows, *columns)
    assert rules == [(1, "block", 10, 9, 1), (2, "allow", 3, 3, 0)]


def test_time_to_first_block_is_computed_per_burst(report):
    attacks = [(0, 0.2), (60, 0.2), (90, 0.9), (100, 0.9), (401, 0.2)]
    rows = [prediction(score, timestamp=at(seconds=time)) for time, score in attacks]
    rows.append(prediction(label=0, timestamp=at(seconds=10)))
    columns = ("first_time", "attacks", "blocked", "unblocked_ms")
    bursts = report("time_to_first_block", "stored_predictions", rows, *columns)
    assert bursts == [(START, 4, 2, 90_000), (at(seconds=401), 1, 0, None)]


def test_only_sensors_with_high_false_positive_rate_are_noisy(report):
    rows = [
        prediction(0.9 if index < false_positives else 0.1, sensor_id=sensor, label=0)
        for sensor, num_normal, false_positives in [
            (1, 1000, 100),
            (2, 100, 50),
            (3, 4, 1),
        ]
        for index in range(num_normal)
    ]
    sensors = report(
        "find_noisy_sensors", "stored_predictions", rows, "sensor_id", "noisy"
    )
    assert sensors == [(1, False), (2, True), (3, False)]


def test_discriminative_feature_resolves_label_conflict(report):
    base_row = {
        "dataset": "train",
        "duration": 0,
        "src_bytes": 1,
        "dst_bytes": 2,
        "flag": "SF",
    }
    service_labels = [("http", "normal")] * 3 + [("ftp", "worm")]
    rows = [
        base_row | {"service": service, "label_name": name}
        for service, name in service_labels
    ]
    columns = ("added_feature", "best_accuracy")
    bounds = report("measure_label_conflicts", "connection_records", rows, *columns)
    assert bounds == [
        (None, 0.75),
        ("flag", 0.75),
        ("protocol_type", 0.75),
        ("service", 1.0),
    ]
