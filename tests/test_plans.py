"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from wirewatch.plans.catalog import all_jobs
from wirewatch.session import default_settings


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""

    def explain(job_name: str) -> str:
        with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result_df: DataFrame = all_jobs()[job_name](spark, small_dir)
            result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["score_records", "score_oversized_transfers", "explain_blocked_connections"],
)
def test_messages_are_parsed_once_and_scored_in_scan_stage(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1 and plan.count("RLIKE(") == 1
    assert set(extract_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Generate",
        "Filter",
        "Project",
    }


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("attack_spikes", "EqualTo(prediction,1.0)", "probability"),
        ("score_calibration", "In(label, [0,1])", "features"),
        ("detection_rate_by_attack", "EqualTo(dataset,test)", "service"),
        ("score_connection_records", "IsNotNull(src_bytes)", "service"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    plan = plan_of(name)
    assert pushed in "".join(re.findall("PushedFilters: .*", plan))
    assert unread not in "".join(re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize("name", ["topic_offset_gaps", "message_lateness_by_sensor"])
def test_offset_reports_prune_payload_column(plan_of, name):
    assert "value:binary" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["cross_sensor_campaigns", "accuracy_history", "topic_offset_gaps"]
)
def test_plan_branches_reuse_single_scan(spark, plan_of, name):
    # Disable AQE because an adaptive plan only shows exchange reuse after execution.
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert extract_operators(plan_of(name)).count("Scan") == 1


@pytest.mark.parametrize(
    "name", ["latest_incidents_by_sensor", "top_blocked_signatures"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "passed_traffic_near_incidents",
        "cross_sensor_campaigns",
        "sensor_threat_board",
        "feature_drift_by_day",
        "roc_curve",
        "find_uncommitted_files",
    ],
)
def test_plan_has_no_cartesian_product_or_forced_broadcast(plan_of, name):
    assert not [
        op
        for op in extract_operators(plan_of(name))
        if op.startswith(("Cartesian", "Broadcast"))
    ]
