"""End-to-end CLI tests that follow typical operator workflows on local files."""

import re
import shlex
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from tests.support.tables import record_line
from wirewatch.cli import build_parser
from wirewatch.plans.catalog import all_jobs


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command and returns its stdout without table padding."""

    def run_command(command_line: str) -> str:
        args = build_parser().parse_args(shlex.split(command_line))
        args.run(spark, args)
        return re.sub(r" *\| *", "|", capsys.readouterr().out)

    return run_command


@pytest.fixture
def home(tmp_path):
    """Return a directory of training and capture files in which large transfers are attacks."""
    normal = record_line(src_bytes=10)
    attack = record_line(src_bytes=9000, label_name="flood")
    (tmp_path / "train.txt").write_text("\n".join([normal, attack] * 30))
    (tmp_path / "live.txt").write_text("\n".join([normal, attack, normal, "short"]))
    return tmp_path


def test_publish_train_detect_and_inspect(run, home):
    output_dir = shlex.quote(f"{home}/my output")
    assert "|waiting|0|0|" in run(f"dashboard --store {output_dir}")

    run(f"publish --capture {home}/live.txt --transport {home}/broker")
    run(f"train --training {home}/train.txt --model {home}/model")
    detect_command = (
        f"detect --transport {home}/broker --output {output_dir} --model {home}/model"
    )
    stdout = run(f"{detect_command} --start earliest --drain")
    assert "Alerts, batch 0: 1 rows" in stdout and "|3|3|1.0|" in stdout

    for option in ("", "--committed", "--max-files 30"):
        dashboard = run(f"dashboard --store {output_dir} {option}")
        assert "|attack_detected|3|1|" in dashboard and "|tcp|9000|0|1.0|" in dashboard
        assert "|Protocol|Source Bytes|Dest Bytes|Status (1=Blocked)|" in dashboard

    health_report = run(f"check --store {output_dir}")
    assert "uncommitted" not in health_report and "missing" not in health_report
    assert "|3|1|9020|0|" in run(
        f"compact --store {output_dir} --output {home}/compacted"
    )
    assert run(f"show --table {home}/compacted").count("|tcp|") == 3
    assert "|3|3|1.0|" in run(f"show --table {output_dir}/accuracy")
    assert "|1|3|" in run(f"migrate --store {output_dir} --output {home}/moved")
    run(f"export --model {home}/model --output {home}/published")
    assert PipelineModel.load(f"{home}/published").stages[-1].getNumTrees == 10


def test_system_command_runs_end_to_end(run, home):
    input_args = f"--training {home}/train.txt --capture {home}/live.txt"
    stdout = run(f"system {input_args} --transport {home}/broker --output {home}/out")
    assert "lines_read|4" in stdout and "quarantined|1" in stdout


def test_taps_and_monitors_run_alongside_detector(run, home):
    # The malformed record is synthetic test data.
    attack = record_line(src_bytes=9000)
    malformed = record_line(src_bytes="abc")
    (home / "live.txt").write_text(f"7,{attack}\n7,{attack}\n8,{malformed}")
    topic_args = f"--transport {home}/broker --tags sensor_id"
    run(
        f"system --training {home}/train.txt --capture {home}/live.txt {topic_args} --output {home}/out"
    )

    dead_letters = run(
        f"tap dead-letters {topic_args} --output {home}/letters --start earliest --drain"
    )
    assert dead_letters.count("|missing_feature|") == 1
    bursts = run(f"monitor bursts --store {home}/out --output {home}/bursts --drain")
    assert re.search(r"\|7\|.*\|2\|18000\|", bursts)
    counters = run(
        f"monitor counters --store {home}/out --output {home}/counters --drain"
    )
    assert re.search(r"\|7\|[^|]*\|2\|2\|0\|", counters)

    assert run(f"show --table {home}/counters/counters") == counters
    assert run(f"show --table {home}/letters/dead_letters") == dead_letters


def test_job_parameters_can_be_overridden(run, small_dir):
    stdout = run(
        f"run stream_swap_forest --tables {small_dir} --set changeover=2020-01-01"
    )
    assert "|candidate|" in stdout and "|current|" not in stdout
    with pytest.raises(SystemExit, match="no parameter colour"):
        run(f"run stream_swap_forest --tables {small_dir} --set colour=red")


def test_run_command_saves_job_result(run, spark, small_dir, tmp_path):
    run(f"run threat_summary --tables {small_dir} --save {tmp_path}/summary")
    assert spark.read.parquet(f"{tmp_path}/summary").first().status == "attack_detected"
    with pytest.raises(SystemExit, match="keeps no tables"):
        run(f"run threat_summary --tables {small_dir} --output {tmp_path}")


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in all_jobs() if f"| `{name}` |" not in job_docs] == []
