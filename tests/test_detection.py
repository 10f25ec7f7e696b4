"""Tests for the streaming detection pipeline: sinks, lifecycle and monitoring."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import by_hand
from tests.support.compare import to_dicts, to_sorted_tuples
from tests.support.tables import (
    START,
    message_bytes,
    prediction,
    read_rows,
    write_table,
)
from wirewatch.models.forest import SavedForest
from wirewatch.models.trees import Node
from wirewatch.plans.detection import jobs
from wirewatch.schemas import MODEL_FEATURES, TRAFFIC_TYPES
from wirewatch.sources.tables import stream_table
from wirewatch.sources.topics import FolderTopic
from wirewatch.streaming.detection import DetectionPipeline
from wirewatch.streaming.job import ChainedJob, Job
from wirewatch.streaming.latency import LatencyMonitor

# Predicts an attack when src_bytes > 100.
FOREST = SavedForest(
    [
        Node(0, 0, 1, 100.0, 1, 2, 1.0, 1.0),
        Node(0, 1, -1, 0.0, -1, -1, 1.0, 0.0),
        Node(0, 2, -1, 0.0, -1, -1, 0.0, 1.0),
    ]
)


def send_messages(data_dir, *payloads: bytes) -> None:
    write_table(
        data_dir, "traffic_messages", [{"sent_at": START, "value": p} for p in payloads]
    )


def test_live_detection_stores_scorable_messages_and_quarantines_attacks(
    spark, sample_dir
):
    rows = to_dicts(jobs.detect_intrusions_live(spark, sample_dir))
    columns = ("message_id", *TRAFFIC_TYPES)
    messages = by_hand.scorable(read_rows(sample_dir, "traffic_messages"))
    assert to_sorted_tuples(rows, *columns) == to_sorted_tuples(messages, *columns)
    assert all(
        r["quarantined"] == r["prediction"] == (r["attack_probability"] > 0.5)
        for r in rows
    )
    assert {row["live_accuracy"] for row in rows} == {by_hand.accuracy(rows)}
    assert by_hand.accuracy(rows) >= 0.7


def test_end_to_end_counters_are_consistent(spark, sample_dir):
    (stats,) = jobs.capture_to_dashboard(spark, sample_dir).collect()
    lines = read_rows(sample_dir, "capture_lines")
    sent = [
        message for row in lines if (message := by_hand.expected_message(row["line"]))
    ]
    scanned = [
        m
        for m in sent
        if all(-(2**31) <= m.get(n, 2**31) < 2**31 for n in MODEL_FEATURES)
    ]
    assert stats[:4] == (
        len(lines),
        len(sent),
        len(scanned),
        sum(m["label"] for m in scanned),
    )
    assert (
        stats.quarantined == stats.blocked_threats and stats.status == "attack_detected"
    )
    misclassified = (
        stats.labelled_attacks + stats.blocked_threats - 2 * stats.attacks_blocked
    )
    assert 0.7 <= stats.live_accuracy == pytest.approx(1 - misclassified / len(scanned))


def test_simulated_stop_leaves_unprocessed_messages(spark, small_dir, monkeypatch):
    original_drain = Job.drain
    counts_before_drain = []

    def count_and_drain(job: Job):
        counts_before_drain.append(job.result().count())
        return original_drain(job)

    monkeypatch.setattr(Job, "drain", count_and_drain)
    final_count = jobs.resume_detection_after_stop(spark, small_dir).count()
    assert 0 < counts_before_drain[-1] < final_count


def test_stop_and_resume_decodes_each_message_once(spark, small_dir, monkeypatch):
    original_stop, runs = Job.stop, []

    def stop_and_count(job: Job):
        original_stop(job)
        progress = {name: query.recentProgress for name, query in job.queries.items()}
        runs.append(
            {
                name: sum(b.numInputRows for b in batches)
                for name, batches in progress.items()
            }
        )

    monkeypatch.setattr(Job, "stop", stop_and_count)
    num_attacks = (
        jobs.resume_detection_after_stop(spark, small_dir)
        .where("prediction = 1")
        .count()
    )
    _, first_run, second_run = runs
    num_messages = len(read_rows(small_dir, "traffic_messages"))
    assert first_run["predictions"] + second_run["predictions"] == num_messages
    assert first_run["quarantine"] + second_run["quarantine"] == num_attacks
    assert 0 < first_run["quarantine"] < num_attacks


def test_chained_quarantine_writes_each_committed_attack_exactly_once(spark, tmp_path):
    def run_pipeline(
        *payloads: bytes | None, chained: bool = True
    ) -> list[list[tuple]]:
        if payloads:
            send_messages(tmp_path, *payloads)
        messages_df = stream_table(spark, str(tmp_path), "traffic_messages")
        pipeline = DetectionPipeline(
            messages_df, FOREST, f"{tmp_path}/chained_{chained}", chained=chained
        )
        pipeline.job(report=False).start(interval="100000 days").stop()
        pipeline.job(report=False).drain()
        tables = pipeline.predictions(), pipeline.quarantine()
        return [to_sorted_tuples(df.drop("timestamp")) for df in tables]

    # Synthetic messages: malformed payloads, and duplicates with no ID.
    attack = message_bytes(src_bytes=500)
    assert run_pipeline(None, b"", b"{") == [[], []]
    assert list(map(len, run_pipeline(message_bytes()))) == [1, 0]
    assert list(map(len, run_pipeline(attack, attack))) == [3, 2]

    # Simulate an orphan file left by a crash, which is absent from the commit log.
    committed_file = next(
        tmp_path.glob("chained_True/predictions/*/verdict=1/*.parquet")
    )
    committed_file.with_name("part-uncommitted.parquet").write_bytes(
        committed_file.read_bytes()
    )
    tables = run_pipeline(attack, message_bytes())
    assert list(map(len, tables)) == [5, 3]
    assert tables == run_pipeline() == run_pipeline(chained=False)


@pytest.mark.parametrize(
    "run", [ChainedJob.drain, ChainedJob.start], ids=["drain", "start"]
)
def test_sink_failure_stops_chained_job(spark, small_dir, tmp_path, run):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    df = stream_table(spark, small_dir, "quarantine_log")
    healthy = df.writeStream.format("noop")
    failing = df.writeStream.foreachBatch(fail_batch)
    job = ChainedJob(
        spark, str(tmp_path), {"failing": failing, "sound": healthy}, lambda: None
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        run(job)
    assert list(job.queries) == ["failing"] and spark.streams.active == []


def test_chained_job_applies_settings_until_stopped(spark, small_dir, tmp_path):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    writers = {
        "sound": stream_table(spark, small_dir, "quarantine_log").writeStream.format(
            "noop"
        )
    }
    with ChainedJob(
        spark, str(tmp_path), writers, lambda: None, settings={key: "8"}
    ).start():
        assert spark.conf.get(key) == "8"
    assert spark.conf.get(key, None) is None


def test_running_pipeline_prints_each_batch_without_truncation(spark, tmp_path, capsys):
    protocol = "a_protocol_name_that_is_too_long_for_a_truncated_table"
    send_messages(
        tmp_path, message_bytes(), message_bytes(src_bytes=500, protocol_type=protocol)
    )
    messages_df = stream_table(spark, str(tmp_path), "traffic_messages")
    pipeline = DetectionPipeline(messages_df, FOREST, f"{tmp_path}/output")
    stdout_chunks = []

    def wait_for_output(text: str) -> None:
        deadline = time.monotonic() + 120
        while text not in "".join(stdout_chunks):
            assert time.monotonic() < deadline, "".join(stdout_chunks)
            time.sleep(0.1)
            stdout_chunks.append(capsys.readouterr().out)

    with pipeline.job().start():
        wait_for_output(protocol)
        wait_for_output("|2     |1      |0.5 ")
        send_messages(tmp_path, message_bytes(), message_bytes(), b"")
        wait_for_output("|4     |3      |0.75 ")

    # Restarting without new messages is a no-op.
    stored_df = pipeline.job().drain()
    assert (
        stored_df.count() == 4 and stored_df.select("timestamp").distinct().count() == 2
    )
    attacks_df = stored_df.where("prediction = 1")
    assert pipeline.quarantine().columns == attacks_df.columns
    # Each sink records its own processing timestamp.
    quarantined_df = pipeline.quarantine().drop("timestamp")
    assert to_sorted_tuples(quarantined_df) == to_sorted_tuples(
        attacks_df.drop("timestamp")
    )
    assert to_sorted_tuples(pipeline.accuracy()) == [(4, 3, 0.75)]


def test_all_alerts_are_stored_regardless_of_display_limit(spark, tmp_path, capsys):
    send_messages(tmp_path, *(message_bytes(src_bytes=size) for size in range(1, 251)))
    messages_df = stream_table(spark, str(tmp_path), "traffic_messages")
    pipeline = DetectionPipeline(messages_df, FOREST, f"{tmp_path}/output")
    pipeline.job(shown=120).drain()
    assert capsys.readouterr().out.count("|tcp ") == 120
    assert to_sorted_tuples(pipeline.alerts.read(), "src_bytes") == list(
        zip(range(101, 251))
    )


def test_all_queries_read_topic_and_respect_trigger_interval(spark, tmp_path):
    send_messages(tmp_path, message_bytes(src_bytes=500))
    messages_df = stream_table(spark, str(tmp_path), "traffic_messages")
    job = DetectionPipeline(messages_df, FOREST, f"{tmp_path}/output").job()
    with job.start(interval="100000 days"):
        queries = job.queries.values()
        while any(query.isActive and not query.lastProgress for query in queries):
            time.sleep(0.1)
        send_messages(tmp_path, message_bytes(src_bytes=600))
        time.sleep(1)
        for query in queries:
            assert (
                query.lastProgress.batchId == 0 and not query.status["isTriggerActive"]
            )
            assert "traffic_messages" in query.lastProgress.sources[0].description


def test_latency_is_measured_from_topic_arrival_time(spark, tmp_path):
    now = int(time.time())
    topic = FolderTopic(f"{tmp_path}/traffic_messages.parquet")
    for age in (500, 30):
        send_messages(tmp_path, message_bytes(src_bytes=500))
        os.utime(
            max(Path(topic.path).iterdir(), key=os.path.getmtime),
            (now - age, now - age),
        )
    job = DetectionPipeline(
        topic.subscribe(spark, "", "earliest"), FOREST, f"{tmp_path}/out"
    ).job(False)
    monitor = LatencyMonitor(job)
    job.drain(watch=monitor.poll)
    (row,) = to_dicts(monitor.reports.read())
    elapsed_ms = round(1000 * (row["committed_at"].timestamp() - now))
    assert 0 < elapsed_ms < 1000 * (time.time() - now) and row["behind"]
    assert (row["min_wait_ms"], row["max_wait_ms"]) == (
        30_000 + elapsed_ms,
        500_000 + elapsed_ms,
    )


@pytest.mark.parametrize(
    "run", [Job.drain, lambda job: job.start().wait()], ids=["drain", "wait"]
)
def test_sink_failure_stops_job(spark, small_dir, tmp_path, run):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    df = stream_table(spark, small_dir, "quarantine_log")
    healthy = df.writeStream.format("noop")
    failing = df.writeStream.foreachBatch(fail_batch)
    job = Job(
        spark, str(tmp_path), {"sound": healthy, "failing": failing}, lambda: None
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        run(job)
    assert spark.streams.active == []


@pytest.mark.parametrize(
    "longest_wait, behind", [(timedelta(0), True), (timedelta(days=1), False)]
)
def test_latency_report_covers_every_attack(
    spark, small_dir, caplog, longest_wait, behind
):
    start = time.time()
    rows = to_dicts(jobs.stream_detection_latency(spark, small_dir, 2, longest_wait))
    num_attacks = jobs.explain_blocked_connections(spark, small_dir).count()
    assert sum(row["attacks"] for row in rows) == num_attacks
    for row in rows:
        latencies = [row[f"{stat}_wait_ms"] for stat in ("min", "median", "p95", "max")]
        assert (
            0 < latencies[0]
            and latencies == sorted(latencies)
            and latencies[-1] < 1000 * (time.time() - start)
        )
        assert row["behind"] == behind
    assert ("The detector is behind" in caplog.text) == behind
