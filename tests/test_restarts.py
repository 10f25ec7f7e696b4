"""Tests that streaming results are unaffected by out-of-order data and crash recovery."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.tables import (
    make_arrow_table,
    at,
    message_bytes,
    prediction,
    read_rows,
    write_table,
)
from wirewatch.plans import inputs
from wirewatch.plans.catalog import all_jobs
from wirewatch.sources.tables import stream_table
from wirewatch.streaming.routing import score_deduplicated

# Maps each streaming job to its source table.
STREAMING_JOB_SOURCES = {
    "archive_full_messages": "traffic_messages",
    "stream_dead_letters": "traffic_messages",
    "stream_detection": "traffic_messages",
    "stream_drop_retries": "traffic_messages",
    "stream_new_signatures": "traffic_messages",
    "stream_running_accuracy": "traffic_messages",
    "stream_silent_sensors": "traffic_messages",
    "stream_swap_forest": "traffic_messages",
    "stream_upsert_hourly_counters": "traffic_messages",
    "stream_sliding_accuracy": "stored_predictions",
    "stream_attack_bursts": "quarantine_log",
    "stream_throttle_alerts": "quarantine_log",
}


def deliveries(rows: list[dict]) -> list[list[dict]]:
    """Split rows into two batches in event-time order, followed by a random third as late data."""
    random.Random(5).shuffle(rows)
    late, on_time = rows[::3], rows[1::3] + rows[2::3]
    on_time.sort(key=lambda row: row.get("sent_at") or row["timestamp"])
    return [on_time[: len(on_time) // 2], on_time[len(on_time) // 2 :], late]


def crash_before_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after writing the last batch."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def test_replayed_files_are_splittable_across_tasks(spark, tmp_path):
    # Use synthetic random payloads so that compression does not shrink the files.
    rng = random.Random(1)
    messages = [{"sent_at": at(), "value": rng.randbytes(1000)} for _ in range(8000)]
    write_table(tmp_path, "traffic_messages", messages)
    replay_job, topic = inputs.replay(
        spark, str(tmp_path), f"{tmp_path}/output", batches=1
    )
    assert replay_job.drain().count() == len(messages)
    footers = [pq.read_metadata(file) for file in Path(topic.path).glob("*.parquet")]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert max(group.total_byte_size for group in row_groups) < 2 << 20
    assert spark.conf.get("parquet.block.size", None) is None


def test_counter_batch_count_is_bounded_regardless_of_input_layout(
    spark, small_dir, tmp_path
):
    source_dir = tmp_path / "traffic_messages.parquet"
    source_dir.mkdir()
    messages = [
        {"sent_at": at(), "value": message_bytes() + b" " * (2000 + n)}
        for n in range(500)
    ]
    for file_index in range(12):
        arrow_table = make_arrow_table("traffic_messages", messages)
        pq.write_table(
            arrow_table, source_dir / f"{file_index}.parquet", compression="zstd"
        )
        inputs.replay(spark, str(tmp_path), f"{tmp_path}/output", batches=1)[0].drain()
    write_table(tmp_path, "saved_forests", read_rows(small_dir, "saved_forests"))
    job = all_jobs()["stream_upsert_hourly_counters"]
    counters_df = job(spark, str(tmp_path), f"{tmp_path}/output")
    assert sum(row.traffic_scanned for row in counters_df.collect()) == 12 * len(
        messages
    )
    assert (
        3 <= len(list(tmp_path.glob("output/checkpoints/counters/commits/[0-9]*"))) <= 4
    )


def test_restart_succeeds_after_interrupted_first_offset_write(spark, tmp_path):
    offsets_dir = tmp_path / "output/checkpoints/accuracy/offsets"
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.unfinished.tmp").touch()
    write_table(tmp_path, "stored_predictions", [prediction()])
    result_df = all_jobs()["running_accuracy"](
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    assert result_df.first().scored == 1


def test_new_file_with_old_mtime_is_not_skipped(spark, small_dir, tmp_path):
    job = all_jobs()["running_accuracy"]
    output_dir = f"{tmp_path}/output"
    write_table(tmp_path, "stored_predictions", [prediction()])
    job(spark, str(tmp_path), output_dir)
    (source_file,) = tmp_path.glob("stored_predictions.parquet/*")
    os.utime(
        shutil.copy(source_file, source_file.with_name("restored.parquet")), (1e9, 1e9)
    )
    assert job(spark, str(tmp_path), output_dir).first().scored == 2


def test_deduplication_with_watermark_drops_duplicates_and_late_rows(
    spark, small_dir, tmp_path
):
    def send_and_score(*days: int) -> list[tuple]:
        messages = [{"sent_at": at(days=day), "value": message_bytes()} for day in days]
        write_table(tmp_path, "traffic_messages", messages)
        messages_df = stream_table(spark, str(tmp_path), "traffic_messages")
        job = score_deduplicated(
            messages_df, forest, f"{tmp_path}/output", remember_for="2 days"
        )
        return to_sorted_tuples(job.drain(), "sent_at")

    forest = inputs.forest(spark, small_dir)
    assert send_and_score(0, 10, 10) == [(at(days=0),), (at(days=10),)]
    assert send_and_score(0, 1, 9, 10) == [(at(days=0),), (at(days=9),), (at(days=10),)]
