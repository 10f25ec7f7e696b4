"""Tests for message transports. The Kafka connector needs a broker, so it is not exercised."""

import os
from datetime import UTC, datetime

import pytest

from tests.support.compare import to_dicts, to_sorted_tuples
from tests.support.tables import make_df
from wirewatch.plans.ingest.jobs import archive_full_messages
from wirewatch.sources.topics import KafkaTopic, open_topic
from wirewatch.streaming.routing import append_to_table


def messages(spark, *values: bytes):
    rows = [{"sensor_id": len(value) or None, "value": value} for value in values]
    return make_df(spark, "traffic_messages", rows).select("sensor_id", "value")


def test_publish_continues_from_last_partition_offset(spark, tmp_path):
    topic = open_topic(str(tmp_path), tags=("sensor_id",))
    topic.publish(messages(spark, b"a", b"bb").coalesce(1))
    topic.publish(messages(spark, b"").coalesce(1))
    stored = to_sorted_tuples(
        topic.read(spark), "topic_partition", "topic_offset", "sensor_id", "value"
    )
    assert stored == [(0, 0, 1, b"a"), (0, 1, 2, b"bb"), (0, 2, None, b"")]


def test_publisher_does_not_rescan_topic_history(spark, tmp_path):
    topic = open_topic(str(tmp_path), "feed")
    message = messages(spark, b"a").coalesce(1)
    topic.publish(message)
    topic.publish(message)
    # This old file is deliberately corrupt, so any scan that opens it fails.
    old_file = tmp_path / "feed" / "old.parquet"
    old_file.write_bytes(b"not a table")
    os.utime(old_file, (1, 1))
    topic.publish(message)
    old_file.write_bytes(b"")
    open_topic(str(tmp_path), "feed").publish(message)
    assert to_sorted_tuples(topic.read(spark), "topic_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_subscription_starts_at_latest_offsets_only_on_first_run(spark, tmp_path):
    topic = open_topic(str(tmp_path))
    job_dir = f"{tmp_path}/job"

    def consume_messages() -> list[tuple]:
        job = append_to_table(topic.subscribe(spark, job_dir), job_dir, "received")
        return to_sorted_tuples(job.drain(), "value")

    topic.publish(messages(spark, b"before").coalesce(1))
    assert consume_messages() == []
    topic.publish(messages(spark, b"while", b"stopped").repartition(2))
    assert consume_messages() == [(b"stopped",), (b"while",)]


def test_starting_offsets_are_pushed_down_to_scan(spark, tmp_path, capsys):
    topic = open_topic(str(tmp_path))
    job_dir = f"{tmp_path}/job"
    topic.publish(messages(spark, b"one", b"two").coalesce(1))
    job = append_to_table(topic.subscribe(spark, job_dir), job_dir, "received")
    job.drain()
    job.queries["received"].explain()
    assert "GreaterThanOrEqual(topic_offset,2)" in capsys.readouterr().out


def test_missing_input_table_raises_instead_of_reading_as_empty_topic(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="traffic_messages"):
        archive_full_messages(spark, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_kafka_subscription_does_not_fail_on_data_loss():
    topic = open_topic("kafka://one:9092,two:9092", batch_size=500)
    options = topic.read_options("latest", tasks=64)
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "network_traffic",
        "latest",
    )
    assert options["failOnDataLoss"] == "false"
    assert (options["minPartitions"], options["maxOffsetsPerTrigger"]) == ("64", "500")

    timestamp_options = topic.read_options(
        datetime(1970, 1, 1, 0, 0, 2, tzinfo=UTC), tasks=1
    )
    assert (
        timestamp_options["startingTimestamp"] == "2000"
        and "startingOffsets" not in timestamp_options
    )
    with pytest.raises(ValueError, match="newest"):
        topic.read_options("newest", tasks=1)


def test_tags_round_trip_through_kafka_headers(spark):
    topic = KafkaTopic("broker:9092", tags=("sensor_id",))
    records = topic.to_records(messages(spark, b"abc", b""))
    assert records.columns == ["value", "headers"]
    delivered = records.selectExpr(
        "*", "4 AS partition", "9L AS offset", "now() AS timestamp"
    )
    received = to_dicts(topic.from_records(delivered))
    assert to_sorted_tuples(received, "sensor_id", "value") == [
        (None, b""),
        (3, b"abc"),
    ]
