"""Tests for atomic, idempotent writes and use of the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.tables import at, make_df, prediction
from wirewatch.operators import quarantine
from wirewatch.plans.store.jobs import dedupe_predictions
from wirewatch.session import TUNING_SETTINGS, default_settings
from wirewatch.sources.scratch import (
    RollingCheckpoint,
    materialize,
    configure_shared_folder,
)
from wirewatch.sources.tables import read_table
from wirewatch.sources.versions import (
    BatchTable,
    PartitionedTable,
    OverwriteTable,
    read_output,
)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) AS id")
        )
    assert to_sorted_tuples(OverwriteTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_batch_overwrites_only_its_partitions_and_cleans_up_only_current_run(
    spark, tmp_path
):
    def make_batch(sensor_id: int, *days: int):
        rows = [prediction(sensor_id=sensor_id, timestamp=at(days=day)) for day in days]
        return make_df(spark, "stored_predictions", rows).select(
            "sensor_id", "timestamp"
        )

    def open_table() -> PartitionedTable:
        return PartitionedTable(
            spark, str(tmp_path), make_batch(0).schema, "timestamp", grace_batches=0
        )

    open_table().replace([], make_batch(0, 0, 1), batch_id=0)
    previous_run_paths = open_table().parts()

    table, (_, second_day) = open_table(), sorted(previous_run_paths)
    table.replace([second_day], make_batch(1, 1), batch_id=1)
    current_run_path = table.parts()[second_day]
    table.replace([second_day], make_batch(2, 1), batch_id=2)
    assert to_sorted_tuples(table.read()) == [(0, at(days=0)), (2, at(days=1))]
    assert (tmp_path / previous_run_paths[second_day]).exists() and not (
        tmp_path / current_run_path
    ).exists()
    with pytest.raises(ValueError, match="not reopened"):
        table.replace([second_day], make_batch(3, 0), batch_id=3)


def test_old_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "FOLD", 3)
    batch_ids = range(995, 1005)
    for batch_id in batch_ids:
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        stored_df = BatchTable(spark, str(tmp_path), "id long").append(
            batch_df, batch_id
        )
        assert to_sorted_tuples(stored_df) == [(batch_id,)]
    output_df = read_output(spark, str(tmp_path))
    assert to_sorted_tuples(output_df) == list(zip(batch_ids))
    assert len({file.rpartition("/")[0] for file in output_df.inputFiles()}) == 2


def test_backfill_preserves_quarantined_rows_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    predictions_df = read_table(spark, odd_dir, "stored_predictions")
    existing_df = read_table(spark, odd_dir, "quarantine_log")
    merged_table = OverwriteTable(spark, str(tmp_path))
    added_df = quarantine.backfill(predictions_df, existing_df, merged_table)
    assert not added_df.isEmpty()
    assert quarantine.backfill(
        predictions_df, merged_table.read(), merged_table
    ).isEmpty()
    assert_same_rows(merged_table.read(), existing_df.union(added_df))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_rolling_checkpoint_retains_only_latest_result_and_input(spark):
    def add_two(df):
        intermediate_df = RollingCheckpoint().advance(df.selectExpr, "id + 1 AS id")
        return materialize(intermediate_df).selectExpr("id + 1 AS id")

    df = input_df = materialize(spark.range(2))
    checkpoint_dir = Path(configure_shared_folder(spark))
    checkpoint = RollingCheckpoint()
    initial_paths = set(checkpoint_dir.iterdir())
    for _ in range(3):
        df = checkpoint.advance(add_two, df)
        assert len(set(checkpoint_dir.iterdir()) ^ initial_paths) == 1
    assert (to_sorted_tuples(input_df), to_sorted_tuples(df)) == (
        [(0,), (1,)],
        [(6,), (7,)],
    )


def test_rolling_checkpoint_recovers_from_failed_step(spark):
    checkpoint = RollingCheckpoint()
    df = checkpoint.advance(spark.range, 2)
    with pytest.raises(Exception, match="broken"):
        checkpoint.advance(df.selectExpr, "if(id < 1, id, raise_error('broken')) AS id")
    assert to_sorted_tuples(checkpoint.advance(df.where, "id > 0")) == [(1,)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        configure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_tuning_settings_remain_set_for_lazy_evaluation(spark, small_dir):
    session = spark.newSession()
    for key in TUNING_SETTINGS:
        session.conf.unset(key)
    dedupe_predictions(session, small_dir)
    assert {key: session.conf.get(key) for key in TUNING_SETTINGS} == TUNING_SETTINGS


def test_jobs_preserve_user_settings(spark, small_dir):
    original_conf = spark.conf.getAll
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with default_settings(spark, defaults):
        assert list(map(spark.conf.get, defaults)) == ["8", "5"]
    dedupe_predictions(spark, small_dir)
    assert spark.conf.getAll == original_conf
