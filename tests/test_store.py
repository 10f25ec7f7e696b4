"""Tests for object store jobs, checked against reading each file individually."""

from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, to_dicts, to_sorted_tuples
from tests.support.tables import at, make_df, prediction, read_rows
from wirewatch.operators import store
from wirewatch.operators.retention import RetainedPredictions
from wirewatch.plans import inputs
from wirewatch.plans.steps.jobs import scan_predictions, union_prediction_files
from wirewatch.plans.store import jobs
from wirewatch.schemas import PREDICTION_TYPES, TRAFFIC_TYPES
from wirewatch.sources import versions
from wirewatch.sources.objects import ArchivedStore, FolderStore
from wirewatch.sources.transfer import to_arrow_s3_options, write_files
from wirewatch.sources.versions import OverwriteTable

SCALAR_COLUMNS = ("sensor_id", *TRAFFIC_TYPES, "timestamp", "prediction")


@pytest.fixture(scope="module")
def objects(odd_dir) -> dict[str, bytes]:
    stored = read_rows(odd_dir, "store_objects")
    contents = {row["object_name"]: row["content"] for row in stored}
    return {
        name: contents[name]
        for name in sorted(contents)
        if name.startswith("predictions/")
    }


@pytest.fixture(scope="module")
def files(objects) -> dict[str, list[dict]]:
    """Return the rows of each prediction file, filling missing prediction columns with nulls."""

    def load_rows(content: bytes) -> list[dict]:
        try:
            rows = to_dicts(pq.read_table(pa.BufferReader(content)))
        except (pa.ArrowInvalid, OSError):
            return []
        return [dict.fromkeys(PREDICTION_TYPES) | row for row in rows]

    return {
        name: load_rows(content)
        for name, content in objects.items()
        if name.endswith(".parquet")
    }


@pytest.fixture(scope="module")
def all_rows(files) -> list[dict]:
    return [row for rows in files.values() for row in rows]


def to_dense_list(vector: dict | None) -> list[float] | None:
    if vector is None or vector["type"] == 1:
        return vector and vector["values"]
    values_by_index = dict(zip(vector["indices"], vector["values"]))
    return [values_by_index.get(index, 0.0) for index in range(vector["size"])]


def flat(row: dict) -> dict:
    probability = to_dense_list(row["probability"])
    return {name: row[name] for name in SCALAR_COLUMNS} | {
        "attack_score": probability and probability[1]
    }


def blocked(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["prediction"] == 1]


def test_scan_returns_every_row_with_object_name_and_row_index(spark, odd_dir, files):
    expected = [
        flat(row)
        | {
            "object_name": name,
            "row_index": n,
            "features": to_dense_list(row["features"]),
        }
        for name, rows in files.items()
        for n, row in enumerate(rows)
    ]
    assert_same_rows(jobs.scan_prediction_store(spark, odd_dir), expected)


def test_no_readable_file_is_skipped(spark, odd_dir, all_rows):
    assert_same_rows(scan_predictions(spark, odd_dir), map(flat, all_rows))


def test_union_keeps_columns_that_only_some_files_have(spark, odd_dir, all_rows):
    combined = to_dicts(union_prediction_files(spark, odd_dir))
    assert to_sorted_tuples(combined, *SCALAR_COLUMNS) == to_sorted_tuples(
        all_rows, *SCALAR_COLUMNS
    )
    assert sorted(row["Label_"] for row in combined if row["Label_"]) == ["a", "b"]
    assert sorted(row["port"] for row in combined if row["port"]) == [80, 65535]


def test_snapshot_shows_counters_and_latest_incidents(spark, odd_dir, all_rows):
    incidents = sorted(
        blocked(all_rows), key=lambda row: _nulls_last(row["protocol_type"])
    )
    for name in ("dst_bytes", "src_bytes", "timestamp"):
        incidents.sort(key=lambda row: (row[name] is not None, row[name]), reverse=True)
    counters = {"traffic_scanned": len(all_rows), "blocked_threats": len(incidents)}
    expected = [
        {"position": position, "status": "attack_detected", **counters}
        | {
            name: row[name]
            for name in ("protocol_type", "src_bytes", "dst_bytes", "prediction")
        }
        for position, row in enumerate(incidents[:10], 1)
    ]
    assert_same_rows(jobs.dashboard_snapshot(spark, odd_dir), expected)


def _nulls_last(value):
    return value is None, value


@pytest.mark.parametrize("cap", [4, 30])
def test_preview_returns_first_files_including_unreadable(spark, odd_dir, files, cap):
    expected = [
        (position, name, len(rows), len(blocked(rows)))
        for position, (name, rows) in enumerate(files.items(), 1)
    ]
    assert (
        to_sorted_tuples(jobs.preview_first_store_files(spark, odd_dir, cap))
        == expected[:cap]
    )


def test_audit_counts_files_and_distinct_rows(spark, odd_dir, objects, files, all_rows):
    nonempty_count = sum(map(bool, files.values()))
    distinct = {
        repr(sorted((name, value) for name, value in row.items() if value is not None))
        for row in all_rows
    }
    expected = (
        len(objects),
        len(files),
        nonempty_count,
        len(files) - nonempty_count,
        len(all_rows),
    )
    assert to_sorted_tuples(jobs.audit_prediction_store(spark, odd_dir)) == [
        (*expected, len(distinct))
    ]


def test_compaction_copies_committed_rows_idempotently(spark, odd_dir, files, tmp_path):
    problems = to_sorted_tuples(
        jobs.find_uncommitted_files(spark, odd_dir), "object_name", "problem"
    )
    names = [name for name in files if (name, "uncommitted") not in problems]
    committed = [row for name in names for row in files[name]]
    by_day = defaultdict(list)
    for row in committed:
        by_day[row["timestamp"] and row["timestamp"].date()].append(row)
    expected = [
        {"day": day, "row_count": len(rows), "blocked": len(blocked(rows))}
        | {
            f"total_{n}": sum(row[n] or 0 for row in rows)
            for n in ("src_bytes", "dst_bytes")
        }
        | {"first_time": day and min(row["timestamp"] for row in rows)}
        | {"last_time": day and max(row["timestamp"] for row in rows)}
        for day, rows in by_day.items()
    ]
    for _ in range(2):
        assert_same_rows(
            jobs.compact_prediction_store(spark, odd_dir, str(tmp_path)), expected
        )

    table = OverwriteTable(spark, f"{tmp_path}/compacted")
    assert to_sorted_tuples(table.read(), *PREDICTION_TYPES) == to_sorted_tuples(
        committed, *PREDICTION_TYPES
    )
    assert len(list(Path(table.latest()).glob("day=*/*.parquet"))) == len(by_day)


def test_folder_store_matches_archived_store(spark, odd_dir, objects, tmp_path):
    root = tmp_path / "a store+[1]"
    for name, content in objects.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        if not name.endswith("/"):
            (root / name).write_bytes(content)
    folder_store = FolderStore(spark, str(root), store.PREDICTIONS_PREFIX)
    assert_same_rows(
        store.read_flattened_rows(folder_store),
        jobs.scan_prediction_store(spark, odd_dir),
    )
    ((object_count, *counts),) = to_sorted_tuples(
        jobs.audit_prediction_store(spark, odd_dir)
    )
    # A filesystem directory has no directory marker object.
    assert to_sorted_tuples(store.audit_store(folder_store)) == [
        (object_count - 1, *counts)
    ]


def test_any_object_name_can_be_read(spark, objects):
    stems = ["../up", "a", "a.parquet/b", "x:y//z", "é" * 400, "line\nbreak"]
    names = sorted(f"predictions/{stem}.parquet" for stem in stems)
    contents = [objects["predictions/bare.parquet"]] * len(names)
    archive = spark.createDataFrame(
        pa.table({"object_name": names, "content": contents})
    )
    df = store.read_flattened_rows(ArchivedStore(archive)).where("row_index = 0")
    assert to_sorted_tuples(df, "object_name") == list(zip(names))


def test_dashboard_prunes_vector_columns_and_preview_limits_staged_files(
    spark, odd_dir, capsys
):
    df = store.read_dashboard_rows(
        store.limit_prediction_files(inputs.open_archived_store(spark, odd_dir), 4)
    )
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Arrow" not in plan and "probability" not in plan
    assert len(df.inputFiles()) == 4


def test_migration_commits_exact_copies_of_committed_readable_files(
    spark, odd_dir, objects, files, tmp_path
):
    def is_readable(name: str) -> bool:
        try:
            return bool(pq.read_metadata(pa.BufferReader(objects[name])))
        except (pa.ArrowInvalid, OSError):
            return False

    problems = to_sorted_tuples(
        jobs.find_uncommitted_files(spark, odd_dir), "object_name", "problem"
    )
    names = [
        name
        for name in files
        if (name, "uncommitted") not in problems and is_readable(name)
    ]
    expected = [
        (n, len(objects[n]), len(files[n]), len(blocked(files[n]))) for n in names
    ]
    target = tmp_path / "new store"
    second_target = tmp_path / "newer"
    for _ in range(2):
        assert (
            to_sorted_tuples(jobs.migrate_prediction_store(spark, odd_dir, str(target)))
            == expected
        )
    assert all((target / name).read_bytes() == objects[name] for name in names)
    assert "s3a:" not in (target / "predictions/_spark_metadata/0").read_text()

    (target / "predictions/stray.parquet").write_bytes(
        objects["predictions/bare.parquet"]
    )
    reader = spark.read.schema("prediction double")
    committed_df = reader.parquet(f"{target}/predictions", recursiveFileLookup=True)
    assert committed_df.count() == sum(row[2] for row in expected)
    assert (
        to_sorted_tuples(
            jobs.migrate_prediction_store(spark, "", str(second_target), str(target))
        )
        == expected
    )


def test_interrupted_expiry_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def fail(*args, **kwargs):
        raise InterruptedError

    rows = [prediction(timestamp=at(hours=hours)) for hours in (1, 25, 30, 30, 50)]
    table = RetainedPredictions(spark, str(tmp_path))
    table.load_once(make_df(spark, "stored_predictions", rows))
    first_partition, _, last_partition = (
        folder for _, folder in sorted(table.rows.parts().items())
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versions, "_write_note", fail)
        table.expire(at(hours=30))
    for instance in (table, RetainedPredictions(spark, str(tmp_path))):
        instance.expire(at(hours=30))
        counters = to_sorted_tuples(
            instance.counters(), "kept_rows", "expired_rows", "blocked_threats"
        )
        assert counters == [(0, 1, 1), (1, 0, 1), (2, 1, 3)]
    assert_same_rows(table.rows.read(), rows[2:])
    assert (
        not (tmp_path / first_partition).exists()
        and last_partition in table.rows.parts().values()
    )


def test_missing_folder_is_treated_as_empty(spark, empty_dir):
    waiting_row = (0, 0, 0, "waiting", None, None, None, None)
    assert to_sorted_tuples(jobs.dashboard_snapshot(spark, empty_dir)) == [waiting_row]
    assert to_sorted_tuples(jobs.audit_prediction_store(spark, empty_dir)) == [(0,) * 6]
    for job in (
        jobs.scan_prediction_store,
        jobs.compact_prediction_store,
        scan_predictions,
    ):
        assert job(spark, empty_dir).isEmpty()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    archive = spark.createDataFrame(
        pa.table({"object_name": ["../outside"], "content": [b"x"]})
    )
    with pytest.raises(Exception, match="leads out of the folder"):
        write_files(archive, f"{tmp_path}/store").collect()
    assert not (tmp_path / "outside").exists()


def test_session_s3a_settings_map_to_arrow_options():
    # These are dummy credentials.
    settings = {
        "fs.s3a.endpoint": "store:9000",
        "fs.s3a.access.key": "anyone",
        "fs.s3a.bucket.new.access.key": "owner",
        "fs.s3a.secret.key": "open sesame",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "false",
    }
    assert to_arrow_s3_options(settings.get, "new") == {
        "endpoint_override": "store:9000",
        "access_key": "owner",
        "secret_key": "open sesame",
        "scheme": "http",
        "force_virtual_addressing": False,
    }
    assert to_arrow_s3_options({}.get, "new") == {
        "scheme": "https",
        "force_virtual_addressing": True,
    }
