"""Migrate the predictions directory to another store."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    replace,
    struct,
    to_json,
    unix_millis,
    url_encode,
    zeroifnull,
)

from wirewatch.operators import dashboard, store
from wirewatch.session import clone_session
from wirewatch.sources.files import StoragePath
from wirewatch.sources.objects import EXACT_READ_SETTINGS, FolderStore, Store
from wirewatch.sources.predictions import read_committed
from wirewatch.sources.scratch import materialize
from wirewatch.sources.transfer import write_files

# Fields of a Spark file sink log entry other than path, size and modification time.
_COMMIT_LOG_DEFAULTS = {
    "isDir": False,
    "blockReplication": 1,
    "blockSize": 128 << 20,
    "action": "add",
}


def migrate(source: Store, root: str) -> DataFrame:
    """Copy the committed, readable prediction files to ``root`` byte for byte, and commit them.

    The source commit logs reference the old bucket and have gaps, so a new single-batch log is
    written atomically after the copy. This makes the migration idempotent: an interrupted run can
    be retried, and a completed one is only revalidated. Returns ``object_name``, ``stored_bytes``,
    ``rows_loaded`` and ``blocked`` for each file committed in the target store.

    File names are preserved. Spark only reads files in subdirectories with ``recursiveFileLookup``,
    which :func:`~wirewatch.sources.predictions.read_committed` sets.
    """
    spark, root = source.spark, root.rstrip("/")
    log_path = f"{root}/{store.COMMIT_LOG_PREFIX}0"
    if not StoragePath(spark, log_path).exists():
        files = store.filter_committed_predictions(source).contents()
        _write_commit_log(
            materialize(write_files(files, root, accept=_is_parquet)), root, log_path
        )

    target = FolderStore(spark, root, store.PREDICTIONS_PREFIX)
    committed = store.filter_committed_predictions(target)
    report = materialize(store.count_rows_by_file(committed, committed.listing()))
    _validate_counts(report, target, root)
    return report.withColumnRenamed("size", "stored_bytes")


def _is_parquet(content: pa.Buffer) -> bool:
    try:
        pq.ParquetFile(pa.BufferReader(content)).scan_contents()
    except (pa.ArrowInvalid, OSError):
        return False
    return True


def _encode_uri_path(path: Column) -> Column:
    encoded = replace(url_encode(path), lit("+"), lit("%20"))
    return replace(encoded, lit("%2F"), lit("/"))


def _write_commit_log(copied_files: DataFrame, root: str, log_path: str) -> None:
    """Write one log file in Spark's file sink format, fetching entries one partition at a time."""
    spark = copied_files.sparkSession
    base_uri = lit(f"{StoragePath(spark, root).uri().rstrip('/')}/")
    path = concat(base_uri, _encode_uri_path(col("object_name"))).alias("path")
    now = unix_millis(current_timestamp()).alias("modificationTime")
    default_cols = (
        lit(value).alias(name) for name, value in _COMMIT_LOG_DEFAULTS.items()
    )
    entries = copied_files.select(to_json(struct(path, "size", now, *default_cols)))
    temp_path = StoragePath(spark, f"{root}/commit-{uuid.uuid4().hex}.tmp")
    temp_path.write_lines(["v1"], (entry for (entry,) in entries.toLocalIterator()))
    temp_path.rename_to(log_path)


def _validate_counts(report: DataFrame, target: Store, root: str) -> None:
    expected = report.agg(
        *(zeroifnull(F.sum(name)) for name in ("rows_loaded", "blocked"))
    ).first()
    spark = clone_session(target.spark, EXACT_READ_SETTINGS)
    committed_predictions = read_committed(spark, f"{root}/{store.PREDICTIONS_PREFIX}")
    views = {
        "the dashboard": store.dashboard_snapshot(target),
        "the commit log": dashboard.summarise_threats(committed_predictions),
    }
    for name, view in views.items():
        actual = view.select("traffic_scanned", "blocked_threats").first()
        if tuple(actual) != tuple(expected):
            raise ValueError(
                f"{name} of {root} counts {tuple(actual)}, not {tuple(expected)}"
            )
