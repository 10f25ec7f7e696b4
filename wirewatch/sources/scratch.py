"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wirewatch.session import is_single_machine
from wirewatch.sources.files import StoragePath

_active_folder_trackers: ContextVar[tuple[list[StoragePath], ...]] = ContextVar(
    "open_lists", default=()
)


def configure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wirewatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory, deleted on application exit or by a :class:`RollingCheckpoint`."""
    path = f"{configure_shared_folder(spark)}/wirewatch-{uuid.uuid4().hex}"
    scratch_dir = StoragePath(spark, path)
    scratch_dir.make_folder()
    scratch_dir.remove_on_exit()
    for tracked_dirs in _active_folder_trackers.get():
        tracked_dirs.append(scratch_dir)
    return path


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame on shared storage, so it is computed once and survives executor loss."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    write_parquet(rows, path, *partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write a new Parquet directory. Small partitions get one file; skewed ones get many writers."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(path)


class RollingCheckpoint:
    """A checkpoint for iterative computations that retains only the latest result.

    Storage use is limited to one step, regardless of the number of iterations. ``write_fn`` must
    store a DataFrame in the same way as :func:`materialize`.
    """

    def __init__(self, write_fn: Callable[[DataFrame], DataFrame] = materialize):
        self._write = write_fn
        self._latest: list[StoragePath] = []

    def advance(self, step_fn: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Checkpoint ``step_fn(*args)``, then delete its scratch data and the previous checkpoint.

        Nothing else is deleted. If the step fails, cleanup is skipped so that it can be retried.
        """
        with _track_scratch_folders() as intermediate_dirs:
            result_df = step_fn(*args)
        with _track_scratch_folders() as checkpoint_dirs:
            checkpointed_df = self._write(result_df)
        stale_dirs, self._latest = [*self._latest, *intermediate_dirs], checkpoint_dirs
        for stale_dir in stale_dirs:
            stale_dir.remove()
        return checkpointed_df


@contextmanager
def _track_scratch_folders() -> Iterator[list[StoragePath]]:
    """Track the scratch directories this thread creates in the context, including nested contexts."""
    tracked_dirs: list[StoragePath] = []
    token = _active_folder_trackers.set((*_active_folder_trackers.get(), tracked_dirs))
    try:
        yield tracked_dirs
    finally:
        _active_folder_trackers.reset(token)
