"""Run multiple streaming queries as a single job."""

import time
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wirewatch.session import default_settings, get_parallelism
from wirewatch.sources.files import StoragePath

_POLL_SECONDS = 0.05
_MAX_POLL_SECONDS = 1.0
_SPARK_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Use RocksDB to keep state that grows with traffic on executor disks instead of the heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_SPARK_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass
class Job:
    """A group of streaming queries that share a checkpoint root directory and stop together.

    ``result`` reads the committed output, during or after a run. Use :meth:`start` and
    :meth:`wait` to run continuously, or :meth:`drain` for scheduled runs. When used as a context
    manager, the job stops on exit. ``settings`` are applied as session defaults when the queries
    start; values set by the user take precedence.
    """

    spark: SparkSession
    folder: str
    outputs: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]
    large_state: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)
    queries: dict[str, StreamingQuery] = field(default_factory=dict, init=False)

    def start(self, interval: str | None = None) -> Self:
        """Start or resume the job. With no trigger ``interval``, batches run as input arrives."""
        return self._start(processingTime=interval or "0 seconds")

    def wait(self, until: Callable[[], bool | None] = lambda: False) -> None:
        """Block until any query terminates or ``until`` returns true, then stop the job.

        Re-raises the exception of a failed query. Other queries in the session are not
        affected.
        """
        poll_seconds = _POLL_SECONDS
        with self:
            while (
                all(query.isActive for query in self.queries.values()) and not until()
            ):
                time.sleep(poll_seconds)
                poll_seconds = min(poll_seconds * 1.1, _MAX_POLL_SECONDS)
            self._raise_failure()

    def drain(self, watch: Callable[[], None] = lambda: None) -> DataFrame:
        """Process all currently available input, stop, and return the result.

        The ``watch`` callback runs on every poll, and once more after the final commit.
        """
        with self._start(availableNow=True):
            while any(self.queries[name].isActive for name in self.outputs):
                self._raise_failure()
                watch()
                time.sleep(_POLL_SECONDS)
            self._raise_failure()
            watch()
        return self.result()

    def catch_up(self) -> None:
        """Block until the running job has committed all currently available input."""
        for query in self.queries.values():
            # The first call may return early because of a source poll that was already in flight.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. Any in-progress micro-batch is replayed on the next start."""
        for query in self.queries.values():
            query.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def _start(self, **trigger: str | bool) -> Self:
        """Start each query with its own checkpoint. If one fails to start, stop the others."""
        writers = {
            name: writer.trigger(**trigger) for name, writer in self.outputs.items()
        }
        try:
            with default_settings(self.spark, self._settings()):
                for name, writer in writers.items():
                    self.queries[name] = writer.start(
                        checkpointLocation=self._checkpoint(name)
                    )
                    self._await_recovery(name)
        except BaseException:
            self.stop()
            raise
        return self

    def _settings(self) -> dict[str, str]:
        settings = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark)),
            # Each poll of an idle source costs a request to storage or the broker.
            "spark.sql.streaming.pollingDelay": "50ms",
            **self.settings,
        }
        if self.large_state:
            settings |= _LARGE_STATE_SETTINGS
        if StoragePath(self.spark, self.folder).address().scheme == "file":
            settings |= _MOUNTED_CHECKPOINT_SETTINGS
        if any(map(self._stopped_in_first_offset, self.outputs)):
            settings["spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart"] = (
                "false"
            )
        return settings

    def _checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def _stopped_in_first_offset(self, name: str) -> bool:
        """Return whether the offset log has only temp files, which Spark treats as unknown data."""
        files = StoragePath(
            self.spark, f"{self._checkpoint(name)}/offsets"
        ).child_names()
        return bool(files) and all(file.startswith(".") for file in files)

    def _await_recovery(self, name: str) -> None:
        """Block so settings stay applied until a recovering query passes the async startup check."""
        query = self.queries[name]
        while (
            self._stopped_in_first_offset(name)
            and query.isActive
            and not query.lastProgress
        ):
            time.sleep(_POLL_SECONDS)

    def _raise_failure(self) -> None:
        for query in self.queries.values():
            if error := query.exception():
                raise error


@dataclass
class ChainedJob(Job):
    """A job whose queries can read the committed output of upstream queries.

    Each query starts after those upstream finish their first batch, or their last when draining.
    A drain therefore brings every output up to date, and calls ``watch`` only for the last query.
    ``settings`` stay applied until the job stops, since file sinks read some of them every batch.
    """

    _held_settings: ExitStack = field(default_factory=ExitStack, init=False)

    def stop(self) -> None:
        with self._held_settings:
            super().stop()

    def _start(self, **trigger: str | bool) -> Self:
        def blocks_downstream(query: StreamingQuery) -> bool:
            return query.isActive and (
                "availableNow" in trigger or not query.lastProgress
            )

        self.queries.clear()
        self._held_settings.enter_context(default_settings(self.spark, self.settings))
        try:
            for name, writer in self.outputs.items():
                while any(map(blocks_downstream, self.queries.values())):
                    time.sleep(_POLL_SECONDS)
                self._raise_failure()
                sub_job = Job(
                    self.spark,
                    self.folder,
                    {name: writer},
                    self.result,
                    self.large_state,
                )
                self.queries |= sub_job._start(**trigger).queries
        except BaseException:
            self.stop()
            raise
        return self
