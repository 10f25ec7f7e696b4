"""Versioned tables with atomic commits, using plain Parquet on any file system.

Each write goes to a new directory and becomes visible only once its commit marker exists::

    root/0000000007-<id>/...          data for version (or micro-batch) 7
    root/_commits/0/0000000007-<id>   empty commit marker, written last; 1000 per directory

An interrupted job leaves an uncommitted directory that readers ignore. Files are never overwritten,
so concurrent readers are unaffected and a replayed micro-batch is detected by its marker.
"""

import json
import uuid
from collections import deque
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wirewatch.functions.clock import DAY, period_index
from wirewatch.sources.files import StoragePath
from wirewatch.sources.scratch import write_parquet
from wirewatch.sources.tables import to_struct_type, read_folders

# Stored in each table version to describe its schema and layout.
_METADATA_FILE = "_table.json"

_MARKERS_PER_FOLDER = 1000

# Sentinel day partition for rows without a timestamp. Sorts after every real day.
_OPEN_DAY = 9_999_999


class VersionedFolders:
    """Numbered, committed version directories under a root. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_written: tuple[int, str] | None = None

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        return self._newest()[1]

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return self._newest()[0]

    def _newest(self) -> tuple[int, str | None]:
        """Return the latest version number and path. Writers cache it to avoid listing commits."""
        if self._last_written:
            return self._last_written
        commits_dir = f"{self.root}/_commits"
        for group in sorted(
            StoragePath(self.spark, commits_dir).child_names(), key=int, reverse=True
        ):
            if markers := StoragePath(
                self.spark, f"{commits_dir}/{group}"
            ).child_names():
                return int(markers[-1].partition("-")[0]), f"{self.root}/{markers[-1]}"
        return -1, None

    def _note(self) -> dict:
        """Return the latest table metadata. ``folders`` holds data paths relative to the root."""
        version_dir = self.latest()
        return (
            _read_table_metadata(self.spark, version_dir)
            if version_dir
            else {"folders": {}}
        )

    def _read(self, folders: Collection[str], schema: StructType) -> DataFrame:
        return read_folders(
            self.spark, (f"{self.root}/{rel_path}" for rel_path in folders), schema
        )

    @contextmanager
    def commit(self, version_number: int | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        version_number = (
            self.last_number() + 1 if version_number is None else version_number
        )
        version_name = f"{version_number:010d}-{uuid.uuid4().hex}"
        yield f"{self.root}/{version_name}"
        marker = f"{self.root}/_commits/{version_number // _MARKERS_PER_FOLDER}/{version_name}"
        StoragePath(self.spark, marker).write_text("")
        self._last_written = version_number, f"{self.root}/{version_name}"


class OverwriteTable(VersionedFolders):
    """A table that is fully overwritten on each run."""

    def replace(self, df: DataFrame, partition_by: Collection[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        with self.commit() as version_dir:
            write_parquet(df, version_dir, *partition_by)
            _write_note(self.spark, version_dir, df.schema)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        version_dir = self.latest()
        if version_dir is None:
            raise FileNotFoundError(f"no table has been written to {self.root}")
        return self.spark.read.schema(
            _read_table_metadata(self.spark, version_dir)["schema"]
        ).parquet(version_dir)


class BatchTable(VersionedFolders):
    """An append-only table with one commit per micro-batch.

    Once a compaction level has ``FOLD`` directories, they are merged into one at the next level,
    so the number of directories to read grows logarithmically with the number of batches.
    """

    FOLD = 16

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        super().__init__(spark, root)
        self.schema = to_struct_type(schema)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch and return its rows read back from storage."""
        level_by_path = self._note()["folders"]
        with self.commit(batch_id) as version_dir:
            version_name = version_dir.rpartition("/")[2]
            df.write.parquet(f"{version_dir}/batch")
            level_by_path[f"{version_name}/batch"] = 0
            for level in sorted(set(level_by_path.values())):
                paths_at_level = [
                    path
                    for path, path_level in level_by_path.items()
                    if path_level == level
                ]
                if len(paths_at_level) >= self.FOLD:
                    compacted_path = f"{version_name}/folded{level}"
                    self._read(paths_at_level, self.schema).write.parquet(
                        f"{self.root}/{compacted_path}"
                    )
                    level_by_path = {
                        path: path_level
                        for path, path_level in level_by_path.items()
                        if path not in paths_at_level
                    }
                    level_by_path[compacted_path] = level + 1
            _write_note(self.spark, version_dir, self.schema, folders=level_by_path)
        return self.read_last()

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._read(self._note()["folders"], self.schema)

    def read_last(self) -> DataFrame:
        """Return the rows of the latest batch."""
        paths = [f"{version_dir}/batch"] if (version_dir := self.latest()) else []
        return read_folders(self.spark, paths, self.schema)


class TablePartition(NamedTuple):
    """A partition identified by its UTC day (days since the Unix epoch) and hash bucket."""

    day: int
    bucket: int


class PartitionedTable(VersionedFolders):
    """A table partitioned by the day of ``time`` and a hash of ``keys``, overwritten per partition.

    Write cost depends on the affected partitions, not on the table's history. The number of
    ``buckets`` is fixed by the first write. Replaced partitions are retained for ``grace_batches``
    to protect active readers, then deleted if this run wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        time: str | None = None,
        keys: Sequence[str] = (),
        buckets: int = 8,
        grace_batches: int = 100,
    ):
        super().__init__(spark, root)
        self.schema = to_struct_type(schema)
        self.buckets = self._note().get("buckets", buckets)
        self.day = coalesce(
            *([period_index(time, DAY)] if time else []), lit(_OPEN_DAY)
        )
        self.bucket = pmod(xxhash64(*keys), lit(self.buckets)) if keys else lit(0)
        self._part_number = self.day.cast("bigint") * self.buckets + self.bucket
        self._grace_batches = grace_batches
        self._made_here: set[str] = set()
        self._replaced: deque[set[str]] = deque()

    def parts(self) -> dict[TablePartition, str]:
        """Map each stored partition to its directory, relative to the root."""
        return {
            TablePartition(*partition): path
            for path, partition in self._note()["folders"].items()
        }

    def parts_of(self, df: DataFrame) -> set[TablePartition]:
        """Collect the table partitions that ``df`` covers; its date range bounds their number."""
        partition_ids = df.select(self._part_number).distinct().collect()
        return {
            TablePartition(*divmod(partition_id, self.buckets))
            for (partition_id,) in partition_ids
        }

    def within(
        self, df: DataFrame, partitions: Collection[TablePartition]
    ) -> DataFrame:
        """Filter ``df`` to the rows in the given partitions."""
        return df.where(
            self._part_number.isin(
                [day * self.buckets + bucket for day, bucket in partitions]
            )
        )

    def read(self, partitions: Collection[TablePartition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        paths = [
            path
            for partition, path in self.parts().items()
            if partitions is None or partition in partitions
        ]
        return self._read(paths, self.schema)

    def replace(
        self,
        partitions: Collection[TablePartition],
        df: DataFrame,
        batch_id: int | None = None,
        beside: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, which may also add new partitions.

        Side tables in ``beside`` are written to the same version and committed atomically with it.
        """
        existing = self.parts()
        with self.commit(batch_id) as version_dir:
            write_parquet(
                df.withColumn("part", self._part_number), f"{version_dir}/rows", "part"
            )
            for name, side_df in (beside or {}).items():
                side_df.write.parquet(f"{version_dir}/{name}")
            version_name = version_dir.rpartition("/")[2]
            written = {
                TablePartition(
                    *divmod(int(name.partition("=")[2]), self.buckets)
                ): f"{version_name}/rows/{name}"
                for name in StoragePath(self.spark, f"{version_dir}/rows").child_names()
                if name.startswith("part=")
            }
            unchanged = {
                partition: path
                for partition, path in existing.items()
                if partition not in partitions
            }
            if conflicts := unchanged.keys() & written.keys():
                raise ValueError(
                    f"rows fall into parts that were not reopened: {sorted(conflicts)}"
                )
            partition_by_path = {
                path: partition for partition, path in (unchanged | written).items()
            }
            _write_note(
                self.spark,
                version_dir,
                self.schema,
                buckets=self.buckets,
                folders=partition_by_path,
            )
        self._made_here.update(written.values())
        self._retire(set(existing.values()) - set(unchanged.values()))

    def _retire(self, replaced_paths: set[str]) -> None:
        """Delete replaced directories written by this run once their grace period expires."""
        self._replaced.append(replaced_paths & self._made_here)
        self._made_here -= replaced_paths
        if len(self._replaced) > self._grace_batches:
            for rel_path in self._replaced.popleft():
                StoragePath(self.spark, f"{self.root}/{rel_path}").remove()


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed rows of any job output table, even while the job is running."""
    version_dir = VersionedFolders(spark, path).latest()
    if version_dir is None:
        return spark.read.parquet(path)
    metadata = _read_table_metadata(spark, version_dir)
    if "folders" in metadata:
        return read_folders(
            spark,
            (f"{path}/{rel_path}" for rel_path in metadata["folders"]),
            metadata["schema"],
        )
    return OverwriteTable(spark, path).read()


def _write_note(
    spark: SparkSession, version: str, schema: StructType, **details: object
) -> None:
    metadata = {"schema": schema.jsonValue(), **details}
    StoragePath(spark, f"{version}/{_METADATA_FILE}").write_text(json.dumps(metadata))


def _read_table_metadata(spark: SparkSession, version: str) -> dict:
    metadata = json.loads(StoragePath(spark, f"{version}/{_METADATA_FILE}").read_text())
    return metadata | {"schema": StructType.fromJson(metadata["schema"])}
