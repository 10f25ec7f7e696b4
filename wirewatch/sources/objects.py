"""Raw object store access, including uncommitted, hidden, empty and corrupt files.

A store is a directory, or a table that archives one. Both are read through Spark's Parquet
source, with the session's storage settings, column pruning and splitting of large files. That
source skips names that start with ``_`` or ``.``, so those files, and all archived files, are first
*staged*: written to the shared directory under an encoded name.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from copy import copy
from functools import cached_property
from itertools import count
from typing import Self
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from wirewatch.operators.frames import broadcast_if_small
from wirewatch.session import clone_session
from wirewatch.sources.files import StoragePath, to_glob_pattern, escape_glob
from wirewatch.sources.scratch import create_scratch_folder
from wirewatch.sources.tables import to_struct_type, create_local_dataframe
from wirewatch.sources.transfer import write_files

_SCHEME_AND_BUCKET = r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?/"
_COMMIT_LOG_DIR = "_spark_metadata"
_MAX_SEGMENT_LENGTH = 200
_MAX_BROADCAST_NAMES = 200_000

EXACT_READ_SETTINGS = {
    # Prevent a column such as "Label" from another writer from resolving to "label".
    "spark.sql.caseSensitive": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}


class Store(ABC):
    """A set of stored files, keyed by ``object_name``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._narrow: Callable[[DataFrame], DataFrame] = lambda df: df

    def where(self, condition: Column) -> Self:
        """Filter the files by a condition on ``object_name``."""
        return self._narrowed(lambda df: df.where(condition))

    def among(self, names_df: DataFrame) -> Self:
        """Filter to the files whose ``object_name`` appears in ``names_df``."""
        names_df = broadcast_if_small(
            names_df.select("object_name"), _MAX_BROADCAST_NAMES
        )
        return self._narrowed(lambda df: df.join(names_df, "object_name", "semi"))

    def _narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Self:
        filtered_store = copy(self)
        filtered_store._narrow = lambda df: filter_fn(self._narrow(df))
        return filtered_store

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return ``object_name`` and ``size`` of every file."""

    @abstractmethod
    def contents(self) -> DataFrame:
        """Return ``object_name`` and ``content`` of each file. Empty files may be omitted."""

    @abstractmethod
    def name_of_logged(self, path: Column) -> Column:
        """Resolve a path from one of the store's commit logs to an object name."""

    @abstractmethod
    def parquet_files(self) -> "ParquetFiles":
        """Return a reader for the store's ``.parquet`` files."""


class ArchivedStore(Store):
    """Files archived in a table of ``object_name`` and ``content``. Commit logs hold exact names."""

    def __init__(self, archive: DataFrame):
        super().__init__(archive.sparkSession)
        self._archive = archive.select("object_name", "content")

    def listing(self) -> DataFrame:
        return self.contents().selectExpr(
            "object_name", "bigint(length(content)) AS size"
        )

    def contents(self) -> DataFrame:
        return self._narrow(self._archive)

    def name_of_logged(self, path: Column) -> Column:
        return regexp_replace(path, _SCHEME_AND_BUCKET, "")

    def parquet_files(self) -> "ParquetFiles":
        """Stage only the selected Parquet files, without a shuffle, and return a reader for them."""
        staging = _StagingFolder(self.spark)
        files_df = self.contents().where(col("object_name").endswith(".parquet"))
        write_files(files_df, staging.root, staging.encode).write.save(
            format="noop", mode="append"
        )
        return ParquetFiles(self.spark, [staging.root], staging.decode, lambda df: df)


class FolderStore(Store):
    """The files under subdirectory ``prefix`` at any depth, named relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        super().__init__(spark)
        self._root = StoragePath(spark, root).address().path.strip("/")
        self._folders: list[str] = []
        self._unstaged_logs: list[str] = []
        self._staging = _StagingFolder(spark)
        base_dir = f"{root.rstrip('/')}/{prefix}".rstrip("/")
        if StoragePath(spark, base_dir).exists():
            self._folders.append(base_dir)
            self._uncover(base_dir)

    def _uncover(self, base_dir: str) -> None:
        """Add hidden directories as explicit input paths so Spark reads them, and stage hidden files."""
        for depth in count():
            depth_glob = escape_glob(base_dir) + "/*" * depth
            if not StoragePath(self.spark, f"{depth_glob}/*").has_matches():
                return
            for path in StoragePath(self.spark, f"{depth_glob}/[._]*").matches():
                hidden_path = StoragePath(self.spark, path)
                if hidden_path.is_file():
                    self._stage(hidden_path)
                elif path.endswith(f"/{_COMMIT_LOG_DIR}"):
                    self._unstaged_logs.append(path)
                else:
                    self._folders.append(path)

    def _stage(self, file: StoragePath) -> None:
        if self._staging.root not in self._folders:
            self._folders.append(self._staging.root)
        object_name = (
            file.address().path.lstrip("/").removeprefix(self._root).lstrip("/")
        )
        file.copy_to(f"{self._staging.root}/{self._staging.encode(object_name)}")

    def listing(self) -> DataFrame:
        files_df = self._binary_files()
        # The binaryFile source returns no row for an empty file, but its file index still lists it.
        index_df = create_local_dataframe(
            self.spark, zip(files_df.inputFiles()), "uri string"
        )
        sizes_df = index_df.withColumn("size", lit(0)).union(
            files_df.select("uri", "length")
        )
        grouped_by_name = sizes_df.groupBy(
            self._name_of(col("uri")).alias("object_name")
        )
        return self._narrow(grouped_by_name.agg(F.max("size").alias("size")))

    def contents(self) -> DataFrame:
        object_name = self._name_of(col("uri")).alias("object_name")
        return self._narrow(self._binary_files().select(object_name, "content"))

    def name_of_logged(self, path: Column) -> Column:
        decoded_path = regexp_replace(_decode_uri(path), _SCHEME_AND_BUCKET, "")
        return regexp_replace(decoded_path, rf"\A\Q{self._root}/\E", "")

    def parquet_files(self) -> "ParquetFiles":
        return ParquetFiles(self.spark, self._folders, self._name_of, self._narrow)

    def _name_of(self, uri: Column) -> Column:
        return coalesce(self._staging.decode(uri), self.name_of_logged(uri))

    def _binary_files(self) -> DataFrame:
        """Read all files as binary. Commit logs are staged first, as Spark won't read them in place."""
        while self._unstaged_logs:
            pattern = f"{escape_glob(self._unstaged_logs.pop())}/[!._]*"
            for path in StoragePath(self.spark, pattern).matches():
                self._stage(StoragePath(self.spark, path))
        if not self._folders:
            return create_local_dataframe(
                self.spark, [], "uri string, length bigint, content binary"
            )
        files_df = _load_folders(self.spark.read.format("binaryFile"), self._folders)
        return files_df.select(
            col("_metadata.file_path").alias("uri"), "length", "content"
        )


class ParquetFiles:
    """Reader for the ``.parquet`` files under ``folders``. Empty and corrupt files yield no rows."""

    def __init__(
        self,
        spark: SparkSession,
        folders: list[str],
        resolve_object_name: Callable[[Column], Column],
        filter_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = clone_session(spark, EXACT_READ_SETTINGS)
        self._folders = folders
        self._name_of = resolve_object_name
        self._narrow = filter_fn

    def rows(self, schema: StructType | str) -> DataFrame:
        """Return ``object_name``, ``row_index`` and the given columns. Missing columns are null."""
        schema = to_struct_type(schema)
        return self._rows(schema, schema.names)

    def all_columns(self, base_schema: str, reserved: Iterable[str] = ()) -> DataFrame:
        """Like :meth:`rows`, with the ``base_schema`` columns followed by all others in the files.

        Most sessions are case-insensitive, so a column whose name would collide with another column
        or with a ``reserved`` name is suffixed with underscores.
        """
        schema = StructType.fromDDL(base_schema)
        extra_fields = (
            field for field in self._merged_schema() if field.name not in schema.names
        )
        output_names = list(schema.names)
        used_names = {"object_name", "row_index", *output_names, *reserved}
        for field in sorted(extra_fields, key=lambda field: field.name):
            name = field.name
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            output_names.append(name)
            schema.add(field)
        return self._rows(schema, output_names)

    def _reader(self) -> DataFrameReader:
        options = {"ignoreCorruptFiles": True, "pathGlobFilter": "*.parquet"}
        return self._spark.read.format("parquet").options(**options)

    def _merged_schema(self) -> StructType:
        try:
            return _load_folders(
                self._reader().option("mergeSchema", True), self._folders
            ).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return StructType()

    def _rows(self, schema: StructType, output_names: list[str]) -> DataFrame:
        raw_df = _load_folders(self._reader().schema(schema), self._folders)
        metadata = raw_df.metadataColumn("_metadata")
        annotated_df = raw_df.select(
            self._name_of(metadata["file_path"]), metadata["row_index"], "*"
        )
        return self._narrow(
            annotated_df.toDF("object_name", "row_index", *output_names)
        )


class _StagingFolder:
    """A new shared directory that stores objects under encoded names that Spark does not skip."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = uuid.uuid4().hex

    @cached_property
    def root(self) -> str:
        root = f"{create_scratch_folder(self._spark)}/{self._name}"
        StoragePath(self._spark, root).make_folder()
        return root

    @staticmethod
    def encode(object_name: str) -> str:
        """Percent-encode a name. Long names are split into path segments, preserving the extension."""
        encoded = quote(object_name, safe="")
        segment_ends = reversed(range(len(encoded), 0, -_MAX_SEGMENT_LENGTH))
        return "/".join(
            f"n{encoded[max(end - _MAX_SEGMENT_LENGTH, 0) : end]}"
            for end in segment_ends
        )

    def decode(self, uri: Column) -> Column:
        """Return the object name of a staged file, or null if it was not staged here."""
        marker = f"/{self._name}/n"
        encoded = replace(substring_index(uri, marker, -1), lit("/n"))
        return when(uri.contains(marker), url_decode(url_decode(encoded)))


def _load_folders(reader: DataFrameReader, folders: list[str]) -> DataFrame:
    """Read all files under ``folders``, using glob patterns so that Spark bypasses commit logs."""
    # Files can disappear mid-read, as a running stream deletes the output of failed tasks.
    reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    return reader.load([to_glob_pattern(folder) for folder in folders])


def _decode_uri(uri: Column) -> Column:
    """Percent-decode a URI without converting plus signs to spaces."""
    return coalesce(try_url_decode(replace(uri, lit("+"), lit("%2B"))), uri)
