"""Utilities for any file system accessible through the session's Hadoop configuration."""

import re
from collections.abc import Iterable
from contextlib import closing
from itertools import batched, chain
from typing import NamedTuple

from pyspark.sql import SparkSession

_LINES_PER_WRITE = 10_000


def get_hadoop_setting(spark: SparkSession, key: str) -> str | None:
    """Return a Hadoop setting, preferring the session config as Spark's own readers do."""
    return spark.conf.get(key, None) or spark._jsc.hadoopConfiguration().get(key)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"[][{}*?,\\]", r"\\\g<0>", path)


def to_glob_pattern(path: str) -> str:
    """Return a glob pattern that matches only ``path``."""
    parent, separator, name = escape_glob(path).rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


class ParsedUri(NamedTuple):
    """The components of a fully qualified URI. ``authority`` is the bucket or host, if any."""

    scheme: str
    authority: str
    path: str


class StoragePath:
    """A file or folder on shared storage, such as ``s3a://bucket/predictions``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def address(self) -> ParsedUri:
        """Return the parsed URI, fully qualified using the session's defaults."""
        uri = self._fs.makeQualified(self._path).toUri()
        return ParsedUri(uri.getScheme(), uri.getAuthority() or "", uri.getPath())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._fs.globStatus(self._path))

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def child_names(self) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write text to a file, failing if it already exists unless ``replace`` is set."""
        with closing(self._fs.create(self._path, replace)) as stream:
            stream.write(text.encode())

    def write_lines(self, *sections: Iterable[str]) -> None:
        """Write lines to a new file in batches, without holding them all in memory."""
        with closing(self._fs.create(self._path, False)) as stream:
            for lines in batched(chain(*sections), _LINES_PER_WRITE):
                stream.write("".join(f"{line}\n" for line in lines).encode())

    def copy_to(self, path: str) -> None:
        """Copy this file to ``path``, which may be on another file system."""
        hadoop = self._jvm.org.apache.hadoop.fs
        target = hadoop.Path(path)
        target_fs = target.getFileSystem(self._settings)
        hadoop.FileUtil.copy(
            self._fs, self._path, target_fs, target, False, self._settings
        )

    def rename_to(self, path: str) -> None:
        """Move a file created by this run to its final path."""
        target = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path, target):
            raise OSError(f"cannot create {path}")

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark a directory created by this run for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
