"""Write whole binary files from executor tasks, since Spark has no built-in sink for them."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from wirewatch.sources.files import ParsedUri, StoragePath, get_hadoop_setting


def to_arrow_s3_options(
    get_setting: Callable[[str], str | None], bucket: str
) -> dict[str, str | bool]:
    """Convert Hadoop S3A settings to Arrow S3 options. Per-bucket settings take precedence."""

    def get_s3a_setting(name: str) -> str | None:
        return get_setting(f"fs.s3a.bucket.{bucket}.{name}") or get_setting(
            f"fs.s3a.{name}"
        )

    scheme, _, host = (get_s3a_setting("endpoint") or "").rpartition("://")
    ssl_disabled = (get_s3a_setting("connection.ssl.enabled") or "").lower() == "false"
    options = {
        "access_key": get_s3a_setting("access.key"),
        "secret_key": get_s3a_setting("secret.key"),
        "session_token": get_s3a_setting("session.token"),
        "region": get_s3a_setting("endpoint.region"),
        "endpoint_override": host or None,
        "scheme": scheme or ("http" if ssl_disabled else "https"),
        "force_virtual_addressing": (get_s3a_setting("path.style.access") or "").lower()
        != "true",
    }
    return {name: value for name, value in options.items() if value is not None}


@dataclass(frozen=True)
class _Target:
    """Serializable URI and storage options for opening an output directory on an executor."""

    address: ParsedUri
    s3: dict[str, str | bool] = field(repr=False)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "_Target":
        uri = StoragePath(spark, root).address()
        if uri.scheme != "s3a":
            return cls(uri, {})
        return cls(
            uri,
            to_arrow_s3_options(
                lambda key: get_hadoop_setting(spark, key), uri.authority
            ),
        )

    def open(self) -> tuple[arrow_fs.FileSystem, str]:
        scheme, authority, path = self.address
        if self.s3:
            return arrow_fs.S3FileSystem(**self.s3), authority + path.rstrip("/")
        file_system, base_path = arrow_fs.FileSystem.from_uri(
            f"{scheme}://{authority}/"
        )
        return file_system, base_path.rstrip("/") + path.rstrip("/")


def write_files(
    objects_df: DataFrame,
    root: str,
    rename: Callable[[str], str] = str,
    accept: Callable[[pa.Buffer], bool] = lambda content: True,
) -> DataFrame:
    """Write each ``content`` that passes ``accept`` under ``root``, from the task that reads it.

    Returns each file's ``object_name`` and ``size``. Writes are lazy and run when the result is
    evaluated. Task retries are idempotent: they write the same bytes to the same paths.
    """
    target = _Target.at(objects_df.sparkSession, root)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = target.open()
        created_dirs = set()
        for batch in batches:
            batch = batch.filter(
                [accept(content.as_buffer()) for content in batch["content"]]
            )
            names = map(rename, batch["object_name"].to_pylist())
            for name, content in zip(names, batch["content"]):
                if ".." in name.split("/"):
                    raise ValueError(f"object name {name!r} leads out of the folder")
                parent_dir = f"{base_path}/{name}".rpartition("/")[0]
                if parent_dir not in created_dirs:
                    file_system.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                with file_system.open_output_stream(
                    f"{base_path}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.drop_columns("content")

    files_df = objects_df.selectExpr(
        "object_name", "bigint(length(content)) AS size", "content"
    )
    return files_df.mapInArrow(write_partition, "object_name string, size bigint")
