"""Batch and streaming readers for Parquet tables, stored as a single file or a directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wirewatch import schemas
from wirewatch.session import get_parallelism
from wirewatch.sources.files import StoragePath, to_glob_pattern

_BATCH_BYTES_PER_TASK = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream."""
    return stream_parquet(
        spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name]
    )


def cluster_batch_bytes(spark: SparkSession) -> int:
    """Return a batch size in bytes, scaled to the cluster's parallelism to keep all tasks busy."""
    return get_parallelism(spark) * _BATCH_BYTES_PER_TASK


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path``.

    Each micro-batch reads whole files up to ``batch_bytes`` (default: :func:`cluster_batch_bytes`).
    """
    # By default the source ignores new files timestamped over a week before the latest it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    reader = reader.option(
        "maxBytesPerTrigger", batch_bytes or cluster_batch_bytes(spark)
    )
    # The file source accepts a directory or a glob pattern, but not a single file.
    return reader.parquet(
        to_glob_pattern(path) if StoragePath(spark, path).is_file() else path
    )


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL schema string, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as model nodes, using Arrow to avoid Python tasks."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_folders(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if no paths are given."""
    paths = list(paths)
    if not paths:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
