"""Read committed rows from a streaming query's output directory.

See :mod:`wirewatch.sources.objects` to read all of its files, including uncommitted ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wirewatch.schemas import PREDICTION_SCHEMA
from wirewatch.sources.files import StoragePath
from wirewatch.sources.tables import to_struct_type, create_local_dataframe


def read_committed(
    spark: SparkSession,
    path: str,
    schema: StructType | str = PREDICTION_SCHEMA,
    partitioned: bool = False,
) -> DataFrame:
    """Read a stream's output directory, or return an empty DataFrame if it does not exist.

    Spark uses the directory's commit log, so it skips files orphaned by a crash. Unless
    ``partitioned`` is set, files are read recursively and partition discovery is disabled.
    """
    if not StoragePath(spark, path).exists():
        return create_local_dataframe(spark, [], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", not partitioned)
    return reader.parquet(path).select(to_struct_type(schema).names)
