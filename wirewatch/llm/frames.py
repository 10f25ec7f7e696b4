"""DataFrame helpers that the corpus operators share."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema

from wirewatch.operators.frames import broadcast_if_small
from wirewatch.session import default_settings
from wirewatch.sources.scratch import materialize
from wirewatch.sources.tables import to_struct_type

SLICE_BYTES = 1 << 20
MIN_ROW_BYTES = 256

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid Unicode, with null read as empty."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """Narrow documents to ``doc_id`` and ``text``, so that no other column can get in the way."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, sanitize_text().alias("text"), *more)


def settle(rows: DataFrame) -> DataFrame:
    """Write a step's result to the shared folder, and free the shuffle files that led to it."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose key is (``semi``) or is not (``anti``) in a column of short keys.

    The keys are counted. A few are broadcast, which leaves the texts where they are.
    """
    wanted = broadcast_if_small(keys.toDF("wanted_key"))
    return rows.join(wanted, key == wanted["wanted_key"], how)


def use_small_batches(spark: SparkSession) -> None:
    """Have the session pass texts to Python 4 MiB at a time, unless its user has chosen a size.

    Several copies of a batch lie outside the heap, and Spark's default would let each reach 64 MiB.
    The setting stays, as it is read only when a lazy result is computed.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, each of about ``limit`` bytes plus its first text."""
    weights = np.maximum(pc.binary_length(texts).to_numpy(), MIN_ROW_BYTES)
    marks = np.cumsum(weights, dtype=np.int64) // limit
    cuts = [*np.flatnonzero(np.diff(marks, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to slices that are small in the column ``by``, which bounds its memory.

    Columns of ``schema`` that ``work`` does not return are taken from its input.
    """
    use_small_batches(rows.sparkSession)
    target = to_arrow_schema(to_struct_type(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch[by], limit):
                given = batch[part]
                made = work(given)
                columns = [
                    made[name] if name in made else given[name] for name in target.names
                ]
                yield pa.record_batch(columns, schema=target)
        pa.default_memory_pool().release_unused()

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)
