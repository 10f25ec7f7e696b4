"""Streaming sinks. Each sink function returns a writer that a :class:`Job` can start."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from wirewatch.functions.clock import DAY
from wirewatch.functions.numbers import floor_div
from wirewatch.operators.frames import join_null_safe
from wirewatch.session import cached
from wirewatch.sources.versions import BatchTable, PartitionedTable, VersionedFolders

# Default number of rows printed to the console per batch. All rows are still written to the table.
MAX_PRINTED_ROWS = 100

BatchHandler = Callable[[DataFrame, int], None]

_console_lock = threading.Lock()


def parquet_sink(
    stream: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append rows to a Parquet table exactly once, using Spark's commit log."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def print_rows(
    title: str, rows: DataFrame, batch_id: int, shown: int = MAX_PRINTED_ROWS
) -> None:
    """Print a stored batch's row count and its first ``shown`` rows, without truncating values."""
    row_count = rows.count()
    suffix = (
        f", of which {shown} are shown here and all are stored"
        if row_count > shown
        else ""
    )
    with _console_lock:
        print(f"{title}, batch {batch_id}: {row_count} rows{suffix}", flush=True)
        rows.show(shown, truncate=False)


def idempotent_sink(
    stream: DataFrame, table: VersionedFolders, handler: BatchHandler, output_mode: str
) -> DataStreamWriter:
    """Call ``handler`` only for batches that are not yet committed to ``table``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = table.last_number()
        if batch_id > last_committed_id:
            handler(batch_df, batch_id)
        elif batch_id == last_committed_id:
            # The job stopped between the table commit and Spark's checkpoint commit. The replayed
            # batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise ValueError(f"{table.root} was not written from this job's checkpoint")

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def batch_sink(
    stream: DataFrame,
    table: BatchTable,
    output_mode: str,
    reporter: BatchHandler | None = None,
) -> DataStreamWriter:
    """Append each batch to ``table``, in any output mode, then pass it to ``reporter`` if set."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_df = table.append(batch_df, batch_id)
        if reporter:
            reporter(written_df, batch_id)

    return idempotent_sink(stream, table, write_batch, output_mode)


def upsert(
    table: PartitionedTable, changes: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Upsert ``changes`` into ``table`` by ``keys``, rewriting only the affected partitions."""
    partitions = table.parts_of(changes)
    unchanged_df = join_null_safe(
        table.read(partitions), changes.select(*keys), keys, "left_anti"
    )
    table.replace(partitions, unchanged_df.unionByName(changes), batch_id)


def upsert_sink(
    aggregates: DataFrame,
    table: PartitionedTable,
    keys: Sequence[str],
    reporter: BatchHandler | None = None,
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting each batch."""

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            upsert(table, changes, keys, batch_id)
            if reporter:
                reporter(changes, batch_id)

    return idempotent_sink(aggregates, table, upsert_batch, "update")


def recompute_sink(
    stream: DataFrame,
    table: PartitionedTable,
    summarise: Callable[[DataFrame], DataFrame],
    earliest_affected_time: Column,
    recompute: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataStreamWriter:
    """Incrementally recompute a table where late data can change a sensor's subsequent rows.

    Each batch is aggregated by ``summarise``. ``earliest_affected_time`` is the earliest time, in
    microseconds, that a summary row can affect. For each sensor in the batch, stored rows from its
    earliest affected day onwards are replaced by ``recompute(affected_df, summary)``. Only
    partitions with changed rows are rewritten.

    The table is the only state, so no watermark is needed and late rows are not dropped.
    """

    def recompute_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(summarise(batch_df)) as summary:
            first_day = floor_div(F.min(earliest_affected_time), DAY).alias("first_day")
            first_day_by_bucket = dict(
                summary.groupBy(table.bucket).agg(first_day).collect()
            )
            if not first_day_by_bucket:
                return
            partitions = [
                p
                for p in table.parts()
                if p.bucket in first_day_by_bucket
                and p.day >= first_day_by_bucket[p.bucket]
            ]
            sensor_first_days = summary.groupBy("sensor_id").agg(first_day)
            existing_df = join_null_safe(
                table.read(partitions), sensor_first_days, ["sensor_id"], "left"
            )
            is_affected = coalesce(table.day >= col("first_day"), lit(False))
            affected_df = existing_df.where(is_affected).drop("first_day")
            unaffected_df = existing_df.where(~is_affected).drop("first_day")
            with cached(
                recompute(affected_df, summary).select(affected_df.columns)
            ) as recomputed_df:
                grouped_rows = affected_df.union(recomputed_df).groupBy(
                    affected_df.columns
                )
                changed_partitions = table.parts_of(
                    grouped_rows.count().where("count = 1")
                )
                table.replace(
                    changed_partitions,
                    table.within(
                        unaffected_df.union(recomputed_df), changed_partitions
                    ),
                    batch_id,
                )

    return idempotent_sink(stream, table, recompute_batch, "append")
