"""Find each block's hashes that occur in multiple documents, and the first document for each.

Hashes are pre-aggregated per block and shuffled as arrays, so even the most frequent hash is sent
only about once per block. Only hashes shared between documents are sent back to the blocks.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from wirewatch.llm.arrays import RaggedArray, group_bounds
from wirewatch.llm.frames import settle
from wirewatch.session import get_parallelism

# Shuffle the hashes in multiple passes to limit peak disk usage.
_NUM_PASSES = 2

# Target number of hashes per aggregation bucket. Only affects task size.
_HASHES_PER_BUCKET = 1 << 19

# Log2 of the number of rows per block. A task holds a whole block in memory.
_BLOCK_BITS = 11

_POSTINGS_SCHEMA = "hash array<long>, first array<long>, place array<int>, spread array<long>, copies array<long>"


class HashPostings(NamedTuple):
    """Per-hash occurrence counts (``copies``) across document ids ``first`` to ``first + spread``.

    ``place`` is the hash's earliest position in the first document.
    """

    hash: np.ndarray
    first: np.ndarray
    place: np.ndarray
    spread: np.ndarray
    copies: np.ndarray

    @classmethod
    def single(
        cls, hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray | int = 0
    ) -> Self:
        """Create one posting per hash, each for a single occurrence in one document."""
        positions = np.full(len(doc_ids), positions, np.int32)
        return cls(
            hashes, doc_ids, positions, np.zeros_like(doc_ids), np.ones_like(doc_ids)
        )

    @classmethod
    def of_lists(cls, table: pa.Table) -> Self:
        return cls._make(
            table[name].combine_chunks().flatten().to_numpy() for name in cls._fields
        )

    def lists(self, bounds: np.ndarray) -> dict[str, pa.ListArray]:
        return {
            name: RaggedArray(column, bounds).lists()
            for name, column in self._asdict().items()
        }

    def take(self, indices: np.ndarray) -> Self:
        return self._make(column[indices] for column in self)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, Self]:
        """Return the indices of the given hashes that have a posting, and the matching postings."""
        indices = pc.index_in(hashes, pa.array(self.hash))
        return np.flatnonzero(indices.is_valid()), self.take(
            indices.drop_null().to_numpy()
        )

    def totals(self) -> tuple[Self, np.ndarray]:
        """Aggregate by hash. Return the sorted postings and each input's index into them."""
        order = np.argsort(self.hash)
        hashes, first_ids, positions, spreads, counts = self.take(order)
        groups = RaggedArray(hashes, group_bounds(hashes))
        starts = groups.bounds[:-1]
        group_ids = groups.owners
        inverse = np.empty_like(order)
        inverse[order] = group_ids
        min_id = np.minimum.reduceat(first_ids, starts)
        positions[first_ids != min_id[group_ids]] = np.iinfo(positions.dtype).max
        min_position = np.minimum.reduceat(positions, starts)
        spread = np.maximum.reduceat(first_ids + spreads, starts) - min_id
        merged = (
            hashes[starts],
            min_id,
            min_position,
            spread,
            np.add.reduceat(counts, starts),
        )
        return self._make(merged), inverse


def assign_blocks(df: DataFrame) -> DataFrame:
    """Assign a ``block`` id to adjacent rows of bounded size. Ids are stable once materialized."""
    return df.withColumn(
        "block", shiftright(monotonically_increasing_id(), _BLOCK_BITS)
    )


def map_with_postings(
    df: DataFrame,
    hashes_per_row: Column,
    extract_postings: Callable[[pa.RecordBatch], HashPostings],
    func: Callable[[pa.RecordBatch, HashPostings], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each materialized block and the postings of its shared hashes.

    ``extract_postings`` returns a batch's postings, and ``hashes_per_row`` may be an estimate.
    Buckets cover equal ranges of the 64-bit hash space, so hashes must be uniformly distributed.
    """

    def process_block(block: pa.Table, postings: pa.Table) -> pa.Table:
        return pa.table(
            func(pa.concat_batches(block.to_batches()), HashPostings.of_lists(postings))
        )

    num_hashes = df.agg(F.sum(hashes_per_row)).first()[0] or 0
    num_buckets = max(
        math.ceil(num_hashes / _NUM_PASSES / _HASHES_PER_BUCKET),
        get_parallelism(df.sparkSession),
    )
    postings_by_pass = (
        settle(_find_shared_postings(df, extract_postings, pass_index, num_buckets))
        for pass_index in range(_NUM_PASSES)
    )
    shared_postings = reduce(DataFrame.union, postings_by_pass)

    def run_pass(pass_index: int) -> DataFrame:
        in_pass = pmod(xxhash64("block"), lit(_NUM_PASSES)) == pass_index
        blocks, block_postings = (
            side.where(in_pass).groupBy("block") for side in (df, shared_postings)
        )
        return settle(
            blocks.cogroup(block_postings).applyInArrow(process_block, schema)
        )

    return reduce(DataFrame.union, map(run_pass, range(_NUM_PASSES)))


def _find_shared_postings(
    df: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], HashPostings],
    pass_index: int,
    num_buckets: int,
) -> DataFrame:
    """Return per-block postings for the hashes in this pass that occur in multiple documents."""

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_bounds = group_bounds(batch["block"].to_numpy())
            for block in map(batch.slice, block_bounds[:-1], np.diff(block_bounds)):
                postings = extract_postings(block)
                merged, _ = postings.take(
                    np.flatnonzero(postings.hash % _NUM_PASSES == pass_index)
                ).totals()
                bucket_ids = (merged.hash >> 32) * num_buckets >> 32
                bounds = group_bounds(bucket_ids)
                block_ids = pa.repeat(block["block"][0], len(bounds) - 1)
                keys = {"bucket": bucket_ids[bounds[:-1]], "block": block_ids}
                yield pa.record_batch(keys | merged.lists(bounds))

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        merged, inverse = HashPostings.of_lists(bucket).totals()
        is_shared = merged.spread[inverse] != 0
        source_rows = RaggedArray.of_lists(bucket["hash"].combine_chunks()).owners[
            is_shared
        ]
        bounds = group_bounds(source_rows)
        posting_lists = merged.take(inverse[is_shared]).lists(bounds)
        return pa.table(
            {"block": bucket["block"].take(source_rows[bounds[:-1]]), **posting_lists}
        )

    bucketed_postings = df.mapInArrow(
        partition_postings, f"bucket long, block long, {_POSTINGS_SCHEMA}"
    )
    return bucketed_postings.groupBy("bucket").applyInArrow(
        aggregate_bucket, f"block long, {_POSTINGS_SCHEMA}"
    )
