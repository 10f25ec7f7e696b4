"""Test hash postings against a brute-force aggregation."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support.compare import to_sorted_tuples
from wirewatch.llm.arrays import mix64
from wirewatch.llm.holders import HashPostings, map_with_postings


def test_each_block_receives_aggregates_for_its_shared_hashes(spark):
    hashes = mix64(np.arange(300) ** 2 % 211).view(np.int64).tolist()
    doc_ids = [-(2**63), 2**63 - 1, 0, 5, 9]
    rows = [
        (n % 7, doc_ids[n % 5], hash_value, 300 - n)
        for n, hash_value in enumerate([*hashes, *[3] * 40])
    ]
    expected = []
    for block, _, target_hash, target_pos in rows:
        occurrences = sorted(
            (doc_id, pos)
            for _, doc_id, hash_value, pos in rows
            if hash_value == target_hash
        )
        if occurrences[0][0] < occurrences[-1][0]:
            expected.append(
                (
                    block,
                    target_pos,
                    *occurrences[0],
                    occurrences[-1][0],
                    len(occurrences),
                )
            )

    def build_postings(batch: pa.RecordBatch) -> HashPostings:
        return HashPostings.single(
            *(batch[name].to_numpy() for name in ("hash", "doc_id", "place"))
        )

    column_names = ["block", "place", "first", "first_place", "last", "copies"]

    def join_postings(
        batch: pa.RecordBatch, shared_postings: HashPostings
    ) -> pa.RecordBatch:
        matched_indices, postings = shared_postings.look_up(batch["hash"].to_numpy())
        batch_columns = batch.select(["block", "place"]).take(matched_indices).columns
        aggregates = (
            postings.first,
            postings.place.astype(np.int64),
            postings.first + postings.spread,
            postings.copies,
        )
        return pa.record_batch([*batch_columns, *aggregates], column_names)

    blocks_df = spark.createDataFrame(
        rows, "block long, doc_id long, hash long, place long"
    )
    schema = ", ".join(f"{name} long" for name in column_names)
    result_df = map_with_postings(
        blocks_df, lit(1), build_postings, join_postings, schema
    )
    assert sorted(to_sorted_tuples(result_df, *column_names)) == sorted(expected)
