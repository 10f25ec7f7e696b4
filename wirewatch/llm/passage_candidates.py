"""Candidate pruning for duplicate passages and their sources, using token postings."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from wirewatch.llm.arrays import RaggedArray, hash_ngrams
from wirewatch.llm.holders import HashPostings, map_with_postings

_CANDIDATES_SCHEMA = (
    "region long, doc_id long, version long, start int, tokens array<long>, offered array<int>, "
    "passages array<struct<place: int, content: long, anchor: long, home: long>>"
)


def candidate_regions(regions: DataFrame, span: int, slack: int) -> DataFrame:
    """Return the regions that may contain a duplicate passage or the source of one.

    ``passages`` lists the unresolved passages with enough tokens found across all earlier
    documents. Each has a ``content`` hash, an ``anchor`` (the rarer of its first and last tokens)
    and a ``home`` (the first document containing the anchor). ``offered`` lists the positions of
    tokens that also occur in a later document, where they are dense enough to match a passage.
    """
    select_fn = partial(_select_candidates, span=span, slack=slack)
    return map_with_postings(
        regions, size("tokens"), _token_postings, select_fn, _CANDIDATES_SCHEMA
    )


def _token_postings(regions: pa.RecordBatch) -> HashPostings:
    tokens = RaggedArray.of_lists(regions["tokens"])
    return HashPostings.single(
        tokens.values, np.repeat(regions["doc_id"].to_numpy(), tokens.sizes)
    )


def _select_candidates(
    regions: pa.RecordBatch, shared: HashPostings, span: int, slack: int
) -> pa.RecordBatch:
    tokens = RaggedArray.of_lists(regions["tokens"])
    passage_offsets = RaggedArray.of_lists(regions["open"])
    positions, postings = shared.look_up(tokens.values)
    rows = tokens.owners[positions]
    doc_ids = regions["doc_id"].to_numpy()[rows]

    match_counts = np.zeros(len(tokens.values), np.int64)
    match_counts[positions] = postings.copies * (postings.first < doc_ids)
    prefix_sums = np.concatenate([[0], np.cumsum(match_counts > 0)])
    starts = (
        np.repeat(tokens.bounds[:-1], passage_offsets.sizes) + passage_offsets.values
    )
    is_candidate = prefix_sums[starts + span] - prefix_sums[starts] >= span - slack
    is_candidate &= (match_counts[starts] > 0) & (match_counts[starts + span - 1] > 0)
    starts, ends = starts[is_candidate], starts[is_candidate] + span - 1
    anchor_positions = np.where(
        match_counts[starts] <= match_counts[ends], starts, ends
    )
    fields = {
        "place": passage_offsets.values[is_candidate],
        "content": hash_ngrams(tokens.values.view(np.uint64), span).view(np.int64)[
            starts
        ],
        "anchor": tokens.values[anchor_positions],
        "home": postings.first[positions.searchsorted(anchor_positions)],
    }
    passages = RaggedArray.of_sizes(
        pa.record_batch(fields).to_struct_array(), passage_offsets.sums(is_candidate)
    )

    source_indices = np.flatnonzero(postings.first + postings.spread > doc_ids)
    lower, upper = positions[source_indices].searchsorted(
        tokens.around(positions[source_indices], 2 * (span + slack))
    )
    source_indices = source_indices[upper - lower >= span - slack]
    local_offsets = (
        positions[source_indices] - tokens.bounds[rows[source_indices]]
    ).astype(np.int32)
    source_offsets = RaggedArray(
        local_offsets, positions[source_indices].searchsorted(tokens.bounds)
    )

    result = regions.select(["region", "doc_id", "version", "start", "tokens"])
    result = result.append_column("offered", source_offsets.lists())
    result = result.append_column("passages", passages.lists())
    return result.filter(passages.sizes + source_offsets.sizes > 0)
