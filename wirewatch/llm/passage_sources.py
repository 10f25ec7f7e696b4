"""Exact search for earlier documents that contain given passages or near-duplicates of them.

A *region* is a contiguous range of one document's tokens. A source of a passage contains its first
token, its last token and most of the others, so passages with too many tokens missing from all
earlier regions are pruned without a comparison. The rest are deduplicated by content. Each is then
compared with the documents that contain its *anchor*, the rarer of its first and last tokens, until
a source is found. The comparisons are partitioned into *cells* of bounded size.

Both sides are grouped by the anchor's *home*, the first document that contains it. Neighbouring
anchors usually share a home, so overlapping passages are shuffled as a single run of tokens, as are
overlapping excerpts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wirewatch.llm.arrays import RaggedArray, group_bounds, concat_ranges, unique_counts
from wirewatch.llm.frames import settle
from wirewatch.llm.passage_candidates import candidate_regions
from wirewatch.llm.salting import join_salted
from wirewatch.operators.frames import broadcast_if_small
from wirewatch.sources.scratch import RollingCheckpoint

# Approximate number of runs, and of excerpts, per cell. Affects only task size.
_CELL_ROWS = 512

# All passages in a run start within a range of this many tokens.
_PASSAGES_PER_RUN = 128

# Approximate number of pairs compared per batch, which bounds a cell's memory usage.
_PAIR_BATCH_SIZE = 1 << 15


def find_sources(regions: DataFrame, span: int, slack: int) -> DataFrame:
    """Return ``doc_id``, ``version``, ``start`` and ``source`` for each open passage with a source.

    Each row of ``regions`` has an id, ``region``, and the ``tokens`` of one ``version`` of a
    ``doc_id`` from offset ``start``. ``open`` lists the offsets in ``tokens`` where the passages to
    search for begin, and ``block`` identifies a group of regions that fits in memory. A passage has
    ``span`` tokens, of which up to ``slack`` may be missing from its source.
    """
    candidates = RollingCheckpoint(settle).advance(
        candidate_regions, regions, span, slack
    )
    passages = candidates.select(
        "region", "doc_id", "version", "start", inline("passages")
    )
    first = F.min(struct("doc_id", "region", "place", "anchor", "home")).alias("first")
    deduped = passages.groupBy("content").agg(first, count("*").alias("copies"))
    deduped = settle(deduped.select("content", "copies", "first.*"))

    runs = settle(_passage_runs(deduped, candidates, span))
    matches = _match_passages(
        runs, settle(_excerpts(candidates, runs, span, slack)), span, slack
    )
    sources = deduped.select("content", col("doc_id").alias("source")).union(
        matches.drop("run")
    )
    sources = sources.groupBy("content").agg(F.min("source").alias("source"))
    joined = join_salted(
        passages, sources, "content", sizes=deduped.select("content", "copies")
    )
    start = (col("start") + col("place")).alias("start")
    return joined.where("source < doc_id").select("doc_id", "version", start, "source")


def _passage_runs(passages: DataFrame, regions: DataFrame, span: int) -> DataFrame:
    """Group neighbouring ``passages`` by home into runs, with the ``tokens`` that they cover."""

    def rebase_offset(passage: Column) -> Column:
        return passage.withField("place", passage["place"] - col("low"))

    return (
        passages.groupBy("region", "home", floor(col("place") / _PASSAGES_PER_RUN))
        .agg(
            F.min("content").alias("run"),
            F.min("place").alias("low"),
            (F.max("place") - F.min("place") + span).alias("length"),
            collect_list(struct("place", "content", "anchor")).alias("passages"),
        )
        .join(
            regions.where(size("passages") > 0).select("region", "doc_id", "tokens"),
            "region",
        )
        .withColumn("tokens", F.slice("tokens", col("low") + 1, "length"))
        .withColumn("passages", transform("passages", rebase_offset))
        .select("home", "doc_id", "tokens", "run", "passages")
    )


def _excerpts(regions: DataFrame, runs: DataFrame, span: int, slack: int) -> DataFrame:
    """Return the distinct excerpts around the passages' anchors, each with its first document."""
    anchors = runs.select(explode("passages.anchor").alias("token"), "home")
    query_tokens = anchors.union(runs.select(explode("tokens"), lit(None)))
    query_tokens = settle(
        query_tokens.groupBy("token").agg(F.max("home").alias("home"))
    )
    # Both join sides come directly from a shuffle, so AQE can split partitions of skewed tokens.
    hits = settle(
        regions.select("region", "tokens", explode("offered").alias("place"))
        .select("region", "place", get("tokens", "place").alias("token"))
        .join(query_tokens, "token")
        .drop("token")
    )
    hits = hits.groupBy("region").agg(
        collect_set(struct("place", "home")).alias("hits")
    )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_anchor_excerpts(batch, span, slack) for batch in batches)

    return (
        regions.select("region", "doc_id", "tokens")
        .join(hits, "region")
        .mapInArrow(
            extract_excerpts,
            "home long, doc_id long, tokens array<long>, anchors array<int>",
        )
        .groupBy("home", "tokens", "anchors")
        .agg(F.min("doc_id").alias("doc_id"))
    )


def _extract_anchor_excerpts(
    regions: pa.RecordBatch, span: int, slack: int
) -> pa.RecordBatch:
    """Extract one excerpt around each group of nearby ``anchors`` that share a home.

    Tokens that occur in no passage are zeroed, so that excerpts differing only in those tokens can
    be deduplicated.
    """
    radius = span + slack
    tokens = RaggedArray.of_lists(regions["tokens"])
    hits = regions["hits"].flatten()
    rows = regions["hits"].value_parent_indices().to_numpy()
    positions = tokens.bounds[rows] + hits.field("place").to_numpy()
    sorted_positions = np.sort(positions)
    masked = np.zeros_like(tokens.values)
    masked[sorted_positions] = tokens.values[sorted_positions]

    homes = hits.field("home").fill_null(0).to_numpy()
    lows, highs = sorted_positions.searchsorted(tokens.around(positions, radius))
    is_anchor = hits.field("home").is_valid().to_numpy(zero_copy_only=False)
    anchor_idx = np.flatnonzero(is_anchor & (highs - lows >= span - slack))
    anchor_idx = anchor_idx[np.lexsort((positions[anchor_idx], homes[anchor_idx]))]
    rows, positions, homes, lows, highs = (
        arr[anchor_idx] for arr in (rows, positions, homes, lows, highs)
    )

    bounds = group_bounds(
        homes, rows, np.cumsum(np.diff(positions, prepend=0) > 2 * radius)
    )
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    starts = sorted_positions[lows[first_idx]]
    sizes = sorted_positions[highs[last_idx] - 1] + 1 - starts
    anchors = (positions - np.repeat(starts, np.diff(bounds))).astype(np.int32)
    return pa.record_batch(
        {
            "home": homes[first_idx],
            "doc_id": regions["doc_id"].take(rows[first_idx]),
            "tokens": RaggedArray.of_sizes(
                masked[concat_ranges(starts, sizes)], sizes
            ).lists(),
            "anchors": RaggedArray(anchors, bounds).lists(),
        }
    )


def _find_oversized_groups(df: DataFrame, output_col: str) -> DataFrame:
    """Return the homes with too many rows for one cell, and the number of splits each needs."""
    split_counts = df.groupBy("home").agg(
        ceil(count("*") / _CELL_ROWS).alias(output_col)
    )
    return broadcast_if_small(settle(split_counts.where(col(output_col) > 1)))


def _assign_cells(excerpts: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Assign each home's earliest excerpts to ``cell`` 0 and hash-partition the rest."""
    rank = row_number().over(Window.partitionBy("home").orderBy("doc_id"))
    ranked = excerpts.join(cell_counts, "home").select(
        "home", "cells", "doc_id", rank.alias("rank")
    )
    cutoffs = ranked.where(col("rank") <= _CELL_ROWS).groupBy("home", "cells")
    cutoffs = broadcast_if_small(settle(cutoffs.agg(F.max("doc_id").alias("last"))))
    hashed_cell = 1 + pmod(xxhash64("tokens"), col("cells") - 1)
    cell = when(col("doc_id") > col("last"), hashed_cell).otherwise(0)
    return (
        excerpts.join(cutoffs, "home", "left")
        .withColumn("cell", cell)
        .drop("cells", "last")
    )


def _match_passages(
    runs: DataFrame, excerpts: DataFrame, span: int, slack: int
) -> DataFrame:
    """Return ``run``, ``content`` and ``source`` for the passages that match an excerpt.

    Cell 0 holds the earliest excerpts and resolves almost all passages in a near-duplicate group,
    so only unmatched passages are replicated to the other cells. The earliest source is found in
    either case.
    """

    def is_unmatched(passage: Column) -> Column:
        return isnull("explained") | ~array_contains("explained", passage["content"])

    cell_counts = _find_oversized_groups(excerpts, "cells")
    initial_runs = runs.withColumn("cell", lit(0))
    if cell_counts.isEmpty():
        return _compare_salted(
            initial_runs, excerpts.withColumn("cell", lit(0)), span, slack
        )
    partitioned = _assign_cells(excerpts, cell_counts)
    initial_matches = _compare_salted(
        initial_runs, partitioned.where("cell = 0"), span, slack
    )
    unmatched = (
        runs.join(cell_counts, "home")
        .join(
            initial_matches.groupBy("run").agg(
                collect_list("content").alias("explained")
            ),
            "run",
            "left",
        )
        .withColumn("passages", F.filter("passages", is_unmatched))
        .where(size("passages") > 0)
        .withColumn("cell", explode(sequence(lit(1), col("cells") - 1)))
        .drop("cells", "explained")
    )
    return initial_matches.union(
        _compare_salted(unmatched, partitioned.where("cell > 0"), span, slack)
    )


def _compare_salted(
    runs: DataFrame, excerpts: DataFrame, span: int, slack: int
) -> DataFrame:
    """Compare runs with their cell's excerpts, salting the runs and replicating the excerpts."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        return _find_first_sources(cell, span, slack)

    salt_counts = _find_oversized_groups(runs.select("home", "run").distinct(), "lanes")
    run_salt = zeroifnull(pmod("run", "lanes"))
    all_salts = explode(sequence(lit(0), coalesce("lanes", lit(1)) - 1))
    salted = runs.join(salt_counts, "home", "left").withColumn("lane", run_salt)
    replicated = excerpts.join(salt_counts, "home", "left").withColumn(
        "lane", all_salts
    )
    cells = salted.unionByName(replicated, allowMissingColumns=True).groupBy(
        "home", "cell", "lane"
    )
    return settle(
        cells.applyInArrow(compare_cell, "run long, content long, source long")
    )


def _find_first_sources(cell: pa.Table, span: int, slack: int) -> pa.Table:
    """Find each passage's earliest source among the excerpts (the rows with a null ``run``)."""
    runs = cell.filter(cell["run"].is_valid())
    excerpts = cell.filter(cell["run"].is_null())
    run_tokens, excerpt_tokens = (
        RaggedArray.of_lists(rows["tokens"].combine_chunks())
        for rows in (runs, excerpts)
    )
    passages = runs["passages"].combine_chunks()
    rows = passages.value_parent_indices().to_numpy()
    starts, contents, anchors = (
        field.to_numpy() for field in passages.flatten().flatten()
    )
    doc_ids = runs["doc_id"].to_numpy()[rows]
    starts = run_tokens.bounds[rows] + starts

    anchor_offsets = RaggedArray.of_lists(excerpts["anchors"].combine_chunks())
    positions = excerpt_tokens.bounds[anchor_offsets.owners] + anchor_offsets.values
    candidate_ids = excerpts["doc_id"].to_numpy()[anchor_offsets.owners]
    order = np.lexsort((candidate_ids, excerpt_tokens.values[positions]))
    positions, candidate_ids = positions[order], candidate_ids[order]
    cursors, stops = (
        excerpt_tokens.values[positions].searchsorted(anchors, side)
        for side in ("left", "right")
    )

    # Probe the documents that contain each passage's anchor in id order, in growing batches.
    matcher = _PassageMatcher(run_tokens.values, starts, excerpt_tokens, span, slack)
    sources = doc_ids.copy()
    pending = np.flatnonzero(cursors < stops)
    batch_size = 0
    while len(pending := pending[candidate_ids[cursors[pending]] < sources[pending]]):
        batch_size = max(min(2 * batch_size, _PAIR_BATCH_SIZE // len(pending)), 1)
        counts = np.minimum(stops[pending] - cursors[pending], batch_size)
        passage_idx = np.repeat(pending, counts)
        probe_idx = concat_ranges(cursors[pending], counts)
        matches = matcher.explained(passage_idx, positions[probe_idx])
        np.minimum.at(sources, passage_idx[matches], candidate_ids[probe_idx[matches]])
        cursors[pending] += counts
        pending = pending[cursors[pending] < stops[pending]]
    has_source = sources < doc_ids
    run_ids = runs["run"].take(rows[has_source])
    return pa.table(
        {"run": run_ids, "content": contents[has_source], "source": sources[has_source]}
    )


class _PassageMatcher:
    """Matches passages against the tokens around given positions in a set of excerpts."""

    def __init__(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        excerpts: RaggedArray,
        span: int,
        slack: int,
    ):
        self._excerpts = excerpts
        self._reach = span + slack
        self._needed = span - slack
        vocabulary, codes = np.unique(tokens, return_inverse=True)
        passages = codes[starts[:, None] + np.arange(span)]
        sorted_codes = np.sort(passages)
        # Each source token can match only once, so rank the occurrences of each repeated token.
        is_new = np.diff(sorted_codes, prepend=-1) != 0
        ranks = np.arange(span) - np.maximum.accumulate(
            is_new * np.arange(span), axis=1
        )
        # Prepend the first and last tokens, which each need only one occurrence.
        self._codes = np.hstack([passages[:, [0, -1]], sorted_codes])
        self._earlier = np.zeros(self._codes.shape, np.min_scalar_type(span))
        self._earlier[:, 2:] = ranks

        vocab_idx = pc.index_in(excerpts.values, pa.array(vocabulary))
        positions = np.flatnonzero(vocab_idx.is_valid())
        excerpt_codes = vocab_idx.drop_null().to_numpy().astype(np.int64)
        self._places = np.append(
            np.sort((excerpt_codes << 32) + positions), np.iinfo(np.int64).max
        )
        self._rows = excerpts.owners * len(vocabulary)
        self._copies = np.zeros(
            len(excerpts.sizes) * len(vocabulary), self._earlier.dtype
        )
        keys, counts = unique_counts(self._rows[positions] + excerpt_codes)
        self._copies[keys] = np.minimum(counts, span)

    def explained(self, passages: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the indices of the matching (passage, anchor) pairs.

        A pair matches if the passage's first, last and most other tokens occur near the anchor.
        """
        # Cheap prefilter: most pairs fail even when tokens may occur anywhere in the excerpt.
        row_offsets = self._rows[anchors]
        has_first, has_last = (
            self._copies[row_offsets + self._codes[passages, end]] > 0 for end in (0, 1)
        )
        pairs = np.flatnonzero(has_first & has_last)
        counts = self._copies[row_offsets[pairs, None] + self._codes[passages[pairs]]]
        pairs = pairs[self._suffices(counts > self._earlier[passages[pairs]])]

        codes = self._codes[passages[pairs]] << 32
        ranks = self._earlier[passages[pairs]]
        lows, highs = self._excerpts.around(anchors[pairs], self._reach)[:, :, None]
        indices = self._places.searchsorted(codes + lows) + ranks
        return pairs[
            self._suffices(self._places.take(indices, mode="clip") < codes + highs)
        ]

    def _suffices(self, matched: np.ndarray) -> np.ndarray:
        return (
            matched[:, 0] & matched[:, 1] & (matched[:, 2:].sum(axis=1) >= self._needed)
        )
