"""Cross-document passage deduplication using compact windows (Peng et al., 2023).

A document's *tokens* are its word shingles, and a *passage* is any ``min_words`` consecutive words.
For a given hash function, each node of the Cartesian tree over the token hashes is the min-hash of
every passage that contains the node and lies within its subtree. A single row, a *compact window*,
therefore represents a whole interval of passages, and there are only about two windows per
``min_words`` words.

Each window is first matched to the earliest document with the same min-hash. Where the intervals of
enough hash functions overlap and point to the same position in that source, the match is verified
by comparing tokens, which resolves most duplicates. However, that document may only resemble a
passage or contain part of it. Every remaining passage that shares at least one min-hash with any
document is therefore matched against all other such passages by the exact search in
:mod:`wirewatch.llm.passage_sources`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    greatest,
    isnotnull,
    lead,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wirewatch.llm.arrays import (
    RaggedArray,
    group_bounds,
    hash_ngrams,
    concat_ranges,
    mix64,
    word_shingles,
)
from wirewatch.llm.frames import (
    Columns,
    filter_by_keys,
    map_slices,
    settle,
    select_texts,
)
from wirewatch.llm.holders import HashPostings, assign_blocks, map_with_postings
from wirewatch.llm.passage_sources import find_sources
from wirewatch.llm.salting import join_salted
from wirewatch.sources.scratch import RollingCheckpoint

_TOKEN_BYTES = 8

# Maximum number of words that insertions and deletions may shift a passage relative to its source.
_MAX_DRIFT = 64

# Maximum passages per region. Longer intervals are split into several regions to keep rows small.
_REGION_PASSAGES = 1024

# Number of windows packed into each row, and their binary layout.
_WINDOWS_PER_ROW = 256
_WINDOW_DTYPE = np.dtype(
    [
        ("min_hash", "<i8"),
        ("doc_id", "<i8"),
        ("place", "<i4"),
        ("start", "<i4"),
        ("stop", "<i4"),
    ]
)

# Ties between hashes are broken by hashed position, which keeps trees shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Matching criteria and min-hash settings for duplicate passage detection.

    A passage is a duplicate if the source contains enough of its tokens, at about the same
    position, to reach a Jaccard similarity of ``threshold``. A removed span begins and ends with a
    token that occurs in the source.

    A duplicate pair is missed only if none of its min-hashes match. If its tokens are distinct,
    that probability is at most ``(1 - threshold) ** hashes``: 64 in a million by default. ``votes``
    is the number of min-hashes that must match for the earliest document containing them to be
    checked ahead of the others.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    votes: int = 2

    @property
    def span(self) -> int:
        """The number of tokens in a passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """The number of a passage's tokens that may be missing from its source."""
        overlap = np.arange(self.span)
        return int((overlap >= self.threshold * (2 * self.span - overlap)).sum())


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages that have an exact or near-duplicate in a document with a lower id.

    For each row, returns ``doc_id``, ``shares_passage`` (as a duplicate or as the source of one),
    ``removed_words``, ``spans`` (the removed ranges, in code points, end exclusive) and the
    remaining ``text``. No passage remains verbatim in two documents. Edited passages are detected
    up to the miss probability given in :class:`PassageSearchConfig`, regardless of what else the
    earlier documents contain. Words are split on ASCII whitespace and A to Z are lower-cased.

    Duplicates within one document are kept, as are duplicates among rows that share an id; the
    spans for each such row are computed from its own text. Texts shorter than a passage and rows
    with a null id are unchanged, and a null text becomes empty. Other columns are ignored.
    """
    texts = select_texts(docs).withColumn("version", xxhash64("text"))
    duplicates = RollingCheckpoint(settle).advance(
        _find_repeats, texts.where(isnotnull("doc_id")), search
    )
    ranges = duplicates.groupBy("doc_id", "version")
    ranges = ranges.agg(collect_set(array("start", "stop")).alias("cuts"))
    sources = duplicates.select(
        col("source").alias("doc_id"), lit(True).alias("is_source")
    )
    # Aggregate to one row per id so that the texts are shuffled only once.
    versions = map_from_entries(collect_list(struct("version", "cuts"))).alias(
        "versions"
    )
    doc_matches = (
        ranges.groupBy("doc_id")
        .agg(versions)
        .join(sources.distinct(), "doc_id", "full")
    )

    row_ranges = try_element_at("versions", "version")
    shares_passage = row_ranges.isNotNull() | col("is_source").isNotNull()
    annotated = texts.join(doc_matches.hint("shuffle_hash"), "doc_id", "left")
    annotated = annotated.select(
        "doc_id",
        "text",
        row_ranges.alias("cuts"),
        shares_passage.alias("shares_passage"),
    )

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(batch["text"].to_pylist(), batch["cuts"].to_pylist())
        results = (
            _remove_passages(text, ranges, search.min_words) for text, ranges in rows
        )
        return dict(zip(("removed_words", "spans", "text"), zip(*results)))

    spans_type = "array<struct<start: long, end: long>>"
    schema = f"doc_id long, shares_passage boolean, removed_words long, spans {spans_type}, text string"
    return map_slices(annotated, deduplicate_batch, schema)


def compact_windows(hashes: RaggedArray, span: int) -> np.ndarray:
    """Build the Cartesian tree of each row, down to subtrees of ``span`` hashes.

    Returns four arrays with one entry per node: its row, its position, and ``start`` and ``stop``,
    which bound the start positions of the length-``span`` windows whose minimum is that node. All
    trees are built together, one level at a time.
    """
    offsets = hashes.bounds[:-1]
    positions = (
        np.arange(len(hashes.values)) - np.repeat(offsets, hashes.sizes)
    ).astype(np.uint32)
    ranks = np.append(
        hashes.values >> 32 << 32 | positions * np.uint32(_HASH_MULTIPLIER),
        np.uint64(0),
    )

    levels = [np.empty((4, 0), np.int64)]
    rows = np.arange(len(offsets))
    lows = np.zeros_like(offsets)
    highs = hashes.sizes
    while (can_split := highs - lows >= span).any():
        rows = rows[can_split]
        lows = lows[can_split]
        highs = highs[can_split]
        bounds = np.column_stack([lows, highs]) + offsets[rows, None]
        min_ranks = np.minimum.reduceat(ranks, bounds.ravel())[::2]
        roots = (
            min_ranks.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        starts = np.maximum(lows, roots - span + 1)
        stops = np.minimum(roots, highs - span) + 1
        levels.append(np.array([rows, roots, starts, stops]))
        rows = np.repeat(rows, 2)
        lows = np.ravel([lows, roots + 1], "F")
        highs = np.ravel([roots, highs], "F")
    return np.hstack(levels)


def _find_repeats(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the ``source`` of the duplicate passages that begin in word range ``[start, stop)``."""
    checkpoint = RollingCheckpoint(settle)
    intervals = checkpoint.advance(
        lambda: _find_overlaps(_shared_windows(texts, search), search)
    )
    checked = checkpoint.advance(
        lambda: assign_blocks(_verify(intervals, texts, search))
    )

    regions = checked.where(col("source").isNull())
    region_id = xxhash64("doc_id", "version", "stop").alias("region")
    regions = regions.select(
        region_id, "block", "doc_id", "version", "start", "tokens", "open"
    )
    fallback_matches = find_sources(regions, search.span, search.slack).withColumn(
        "stop", col("start") + 1
    )
    confirmed = checked.where(col("source").isNotNull())
    return confirmed.drop("tokens", "open", "block").unionByName(fallback_matches)


def _shared_windows(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the windows whose min-hash occurs in earlier documents, with the first as ``source``.

    Rows with a null source cover the windows whose min-hash occurs in any other document.
    """

    def build_windows(batch: pa.RecordBatch) -> Columns:
        tokens = word_shingles(batch["text"], search.shingle_words)
        nodes_per_seed = []
        for seed in mix64(np.arange(search.hashes)):
            hashes = mix64(tokens.values ^ seed)
            nodes = compact_windows(RaggedArray(hashes, tokens.bounds), search.span)
            # Minima are biased towards small values, so rehash them to balance the tasks.
            minima = mix64(hashes[tokens.bounds[nodes[0]] + nodes[1]]).view(np.int64)
            nodes_per_seed.append(np.vstack([nodes, minima]))
        rows, positions, starts, stops, minima = np.hstack(nodes_per_seed)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        windows = np.asarray(
            np.rec.fromarrays(
                [minima, doc_ids, positions, starts, stops], _WINDOW_DTYPE
            )
        )
        offsets = range(0, len(windows), _WINDOWS_PER_ROW)
        return {
            "windows": [windows[i : i + _WINDOWS_PER_ROW].tobytes() for i in offsets]
        }

    def unpack_windows(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch["windows"].to_pylist()), _WINDOW_DTYPE)

    def build_postings(batch: pa.RecordBatch) -> HashPostings:
        windows = unpack_windows(batch)
        return HashPostings.single(
            windows["min_hash"], windows["doc_id"], windows["place"]
        )

    def filter_shared(batch: pa.RecordBatch, shared: HashPostings) -> pa.RecordBatch:
        windows = unpack_windows(batch)
        hits, postings = shared.look_up(windows["min_hash"])
        windows = windows[hits]
        doc_ids = windows["doc_id"]
        starts = windows["start"]
        stops = windows["stop"]
        columns = [
            doc_ids,
            starts,
            stops,
            postings.first,
            postings.place - windows["place"],
        ]
        merged = _merge_intervals(doc_ids, starts, stops)
        null_columns = (
            pa.nulls(len(merged[0]), dtype) for dtype in (pa.int64(), pa.int32())
        )
        names = ["doc_id", "start", "stop", "source", "shift"]
        candidates = pa.record_batch(columns, names).filter(postings.first < doc_ids)
        return pa.concat_batches(
            [candidates, pa.record_batch([*merged, *null_columns], names)]
        )

    packed = settle(
        assign_blocks(
            map_slices(texts.select("doc_id", "text"), build_windows, "windows binary")
        )
    )
    schema = "doc_id long, start int, stop int, source long, shift int"
    return map_with_postings(
        packed, lit(_WINDOWS_PER_ROW), build_postings, filter_shared, schema
    )


def _merge_intervals(
    ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping intervals for each id."""
    unique_ids, rows = np.unique(ids, return_inverse=True)
    lows = np.sort((rows << 32) + starts)
    highs = np.sort((rows << 32) + stops)
    bounds = group_bounds(np.cumsum(lows > np.roll(highs, 1)))
    lows = lows[bounds[:-1]]
    highs = highs[bounds[1:] - 1]
    return unique_ids[lows >> 32], lows.astype(np.int32), highs.astype(np.int32)


def _find_overlaps(windows: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Combine each document's intervals across hash functions with a sweep over their endpoints.

    Returns the intervals where enough hash functions agree on a ``source`` and on the ``shift``
    relative to it. Rows with a null source are intervals that share any min-hash with any document.
    """
    shift = F.round(col("shift") / _MAX_DRIFT).cast("int") * _MAX_DRIFT
    deltas = (
        windows.withColumn("shift", shift)
        .repartition("doc_id")
        .selectExpr(
            "doc_id",
            "source",
            "shift",
            "stack(2, start, 1, stop, -1) AS (start, change)",
        )
        .groupBy("doc_id", "source", "shift", "start")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
    window_spec = Window.partitionBy("doc_id", "source", "shift").orderBy("start")
    min_votes = when(col("source").isNull(), 1).otherwise(search.votes)
    is_covered = col("depth") >= min_votes
    was_covered = col("depth") - col("change") >= min_votes
    return (
        deltas.withColumn("depth", F.sum("change").over(window_spec))
        .where(is_covered != was_covered)
        .withColumn("stop", lead("start").over(window_spec))
        .where(is_covered)
        .select("doc_id", "source", "shift", "start", "stop")
    )


def _with_excerpts(
    intervals: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the intervals that have a source, with its surrounding tokens as ``excerpt``."""

    def tokenize(batch: pa.RecordBatch) -> Columns:
        tokens = word_shingles(batch["text"], search.shingle_words)
        return {
            "source": batch["doc_id"],
            "tokens": [row.tobytes() for row in tokens.rows()],
        }

    sources = filter_by_keys(
        texts, col("doc_id"), intervals.select("source").distinct()
    )
    sources = map_slices(sources.distinct(), tokenize, "source long, tokens binary")
    start = greatest(col("start") + col("shift") - search.span - _MAX_DRIFT, lit(0))
    stop = col("stop") + col("shift") + 2 * search.span + _MAX_DRIFT
    excerpt = col("tokens").substr(
        start * _TOKEN_BYTES + 1, (stop - start) * _TOKEN_BYTES
    )
    joined = join_salted(intervals.where(col("source").isNotNull()), sources, "source")
    return joined.select(*intervals.columns, excerpt.alias("excerpt"))


def _verify(
    intervals: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the confirmed intervals, plus the regions to search further (with a null source)."""
    candidates = (
        _with_excerpts(intervals, texts, search)
        .unionByName(intervals.where(col("source").isNull()), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(collect_list(struct("source", "start", "stop", "excerpt")).alias("claims"))
    )

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        tokens = word_shingles(batch["text"], search.shingle_words)
        flattened = batch["claims"].flatten()
        rows = batch["claims"].value_parent_indices().to_numpy()
        has_source = flattened.field("source").is_valid().to_numpy(zero_copy_only=False)
        is_matched, is_verbatim = np.zeros((2, len(tokens.values)), bool)
        fields = (field.to_pylist() for field in flattened.filter(has_source).flatten())
        confirmed = []
        for row, source, *candidate in zip(rows[has_source].tolist(), *fields):
            doc_slice = slice(*tokens.bounds[row : row + 2])
            runs = _verify_passages(
                tokens.values[doc_slice],
                is_matched[doc_slice],
                is_verbatim[doc_slice],
                *candidate,
                search,
            )
            confirmed += [(row, *run, source) for run in runs]
        columns = np.array(confirmed, np.int64).reshape(-1, 4).T
        matches = pa.table(list(columns), ["row", "start", "stop", "source"])

        # Exclude verbatim duplicates, since their source already represents them.
        is_candidate = _passage_start_mask(
            tokens, rows[~has_source], flattened.filter(~has_source), search.span
        )
        regions = _extract_regions(
            tokens, is_candidate & ~is_verbatim, is_matched, search
        )
        combined = pa.concat_tables([matches, regions], promote_options="default")
        result = {
            name: combined[name].combine_chunks() for name in combined.column_names
        }
        return result | {
            name: batch[name].take(result["row"]) for name in ("doc_id", "version")
        }

    schema = "doc_id long, version long, start int, stop int, source long"
    schema += ", tokens array<long>, open array<int>"
    candidate_docs = filter_by_keys(
        texts, col("doc_id"), intervals.select("doc_id").distinct()
    )
    return map_slices(candidate_docs.join(candidates, "doc_id"), verify_batch, schema)


def _verify_passages(
    tokens: np.ndarray,
    is_matched: np.ndarray,
    is_verbatim: np.ndarray,
    start: int,
    stop: int,
    excerpt: bytes,
    search: PassageSearchConfig,
) -> list[list[int]]:
    """Return the start and stop of each run of passages around an interval that match an excerpt.

    Sets ``is_matched`` in place for these passages, and also ``is_verbatim`` for exact matches.
    """
    span = search.span
    offset = max(start - span, 0)
    doc_tokens = tokens[offset : stop + 2 * span]
    source_tokens = np.frombuffer(excerpt, np.uint64)
    is_duplicate = _repeated_passage_mask(
        _matched_token_mask(doc_tokens, source_tokens), search
    )
    if not is_duplicate.any():
        return []
    doc_hashes = hash_ngrams(doc_tokens, span)
    source_hashes = np.sort(hash_ngrams(source_tokens, span))
    is_exact = source_hashes.searchsorted(doc_hashes) < source_hashes.searchsorted(
        doc_hashes, "right"
    )
    is_verbatim[offset : offset + len(is_duplicate)] |= is_duplicate & is_exact
    is_matched[offset : offset + len(is_duplicate)] |= is_duplicate
    return (_true_run_bounds(is_duplicate) + offset).T.tolist()


def _passage_start_mask(
    tokens: RaggedArray, rows: np.ndarray, intervals: pa.StructArray, span: int
) -> np.ndarray:
    """Return a mask of the tokens within each row's intervals that start a full-length passage."""
    size = len(tokens.values)
    n_passages = np.maximum(tokens.sizes[rows] - span + 1, 0)
    bounds = (
        np.minimum(intervals.field(name).to_numpy(), n_passages)
        for name in ("start", "stop")
    )
    n_starts, n_stops = (
        np.bincount(tokens.bounds[rows] + pos, minlength=size + 1) for pos in bounds
    )
    return np.cumsum(n_starts - n_stops)[:size] > 0


def _extract_regions(
    tokens: RaggedArray,
    is_candidate: np.ndarray,
    is_matched: np.ndarray,
    search: PassageSearchConfig,
) -> pa.Table:
    """Extract the tokens around candidate passages, and list the unmatched passages in ``open``."""
    positions = np.flatnonzero(is_candidate)
    rows = tokens.owners[positions]
    indices = np.arange(len(positions))
    run_bounds = group_bounds(rows, positions - indices)
    run_starts = np.repeat(run_bounds[:-1], np.diff(run_bounds))
    regions = RaggedArray(
        positions, group_bounds(run_starts, (indices - run_starts) // _REGION_PASSAGES)
    )

    rows = rows[regions.bounds[:-1]]
    stops = positions[regions.bounds[1:] - 1] + 1
    starts = np.maximum(
        positions[regions.bounds[:-1]] - search.slack, tokens.bounds[rows]
    )
    sizes = (
        np.minimum(stops + search.span - 1 + search.slack, tokens.bounds[rows + 1])
        - starts
    )
    region_tokens = tokens.values[concat_ranges(starts, sizes)].view(np.int64)
    is_open = ~is_matched[positions]
    open_offsets = (positions - np.repeat(starts, regions.sizes))[is_open].astype(
        np.int32
    )
    return pa.table(
        {
            "row": rows,
            "start": starts - tokens.bounds[rows],
            "stop": stops - tokens.bounds[rows],
            "tokens": RaggedArray.of_sizes(region_tokens, sizes).lists(),
            "open": RaggedArray.of_sizes(open_offsets, regions.sums(is_open)).lists(),
        }
    )


def _repeated_passage_mask(
    token_mask: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Return a mask of similar passages, trimming each run to begin and end on a matched token."""
    span = search.span
    prefix_sums = np.concatenate([[0], np.cumsum(token_mask)])
    overlap = prefix_sums[span:] - prefix_sums[:-span]
    is_duplicate = np.zeros(len(overlap), bool)
    for start, stop in _true_run_bounds(
        overlap >= search.threshold * (2 * span - overlap)
    ).T:
        from_first_match = np.logical_or.accumulate(token_mask[start:stop])
        until_last_match = np.logical_or.accumulate(
            token_mask[span - 1 :][start:stop][::-1]
        )[::-1]
        is_duplicate[start:stop] = from_first_match & until_last_match
    return is_duplicate


def _matched_token_mask(tokens: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens found in the source, matching each source token at most once."""
    order = np.argsort(tokens, kind="stable")
    sorted_tokens = tokens[order]
    source = np.sort(source)
    ranks = np.arange(len(sorted_tokens)) - np.searchsorted(
        sorted_tokens, sorted_tokens
    )
    mask = np.empty(len(tokens), bool)
    mask[order] = ranks < source.searchsorted(
        sorted_tokens, "right"
    ) - source.searchsorted(sorted_tokens)
    return mask


def _true_run_bounds(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop indices of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).T


def _remove_passages(
    text: str, ranges: list[list[int]] | None, min_words: int
) -> tuple[int, list[tuple], str]:
    """Remove the passages that begin within the given word ranges."""
    if not ranges:
        return 0, [], text
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_starts, word_ends = _true_run_bounds(
        (code_points != 32) & ((code_points < 9) | (code_points > 13))
    )
    is_removed = np.zeros(len(word_starts), bool)
    for start, stop in ranges:
        is_removed[start : stop + min_words - 1] = True
    run_starts, run_stops = _true_run_bounds(is_removed)
    starts = word_starts[run_starts].tolist()
    ends = word_ends[run_stops - 1].tolist()
    remaining = "".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return int(is_removed.sum()), list(zip(starts, ends)), remaining
