"""Near-duplicate document clustering with circulant MinHash (Li and Li, 2022).

Documents whose signatures match in a band share an LSH *bucket*, and any two of them are a
candidate pair. Candidate pairs are never materialized. Instead:

1. Documents with identical shingle sets are deduplicated.
2. Each document that shares a bucket is assigned to a *hub*, the most central document in its
   neighbourhood. A hub's documents are hash-partitioned into *cells* of bounded size. A task
   compares the full sets of one cell and its hub, and emits at most one edge per document.
3. This resolves every bucket that lies in one cell or whose members all connect to one hub. In the
   remaining buckets, documents with too many exclusive shingles to reach the threshold are pruned,
   and the rest are compared by cell pair. Pairs of cells connected to the same hub are skipped.

Cost is therefore quadratic in group size only for documents just below the threshold. Shingle sets
dominate shuffle volume, so they are computed after cell assignment and shuffled directly to their
cells. Only the sets of unresolved buckets are shuffled again.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from wirewatch.llm.arrays import RaggedArray, mix64, unique_counts, word_shingles
from wirewatch.llm.components import connected_components
from wirewatch.llm.frames import (
    Columns,
    filter_by_keys,
    map_slices,
    settle,
    select_texts,
    sanitize_text,
)
from wirewatch.llm.salting import join_salted
from wirewatch.operators.frames import broadcast_if_small

_UNIVERSE_SIZE = 1 << 21
_ROWS_PER_BAND = 5
_SHINGLE_BATCH_SIZE = 1024
_SHINGLES_PER_CELL = 1 << 20


class CirculantMinHash:
    """Computes MinHash signatures of any length from just two permutations.

    The first permutes the input set over the universe. Element ``k`` of the signature is the
    minimum of the second permutation, circularly shifted by ``k``, over the permuted set.
    """

    def __init__(self, length: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.length = length
        universe = np.arange(_UNIVERSE_SIZE, dtype=np.uint32)
        self._scatter = rng.permutation(universe)
        self._circle = np.resize(rng.permutation(universe), _UNIVERSE_SIZE + length)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a set of 64-bit hashes."""
        shifts = sliding_window_view(self._circle, self.length)
        positions = self._scatter[shingles & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self.length, _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            block = shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, block.min(axis=0), out=min_hashes)
        return min_hashes


def band_count(threshold: float, miss_rate: float) -> int:
    """Return the number of bands that caps the miss rate for pairs exactly at the threshold."""
    band_miss_rate = 1 - threshold**_ROWS_PER_BAND
    return math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    cell_documents: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` per document.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that document
    is marked ``kept``. Words are split on ASCII whitespace, A to Z are lower-cased, and shingles
    are compared as 64-bit hashes. ``cell_documents`` controls task size; all candidate pairs are
    covered regardless of its value.

    A text shorter than ``shingle_words`` is a single shingle. A null or blank text has no shingles
    and matches nothing. Rows that share an id are one document: ``n_rows`` counts them, and the
    text with the highest hash is used. Rows with a null id, and other columns, are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = select_texts(docs).where(col("doc_id").isNotNull())
    signatures = settle(
        _compute_signatures(texts, shingle_words, band_count(threshold, miss_rate))
    )

    non_empty = signatures.where(col("size") > 0)
    by_digest = non_empty.groupBy("digest", "size", "buckets")
    canonical_docs = settle(
        by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )

    members = settle(_shared_buckets(canonical_docs))
    candidates = filter_by_keys(
        texts, col("doc_id"), members.select("doc_id").distinct()
    )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    edge_finder = _EdgeFinder(shingle_words, exact_threshold, cell_documents)
    edges = edge_finder.link(members, _deduplicate_by_id(candidates))

    components = connected_components(
        _exact_duplicate_edges(non_empty, canonical_docs).union(edges)
    )
    component = coalesce("component", "doc_id")
    return signatures.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` group, plus all rows with a null id."""
    groups = group_near_duplicates(docs, **options)
    duplicates = settle(groups.where("NOT kept OR n_rows > 1").select("doc_id", "kept"))
    unique_id_rows = filter_by_keys(
        docs, col("doc_id"), duplicates.select("doc_id"), "anti"
    )
    duplicate_id_rows = filter_by_keys(
        docs, col("doc_id"), duplicates.where("kept").select("doc_id")
    )
    return unique_id_rows.union(_deduplicate_by_id(duplicate_id_rows))


def _text_hash() -> Column:
    return xxhash64(sanitize_text())


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    canonical_row = max_by(struct("*"), _text_hash()).alias("row")
    # Select doc_id from the grouping key so that a later join on it avoids a second shuffle.
    columns = (
        name if name == "doc_id" else col("row")[name].alias(name)
        for name in docs.columns
    )
    return docs.groupBy("doc_id").agg(canonical_row).select(*columns)


def _unique_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    shingles = word_shingles(texts, shingle_words, whole_if_short=True)
    return [unique_counts(row)[0] for row in shingles.rows()]


def _compute_signatures(
    texts: DataFrame, shingle_words: int, num_bands: int
) -> DataFrame:
    """Compute each document's shingle set size and digest, and one LSH bucket per band."""
    length = num_bands * _ROWS_PER_BAND
    # The broadcast holds two permutations of the fixed-size universe (16 MiB).
    minhash = texts.sparkSession.sparkContext.broadcast(CirculantMinHash(length))
    multipliers = mix64(np.arange(length))

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        sets = _unique_shingles(batch["text"], shingle_words)
        signatures = np.array([minhash.value.signature(shingles) for shingles in sets])
        buckets = (
            (signatures * multipliers)
            .reshape(len(sets), num_bands, _ROWS_PER_BAND)
            .sum(axis=2)
        )
        return {
            "size": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "buckets": list(buckets.view(np.int64)),
        }

    schema = "doc_id long, rank long, size long, digest binary, buckets array<long>"
    canonical_row = max_by(struct("size", "digest", "buckets"), "rank")
    return (
        map_slices(texts.withColumn("rank", _text_hash()), hash_batch, schema)
        .groupBy("doc_id")
        .agg(canonical_row.alias("chosen"), count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "chosen.*")
    )


def _shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "shingles": [
                row.view(np.int64)
                for row in _unique_shingles(batch["text"], shingle_words)
            ]
        }

    schema = "doc_id long, cell long, hosted array<long>, shingles array<long>"
    return map_slices(texts, shingle_batch, schema)


def _exact_duplicate_edges(
    signatures: DataFrame, canonical_docs: DataFrame
) -> DataFrame:
    """Connect documents with identical shingle sets to the one with the lowest id (``partner``)."""
    duplicated = canonical_docs.where("copies > 1")
    canonical_ids = duplicated.select("digest", col("doc_id").alias("partner"))
    docs = signatures.select("digest", "doc_id")
    sizes = duplicated.select("digest", "copies")
    return join_salted(docs, canonical_ids, "digest", sizes=sizes).select(
        "doc_id", "partner"
    )


def _shared_buckets(canonical_docs: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents; ``crowd`` is the bucket size."""
    members = canonical_docs.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    bucket_sizes = settle(
        members.groupBy("bucket").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    return join_salted(members, bucket_sizes, "bucket", sizes=bucket_sizes)


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Assign each document a hub by following the most central neighbour for two hops.

    Centrality is the sum of a document's bucket sizes: a source text collides with most of the
    texts derived from it, so its buckets are the largest.
    """
    weights = members.groupBy("doc_id").agg(F.sum("crowd").alias("weight"))
    most_central = F.max(struct("weight", "doc_id")).alias("central")
    bucket_centres = members.join(weights, "doc_id").groupBy("bucket").agg(most_central)
    best_neighbour = F.max("central")["doc_id"].alias("neighbour")
    first_hop = settle(
        join_salted(members, bucket_centres, "bucket")
        .groupBy("doc_id", "size")
        .agg(best_neighbour)
    )
    second_hop = first_hop.select(
        col("doc_id").alias("neighbour"), col("neighbour").alias("hub")
    )
    return join_salted(first_hop, second_hop, "neighbour").drop("neighbour")


def _places(assignments: DataFrame) -> DataFrame:
    """Return each document's assigned ``cell`` and the cells it is the hub of (``hosted``)."""
    hubs = assignments.groupBy(col("hub").alias("doc_id")).agg(
        collect_set("cell").alias("hosted")
    )
    hub_cells = coalesce("hosted", array()).alias("hosted")
    return assignments.join(hubs, "doc_id", "left").select("doc_id", "cell", hub_cells)


def _replicate_to_cells(sets: DataFrame) -> DataFrame:
    """Replicate each set to its own cell and to the cells it is the hub of, flagged ``leads``."""
    cells = posexplode(array_union("hosted", array("cell"))).alias("place", "cell")
    replicas = sets.select(
        "doc_id", "shingles", size("hosted").alias("n_hosted"), cells
    )
    return replicas.withColumn("leads", col("place") < col("n_hosted"))


def _meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Test the Jaccard threshold from two sets' overlap and summed sizes, as columns or arrays."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class _EdgeFinder:
    """Finds enough verified edges to give the same components as all within-bucket matches."""

    def __init__(self, shingle_words: int, threshold: Fraction, cell_documents: int):
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._least_load = _SHINGLES_PER_CELL // cell_documents

    def link(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges as ``doc_id`` and ``partner``, given one text per member document."""
        assignments = settle(self._deal(_assign_hubs(members), "hub"))
        assigned_texts = texts.join(settle(_places(assignments)), "doc_id")
        sets = settle(_shingle_sets(assigned_texts, self._shingle_words))
        edges = settle(self._verify(_replicate_to_cells(sets)))

        unresolved = settle(self._unsettled(members, assignments, edges))
        if unresolved.isEmpty():
            return edges
        unresolved_ids = unresolved.select("doc_id").distinct()
        unresolved_sets = settle(
            filter_by_keys(sets.drop("hosted"), col("doc_id"), unresolved_ids)
        )
        candidates = settle(self._viable(unresolved, unresolved_sets))
        cell_pair_sets = self._meetings(candidates).join(
            unresolved_sets.drop("cell"), "doc_id"
        )
        return edges.union(
            settle(self._verify(cell_pair_sets.withColumn("leads", lit(False))))
        )

    def _deal(self, docs: DataFrame, *keys: str) -> DataFrame:
        """Hash-partition each key's documents into enough cells for their count and size."""
        load = F.sum(greatest("size", lit(self._least_load)))
        cell_counts = docs.groupBy(*keys).agg(
            ceil(load / _SHINGLES_PER_CELL).alias("cells")
        )
        hot_keys = broadcast_if_small(settle(cell_counts.where("cells > 1")))
        cell = xxhash64(*keys, pmod(xxhash64("doc_id"), "cells"))
        return docs.join(hot_keys, list(keys), "left").select(
            "doc_id", *keys, cell.alias("cell")
        )

    def _verify(self, cell_sets: DataFrame) -> DataFrame:
        threshold = self._threshold

        def find_cell_edges(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by([("leads", "descending"), ("doc_id", "ascending")])
            ids = cell["doc_id"].to_numpy()
            sets = RaggedArray.of_lists(cell["shingles"].combine_chunks())
            roots = ids[_local_components(sets, threshold)]
            return pa.table(
                {"doc_id": ids[ids != roots], "partner": roots[ids != roots]}
            )

        cells = cell_sets.select("cell", "doc_id", "leads", "shingles").groupBy("cell")
        return cells.applyInArrow(find_cell_edges, "doc_id long, partner long")

    @staticmethod
    def _unsettled(
        members: DataFrame, assignments: DataFrame, edges: DataFrame
    ) -> DataFrame:
        """Return the members of buckets that span cells and are not all connected to one hub."""
        hub_edges = edges.select(
            "doc_id", col("partner").alias("hub"), lit(True).alias("joined")
        )
        is_connected = coalesce("joined", col("doc_id") == col("hub"))
        doc_states = assignments.join(hub_edges, ["doc_id", "hub"], "left").withColumn(
            "joined", is_connected
        )
        member_states = members.drop("crowd").join(doc_states, "doc_id")
        group = when(col("joined"), col("hub")).otherwise(col("doc_id"))
        is_unresolved = (F.min("cell") != F.max("cell")) & (
            F.min(group) != F.max(group)
        )
        buckets = member_states.groupBy("bucket").agg(
            is_unresolved.alias("open"), F.min("size").alias("least")
        )
        bucket_sizes = members.select("bucket", "crowd").distinct()
        unresolved_buckets = buckets.where("open").drop("open")
        return join_salted(
            member_states, unresolved_buckets, "bucket", sizes=bucket_sizes
        )

    def _viable(self, unresolved: DataFrame, sets: DataFrame) -> DataFrame:
        """Prune members with too few shared shingles to match even their bucket's smallest set."""
        exclusive_counts = self._own_counts(
            unresolved.select("doc_id", "size").distinct(), sets
        )
        max_overlap = col("size") - coalesce("own", lit(0))
        can_match = _meets_jaccard_threshold(
            max_overlap, col("size") + col("least"), self._threshold
        )
        return unresolved.join(exclusive_counts, "doc_id", "left").where(can_match)

    @staticmethod
    def _own_counts(docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Count each document's exclusive shingles: those found in no other row of ``sets``.

        Each cell emits its distinct shingles, packed into hash ranges of about one cell's size.
        """
        num_ranges = math.ceil(docs.agg(F.sum("size")).first()[0] / _SHINGLES_PER_CELL)

        def pack_by_range(cell: pa.Table) -> pa.Table:
            cell_sets = RaggedArray.of_lists(cell["shingles"].combine_chunks())
            shingles, first_indices, counts = np.unique(
                cell_sets.values, return_index=True, return_counts=True
            )
            doc_ids = cell["doc_id"].to_numpy()[cell_sets.owners[first_indices]]
            range_ids, starts = np.unique(
                (shingles >> 32) * num_ranges >> 32, return_index=True
            )
            to_lists = partial(
                pa.ListArray.from_arrays, np.append(starts, len(shingles))
            )
            columns = [
                range_ids,
                to_lists(shingles),
                to_lists(pa.array(doc_ids, mask=counts > 1)),
            ]
            return pa.table(columns, ["part", "shingles", "sole_holders"])

        def count_exclusive(hash_range: pa.Table) -> pa.Table:
            shingles = pc.list_flatten(hash_range["shingles"]).to_numpy()
            _, first_indices, cell_counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            doc_ids = pc.list_flatten(hash_range["sole_holders"]).take(
                first_indices[cell_counts == 1]
            )
            return pa.table(
                list(unique_counts(doc_ids.drop_null().to_numpy())), ["doc_id", "own"]
            )

        packed_schema = "part long, shingles array<long>, sole_holders array<long>"
        return (
            sets.groupBy("cell")
            .applyInArrow(pack_by_range, packed_schema)
            .groupBy("part")
            .applyInArrow(count_exclusive, "doc_id long, own long")
            .groupBy("doc_id")
            .agg(F.sum("own").alias("own"))
        )

    def _meetings(self, candidates: DataFrame) -> DataFrame:
        """Reassign documents to cells, then replicate them to the cell pairs sharing a bucket."""
        docs = candidates.select("doc_id", "size", "hub", "joined").distinct()
        reassigned = candidates.select("bucket", "doc_id").join(
            self._deal(docs, "hub", "joined"), "doc_id"
        )
        group = when(col("joined"), col("hub")).alias("group")
        assignments = settle(reassigned.select("bucket", "doc_id", "cell", group))
        other_cells = (
            assignments.drop("doc_id").distinct().toDF("bucket", "other", "other_group")
        )
        cell_pair_id = xxhash64(least("cell", "other"), greatest("cell", "other"))
        # Both sides are shuffled for this join, so adaptive execution splits skewed buckets.
        return (
            assignments.join(other_cells, "bucket")
            .where(coalesce(col("group") != col("other_group"), lit(True)))
            .select("doc_id", cell_pair_id.alias("cell"))
            .distinct()
        )


def _local_components(sets: RaggedArray, threshold: Fraction) -> np.ndarray:
    """Label each set in a cell with its component's lowest index, by exact Jaccard similarity."""
    sizes = sets.sizes
    _, shingle_ids, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    bit_indices = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    bitsets = np.zeros((len(sizes), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    bit_masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    np.add.at(bitsets, (sets.owners[is_shared], bit_indices // 64), bit_masks)

    shared_counts = sets.sums(is_shared)
    roots = np.arange(len(sizes))
    for row in range(1, len(sizes)):
        max_overlaps = np.minimum(shared_counts[:row], shared_counts[row])
        candidates = np.flatnonzero(
            _meets_jaccard_threshold(max_overlaps, sizes[:row] + sizes[row], threshold)
        )
        overlaps = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        matched_roots = roots[
            candidates[
                _meets_jaccard_threshold(
                    overlaps, sizes[candidates] + sizes[row], threshold
                )
            ]
        ]
        if len(matched_roots):
            roots[np.isin(roots, matched_roots)] = roots[row] = matched_roots.min()
    return roots
