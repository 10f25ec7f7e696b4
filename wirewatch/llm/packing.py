"""Sequence packing for training, using best-fit vector bin packing (Panigrahy et al., 2011).

:func:`tokenize_and_chunk` splits documents into tokenized pieces, :func:`pack_pieces` assigns each
piece a sequence and offset, and :func:`assemble_sequences` concatenates their token ids.
"""

import math
from pathlib import Path
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wirewatch.llm.arrays import concat_ranges
from wirewatch.llm.frames import Columns, map_slices, settle, select_texts
from wirewatch.llm.vocabularies import DocumentTokenizer

PackingRule = Literal["norm", "dot"]


class Resources(NamedTuple):
    """A value for each resource that limits a sequence.

    A piece consumes its length in tokens, one document, and its squared length in attention.
    """

    tokens: float
    documents: float
    attention: float


CAPACITY = Resources(tokens=2048, documents=256, attention=2048**2)

# Tokens are the binding constraint, so the other two resources only break near-ties.
WEIGHTS = Resources(tokens=1.0, documents=1e-6, attention=1e-6)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: Path,
    *,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into pieces of up to ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first piece can be under ``max_tokens``.

    A null or empty text yields just the EOS token. Rows with null or duplicate ids are processed
    normally, and other columns are ignored.
    """
    tokenizer = DocumentTokenizer(tokenizer_path)
    eos = np.array([eos_token_id], np.uint32)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        encoded = tokenizer.encode(batch["text"])
        token_ids = np.concatenate(
            [part for tokens in encoded for part in (tokens, eos)]
        ).astype("<u4")
        doc_lengths = np.array([len(tokens) + 1 for tokens in encoded])
        piece_counts = -(-doc_lengths // max_tokens)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stops = (
            np.repeat(doc_lengths - (piece_counts - 1) * max_tokens, piece_counts)
            + piece_indices * max_tokens
        )
        lengths = np.minimum(stops, max_tokens)
        return {
            "doc_id": batch["doc_id"].take(
                np.repeat(np.arange(len(piece_counts)), piece_counts)
            ),
            "piece": piece_indices,
            "start": stops - lengths,
            "length": lengths,
            "ids": [
                piece.tobytes()
                for piece in np.split(token_ids, np.cumsum(lengths)[:-1])
            ],
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_texts(docs), chunk_batch, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: Resources = CAPACITY,
    *,
    weights: Resources = WEIGHTS,
    rule: PackingRule = "norm",
    shard_pieces: int = 4096,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece, preserving its other columns.

    Pieces are randomly assigned to shards of about ``shard_pieces`` rows, regardless of source or
    content, and each shard is packed by :func:`best_fit`. Every row, including duplicates, is
    packed exactly once. The shuffle keys are materialized first, so task retries are deterministic.
    """
    rows = pieces.drop("sequence_id", "offset")
    shuffle_key = xxhash64(monotonically_increasing_id())
    keyed_rows = settle(
        rows.select(struct("*").alias("row"), "length", shuffle_key.alias("ticket"))
    )
    num_shards = max(math.ceil(keyed_rows.count() / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("ticket")
        sequence_indices, offsets = best_fit(
            shard["length"].to_numpy(), capacity, weights, rule
        )
        sequence_ids = sequence_indices * num_shards + shard["shard"].to_numpy()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([keyed_rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded = keyed_rows.withColumn("shard", pmod("ticket", lit(num_shards))).groupBy(
        "shard"
    )
    return sharded.applyInArrow(pack_shard, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids`` and the ``offsets`` where the attention mask resets."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def best_fit(
    lengths: np.ndarray, capacity: Resources, weights: Resources, rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sequence index and an offset for each piece, using best-fit decreasing.

    Among the sequences with enough of every resource, ``norm`` picks the one whose remaining
    capacity has the smallest weighted norm, and ``dot`` the one whose load has the largest weighted
    dot product with the piece. Ties go to the earlier piece and the earlier sequence. A piece that
    exceeds capacity by itself gets its own sequence.
    """
    limits = np.array(capacity, float)
    scale = np.array(weights) / limits**2
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]
    )
    remaining = np.tile(limits, (len(lengths), 1))
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece in np.argsort(-lengths, kind="stable"):
        demand = demands[piece]
        candidates = np.flatnonzero(remaining[:num_sequences, 0] >= demand[0])
        candidates = candidates[(remaining[candidates] >= demand).all(axis=1)]
        if not len(candidates):
            target = num_sequences
            num_sequences = num_sequences + 1
        elif rule == "norm":
            target = candidates[
                np.argmin((remaining[candidates] - demand) ** 2 @ scale)
            ]
        else:
            target = candidates[
                np.argmax((limits - remaining[candidates]) @ (demand * scale))
            ]
        sequence_indices[piece], offsets[piece] = (
            target,
            limits[0] - remaining[target, 0],
        )
        remaining[target] -= demand
    return sequence_indices, offsets
