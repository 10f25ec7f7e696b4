"""Test sequence packing for lossless round trips and near-optimal sequence counts."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text
from tests.support.compare import to_dicts, to_sorted_tuples
from wirewatch.llm.packing import (
    CAPACITY,
    WEIGHTS,
    Resources,
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_pieces,
)
from wirewatch.llm.vocabularies import DocumentTokenizer, resolve_tokenizer_path


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    texts = [edge_case or "" for edge_case in EDGE_CASE_TEXTS]
    texts += [text(lang, 900, lang) for lang in ("en", "de", "ru")]
    texts += [
        "it's  a\n\n b <|endoftext|> 12,5 \u2028\x85 ",
        "ab" * 20_000,
        " " * 30_000 + "x",
    ]
    texts += [
        f"a{chr(codepoint)}'s 1{chr(codepoint)} " for codepoint in range(0, 0xD800, 7)
    ]
    texts += [f"a{chr(codepoint)}'s" for codepoint in range(0xE000, 0x34000, 23)]
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encoded = DocumentTokenizer(resolve_tokenizer_path(name)).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == expected


def test_packing_round_trips_all_documents(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        *(text(n, n * 9) for n in range(120)),
        text("long", 100_000),
    ]
    texts += [" a" * num_tokens for num_tokens in (2046, 2047, 2048, 4095)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(spark, rows), path), shard_pieces=50
    )

    reference_tokenizer = Tokenizer.from_file(str(path))
    expected = Counter()
    for doc_id, doc_text in rows:
        ids = (
            *reference_tokenizer.encode(doc_text or "", add_special_tokens=False).ids,
            0,
        )
        boundaries = [0, *reversed(range(len(ids), 0, -2048))]
        expected.update(
            (doc_id, n, a, ids[a:b]) for n, (a, b) in enumerate(pairwise(boundaries))
        )

    chunks_by_location = {}
    for sequence in to_dicts(assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(ids) <= 2048 and sequence["offsets"][0] == 0
        for offset, stop in pairwise([*sequence["offsets"], len(ids)]):
            chunks_by_location[sequence["sequence_id"], offset] = tuple(
                ids[offset:stop]
            )
    placements = to_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset"
    )
    assert (
        Counter((*row[:3], chunks_by_location.pop(row[3:])) for row in placements)
        == expected
    )
    assert not chunks_by_location


def test_handles_empty_input(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    assert assemble_sequences(pack_pieces(chunks_df)).collect() == []


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_sequence_count_is_near_optimal(rule):
    lengths = np.random.default_rng(1).lognormal(6.3, 1, 4000).astype(int) % 2048 + 1
    sequence_ids, _ = best_fit(lengths, CAPACITY, WEIGHTS, rule)
    assert sequence_ids.max() + 1 <= 1.002 * math.ceil(lengths.sum() / 2048)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_respects_all_capacity_limits(rule):
    lengths = np.random.default_rng(2).integers(1, 60, 500)
    capacity = Resources(tokens=100, documents=4, attention=3600)
    sequence_ids, _ = best_fit(lengths, capacity, Resources(1, 1, 1), rule)
    for power, limit in (
        (1, capacity.tokens),
        (0, capacity.documents),
        (2, capacity.attention),
    ):
        assert 0.95 * limit <= np.bincount(sequence_ids, lengths**power).max() <= limit


def test_weights_determine_sequence_assignment():
    lengths = np.array([70, 40, 40, 10])
    capacity = Resources(100, 4, 10_000)
    assert best_fit(lengths, capacity, Resources(1, 0, 0), "norm")[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
    assert best_fit(lengths, capacity, Resources(0, 0, 1), "norm")[0].tolist() == [
        0,
        1,
        1,
        0,
    ]


def test_oversized_chunk_gets_its_own_sequence():
    sequence_ids, offsets = best_fit(
        np.array([5, 90, 5]), Resources(100, 9, 2500), WEIGHTS, "norm"
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([1, 0, 1], [0, 0, 5])
