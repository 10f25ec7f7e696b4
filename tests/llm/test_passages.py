"""Test passage deduplication against a brute-force comparison of all word windows."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    prose,
    word_ngrams,
    text,
    split_words,
)
from tests.support.compare import to_dicts, to_sorted_tuples
from wirewatch.llm.arrays import RaggedArray, mix64
from wirewatch.llm.passage_sources import find_sources
from wirewatch.llm.passages import compact_windows, remove_repeated_passages
from wirewatch.sources import scratch


def around(seed: int, passage: list[str]) -> str:
    """Surround a passage with filler words unique to this document."""
    prefix, suffix = (
        [f"{side}{seed}x{n}" for n in range(seed * 37 % 150)] for side in "ab"
    )
    return " ".join([*prefix, *passage, *suffix])


def remove_exact_repeats(rows: list[tuple]) -> dict[int, list[str]]:
    """Return each document's words after removing 50-word windows seen in earlier documents."""
    seen, remaining = set(), {}
    for doc_id, doc_text in rows:
        windows = word_ngrams(split_lowercase_words(doc_text), 50)
        duplicate_positions = {
            pos + n
            for pos, window in enumerate(windows)
            if window in seen
            for n in range(50)
        }
        remaining[doc_id] = [
            word
            for pos, word in enumerate(split_words(doc_text))
            if pos not in duplicate_positions
        ]
        seen.update(windows)
    return remaining


def find_similar_word_positions(rows: list[tuple]) -> set[tuple[int, int]]:
    """Return (doc_id, position) of words in passages >= 80% similar to an earlier document's."""
    seen, positions = [], set()
    for doc_id, doc_text in rows:
        shingles = word_ngrams(split_lowercase_words(doc_text), 5)
        candidates = [
            bag
            for seen_shingles, bags in seen
            if not seen_shingles.isdisjoint(shingles)
            for bag in bags
        ]
        window_bags = [Counter(window) for window in word_ngrams(shingles, 46)]
        for pos, bag in enumerate(window_bags):
            endpoint_matches = (
                b for b in candidates if shingles[pos] in b and shingles[pos + 45] in b
            )
            if any(
                5 * (bag & b).total() >= 4 * (bag | b).total() for b in endpoint_matches
            ):
                positions.update((doc_id, pos + n) for n in range(50))
        seen.append((set(shingles), window_bags))
    return positions


def get_removed_word_positions(spark, rows: list[tuple]) -> set[tuple[int, int]]:
    """Return (doc_id, position) of each word dropped by ``remove_repeated_passages``."""
    texts, positions = dict(rows), set()
    for row in to_dicts(remove_repeated_passages(documents(spark, rows))):
        for span in row["spans"]:
            word_bounds = (
                len(split_words(texts[row["doc_id"]][: span[key]]))
                for key in ("start", "end")
            )
            positions.update((row["doc_id"], pos) for pos in range(*word_bounds))
    return positions


def make_corpus_with_decoys(num_cases: int) -> list[tuple]:
    """For each case, generate two overlapping fragments, the full passage, then an edited copy."""
    passages = []
    for case in range(num_cases):
        words = [f"c{case}w{n}" for n in range(50 + case % 11)]
        edit_pos = 15 + case % 20
        passages += [
            words[:38],
            words[-38:],
            words,
            [*words[:edit_pos], "new", *words[edit_pos + 1 :]],
        ]
    return [(n, around(n, passage)) for n, passage in enumerate(passages)]


@pytest.mark.parametrize("different", [3, 10**9])
def test_compact_windows_yield_each_window_minimum_once(different):
    sizes = [0, 6, 7, 8, 300, 2, 41]
    values = mix64(np.random.default_rng(1).integers(different, size=sum(sizes)))
    rows = list(RaggedArray.of_sizes(values, sizes).rows())
    actual = [
        (row, pos, rows[row][min_pos])
        for row, min_pos, start, stop in compact_windows(
            RaggedArray.of_sizes(values, sizes), 7
        ).T
        for pos in range(start, stop)
    ]
    windows = [(row, pos) for row, size in enumerate(sizes) for pos in range(size - 6)]
    assert sorted(actual) == [
        (row, pos, rows[row][pos : pos + 7].min()) for row, pos in windows
    ]


def test_keeps_exact_duplicate_passages_only_in_first_document(spark):
    passages = [prose("hot", 55)] * 40 + [
        prose(size, size) for size in (49, 50, 51, 400)
    ] * 3
    passages += [
        [word.upper() + "\n" for word in prose("hot", 55)],
        prose("own", 60) * 3,
    ]
    passages += [
        ["same"] * 3000,
        ["same"] * 70,
        [*prose("long", 80_000), *prose(51, 51)],
    ]
    rows = list(
        enumerate(
            [
                *(around(n, passage) for n, passage in enumerate(passages)),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    expected = remove_exact_repeats(rows)
    results = to_dicts(remove_repeated_passages(documents(spark, rows)))
    assert {row["doc_id"]: split_words(row["text"]) for row in results} == expected
    for row in results:
        original_text = rows[row["doc_id"]][1] or ""
        removed_passages = [
            original_text[span["start"] : span["end"]] for span in row["spans"]
        ]
        assert len(row["text"]) + sum(map(len, removed_passages)) == len(original_text)
        assert row["removed_words"] == len(split_words(" ".join(removed_passages)))
    source_ids = {
        row["doc_id"] for row in results if row["shares_passage"] and not row["spans"]
    }
    assert source_ids == {0, 41, 42, 43, 54}


def test_removes_edited_passages_and_exact_copies_despite_decoys(spark):
    passages = []
    for case in range(12):
        near_source = prose(("near", case), 90)
        exact_source = prose(("hidden", case), 52)
        edit = [["new"], ["new", near_source[45]], []][case % 3]
        passages += [
            near_source,
            near_source[:45] + edit + near_source[46:],
            exact_source[2:-2],
            exact_source,
            exact_source,
        ]
    rows = [(n, around(n, passage)) for n, passage in enumerate(passages)]
    removed_counts = to_sorted_tuples(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "removed_words"
    )
    assert removed_counts == [
        (n, len(passage) * (n % 5 in (1, 4))) for n, passage in enumerate(passages)
    ]


def test_removes_edited_copies_despite_earlier_fragments(spark):
    rows = make_corpus_with_decoys(60)
    expected = find_similar_word_positions(rows)
    assert {doc_id for doc_id, _ in expected} == set(range(3, len(rows), 4))
    assert get_removed_word_positions(spark, rows) == expected


def test_finds_single_source_among_variants_across_cells(spark, monkeypatch):
    monkeypatch.setattr("wirewatch.llm.passage_sources._CELL_ROWS", 3)
    monkeypatch.setattr("wirewatch.llm.passages._REGION_PASSAGES", 7)
    rng, passages = random.Random(3), []
    for case in range(4):
        words = [f"c{case}w{n}" for n in range(52)]
        variants = [{rng.randrange(8, 20), rng.randrange(30, 44)} for _ in range(12)]
        for edit_positions in [*variants, set(), *({pos} for pos in range(20, 28))]:
            new_word = f"new{len(passages)}"
            passages.append(
                [
                    new_word if pos in edit_positions else word
                    for pos, word in enumerate(words)
                ]
            )
    rows = [(n, around(n, passage)) for n, passage in enumerate(passages)]
    expected = find_similar_word_positions(rows)
    assert len(expected) == 4 * 8 * 52
    assert get_removed_word_positions(spark, rows) == expected


def test_source_matches_with_one_occurrence_of_repeated_last_token(spark):
    tokens = mix64(np.arange(46)).view(np.int64).tolist()
    rows = [
        (1, 0, 1, 0, 0, tokens, [0]),
        (2, 0, 2, 0, 0, [*tokens[:45], tokens[9]], [0]),
    ]
    schema = "region long, block long, doc_id long, version long, start int"
    regions_df = spark.createDataFrame(
        rows, f"{schema}, tokens array<long>, open array<int>"
    )
    assert to_sorted_tuples(
        find_sources(regions_df, 46, 5), "doc_id", "start", "source"
    ) == [(2, 0, 1)]


def test_intermediate_tables_are_size_bounded_and_cleaned_up(spark, monkeypatch):
    written_paths, peak_bytes, write_parquet = [], 0, scratch.write_parquet

    def write_and_track_disk_usage(df, path: str) -> None:
        nonlocal peak_bytes
        write_parquet(df, path)
        written_paths.append(Path(path))
        peak_bytes = max(
            peak_bytes,
            sum(
                file.stat().st_size
                for table_dir in written_paths
                for file in table_dir.glob("*")
            ),
        )

    monkeypatch.setattr(scratch, "write_parquet", write_and_track_disk_usage)
    passages = []
    for case in range(40):
        words = [f"c{case}w{n}" for n in range(600)]
        passages += [words[pos : pos + 42] for pos in range(0, 600, 14)]
        passages += [
            words,
            [f"new{case}" if n % 60 == 30 else w for n, w in enumerate(words)],
        ]
    rows = [(n, around(n, passage)) for n, passage in enumerate(passages)]
    removed_counts = to_sorted_tuples(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "removed_words"
    )
    assert [(n, count) for n, count in removed_counts if count] == [
        (n, 600) for n in range(44, 1800, 45)
    ]
    assert peak_bytes < 32 * sum(len(split_words(doc_text)) for _, doc_text in rows)
    assert sum(path.exists() for path in written_paths) == 1


def test_handles_null_and_duplicate_ids(spark):
    shared = text("shared", 70)
    rows = [
        (1, shared),
        (1, shared),
        (2, shared),
        (2, shared),
        (2, "short"),
        (None, shared),
    ]
    cleaned = to_sorted_tuples(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
    )
    assert cleaned == [
        (None, shared),
        (1, shared),
        (1, shared),
        (2, ""),
        (2, ""),
        (2, "short"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
