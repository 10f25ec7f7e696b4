"""Test near-duplicate grouping against a brute-force comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, lit, max_by, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_duplicate_groups,
    prose,
    text,
)
from tests.support.compare import to_sorted_tuples
from wirewatch.llm import frames
from wirewatch.llm.arrays import mix64
from wirewatch.llm.near_duplicates import (
    CirculantMinHash,
    band_count,
    drop_near_duplicates,
    group_near_duplicates,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def make_mixed_corpus() -> list[tuple]:
    """Build near-threshold groups, a transitive chain, boilerplate, duplicates and edge cases."""
    texts = [apply_random_edits(prose("hot", 120), n, n % 9) for n in range(150)]
    texts += [
        apply_random_edits(prose(group, 80), (group, n), n)
        for group in range(20)
        for n in range(4)
    ]
    texts += [
        " ".join(prose("chain", 400)[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts += [f"{text('footer', 60)} {text(('body', n), 5 + n)}" for n in range(30)]
    texts += [text("long", 60_000), apply_random_edits(prose("long", 60_000), 0, 300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\nTWO",
        "one",
        "É",
        "é",
    ]
    return [
        (index * 7919 % 1009 - 500, doc_text) for index, doc_text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "width, threshold, cell_documents", [(5, "0.8", 512), (3, "0.85", 4)]
)
def test_groups_match_brute_force(spark, plans, width, threshold, cell_documents):
    rows = make_mixed_corpus()
    groups_df = group_near_duplicates(
        documents(spark, rows),
        shingle_words=width,
        threshold=float(threshold),
        cell_documents=cell_documents,
    )
    assert to_sorted_tuples(groups_df, *COLUMNS) == brute_force_duplicate_groups(
        rows, width, threshold
    )
    physical_plans = plans(groups_df)
    assert "Cartesian" not in physical_plans and "NestedLoop" not in physical_plans


def test_shuffles_texts_and_shingle_sets_once(spark, shuffles):
    rows = [(n, apply_random_edits(prose("original", 200), n, 1)) for n in range(8)]
    groups_df = group_near_duplicates(documents(spark, rows).localCheckpoint())
    assert to_sorted_tuples(groups_df, *COLUMNS) == brute_force_duplicate_groups(
        rows, 5, "0.8"
    )
    assert sum("shingles" in columns for columns in shuffles) == 1
    # Text is only shuffled inside the aggregation that selects one row per id.
    assert not any("text" in columns for columns in shuffles)


def test_reshuffles_only_unresolved_shingle_sets_with_edge_case_rows(
    spark, monkeypatch
):
    materialize = frames.materialize
    materialized_id_sets = []

    def materialize_and_record(df):
        materialized_df = materialize(df)
        if "shingles" in materialized_df.columns:
            materialized_id_sets.append(
                {doc_id for (doc_id,) in to_sorted_tuples(materialized_df, "doc_id")}
            )
        return materialized_df

    large_group = [
        (n, apply_random_edits(prose("crowd", 120), n, n % 9)) for n in range(40)
    ]
    pair = [(100 + n, apply_random_edits(prose("pair", 200), n, 1)) for n in range(2)]
    duplicate_id_rows = [
        *large_group[:9],
        (1, large_group[8][1]),
        (2, None),
        (3, ""),
        pair[0],
    ]
    edge_case_rows = [
        (None, large_group[0][1]),
        (None, None),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    docs = documents(spark, [*large_group, *pair, *duplicate_id_rows, *edge_case_rows])
    canonical_text = max_by("text", xxhash64(coalesce("text", lit(""))))
    rows = (
        docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(canonical_text).collect()
    )

    monkeypatch.setattr(frames, "materialize", materialize_and_record)
    groups_df = group_near_duplicates(docs, cell_documents=4)
    assert to_sorted_tuples(groups_df, *COLUMNS) == brute_force_duplicate_groups(
        rows, 5, "0.8"
    )
    candidate_ids, unresolved_ids = materialized_id_sets
    assert {100, 101} <= candidate_ids - unresolved_ids


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(100)]
    spans = [(0, 20), (0, 17), (30, 50), (30, 46)]
    docs = documents(
        spark, enumerate(" ".join(words[start:stop]) for start, stop in spans)
    )
    groups_df = group_near_duplicates(docs, shingle_words=1, threshold=0.85)
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate_text = text(1, 50)
    other_text = text(2, 50)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, duplicate_text),
        (None, duplicate_text),
        (3, other_text),
        (3, text(3, 50)),
        (4, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 1, 3, 4)
    ]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_estimates_jaccard_similarity():
    minhash = CirculantMinHash(2000)
    hashes = mix64(np.arange(5000))
    matches = minhash.signature(hashes[:4000]) == minhash.signature(hashes[1000:])
    assert matches.mean() == pytest.approx(0.6, abs=0.04)


def test_band_count_is_derived_from_threshold():
    assert [band_count(threshold, 1e-6) for threshold in (0.8, 0.85, 1.0)] == [
        35,
        24,
        1,
    ]
