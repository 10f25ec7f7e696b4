"""Test contamination detection against a brute-force comparison of all item-document pairs."""

import re
from fractions import Fraction
from functools import partial

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    shingle_set,
    text,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from wirewatch.llm import frames
from wirewatch.llm.decontamination import drop_contaminated, find_contamination
from wirewatch.operators.frames import broadcast_if_small
from wirewatch.session import default_settings
from wirewatch.sources.tables import create_local_dataframe

# Synthetic benchmark items. Many share the same template prefix.
ITEMS = [
    *(
        (size, text(("item", size), size))
        for size in (2, 5, 6, 9, 14, 20, 21, 36, 37, 70, 300)
    ),
    *(
        (400 + n, f"{text('template', 12)} {text(('question', n), 9)}")
        for n in range(20)
    ),
    *((900 + n, edge_case) for n, edge_case in enumerate(EDGE_CASE_TEXTS)),
    (999, text(("item", 14), 14)),
    (999, text(("item", 14), 14)),
]


def make_items_df(spark, items=ITEMS):
    return create_local_dataframe(spark, items, "item_id long, text string")


def make_corpus() -> list[tuple]:
    texts = [
        f"{text(('before', item_id, n), 90)} {apply_random_edits(item.split(), n, n)} {text('after', 40)}"
        for item_id, item in ITEMS[1:15]
        for n in range(4)
    ]
    item_words = prose(("item", 14), 14)
    texts += [
        f"{text('long', 50_000)} «{', '.join(item_words).upper()}» {text('longer', 50_000)}"
    ]
    texts += [
        " ".join(item_words[:12]),
        " ".join(item_words[:11]),
        " ".join(item_words[5:] + ["x"] + item_words[:9]),
    ]
    texts += [
        ITEMS[0][1],
        f"{ITEMS[0][1]} and more",
        "\n".join(item for _, item in ITEMS[:8]),
    ]
    texts += [text("template", 12), text("clean", 500), *EDGE_CASE_TEXTS]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (0, "clean"),
        (None, texts[0]),
        (None, "clean"),
    ]


def brute_force_contamination(rows: list[tuple], threshold: Fraction) -> list[dict]:
    def extract_shingles(text: str | None) -> set:
        return shingle_set(
            regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()), 5
        )

    item_id_by_text = {item: item_id for item_id, item in reversed(ITEMS)}
    item_shingles = {
        item_id: shingles
        for item, item_id in item_id_by_text.items()
        if (shingles := extract_shingles(item))
    }
    results = []
    for doc_id, doc_shingles in (
        (doc_id, extract_shingles(text)) for doc_id, text in rows
    ):
        candidates = [
            (-Fraction(len(doc_shingles & item), len(item)), candidate_id)
            for candidate_id, item in item_shingles.items()
        ]
        matches = [
            (neg_score, candidate_id)
            for neg_score, candidate_id in candidates
            if -neg_score >= threshold
        ]
        neg_score, item_id = min(matches, default=(0, None))
        results.append(
            {"doc_id": doc_id, "contaminated": bool(matches), "n_items": len(matches)}
            | {"item_id": item_id, "containment": float(-neg_score)}
        )
    return results


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_finds_all_contained_items_without_python_udfs(spark, plans, threshold):
    rows = make_corpus()
    docs = documents(spark, rows)
    result_df = find_contamination(
        docs, make_items_df(spark), threshold=float(threshold)
    )
    assert_same_rows(result_df, brute_force_contamination(rows, Fraction(threshold)))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans(result_df))


@pytest.mark.parametrize("max_rows, filtered_in_place", [(10_000, True), (10, False)])
def test_filters_unmatched_shingles_before_shuffle(
    spark, plans, monkeypatch, max_rows, filtered_in_place
):
    broadcast_with_limit = partial(broadcast_if_small, max_rows=max_rows)
    monkeypatch.setattr(frames, "broadcast_if_small", broadcast_with_limit)
    rows = [*make_corpus(), (None, None), (1, None), (1, f"{ITEMS[5][1]} " * 3)]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(documents(spark, rows), make_items_df(spark))
    assert_same_rows(result_df, brute_force_contamination(rows, Fraction("0.8")))
    shuffle_pattern = (
        r"Exchange hashpartitioning\(text_key#\d+, shingle#.*\n(.* Project .*\n)?"
    )
    semi_join_pattern = r".* BroadcastHashJoin \[xxhash64\(.* LeftSemi"
    assert (
        bool(re.search(shuffle_pattern + semi_join_pattern, plans(result_df)))
        == filtered_in_place
    )


def test_keeps_clean_rows_and_preserves_columns(spark):
    contaminated_text = f"quoted: {ITEMS[5][1]}"
    docs = documents(
        spark,
        [
            (1, contaminated_text),
            (1, "clean"),
            (None, contaminated_text),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs, make_items_df(spark))
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (2, None),
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(documents(spark, []), make_items_df(spark)).collect() == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "any text")]), make_items_df(spark, [])
    )
    assert to_sorted_tuples(result_df) == [(1, False, 0, None, 0.0)]
