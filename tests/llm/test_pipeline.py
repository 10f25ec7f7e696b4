"""Integration tests for the pipeline and predefined queries, using on-disk tables."""

import hashlib
import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    brute_force_duplicate_groups,
    prose,
    text,
)
from tests.support.compare import assert_matches_sql, to_dicts, to_sorted_tuples
from wirewatch.llm import queries
from wirewatch.llm.frames import settle
from wirewatch.sources.scratch import configure_shared_folder
from wirewatch.sources.tables import create_local_dataframe

# Synthetic benchmark item and fake credential for testing.
BENCHMARK_ITEM = text("item", 25)
SECRET = "0f" * 20


def write_data_dir(spark, data_dir, rows) -> str:
    rows = [(*row, None, len(row[1] or "")) for row in rows]
    docs = documents(spark, rows, ", lang string, source string, n_chars long")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    items_df = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [
        (n, text(n, 200, lang), lang) for n, lang in enumerate(["en", "de", "ru"] * 2)
    ]
    rows += [(6, text("long", 50_000), None), (None, text("no id", 50), "en"), rows[1]]
    rows += [
        (10, None, "en"),
        (11, "12 34", None),
        (12, apply_random_edits(prose(0, 200), 1, 1), "en"),
    ]
    rows += [
        (13, f"{text(13, 300)} {BENCHMARK_ITEM}", "en"),
        (14, f"{text(14, 99)} token={SECRET}", "en"),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows)
    docs = input_df = queries.read_corpus_table(spark, data_dir)

    clean_ids = [None, *range(7)]
    language_filtered_ids = [None, 0, 1, *range(1, 7), 12, 13, 14]
    expected_ids_by_stage = [
        language_filtered_ids,
        [*clean_ids, 13, 14],
        [*clean_ids, 14],
        [*clean_ids, 14],
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = settle(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        assert [doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")] == expected
    masked_row = docs.where("doc_id = 14").first()
    assert masked_row.text.endswith("token=[SECRET]") and masked_row.n_chars == len(
        masked_row.text
    )

    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    shared_dir = Path(configure_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert len(
        set(shared_dir.iterdir()) ^ paths_before
    ) == 1 and input_df.count() == len(rows)
    assert to_sorted_tuples(packed_df, *columns) == to_sorted_tuples(
        queries.build_packing_plan(docs), *columns
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )


def test_secret_report_digest_covers_only_known_patterns(spark, tmp_path):
    rows = [(1, f"é Token={SECRET} q7Zk2LwX9vTb4RnY8sJd1HcM", "en"), (2, None, None)]
    report_df = queries.build_secret_report(
        spark, write_data_dir(spark, tmp_path, rows)
    )
    pattern_findings = "assign:2:48,hex:8:48"
    assert to_sorted_tuples(report_df) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_findings.encode()).hexdigest(),
            f"{pattern_findings},entropy_base64:49:73",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_sample_groups_match_brute_force(spark, small_dir):
    rows = to_sorted_tuples(
        queries.read_corpus_table(spark, small_dir), "doc_id", "text"
    )
    groups_df = queries.near_duplicate_groups(spark, small_dir)
    assert to_sorted_tuples(groups_df) == brute_force_duplicate_groups(rows, 3, "0.85")


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.maximal_chats,
    ],
)
def test_sample_results_match_reference_sql(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), query, small_dir)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = {n: zlib.crc32(str(n).encode()) % 4 == 2 for n in range(40)}
    languages = ["ru" if is_held_out else "en" for is_held_out in held_out.values()]
    rows = [(n, text(n, 50, lang), lang) for n, lang in enumerate(languages)]
    predictions_df = queries.predict_document_languages(
        spark, write_data_dir(spark, tmp_path, rows)
    )
    expected = [(n, is_held_out, "en") for n, is_held_out in held_out.items()]
    assert (
        to_sorted_tuples(predictions_df, "doc_id", "held_out", "lang_pred") == expected
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.quality_verdicts])
def test_sample_quality_predictions_meet_accuracy_threshold(spark, small_dir, query):
    labels_df = queries.read_corpus_table(spark, small_dir, "labels")
    rows = to_dicts(query(spark, small_dir).join(labels_df, "doc_id"))
    assert sum(row["kept"] == row["quality"] for row in rows) >= 0.9 * len(rows)
