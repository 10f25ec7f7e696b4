"""Tests for the quality classifier's held-out accuracy and site prior shrinkage."""

import math
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, text
from tests.support.compare import to_dicts, to_sorted_tuples
from wirewatch.llm.quality_model import score_quality, with_site_priors
from wirewatch.sources.tables import create_local_dataframe


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = prose(seed, 40 + seed % 200)
    return [
        " | ".join(words),
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        "buy " * 90,
    ][seed % 4]


def scored(spark, rows, labels, **options):
    docs = documents(spark, rows, ", site string, folder string")
    labels = create_local_dataframe(spark, labels, "doc_id long, quality int")
    return score_quality(docs, labels, host=col("site"), path=col("folder"), **options)


def test_classifies_held_out_rows_with_capped_training_sample(spark):
    rows = [
        (n, text(n, 30 + n) if n % 5 else make_corrupted_text(n), f"h{n % 7}", "/")
        for n in range(600)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(400)]
    predictions = to_sorted_tuples(
        scored(spark, rows, labels, max_examples=250), "doc_id", "kept"
    )
    assert sum(kept == (n % 5 > 0) for n, kept in predictions[400:]) >= 196


def test_site_priors_determine_score_for_identical_text(spark):
    sites = (
        [("good", "/a", 1)] * 40
        + [("good", "/b", 1)] * 40
        + [("good", "/forum", 0)] * 15
    )
    sites += [("bad", "/a", 0)] * 35 + [("bad", "/b", 0)] * 30 + [("tiny", "/", 0)]
    held_out = [
        ("good", "/a"),
        ("good", "/new"),
        ("new", "/"),
        ("tiny", "/"),
        ("bad", "/a"),
    ]
    held_out += [("good", "/forum")]
    rows = [(n, "the same words", *site[:2]) for n, site in enumerate(sites + held_out)]
    labels = [(n, site[2]) for n, site in enumerate(sites)]
    scores = to_sorted_tuples(scored(spark, rows, labels), "doc_id", "score")[
        len(sites) :
    ]
    known, sibling, unknown, sparse, bad, forum = (score for _, score in scores)
    assert known > sibling > unknown > sparse > bad
    assert (
        known > 0.9
        and unknown == pytest.approx(0.5, abs=0.02)
        and max(bad, forum) < 0.1
    )


def test_site_priors_approximate_true_posterior_means(spark):
    rng = random.Random(4)
    rates = [rng.betavariate(6, 2) for _ in range(1500)]
    samples = [
        [float(rng.random() < rate) for _ in range(rng.randint(1, 12))]
        for rate in rates
    ]
    rows = [
        (host, 0, 1, label) for host, labels in enumerate(samples) for label in labels
    ]
    rows += [(host, 1, 0, 0.0) for host in range(len(rates))]
    df = create_local_dataframe(
        spark, rows, "host long, path long, weight int, goodness double"
    )
    priors = to_sorted_tuples(
        with_site_priors(df).where("path = 1"), "host", "path_prior"
    )
    posterior_means = [(sum(labels) + 6) / (len(labels) + 8) for labels in samples]
    assert [prior for _, prior in priors] == pytest.approx(posterior_means, abs=0.04)


def test_edge_case_rows(spark):
    rows = [
        (n, content, None, None)
        for n, content in enumerate([*EDGE_CASE_TEXTS, text("long", 200_000)])
    ]
    rows += [(20, text(1, 60), "h", None)] * 2
    rows += [
        (None, make_corrupted_text(1), None, "/"),
        (21, make_corrupted_text(2), "h", "/"),
    ]
    labels = [(20, 1), (20, 1), (21, 0), (21, None), (3, 7), (None, 1), (0, 1)]
    results = to_dicts(scored(spark, rows, labels))
    assert len(results) == len(rows)
    assert all(
        0 <= row["score"] <= 1 and math.isfinite(row["path_prior"]) for row in results
    )
    assert {row["score"] for row in results if row["doc_id"] in (0, 1, 2)} == {0.0}
    assert len({row["score"] for row in results if row["doc_id"] == 20}) == 1


def test_empty_tables(spark):
    assert scored(spark, [], [(1, 1)]).collect() == []
    unlabelled_df = scored(spark, [(1, "some words", "h", "/")], [])
    assert to_sorted_tuples(unlabelled_df, "score", "kept") == [(0.5, True)]
