"""Test quality counts and tokenizer fertility against pure Python reference implementations."""

import math
import re
from collections import Counter
from itertools import batched

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    word_ngrams,
    text,
    split_words,
)
from tests.support.compare import to_dicts, to_sorted_tuples
from wirewatch.llm.quality_rules import COUNT_COLUMNS, METRICS, apply_quality_rules
from wirewatch.llm.vocabularies import resolve_tokenizer_path


def run_quality_rules(spark, rows):
    paths = [
        resolve_tokenizer_path("piece_bpe_32k.model"),
        resolve_tokenizer_path("byte_bpe_50k.tiktoken"),
    ]
    return apply_quality_rules(documents(spark, rows, ", lang string"), paths)


def reference_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    counts = (len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text)))
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (*counts, len(lines) - len(set(lines)), repeated, failed)


def reference_entropy(token_ids: list[int]) -> float:
    blocks = list(batched(token_ids, 128))
    bits = sum(n * math.log2(len(b) / n) for b in blocks for n in Counter(b).values())
    return bits / max(sum(len(b) * math.log2(len(b)) for b in blocks), 1)


def test_counts_and_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        text(1, 19),
        text(1, 20),
        text("long", 40_000, "de"),
        "a " * 9,
        "a " * 8,
    ]
    texts += ["x y\n\n \nx y\nx y\r\n \nx y\n<#*$%&|>", text("russian", 200, "ru")]
    texts += [f"{text(2, 15)} {text(3, filler)} {text(2, 15)}" for filler in (69, 70)]
    rows = [(n or None, content, None) for n, content in enumerate(texts)] * 2
    results = to_dicts(run_quality_rules(spark, rows))
    assert len(results) == len(rows)

    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    byte_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    for row in results:
        input_text = texts[row["doc_id"] or 0] or ""
        assert tuple(
            row[name] for name in (*COUNT_COLUMNS, "base_failed")
        ) == reference_counts(input_text)
        assert row["kept"] != row["base_failed"]

        token_ids = sp_tokenizer.encode(" ".join(split_words(input_text)))
        num_tokens = max(len(token_ids), 1)
        num_fallbacks = sum(map(sp_tokenizer.is_byte, token_ids))
        expected = [
            row["word_chars"] / num_tokens,
            num_fallbacks / num_tokens,
            reference_entropy(token_ids),
        ]
        assert [
            row[f"{metric.name}_piece_bpe_32k"] for metric in METRICS
        ] == pytest.approx(expected)
        token_ids = byte_tokenizer.encode(
            "".join(f" {word}" for word in split_words(input_text))
        ).ids
        assert row["token_entropy_byte_bpe_50k"] == pytest.approx(
            reference_entropy(token_ids)
        )


def test_bands_are_per_language_with_script_fallback(spark):
    rows = [
        (None, text(n, 300 + n, lang), lang) for lang in ("en", "ru") for n in range(40)
    ]
    # Synthetic, deliberately corrupted texts.
    dotted = " ".join(".".join(word) for word in prose(1, 300))
    runes = " ".join(word + "ᚠ" * (n % 6 == 0) for n, word in enumerate(prose(2, 300)))
    repetitive = " here ".join(prose(3, 300))
    edge_cases = [(dotted, "en"), (runes, "en"), (repetitive, "en"), (dotted, "rare")]
    edge_cases += [
        (text(4, 300, "ru"), None),
        (" ".join(f"λ{n}" for n in range(30)), "el"),
    ]
    result_df = run_quality_rules(
        spark, rows + [(n, *case) for n, case in enumerate(edge_cases)]
    )
    results = to_sorted_tuples(result_df, "doc_id", "kept", "script", "outside_bands")
    assert all(kept for _, kept, _, _ in results[:80])
    reasons = ["chars_per_token", "fallback_share", "token_entropy", "chars_per_token"]
    for (_, kept, _, outside_bands), reason in zip(results[80:84], reasons):
        assert not kept and f"{reason}_piece_bpe_32k" in outside_bands
    assert results[84:] == [(4, True, "Cyrillic", []), (5, True, "Greek", [])]


def test_no_documents(spark):
    assert run_quality_rules(spark, []).collect() == []
