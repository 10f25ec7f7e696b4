"""Tests for secret detection and masking."""

import math
import random
import string
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text
from tests.support.compare import to_dicts, to_sorted_tuples
from wirewatch.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    mask_secrets,
    window_entropies,
)

# All keys, tokens and passwords in this file are synthetic test data.
HEX_SECRET = "9b0b3c6a43eb78aa99cbd7049c572391"
RANDOM_SECRET = "q7Zk2LwX9vTb4RnY8sJd1HcM5gPf"


def spans(text: str, scanner: SecretScanner = SecretScanner()) -> list[tuple]:
    return [(kind, text[start:end]) for kind, start, end, _ in scanner.scan(text)]


def test_incremental_entropy_matches_full_recomputation():
    sample = "".join(random.Random(1).choices("aaabbcdefg012", k=500))
    windows = (Counter(sample[start : start + 20]).values() for start in range(481))
    expected = [-sum(n / 20 * math.log2(n / 20) for n in counts) for counts in windows]
    assert list(window_entropies(sample, 20)) == pytest.approx(expected)
    assert not list(window_entropies("short", 20))


@pytest.mark.parametrize(
    "given, expected",
    [
        ("😀 API_Key' : 'abc.def=' x", [("assign", "API_Key' : 'abc.def=")]),
        ("password=1234567", []),
        ("token=secret = 12345678", []),
        ("ſecret=12345678 toKen=12345678".replace("K", "\u212a"), []),
        ("AKIA0000AAAA111 xAKIA0000AAAA1111y", [("access", "AKIA0000AAAA1111")]),
        (
            f"token={HEX_SECRET}",
            [("assign", f"token={HEX_SECRET}"), ("hex", HEX_SECRET)],
        ),
        ("a" * 31 + " " + "a" * 32, [("hex", "a" * 32)]),
        (f"Bearer {RANDOM_SECRET}.", [("entropy_base64", RANDOM_SECRET)]),
        (
            f"{'x' * 300}{RANDOM_SECRET}",
            [("entropy_base64", f"{'x' * 300}{RANDOM_SECRET}")],
        ),
        (HEX_SECRET.upper(), [("entropy_hex", HEX_SECRET.upper())]),
    ],
)
def test_findings(given, expected):
    assert spans(given) == expected


@pytest.mark.parametrize(
    "harmless",
    [
        "0f8e7d6c-5b4a-4392-a1c7-9e2d5f60b813",
        f"sha256-{RANDOM_SECRET}",
        "org/blog/2024/quick-brown-fox-jumps",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "convertUtf8StreamWithBase64Padding",
        string.ascii_lowercase + string.digits,
        f"{RANDOM_SECRET}EXAMPLE",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    sensitive_scanner = SecretScanner(
        tuple(c._replace(least_entropy=3.5) for c in SecretScanner().classes)
    )
    assert spans(harmless, SecretScanner(sensitive_scanner.classes, allow_list=()))
    assert not spans(harmless, sensitive_scanner)


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_lowercase, "ABCDEF"]
)
def test_detects_random_keys_with_high_recall_and_ignores_prose(letters):
    rng = random.Random(2)
    keys = ["".join(rng.choices(letters + string.digits, k=40)) for _ in range(500)]
    assert sum(bool(spans(key)) for key in keys) >= 475
    assert not spans(text("prose", 5000))


@pytest.mark.parametrize("length", [20, 24, 28, 32])
@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "abcdef" + string.digits,
    ],
)
def test_short_random_keys_are_fully_masked(alphabet, length):
    rng, scanner = random.Random(3), SecretScanner()
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(2000)]
    miss_rate = sum(scanner.mask(f"use {key}.", "*") != "use *." for key in keys) / len(
        keys
    )
    no_digit_prob = (
        sum(not symbol.isdigit() for symbol in alphabet) / len(alphabet)
    ) ** length
    assert miss_rate <= no_digit_prob + 0.02


def test_edge_case_rows_are_fully_scanned(spark):
    long_text = text("long", 300_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"😀{HEX_SECRET}"),
        *[(9, f"{long_text} {RANDOM_SECRET}")] * 2,
    ]
    results = to_dicts(find_secrets(documents(spark, rows)))
    starts = Counter(
        (row["doc_id"], finding["start"])
        for row in results
        for finding in row["findings"]
    )
    assert len(results) == len(rows) and starts == {
        (None, 1): 1,
        (9, len(long_text) + 1): 2,
    }
    assert find_secrets(documents(spark, [])).collect() == []


def test_masking_changes_only_secrets(spark):
    rows = [
        (1, f'é token = "{HEX_SECRET}" and {RANDOM_SECRET}!', None),
        (2, "clean", 99),
        (3, None, None),
    ]
    docs = documents(spark, rows, ", n_chars long")
    masked_df = mask_secrets(docs)
    assert masked_df.dtypes == docs.dtypes
    expected = 'é token = "[SECRET]" and [SECRET]!'
    assert to_sorted_tuples(masked_df, "doc_id", "text", "n_chars") == [
        (1, expected, 34),
        *rows[1:],
    ]
