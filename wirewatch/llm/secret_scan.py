"""Detect and mask credentials by scanning for known patterns and high-entropy strings."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from wirewatch.llm.frames import (
    Columns,
    map_slices,
    select_texts,
    use_small_batches,
    sanitize_text,
)


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. Its last capture group, if any, is the secret value."""

    kind: str
    pattern: str
    least_length: int


class CharacterClass(NamedTuple):
    """An alphabet with a window size and an entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    least_entropy: float


class Finding(NamedTuple):
    """A span in code points, end exclusive. Text before ``secret_start`` is the key name prefix."""

    kind: str
    start: int
    end: int
    secret_start: int


_KEY_NAMES = "(?i:password|passwd|secret|token|api_?key)"

SECRET_PATTERNS = (
    SecretPattern(
        "assign", _KEY_NAMES + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 8
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 16),
    SecretPattern("hex", "[0-9a-f]{32,}", 32),
)


def entropy_threshold(
    alphabet_size: int, window: int, miss_rate: float = 0.01
) -> float:
    """Return the entropy reached by all but ``miss_rate`` of an alphabet's random windows."""
    outcomes = []
    for counts in _integer_partitions(window, window):
        symmetry_factor = math.prod(
            map(math.factorial, [*counts, *Counter(counts).values()])
        )
        n_strings = (
            math.perm(alphabet_size, len(counts))
            * math.factorial(window)
            // symmetry_factor
        )
        entropy = (
            math.log2(window)
            - sum(count * math.log2(count) for count in counts) / window
        )
        outcomes.append((entropy, n_strings / alphabet_size**window))
    entropies, probabilities = zip(*sorted(outcomes))
    # Subtract an epsilon so that rounding cannot exclude a window exactly at the threshold.
    return (
        entropies[np.searchsorted(np.cumsum(probabilities), miss_rate, "right")] - 1e-6
    )


def _integer_partitions(total: int, max_part: int) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of ``total`` with no part greater than ``max_part``."""
    if not total:
        yield ()
    for first in range(1, min(total, max_part) + 1):
        yield from (
            (first, *rest) for rest in _integer_partitions(total - first, first)
        )


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, entropy_threshold(16, 20)),
    CharacterClass("entropy_base36", "0-9a-z", 20, entropy_threshold(36, 20)),
    CharacterClass("entropy_base32", "2-7A-Z", 20, entropy_threshold(32, 20)),
    CharacterClass("entropy_base36_upper", "0-9A-Z", 20, entropy_threshold(36, 20)),
    CharacterClass("entropy_base64", r"0-9A-Za-z+/_\-", 20, entropy_threshold(62, 20)),
)

# Known false positives of the entropy scan: strings without a digit or without a letter, UUIDs,
# integrity digests, paths and slugs of words and numbers, camel-case names, sequential characters,
# and placeholders.
ALLOW_LIST = (
    r"^\D*$",
    r"^[^A-Za-z]*$",
    r"(?i)^(?:[a-z]+[/_-])*[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:1|256|384|512)-",
    r"^[/_-]?(?:(?:[A-Z]?[a-z]+\d{0,4}|[A-Z]+\d{0,4}|\d+)(?:[/_-]++|$))++$",
    r"^(?=.*[A-Z])[/_-]*+(?:(?:[A-Z][a-z]{2,}+|(?<![^/_-])[a-z]++)\d{0,4}+[/_-]*+)++$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme",
)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, updating two counts per step."""
    n_log_n = [count * math.log2(count or 1) for count in range(window + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for i, entering in enumerate(text):
        if i >= window:
            leaving = text[i - window]
            counts[leaving] -= 1
            total -= n_log_n[counts[leaving] + 1] - n_log_n[counts[leaving]]
        total += n_log_n[counts[entering] + 1] - n_log_n[counts[entering]]
        counts[entering] += 1
        if i >= window - 1:
            yield (n_log_n[window] - total) / window


@dataclass(frozen=True)
class SecretScanner:
    """Detects :data:`SECRET_PATTERNS` matches and high-entropy strings.

    A *candidate* is a maximal run of characters from any class. Unless it matches ``allow_list``,
    each single-class run within it is reported in full if any window reaches that class's entropy
    threshold and other findings do not already cover the run. Pattern matches are never suppressed.
    """

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    @property
    def _candidate(self) -> str:
        alphabet = "".join(char_class.alphabet for char_class in self.classes)
        return (
            f"[{alphabet}]{{{min(char_class.window for char_class in self.classes)},}}"
        )

    def scan(self, text: str) -> list[Finding]:
        """Return findings sorted by start offset, with ties in pattern and then class order."""
        findings = list(_find_pattern_matches(text))
        covered = bytearray(len(text))
        for _, start, end, _ in findings:
            covered[start:end] = b"\1" * (end - start)
        for finding in self._random(text):
            if 0 in covered[finding.start : finding.end]:
                covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding.start)

    def mask(self, text: str, marker: str) -> str | None:
        """Replace each merged span of secrets with ``marker``, or return None if there are none."""
        parts, cursor = [], 0
        for start, end in sorted(
            (finding.secret_start, finding.end) for finding in self.scan(text)
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], marker]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def apply[Result](
        self, texts: pa.Array, func: Callable[[str], Result]
    ) -> list[Result | None]:
        """Apply ``func`` to texts that pass a fast regex prefilter for patterns and candidates."""
        prefilter = "|".join(
            [*(spec.pattern for spec in SECRET_PATTERNS), self._candidate]
        )
        has_match = pc.match_substring_regex(texts, prefilter).to_numpy(
            zero_copy_only=False
        )
        results: list[Result | None] = [None] * len(texts)
        for row in np.flatnonzero(has_match):
            results[row] = func(texts[row].as_py())
        return results

    def _random(self, text: str) -> Iterator[Finding]:
        for candidate in re.finditer(self._candidate, text):
            if any(re.search(pattern, candidate[0]) for pattern in self.allow_list):
                continue
            for kind, alphabet, window, min_entropy in self.classes:
                runs = re.compile(f"[{alphabet}]{{{window},}}").finditer(
                    text, *candidate.span()
                )
                for run in runs:
                    if any(
                        entropy >= min_entropy
                        for entropy in window_entropies(run[0], window)
                    ):
                        yield Finding(kind, *run.span(), run.start())


def _find_pattern_matches(text: str) -> Iterator[Finding]:
    for kind, pattern, min_length in SECRET_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            secret_group = match.lastindex or 0
            if len(match[secret_group]) >= min_length:
                yield Finding(kind, *match.span(), match.start(secret_group))


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and ``findings``, an array of :class:`Finding`, for each row.

    No shuffle is needed. Null or empty text has no findings, rows with null or duplicate ids are
    scanned normally, and other columns are ignored.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "findings": [
                findings or []
                for findings in scanner.apply(batch["text"], scanner.scan)
            ]
        }

    finding_type = "struct<kind: string, start: long, end: long, secret_start: long>"
    return map_slices(
        select_texts(docs), scan_batch, f"doc_id long, findings array<{finding_type}>"
    )


def mask_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), marker: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, and update ``n_chars`` if that column exists.

    All rows and columns are preserved. Rows with no findings, including null text, are unchanged.
    """

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            scanner.apply(texts, lambda text: scanner.mask(text, marker)), pa.string()
        )

    use_small_batches(docs.sparkSession)
    masked = mask(sanitize_text())
    updated_columns = {"text": coalesce(masked, "text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = coalesce(length(masked), "n_chars")
    return docs.withColumns(updated_columns)
