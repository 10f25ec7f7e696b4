"""Filter low-quality documents using heuristic counts and metrics from public tokenizers.

Text that is not natural language tends to produce shorter tokens, more byte fallbacks, or lower
token entropy. Normal values differ by language, so the outlier bounds are derived from the corpus:
the median plus or minus a number of robust standard deviations, per language and per script.
"""

from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wirewatch.llm.arrays import (
    RaggedArray,
    EncodedWords,
    byte_counts,
    concat_ranges,
    unique_counts,
)
from wirewatch.llm.frames import Columns, map_slices, settle, select_texts
from wirewatch.llm.vocabularies import Vocabulary, load_vocabulary
from wirewatch.operators.frames import broadcast_if_small

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Arabic",
        "Hebrew",
        "Devanagari",
        "Bengali",
        "Tamil",
        "Thai",
    ),
    *("Hangul", "Hiragana", "Katakana", "Han"),
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 8
_ENTROPY_TOKENS = 128
_IQR_PER_STDDEV = 1.349

# Metrics are noisier for short documents: at this word count, their variance is assumed to double.
_NOISY_WORDS = 100

# Each distinct word in a slice is tokenized once, so larger slices save work.
_SLICE_BYTES = 4 << 20


class QualityMetric(NamedTuple):
    """A metric's outlier settings: which bounds apply, and a floor on its standard deviation."""

    name: str
    rejects_low: bool
    rejects_high: bool
    least_deviation: float


METRICS = (
    QualityMetric("chars_per_token", True, True, 0.05),
    QualityMetric("fallback_share", False, True, 0.01),
    QualityMetric("token_entropy", True, False, 0.01),
)


def apply_quality_rules(
    docs: DataFrame,
    vocabulary_paths: Sequence[Path],
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    deviations: float = 5.0,
    min_band_documents: int = 15,
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag per row of ``doc_id``, ``text`` and ``lang``.

    Words are split on ASCII whitespace. :data:`COUNT_COLUMNS` count the words, their code points,
    the characters in ``#*$%&|<>``, the non-blank lines that duplicate an earlier line, and the
    words in repeated 8-grams. ``base_failed`` flags too few words or too many repeated ones.
    ``kept`` additionally requires every metric to be within bounds for every vocabulary;
    ``outside_bands`` lists those that are not. The ``script`` and metric columns come last.

    Bounds are computed from all rows that pass the count checks. If a row's language is null or
    has fewer than ``min_band_documents`` such rows, its script's bounds apply, or none if the
    script also has too few. Bounds are inclusive. Null or blank text has counts and metrics of 0.
    Rows with null or duplicate ids are processed normally, and other columns are ignored.
    """
    vocabularies = [load_vocabulary(path) for path in vocabulary_paths]
    metrics = {
        _metric_column_name(vocab, metric): metric
        for vocab in vocabularies
        for metric in METRICS
    }
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    doc_metrics = settle(
        _compute_metrics(docs, vocabularies, list(metrics))
    ).withColumns(
        {
            "base_failed": (col("n_words") < min_words) | too_repetitive,
            "by_language": when(
                col("lang").isNotNull(), xxhash64(lit("language"), "lang")
            ),
            "by_script": xxhash64(lit("script"), "script"),
        }
    )
    quartiles = _compute_quartiles(
        doc_metrics.where(~col("base_failed")), list(metrics), min_band_documents
    )
    quartiles = broadcast_if_small(settle(quartiles))
    with_quartiles = (
        doc_metrics.join(
            quartiles.toDF("by_language", "of_language"), "by_language", "left"
        )
        .join(quartiles.toDF("by_script", "of_script"), "by_script", "left")
        .withColumn("quartiles", coalesce("of_language", "of_script"))
    )
    outlier_names = (
        when(_is_outlier(*item, deviations), item[0]) for item in metrics.items()
    )
    return with_quartiles.withColumn(
        "outside_bands", array_compact(array(*outlier_names))
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & (size("outside_bands") == 0)).alias("kept"),
        "outside_bands",
        "script",
        *metrics,
    )


def _metric_column_name(vocabulary: Vocabulary, metric: QualityMetric) -> str:
    suffix = "".join(char if char.isalnum() else "_" for char in vocabulary.name)
    return f"{metric.name}_{suffix}"


def _compute_quartiles(
    valid_docs: DataFrame, metric_columns: list[str], min_rows: int
) -> DataFrame:
    """Compute quartiles per language and script. Rounding limits the percentile histogram size."""
    quartiles = (
        percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
        for name in metric_columns
    )
    return (
        valid_docs.withColumn(
            "group", explode(array_compact(array("by_language", "by_script")))
        )
        .groupBy("group")
        .agg(struct(*quartiles).alias("quartiles"), count("*").alias("rows"))
        .where(col("rows") >= min_rows)
        .drop("rows")
    )


def _is_outlier(name: str, metric: QualityMetric, deviations: float) -> Column:
    q1, median, q3 = (col("quartiles")[name][i] for i in range(3))
    robust_stddev = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(metric.least_deviation))
    tolerance = (
        deviations * robust_stddev * sqrt(1 + try_divide(lit(_NOISY_WORDS), "n_words"))
    )
    is_low = col(name) < median - tolerance
    is_high = col(name) > median + tolerance
    return (is_low & metric.rejects_low) | (is_high & metric.rejects_high)


def _compute_metrics(
    docs: DataFrame, vocabularies: list[Vocabulary], metric_columns: list[str]
) -> DataFrame:
    def compute_batch_metrics(batch: pa.RecordBatch) -> Columns:
        words = EncodedWords.split(batch["text"])
        lines = EncodedWords.lines(batch["text"])
        char_counts = words.codes.sums(words.lengths())
        values = [
            value
            for vocab in vocabularies
            for value in _compute_fertility_metrics(words, char_counts, vocab)
        ]
        return {
            "script": _detect_dominant_scripts(words),
            "n_words": words.codes.sizes,
            "word_chars": char_counts,
            "n_symbols": byte_counts(batch["text"])[:, list(_SYMBOLS)].sum(axis=1),
            "n_dup_lines": lines.codes.sizes - lines.distinct_counts(),
            "n_repeat_words": _count_repeated_words(words),
            **dict(zip(metric_columns, values)),
        }

    fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in metric_columns),
    ]
    schema = ", ".join(["doc_id long", "lang string", "script string", *fields])
    texts = select_texts(docs, col("lang").cast("string"))
    return map_slices(texts, compute_batch_metrics, schema, limit=_SLICE_BYTES)


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    shingles = words.hashes().shingles(_REPEAT_WORDS)
    starts = concat_ranges(words.codes.bounds[:-1], shingles.sizes)[shingles.repeats()]
    is_repeated = np.zeros(len(words.codes.values), bool)
    for offset in range(_REPEAT_WORDS):
        is_repeated[starts + offset] = True
    return words.codes.sums(is_repeated)


def _detect_dominant_scripts(words: EncodedWords) -> np.ndarray:
    """Return each text's most common script by word count, or ``Other`` if none is recognized."""
    script_ids = np.zeros(len(words.vocabulary), np.int64)
    for script_id, script in enumerate(SCRIPTS, start=1):
        unassigned = np.flatnonzero(script_ids == 0)
        has_letter = pc.match_substring_regex(
            words.vocabulary.take(unassigned), rf"\p{{{script}}}"
        )
        script_ids[unassigned[has_letter.to_numpy(zero_copy_only=False)]] = script_id
    names = np.array(["Other", *SCRIPTS])
    flat_indices = words.codes.owners * len(names) + script_ids[words.codes.values]
    word_counts = np.bincount(
        flat_indices, minlength=len(words.codes.sizes) * len(names)
    )
    word_counts = word_counts.reshape(-1, len(names))
    word_counts[:, 0] = 0
    return names[word_counts.argmax(axis=1)]


def _compute_fertility_metrics(
    words: EncodedWords, char_counts: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Compute :data:`METRICS` for each text by tokenizing its words with one vocabulary."""
    word_tokens = vocabulary.encode_words(
        words.vocabulary.to_numpy(zero_copy_only=False).tolist()
    )
    sizes = word_tokens.sizes[words.codes.values]
    ids = word_tokens.values[
        concat_ranges(word_tokens.bounds[words.codes.values], sizes)
    ]
    tokens = RaggedArray.of_sizes(ids, words.codes.sums(sizes))
    fallback_counts = word_tokens.sums(vocabulary.is_fallback[word_tokens.values])[
        words.codes.values
    ]
    token_counts = np.maximum(tokens.sizes, 1)
    return [
        char_counts / token_counts,
        words.codes.sums(fallback_counts) / token_counts,
        token_entropy(tokens),
    ]


def token_entropy(tokens: RaggedArray) -> np.ndarray:
    """Return each row's Shannon entropy, normalized to [0, 1] by the maximum possible.

    Entropy is computed over 128-token blocks, because whole-text entropy grows with text length.
    """
    block_counts = -(-tokens.sizes // _ENTROPY_TOKENS)
    block_rows = np.repeat(np.arange(len(block_counts)), block_counts)
    block_offsets = (
        concat_ranges(np.zeros_like(block_counts), block_counts) * _ENTROPY_TOKENS
    )
    block_sizes = np.minimum(tokens.sizes[block_rows] - block_offsets, _ENTROPY_TOKENS)
    packed_keys, frequencies = unique_counts(
        np.repeat(np.arange(len(block_sizes)) << 32, block_sizes) | tokens.values
    )

    n = np.arange(_ENTROPY_TOKENS + 1)
    n_log_n = n * np.log2(np.maximum(n, 1))
    max_bits = np.bincount(block_rows, n_log_n[block_sizes], len(block_counts))
    redundant_bits = np.bincount(
        block_rows[packed_keys >> 32], n_log_n[frequencies], len(block_counts)
    )
    return (max_bits - redundant_bits) / np.maximum(max_bits, 1)
