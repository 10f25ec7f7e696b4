"""Detect short benchmark items inside long documents using only DataFrame functions.

An item's *containment* in a document is the fraction of its shingles found in that document. A long
document has low similarity to any short item, so fixed-length signatures cannot detect a match.
Instead, items are partitioned by size, and each partition gets bottom-k MinHash signatures longer
than the number of shingles a matching item may be missing. A document's signature holds its
smallest hashes, up to the maximum hash in the partitions that it is large enough to contain. Pairs
whose signatures share enough hashes become candidates, with no false negatives, and are then
verified against the actual shingles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from wirewatch.llm.frames import filter_by_keys, settle, sanitize_text
from wirewatch.operators.frames import broadcast_if_small, evaluate_once

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Shingles shared by more items than this, such as question templates, rank last in a signature.
_TEMPLATE_ITEMS = 16


def find_contamination(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Flag each row of ``docs`` that contains any of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, ``n_items`` (distinct item texts with containment of at
    least ``threshold``), and the ``item_id`` and ``containment`` of the best match; ties go to the
    lowest id. Clean rows have a null ``item_id`` and a containment of 0. Words are case-insensitive
    runs of letters and digits, so punctuation and formatting do not affect matching.

    A text with fewer than ``shingle_words`` words forms a single shingle, so such an item matches
    only a document with exactly the same words. Null texts and texts without words never match.
    Each row is evaluated on its own text, even if its id is null or duplicated. Other columns are
    ignored.
    """
    best_item_id = F.min(struct((-col("containment")).alias("lack"), "item_id"))[
        "item_id"
    ]
    matches = _find_contained_items(docs, items, shingle_words, threshold).groupBy(
        "text_key"
    )
    matches = matches.agg(
        count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("containment").alias("share"),
    )
    return (
        docs.select("doc_id", _text_key().alias("text_key"))
        .join(broadcast_if_small(settle(matches)), "text_key", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "item_id",
            coalesce("share", lit(0.0)).alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    contaminated_keys = (
        _find_contained_items(docs, items, shingle_words, threshold)
        .select("text_key")
        .distinct()
    )
    return filter_by_keys(docs, _text_key(), settle(contaminated_keys), "anti")


def _text_key() -> Column:
    """Return a content hash of the text, so that duplicates are verified only once."""
    return unhex(sha2(sanitize_text(), 256))


def _find_contained_items(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return ``text_key``, ``item_id`` and ``containment`` for pairs that meet the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_containment = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(_text_key().alias("text_key"), sanitize_text().alias("text"))
    item_shingles = settle(_item_shingles(items, width))
    candidates = settle(
        _find_candidate_pairs(
            texts, settle(_build_signatures(item_shingles, min_containment)), width
        )
    )

    candidate_texts = filter_by_keys(
        texts, col("text_key"), candidates.select("text_key")
    ).distinct()
    # Few of a candidate document's shingles occur in any item. Drop the rest before the shuffle.
    item_hashes = settle(_candidate_shingle_hashes(item_shingles, candidates))
    doc_shingles = filter_by_keys(
        _explode_shingles(candidate_texts, width), xxhash64("shingle"), item_hashes
    )
    return (
        candidates.join(item_shingles, "item_key")
        .join(doc_shingles, ["text_key", "shingle"], "semi")
        .groupBy("text_key", "item_key", "item_id", "size")
        .agg(count("*").alias("found"))
        .where(col("found") >= _needed(col("size"), min_containment))
        .select(
            "text_key", "item_id", (col("found") / col("size")).alias("containment")
        )
    )


def _candidate_shingle_hashes(
    item_shingles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Hash the candidate items' shingles. Output is bounded by benchmark size, not corpus size."""
    candidate_shingles = item_shingles.join(
        candidates.select("item_key").distinct(), "item_key", "semi"
    )
    return candidate_shingles.select(xxhash64("shingle").alias("hash")).distinct()


def _needed(size: Column, min_containment: Fraction) -> Column:
    """Return how many of ``size`` shingles must match to reach ``min_containment``."""
    return ceil(
        size.cast("long") * min_containment.numerator / min_containment.denominator
    )


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into one row per word ``shingle``, with the word count in ``n_words``."""
    tokenized = evaluate_once(
        texts, words=regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    )
    n_words = F.size("words")
    starts = sequence(lit(1), greatest(n_words - width + 1, lit(1)))
    return (
        tokenized.where(n_words > 0)
        .withColumn("start", explode(starts))
        .withColumns(
            {"n_words": n_words, "shingle": F.slice("words", col("start"), width)}
        )
        .drop("text", "words", "start")
    )


def _item_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return the distinct shingles of each distinct item text, with their count in ``size``."""
    grouped_items = items.groupBy(
        _text_key().alias("item_key"), sanitize_text().alias("text")
    )
    shingles = _explode_shingles(
        grouped_items.agg(F.min("item_id").alias("item_id")), width
    ).drop("n_words")
    return shingles.distinct().withColumn(
        "size", count("*").over(Window.partitionBy("item_key"))
    )


def _build_signatures(item_shingles: DataFrame, min_containment: Fraction) -> DataFrame:
    """Return each item's bottom-k hashes, with the number a candidate must match in ``votes``.

    Partition ``p`` covers sizes in ``(2 ** (p - 1), 2 ** p]``. A document with fewer than
    ``needed`` shingles cannot contain the item.
    """
    size = col("size")
    partition = ceil(log2(size))
    max_size = greatest(F.pow(lit(2), partition).cast("long"), size)
    signature_length = least(max_size - _needed(max_size, min_containment) + 2, size)
    max_missing = size - _needed(size, min_containment)

    is_template = count("*") > _TEMPLATE_ITEMS
    template_flags = item_shingles.groupBy("shingle").agg(is_template.alias("usual"))
    rank_window = Window.partitionBy("item_key").orderBy("usual", "hash")
    return (
        item_shingles.join(template_flags, "shingle")
        .withColumn("hash", xxhash64("shingle"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= signature_length)
        .select(
            "item_key",
            "hash",
            partition.alias("partition"),
            _needed(size, min_containment).alias("needed"),
            (signature_length - max_missing).alias("votes"),
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, width: int
) -> DataFrame:
    """Return ``text_key`` and ``item_key`` for pairs whose signatures share enough hashes."""
    # Safe to collect: sizes are 32-bit integers, so there are at most 32 partitions.
    partition_bounds = (
        signatures.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    n_words = col("n_words")
    null_hash = lit(None).cast("long")
    hash_cutoffs = (
        when(n_words >= min_words, lit(max_hash))
        for _, min_words, max_hash in partition_bounds
    )
    return (
        _explode_shingles(texts, width)
        .select("text_key", n_words, xxhash64("shingle").alias("hash"))
        .where(col("hash") <= greatest(null_hash, null_hash, *hash_cutoffs))
        .join(broadcast_if_small(signatures), "hash")
        .where(n_words >= col("needed"))
        .groupBy("text_key", "item_key", "votes")
        .agg(count_distinct("hash").alias("agreeing"))
        .where(col("agreeing") >= col("votes"))
        .select("text_key", "item_key")
    )
