"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from wirewatch.llm.chats import format_chats
from wirewatch.llm.decontamination import find_contamination
from wirewatch.llm.language import identify_languages, train_language_model
from wirewatch.llm.near_duplicates import group_near_duplicates
from wirewatch.llm.packing import tokenize_and_chunk, pack_pieces
from wirewatch.llm.passages import remove_repeated_passages
from wirewatch.llm.quality_model import score_quality
from wirewatch.llm.quality_rules import apply_quality_rules
from wirewatch.llm.secret_scan import SECRET_PATTERNS, find_secrets
from wirewatch.llm.url_filter import RULE_SCHEMA, filter_urls
from wirewatch.llm.vocabularies import resolve_tokenizer_path
from wirewatch.sources.tables import create_local_dataframe, table_path

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

PACKING_TOKENIZER = "byte_bpe_50k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% three-word shingle similarity, keeping one per group."""
    docs = read_corpus_table(spark, data_dir)
    return group_near_duplicates(docs, shingle_words=3, threshold=0.85).drop("n_rows")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and would contaminate an evaluation."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark_items)


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate logged conversations and render the longest version of each."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents, using ``source`` as the host and ``lang`` as the path as they lack URLs."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, host=col("source"), path=col("lang"))


def build_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. The counts and ``base_sha256``, a digest of
    such a list, cover known patterns only, so tuning the entropy scan does not change them.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences, replacing each chunk's ids with a checksum."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir), tokenizer_dir)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` marks a 25% test split unseen in training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but their first document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir))


def evaluate_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by applying :data:`URL_RULES` to its URL and aliases."""
    rules = create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def quality_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Check each document's heuristic counts and its tokenizer fertility for two vocabularies."""
    paths = [
        resolve_tokenizer_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES
    ]
    return apply_quality_rules(read_corpus_table(spark, data_dir), paths)
