"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve the input schema, including extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wirewatch.llm.decontamination import drop_contaminated
from wirewatch.llm.frames import settle
from wirewatch.llm.language import filter_by_language_score, train_language_model
from wirewatch.llm.near_duplicates import drop_near_duplicates
from wirewatch.llm.queries import build_packing_plan, read_corpus_table
from wirewatch.llm.secret_scan import mask_secrets
from wirewatch.sources.scratch import RollingCheckpoint


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, has no letters or is in an unrecognised language.

    The model is trained on rows with a ``lang`` label and applied to all rows, labelled or not.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group (5-word shingle Jaccard >= 0.8).

    Rows with a null id or no words are not grouped and pass through unchanged.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least 80% of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def scan_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in each text. Rows with no secrets or a null text are unchanged."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", scan_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to the shared directory as Parquet.

    After each write, the previous checkpoint and the stage's intermediate tables are deleted, so
    the directory never holds the output of more than two stages.
    """
    docs = read_corpus_table(spark, sf_dir)
    checkpoint = RollingCheckpoint(settle)
    for _, stage in STAGES:
        docs = checkpoint.advance(stage, spark, docs, sf_dir)
    return docs
