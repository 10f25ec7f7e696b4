"""Reconcile the quarantine table against blocked predictions and backfill missing rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least, lit

from wirewatch.functions.clock import HOUR, period_index
from wirewatch.functions.vectors import attack_score
from wirewatch.operators.dashboard import blocked, deduplicate_with_counts
from wirewatch.operators.frames import join_null_safe, repeat_rows
from wirewatch.operators.running import with_running_aggregates
from wirewatch.schemas import TRAFFIC_TYPES
from wirewatch.sources.scratch import materialize
from wirewatch.sources.versions import OverwriteTable

# Each writer sets its own timestamp, so timestamps are excluded from the match key.
MATCH_COLUMNS = ("sensor_id", *TRAFFIC_TYPES)


def reconcile_counts(predictions: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the match keys whose blocked and quarantined row counts differ."""
    combined_df = (
        blocked(predictions)
        .select(*MATCH_COLUMNS, lit(False).alias("quarantined"))
        .unionByName(quarantine.select(*MATCH_COLUMNS, lit(True).alias("quarantined")))
    )
    return (
        combined_df.groupBy(*MATCH_COLUMNS)
        .agg(
            count_if(~col("quarantined")).alias("blocked_rows"),
            count_if("quarantined").alias("quarantine_rows"),
        )
        .withColumn("difference", col("blocked_rows") - col("quarantine_rows"))
        .where(col("difference") != 0)
    )


def find_missing_rows(predictions: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the k earliest blocked rows for each match key that is missing k quarantine rows.

    Duplicates are counted rather than ranked individually, and each key is ranked in hourly
    buckets, so a hot key does not end up in a single task.
    """
    missing_counts = reconcile_counts(predictions, quarantine).where(
        col("difference") > 0
    )
    # Join last: Spark only splits a skewed join if nothing downstream needs its partitioning.
    candidates = join_null_safe(
        deduplicate_with_counts(blocked(predictions)),
        missing_counts.select(*MATCH_COLUMNS, "difference"),
        MATCH_COLUMNS,
    )
    tie_breakers = [
        c for c in predictions.columns if c not in (*MATCH_COLUMNS, "timestamp")
    ]
    ranked_df = with_running_aggregates(
        materialize(candidates),
        ["copies"],
        keys=MATCH_COLUMNS,
        order=["timestamp", attack_score(), *tie_breakers],
        span=period_index("timestamp", HOUR),
    )
    remaining = col("difference") - (col("copies_so_far") - col("copies"))
    selected_df = ranked_df.select(
        *predictions.columns, least("copies", remaining).alias("taken")
    )
    return repeat_rows(selected_df, "taken")


def backfill(
    predictions: DataFrame, quarantine: DataFrame, output: OverwriteTable
) -> DataFrame:
    """Overwrite ``output`` with the quarantine plus its missing rows, and return the added rows.

    ``quarantine`` may be ``output.read()``, in which case nothing is left to add.
    """
    missing_df = materialize(find_missing_rows(predictions, quarantine))
    output.replace(quarantine.unionByName(missing_df, allowMissingColumns=True))
    return missing_df
