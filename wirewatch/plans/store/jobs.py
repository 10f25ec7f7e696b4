"""Jobs that serve the dashboard and maintain the prediction store and quarantine table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wirewatch.functions.vectors import attack_score
from wirewatch.models import selection
from wirewatch.operators import dashboard, migration, quarantine, store
from wirewatch.operators.retention import RetainedPredictions
from wirewatch.plans import inputs
from wirewatch.plans.catalog import table_job
from wirewatch.sources.objects import FolderStore
from wirewatch.sources.tables import read_table
from wirewatch.sources.versions import OverwriteTable

RETENTION_CUTOFFS = (
    datetime(2026, 3, 5, 12, tzinfo=UTC),
    datetime(2026, 3, 9, 12, tzinfo=UTC),
)


@table_job
def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threat status, counters and ten latest incidents, skipping unreadable files."""
    return store.dashboard_snapshot(inputs.open_archived_store(spark, data_dir))


@table_job
def scan_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable prediction files into one flat table, tolerating schema differences."""
    return store.read_flattened_rows(inputs.open_archived_store(spark, data_dir))


@table_job
def preview_first_store_files(
    spark: SparkSession, data_dir: str, max_files: int = store.MAX_PREVIEW_FILES
) -> DataFrame:
    """Preview the first ``max_files`` prediction files, regardless of the store's size."""
    return store.preview_store(inputs.open_archived_store(spark, data_dir), max_files)


@table_job
def audit_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the prediction folder, reporting valid and invalid files, rows and duplicates."""
    return store.audit_store(inputs.open_archived_store(spark, data_dir))


@table_job
def find_uncommitted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files left uncommitted by a crash, and committed files that are missing or corrupt."""
    return store.find_file_problems(inputs.open_archived_store(spark, data_dir))


@table_job
def compact_prediction_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact small committed files into a few large files per day and return daily totals."""
    table = OverwriteTable(spark, f"{inputs.output_folder(spark, output)}/compacted")
    return store.daily_totals(
        store.compact(inputs.open_archived_store(spark, data_dir), table)
    )


@table_job
def migrate_prediction_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Migrate committed prediction files to a new store as streaming sink output, and verify it.

    Reads from the ``source`` folder, or the archived store by default, and writes to ``output``.
    """
    if source:
        source_store = FolderStore(spark, source, store.PREDICTIONS_PREFIX)
    else:
        source_store = inputs.open_archived_store(spark, data_dir)
    return migration.migrate(source_store, inputs.output_folder(spark, output))


@table_job
def expire_old_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Delete expired rows from a stored copy of the predictions, preserving their totals.

    Without a ``cutoff``, runs once for each of :data:`RETENTION_CUTOFFS`. Returns the counters by
    day and sensor, covering both retained and expired rows.
    """
    table = RetainedPredictions(
        spark, f"{inputs.output_folder(spark, output)}/retained"
    )
    table.load_once(read_table(spark, data_dir, "stored_predictions"))
    for retention_cutoff in [cutoff] if cutoff else RETENTION_CUTOFFS:
        table.expire(retention_cutoff)
    return table.counters()


@table_job
def dedupe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored predictions on all columns, including vectors."""
    deduplicated = dashboard.deduplicate_with_counts(
        read_table(spark, data_dir, "stored_predictions")
    )
    score = attack_score().alias("attack_score")
    return deduplicated.select(
        *quarantine.MATCH_COLUMNS, "timestamp", "prediction", score, "copies"
    )


@table_job
def find_replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whole batches written twice, as opposed to distinct connections with matching values."""
    return store.replayed_batches(read_table(spark, data_dir, "stored_predictions"))


@table_job
def reconcile_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between the quarantine table and the blocked predictions."""
    return quarantine.reconcile_counts(
        read_table(spark, data_dir, "stored_predictions"),
        read_table(spark, data_dir, "quarantine_log"),
    )


@table_job
def backfill_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a quarantine table backfilled with the missing blocked rows, and return those rows."""
    backfilled = quarantine.backfill(
        read_table(spark, data_dir, "stored_predictions"),
        read_table(spark, data_dir, "quarantine_log"),
        OverwriteTable(
            spark, f"{inputs.output_folder(spark, output)}/merged_quarantine"
        ),
    )
    score = attack_score().alias("attack_score")
    return backfilled.select(*quarantine.MATCH_COLUMNS, "timestamp", score)


@table_job
def rescore_stored_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore historical traffic with the current model and count the changed predictions."""
    predictions = read_table(spark, data_dir, "stored_predictions")
    rescored = selection.rescore(predictions, inputs.forest(spark, data_dir))
    table = OverwriteTable(spark, f"{inputs.output_folder(spark, output)}/rescored")
    return selection.count_prediction_changes(table.replace(rescored))
