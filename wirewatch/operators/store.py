"""Read, audit and compact the detector's output files in the object store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_set,
    count,
    count_if,
    explode,
    from_json,
    get,
    inline,
    lit,
    row_number,
    split,
    struct,
    when,
    zeroifnull,
)

from wirewatch import schemas
from wirewatch.functions.clock import utc_day
from wirewatch.functions.numbers import trunc_div
from wirewatch.functions.vectors import to_dense_array
from wirewatch.functions.verdicts import is_blocked
from wirewatch.operators import dashboard
from wirewatch.session import cached
from wirewatch.sources.objects import Store
from wirewatch.sources.scratch import materialize
from wirewatch.sources.versions import OverwriteTable

PREDICTIONS_PREFIX = "predictions/"
COMMIT_LOG_PREFIX = f"{PREDICTIONS_PREFIX}_spark_metadata/"
MAX_PREVIEW_FILES = 30

# Upper bound on the iterations of Euclid's algorithm for any two 64-bit integers.
_MAX_GCD_ITERATIONS = 92


def _is_prediction_file() -> Column:
    name = col("object_name")
    return name.startswith(PREDICTIONS_PREFIX) & name.endswith(".parquet")


def filter_prediction_files(store: Store) -> Store:
    """Filter to ``.parquet`` files at any depth under the predictions prefix, committed or not."""
    return store.where(_is_prediction_file())


def limit_prediction_files(store: Store, max_files: int = MAX_PREVIEW_FILES) -> Store:
    """Filter to the first ``max_files`` prediction files, ordered by name."""
    names = (
        filter_prediction_files(store)
        .listing()
        .select("object_name")
        .orderBy("object_name")
    )
    return store.where(
        col("object_name").isin([name for (name,) in names.take(max_files)])
    )


def _prediction_schema(*columns: str) -> str:
    return schemas.to_ddl({name: schemas.PREDICTION_TYPES[name] for name in columns})


def read_flattened_rows(store: Store) -> DataFrame:
    """Read all stored predictions with their source file and row index, unpacking vector columns."""
    return (
        filter_prediction_files(store)
        .parquet_files()
        .rows(
            _prediction_schema(
                *(c for c in schemas.PREDICTION_TYPES if c != "raw_prediction")
            )
        )
        .select(
            "object_name",
            "row_index",
            "sensor_id",
            *schemas.TRAFFIC_TYPES,
            "timestamp",
            to_dense_array(col("features")).alias("features"),
            get(to_dense_array(col("probability")), 1).alias("attack_score"),
            "prediction",
        )
    )


def all_columns(store: Store, max_files: int | None = None) -> DataFrame:
    """Read all prediction files, or the first ``max_files``, merging schemas by column name."""
    files = (
        filter_prediction_files(store)
        if max_files is None
        else limit_prediction_files(store, max_files)
    )
    return files.parquet_files().all_columns(
        schemas.PREDICTION_SCHEMA, reserved=["day"]
    )


def read_dashboard_rows(store: Store) -> DataFrame:
    """Read only the five columns that the dashboard needs."""
    schema = _prediction_schema("timestamp", *dashboard.INCIDENT_HEADINGS)
    return (
        filter_prediction_files(store)
        .parquet_files()
        .rows(schema)
        .drop("object_name", "row_index")
    )


def dashboard_snapshot(
    store: Store, shown: int = dashboard.DEFAULT_INCIDENT_LIMIT
) -> DataFrame:
    """Build the dashboard snapshot, caching the rows so counters and incidents share one scan."""
    with cached(read_dashboard_rows(store)) as predictions:
        return dashboard.build_snapshot(predictions, shown)


def count_rows_by_file(files: Store, listing: DataFrame) -> DataFrame:
    """Add ``rows_loaded`` and ``blocked`` counts to a file listing; both are 0 for unreadable files."""
    predictions = files.parquet_files().rows(_prediction_schema("prediction"))
    listing_exprs = (
        F.max(name).alias(name) for name in listing.columns if name != "object_name"
    )
    count_exprs = count("row_index").alias("rows_loaded"), count_if(is_blocked()).alias(
        "blocked"
    )
    combined_df = predictions.unionByName(listing, allowMissingColumns=True)
    return combined_df.groupBy("object_name").agg(*listing_exprs, *count_exprs)


def preview_store(store: Store, max_files: int = MAX_PREVIEW_FILES) -> DataFrame:
    """Count the rows in each of the first ``max_files`` prediction files, without opening others."""
    preview_files = limit_prediction_files(store, max_files)
    counts = count_rows_by_file(
        preview_files, preview_files.listing().select("object_name")
    )
    return counts.select(
        row_number().over(Window.orderBy("object_name")).alias("position"), "*"
    )


def audit_store(store: Store) -> DataFrame:
    """Count prediction objects, files with and without readable rows, and total and distinct rows."""
    prediction_objects = store.where(col("object_name").startswith(PREDICTIONS_PREFIX))
    listing_stats = prediction_objects.listing().agg(
        count("*").alias("objects_found"),
        count_if(_is_prediction_file()).alias("files_tried"),
    )
    predictions = all_columns(prediction_objects)
    data_cols = [f"column_{index}" for index in range(2, len(predictions.columns))]
    row_stats = (
        predictions.toDF("object_name", "row_index", *data_cols)
        .groupBy(*data_cols)
        .agg(
            count("*").alias("copies"),
            count_if(col("row_index") == 0).alias("first_rows"),
        )
        .agg(
            zeroifnull(F.sum("first_rows")).alias("files_with_rows"),
            zeroifnull(F.sum("copies")).alias("concat_rows"),
            count("*").alias("final_rows"),
        )
    )
    return row_stats.withColumn(
        "listed", listing_stats.select(struct("*")).scalar()
    ).select(
        "listed.*",
        "files_with_rows",
        (col("listed.files_tried") - col("files_with_rows")).alias(
            "files_empty_or_unreadable"
        ),
        "concat_rows",
        "final_rows",
    )


def committed_files(store: Store) -> DataFrame:
    """Return ``object_name`` and ``logged_bytes`` for each file with a commit log ``add`` entry."""
    logs = store.where(col("object_name").startswith(COMMIT_LOG_PREFIX)).contents()
    entry = from_json("line", "path string, size bigint, action string")
    return (
        logs.select(explode(split(col("content").cast("string"), "\n")).alias("line"))
        .select(inline(array(entry)))
        .where((col("action") == "add") & col("path").isNotNull())
        .groupBy(store.name_of_logged(col("path")).alias("object_name"))
        .agg(F.max("size").alias("logged_bytes"))
    )


def filter_committed_predictions(store: Store) -> Store:
    """Filter to prediction files with a commit log ``add`` entry."""
    return filter_prediction_files(store).among(materialize(committed_files(store)))


def find_file_problems(store: Store) -> DataFrame:
    """List ``uncommitted`` files, and committed files that are missing or have a size mismatch."""
    committed_df = committed_files(store).withColumn("committed", lit(True))
    stored_df = store.listing().select("object_name", col("size").alias("stored_bytes"))
    problem = (
        when(col("committed").isNull() & _is_prediction_file(), "uncommitted")
        .when(col("stored_bytes").isNull(), "missing")
        .when(col("stored_bytes") != col("logged_bytes"), "size_differs")
    )
    return (
        committed_df.join(stored_df, "object_name", "full")
        .select("object_name", problem.alias("problem"), "logged_bytes", "stored_bytes")
        .where(col("problem").isNotNull())
    )


def compact(store: Store, output: OverwriteTable) -> DataFrame:
    """Compact committed prediction files into a table partitioned by day, keeping all columns."""
    predictions = all_columns(filter_committed_predictions(store))
    output_df = predictions.drop("object_name", "row_index").withColumn(
        "day", utc_day("timestamp")
    )
    return output.replace(output_df, partition_by=["day"])


def daily_totals(compacted_df: DataFrame) -> DataFrame:
    """Compute daily row counts, byte totals and time ranges for a compacted table."""
    return compacted_df.groupBy("day").agg(
        count("*").alias("row_count"),
        count_if(is_blocked()).alias("blocked"),
        zeroifnull(F.sum("src_bytes")).alias("total_src_bytes"),
        zeroifnull(F.sum("dst_bytes")).alias("total_dst_bytes"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def _array_gcd(numbers: Column) -> Column:
    """Return the greatest common divisor of an array of positive integers."""

    def euclid_step(pair: Column, _: Column) -> Column:
        return when(pair[1] == 0, pair).otherwise(array(pair[1], pair[0] % pair[1]))

    def gcd(a: Column, b: Column) -> Column:
        return aggregate(
            array_repeat(lit(0), _MAX_GCD_ITERATIONS), array(a, b), euclid_step
        )[0]

    return aggregate(numbers, lit(0).cast("bigint"), gcd)


def replayed_batches(predictions: DataFrame) -> DataFrame:
    """Find batches that were written more than once and count their surplus rows.

    Identical connections cause occasional duplicates, but a replay duplicates every row in a batch
    the same number of times. A batch with only one distinct row is ambiguous and is not reported.
    """
    times_written = col("times_written")
    connections = predictions.select("sensor_id", "timestamp", *schemas.TRAFFIC_TYPES)
    batches = (
        dashboard.deduplicate_with_counts(connections)
        .groupBy(col("timestamp").alias("batch_time"))
        .agg(
            count("*").alias("kinds"),
            F.sum("copies").alias("stored_rows"),
            # The set stays small: a batch of n rows has at most sqrt(2n) distinct duplicate counts.
            _array_gcd(collect_set("copies")).alias("times_written"),
        )
    )
    surplus_rows = col("stored_rows") - trunc_div(col("stored_rows"), times_written)
    return batches.where((times_written > 1) & (col("kinds") > 1)).select(
        "batch_time", "times_written", "stored_rows", surplus_rows.alias("surplus_rows")
    )
