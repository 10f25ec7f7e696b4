"""Streaming detection: score messages, store predictions, quarantine attacks and report.

Each output is an independent query on the topic, using the same trigger and never rereading stored
rows. A slow output therefore does not block the others, and each adds its own processing time::

    topic -+-> decode -> score -> predictions, by day
           +-> decode -> score -> quarantine, by day
           +-> decode -> score -> alerts and running accuracy

Decoding is the main cost, so *chained* mode writes both tables in a single pass over the topic::

    topic -> decode -> score -> predictions, by day and verdict -> quarantine, by day

In this mode the quarantine lags by one micro-batch and reads the predictions commit log on every
trigger. This suits runs that process a backlog and stop, but not a continuously running detector.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zeroifnull
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wirewatch.functions.clock import utc_day
from wirewatch.models.detector import VECTOR_COLUMNS, Detector
from wirewatch.operators.dashboard import blocked
from wirewatch.operators.evaluation import overall_accuracy
from wirewatch.operators.messages import decode_scorable_traffic, with_ingest_timestamp
from wirewatch.schemas import TRAFFIC_TYPES
from wirewatch.session import cached
from wirewatch.sources.files import StoragePath
from wirewatch.sources.predictions import read_committed
from wirewatch.sources.tables import stream_parquet
from wirewatch.sources.versions import BatchTable
from wirewatch.streaming.job import ChainedJob, Job
from wirewatch.streaming.latency import observe_arrivals
from wirewatch.streaming.sinks import (
    MAX_PRINTED_ROWS,
    batch_sink,
    idempotent_sink,
    parquet_sink,
    print_rows,
)

_ACCURACY_SCHEMA = "scored bigint, correct bigint, live_accuracy double"

# Each task writes to only a few partitions, so keeping a writer open for each avoids a sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def score_messages(
    messages: DataFrame, model: Detector, column_types: dict[str, str] = TRAFFIC_TYPES
) -> DataFrame:
    """Decode messages, drop unscorable rows, add the processing timestamp and apply the model."""
    return model.score(
        with_ingest_timestamp(decode_scorable_traffic(messages, column_types))
    )


def _get_latest_accuracy(reports: BatchTable) -> DataFrame:
    """Return the latest accuracy report as one row, with zero counts if there is none yet."""
    count_exprs = (
        zeroifnull(F.max(name)).alias(name) for name in ("scored", "correct")
    )
    return reports.read_last().agg(
        *count_exprs, F.max("live_accuracy").alias("live_accuracy")
    )


class DetectionPipeline:
    """Detects attacks in a message stream, storing tables and checkpoints under ``output_dir``.

    ``chained`` sets the source tracked by the quarantine checkpoint; never change it between runs.
    """

    def __init__(
        self,
        messages: DataFrame,
        model: Detector,
        output_dir: str,
        column_types: dict[str, str] = TRAFFIC_TYPES,
        chained: bool = False,
    ):
        self.spark = messages.sparkSession
        self.folder = output_dir
        self.predictions_path = f"{output_dir}/predictions"
        self.quarantine_path = f"{output_dir}/quarantine"
        self._chained = chained
        self._scored = score_messages(messages, model, column_types)
        self._reports = BatchTable(
            self.spark, f"{output_dir}/accuracy", _ACCURACY_SCHEMA
        )
        alert_schema = self._scored.drop(*VECTOR_COLUMNS).schema
        self.alerts = BatchTable(self.spark, f"{output_dir}/alerts", alert_schema)

    def job(self, report: bool = True, shown: int = MAX_PRINTED_ROWS) -> Job:
        """Build the job that writes predictions, quarantine and, if ``report``, alerts and accuracy.

        All alerts are stored in the ``alerts`` table; the first ``shown`` per batch are printed.
        """
        with_day_df = self._scored.withColumn("day", utc_day("timestamp"))
        if self._chained:
            with_verdict_df = with_day_df.withColumn(
                "verdict", col("prediction").cast("int")
            )
            predictions_writer = parquet_sink(
                with_verdict_df, self.predictions_path, ["day", "verdict"]
            )
            attacks_df = self._stored_attacks(with_verdict_df.schema)
            make_job = partial(ChainedJob, settings=_CONCURRENT_WRITER_SETTINGS)
        else:
            predictions_writer = parquet_sink(
                with_day_df, self.predictions_path, ["day"]
            )
            attacks_df, make_job = blocked(with_day_df), Job
        outputs = {
            "predictions": predictions_writer,
            "quarantine": parquet_sink(
                observe_arrivals(attacks_df), self.quarantine_path, ["day"]
            ),
        }
        if report:
            report_df = self._scored.drop(*VECTOR_COLUMNS)
            report_batch = partial(self._report, shown=shown)
            outputs["reports"] = idempotent_sink(
                report_df, self._reports, report_batch, "append"
            )
        return make_job(self.spark, self.folder, outputs, self.predictions)

    def _stored_attacks(self, schema: StructType) -> DataFrame:
        """Stream committed attacks, using partition pruning to skip traffic predicted benign."""
        StoragePath(self.spark, self.predictions_path).make_folder()
        predictions_df = stream_parquet(self.spark, self.predictions_path, schema)
        return blocked(predictions_df.where(col("verdict") == 1)).drop("verdict")

    def _report(self, batch_df: DataFrame, batch_id: int, shown: int) -> None:
        """Store and print a micro-batch's alerts and the updated cumulative accuracy."""
        with cached(batch_df):
            if self.alerts.last_number() < batch_id:
                self.alerts.append(blocked(batch_df), batch_id)
            combined_df = self._reports.read_last().unionByName(
                overall_accuracy(batch_df)
            )
            totals_df = combined_df.agg(
                *(F.sum(name).alias(name) for name in ("scored", "correct"))
            )
            totals_df = totals_df.withColumn(
                "live_accuracy", try_divide("correct", "scored")
            )
            accuracy_df = self._reports.append(totals_df, batch_id)
        print_rows("Alerts", self.alerts.read_last(), batch_id, shown)
        print_rows("Accuracy", accuracy_df, batch_id)

    def predictions(self) -> DataFrame:
        """Return all committed predictions."""
        return read_committed(self.spark, self.predictions_path, self._scored.schema)

    def quarantine(self) -> DataFrame:
        """Return all predicted attacks committed to quarantine."""
        return read_committed(self.spark, self.quarantine_path, self._scored.schema)

    def accuracy(self) -> DataFrame:
        """Return the latest accuracy report."""
        return _get_latest_accuracy(self._reports)

    def with_quarantine_copies(self, join_key: str) -> DataFrame:
        """Return the predictions with a count of the quarantine rows matching on ``join_key``."""
        counts_df = (
            self.quarantine()
            .groupBy(join_key)
            .agg(count("*").alias("quarantine_copies"))
        )
        return (
            self.predictions()
            .join(counts_df, join_key, "left")
            .fillna(0, "quarantine_copies")
        )


def track_accuracy(scored_df: DataFrame, output_dir: str) -> Job:
    """Report cumulative accuracy after each micro-batch, without storing any other output.

    Reusing ``output_dir`` preserves the totals across restarts; a new directory starts from zero.
    """
    reports = BatchTable(
        scored_df.sparkSession, f"{output_dir}/accuracy", _ACCURACY_SCHEMA
    )
    print_accuracy = partial(print_rows, "Accuracy")
    outputs = {
        "accuracy": batch_sink(
            overall_accuracy(scored_df), reports, "complete", print_accuracy
        )
    }
    return Job(
        scored_df.sparkSession,
        output_dir,
        outputs,
        partial(_get_latest_accuracy, reports),
    )


def raise_alerts(
    scored_df: DataFrame, output_dir: str, shown: int = MAX_PRINTED_ROWS
) -> Job:
    """Store each predicted attack exactly once, and print the first ``shown`` of each batch."""
    alerts_df = blocked(scored_df)
    table = BatchTable(scored_df.sparkSession, f"{output_dir}/alerts", alerts_df.schema)
    writer = batch_sink(
        alerts_df, table, "append", partial(print_rows, "Alerts", shown=shown)
    )
    return Job(scored_df.sparkSession, output_dir, {"alerts": writer}, table.read)
