"""Monitor the latency from an attack's arrival in the topic to its commit to quarantine.

The quarantine query aggregates arrival times as observed metrics while it writes, and Spark
reports them in the query progress along with the batch timing. Monitoring needs no extra scan.
"""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx, unix_millis
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wirewatch.functions.clock import MILLISECOND, epoch_micros
from wirewatch.sources.tables import create_local_dataframe
from wirewatch.sources.versions import BatchTable
from wirewatch.streaming.job import Job

LATENCY_WARNING_THRESHOLD = timedelta(minutes=1)

_OBSERVATION_NAME = "arrivals"
_REPORT_SCHEMA = (
    "batch_id bigint, committed_at timestamp, attacks bigint, min_wait_ms bigint, "
    "median_wait_ms bigint, p95_wait_ms bigint, max_wait_ms bigint, behind boolean"
)

log = logging.getLogger(__name__)


def observe_arrivals(attacks_df: DataFrame) -> DataFrame:
    """Attach per-batch arrival time metrics if the DataFrame has an ``arrived_at`` column."""
    if "arrived_at" not in attacks_df.columns:
        return attacks_df
    arrival_ms = unix_millis("arrived_at")
    return attacks_df.observe(
        _OBSERVATION_NAME,
        count(arrival_ms).alias("attacks"),
        F.max(arrival_ms).alias("newest"),
        percentile_approx(arrival_ms, 0.5, 100).alias("median"),
        percentile_approx(arrival_ms, 0.05, 100).alias("early"),
        F.min(arrival_ms).alias("oldest"),
    )


class LatencyMonitor:
    """Monitors a running detection job, stores per-batch reports and warns on high latency."""

    def __init__(
        self, detector: Job, latency_threshold: timedelta = LATENCY_WARNING_THRESHOLD
    ):
        self.detector = detector
        self.longest_wait = latency_threshold
        self.reports = BatchTable(
            detector.spark, f"{detector.folder}/latency", _REPORT_SCHEMA
        )
        self._started = datetime.now(UTC)
        self._stalled: set[str] = set()
        self._reported = self.reports.last_number()
        self._newest_seen: str | None = None

    def poll(self) -> None:
        """Report on batches completed since the last poll, and warn about stalled queries."""
        quarantine_query = self.detector.queries["quarantine"]
        last_progress = quarantine_query.lastProgress
        if last_progress and last_progress.timestamp != self._newest_seen:
            self._newest_seen = last_progress.timestamp
            for progress in quarantine_query.recentProgress:
                arrival_metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
                if (
                    progress.batchId > self._reported
                    and arrival_metrics
                    and arrival_metrics.attacks
                ):
                    self._report(progress)
                    self._reported = progress.batchId

        stalled = set(filter(self._is_stalled, ("predictions", "quarantine")))
        for name in stalled - self._stalled:
            log.warning("The detector is behind: %s is stuck in a batch", name)
        self._stalled = stalled

    def _report(self, progress: StreamingQueryProgress) -> None:
        attack_count, *arrivals_ms = progress.observedMetrics[_OBSERVATION_NAME]
        committed_at = _batch_end_time(progress)
        latencies_ms = [
            _epoch_ms(committed_at) - arrival_ms for arrival_ms in arrivals_ms
        ]
        is_lagging = timedelta(milliseconds=max(latencies_ms)) > self.longest_wait
        if is_lagging:
            log.warning(
                "The detector is behind: an attack waited %d ms for quarantine",
                max(latencies_ms),
            )
        row = (progress.batchId, committed_at, attack_count, *latencies_ms, is_lagging)
        self.reports.append(
            create_local_dataframe(self.detector.spark, [row], _REPORT_SCHEMA),
            progress.batchId,
        )

    def _is_stalled(self, name: str) -> bool:
        """Return whether the current batch has run too long; stalled batches report no progress."""
        query = self.detector.queries[name]
        last_progress = query.lastProgress
        last_activity_at = (
            _batch_end_time(last_progress) if last_progress else self._started
        )
        return (
            query.status["isDataAvailable"]
            and datetime.now(UTC) - last_activity_at > self.longest_wait
        )


def _epoch_ms(timestamp: datetime) -> int:
    return epoch_micros(timestamp) // MILLISECOND


def _batch_end_time(progress: StreamingQueryProgress) -> datetime:
    duration = timedelta(milliseconds=progress.durationMs["triggerExecution"])
    return datetime.fromisoformat(progress.timestamp) + duration
