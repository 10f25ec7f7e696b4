"""Retention for the prediction table, preserving aggregate counts of expired rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from wirewatch.functions.clock import DAY, epoch_micros, timestamp_literal, utc_day
from wirewatch.functions.verdicts import is_blocked, is_correct
from wirewatch.schemas import PREDICTION_SCHEMA
from wirewatch.sources.tables import read_folders
from wirewatch.sources.versions import PartitionedTable

_GROUP_KEYS = ("day", "sensor_id")
_COUNT_COLUMNS = ("kept_rows", "expired_rows", "blocked_threats", "correct")
_TOTALS_SCHEMA = ", ".join(
    ["day date", "sensor_id bigint", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)


class RetainedPredictions:
    """A prediction table partitioned by day, with aggregate totals for expired rows.

    Rows and totals are updated in one atomic commit, so an interrupted run changes neither.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str = PREDICTION_SCHEMA,
    ):
        self.rows = PartitionedTable(
            spark, root, schema, time="timestamp", grace_batches=0
        )

    def load_once(self, predictions: DataFrame) -> None:
        """Run the initial load, unless the table already has a committed version."""
        if self.rows.latest() is None:
            self.rows.replace([], predictions, beside={"totals": self.totals()})

    def totals(self) -> DataFrame:
        """Return the counts for expired rows, by day and sensor."""
        paths = [f"{version}/totals"] if (version := self.rows.latest()) else []
        return read_folders(self.rows.spark, paths, _TOTALS_SCHEMA)

    def expire(self, cutoff: datetime) -> None:
        """Delete rows older than ``cutoff`` and add them to the totals. Later partitions are not read."""
        last_day = (epoch_micros(cutoff) - 1) // DAY
        parts = [part for part in self.rows.parts() if part.day <= last_day]
        candidates = self.rows.read(parts)
        is_expired = col("timestamp") < timestamp_literal(cutoff)
        if not candidates.where(is_expired).isEmpty():
            totals = self._plus_totals(
                candidates.where(is_expired), are_kept=lit(False)
            )
            self.rows.replace(
                parts, candidates.where(~is_expired), beside={"totals": totals}
            )

    def counters(self) -> DataFrame:
        """Return the combined counts for retained and expired rows, by day and sensor."""
        return self._plus_totals(self.rows.read(), are_kept=lit(True))

    def _plus_totals(self, predictions: DataFrame, are_kept: Column) -> DataFrame:
        flags = (
            flag.cast("bigint")
            for flag in (are_kept, ~are_kept, is_blocked(), is_correct())
        )
        combined_df = self.totals().union(
            predictions.select(utc_day("timestamp"), "sensor_id", *flags)
        )
        sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
        return combined_df.groupBy(*_GROUP_KEYS).agg(*sum_exprs)
