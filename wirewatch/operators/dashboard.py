"""Counters, threat status and incident logs over scored connections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from wirewatch.functions.clock import utc_day
from wirewatch.functions.verdicts import is_blocked, threat_status
from wirewatch.schemas import to_ddl
from wirewatch.sources.scratch import materialize
from wirewatch.sources.tables import create_local_dataframe

DEFAULT_INCIDENT_LIMIT = 10

# Maps incident log columns to their display headings.
INCIDENT_HEADINGS = {
    "protocol_type": "Protocol",
    "src_bytes": "Source Bytes",
    "dst_bytes": "Dest Bytes",
    "prediction": "Status (1=Blocked)",
}


def transferred_bytes() -> Column:
    """Return a connection's total bytes in both directions, as a bigint to avoid overflow."""
    return col("src_bytes").cast("bigint") + col("dst_bytes")


def _latest_first_order() -> list[Column]:
    """Return the sort order for listing the latest rows first.

    Rows in a batch share a timestamp, so the displayed columns break ties deterministically.
    """
    descending = map(desc_nulls_last, ("timestamp", "src_bytes", "dst_bytes"))
    return [*descending, asc_nulls_last("protocol_type")]


def _threat_count_aggs() -> list[Column]:
    return [
        count("*").alias("traffic_scanned"),
        count_if(is_blocked()).alias("blocked_threats"),
    ]


def _with_threat_status(counters: DataFrame) -> DataFrame:
    status = threat_status(col("traffic_scanned"), col("blocked_threats"))
    return counters.withColumn("status", status)


def blocked(scored: DataFrame) -> DataFrame:
    """Filter to predicted attacks. "Blocked" is only a classification; no traffic is stopped here."""
    return scored.where(is_blocked())


def deduplicate_with_counts(
    df: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on ``subset`` (all columns by default), counting occurrences in ``copies``.

    Connections have no unique key, so distinct connections with identical values in the same batch
    are also merged. For that reason, no report deduplicates automatically.
    """
    return df.groupBy(*(subset or df.columns)).agg(count("*").alias("copies"))


def summarise_threats(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with scanned and blocked counts, any ``extra_aggs``, and the threat status."""
    return _with_threat_status(scored.agg(*_threat_count_aggs(), *extra_aggs))


def get_latest_blocked(
    scored: DataFrame, shown: int = DEFAULT_INCIDENT_LIMIT
) -> DataFrame:
    """Return the latest blocked connections, numbered from 1 in ``position``."""
    latest = blocked(scored).orderBy(*_latest_first_order()).limit(shown)
    return latest.withColumn(
        "position", row_number().over(Window.orderBy(*_latest_first_order()))
    )


def get_latest_blocked_by_sensor(
    scored: DataFrame, shown: int = DEFAULT_INCIDENT_LIMIT
) -> DataFrame:
    """Like :func:`get_latest_blocked`, but per sensor.

    Spark applies the limit in each task before the shuffle, so even a high-volume sensor shuffles
    few rows.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy(*_latest_first_order())
    ranked = blocked(scored).withColumn("position", row_number().over(sensor_window))
    return ranked.where(col("position") <= shown)


def format_incident_log(incidents: DataFrame) -> DataFrame:
    """Select the incident log columns and rename them to their display headings."""
    return incidents.select(*INCIDENT_HEADINGS).withColumnsRenamed(INCIDENT_HEADINGS)


def build_snapshot(scored: DataFrame, shown: int = DEFAULT_INCIDENT_LIMIT) -> DataFrame:
    """Eagerly collect the latest incidents and return each with the counters and threat status.

    If nothing was blocked, return a single placeholder row at position 0 with the summary values.
    """
    summary = summarise_threats(scored)
    latest = get_latest_blocked(scored, shown).select("position", *INCIDENT_HEADINGS)
    counters = summary.first()
    incidents = latest.collect() or [(0, *[None] * len(INCIDENT_HEADINGS))]
    position_field, *incident_fields = latest.dtypes
    return create_local_dataframe(
        scored.sparkSession,
        ((position, *counters, *incident) for position, *incident in incidents),
        to_ddl(dict([position_field, *summary.dtypes, *incident_fields])),
    )


def summarise_daily_threats_by_sensor(scored: DataFrame) -> DataFrame:
    """Return counters and threat status per sensor for every day in the table's date range."""
    blocked_bytes = F.sum(when(is_blocked(), transferred_bytes())).alias(
        "blocked_bytes"
    )
    daily_counts = materialize(
        scored.groupBy("sensor_id", utc_day("timestamp").alias("day")).agg(
            *_threat_count_aggs(), blocked_bytes
        )
    )
    date_range = daily_counts.agg(sequence(F.min("day"), F.max("day"))).scalar()
    date_spine = (
        daily_counts.select("sensor_id")
        .distinct()
        .withColumn("day", date_range)
        .withColumn("day", explode("day"))
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in daily_counts.columns[2:])
    gap_filled = daily_counts.unionByName(date_spine, allowMissingColumns=True)
    return _with_threat_status(gap_filled.groupBy("sensor_id", "day").agg(*totals))
