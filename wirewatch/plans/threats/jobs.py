"""Jobs that analyse threats by signature, sensor and time."""

from pyspark.sql import DataFrame, SparkSession

from wirewatch.models.clusters import cluster_connections
from wirewatch.operators import dashboard, hunting, sketches
from wirewatch.plans import inputs
from wirewatch.plans.catalog import table_job
from wirewatch.schemas import TRAFFIC_TYPES
from wirewatch.sources.tables import read_table, stream_table
from wirewatch.sources.versions import OverwriteTable
from wirewatch.streaming import monitors
from wirewatch.streaming.detection import score_messages
from wirewatch.streaming.sinks import MAX_PRINTED_ROWS


@table_job
def sensor_threat_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counters and threat status per sensor and day, including days with no traffic."""
    return dashboard.summarise_daily_threats_by_sensor(
        read_table(spark, data_dir, "stored_predictions")
    )


@table_job
def latest_incidents_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten latest blocked connections for each sensor."""
    latest = dashboard.get_latest_blocked_by_sensor(
        read_table(spark, data_dir, "stored_predictions")
    )
    return latest.select(
        "sensor_id", "position", "timestamp", *dashboard.INCIDENT_HEADINGS
    )


@table_job
def attack_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly spikes in each sensor's block count relative to the preceding day."""
    return hunting.detect_spikes(read_table(spark, data_dir, "stored_predictions"))


@table_job
def top_blocked_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten most blocked signatures, with their spread and false positives."""
    return hunting.top_signatures(read_table(spark, data_dir, "stored_predictions"))


@table_job
def suggest_override_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest block and allow rules for signatures that the model repeatedly misclassifies."""
    return hunting.override_rules(read_table(spark, data_dir, "stored_predictions"))


@table_job
def cross_sensor_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinated attacks: one signature quarantined at several sensors in the same hours."""
    return hunting.detect_campaigns(read_table(spark, data_dir, "quarantine_log"))


@table_job
def passed_traffic_near_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the connections allowed within a minute of a blocked connection at the same sensor."""
    allowed_near_blocks = hunting.find_passed_near_blocked(
        read_table(spark, data_dir, "stored_predictions")
    )
    return allowed_near_blocks.select(
        "sensor_id", "timestamp", *TRAFFIC_TYPES, "blocks_nearby", "nearest_ms"
    )


@table_job
def cluster_quarantined_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the quarantined connections into eight clusters by behaviour for triage."""
    return cluster_connections(read_table(spark, data_dir, "quarantine_log"))


@table_job
def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily duration and size quantiles for allowed and blocked traffic."""
    return sketches.daily_quantiles(read_table(spark, data_dir, "stored_predictions"))


@table_job
def approx_distinct_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct quarantined signatures per day and trailing week from stored daily sketches."""
    daily_sketches = sketches.daily_signature_sketches(
        read_table(spark, data_dir, "quarantine_log")
    )
    table = OverwriteTable(
        spark, f"{inputs.output_folder(spark, output)}/signature_sketches"
    )
    return sketches.estimate_distinct_signatures(table.replace(daily_sketches))


@table_job
def approx_heavy_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect floods in fixed memory: heavy-hitter signatures with at least 0.2% of scored traffic."""
    scored = stream_table(spark, data_dir, "stored_predictions")
    return monitors.floods(scored, inputs.output_folder(spark, output)).drain()


@table_job
def stream_upsert_hourly_counters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the dashboard's counters into a table keyed by sensor and hour."""
    folder = inputs.output_folder(spark, output)
    replay_job, topic = inputs.replay(spark, data_dir, folder, batches=3)
    replay_job.drain()
    # Recompute the byte limit: the republished files may be several times larger than the originals.
    messages = inputs.with_batch_byte_limit(spark, topic, 3).subscribe(
        spark, folder, "earliest"
    )
    scored = score_messages(messages, inputs.forest(spark, data_dir))
    return monitors.hourly_counters(scored, folder).drain()


@table_job
def stream_throttle_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Throttle alerts to at most one per sensor every five minutes, counting suppressed alerts."""
    quarantine = stream_table(spark, data_dir, "quarantine_log")
    return monitors.throttled_alerts(
        quarantine, inputs.output_folder(spark, output)
    ).drain()


@table_job
def stream_attack_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise each sensor's stream of blocked connections into incidents."""
    quarantine = stream_table(spark, data_dir, "quarantine_log")
    return monitors.attack_bursts(
        quarantine, inputs.output_folder(spark, output)
    ).drain()


@table_job
def stream_silent_sensors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect sensors inactive for over six hours, so missing data is not mistaken for no attacks."""
    folder = inputs.output_folder(spark, output)
    return monitors.silent_sensors(
        inputs.read_message_stream(spark, data_dir, folder), folder
    ).drain()


@table_job
def stream_new_signatures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shown: int = MAX_PRINTED_ROWS,
) -> DataFrame:
    """Report blocked signatures in live traffic that are absent from the quarantine history."""
    folder = inputs.output_folder(spark, output)
    messages = inputs.read_message_stream(spark, data_dir, folder)
    scored = score_messages(messages, inputs.forest(spark, data_dir))
    quarantine_history = read_table(spark, data_dir, "quarantine_log")
    return monitors.new_signatures(scored, quarantine_history, folder, shown).drain()
