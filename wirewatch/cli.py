"""Find attacks in network connection records with Apache Spark."""

import argparse
import inspect
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from wirewatch.models.forest import SavedForest
from wirewatch.models.portable import publish_forest
from wirewatch.models.registry import load_model
from wirewatch.models.training import DEFAULT_SEED, train_from_csv
from wirewatch.operators import dashboard, migration, store
from wirewatch.operators.messages import WIDE_TRAFFIC_TYPES, encode_messages
from wirewatch.operators.records import parse_captured_lines
from wirewatch.plans.catalog import all_jobs
from wirewatch.schemas import PREDICTION_SCHEMA, TRAFFIC_TYPES
from wirewatch.session import build_session
from wirewatch.sources.lines import LineFiles
from wirewatch.sources.objects import FolderStore
from wirewatch.sources.predictions import read_committed
from wirewatch.sources.tables import stream_parquet
from wirewatch.sources.topics import DEFAULT_TOPIC, StartPosition, Topic, open_topic
from wirewatch.sources.versions import OverwriteTable, read_output
from wirewatch.streaming import monitors, routing
from wirewatch.streaming.detection import DetectionPipeline
from wirewatch.streaming.job import Job
from wirewatch.streaming.latency import LATENCY_WARNING_THRESHOLD, LatencyMonitor
from wirewatch.streaming.sinks import MAX_PRINTED_ROWS
from wirewatch.system import run_system

Command = Callable[[SparkSession, argparse.Namespace], None]

# Jobs that can consume the topic alongside the detector.
_TOPIC_JOBS = {
    "archive": routing.archive_messages,
    "dead-letters": routing.keep_dead_letters,
    "silences": monitors.silent_sensors,
}

# Jobs that stream from the detector's output, each paired with its source table.
_MONITORS = {
    "counters": (monitors.hourly_counters, "predictions"),
    "accuracy": (monitors.sliding_accuracy, "predictions"),
    "floods": (monitors.floods, "predictions"),
    "bursts": (monitors.attack_bursts, "quarantine"),
    "alerts": (monitors.throttled_alerts, "quarantine"),
}


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish captured lines to the traffic topic as JSON messages."""
    capture = LineFiles(args.capture, args.tags)
    topic = _topic_from_args(args)
    if args.follow:
        messages = encode_messages(
            parse_captured_lines(capture.stream(spark), args.strict)
        )
        routing.publish_stream(messages, topic, args.follow).start().wait()
    else:
        routing.publish_lines(capture.read(spark), topic, args.strict)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the forest from the training CSV and save it."""
    train_from_csv(spark, LineFiles(args.training), args.model, args.seed)


def export_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the saved forest as a standard MLlib pipeline at a fixed path."""
    model = load_model(spark, args.model)
    if not isinstance(model, SavedForest):
        raise SystemExit(f"{args.model} serves no forest on the three live features")
    publish_forest(spark, model, args.output)


def detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the live topic, store predictions, quarantine attacks, print alerts and accuracy."""
    model_path = args.model or f"{args.output}/model"
    if args.training:
        train_from_csv(spark, LineFiles(args.training), model_path, args.seed)
    model = load_model(spark, model_path)
    messages = _topic_from_args(args).subscribe(spark, args.output, args.start)
    column_types = WIDE_TRAFFIC_TYPES if args.wide else TRAFFIC_TYPES
    job = DetectionPipeline(messages, model, args.output, column_types).job(
        shown=args.shown
    )
    latency_monitor = LatencyMonitor(job, timedelta(seconds=args.longest_wait))
    if args.drain:
        job.drain(watch=latency_monitor.poll)
    else:
        job.start(args.interval).wait(until=latency_monitor.poll)


def tap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume the topic to archive messages, store dead letters or detect inactive sensors."""
    if args.kind == "silences" and "sensor_id" not in args.tags:
        raise SystemExit("silences are per sensor; name sensor_id among the --tags")
    messages = _topic_from_args(args).subscribe(spark, args.output, args.start)
    _run_streaming_job(_TOPIC_JOBS[args.kind](messages, args.output), args)


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the detector's output to track counters, accuracy, floods, bursts or alerts."""
    make_job, table = _MONITORS[args.kind]
    schema = f"{PREDICTION_SCHEMA}, sent_at timestamp, day date"
    stream_df = stream_parquet(spark, f"{args.store}/{table}", schema)
    _run_streaming_job(make_job(stream_df, args.output), args)


def _run_streaming_job(job: Job, args: argparse.Namespace) -> None:
    if args.drain:
        job.drain().show(truncate=False)
    else:
        job.start(args.interval).wait()


def show_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a table written by a command or job."""
    read_output(spark, args.table).show(truncate=False)


def show_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the threat status, the counters and the latest incidents."""
    while True:
        if args.committed:
            predictions_df = read_committed(
                spark, f"{args.store}/{store.PREDICTIONS_PREFIX}"
            )
            snapshot_df = dashboard.build_snapshot(predictions_df)
        else:
            files = _store_from_args(spark, args)
            files = (
                store.limit_prediction_files(files, args.max_files)
                if args.max_files
                else files
            )
            snapshot_df = store.dashboard_snapshot(files)
        snapshot_df.select("status", "traffic_scanned", "blocked_threats").limit(
            1
        ).show()
        dashboard.format_incident_log(snapshot_df.where(col("position") > 0)).show(
            truncate=False
        )
        if args.refresh is None:
            return
        time.sleep(args.refresh)


def check_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the prediction store and print files that are inconsistent with its commit log."""
    files = _store_from_args(spark, args)
    store.audit_store(files).show()
    store.find_file_problems(files).show(truncate=False)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the committed prediction files into a table partitioned by day."""
    table = OverwriteTable(spark, args.output)
    compacted_df = store.compact(_store_from_args(spark, args), table)
    store.daily_totals(compacted_df).orderBy(desc("day")).show(truncate=False)


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the committed prediction files to another store, and commit them there."""
    copied_files_df = migration.migrate(_store_from_args(spark, args), args.output)
    copied_files_df.agg(
        count("*").alias("files"), F.sum("rows_loaded").alias("rows")
    ).show()


def whole_system(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish, train, detect until the topic is drained, and print the counters."""
    training = LineFiles(args.training)
    capture = LineFiles(args.capture, args.tags)
    run_system(
        spark, training, capture, _topic_from_args(args), args.output, args.seed
    ).show(vertical=True)


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    job = all_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    if args.output and "output" not in parameters:
        raise SystemExit(f"{args.job} keeps no tables; use --save to store its result")
    options = {"output": args.output} if args.output else {}
    for setting in args.set:
        name, _, text = setting.partition("=")
        if name not in list(parameters)[2:]:
            raise SystemExit(
                f"{args.job} has no parameter {name}, only {list(parameters)[2:]}"
            )
        options[name] = _TYPE_CONVERTERS.get(parameters[name].annotation, str)(text)
    result = job(spark, args.tables, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _topic_from_args(args: argparse.Namespace) -> Topic:
    return open_topic(args.transport, args.topic, tuple(args.tags), args.batch_size)


def _store_from_args(spark: SparkSession, args: argparse.Namespace) -> FolderStore:
    return FolderStore(spark, args.store, store.PREDICTIONS_PREFIX)


def start_position(text: str) -> StartPosition:
    """Parse a start position: ``latest``, ``earliest`` or an ISO 8601 timestamp."""
    return text if text in ("latest", "earliest") else datetime.fromisoformat(text)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


# Parsers for --set values, keyed by the job parameter's type annotation.
_TYPE_CONVERTERS = {
    int: int,
    int | None: int,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
    StartPosition: start_position,
}

_OPTIONS = {
    "capture": {"help": "text files of captured records"},
    "training": {"help": "headerless CSV files of labelled records"},
    "transport": {
        "help": "kafka://host:port, or a folder that stands in for the broker"
    },
    "output": {"help": "this command's own folder for tables, models and checkpoints"},
    "model": {"help": "folder of the saved model"},
    "store": {"help": "the detector's output folder"},
    "table": {"help": "folder of the table, within an --output"},
    "tables": {"help": "folder of the input tables"},
    "topic": {
        "default": DEFAULT_TOPIC,
        "help": "name of the topic (default: %(default)s)",
    },
    "tags": {
        "nargs": "+",
        "default": [],
        "help": "names of integers that precede each record",
    },
    "seed": {"type": int, "default": DEFAULT_SEED, "help": "random seed of the forest"},
    "shown": {
        "type": int,
        "default": MAX_PRINTED_ROWS,
        "help": "alerts to print per batch",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a bad number instead of sending null",
    },
    "follow": {
        "metavar": "FOLDER",
        "help": "go on as files arrive, keeping the progress here",
    },
    "start": {
        "type": start_position,
        "default": "latest",
        "help": "latest, earliest or a time",
    },
    "interval": {"help": "time between batches, such as '10 seconds'"},
    "batch-size": {
        "type": int,
        "help": "most messages in a batch, or most bytes of a folder",
    },
    "wide": {"action": "store_true", "help": "also score transfers beyond 32 bits"},
    "drain": {
        "action": "store_true",
        "help": "handle the input that is there, then stop",
    },
    "longest-wait": {
        "type": float,
        "default": LATENCY_WARNING_THRESHOLD.total_seconds(),
        "metavar": "SECONDS",
        "help": "warn when an attack waits longer for quarantine",
    },
    "committed": {
        "action": "store_true",
        "help": "read only the files in the commit log",
    },
    "max-files": {"type": int, "help": "read only the first files"},
    "refresh": {"type": float, "metavar": "SECONDS", "help": "print again and again"},
    "set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "the job's parameters",
    },
    "save": {"metavar": "FOLDER", "help": "write the result to a new Parquet folder"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="wirewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler, batch_size=None)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("publish", publish, "capture transport", "topic tags strict follow")
    add_command("train", train, "training model", "seed")
    add_command("export", export_model, "model output")
    consumer_options = "topic tags start interval batch-size drain"
    scoring_options = "training model seed wide longest-wait shown"
    add_command(
        "detect", detect, "transport output", f"{consumer_options} {scoring_options}"
    )
    tap_parser = add_command("tap", tap, "transport output", consumer_options)
    tap_parser.add_argument("kind", choices=_TOPIC_JOBS)
    monitor_parser = add_command("monitor", monitor, "store output", "interval drain")
    monitor_parser.add_argument("kind", choices=_MONITORS)
    add_command("show", show_table, "table")
    add_command("dashboard", show_dashboard, "store", "committed max-files refresh")
    add_command("check", check_store, "store")
    add_command("compact", compact, "store output")
    add_command("migrate", migrate, "store output")
    add_command(
        "system", whole_system, "training capture transport output", "topic tags seed"
    )

    jobs = all_jobs()
    run_parser = add_command("run", run_job, "tables", "output set save")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    run_parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {_docstring_summary(job)}" for name, job in jobs.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    args.run(build_session(), args)
