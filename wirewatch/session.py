"""Helpers for creating a Spark session and sharing it between the steps of a job."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

TUNING_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes. Whole-stage codegen over all record
    # fields exceeds that limit, and falling back to separate operators is several times faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Records compress about 20x, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column doubles the time needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **TUNING_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session whose time zone defaults to UTC.

    Resource sizing, credentials and the checkpoint directory are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("wirewatch")
    builder = builder.config(map={**_SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use where adaptive query execution cannot choose it.

    This is the greater of the default parallelism and the shuffle partition count. On a cluster,
    Spark's default partition count also applies, as most executors may not have started yet.
    """
    key = "spark.sql.shuffle.partitions"
    shuffle_partitions = (
        spark.conf.get(key, "1") if is_single_machine(spark) else spark.conf.get(key)
    )
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides that apply for the lifetime of its DataFrames."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value and (
            spark.conf.isModifiable(key) or key.startswith("fs.")
        ):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run an independent Spark job per item in a thread pool, and return the results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
