"""Declaring jobs, finding them by name, and the SQL that states their results."""

import re
from collections.abc import Callable
from functools import wraps
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from wirewatch.session import TUNING_SETTINGS, set_defaults

AREAS = ("ingest", "detection", "store", "evaluation", "threats", "training", "steps")

TableJob = Callable[..., DataFrame]

_job_registry: dict[str, TableJob] = {}


def table_job(job: TableJob) -> TableJob:
    """Offer a job on the command line, and have it tune any session that it is given.

    The tuning stays, since a job's result is computed only after the job has returned it.
    """

    @wraps(job)
    def tuned(spark: SparkSession, *args, **options) -> DataFrame:
        set_defaults(spark, TUNING_SETTINGS)
        return job(spark, *args, **options)

    _job_registry[job.__name__] = tuned
    return tuned


def all_jobs() -> dict[str, TableJob]:
    """Return every job by its name."""
    for area in AREAS:
        import_module(f"{__package__}.{area}.jobs")
    return dict(_job_registry)


def expected_sql(job: TableJob) -> str | None:
    """Return DuckDB SQL for a job's result over views named like the tables, if there is any.

    ``{{name}}`` in a file stands for the subquery in ``shared_sql/name.sql``.
    """
    file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return expand_subqueries(file.read_text()) if file.is_file() else None


def expand_subqueries(sql: str) -> str:
    """Replace every ``{{name}}`` by its shared subquery."""

    def subquery(mention: re.Match) -> str:
        file = resources.files(__package__) / "shared_sql" / f"{mention[1]}.sql"
        return f"(\n{expand_subqueries(file.read_text())})"

    return re.sub(r"\{\{(\w+)\}\}", subquery, sql)
