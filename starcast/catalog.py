"""Discover the jobs that run on a directory of source tables and load their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PACKAGE_DIR = Path(__file__).parent

JOB_PACKAGES = (
    "ratings",
    "features",
    "geo",
    "models",
    "evaluation",
    "recommend",
    "audits",
    "incremental",
    "streaming",
    "plans",
)


def discover_jobs(
    quick: bool = False,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each ``queries`` module by name. If ``quick``, prefer lightweight variants."""
    modules = [import_module(f"starcast.{package}.queries") for package in JOB_PACKAGES]
    if quick:
        modules.append(import_module("starcast.quick"))
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str:
    """Load the DuckDB query in ``<package>/sql/<name>.sql``, expanding each ``$other`` reference into a subquery.

    These queries are the simplest specification of each job's output. The tests compare the Spark jobs against them.
    """
    (sql_path,) = PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{load_reference_sql(match[1])})",
        sql_path.read_text(encoding="utf-8"),
    )
