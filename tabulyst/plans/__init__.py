"""Ready-made jobs, one package per kind of data. Each package exports exactly its jobs.

A job takes a session and the place of its input, and returns its main result. Jobs that produce
several tables also take an ``output_dir``, to which they publish all of them.

Where plain SQL can state a job's result, the statement lies in the package's ``sql`` folder, in
DuckDB's dialect. It documents the result, and the tests compare the job with it.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

DOMAINS = (
    "cars",
    "claims",
    "credit",
    "demand",
    "devices",
    "diamonds",
    "digits",
    "flowers",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by its name."""
    packages = (import_module(f"{__name__}.{domain}") for domain in DOMAINS)
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def sql_statements() -> dict[str, str]:
    """The SQL statement of every job that has one, by the job's name."""
    folders = (resources.files(__name__) / domain / "sql" for domain in DOMAINS)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
    }
