"""Run a job from the command line: ``python -m tabulyst JOB INPUT [--output DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabulyst.plans import all_jobs
from tabulyst.session import build_session
from tabulyst.sources.sinks import publish_tables


def run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    source: str,
    output_dir: str | None,
) -> DataFrame:
    """Run a job. If it writes no tables itself, publish ``result`` to ``output_dir`` when set."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, source, output_dir)
    result = job(spark, source)
    return (
        publish_tables({"result": result}, output_dir)["result"]
        if output_dir
        else result
    )


def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the named job and show its first rows, or list the available jobs if none is given."""
    jobs = jobs or all_jobs()
    parser = argparse.ArgumentParser(prog="tabulyst", description=main.__doc__)
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument(
        "input", nargs="?", help="the folder of tables, or of files to ingest"
    )
    parser.add_argument(
        "--output", help="the folder to which the job's tables are written"
    )
    parser.add_argument("--master", help="a Spark master, unless spark-submit sets one")
    options = parser.parse_args(arguments)

    if options.job is None:
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
        }
        print("\n".join(f"{name:33} {summaries[name]}" for name in sorted(jobs)))
        return
    if options.input is None:
        parser.error("the job needs an input folder")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabulyst").setLevel(logging.INFO)
    run_job(
        build_session(options.master), jobs[options.job], options.input, options.output
    ).show()
