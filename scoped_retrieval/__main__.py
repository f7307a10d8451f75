"""Command-line entry point for running a job: ``python -m scoped_retrieval JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scoped_retrieval.jobs import (
    access,
    audits,
    indexing,
    ingest,
    quality,
    search,
    serving,
    steps,
    streams,
    upkeep,
)
from scoped_retrieval.settings import Settings

JOB_MODULES = (
    ingest,
    indexing,
    upkeep,
    serving,
    search,
    access,
    audits,
    quality,
    streams,
    steps,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' functions that take ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job, and write or show its result."""
    jobs = discover_jobs()
    summaries = [
        f"  {name:28} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="python -m scoped_retrieval",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--settings", help="TOML file of the deployment; default: a trial run"
    )
    parser.add_argument(
        "--embedder", help="module:function that makes an Embedder from a session"
    )
    parser.add_argument(
        "--output", help="new folder for the result; default: show some rows"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        help="a further argument of the job, written in TOML",
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    job_kwargs = tomllib.loads("\n".join(args.set))
    parameters = inspect.signature(job).parameters
    if unknown := sorted(job_kwargs.keys() - parameters.keys()):
        parser.error(f"{args.job} has no argument {unknown[0]}")
    embedder_param = parameters.get("embedder")
    if args.embedder and not embedder_param:
        parser.error(f"{args.job} takes no embedder")
    if (
        embedder_param
        and embedder_param.default is embedder_param.empty
        and not args.embedder
    ):
        parser.error(f"{args.job} needs --embedder")
    if args.settings and "settings" in parameters:
        job_kwargs["settings"] = Settings.load(args.settings)

    logging.basicConfig()
    logging.getLogger("scoped_retrieval").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"scoped_retrieval {args.job}").getOrCreate()
    if args.embedder:
        job_kwargs["embedder"] = pkgutil.resolve_name(args.embedder)(spark)
    result = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
