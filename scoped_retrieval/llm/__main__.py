"""Command-line entry point for corpus jobs: ``python -m scoped_retrieval.llm JOB FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scoped_retrieval.llm import jobs

JOBS = (
    jobs.extract_pages,
    jobs.score_quality,
    jobs.check_quality_rules,
    jobs.find_near_duplicates,
    jobs.find_neighbours,
    jobs.count_document_tokens,
    jobs.encode_documents,
    jobs.pack_documents,
    jobs.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job, and write or show its result."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m scoped_retrieval.llm",
        epilog="jobs:\n"
        + "\n".join(f"  {job.__name__:22} {job.__doc__}" for job in JOBS),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("folder", help="folder of the input tables")
    parser.add_argument(
        "--output", help="new folder for the result; default: show some rows"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(
        f"scoped_retrieval.llm {args.job}"
    ).getOrCreate()
    result = jobs_by_name[args.job](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
