"""Command-line interface for the corpus jobs: ``python -m starcast.llm JOB TABLES RESULT``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from starcast.llm import queries
from starcast.session import build_session
from starcast.sources.scratch import discard_scratch

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.url_verdicts,
        queries.license_labels,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.pseudonymized_texts,
        queries.token_counts,
        queries.packed_sequences,
        queries.shard_assignment,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result as Parquet and print the row count and column names."""
    summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m starcast.llm",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder of source tables")
    parser.add_argument("result", help="a new folder for the result")
    args = parser.parse_args(argv)

    spark = build_session()
    try:
        JOBS[args.job](spark, args.data_dir).write.parquet(args.result)
        result = spark.read.parquet(args.result)
        print(
            json.dumps(
                {"row_count": result.count(), "columns": result.columns}, indent=2
            )
        )
    finally:
        discard_scratch(spark)
