"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pseudonymize and pack.

Each stage takes (spark, docs, sf_dir), where sf_dir is the source table directory. Every stage except the last
preserves the schema of ``docs``, whatever its column names, and returns empty output for empty input. Texts are
never truncated.

Run all stages with ``python corpus_pipeline.py TABLES FOLDER``. Rerun the same command to resume an interrupted run.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast.llm.decontamination import drop_contaminated
from starcast.llm.near_duplicates import drop_near_duplicates
from starcast.llm.pii import pseudonymize
from starcast.llm.quality_rules import drop_low_quality
from starcast.llm.queries import (
    build_packing_manifest,
    read_corpus_table,
    get_session_secret,
)
from starcast.llm.stages import run_stages
from starcast.session import build_session
from starcast.sources.scratch import discard_scratch, new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity), and one row per duplicated id.

    Rows with no id or no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages.

    Null texts are kept. Each row is evaluated on its own text, regardless of its id.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows, text lengths and nulls."""
    return pseudonymize(docs, get_session_secret(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's chunks to positions in 1024-token sequences. A null text yields only the end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents table. Each stage writes Parquet output that the next stage reads.

    Output goes to the shared scratch directory by default. Pass ``folder`` to make the run resumable.
    """
    return run_stages(
        spark, STAGES, sf_dir, folder or new_scratch_path(spark, "pipeline")
    )[-1].table


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents and benchmark"
    )
    parser.add_argument("folder", help="folder for the results of the stages")
    arguments = parser.parse_args(argv)

    spark = build_session()
    try:
        report = [
            {"stage": name, "row_count": df.count(), "path": path, "reused": reused}
            for name, df, path, reused in run_stages(
                spark, STAGES, arguments.data_dir, arguments.folder
            )
        ]
        print(json.dumps(report, indent=2))
    finally:
        discard_scratch(spark)


if __name__ == "__main__":
    main()
