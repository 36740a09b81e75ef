"""Load prediction job inputs from raw files or from a folder of source tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.session import run_concurrently
from starcast.sources.files import glob_paths, replace_table
from starcast.sources.json_records import RECORD_KINDS, FieldMapping, read_records
from starcast.sources.rating_csv import read_ratings
from starcast.sources.schemas import TABLE_SCHEMAS
from starcast.sources.tables import SiteTables, read_site, read_table, table_path

# Glob patterns for the inputs in a data folder. Each may match a single file or a directory of part files.
FILE_PATTERNS = {
    "ratings": "*train.csv",
    "user": "user.json",
    "business": "business.json",
    "checkin": "checkin.json",
    "review": "review_train.json",
    "tip": "tip.json",
    "photo": "photo.json",
}

# Fields that no feature uses; they are validated as JSON and then dropped.
UNUSED_FIELDS = {
    "business": ("name", "city"),
    "review": ("review_id", "user_id", "stars", "text", "posted_at"),
    "tip": ("posted_at",),
    "photo": ("photo_id", "caption"),
}


@dataclass(frozen=True)
class JobInputs:
    """The site's profile and activity tables, the training ratings, and the test pairs to score."""

    site: SiteTables
    train: DataFrame
    test: DataFrame

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        data_folder: str,
        test_file: str,
        labelled: bool = True,
        mapping: FieldMapping = None,
        patterns: Mapping[str, str] = FILE_PATTERNS,
    ) -> "JobInputs":
        """Parse the two CSV and six JSON Lines inputs once each, failing on any invalid line.

        If ``labelled`` is false, the test file does not need a ``stars`` column.
        """
        readers = [
            partial(read_site_files, spark, data_folder, mapping, patterns),
            partial(
                read_ratings,
                spark,
                _resolve_single_path(spark, f"{data_folder}/{patterns['ratings']}"),
            ),
            partial(
                read_ratings, spark, _resolve_single_path(spark, test_file), labelled
            ),
        ]
        return cls(*run_concurrently(spark, readers))

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "JobInputs":
        """Load the inputs from typed source tables."""
        train, test = (
            read_table(spark, data_dir, name)
            for name in ("ratings_train", "ratings_test")
        )
        return cls(read_site(spark, data_dir), train, test)


def read_site_files(
    spark: SparkSession,
    data_folder: str,
    mapping: FieldMapping = None,
    patterns: Mapping[str, str] = FILE_PATTERNS,
) -> SiteTables:
    """Parse the six JSON Lines inputs in a data folder, keeping only the fields used by features."""
    paths = {
        kind: _resolve_single_path(spark, f"{data_folder}/{patterns[kind]}")
        for kind in RECORD_KINDS
    }
    readers = (
        partial(
            read_records, spark, paths[kind], kind, UNUSED_FIELDS.get(kind, ()), mapping
        )
        for kind in paths
    )
    return SiteTables(
        **{
            RECORD_KINDS[kind].table: df
            for kind, df in zip(paths, run_concurrently(spark, readers))
        }
    )


def import_files(
    spark: SparkSession,
    data_folder: str,
    test_file: str,
    data_dir: str,
    mapping: FieldMapping = None,
    patterns: Mapping[str, str] = FILE_PATTERNS,
) -> dict[str, int]:
    """Write the eight raw inputs, with all their fields, as source tables in ``data_dir``; return their row counts.

    Any invalid line fails the import before a table is overwritten.
    """
    readers = {
        "ratings_train": partial(
            read_ratings,
            spark,
            _resolve_single_path(spark, f"{data_folder}/{patterns['ratings']}"),
        ),
        "ratings_test": partial(
            read_ratings, spark, _resolve_single_path(spark, test_file)
        ),
    }
    for name, kind in RECORD_KINDS.items():
        path = _resolve_single_path(spark, f"{data_folder}/{patterns[name]}")
        readers[kind.table] = partial(read_records, spark, path, name, mapping=mapping)
    tables = dict(zip(readers, run_concurrently(spark, readers.values())))

    def write_and_count(name: str) -> int:
        return replace_table(
            tables[name].select(*TABLE_SCHEMAS[name]), table_path(data_dir, name)
        ).count()

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, (partial(write_and_count, name) for name in tables)
            ),
        )
    )


def _resolve_single_path(spark: SparkSession, pattern: str) -> str:
    """Return the single path matching ``pattern``, escaped so that Spark does not expand it as a glob again."""
    matches = glob_paths(spark, pattern)
    if len(matches) != 1:
        raise FileNotFoundError(
            f"expected one input like {pattern}, but found {', '.join(matches) or 'none'}"
        )
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", matches[0])
