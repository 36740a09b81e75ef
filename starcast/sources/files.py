"""File system operations that the DataFrame API lacks. They work on any storage that Spark can access."""

import json
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.session import run_concurrently

# Spark ignores file names that start with an underscore when reading a folder.
REPORT_FILE = "_report.json"
SUCCESS_MARKER = "_SUCCESS"

# Name prefixes of the entries expected in an output folder.
OUTPUT_ENTRIES = ("part-", SUCCESS_MARKER, "_temporary", ".spark-staging", REPORT_FILE)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single small file, overwriting any existing one."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: dict, indent: int | None = 1
) -> None:
    """Write a small JSON document as a single file."""
    write_bytes(spark, path, json.dumps(document, indent=indent).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` bytes of the file at ``uri``, decompressing it if its extension indicates a codec."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    ).getCodec(hadoop_path)
    stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to ``folder``, as Spark does for its own completed output."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.create(hadoop_path, True).close()


def iter_complete_folders(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the names of folders that match a glob pattern and have a ``_SUCCESS`` marker, in reverse order."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        if fs.exists(status.getPath().suffix(f"/{SUCCESS_MARKER}")):
            yield status.getPath().getName()


def get_size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but previous Spark output, so a mistyped path cannot overwrite other data."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    if fs.isFile(hadoop_path):
        raise FileExistsError(
            f"{path} is a file, but output is written as a folder of parts"
        )
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        f"{{{','.join(OUTPUT_ENTRIES)}}}*"
    )
    if len(fs.listStatus(hadoop_path, output_filter)) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} is not replaced, because it holds more than earlier output"
        )


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as Parquet, overwriting previous output, and return a DataFrame that reads it back."""
    require_replaceable(table.sparkSession, path)
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def replace_tables(folder: str, **tables: DataFrame) -> None:
    """Run :func:`replace_table` concurrently, writing each table to a subfolder of ``folder`` named by its keyword."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        (
            partial(replace_table, table, f"{folder}/{name}")
            for name, table in tables.items()
        ),
    )
