"""Read text files as DataFrames of numbered lines and handle invalid lines.

Each parsed line has a ``status``: either ``STATUS_OK`` or the rejection reason.
"""

import codecs
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    regexp_replace,
    when,
    xxhash64,
)

from starcast.operators.joins import lookup_join
from starcast.operators.ordering import with_exclusive_prefix_sums
from starcast.session import run_concurrently
from starcast.sources.files import read_first_bytes, get_path_depth
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_dataframe

STATUS_OK = "ok"

BYTE_ORDER_MARK = codecs.BOM_UTF8.decode()

# A line's source position: its file path, its block's start offset, and a row ID that increases within the block.
POSITION_COLUMNS = ("_file", "_block", "_row")


class RejectedLineError(ValueError):
    """Raised when a strict load encounters an invalid line."""


def with_position(df: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS`` to a DataFrame read directly from files."""
    return df.selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _row",
        "*",
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``line`` from a file, directory or glob pattern, along with its ``POSITION_COLUMNS``."""
    return with_position(
        spark.read.text(path, recursiveFileLookup=True)
    ).withColumnRenamed("value", "line")


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line under ``path`` verbatim, taking files in name order. Later files are not read."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    for file in sorted(lines.inputFiles()):
        # inputFiles() and _metadata.file_path differ in the slashes after the URI scheme, so compare only the suffix.
        in_file = col("_metadata.file_path").endswith(
            file.partition(":")[2].lstrip("/")
        )
        if first_row := lines.filter(
            in_file & (col("_metadata.file_block_start") == 0)
        ).first():
            return BYTE_ORDER_MARK * _has_bom(spark, file) + first_row.value
    return None


def number_lines(lines: DataFrame, output_col: str = "line_no") -> DataFrame:
    """Replace the ``POSITION_COLUMNS`` of materialized lines with a 1-based line number across files in name order.

    The lines may have been parsed, but must not have been filtered. To avoid a sort, each block is numbered
    independently and then offset by the line count of the preceding blocks.
    """
    blocks = lines.groupBy("_file", "_block").agg(
        F.min("_row").alias("first_row"), F.count("*").alias("lines")
    )
    block_id = xxhash64("_file", "_block").alias("_block")
    offsets = with_exclusive_prefix_sums(
        blocks, [], ["_file", "_block"], {"earlier": col("lines")}
    )
    # Materialize the offsets so the planner knows their size and can broadcast them instead of shuffling the lines.
    offsets = materialize(
        offsets.select(block_id, expr("earlier + 1 - first_row AS _shift")),
        "line-shifts",
    )
    joined = lines.withColumn("_block", block_id).join(offsets, "_block", "left")
    return joined.selectExpr(f"_row + _shift AS {output_col}", "*").drop(
        *POSITION_COLUMNS, "_shift"
    )


def read_delivery(
    spark: SparkSession, folder: str, keep_marks: bool = True
) -> DataFrame:
    """Read ``folder`` as ``line_no``, ``file_name`` and ``line``, treating each subdirectory as one multi-part file.

    Spark strips a byte-order mark (BOM) at the start of a file, but not elsewhere. ``keep_marks`` restores it, so that
    repeated headers still match the first line.
    """
    path_segments = (
        "array_remove(split(regexp_replace(_file, '^[^:/]+:(//[^/]*)?', ''), '/'), '')"
    )
    file_name = expr(
        f"url_decode(replace({path_segments}[{get_path_depth(spark, folder)}], '+', '%2B'))"
    )
    raw_lines = scan_lines(spark, folder)
    lines = materialize(raw_lines.withColumn("file_name", file_name), "delivery")
    if keep_marks:
        lines = restore_boms(lines, raw_lines.inputFiles())
    return number_lines(lines).select("line_no", "file_name", "line")


def _has_bom(spark: SparkSession, file: str) -> bool:
    return read_first_bytes(spark, file, len(codecs.BOM_UTF8)) == codecs.BOM_UTF8


def restore_boms(lines: DataFrame, files: list[str]) -> DataFrame:
    """Restore the BOMs that Spark stripped from the first lines of ``files``. ``lines`` must be materialized."""
    spark = lines.sparkSession
    bom_flags = run_concurrently(
        spark, (partial(_has_bom, spark, file) for file in files)
    )
    if not any(bom_flags):
        return lines
    normalized_path = regexp_replace("_file", "^[^:/]+:/*", "").alias("address")
    bom_files = create_local_dataframe(
        spark, zip(files, bom_flags), "_file string, has_mark boolean"
    ).filter("has_mark")
    first_rows = (
        lines.filter("_block = 0")
        .groupBy("_file", normalized_path)
        .agg(F.min("_row").alias("_first_row"))
    )
    joined = lookup_join(
        lines, first_rows.join(bom_files.select(normalized_path), "address"), "_file"
    )
    bom = when(col("_row") == col("_first_row"), BYTE_ORDER_MARK)
    return joined.withColumn("line", concat_ws("", bom, "line")).select(*lines.columns)


def filter_unprocessed_files(
    lines: DataFrame, processed_files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``lines`` of files not in ``processed_files``, and the ``file_id`` of each of those files.

    A file is identified by its ``file_name`` and content. It is therefore recognized in any later delivery regardless
    of the other files, while a name reused with different content counts as a new file.
    """
    digest = F.sum(xxhash64("line").cast("decimal(28)"))
    files = lines.groupBy("file_name").agg(
        concat_ws("/", "file_name", F.count("*"), digest).alias("file_id")
    )
    files = materialize(
        files.join(processed_files, "file_id", "left_anti"), "new-files"
    )
    return lookup_join(lines, files, "file_name", how="left_semi").select(
        *lines.columns
    ), files.select("file_id")


def compute_fingerprint(lines: DataFrame) -> str:
    """Return a content fingerprint of numbered lines, used to detect duplicate deliveries."""
    count, digest = lines.selectExpr(
        "count(*)", "hex(coalesce(bit_xor(xxhash64(*)), 0))"
    ).first()
    return f"{count}-lines-{digest}"


def materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines, retaining the raw text only for rejected lines."""
    return materialize(
        parsed.withColumn("line", when(col("status") != STATUS_OK, col("line"))),
        "parsed",
    )


def materialize_parsed_strict(parsed: DataFrame, source: str) -> DataFrame:
    """Run :func:`materialize_parsed` and fail if any line is rejected. Requires the ``POSITION_COLUMNS``."""
    metrics = Observation()
    df = materialize_parsed(
        parsed.observe(metrics, count_if(col("status") != STATUS_OK).alias("rejected"))
    )
    if metrics.get["rejected"]:
        require_all_accepted(number_lines(df.drop("line_no")), source)
    return df


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid rows, without their raw text and status."""
    return parsed.filter(col("status") == STATUS_OK).drop("line", "status")


def rejected(parsed: DataFrame, *source_cols: str) -> DataFrame:
    """Return the invalid rows with the columns needed to locate and fix them."""
    return parsed.filter(col("status") != STATUS_OK).select(
        *source_cols, "line_no", "line", "status"
    )


def require_all_accepted(parsed: DataFrame, source: str) -> None:
    """Raise :class:`RejectedLineError` for the first invalid line, if there is one."""
    bad_row = rejected(parsed).orderBy("line_no").first()
    if bad_row:
        raise RejectedLineError(
            f"{source}, line {bad_row.line_no}: {bad_row.status}: {bad_row.line!r}"
        )
