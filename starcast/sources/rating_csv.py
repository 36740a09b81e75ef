"""Rating files: lines of ``user_id,business_id,stars``.

The first line of a file is its header whatever it holds, and is dropped wherever it recurs in that file. Fields
are split at every comma and quotes mean nothing, so ids stay exactly as written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, lit, min_by, split, when

from starcast.functions.text import finite_number
from starcast.operators.joins import lookup_join
from starcast.sources.files import replace_tables
from starcast.sources.schemas import RATINGS_SCHEMA
from starcast.sources.scratch import materialize
from starcast.sources.text_lines import (
    BYTE_ORDER_MARK,
    STATUS_OK,
    accepted,
    read_first_line,
    number_lines,
    read_delivery,
    rejected,
    require_all_accepted,
    scan_lines,
    materialize_parsed,
    materialize_parsed_strict,
    restore_boms,
)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse each data line (``line_no``, ``file_name``, ``line``) into a status and, if 'ok', a rating.

    Invalid lines get the status 'too_few_fields' or 'bad_stars'. Stars may be any finite number.
    """
    return _with_rating(_drop_headers(lines))


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Extract the user and business IDs from every data line that has both, with or without a rating."""
    return (
        _with_pair(_drop_headers(lines)).filter("business_id IS NOT NULL").drop("line")
    )


def read_ratings(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Parse and materialize one rating file, which may be split into part files. Fail on any invalid line.

    If ``labelled`` is false, only two fields are required and ``stars`` is null.
    """
    lines = scan_lines(spark, path)
    header = read_first_line(spark, path)
    if header and header.startswith(BYTE_ORDER_MARK):
        lines = restore_boms(materialize(lines, "lines"), lines.inputFiles())
    if labelled:
        parsed = _with_rating(lines)
    else:
        status = when(isnull("business_id"), "too_few_fields").otherwise(STATUS_OK)
        parsed = _with_pair(lines).withColumns(
            {"status": status, "stars": lit(None).cast("double")}
        )
    # Headers count towards line numbers, but get a null status so they are neither accepted nor rejected.
    parsed = parsed.withColumn("status", when(col("line") != header, col("status")))
    return accepted(number_lines(materialize_parsed_strict(parsed, path))).select(
        *RATINGS_SCHEMA
    )


def load_rating_lines(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Overwrite the ``ratings`` and ``quarantine`` tables under ``output`` and return each data line's parse result.

    With ``strict``, any rejected line fails the load before the output is modified.
    """
    parsed = materialize_parsed(parse_ratings(lines))
    if strict:
        require_all_accepted(parsed, "rating delivery")
    replace_tables(
        output,
        ratings=accepted(parsed).select(*RATINGS_SCHEMA),
        quarantine=rejected(parsed, "file_name"),
    )
    return parsed.drop("line")


def load_rating_files(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> DataFrame:
    """Load the text files in ``folder`` with :func:`load_rating_lines`."""
    return load_rating_lines(read_delivery(spark, folder), output, strict)


def _drop_headers(lines: DataFrame) -> DataFrame:
    # Materialize the headers so the planner knows their size and can broadcast them instead of shuffling the lines.
    headers = materialize(
        lines.groupBy("file_name").agg(min_by("line", "line_no").alias("header")),
        "headers",
    )
    return (
        lookup_join(lines, headers, "file_name")
        .filter("line != header")
        .select(*lines.columns)
    )


def _with_pair(lines: DataFrame) -> DataFrame:
    fields = split("line", ",", 3)
    return lines.withColumns({"user_id": get(fields, 0), "business_id": get(fields, 1)})


def _with_rating(lines: DataFrame) -> DataFrame:
    split_lines = lines.withColumn("fields", split("line", ",", 4))
    return split_lines.withColumn("stars", finite_number(get("fields", 2))).selectExpr(
        *lines.columns,
        f"CASE WHEN size(fields) < 3 THEN 'too_few_fields' WHEN stars IS NULL THEN 'bad_stars' ELSE '{STATUS_OK}' END status",
        "if(stars IS NULL, NULL, fields[0]) AS user_id",
        "if(stars IS NULL, NULL, fields[1]) AS business_id",
        "stars",
    )
