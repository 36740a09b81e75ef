"""Parse and load profile and activity records in JSON Lines format."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, regexp_extract, when

from starcast.functions.json_objects import (
    RAW_OBJECT_COL,
    has_json_type,
    with_json_fields,
)
from starcast.operators.joins import stack
from starcast.session import run_concurrently
from starcast.sources.files import replace_tables
from starcast.sources.schemas import TABLE_SCHEMAS
from starcast.sources.scratch import materialize
from starcast.sources.text_lines import (
    STATUS_OK,
    POSITION_COLUMNS,
    accepted,
    number_lines,
    read_delivery,
    rejected,
    require_all_accepted,
    scan_lines,
    materialize_parsed,
    materialize_parsed_strict,
)


@dataclass(frozen=True)
class RecordKind:
    """The target table and required fields for a kind of record."""

    table: str
    required: tuple[str, ...]

    @property
    def fields(self) -> dict[str, str]:
        """The field names and types from the target table's schema."""
        return TABLE_SCHEMAS[self.table]

    def status(self) -> Column:
        """Return the validation status: 'malformed', 'missing_field' or 'ok'. Required fields must be parsed first."""
        status = when(isnull(RAW_OBJECT_COL), "malformed")
        for name in self.required:
            status = status.when(
                ~has_json_type(name, self.fields[name]), "missing_field"
            )
        return status.otherwise(STATUS_OK)


RECORD_KINDS = {
    "user": RecordKind("users", ("user_id",)),
    "business": RecordKind("businesses", ("business_id",)),
    "checkin": RecordKind("checkins", ("business_id", "time")),
    "review": RecordKind("reviews", ("business_id",)),
    "tip": RecordKind("tips", ("user_id", "business_id")),
    "photo": RecordKind("photos", ("business_id",)),
}
OTHER_KINDS = "other"

ID_FIELDS = ("user_id", "business_id")

# Maps source field names to target column names.
FieldMapping = Mapping[str, str] | None


def parse_records(
    lines: DataFrame,
    kind: RecordKind,
    skipped: Collection[str] = (),
    mapping: FieldMapping = None,
    fractional: Collection[str] = (),
) -> DataFrame:
    """Parse each ``line``, adding ``status`` and all typed fields not in ``skipped``. Supports streaming DataFrames.

    Fields in ``fractional`` are read as doubles, even though the table schema declares them as integers.
    """
    excluded = {*skipped, *lines.columns}
    field_types = kind.fields | dict.fromkeys(fractional, "double")
    fields = {
        name: data_type
        for name, data_type in field_types.items()
        if name not in excluded
    }
    return with_json_fields(lines, fields, mapping).select(
        *lines.columns, kind.status().alias("status"), *fields
    )


def parse_records_of_kind(
    raw_lines: DataFrame, kind: str, skipped: Collection[str] = (), **options
) -> DataFrame:
    """Filter ``raw_lines`` (``line_no``, ``kind``, ``line``) to one record kind and apply :func:`parse_records`."""
    lines = raw_lines.filter(col("kind") == kind).select("line_no", "line")
    return parse_records(lines, RECORD_KINDS[kind], skipped, **options)


def parse_delivery(
    raw_lines: DataFrame, mapping: FieldMapping = None
) -> dict[str, DataFrame]:
    """Parse and materialize each record kind with its own schema. Unknown kinds are returned under ``OTHER_KINDS``."""
    kind_group = (
        when(col("kind").isin(*RECORD_KINDS), col("kind"))
        .otherwise(OTHER_KINDS)
        .alias("kind_group")
    )
    partitioned = materialize(
        raw_lines.select("line_no", "kind", "line", kind_group),
        "delivery",
        split_by="kind_group",
    )

    def parse_kind(name: str) -> DataFrame:
        lines = partitioned.filter(col("kind_group") == name).drop("kind_group")
        if name == OTHER_KINDS:
            return lines.withColumn("status", lit("unknown_kind"))
        return materialize_parsed(
            parse_records(lines, RECORD_KINDS[name], mapping=mapping)
        )

    kind_names = [*RECORD_KINDS, OTHER_KINDS]
    return dict(
        zip(
            kind_names,
            run_concurrently(
                raw_lines.sparkSession,
                (partial(parse_kind, name) for name in kind_names),
            ),
        )
    )


def read_records(
    spark: SparkSession,
    path: str,
    kind: str,
    skipped: Collection[str] = (),
    mapping: FieldMapping = None,
) -> DataFrame:
    """Parse and materialize a single or multi-part JSON Lines file, failing on any invalid line.

    If the table has a ``line_no`` column, use the record's own value and fall back to its position in the file.
    """
    parsed = materialize_parsed_strict(
        parse_records(scan_lines(spark, path), RECORD_KINDS[kind], skipped, mapping),
        path,
    )
    if "line_no" not in parsed.columns:
        return accepted(parsed).drop(*POSITION_COLUMNS)
    return (
        accepted(number_lines(parsed, "place"))
        .withColumn("line_no", coalesce("line_no", "place"))
        .drop("place")
    )


def load_record_lines(
    raw_lines: DataFrame,
    output: str,
    strict: bool = False,
    mapping: FieldMapping = None,
) -> DataFrame:
    """Overwrite the six typed tables and ``quarantine`` under ``output``, and return the status of each line.

    ``raw_lines`` must have ``line_no``, ``kind`` and ``line`` columns. In ``strict`` mode, any rejected line fails
    the load before output is written.
    """
    parsed = parse_delivery(raw_lines, mapping)
    quarantine = stack([rejected(lines, "kind") for lines in parsed.values()])
    if strict:
        require_all_accepted(quarantine, "JSON delivery")
    tables = {
        kind.table: accepted(parsed[name]).select(*kind.fields)
        for name, kind in RECORD_KINDS.items()
    }
    replace_tables(output, **tables, quarantine=quarantine)

    def select_line_statuses(name: str) -> DataFrame:
        required = RECORD_KINDS[name].required if name in RECORD_KINDS else ()
        id_exprs = (
            f"if(status = '{STATUS_OK}', {key if key in required else 'string(NULL)'}, NULL) AS {key}"
            for key in ID_FIELDS
        )
        return parsed[name].selectExpr("line_no", "kind", "status", *id_exprs)

    return stack(list(map(select_line_statuses, parsed)))


def read_record_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines in ``folder``, setting ``kind`` to the first record kind found as a word in the file name."""
    kind = regexp_extract(
        "file_name", f"(?<![A-Za-z])({'|'.join(RECORD_KINDS)})(?![A-Za-z])", 1
    )
    return read_delivery(spark, folder, keep_marks=False).select(
        "line_no", kind.alias("kind"), "line", "file_name"
    )


def load_record_files(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    mapping: FieldMapping = None,
) -> DataFrame:
    """:func:`load_record_lines` for files in ``folder`` with names like ``user.json`` or ``tip_0007.json``."""
    return load_record_lines(
        read_record_delivery(spark, folder), output, strict, mapping
    )
