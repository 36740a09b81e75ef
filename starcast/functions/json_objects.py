"""Strict parsing of one JSON object per line into typed fields.

Spark's JSON reader is too permissive to validate an input batch: it ignores content after the first value on a line,
unpacks arrays, and coerces numeric IDs to strings. It is also too strict in rejecting quoted numbers.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    left,
    lit,
    schema_of_variant,
    struct,
    transform_values,
    when,
    xxhash64,
)

from starcast.functions.text import finite_number, local_timestamp, whole_number

# Holds the fields before type conversion. Null unless the line is exactly one JSON object.
RAW_OBJECT_COL = "_object"

# Flags, for each string field, whether the source value was a JSON string.
QUOTED_COL = "_quoted"

COUNT_MAP_TYPE = "map<string,bigint>"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}

# Values of these types may be quoted, so they are parsed as strings and then converted.
STRING_PARSERS = {
    "double": finite_number,
    "bigint": whole_number,
    "timestamp_ntz": local_timestamp,
}

# Matches text that could have come from a non-string JSON value.
_MAYBE_NON_STRING_PATTERN = r'^(?:[\[{"]|(?:true|false|-?Infinity|-?\d[\d.eE+-]*+)\z)'


def with_json_fields(
    lines: DataFrame,
    field_types: Mapping[str, str],
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each ``line``, adding ``RAW_OBJECT_COL``, ``QUOTED_COL`` and a typed column per requested field.

    ``field_types`` maps top-level field names to SQL types. Missing or unparseable fields are null, and string fields
    accept any scalar as text. ``mapping`` maps aliases to field names; an alias is used as a fallback when the field
    itself is missing or null.
    """
    mapping = mapping or {}
    sources = {
        field: [name for name in (field, *mapping) if mapping.get(name, name) == field]
        for field in field_types
    }
    names = list(
        dict.fromkeys(
            name for source_names in sources.values() for name in source_names
        )
    )
    # Names that differ only in case would be ambiguous to Spark, so the parsed fields are renamed by position.
    source_schema = ", ".join(f"{_quoted(name)}: string" for name in ("_mark", *names))
    indexed_schema = ", ".join(
        ["_mark: string", *(f"_{index}: string" for index in range(len(names)))]
    )

    def parse_first_non_null(
        field: str, parser: Callable[[str, Column], Column]
    ) -> Column:
        value = lit(None)
        for name in reversed(sources[field]):
            text = col(RAW_OBJECT_COL)[f"_{names.index(name)}"]
            value = when(text.isNotNull(), parser(name, text)).otherwise(value)
        return value

    typed_cols = {
        field: parse_first_non_null(field, _make_field_parser(dtype)).cast(dtype)
        for field, dtype in field_types.items()
    }
    string_fields = (field for field, dtype in field_types.items() if dtype == "string")
    quoted_flags = struct(
        *(
            parse_first_non_null(field, _is_quoted).eqNullSafe(True).alias(field)
            for field in string_fields
        )
    )
    return _with_parsed_object(
        lines, f"struct<{source_schema}>", f"struct<{indexed_schema}>"
    ).withColumns(typed_cols | {QUOTED_COL: quoted_flags})


def with_json_entries(lines: DataFrame) -> DataFrame:
    """Add ``RAW_OBJECT_COL`` as a map of all top-level keys, including duplicates, to their values as strings."""
    return _with_parsed_object(lines, "map<string, string>", "map<string, string>")


def has_json_type(name: str, data_type: str) -> Column:
    """Check that a field from :func:`with_json_fields` parsed as its type. String fields must be JSON strings."""
    return col(QUOTED_COL)[name] if data_type == "string" else col(name).isNotNull()


def _with_parsed_object(
    lines: DataFrame, parse_schema: str, output_schema: str
) -> DataFrame:
    # Wrap the line in an array between two hash sentinels that it cannot forge. They parse at the expected
    # positions only if the line is a single value with no trailing content.
    sentinel = xxhash64("line").cast("string")
    prefix = (lit('{"items":[{"_mark":'), sentinel, lit("},"))
    suffix = (lit(',{"_mark":'), sentinel, lit("}]}"))
    schema_template = "struct<items: array<{}>, _error: string>"
    wrapper = from_json(
        concat(*prefix, "line", *suffix),
        schema_template.format(parse_schema),
        STRICT_JSON_OPTIONS,
    )

    before, value, after = (get("_frame.items", index) for index in range(3))
    is_valid = (
        isnull("_frame._error")
        & (before["_mark"] == sentinel)
        & (after["_mark"] == sentinel)
    )
    # The generator blocks predicate pushdown, so downstream filters on a field do not parse the line again.
    parsed_df = lines.withColumn(
        "_frame", explode(array(wrapper.cast(schema_template.format(output_schema))))
    )
    return parsed_df.select(*lines.columns, when(is_valid, value).alias(RAW_OBJECT_COL))


def _make_field_parser(data_type: str) -> Callable[[str, Column], Column]:
    def parse_field(name: str, text: Column) -> Column:
        if data_type in STRING_PARSERS:
            return STRING_PARSERS[data_type](text)
        if data_type == COUNT_MAP_TYPE:
            return transform_values(
                _reparse_field(name, "map<string,string>"),
                lambda _, count: whole_number(count),
            )
        return when(~left(text, lit(1)).isin("{", "[") | _is_quoted(name, text), text)

    return parse_field


def _is_quoted(name: str, text: Column) -> Column:
    """Check whether a field is a JSON string, reparsing the line only in the rare case that its text is ambiguous."""
    return ~text.rlike(_MAYBE_NON_STRING_PATTERN) | schema_of_variant(
        _reparse_field(name, "variant")
    ).eqNullSafe("STRING")


def _reparse_field(name: str, data_type: str) -> Column:
    return from_json("line", f"{_quoted(name)} {data_type}")[name]


def _quoted(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
