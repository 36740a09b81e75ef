"""Audit how raw JSON fields map to columns, to detect schema drift such as renamed fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_keys,
    map_values,
    reverse,
    struct,
    transform,
    when,
)

from starcast.functions.json_objects import RAW_OBJECT_COL, with_json_entries
from starcast.operators.joins import lookup_join, merge_on_key
from starcast.sources.json_records import RECORD_KINDS
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_dataframe


def profile_field_usage(raw_lines: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Return the target column and occurrence counts of each observed or expected top-level field, by record kind.

    Only lines containing a single JSON object are counted, and duplicate fields use their last value.
    ``unfilled_count`` is the number of those records in which no field populates the target column.
    """

    def map_field_name(name: Column) -> Column:
        return coalesce(
            *(when(name == raw_name, column) for raw_name, column in mapping.items()),
            name,
        )

    def tag_with_metric(names: Column, metric: str) -> Column:
        return transform(
            names, lambda name: struct(name.alias("name"), lit(metric).alias("fact"))
        )

    json_objects = with_json_entries(
        raw_lines.filter(col("kind").isin(*RECORD_KINDS))
    ).filter(col(RAW_OBJECT_COL).isNotNull())
    names, values = col("names"), col("values")
    reversed_entries = json_objects.select(
        "kind",
        reverse(map_keys(RAW_OBJECT_COL)).alias("names"),
        reverse(map_values(RAW_OBJECT_COL)).alias("values"),
    )
    non_null_names = F.filter(
        array_distinct(names),
        lambda name: values[array_position(names, name) - 1].isNotNull(),
    )
    tagged_names = concat(
        tag_with_metric(lit([""]), "record"),
        tag_with_metric(array_distinct(names), "present"),
        tag_with_metric(array_except(names, non_null_names), "null"),
        tag_with_metric(
            array_distinct(transform(non_null_names, map_field_name)), "filled"
        ),
    )
    counts = materialize(
        reversed_entries.select("kind", inline(tagged_names))
        .groupBy("kind", "name", "fact")
        .count(),
        "fields",
    )

    def get_metric_counts(metric: str, name_col: str) -> DataFrame:
        return (
            counts.filter(col("fact") == metric)
            .drop("fact")
            .toDF("kind", name_col, f"{metric}_count")
        )

    kind_column_pairs = (
        (name, column)
        for name, kind in RECORD_KINDS.items()
        for column in kind.fields
        if column != "line_no"
    )
    expected_fields = create_local_dataframe(
        raw_lines.sparkSession, kind_column_pairs, "kind string, field_name string"
    )
    observed_counts = (
        get_metric_counts(metric, "field_name") for metric in ("present", "null")
    )
    fields = merge_on_key([expected_fields, *observed_counts], "kind", "field_name")
    targets = expected_fields.selectExpr(
        "kind", "field_name AS target", "field_name AS column_name"
    )
    targets = targets.join(
        get_metric_counts("filled", "target"), ["kind", "target"], "left"
    )
    fields = lookup_join(
        fields.withColumn("target", map_field_name(col("field_name"))),
        targets,
        "kind",
        "target",
    )
    return (
        lookup_join(fields, get_metric_counts("record", "blank"), "kind")
        .fillna(0)
        .selectExpr(
            "kind",
            "field_name",
            "column_name",
            "record_count",
            "present_count",
            "null_count",
            "if(column_name IS NULL, NULL, record_count - filled_count) AS unfilled_count",
        )
    )
