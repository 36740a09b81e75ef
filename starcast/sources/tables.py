"""Read source tables from a data directory, each stored as ``<name>.parquet`` (a file or directory of part files)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources.schemas import TABLE_SCHEMAS, to_ddl


@dataclass(frozen=True)
class SiteTables:
    """A review site's profile and activity tables for users and businesses, excluding ratings."""

    users: DataFrame
    businesses: DataFrame
    checkins: DataFrame
    reviews: DataFrame
    tips: DataFrame
    photos: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``json_lines`` with a ``file_name`` column, which defaults to ``kind`` when missing or null."""
    schema = to_ddl(TABLE_SCHEMAS["json_lines"] | {"file_name": "string"})
    lines = spark.read.schema(schema).parquet(table_path(data_dir, "json_lines"))
    return lines.selectExpr(
        *TABLE_SCHEMAS["json_lines"], "coalesce(file_name, kind) AS file_name"
    )


def read_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test ratings, with a leading ``dataset`` column identifying the split."""
    train, test = (
        read_table(spark, data_dir, f"ratings_{dataset}").selectExpr(
            f"'{dataset}' AS dataset", "*"
        )
        for dataset in ("train", "test")
    )
    return train.union(test)


def read_site(spark: SparkSession, data_dir: str) -> SiteTables:
    """Read the six profile and activity tables."""
    return SiteTables(
        *(read_table(spark, data_dir, field.name) for field in fields(SiteTables))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
