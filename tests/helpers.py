"""Helpers for building small test tables and comparing results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starcast.catalog import load_reference_sql, discover_jobs
from starcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from starcast.sources.tables import SiteTables, create_local_dataframe

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "map<string,bigint>": pa.map_(pa.string(), pa.int64()),
}


def make_source_table(spark, table_name, records):
    """Build a source DataFrame from dicts. Missing fields are null, and ``line_no`` defaults to the row index."""
    numbered_records = ({"line_no": i, **record} for i, record in enumerate(records))
    rows = (
        [record.get(column) for column in TABLE_SCHEMAS[table_name]]
        for record in numbered_records
    )
    return create_local_dataframe(spark, rows, to_ddl(TABLE_SCHEMAS[table_name]))


def make_ratings_table(spark, ratings):
    """Build a ratings DataFrame from (user_id, business_id, stars) tuples, assigning ``line_no`` in input order."""
    return create_local_dataframe(
        spark,
        ((i, *rating) for i, rating in enumerate(ratings)),
        to_ddl(TABLE_SCHEMAS["ratings_train"]),
    )


def write_records(path, table_name, records):
    """Write records to a single Parquet file using the schema of the named source table."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def make_site_tables(spark, **records_by_table):
    """Build ``SiteTables`` from lists of dicts keyed by table name. Omitted tables are empty."""
    table_names = ("users", "businesses", "checkins", "reviews", "tips", "photos")
    return SiteTables(
        *(
            make_source_table(spark, name, records_by_table.get(name, []))
            for name in table_names
        )
    )


def read_source_as_pandas(data_dir, table_name):
    """Read a source table into a pandas DataFrame sorted by ``line_no``."""
    return (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .to_pandas()
        .sort_values("line_no", ignore_index=True)
    )


def run_sql_definition(data_dir, query_name):
    """Run the named reference SQL query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(load_reference_sql(query_name)).to_arrow_table()


def run_actions_concurrently(actions):
    """Run actions in a thread pool, since small Spark jobs mostly wait. Return the completed futures by name."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


def run_jobs(spark, data_dir, job_names):
    """Run table jobs via :func:`run_actions_concurrently` with quick training settings. Results are Arrow tables."""
    jobs = discover_jobs(quick=True)
    return run_actions_concurrently(
        {
            name: lambda job=jobs[name]: job(spark, data_dir).toArrow()
            for name in job_names
        }
    )


def root_mean_square(errors):
    """Return the RMSE for an array of errors."""
    return float(np.sqrt(np.mean(np.square(errors))))


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan, after adaptive query execution, as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, log_dir, action):
    """Return the shuffle bytes written by ``action``, measured from a Spark event log recorded in ``log_dir``."""
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.listenerBus().waitUntilEmpty()
    scala_sc.addSparkListener(listener)
    try:
        action()
        scala_sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        scala_sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table as tuples, in a sort order that ignores floating-point noise."""
    return sorted(
        zip(*(column.to_pylist() for column in _to_arrow(table).columns)), key=_sort_key
    )


def assert_rows(actual, expected):
    """Assert that the rows of ``actual`` equal the ``expected`` tuples, in any order and within float tolerance."""
    actual = collect_sorted_rows(actual)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_same_table(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_rows(actual, collect_sorted_rows(expected))


@contextmanager
def session_settings(spark, settings):
    """Override Spark SQL settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row):
    numeric_mask = [isinstance(value, (int, float)) for value in row]
    non_numeric_reprs = [
        repr(value) for value, is_number in zip(row, numeric_mask) if not is_number
    ]
    rounded_reprs = [
        repr(round(value, 6) + 0.0) if isinstance(value, float) else f"{value}.0"
        for value in row
    ]
    return non_numeric_reprs, [
        text for text, is_number in zip(rounded_reprs, numeric_mask) if is_number
    ]
