"""Materialize intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import threading
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.session import run_concurrently
from starcast.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Per-run subdirectory for intermediate tables.
_OWN_FOLDER = f"starcast-{uuid.uuid4().hex}"

_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a new temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if configured_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{_OWN_FOLDER}/{label}-{uuid.uuid4().hex}"


def discard_scratch(spark: SparkSession) -> None:
    """Delete the per-run subdirectory used by :func:`new_scratch_path`. Call only after results are written."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, f"{get_scratch_dir(spark)}/{_OWN_FOLDER}"
    )
    fs.delete(hadoop_path, True)


def materialize(table: DataFrame, label: str, split_by: str | None = None) -> DataFrame:
    """Write ``table`` to a scratch path as Parquet, optionally partitioned by ``split_by``, and read it back.

    Unlike ``checkpoint()``, Parquet allows column pruning downstream and gives the planner the table's
    actual size, which determines whether it can be broadcast.
    """
    path = new_scratch_path(table.sparkSession, label)
    table.write.parquet(path, partitionBy=split_by)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent tables concurrently, using the keyword names as labels."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, (partial(materialize, table, label) for label, table in tables.items())
    )


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to the scratch directory, preserving its partitioning and row order."""
    get_scratch_dir(table.sparkSession)
    return table.checkpoint()
