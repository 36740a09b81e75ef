"""Checkpointed corpus pipelines that resume after the last completed stage."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.files import iter_complete_folders, get_size_in_bytes
from starcast.sources.tables import table_path

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """A stage's output, its checkpoint path, and whether it was reused from an earlier run."""

    name: str
    table: DataFrame
    path: str
    reused: bool


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, checkpoint_dir: str
) -> list[StageResult]:
    """Run ``stages`` on the documents table in ``data_dir``, writing each output as Parquet under ``checkpoint_dir``.

    Checkpoints are keyed by a fingerprint of their input and reused only if fully written. The documents table is
    identified by its file names and total size, and a stage output by the attempt that wrote it, so new input files or
    a rerun stage invalidate all downstream stages. Other changes, such as a new benchmark, secret or stage function,
    require a new ``checkpoint_dir``. Nothing is overwritten or deleted, including incomplete attempts.
    """
    path = table_path(data_dir, "documents")
    docs, results = spark.read.parquet(path), []
    dataset_id = repr((sorted(docs.inputFiles()), get_size_in_bytes(spark, path)))
    for name, stage in stages:
        fingerprint = hashlib.sha256(dataset_id.encode()).hexdigest()[:16]
        completed_attempt = next(
            iter_complete_folders(spark, f"{checkpoint_dir}/{name}/{fingerprint}-*"),
            None,
        )
        dataset_id = completed_attempt or f"{fingerprint}-{uuid.uuid4().hex}"
        path = f"{checkpoint_dir}/{name}/{dataset_id}"
        _log.info("%s %s", "reusing" if completed_attempt else "writing", path)
        if not completed_attempt:
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        results.append(StageResult(name, docs, path, reused=bool(completed_attempt)))
    return results
