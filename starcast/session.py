"""SparkSession setup for standalone runs, and concurrent execution of independent Spark actions."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE measures skew by compressed size, which understates it because the rows of a hot key compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Training checkpoints every few trees and shuffles histograms as JVM objects.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Iterations and micro-batches repeat the same plans, so cache generated code and share it between them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Unix domain sockets save small Python tasks about 40 ms of waiting for TCP ACKs. Local mode only: on a cluster the
# delay is negligible, and container paths can exceed the socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    is_local = (
        master.startswith("local")
        if master
        else "PYSPARK_GATEWAY_PORT" not in os.environ
    )
    conf = {
        **SESSION_SETTINGS,
        **(LOCAL_SETTINGS if is_local else {}),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("starcast").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, which serves as a proxy for data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], max_workers: int = 8
) -> list:
    """Run ``actions`` in a thread pool so their Spark jobs share the cluster, and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
