"""Shared streaming utilities: sources, triggers, deduplication and an idempotent upsert sink."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.sources.keyed_table import KeyedTable
from starcast.sources.schemas import TABLE_SCHEMAS, to_ddl

BYTES_PER_BATCH = 64 * 2**30

# RocksDB keeps state on disk rather than on the heap, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a source table's Parquet files as a stream, including files added later."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source accepts a single file only as a glob pattern. Raise maxFileAge so late files are not skipped.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def start_upsert_stream(
    table: KeyedTable,
    changes: DataFrame,
    interval: str | None,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Start or resume a query that upserts each micro-batch of ``changes`` into ``table`` exactly once.

    The query triggers at ``interval`` if given, and otherwise stops after processing all available data. ``transform``
    takes a batch and its ID and returns one row per key. The checkpoint is stored inside the table's directory,
    because the batch IDs recorded in the table are only meaningful with that checkpoint.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        update_name = f"batch-{batch_id}"
        if table.has(update_name):
            # A replayed batch must still be consumed, or the state store would miss its updates.
            batch.write.format("noop").mode("append").save()
        else:
            table.update(
                update_name, transform(batch, batch_id) if transform else batch
            )

    writer = changes.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start_stream(
        writer, changes.sparkSession, f"{table.path}/_checkpoint", interval
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears, however late its duplicates arrive.

    ``dropDuplicates`` would send every duplicate of a row to one task, whereas an aggregation combines them before
    the shuffle. A row is new if it appeared in no batch with an earlier timestamp. Requires update output mode.
    """
    grouped = df.withColumn("_batch_time", current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _start_stream(
    writer: DataStreamWriter, spark: SparkSession, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, using ``STATE_SETTINGS`` as defaults for any configs the session has not set.

    A query copies the session config when it starts, so the defaults are unset again afterwards.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _stream_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
