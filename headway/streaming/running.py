"""Restart-safe sinks and lifecycle helpers for streaming queries."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from headway.session import use_default_settings
from headway.sources.partitioned import PartitionSpec, LogTable, PartitionedTable

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "5 seconds"

# Process all available data, then stop.
CATCH_UP_TRIGGER = "catch-up"

# State is unbounded without a watermark, so it must stay off the heap. RocksDB keeps it on disk and
# checkpoints only the changes. A query copies these settings when it starts.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# One hour of micro-batches at the default trigger interval.
BATCHES_PER_PARTITION = 720

BatchHandler = Callable[[DataFrame, str], None]


def parquet_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer for Spark's exactly-once file sink. ``path`` is tied to one checkpoint and must have no other writers."""
    return df.writeStream.format("parquet").option("path", path)


def batch_writer(df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its name.

    A batch may be replayed under the same name after a failure. Names are unique across checkpoints.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    return df.writeStream.foreachBatch(process_batch)


def upsert_writer(
    aggregated_df: DataFrame, table: PartitionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that upserts the updated groups of a streaming aggregation into ``table``."""
    return batch_writer(
        aggregated_df, lambda changes, _: table.upsert(changes, keys)
    ).outputMode("update")


def write_batch(df: DataFrame, path: str, batch_name: str) -> None:
    """Idempotently append a micro-batch to a compacted Parquet table. A retry replaces the batch's earlier rows."""
    query_id, _, batch_id = batch_name.rpartition("-")
    partition = f"{query_id}-{int(batch_id) // BATCHES_PER_PARTITION}"
    LogTable(
        df.sparkSession, path, df.schema, PartitionSpec("batches", F.lit(partition))
    ).put(df, partition, batch_name)


@contextmanager
def running(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str, trigger: str
) -> Iterator[StreamingQuery]:
    """Start or resume a query from its checkpoint, yield it, and stop it when the block exits.

    ``trigger`` is a processing-time interval or `CATCH_UP_TRIGGER`. Failures are logged and re-raised.
    """
    triggered_writer = (
        writer.trigger(availableNow=True)
        if trigger == CATCH_UP_TRIGGER
        else writer.trigger(processingTime=trigger)
    )
    try:
        with use_default_settings(spark, _STATE_SETTINGS):
            query = triggered_writer.option(
                "checkpointLocation", checkpoint_path
            ).start()
        try:
            yield query
        finally:
            query.stop()
    except Exception:
        log.exception(
            "The stream with the checkpoint %s ended with a failure", checkpoint_path
        )
        raise


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str, trigger: str
) -> None:
    """Run the query for ``writer``, blocking until it catches up, is stopped or fails."""
    with running(spark, writer, checkpoint_path, trigger) as query:
        query.awaitTermination()
