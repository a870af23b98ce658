"""Streaming sources and message sinks backed by Kafka topics or files."""

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway import schemas
from headway.functions.columns import all_of
from headway.sources import filesystem
from headway.sources.layers import send_and_count, write_and_count

KAFKA = "kafka"
PARQUET = "parquet"
TEXT = "text"
BINARY = "binaryFile"

# Per-core micro-batch limits, so that a large backlog is committed incrementally.
BATCH_BYTES_PER_CORE = 512 * 2**20
BATCH_MESSAGES_PER_CORE = 5_000_000

# Spark ignores files much older than the newest one it has seen. This value effectively disables that cutoff.
MAX_FILE_AGE = "3650000d"

_BINARY_FILE = schemas.record(
    path=schemas.TEXT,
    modificationTime=schemas.TIME,
    length=schemas.LONG,
    content=schemas.BYTES,
)


@dataclass(frozen=True)
class Channel:
    """A Spark data source: its format, its topic or path, and options such as credentials or rate limits."""

    format: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def parse_channel(address: Channel | str) -> Channel:
    """Parse ``kafka://servers/topic``, ``text:PATH``, ``binaryFile:PATH`` or a Parquet path into a `Channel`.

    Options can be given as a query string: ``/lake/topic?maxFilesPerTrigger=100``. When there are too few files
    to use the whole cluster, ``tasks=N`` repartitions the rows into N partitions before they are parsed.
    """
    if isinstance(address, Channel):
        return address
    location, _, query = (address or "").partition("?")
    options = dict(parse_qsl(query))
    scheme, _, rest = location.partition(":")
    if scheme == KAFKA:
        servers, _, topic = rest.removeprefix("//").partition("/")
        channel = Channel(KAFKA, topic, {"kafka.bootstrap.servers": servers, **options})
    elif scheme in (TEXT, BINARY):
        channel = Channel(scheme, rest, options)
    else:
        channel = Channel(PARQUET, location, options)
    if not channel.location.strip():
        raise ValueError("No topic or path was given")
    return channel


def stream_table(
    spark: SparkSession, source: Channel | str, schema: StructType
) -> DataFrame:
    """Stream existing and new files from ``source``, oldest first and regardless of file age."""
    channel = parse_channel(source)
    path = channel.location
    # Subdirectories may appear at any time, so use partition discovery only if they encode a schema column.
    has_partition_columns = filesystem.glob_exists(
        spark, f"{path}/{{{','.join(schema.names)}}}=*"
    )
    if filesystem.get_file_size(spark, path) is not None:
        # File streams accept a directory or a glob pattern, but not the path of a single file.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    reader = (
        spark.readStream.format(channel.format)
        .schema(schema)
        .option("recursiveFileLookup", not has_partition_columns)
    )
    if "maxfilespertrigger" not in map(str.lower, channel.options):
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    df = reader.option("maxFileAge", MAX_FILE_AGE).options(**channel.options).load(path)
    return _repartition_if_configured(df.select(*schema.names), channel)


def read_files(
    spark: SparkSession, source: Channel | str, schema: StructType
) -> DataFrame:
    """Batch-read the files currently in ``source``."""
    channel = parse_channel(source)
    df = (
        spark.read.format(channel.format)
        .schema(schema)
        .options(**channel.options)
        .load(channel.location)
    )
    return _repartition_if_configured(df.select(*schema.names), channel)


def _repartition_if_configured(df: DataFrame, channel: Channel) -> DataFrame:
    return (
        df.repartition(int(channel.options["tasks"]))
        if "tasks" in channel.options
        else df
    )


def stream_messages(spark: SparkSession, source: Channel | str) -> DataFrame:
    """Stream a topic, or its Parquet archive, from the earliest offset as `schemas.MESSAGE` rows."""
    channel = parse_channel(source)
    if channel.format != KAFKA:
        return _require_message_metadata(
            stream_table(spark, _validate_archive_channel(channel), schemas.MESSAGE)
        )
    return from_kafka_records(
        spark.readStream.format(KAFKA)
        .options(**build_kafka_read_options(spark, channel))
        .load()
    )


def read_messages(spark: SparkSession, source: Channel | str) -> DataFrame:
    """Batch-read a topic, or its Parquet archive, as `schemas.MESSAGE` rows."""
    channel = parse_channel(source)
    if channel.format != KAFKA:
        return _require_message_metadata(
            read_files(spark, _validate_archive_channel(channel), schemas.MESSAGE)
        )
    return from_kafka_records(
        spark.read.format(KAFKA)
        .options(**build_kafka_read_options(spark, channel))
        .load()
    )


def _validate_archive_channel(channel: Channel) -> Channel:
    if channel.format != PARQUET:
        raise ValueError(
            f"{channel.format} files have no offsets; read messages from Kafka or Parquet"
        )
    return channel


def _require_message_metadata(messages: DataFrame) -> DataFrame:
    """Make the partition, offset and broker time columns raise an error on evaluation if all three are null."""
    metadata_columns = (*schemas.MESSAGE_KEY, "broker_time")
    all_null = all_of(F.col(name).isNull() for name in metadata_columns)
    error = F.raise_error(
        "These messages were stored without partition, offset and arrival time"
    )
    return messages.withColumns(
        {
            name: F.when(all_null, error).otherwise(F.col(name))
            for name in metadata_columns
        }
    )


def build_kafka_read_options(spark: SparkSession, channel: Channel) -> dict[str, str]:
    """Build the Kafka read options for ``channel``, splitting high-volume partitions across tasks."""
    cores = spark.sparkContext.defaultParallelism
    return {
        "subscribe": channel.location,
        "startingOffsets": "earliest",
        "minPartitions": str(cores),
        "maxOffsetsPerTrigger": str(BATCH_MESSAGES_PER_CORE * cores),
        **channel.options,
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `schemas.MESSAGE` rows."""
    columns = (
        "offset",
        F.col("partition").cast("long"),
        "timestamp",
        F.col("key").cast("string"),
        "value",
    )
    return records.select(*columns).toDF(*schemas.MESSAGE.names)


def stream_snapshots(spark: SparkSession, source: Channel | str) -> DataFrame:
    """Stream `schemas.FEED_SNAPSHOT` rows from a Parquet table or from raw snapshot files.

    For raw files, the parent directory gives the feed name and the modification time gives the fetch time.
    """
    channel = parse_channel(source)
    if channel.format != BINARY:
        return stream_table(spark, channel, schemas.FEED_SNAPSHOT)
    binary_channel = Channel(
        BINARY, channel.location, {"recursiveFileLookup": "true", **channel.options}
    )
    return stream_table(spark, binary_channel, _BINARY_FILE).select(
        F.xxhash64("path").alias("snapshot_id"),
        F.split_part("path", F.lit("/"), F.lit(-2)).alias("feed"),
        F.col("modificationTime").alias("fetched_at"),
        "content",
    )


def publish(
    messages: DataFrame, destination: Channel | str, batch_id: str | None = None
) -> int:
    """Publish `schemas.OUTGOING_MESSAGE` rows to ``destination`` and return the number sent.

    Parquet sinks store full `schemas.MESSAGE` rows so that they can be consumed like a topic; text sinks store
    only the values. Retrying a completed ``batch_id`` is a no-op for file sinks, but sends duplicates to Kafka.
    """
    channel = parse_channel(destination)
    if channel.format == KAFKA:
        records = messages.withColumnRenamed("msg_key", "key")
        options = {"topic": channel.location, **channel.options}
        return send_and_count(
            records, lambda writer: writer.save(format=KAFKA, mode="append", **options)
        )
    batch_dir = f"{channel.location}/batch={batch_id or uuid.uuid4().hex}"
    if filesystem.exists(messages.sparkSession, f"{batch_dir}/_SUCCESS"):
        return 0
    df = (
        messages.select(F.col("value").cast("string"))
        if channel.format == TEXT
        else _add_broker_metadata(messages)
    )
    return write_and_count(
        df,
        lambda writer: writer.save(
            batch_dir, channel.format, "overwrite", **channel.options
        ),
    )


def _add_broker_metadata(messages: DataFrame) -> DataFrame:
    """Add a synthetic partition, offset and broker time to each message.

    The partition is the Spark partition ID. Offsets start at the current time in nanoseconds, so they increase
    across batches.
    """
    now_ns = time.time_ns()
    partition_id = F.spark_partition_id().cast("long")
    offset = F.monotonically_increasing_id() - F.shiftleft(partition_id, 33) + now_ns
    broker_time = F.timestamp_micros(F.lit(now_ns // 1_000))
    return messages.select(offset, partition_id, broker_time, "msg_key", "value").toDF(
        *schemas.MESSAGE.names
    )
