"""Bronze ingestion with throughput, backlog and lag metrics."""

import datetime as dt
import json
import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from headway.functions.times import MICROS_PER_SECOND
from headway.operators.station_events import extract_accepted_events
from headway.schemas import DOUBLE, LONG, MESSAGE, TEXT, TIME, record
from headway.sources import filesystem
from headway.sources.channels import KAFKA, Channel, parse_channel, stream_messages
from headway.sources.layers import validate_paths, unique_attempt_options, read_layer
from headway.sources.workspace import create_small_dataframe
from headway.streaming.running import DEFAULT_TRIGGER, parquet_writer, running

log = logging.getLogger(__name__)

POLL_SECONDS = 5

PROGRESS = record(
    query_id=TEXT,
    recorded_at=TIME,
    status=TEXT,
    backlog_messages=LONG,
    batch_id=LONG,
    messages=LONG,
    accepted=LONG,
    batch_seconds=DOUBLE,
    messages_per_second=DOUBLE,
    commit_lag_seconds=DOUBLE,
)


@dataclass(frozen=True)
class ProgressRecord:
    """A `PROGRESS` row describing a committed batch or a stall.

    ``status`` is ``caught_up`` if there is no backlog, ``overloaded`` if the backlog has grown, and ``draining``
    otherwise. It is ``stalled`` if data is pending and no batch has committed within the stall timeout.
    ``commit_lag_seconds`` is the time from the arrival of the batch's oldest message to the commit.
    """

    query_id: str
    recorded_at: dt.datetime
    status: str
    backlog_messages: int | None
    batch_id: int | None = None
    messages: int = 0
    accepted: int = 0
    batch_seconds: float | None = None
    messages_per_second: float | None = None
    commit_lag_seconds: float | None = None


class FolderMessageCounter:
    """Incrementally counts the messages in a folder from the Parquet footers of new files, with constant-size state."""

    def __init__(self, spark: SparkSession, source: Channel):
        self._spark, self._source = spark, source
        self._files = self._messages = self._newest = 0

    def count(self) -> int:
        """Return the current message count. Rescan all files only if some arrived out of modification-time order."""
        messages_df = (
            self._spark.read.schema(MESSAGE)
            .options(**self._source.options)
            .parquet(self._source.location)
        )
        if (file_count := filesystem.count_input_files(messages_df)) != self._files:
            mtime = F.unix_micros("_metadata.file_modification_time")
            agg_exprs = (
                F.count_distinct("_metadata.file_path"),
                F.count("*"),
                F.zeroifnull(F.max(mtime)),
            )
            new_file_count, new_message_count, latest_mtime = (
                messages_df.filter(mtime > self._newest).agg(*agg_exprs).first()
            )
            message_count = self._messages + new_message_count
            if self._files + new_file_count != file_count:
                _, message_count, latest_mtime = messages_df.agg(*agg_exprs).first()
            self._files, self._messages, self._newest = (
                file_count,
                message_count,
                latest_mtime,
            )
        return self._messages


class IngestMonitor:
    """Writes the progress reports of a running query to a progress table.

    Kafka reports its own backlog. For a folder source, the backlog is the total message count minus the count
    recorded in the progress table, so that table must cover every batch in the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        query: StreamingQuery,
        source: Channel,
        path: str,
        stall_seconds: float,
    ):
        self._spark = spark
        self._query = query
        self._source = source
        self._path = path
        self._patience = dt.timedelta(seconds=stall_seconds)
        self._quiet_since = dt.datetime.now(dt.UTC)
        self._landed = FolderMessageCounter(spark, source)
        history = read_layer(spark, path, PROGRESS).filter(
            F.col("query_id") == query.id
        )
        self._last_batch, self._consumed, self._backlog = history.agg(
            F.coalesce(F.max("batch_id"), F.lit(-1)),
            F.zeroifnull(F.sum("messages")),
            F.max_by("backlog_messages", "recorded_at"),
        ).first()

    def record(self) -> None:
        """Append a record for each batch committed since the last call, or a stall record if the query has stalled."""
        batches = [
            progress
            for progress in self._query.recentProgress
            if progress.batchId > self._last_batch and "addBatch" in progress.durationMs
        ]
        total_messages = None if self._source.format == KAFKA else self._landed.count()
        records = [
            self._committed(progress, total_messages) for progress in batches
        ] or self._stalls(total_messages)
        for entry in records:
            level = (
                logging.WARNING
                if entry.status in ("stalled", "overloaded")
                else logging.INFO
            )
            log.log(level, "Bronze ingestion: %s", entry)
        if records:
            progress_df = create_small_dataframe(
                self._spark, [astuple(entry) for entry in records], PROGRESS
            )
            progress_df.hint("rebalance").write.mode("append").options(
                **unique_attempt_options()
            ).parquet(self._path)
            self._quiet_since = records[-1].recorded_at

    def _committed(
        self, progress: StreamingQueryProgress, total_messages: int | None
    ) -> ProgressRecord:
        read_metrics = progress.observedMetrics["read"]
        accepted_metrics = progress.observedMetrics["accepted"]
        batch_seconds = progress.durationMs["triggerExecution"] / 1_000
        committed_at = dt.datetime.fromisoformat(progress.timestamp) + dt.timedelta(
            seconds=batch_seconds
        )
        self._last_batch, self._consumed = (
            progress.batchId,
            self._consumed + read_metrics.rows,
        )
        backlog = (
            get_offset_lag(progress.json)
            if total_messages is None
            else max(total_messages - self._consumed, 0)
        )
        backlog_increased = self._backlog is not None and backlog > self._backlog
        self._backlog = backlog
        return ProgressRecord(
            query_id=self._query.id,
            recorded_at=committed_at,
            status=(
                "caught_up"
                if not backlog
                else "overloaded" if backlog_increased else "draining"
            ),
            backlog_messages=backlog,
            batch_id=progress.batchId,
            messages=read_metrics.rows,
            accepted=accepted_metrics.rows,
            batch_seconds=batch_seconds,
            messages_per_second=(
                read_metrics.rows / batch_seconds if batch_seconds else None
            ),
            commit_lag_seconds=(
                committed_at.timestamp() - read_metrics.oldest / MICROS_PER_SECOND
                if read_metrics.rows
                else None
            ),
        )

    def _stalls(self, total_messages: int | None) -> list[ProgressRecord]:
        now = dt.datetime.now(dt.UTC)
        backlog = (
            self._backlog
            if total_messages is None
            else max(total_messages - self._consumed, 0)
        )
        if not (
            self._query.isActive and (backlog or self._query.status["isDataAvailable"])
        ):
            self._quiet_since = now
        return (
            [ProgressRecord(self._query.id, now, "stalled", backlog)]
            if now - self._quiet_since > self._patience
            else []
        )


def get_offset_lag(progress_json: str) -> int:
    """Return the total Kafka offset lag across partitions after the batch described by a progress report."""
    source = json.loads(progress_json)["sources"][0]
    end_offsets = source["endOffset"]
    latest_offsets = source["latestOffset"] or {}
    return sum(
        max(offset - end_offsets.get(topic, {}).get(partition, 0), 0)
        for topic, partitions in latest_offsets.items()
        for partition, offset in partitions.items()
    )


def ingest_bronze_monitored(
    spark: SparkSession,
    source: Channel | str,
    bronze_path: str,
    progress_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
    stall_seconds: float = 300.0,
) -> DataFrame:
    """Ingest events into bronze and append a `ProgressRecord` to the progress table for each batch or stall.

    The query is polled externally, so hangs are also detected. Returns the progress table.
    """
    validate_paths(
        spark, bronze=bronze_path, progress=progress_path, checkpoint=checkpoint_path
    )
    channel = parse_channel(source)
    row_count = F.count("*").alias("rows")
    min_broker_time = F.min(F.unix_micros("broker_time")).alias("oldest")
    events = extract_accepted_events(
        stream_messages(spark, channel).observe("read", row_count, min_broker_time)
    ).observe("accepted", row_count)
    with running(
        spark, parquet_writer(events, bronze_path), checkpoint_path, trigger
    ) as query:
        monitor = IngestMonitor(spark, query, channel, progress_path, stall_seconds)
        try:
            while not query.awaitTermination(POLL_SECONDS):
                monitor.record()
        finally:
            monitor.record()
    return read_layer(spark, progress_path, PROGRESS)
