"""Streaming jobs for the real-time feeds. Each runs until it is stopped or has caught up."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway import schemas
from headway.jobs.feeds import events_and_rejects, valid_and_rejected
from headway.jobs.incremental import export_snapshot
from headway.operators import alerts, feed_events, route_features
from headway.operators.event_validation import extract_valid_events
from headway.operators.merging import get_latest_per_key
from headway.schemas import LONG, TEXT, TIME, record
from headway.sources.channels import (
    Channel,
    parse_channel,
    publish,
    stream_messages,
    stream_snapshots,
    stream_table,
)
from headway.sources.layers import validate_paths, read_layer
from headway.sources.partitioned import (
    MergeOnReadTable,
    InsertOnlyTable,
    PartitionedTable,
    partition_by_timestamp_day,
    partition_by_hour,
    partition_by_timestamp_hour,
    single_partition,
)
from headway.streaming.running import (
    DEFAULT_TRIGGER,
    batch_writer,
    run_stream,
    write_batch,
)

log = logging.getLogger(__name__)

TRIP_STATUS = record(
    trip_id=TEXT, fetched_at=TIME, route_id=TEXT, stop_id=TEXT, delay_seconds=LONG
)
BROKER_METADATA = record(broker_time=TIME, msg_partition=LONG, msg_offset=LONG)
ALERT_EPISODE = record(entity_id=TEXT, first_seen=TIME, last_seen=TIME, polls=LONG)
DELAY_WITH_ALERTS = record(
    trip_id=TEXT, fetched_at=TIME, delay_seconds=LONG, delay_alerts=LONG
)


def ingest_snapshots(
    spark: SparkSession,
    source: Channel | str,
    destination: Channel | str,
    rejects_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
    keep_zero_delay: bool = False,
) -> int:
    """Publish validated events from new snapshots as JSON messages keyed by entity.

    Records that fail to decode are written to ``rejects_path`` with a reason. Returns the number of events published.
    """
    validate_paths(spark, rejects=rejects_path, checkpoint=checkpoint_path)
    topic, published_count = parse_channel(destination), 0

    def process_batch(snapshots: DataFrame, batch_name: str) -> None:
        nonlocal published_count
        with events_and_rejects(snapshots, keep_zero_delay) as (events, rejects):
            write_batch(rejects, rejects_path, batch_name)
            count = publish(feed_events.to_messages(events), topic, batch_name)
        published_count += count
        log.info("Published %d events in batch %s", count, batch_name)

    run_stream(
        spark,
        batch_writer(stream_snapshots(spark, source), process_batch),
        checkpoint_path,
        trigger,
    )
    return published_count


def land_events(
    spark: SparkSession,
    source: Channel | str,
    events_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Write each feed message exactly once: to the lake if valid, otherwise to quarantine with its payload and reason."""
    validate_paths(
        spark,
        events=events_path,
        quarantine=quarantine_path,
        checkpoint=checkpoint_path,
    )

    def process_batch(messages: DataFrame, batch_name: str) -> None:
        with valid_and_rejected(messages) as (events, rejects):
            write_batch(events, events_path, batch_name)
            write_batch(rejects, quarantine_path, batch_name)

    run_stream(
        spark,
        batch_writer(stream_messages(spark, source), process_batch),
        checkpoint_path,
        trigger,
    )
    return read_layer(spark, events_path, schemas.LANDED_EVENT)


def maintain_route_features(
    spark: SparkSession,
    source: Channel | str,
    features_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally update hourly route features from the feed topic. Late messages update their original hour.

    Each batch appends its totals to a table under ``checkpoint_path`` and overwrites only the affected hourly partitions.
    """
    validate_paths(spark, features=features_path, checkpoint=checkpoint_path)
    events = extract_valid_events(stream_messages(spark, source))
    totals_schema = route_features.compute_hourly_totals(events).schema
    keys = route_features.TOTALS_KEY
    totals = MergeOnReadTable(
        spark,
        f"{checkpoint_path}/totals",
        totals_schema,
        partition_by_timestamp_day("hour"),
        keys,
        route_features.sum_hourly_totals,
    )
    partition_spec = partition_by_hour(F.col("event_date"), F.col("event_hour"))
    features = PartitionedTable(
        spark, features_path, schemas.ROUTE_FEATURES, partition_spec
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        updated_totals = totals.add(
            route_features.compute_hourly_totals(batch_df), batch_name
        )
        features.replace_partitions(route_features.features_from_totals(updated_totals))

    run_stream(
        spark, batch_writer(events, process_batch), f"{checkpoint_path}/stream", trigger
    )
    return features.read()


def maintain_trip_status(
    spark: SparkSession,
    source: Channel | str,
    status_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the latest stop and delay for each trip, based on fetch time rather than arrival order.

    Each batch appends its latest update per trip; `read_trip_status` merges them on read.
    """
    validate_paths(spark, status=status_path, checkpoint=checkpoint_path)
    status = _status_table(spark, status_path)
    events = extract_valid_events(
        stream_messages(spark, source), *BROKER_METADATA.names
    )
    updates = feed_events.with_fetch_time(
        feed_events.filter_trip_updates(events, "trip_id")
    ).select(*status.schema.names)
    writer = batch_writer(
        updates,
        lambda batch_df, batch_name: status.add(
            _get_latest_updates(batch_df), batch_name
        ),
    )
    run_stream(spark, writer, checkpoint_path, trigger)
    return read_trip_status(spark, status_path)


def read_trip_status(
    spark: SparkSession, status_path: str, output_path: str | None = None
) -> DataFrame:
    """Return the latest status for each trip, optionally exporting a snapshot to ``output_path``."""
    return export_snapshot(
        _status_table(spark, status_path).current().select(*TRIP_STATUS.names),
        status_path,
        output_path,
    )


def _status_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        path,
        StructType([*TRIP_STATUS, *BROKER_METADATA]),
        single_partition(),
        ["trip_id"],
        _get_latest_updates,
    )


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    return get_latest_per_key(
        updates, ["trip_id"], ["fetched_at", *BROKER_METADATA.names]
    )


def track_alert_episodes(
    spark: SparkSession,
    events: Channel | str,
    episodes_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Sessionize alert observations into episodes of activity. A late observation can merge two episodes.

    Session windows would need a watermark, which drops late rows. Instead, each batch appends episodes for its new
    observations, and `read_alert_episodes` merges them. Deduplication state is stored under ``checkpoint_path``.
    """
    validate_paths(spark, episodes=episodes_path, checkpoint=checkpoint_path)
    episodes = _episode_table(spark, episodes_path)
    observations = alerts.sightings(stream_table(spark, events, schemas.FEED_EVENT))
    seen_observations = InsertOnlyTable(
        spark,
        f"{checkpoint_path}/counted",
        observations.schema,
        partition_by_timestamp_day("fetched_at"),
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        episodes.add(
            alerts.episodes(
                seen_observations.insert_unseen(batch_df, batch_df.columns, batch_name)
            ),
            batch_name,
        )

    run_stream(
        spark,
        batch_writer(observations, process_batch),
        f"{checkpoint_path}/stream",
        trigger,
    )
    return read_alert_episodes(spark, episodes_path)


def read_alert_episodes(
    spark: SparkSession, episodes_path: str, output_path: str | None = None
) -> DataFrame:
    """Return one merged row per alert episode, optionally exporting a snapshot to ``output_path``."""
    return export_snapshot(
        _episode_table(spark, episodes_path).current(), episodes_path, output_path
    )


def _episode_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    keys = ["entity_id", "first_seen"]
    return MergeOnReadTable(
        spark,
        path,
        ALERT_EPISODE,
        partition_by_timestamp_day("first_seen"),
        keys,
        alerts.join_episodes,
    )


def match_delays_with_alerts(
    spark: SparkSession,
    events: Channel | str,
    context_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a table of severely delayed trips with the number of active delay alerts for each.

    A stream-stream outer join needs a watermark, which would drop late alerts. Instead, both sides are
    aggregated into a table under ``checkpoint_path``, and each batch recomputes the hours it affects.
    """
    validate_paths(spark, context=context_path, checkpoint=checkpoint_path)
    stream = alerts.build_context_facts(stream_table(spark, events, schemas.FEED_EVENT))
    keys = ["cell", "trip_id", "second", "entity_id"]
    facts = MergeOnReadTable(
        spark,
        f"{checkpoint_path}/facts",
        stream.schema,
        partition_by_timestamp_day("hour"),
        keys,
        alerts.condense_facts,
    )
    context_table = PartitionedTable(
        spark,
        context_path,
        DELAY_WITH_ALERTS,
        partition_by_timestamp_hour("fetched_at"),
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        context_table.replace_partitions(
            alerts.count_active_alerts_per_delay(
                facts.add(alerts.condense_facts(batch_df), batch_name)
            )
        )

    run_stream(
        spark, batch_writer(stream, process_batch), f"{checkpoint_path}/stream", trigger
    )
    return context_table.read()
