"""Batch feed pipeline: snapshots to normalized events, and events to hourly route features."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.jobs.layers import run_quality_suite
from headway.operators import feed_events, quality, route_features, trips
from headway.operators.event_validation import (
    has_required_fields,
    select_rejected_rows,
    select_valid_rows,
    validate_events,
    validate_messages,
)
from headway.operators.feed_changes import detect_entity_changes
from headway.operators.feed_decoding import decode_snapshots
from headway.schemas import (
    DECODED_SNAPSHOT,
    FEED_EVENT,
    FEED_SNAPSHOT,
    MESSAGE,
    MESSAGE_KEY,
)
from headway.sources.channels import Channel, read_files, read_messages
from headway.sources.layers import validate_paths, replace_layer
from headway.sources.partitioned import DAY_PARTITION, HOUR_PARTITION
from headway.sources.workspace import cached


def _get_decode_failures(decoded: DataFrame) -> DataFrame:
    failures = decoded.filter(F.col("decode_error").isNotNull())
    return failures.select(*FEED_SNAPSHOT.names, F.col("decode_error").alias("reason"))


@contextmanager
def events_and_rejects(
    snapshots: DataFrame, keep_zero_delay: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Decode ``snapshots`` once and yield the valid events and the rejects (undecodable snapshots, invalid events).

    Catalyst simplifies the predicate to snapshot-level columns, so each entity is exploded for only one output.
    """
    with cached(decode_snapshots(snapshots, first_stop_only=True)) as decoded:
        events = feed_events.normalize(decoded, keep_zero_delay)
        is_valid = has_required_fields()
        invalid = select_rejected_rows(
            validate_events(events.filter(~is_valid)), "snapshot_id", "entity_id"
        )
        yield events.filter(is_valid), _get_decode_failures(decoded).unionByName(
            invalid, allowMissingColumns=True
        )


@contextmanager
def valid_and_rejected(messages: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse feed ``messages`` once and yield the valid events and the rejected messages with their reasons."""
    rejected_payload = F.when(F.size("violations") > 0, F.col("value"))
    with cached(
        validate_messages(messages).withColumn("value", rejected_payload)
    ) as validated:
        yield select_valid_rows(validated, *MESSAGE_KEY), select_rejected_rows(
            validated, *MESSAGE.names, "violations"
        )


def archive_snapshots(
    spark: SparkSession, snapshots_path: str, decoded_path: str, rejects_path: str
) -> DataFrame:
    """Overwrite the archive of decoded snapshots, including all stops, and quarantine undecodable ones."""
    validate_paths(
        spark, snapshots=snapshots_path, decoded=decoded_path, rejects=rejects_path
    )
    with cached(
        decode_snapshots(read_files(spark, snapshots_path, FEED_SNAPSHOT))
    ) as decoded:
        replace_layer(_get_decode_failures(decoded), rejects_path)
        valid_snapshots = decoded.filter(F.col("decode_error").isNull())
        return replace_layer(
            valid_snapshots.select(*DECODED_SNAPSHOT.names), decoded_path
        )


def backfill_events(
    spark: SparkSession,
    decoded_path: str,
    events_path: str,
    keep_zero_delay: bool = False,
) -> DataFrame:
    """Overwrite a lake table with the trip and alert events from an archive of decoded snapshots."""
    validate_paths(spark, decoded=decoded_path, events=events_path)
    decoded = spark.read.schema(DECODED_SNAPSHOT).parquet(decoded_path)
    return replace_layer(feed_events.normalize(decoded, keep_zero_delay), events_path)


def build_change_feed(
    spark: SparkSession, decoded_path: str, changes_path: str
) -> DataFrame:
    """Overwrite the change log of added, changed and removed entities, from which any poll can be reconstructed."""
    validate_paths(spark, decoded=decoded_path, changes=changes_path)
    return replace_layer(
        detect_entity_changes(
            spark.read.schema(DECODED_SNAPSHOT).parquet(decoded_path)
        ),
        changes_path,
    )


def extract_events(
    spark: SparkSession,
    snapshots_path: str,
    events_path: str,
    rejects_path: str,
    keep_zero_delay: bool = False,
) -> DataFrame:
    """Overwrite a lake table with the valid events from binary snapshots, and quarantine the rejects."""
    validate_paths(
        spark, snapshots=snapshots_path, events=events_path, rejects=rejects_path
    )
    snapshots = read_files(spark, snapshots_path, FEED_SNAPSHOT)
    with events_and_rejects(snapshots, keep_zero_delay) as (events, rejects):
        replace_layer(rejects, rejects_path)
        return replace_layer(events, events_path)


def sort_out_messages(
    spark: SparkSession, source: Channel | str, events_path: str, rejects_path: str
) -> DataFrame:
    """Split all feed messages into valid events and rejects with their raw payloads, overwriting both tables.

    Returns each message's position with its ``valid`` flag and ``violations``.
    """
    validate_paths(spark, events=events_path, rejects=rejects_path)
    with valid_and_rejected(read_messages(spark, source)) as (valid, rejected):
        events = replace_layer(valid, events_path)
        rejects = replace_layer(rejected, rejects_path)
    rejected_results = rejects.select(
        *MESSAGE_KEY, F.lit(False).alias("valid"), "violations"
    )
    return rejected_results.union(events.select(*MESSAGE_KEY, F.lit(True), F.array()))


def build_trip_history(
    spark: SparkSession, events_path: str, history_path: str
) -> DataFrame:
    """Overwrite the history table with one row per interval in which a trip's reported delay was unchanged."""
    validate_paths(spark, events=events_path, history=history_path)
    return replace_layer(
        trips.build_delay_history(spark.read.schema(FEED_EVENT).parquet(events_path)),
        history_path,
    )


def build_route_features(
    spark: SparkSession, events_path: str, features_path: str
) -> DataFrame:
    """Overwrite the route gold table, partitioned by date, with hourly features computed from the lake events."""
    validate_paths(spark, events=events_path, features=features_path)
    events = spark.read.schema(FEED_EVENT).parquet(events_path)
    return replace_layer(
        route_features.build_hourly_features(events), features_path, ["event_date"]
    )


def validate_route_features(
    spark: SparkSession, features_path: str, strict: bool = False
) -> DataFrame:
    """Check the route gold table for invalid keys and metric values, and report the result of each rule."""
    validate_paths(spark, features=features_path)
    return run_quality_suite(
        "route feature",
        read_route_gold(spark, features_path),
        quality.route_feature_rules(),
        strict,
    )


def read_route_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read route gold with its stored schema, keeping an ``event_date`` partition column as a string."""
    gold = spark.read.parquet(path).drop(DAY_PARTITION, HOUR_PARTITION)
    if dict(gold.dtypes).get("event_date") != "date":
        return gold
    other_columns = [name for name in gold.columns if name != "event_date"]
    return gold.select(F.col("event_date").cast("string"), *other_columns)
