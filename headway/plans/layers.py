"""Query plans that rebuild, validate and incrementally update the station bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.jobs import incremental, layers
from headway.operators import station_events
from headway.schemas import MESSAGE_KEY, OUTGOING_MESSAGE, STATION_EVENT_KEY
from headway.sources.layers import read_layer
from headway.sources.tables import table_path
from headway.sources.workspace import new_paths


def layer_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 20-row preview of the bronze layer."""
    return layers.preview_layer(spark, table_path(sf_dir, "bronze_events"))


def silver_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver by deduplicating the bronze events."""
    return layers.build_silver(
        spark, table_path(sf_dir, "bronze_events"), *new_paths(spark, "silver")
    )


def validate_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver and return the result of each data quality rule with the overall suite status."""
    (silver_path,) = new_paths(spark, "silver")
    layers.build_silver(spark, table_path(sf_dir, "bronze_events"), silver_path)
    return layers.validate_silver(spark, silver_path)


def station_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver and gold, and return each station's all-time mean delay and event count."""
    silver_path, gold_path = new_paths(spark, "silver", "gold")
    layers.build_silver(spark, table_path(sf_dir, "bronze_events"), silver_path)
    return layers.build_gold(spark, silver_path, gold_path)


def gold_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per station in the warehouse gold table; more than one indicates a duplicate load."""
    return layers.check_gold(spark, table_path(sf_dir, "warehouse_stations"))


def refresh_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the hourly refresh and return gold with the silver and gold validation results."""
    return layers.refresh_layers(
        spark, table_path(sf_dir, "bronze_events"), *new_paths(spark, "silver", "gold")
    )


def quality_gated_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild gold without out-of-range delays and return it with each station's quarantined row count."""
    output_paths = new_paths(spark, "silver", "gold", "quarantine")
    return layers.refresh_with_quarantine(
        spark, table_path(sf_dir, "bronze_events"), *output_paths
    )


def messages_to_station_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild all three layers from the raw topic and return each station's mean delay."""
    output_paths = new_paths(spark, "bronze", "silver", "gold")
    return layers.rebuild_layers(
        spark, table_path(sf_dir, "station_messages"), *output_paths
    )


def station_message_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the partition, offset, broker time and rejection reason of each dead-letter message."""
    source_path = table_path(sf_dir, "station_messages")
    rejected_df = layers.keep_rejected_messages(
        spark, source_path, *new_paths(spark, "dead_letters")
    )
    return rejected_df.select(*MESSAGE_KEY, "broker_time", "reason")


def station_event_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay bronze as JSON messages and return each message with the fields a consumer parses from it."""
    (topic_path,) = new_paths(spark, "topic")
    layers.publish_events(spark, table_path(sf_dir, "bronze_events"), topic_path)
    parsed_df = station_events.parse_messages(
        read_layer(spark, topic_path, OUTGOING_MESSAGE)
    )
    return parsed_df.select(
        "msg_key", F.col("value").cast("string"), *STATION_EVENT_KEY
    )


def bronze_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact bronze by date and return a manifest of the rows, stations, checksums and files per date."""
    return layers.compact_bronze(
        spark, table_path(sf_dir, "bronze_events"), *new_paths(spark, "compacted")
    )


def silver_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the topic into silver in daily batches and return silver with each row's load date."""
    (silver_path,) = new_paths(spark, "silver")
    incremental.seed_silver(spark, table_path(sf_dir, "bronze_events"), silver_path)
    return incremental.merge_into_silver(
        spark, table_path(sf_dir, "station_messages"), silver_path
    )


def dead_letter_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether lenient parsing recovers an event from each rejected station message, and whether it is new."""
    silver_path, dead_letter_path = new_paths(spark, "silver", "dead_letters")
    incremental.seed_silver(spark, table_path(sf_dir, "bronze_events"), silver_path)
    return incremental.recover_dead_letters(
        spark, table_path(sf_dir, "station_messages"), silver_path, dead_letter_path
    )


def gold_incremental_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the topic's new events into gold and return gold with each station's change type."""
    silver_path, gold_path = new_paths(spark, "silver", "gold")
    incremental.seed_gold(
        spark, table_path(sf_dir, "bronze_events"), silver_path, gold_path
    )
    return incremental.upsert_gold(
        spark, table_path(sf_dir, "station_messages"), silver_path, gold_path
    )
