"""Feed pipeline queries: snapshots, normalized events, hourly route features and their warehouse table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.jobs import feeds, incremental, warehouse
from headway.operators.feature_lines import LINE_KEY, parse_lines
from headway.operators.merging import join_null_safe
from headway.schemas import ROUTE_FEATURES, ROUTE_KEY
from headway.sources.tables import read_table, table_path
from headway.sources.warehouse import FolderWarehouse
from headway.sources.workspace import new_paths


def decode_feed_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per entity in the decodable binary snapshots, with all its stop updates."""
    output_paths = new_paths(spark, "decoded", "rejects")
    decoded = feeds.archive_snapshots(
        spark, table_path(sf_dir, "feed_snapshots"), *output_paths
    )
    return decoded.select(
        "snapshot_id", F.posexplode("entity").alias("position", "entity")
    ).select(
        "snapshot_id",
        (F.col("position") + 1).alias("entity_no"),
        F.col("entity.id").alias("entity_id"),
        F.col("entity.trip_update").isNotNull().alias("has_trip_update"),
        F.col("entity.alert").isNotNull().alias("has_alert"),
        "entity.trip_update.trip.*",
        F.col("entity.trip_update.stop_time_update.stop_id").alias("stop_ids"),
        F.col("entity.trip_update.stop_time_update.arrival.delay").alias(
            "arrival_delays"
        ),
        "entity.alert.*",
    )


def normalize_decoded_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill trip and alert events from the decoded snapshot archive and return the added events."""
    return feeds.backfill_events(
        spark, table_path(sf_dir, "decoded_snapshots"), *new_paths(spark, "events")
    )


def snapshot_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the entities added, changed or removed in each poll, without their payloads."""
    changes = feeds.build_change_feed(
        spark, table_path(sf_dir, "decoded_snapshots"), *new_paths(spark, "changes")
    )
    return changes.drop("trip_update", "alert")


def validate_event_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each feed message against the event schema and list any invalid fields."""
    output_paths = new_paths(spark, "events", "rejects")
    return feeds.sort_out_messages(
        spark, table_path(sf_dir, "feed_messages"), *output_paths
    )


def route_hourly_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold route features: delays, trip updates and network alerts per date, hour and route."""
    return feeds.build_route_features(
        spark, table_path(sf_dir, "feed_events"), *new_paths(spark, "features")
    )


def route_features_late_restate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restate the gold route features with late events from the feed topic, flagging the replaced dates."""
    events_path = table_path(sf_dir, "feed_events")
    messages_path = table_path(sf_dir, "feed_messages")
    late_events_path, features_path = new_paths(spark, "late_events", "features")
    feeds.build_route_features(spark, events_path, features_path)
    return incremental.restate_route_features(
        spark, messages_path, events_path, late_events_path, features_path
    )


def validate_route_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the hourly route feature rows that violate each rule on keys and measures."""
    report = feeds.validate_route_features(spark, table_path(sf_dir, "route_hours"))
    return report.select("rule", "checked_rows", "unexpected_rows", "success")


def feature_csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line of the exported feature CSV files into typed values, flagging malformed lines."""
    return parse_lines(read_table(spark, sf_dir, "feature_csv")).select(
        *LINE_KEY, "good", *ROUTE_FEATURES.names
    )


def warehouse_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the gold route features unchanged to a new warehouse table and return the table."""
    destination = FolderWarehouse(*new_paths(spark, "warehouse"))
    warehouse.append_gold(spark, table_path(sf_dir, "route_hours"), destination)
    return destination.read(spark, warehouse.FEATURE_TABLE)


def warehouse_typed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a new warehouse table of gold route features conformed to its schema, with missing measures set to 0."""
    destination = FolderWarehouse(*new_paths(spark, "warehouse"))
    warehouse.load_route_features(spark, table_path(sf_dir, "route_hours"), destination)
    return destination.read(spark, warehouse.FEATURE_TABLE)


def snapshots_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process binary snapshots into events and gold route features, then load and return a new warehouse table."""
    events_path, rejects_path, features_path, warehouse_path = new_paths(
        spark, "events", "rejects", "features", "warehouse"
    )
    warehouse.load_snapshots(
        spark,
        table_path(sf_dir, "feed_snapshots"),
        events_path,
        rejects_path,
        features_path,
        warehouse_path,
    )
    return FolderWarehouse(warehouse_path).read(spark, warehouse.FEATURE_TABLE)


def warehouse_feature_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert CSV restatements into the warehouse table and return it with each row's ``change`` type."""
    warehouse_path, bad_lines_path = new_paths(spark, "warehouse", "bad_lines")
    warehouse.load_route_features(
        spark, table_path(sf_dir, "route_hours"), warehouse_path
    )
    changes = warehouse.upsert_route_features(
        spark, table_path(sf_dir, "feature_csv"), warehouse_path, bad_lines_path
    )
    features = FolderWarehouse(warehouse_path).read(spark, warehouse.FEATURE_TABLE)
    return join_null_safe(features, changes, ROUTE_KEY, "left").fillna(
        "unchanged", ["change"]
    )
