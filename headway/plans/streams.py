"""Streaming jobs, each run from a new checkpoint until all available input has been processed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.jobs.station_training import store_daily_models
from headway.schemas import FEED_EVENT, OUTGOING_MESSAGE
from headway.sources.layers import read_layer
from headway.sources.tables import table_path
from headway.sources.workspace import new_paths
from headway.streaming import feeds, predictions, stations
from headway.streaming.running import CATCH_UP_TRIGGER


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the station topic into the bronze table, with one row per valid message."""
    outputs = new_paths(spark, "bronze", "checkpoint")
    return stations.ingest_bronze(
        spark, table_path(sf_dir, "station_messages"), *outputs, CATCH_UP_TRIGGER
    )


def stream_silver_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the station topic directly into the silver table, deduplicating retried messages."""
    outputs = new_paths(spark, "silver", "checkpoint")
    return stations.feed_silver(
        spark, table_path(sf_dir, "station_messages"), *outputs, CATCH_UP_TRIGGER
    )


def stream_station_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the gold station metrics incrementally from bronze, instead of rebuilding them hourly."""
    outputs = new_paths(spark, "silver", "gold", "checkpoint")
    return stations.maintain_gold(
        spark, table_path(sf_dir, "bronze_events"), *outputs, CATCH_UP_TRIGGER
    )


def stream_station_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute station metrics for the live delay board over one-hour windows that slide every 15 minutes."""
    outputs = new_paths(spark, "board", "untimely", "checkpoint")
    return stations.maintain_delay_board(
        spark, table_path(sf_dir, "station_messages"), *outputs, CATCH_UP_TRIGGER
    )


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute data quality metrics for the station topic by arrival hour."""
    outputs = new_paths(spark, "report", "checkpoint")
    return stations.monitor_quality(
        spark, table_path(sf_dir, "station_messages"), *outputs, CATCH_UP_TRIGGER
    )


def stream_delay_alarms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alarm for each live event whose delay exceeds its station's historical 99th percentile."""
    inputs = table_path(sf_dir, "station_messages"), table_path(sf_dir, "bronze_events")
    return stations.raise_alarms(
        spark, *inputs, *new_paths(spark, "alarms", "checkpoint"), CATCH_UP_TRIGGER
    )


def feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the binary snapshots and return the key and parsed fields of each published message."""
    topic, rejects, checkpoint = new_paths(spark, "topic", "rejects", "checkpoint")
    feeds.ingest_snapshots(
        spark,
        table_path(sf_dir, "feed_snapshots"),
        topic,
        rejects,
        checkpoint,
        CATCH_UP_TRIGGER,
    )
    event = F.from_json(F.col("value").cast("string"), FEED_EVENT)
    return read_layer(spark, topic, OUTGOING_MESSAGE).select(
        "msg_key", F.inline(F.array(event))
    )


def stream_feed_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land every valid event from the feed topic in the lake, with its partition and offset."""
    outputs = new_paths(spark, "events", "quarantine", "checkpoint")
    return feeds.land_events(
        spark, table_path(sf_dir, "feed_messages"), *outputs, CATCH_UP_TRIGGER
    )


def stream_route_hourly_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the hourly route features incrementally from the feed topic."""
    outputs = new_paths(spark, "features", "checkpoint")
    return feeds.maintain_route_features(
        spark, table_path(sf_dir, "feed_messages"), *outputs, CATCH_UP_TRIGGER
    )


def stream_trip_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each trip's latest stop and delay, even when messages arrive out of order."""
    outputs = new_paths(spark, "status", "checkpoint")
    return feeds.maintain_trip_status(
        spark, table_path(sf_dir, "feed_messages"), *outputs, CATCH_UP_TRIGGER
    )


def stream_alert_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize repeated observations of each service alert into episodes with start and end times."""
    outputs = new_paths(spark, "episodes", "checkpoint")
    return feeds.track_alert_episodes(
        spark, table_path(sf_dir, "feed_events"), *outputs, CATCH_UP_TRIGGER
    )


def stream_delay_alert_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each update for a severely delayed trip with the delay alert count of the preceding ten minutes."""
    outputs = new_paths(spark, "context", "checkpoint")
    return feeds.match_delays_with_alerts(
        spark, table_path(sf_dir, "feed_events"), *outputs, CATCH_UP_TRIGGER
    )


def stream_predict_daily_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each request with the daily model that was current at request time."""
    models_path, output_path, checkpoint = new_paths(
        spark, "models", "predictions", "checkpoint"
    )
    history_paths = table_path(sf_dir, "bronze_events"), table_path(
        sf_dir, "station_messages"
    )
    store_daily_models(spark, *history_paths, models_path, through=dt.date.max)
    requests_path = table_path(sf_dir, "prediction_requests")
    return predictions.serve_predictions(
        spark, requests_path, models_path, output_path, checkpoint, CATCH_UP_TRIGGER
    )
