"""Reports on the health of the station topic and the real-time feeds."""

from pyspark.sql import DataFrame, SparkSession

from headway.operators import feed_audits, topic_audits
from headway.sources.tables import read_table, read_topic


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the topic with bronze by event date to reveal duplicates, replays and events not yet ingested."""
    bronze = read_table(spark, sf_dir, "bronze_events")
    messages = read_topic(spark, sf_dir, "station_messages")
    return topic_audits.reconcile(bronze, messages)


def station_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the keys and value types that producers send, and when each was first and last seen."""
    return topic_audits.detect_schema_drift(
        read_topic(spark, sf_dir, "station_messages")
    )


def ingest_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the ingestion lag distribution of station events by arrival date."""
    return topic_audits.compute_lag_distribution(
        read_topic(spark, sf_dir, "station_messages")
    )


def topic_partition_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report load skew, idle time, missing offsets and rejected messages per station topic partition."""
    return topic_audits.compute_partition_health(
        read_topic(spark, sf_dir, "station_messages")
    )


def feed_snapshot_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each fetched snapshot as unknown, undecodable, stale, empty or valid."""
    return feed_audits.audit_snapshots(read_table(spark, sf_dir, "feed_snapshots"))


def feed_poll_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in feed polling, which bias the hourly counts."""
    return feed_audits.find_poll_gaps(read_table(spark, sf_dir, "feed_snapshots"))


def feed_event_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each normalized event field, by event type."""
    return feed_audits.profile_columns(
        read_table(spark, sf_dir, "feed_events"), "event_type"
    )
