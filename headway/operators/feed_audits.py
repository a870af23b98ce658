"""Data quality checks for the real-time feeds: snapshot status, outages and event completeness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.times import MICROS_PER_SECOND
from headway.operators.feed_decoding import decode_snapshots
from headway.operators.feed_events import matches_feed_type
from headway.operators.merging import join_summary
from headway.operators.sessions import sessionize
from headway.schemas import ALERTS_FEED, TRIPS_FEED
from headway.sources.workspace import materialize

POLL_INTERVAL_SECONDS = 120


def audit_snapshots(snapshots: DataFrame) -> DataFrame:
    """Report each snapshot's ``status``, entity count, and the number of entities ingestion would ignore.

    A snapshot is stale if its feed served the same bytes at an earlier time. Snapshots are decoded once
    and compared by SHA-256, so their content is never shuffled.
    """
    is_known_feed = F.col("feed").isin(TRIPS_FEED, ALERTS_FEED)
    ignored_entities = F.filter("entity", lambda entity: ~matches_feed_type(entity))
    hashed = snapshots.withColumn("digest", F.unhex(F.sha2("content", 256)))
    summaries = materialize(
        decode_snapshots(hashed, first_stop_only=True).select(
            "snapshot_id",
            "feed",
            "fetched_at",
            "digest",
            F.when(is_known_feed, F.array_size("entity"))
            .cast("long")
            .alias("entities"),
            F.when(is_known_feed, F.array_size(ignored_entities))
            .cast("long")
            .alias("ignored_entities"),
        )
    )
    first_served = summaries.groupBy("feed", "digest").agg(
        F.min("fetched_at").alias("first_served")
    )
    status = (
        F.when(~is_known_feed, "unknown_feed")
        .when(F.col("entities").isNull(), "undecodable")
        .when(F.col("first_served") < F.col("fetched_at"), "stale")
        .when(F.col("entities") == 0, "empty")
        .otherwise("ok")
    )
    return join_summary(summaries, first_served, ["feed", "digest"]).select(
        "snapshot_id", status.alias("status"), "entities", "ignored_entities"
    )


def find_poll_gaps(
    snapshots: DataFrame, max_gap_seconds: int = 2 * POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Find each feed's outages: gaps longer than ``max_gap_seconds`` between consecutive fetches.

    Fetches are sessionized first, so the window processes only one row per session.
    """
    sessions = sessionize(
        snapshots,
        ["feed"],
        F.unix_micros("fetched_at"),
        max_gap_seconds * MICROS_PER_SECOND,
        {},
    )
    return (
        sessions.withColumn(
            "resumed", F.lead("first").over(Window.partitionBy("feed").orderBy("first"))
        )
        .filter(F.col("resumed").isNotNull())
        .select(
            "feed",
            F.timestamp_micros("last").alias("gap_start"),
            F.timestamp_micros("resumed").alias("gap_end"),
            ((F.col("resumed") - F.col("last")) / MICROS_PER_SECOND).alias(
                "gap_seconds"
            ),
        )
    )


def profile_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Profile the other columns as strings per ``group_col``: row, null, empty and exact distinct counts, and max length."""
    value_cols = [name for name in df.columns if name != group_col]
    value, frequency = F.col("value"), F.col("count")
    return (
        df.select(group_col, *(F.col(name).cast("string") for name in value_cols))
        .unpivot(group_col, value_cols, "column_name", "value")
        .groupBy(group_col, "column_name", "value")
        .count()
        .groupBy(group_col, "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", frequency).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
