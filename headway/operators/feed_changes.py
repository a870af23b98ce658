"""Change data capture: diff full feed snapshots into a log of added, changed and removed entities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.times import hour_start
from headway.operators.feed_events import matches_feed_type
from headway.schemas import ALERTS_FEED, TRIPS_FEED


def polls(decoded: DataFrame) -> DataFrame:
    """Return the latest ``snapshot_id`` per feed and fetch time, with the ``previous`` and ``next`` poll times.

    Polls are partitioned by hour, so the feed-wide window processes only one row per hour.
    """
    valid_snapshots = decoded.filter(
        F.col("feed").isin(TRIPS_FEED, ALERTS_FEED) & F.col("entity").isNotNull()
    )
    latest_snapshots = valid_snapshots.groupBy("feed", "fetched_at").agg(
        F.max("snapshot_id").alias("snapshot_id")
    )
    polls_with_hour = latest_snapshots.withColumn("hour", hour_start("fetched_at"))
    hour_window = Window.partitionBy("feed", "hour").orderBy("fetched_at")
    feed_window = Window.partitionBy("feed").orderBy("hour")
    boundary_polls = polls_with_hour.groupBy("feed", "hour").agg(
        F.lag(F.max("fetched_at")).over(feed_window).alias("before"),
        F.lead(F.min("fetched_at")).over(feed_window).alias("after"),
    )
    return polls_with_hour.join(boundary_polls, ["feed", "hour"]).select(
        "snapshot_id",
        F.coalesce(F.lag("fetched_at").over(hour_window), "before").alias("previous"),
        F.coalesce(F.lead("fetched_at").over(hour_window), "after").alias("next"),
    )


def detect_entity_changes(decoded: DataFrame) -> DataFrame:
    """Return one row per entity change between consecutive polls, with the new ``trip_update`` or ``alert``.

    Entities need an ID and a payload matching their feed type. For duplicate IDs in a snapshot, the last is kept.
    Each entity is emitted as the new state of its own poll and the old state of the next, so a single
    aggregation performs all comparisons.
    """
    entity = F.col("entity")
    is_trip = F.col("feed") == TRIPS_FEED
    payload = F.struct(
        F.when(is_trip, entity["trip_update"]).alias("trip_update"),
        F.when(~is_trip, entity["alert"]).alias("alert"),
    )
    state_rows = F.stack(
        F.lit(2),
        F.lit(True),
        "fetched_at",
        "previous",
        F.lit(False),
        "next",
        "fetched_at",
    )
    new = F.col("new")
    old = F.col("old")
    position = F.col("position")
    return (
        decoded.join(polls(decoded), "snapshot_id")
        .select(
            "feed",
            "fetched_at",
            "previous",
            "next",
            F.posexplode("entity").alias("position", "entity"),
        )
        .filter(matches_feed_type(entity) & (entity["id"] != ""))
        .select(
            "feed",
            "position",
            "entity",
            state_rows.alias("is_new", "fetched_at", "previous_fetched_at"),
        )
        .filter(F.col("fetched_at").isNotNull())
        .groupBy(
            "feed", "fetched_at", entity["id"].alias("entity_id"), "previous_fetched_at"
        )
        .agg(
            F.max_by(payload, F.when(F.col("is_new"), position)).alias("new"),
            F.max_by(payload, F.when(~F.col("is_new"), position)).alias("old"),
        )
        .filter(~new.eqNullSafe(old))
        .select(
            "feed",
            "fetched_at",
            "entity_id",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            "previous_fetched_at",
            F.array_size(F.coalesce(new, old)["trip_update"]["stop_time_update"]).alias(
                "stops_ahead"
            ),
            "new.*",
        )
    )
