"""Normalize decoded snapshots into feed events and filter them for analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import eval_once
from headway.functions.times import format_instant, parse_instant
from headway.schemas import (
    ALERTS_FEED,
    FEED_EVENT,
    SERVICE_ALERT,
    TRIP_UPDATE,
    TRIPS_FEED,
)

TRIP_FIELDS = ("trip_id", "route_id", "stop_id", "delay_seconds")
ALERT_FIELDS = ("cause", "effect")

_KEEP_NULLS = {"ignoreNullFields": "false"}


def matches_feed_type(entity: Column) -> Column:
    """Return whether ``entity`` has the type expected for its row's ``feed``."""
    feed = F.col("feed")
    is_trip = (feed == TRIPS_FEED) & entity["trip_update"].isNotNull()
    return is_trip | ((feed == ALERTS_FEED) & entity["alert"].isNotNull())


def with_feed_timestamp(snapshots: DataFrame) -> DataFrame:
    """Add ``feed_timestamp_utc``, the text that every event of a poll carries."""
    return snapshots.withColumn("feed_timestamp_utc", format_instant("fetched_at"))


def with_raw_payload(events: DataFrame) -> DataFrame:
    """Set ``raw`` to a JSON object of the event's type-specific fields, including nulls."""
    trip_json, alert_json = (
        F.to_json(F.struct(*fields), _KEEP_NULLS)
        for fields in (TRIP_FIELDS, ALERT_FIELDS)
    )
    return events.withColumn(
        "raw",
        F.when(F.col("event_type") == TRIP_UPDATE, trip_json).otherwise(alert_json),
    )


def normalize(decoded: DataFrame, keep_zero_delay: bool = False) -> DataFrame:
    """Return one event, with its ``snapshot_id``, per entity that matches its feed type.

    Both event types are processed in a single pass. Trip updates use only their first stop. A zero delay
    becomes null, which excludes on-time trips from mean delays, unless ``keep_zero_delay`` is set.
    """
    entity = F.col("entity")
    is_trip = F.col("feed") == TRIPS_FEED
    trip = entity["trip_update"]["trip"]
    first_stop = F.get(entity["trip_update"]["stop_time_update"], 0)
    delay = first_stop["arrival"]["delay"].cast("long")
    trip_fields = {
        "trip_id": F.nullif(trip["trip_id"], F.lit("")),
        "route_id": F.nullif(trip["route_id"], F.lit("")),
        "stop_id": F.nullif(first_stop["stop_id"], F.lit("")),
        "delay_seconds": delay if keep_zero_delay else F.nullifzero(delay),
    }
    events = (
        with_feed_timestamp(decoded.filter(F.col("feed").isin(TRIPS_FEED, ALERTS_FEED)))
        .select(
            "snapshot_id",
            "feed",
            "feed_timestamp_utc",
            F.explode("entity").alias("entity"),
        )
        .filter(matches_feed_type(entity))
        .select(
            "snapshot_id",
            F.when(is_trip, TRIP_UPDATE).otherwise(SERVICE_ALERT).alias("event_type"),
            "feed_timestamp_utc",
            F.coalesce(entity["id"], F.lit("")).alias("entity_id"),
            *(
                F.when(is_trip, value).alias(name)
                for name, value in trip_fields.items()
            ),
            *(
                F.when(~is_trip, entity["alert"][name].cast("string")).alias(name)
                for name in ALERT_FIELDS
            ),
        )
    )
    return with_raw_payload(events)


def to_messages(events: DataFrame) -> DataFrame:
    """Serialize each valid event as a ten-field JSON message, keyed by entity, with ``raw`` as a nested object."""
    flat_json = F.to_json(
        F.struct(*(name for name in FEED_EVENT.names if name != "raw")), _KEEP_NULLS
    )
    payload = F.concat(
        F.rtrim(flat_json, F.lit("}")), F.lit(',"raw":'), "raw", F.lit("}")
    )
    return events.select(
        F.col("entity_id").alias("msg_key"), payload.cast("binary").alias("value")
    )


def with_fetch_time(events: DataFrame) -> DataFrame:
    """The events whose ``feed_timestamp_utc`` names a real time, which is added as ``fetched_at``."""
    parsed = events.withColumn(
        "fetched_at", eval_once(parse_instant(F.col("feed_timestamp_utc")))
    )
    return parsed.filter(F.col("fetched_at").isNotNull())


def filter_trip_updates(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return the trip updates in ``events`` that have no nulls in ``required_cols``."""
    updates = events.filter(F.col("event_type") == TRIP_UPDATE)
    for name in required_cols:
        updates = updates.filter(F.col(name).isNotNull())
    return updates


def filter_service_alerts(events: DataFrame) -> DataFrame:
    """Return the service alerts in ``events``."""
    return events.filter(F.col("event_type") == SERVICE_ALERT)
