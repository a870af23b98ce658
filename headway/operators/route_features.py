"""Hourly route features: delays and update counts per route, plus the network-wide alert count.

Alerts have no route, so ``alerts_count`` is repeated for every route in an hour and must not be summed
across routes. An hour with alerts but no trip updates has one row with a null route.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import is_finite
from headway.functions.times import (
    timestamp_at_hour,
    hour_start,
    parse_date,
    parse_hour,
    utc_date,
    utc_hour,
)
from headway.operators.feed_events import (
    filter_service_alerts,
    filter_trip_updates,
    with_fetch_time,
)
from headway.schemas import (
    DOUBLE,
    ROUTE_FEATURES,
    ROUTE_KEY,
    SERVICE_ALERT,
    TRIP_UPDATE,
)
from headway.sources.workspace import spool

TOTALS_KEY = ("hour", "event_type", "route_id")

# Labels for the six-hour periods of a day, starting at midnight.
DAY_PARTS = ["night", "morning", "afternoon", "evening"]


def compute_hourly_totals(events: DataFrame) -> DataFrame:
    """Compute the sum, count and maximum of delays, and the event count, per UTC hour, event type and route."""
    route = F.when(F.col("event_type") == TRIP_UPDATE, F.col("route_id"))
    return (
        with_fetch_time(
            events.filter(F.col("event_type").isin(TRIP_UPDATE, SERVICE_ALERT))
        )
        .groupBy(
            hour_start("fetched_at").alias("hour"),
            "event_type",
            route.alias("route_id"),
        )
        .agg(
            F.sum(F.col("delay_seconds").cast("double")).alias("total_delay"),
            F.count("delay_seconds").alias("delays"),
            F.count("*").alias("events"),
            F.max("delay_seconds").alias("max_delay"),
        )
    )


def sum_hourly_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `compute_hourly_totals` into one row per key."""
    sums = (F.sum(name).alias(name) for name in ("total_delay", "delays", "events"))
    return totals.groupBy(*TOTALS_KEY).agg(*sums, F.max("max_delay").alias("max_delay"))


def features_from_totals(totals: DataFrame) -> DataFrame:
    """Convert the output of `compute_hourly_totals` into feature rows.

    Uses left and anti joins because Spark can neither broadcast nor split a full outer join,
    which would put all routes for an hour in a single task.
    """
    routes = filter_trip_updates(totals)
    alerts = filter_service_alerts(totals).select(
        "hour", F.col("events").alias("alerts")
    )
    alerts_only = alerts.join(routes.select("hour").distinct(), "hour", "left_anti")
    joined = routes.join(alerts, "hour", "left").unionByName(
        alerts_only, allowMissingColumns=True
    )
    return joined.select(
        utc_date("hour").cast("string").alias("event_date"),
        F.lpad(utc_hour("hour").cast("string"), 2, "0").alias("event_hour"),
        "route_id",
        F.try_divide("total_delay", "delays").alias("avg_delay_seconds"),
        F.col("max_delay").cast("double").alias("max_delay_seconds"),
        F.zeroifnull("events").alias("tu_events"),
        F.zeroifnull("alerts").alias("alerts_count"),
    )


def build_hourly_features(events: DataFrame) -> DataFrame:
    """Build hourly features from ``events`` with a valid fetch time. An entity counts once per poll.

    The totals are used three times, so they are materialized to scan the events only once.
    """
    return features_from_totals(spool(compute_hourly_totals(events)))


def with_time_context(features: DataFrame) -> DataFrame:
    """Add ``day_part`` and the route's mean delay in the previous hour.

    Rows with a null route or an invalid date or hour are dropped.
    """
    date = parse_date(F.col("event_date"))
    hour = parse_hour(F.col("event_hour"))
    keyed = features.withColumn("hour_start", timestamp_at_hour(date, hour)).dropna(
        subset=["route_id", "hour_start"]
    )
    lagged = (
        keyed.filter(is_finite("avg_delay_seconds"))
        .groupBy("route_id", timestamp_at_hour(date, hour + 1).alias("hour_start"))
        .agg(F.avg("avg_delay_seconds").alias("previous_delay"))
    )
    day_part = F.get(F.lit(DAY_PARTS), (hour / 6).cast("int")).alias("day_part")
    return keyed.join(lagged, ["route_id", "hour_start"], "left").select(
        *features.columns, day_part, "previous_delay"
    )


def conform_to_warehouse_schema(
    features: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Select and cast the seven warehouse columns, then append ``passthrough_cols``.

    Missing, null or NaN measures become 0.
    """
    input_cols = {name.lower() for name in features.columns}
    columns = []
    for field in ROUTE_FEATURES:
        value = (
            F.col(field.name)
            if field.name in input_cols
            else F.lit(None).cast(field.dataType)
        )
        if field.name not in ROUTE_KEY:
            value = F.when(value.isNull() | F.isnan(value.cast(DOUBLE)), 0).otherwise(
                value.cast(field.dataType)
            )
        columns.append(value.cast(field.dataType).alias(field.name))
    return features.select(*columns, *passthrough_cols)
