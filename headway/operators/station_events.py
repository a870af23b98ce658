"""Station pipeline: JSON messages to bronze events, deduplicated silver events and gold metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import json_objects as json
from headway.functions.columns import is_finite, eval_each_once
from headway.functions.times import from_epoch
from headway.schemas import (
    MAX_DELAY_MINUTES,
    MIN_DELAY_MINUTES,
    STATION_EVENT,
    STATION_EVENT_KEY,
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the three event fields, each null if it is missing or has the wrong type."""
    parsers = {
        "station": json.text_value,
        "delay_minutes": json.int_value,
        "timestamp": json.number_value,
    }
    fields = eval_each_once(
        {name: parse(json.get_json_field(name)) for name, parse in parsers.items()}
    )
    is_object = F.col("body").isNotNull().alias("is_object")
    return json.parse_json_body(messages, parsers).select(
        *messages.columns, is_object, fields
    )


def drop_incomplete(parsed: DataFrame) -> DataFrame:
    """Drop parsed messages with a null in any of the three event fields."""
    return parsed.dropna(subset=list(STATION_EVENT_KEY))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``: ``timestamp`` in whole seconds, or null if out of range (e.g. from a faulty clock)."""
    return events.withColumn("event_time", from_epoch(F.col("timestamp")))


def extract_accepted_events(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return a bronze row for each valid message, keeping the message columns in ``passthrough_cols``."""
    return with_event_time(drop_incomplete(parse_messages(messages))).select(
        *STATION_EVENT.names, *passthrough_cols
    )


def rejection_reason() -> Column:
    """Return the first validation failure for a parsed message, or null if it is accepted."""
    reason = F.when(~F.col("is_object"), "message")
    for name in STATION_EVENT_KEY:
        reason = reason.when(F.col(name).isNull(), name)
    return reason


def extract_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the original messages that `extract_accepted_events` drops, each with its rejection ``reason``."""
    validated = parse_messages(messages).select(
        *messages.columns, rejection_reason().alias("reason")
    )
    return validated.filter(F.col("reason").isNotNull())


def to_messages(events: DataFrame) -> DataFrame:
    """Serialize each event as an unkeyed JSON message that round-trips exactly through `extract_accepted_events`."""
    payload = F.to_json(F.struct(*STATION_EVENT_KEY), {"ignoreNullFields": "false"})
    # JSON cannot represent infinity and Spark writes it as a string, so use a number that overflows to infinity.
    overflow_payload = F.regexp_replace(payload, r'"(-?)Infinity"\}$', "$11e999}")
    value = F.when(is_finite("timestamp"), payload).otherwise(overflow_payload)
    return events.select(
        F.lit(None).cast("string").alias("msg_key"), value.cast("binary").alias("value")
    )


def deduplicate_events(bronze: DataFrame) -> DataFrame:
    """Deduplicate ``bronze`` to produce silver events. Events have no ID, so all columns are compared."""
    return bronze.distinct()


def drop_null_event_time(events: DataFrame) -> DataFrame:
    """Drop events with a null ``event_time``."""
    return events.filter(F.col("event_time").isNotNull())


def has_plausible_delay() -> Column:
    """Return whether an event's delay is within the range allowed by the data quality rule."""
    return F.col("delay_minutes").between(MIN_DELAY_MINUTES, MAX_DELAY_MINUTES)


def compute_station_metrics(silver: DataFrame) -> DataFrame:
    """Compute the gold metrics: mean delay and event count per station."""
    return silver.groupBy("station").agg(
        F.avg("delay_minutes").alias("avg_delay"), F.count("*").alias("num_events")
    )


def count_rows_per_station(gold: DataFrame) -> DataFrame:
    """Return the ``row_count`` per station in a gold table. A count above 1 indicates a duplicate load."""
    return gold.groupBy("station").agg(F.count("*").alias("row_count"))


def compute_station_totals(events: DataFrame) -> DataFrame:
    """Compute per-station partial aggregates of ``events`` for incremental updates to the gold metrics."""
    return events.groupBy("station").agg(
        F.sum("delay_minutes").alias("total_delay"),
        F.count("*").alias("events"),
        F.max("event_time").alias("last_event_time"),
    )


def sum_station_totals(totals: DataFrame, *more: Column) -> DataFrame:
    """Merge `compute_station_totals` results into one row per station, adding any aggregates in ``more``."""
    sums = (F.sum(name).alias(name) for name in ("total_delay", "events"))
    return totals.groupBy("station").agg(
        *sums, F.max("last_event_time").alias("last_event_time"), *more
    )


def metrics_from_totals(totals: DataFrame, *more: Column | str) -> DataFrame:
    """Derive gold metrics from one row of totals per station. Totals are exact, so the mean matches a full rebuild."""
    avg_delay = (F.col("total_delay") / F.col("events")).alias("avg_delay")
    return totals.select(
        "station", avg_delay, F.col("events").alias("num_events"), *more
    )
