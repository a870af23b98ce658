"""Station topic audits: schema drift, ingestion lag, data quality and reconciliation with bronze."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import json_objects as json
from headway.functions.times import DAY, HOUR, MICROS_PER_SECOND, MINUTE, utc_date
from headway.operators import station_events
from headway.schemas import STATION_EVENT_KEY

# Expected JSON type of each field in a station message.
EXPECTED_TYPES = {"station": "string", "delay_minutes": "number", "timestamp": "number"}

# Lag bucket labels and their inclusive upper bounds in seconds.
LAG_BUCKETS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# A live board accepts event times from one hour before to five minutes after the broker time.
MAX_LAG_SECONDS = HOUR
MAX_LEAD_SECONDS = 5 * MINUTE


def lag_micros() -> Column:
    """Return the lag from a message's ``event_time`` to its ``broker_time``, in microseconds."""
    return F.unix_micros("broker_time") - F.unix_micros("event_time")


def is_timely() -> Column:
    """Check whether a message's ``event_time`` is close enough to its ``broker_time`` for a live board."""
    return (
        lag_micros()
        .between(
            -MAX_LEAD_SECONDS * MICROS_PER_SECOND, MAX_LAG_SECONDS * MICROS_PER_SECOND
        )
        .eqNullSafe(True)
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type with its count, first and last occurrence, and whether it is expected."""
    expected_types = F.create_map(
        *(F.lit(part) for entry in EXPECTED_TYPES.items() for part in entry)
    )
    return (
        json.parse_json_body(messages)
        .select("broker_time", F.inline(json.get_json_entries()))
        .groupBy(
            F.col("name").alias("field_name"),
            json.json_type(F.col("token")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn(
            "expected",
            F.try_element_at(expected_types, "field_name").eqNullSafe(
                F.col("json_type")
            ),
        )
    )


def compute_lag_distribution(messages: DataFrame) -> DataFrame:
    """Compute the count and ``share`` of accepted messages in each lag ``band``, per arrival date."""
    lag_bucket = F.when(F.col("event_time").isNull(), "undated").when(
        lag_micros() < 0, "early"
    )
    for label, max_seconds in LAG_BUCKETS.items():
        lag_bucket = lag_bucket.when(
            lag_micros() <= max_seconds * MICROS_PER_SECOND, label
        )
    return (
        station_events.extract_accepted_events(messages, "broker_time")
        .groupBy(
            utc_date("broker_time").alias("arrival_date"),
            lag_bucket.otherwise("later").alias("band"),
        )
        .agg(F.count("*").alias("messages"))
        .withColumn(
            "share",
            F.col("messages")
            / F.sum("messages").over(Window.partitionBy("arrival_date")),
        )
    )


def reconcile(bronze: DataFrame, messages: DataFrame) -> DataFrame:
    """Count bronze and topic rows per event date, and the distinct events found in both sources or only one.

    For events present in the topic, the topic's event time takes precedence over the one stored in bronze.
    """
    event_time = F.max(F.struct(~F.col("landed"), "event_time"))["event_time"]
    topic_events = station_events.extract_accepted_events(messages)
    in_bronze = F.col("bronze") > 0
    in_topic = F.col("topic") > 0
    return (
        bronze.withColumn("landed", F.lit(True))
        .unionByName(topic_events.withColumn("landed", F.lit(False)))
        .groupBy(*STATION_EVENT_KEY)
        .agg(
            F.count_if("landed").alias("bronze"),
            F.count_if(~F.col("landed")).alias("topic"),
            event_time.alias("time"),
        )
        .groupBy(utc_date("time").alias("event_date"))
        .agg(
            F.sum("bronze").alias("bronze_rows"),
            F.sum("topic").alias("topic_rows"),
            F.count_if(in_bronze & in_topic).alias("in_both"),
            F.count_if(~in_topic).alias("bronze_only"),
            F.count_if(~in_bronze).alias("topic_only"),
        )
    )


def compute_hourly_quality(messages: DataFrame) -> DataFrame:
    """Count total, rejected, out-of-range and undated messages per arrival hour. Also supports streaming input."""
    is_accepted = station_events.rejection_reason().isNull()
    return (
        station_events.with_event_time(station_events.parse_messages(messages))
        .groupBy(F.window("broker_time", "1 hour"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_accepted).alias("rejected"),
            F.count_if(is_accepted & ~station_events.has_plausible_delay()).alias(
                "out_of_range"
            ),
            F.count_if(is_accepted & F.col("event_time").isNull()).alias("undated"),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            "*",
            (F.col("out_of_range") == 0).alias("success"),
        )
        .drop("window")
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute each topic partition's share of messages, missing offset count and rejected message count.

    ``idle_seconds`` is the time between the partition's latest message and the topic's latest message.
    """
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    latest_micros = F.max(F.unix_micros("broker_time"))
    return (
        station_events.parse_messages(messages)
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("messages"),
            F.count(station_events.rejection_reason()).alias("rejected"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset + 1 - F.count("*")).alias("missing_offsets"),
            latest_micros.alias("newest"),
        )
        .withColumn("share", F.col("messages") / messages.agg(F.count("*")).scalar())
        .withColumn(
            "idle_seconds",
            (messages.agg(latest_micros).scalar() - F.col("newest"))
            / MICROS_PER_SECOND,
        )
        .drop("newest")
    )
