"""Schema validation for normalized feed events, as JSON messages or typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import json_objects as json
from headway.functions.columns import all_of, failed_checks, eval_once, eval_each_once
from headway.schemas import FEED_EVENT, SERVICE_ALERT, TRIP_UPDATE

REQUIRED_STRING_FIELDS = ("feed_timestamp_utc", "entity_id")
OPTIONAL_STRING_FIELDS = ("trip_id", "route_id", "stop_id", "cause", "effect")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse the ten event fields from each message and add ``violations``, the names of the invalid fields.

    A value that is not a JSON object has the single violation ``message``. Timestamp format is not validated.
    """
    fields = {
        name: json.parse_json_string(json.get_json_field(name))
        for name in ("event_type", *REQUIRED_STRING_FIELDS, *OPTIONAL_STRING_FIELDS)
    }
    fields["delay_seconds"] = json.parse_json_long(json.get_json_field("delay_seconds"))
    checks = {
        **_required_checks(),
        **{
            name: json.get_json_field(name).isNull() | F.col(name).isNotNull()
            for name in (*OPTIONAL_STRING_FIELDS, "delay_seconds")
        },
        "raw": json.is_object(json.get_json_field("raw")),
    }
    violations = F.when(F.col("body").isNull(), F.lit(["message"])).otherwise(
        failed_checks(checks)
    )
    return (
        json.parse_json_body(messages, FEED_EVENT.names, exact_numbers=True)
        .select("*", eval_each_once(fields))
        .select(
            "*",
            eval_once(violations).alias("violations"),
            json.text_value(json.get_json_field("raw")).alias("raw"),
        )
        .drop("body")
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``violations`` to events whose columns already have the expected types."""
    checks = {**_required_checks(), "raw": F.json_object_keys("raw").isNotNull()}
    return events.withColumn("violations", eval_once(failed_checks(checks)))


def has_required_fields() -> Column:
    """Return a predicate for valid typed events, assuming ``raw`` is a JSON object."""
    return all_of(_required_checks().values()).eqNullSafe(True)


def _required_checks() -> dict[str, Column]:
    is_known_type = F.col("event_type").isin(TRIP_UPDATE, SERVICE_ALERT)
    return {
        "event_type": is_known_type,
        **{name: F.col(name).isNotNull() for name in REQUIRED_STRING_FIELDS},
    }


def select_valid_rows(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by the event fields from rows without violations."""
    return validated.filter(F.size("violations") == 0).select(
        *passthrough_cols, *FEED_EVENT.names
    )


def select_rejected_rows(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` from invalid rows, with their violations listed in ``reason``."""
    reason = F.array_join("violations", ", ").alias("reason")
    return validated.filter(F.size("violations") > 0).select(*passthrough_cols, reason)


def extract_valid_events(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract the event from each valid message, keeping the message columns in ``passthrough_cols``."""
    return select_valid_rows(validate_messages(messages), *passthrough_cols)
