"""Recover station events from messages that ingestion rejects only because of their formatting."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import json_objects as json
from headway.functions.columns import all_of, full_match, eval_once, eval_each_once
from headway.operators.merging import join_null_safe
from headway.operators.station_events import with_event_time
from headway.schemas import MESSAGE_KEY, STATION_EVENT, STATION_EVENT_KEY

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\n\r]*+\[(.*)\][ \t\n\r]*+\z"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Parse each message leniently and add its four event fields, all null if the event is still incomplete.

    An array containing a single object is unwrapped, a missing key falls back to its last ASCII case-insensitive
    match, and the delay may be any number with an exact integer value or a string of digits.
    """
    unwrapped = F.regexp_replace(
        F.try_validate_utf8(F.col("value").cast("string")), _JSON_ARRAY_PATTERN, "$1"
    )
    payloads = messages.select(F.struct("*").alias("message"), unwrapped.alias("value"))
    members = json.parse_json_body(payloads, exact_numbers=True).select(
        "message", eval_once(json.get_json_entries()).alias("members")
    )
    tokens = members.select(
        "message",
        eval_each_once({name: _get_field_token(name) for name in STATION_EVENT_KEY}),
    )
    parsers = {
        "station": json.text_value,
        "delay_minutes": _parse_delay_minutes,
        "timestamp": json.number_value,
    }
    parsed = tokens.select(
        "message.*",
        eval_each_once({name: parse(F.col(name)) for name, parse in parsers.items()}),
    )
    is_complete = all_of(F.col(name).isNotNull() for name in parsers)
    return with_event_time(
        parsed.withColumns({name: F.when(is_complete, F.col(name)) for name in parsers})
    )


def classify_recovery_outcomes(repaired: DataFrame, new_events: DataFrame) -> DataFrame:
    """Assign a recovery outcome to each ``repaired`` message, given the ``new_events`` among them.

    The first message for a new event is ``recovered`` and later duplicates are marked ``copy``. Messages for
    any other event are ``known``, and messages without an event are ``unrepairable``.
    """
    keys = list(STATION_EVENT_KEY)
    arrival_order = F.struct("broker_time", *MESSAGE_KEY)
    first_arrivals = (
        repaired.groupBy(*keys)
        .agg(F.min(arrival_order).alias("first"))
        .join(new_events, keys, "left_semi")
    )
    outcome = (
        F.when(F.col("station").isNull(), "unrepairable")
        .when(F.col("first").isNull(), "known")
        .when(F.col("first") == arrival_order, "recovered")
        .otherwise("copy")
    )
    joined = join_null_safe(repaired, first_arrivals, keys, "left")
    return joined.select(*MESSAGE_KEY, outcome.alias("outcome"), *STATION_EVENT.names)


def _get_field_token(name: str) -> Column:
    exact = F.filter("members", lambda member: member["name"] == name)
    case_insensitive = F.filter(
        "members",
        lambda member: F.translate(member["name"], ascii_uppercase, ascii_lowercase)
        == name,
    )
    return F.try_element_at(F.concat(case_insensitive, exact), F.lit(-1))["token"]


def _parse_delay_minutes(token: Column) -> Column:
    text = json.parse_json_string(token)
    return F.when(
        text.isNull() | full_match(text, "-?[0-9]+"), json.parse_json_long(token)
    ).try_cast("int")
