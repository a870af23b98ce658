"""Test JSON message parsing, validation and serialization against Python's json module.

All messages, including the deliberately corrupted ones, are synthetic test data.
"""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headway import schemas
from headway.operators import (
    event_validation,
    feed_events,
    station_events,
    topic_audits,
)
from headway.plans import layers, steps
from headway.sources.tables import read_table
from headway.sources.workspace import create_small_dataframe
from tests import awkward
from tests.comparing import assert_rows_equal, records

JSON_VALUES = [
    *[
        "null",
        "true",
        "0",
        "-0",
        "5",
        "-3",
        "5.0",
        "5.5",
        "1.2e2",
        "2147483647",
        "2147483648",
        "1761990607.347808",
    ],
    *[
        '""',
        '"5"',
        '" 5"',
        '"NaN"',
        '"{}"',
        '" x "',
        '"TRIP_UPDATE"',
        '"\\u00e9"',
        '"\\" "',
        '"\\\\"',
        '"\\\\u0022 "',
    ],
    *[
        "[]",
        "{}",
        '[1, "a"]',
        '{"a": "b\\" \\\\", "c": {"d": 1}}',
        '{"a": {"b": 1, "b": 2}}',
        "9223372036854775808",
    ],
]
CORRUPTION_FRAGMENTS = [
    '"',
    "\\",
    "}",
    "]",
    ",",
    " x",
    "\t",
    "'",
    "NaN",
    ',{"end":""}]}',
    "0",
    "\n",
]
STATION = {"station": '"Hub"', "delay_minutes": "4", "timestamp": "1.5"}
VALID_FEED_FIELDS = {
    "event_type": '"SERVICE_ALERT"',
    "feed_timestamp_utc": '"soon"',
    "entity_id": '""',
    "raw": '{"k": "v"}',
}


def generate_fuzzed_messages(
    valid_fields: dict[str, str], keys: list[str], count: int = 3_000
) -> list[bytes | None]:
    rng = random.Random(1)
    texts = []
    for _ in range(count):
        fields = [item for item in valid_fields.items() if rng.random() < 0.95]
        fields += [
            (rng.choice(keys), rng.choice(JSON_VALUES)) for _ in range(rng.randrange(4))
        ]
        text = (
            "{"
            + ", ".join(
                f'"{key}":{rng.choice(["", " "])}{value}' for key, value in fields
            )
            + "}"
        )
        pos = rng.choice([rng.randrange(len(text)), len(text)])
        texts.append(
            rng.choice(
                [text] * 5
                + [
                    text[:pos],
                    text[:pos] + rng.choice(CORRUPTION_FRAGMENTS) + text[pos:],
                ]
            )
        )
    return (
        [text.encode() for text in texts]
        + awkward.MALFORMED_MESSAGES
        + [b'{"station": "\xff"}']
    )


def parse_json_object(value: bytes | None) -> dict | None:
    try:
        parsed = json.loads(value.decode(), parse_constant=int)
    except (AttributeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def to_message_dataframe(spark, values):
    return create_small_dataframe(
        spark,
        [awkward.message(*offset_and_value) for offset_and_value in enumerate(values)],
        schemas.MESSAGE,
    )


def test_parsed_station_fields_match_python_reference(spark):
    values = generate_fuzzed_messages(STATION, [*STATION, "Station", "end"])
    for row in records(
        station_events.parse_messages(to_message_dataframe(spark, values))
    ):
        parsed = parse_json_object(row["value"])
        assert row["is_object"] == (parsed is not None), row
        station, delay, timestamp = ((parsed or {}).get(name) for name in STATION)
        is_string_or_null = station is None or isinstance(station, str)
        assert (
            row["station"] if is_string_or_null else json.loads(row["station"])
        ) == station, row
        assert row["delay_minutes"] == (
            delay if type(delay) is int and -(2**31) <= delay < 2**31 else None
        ), row
        assert row["timestamp"] == (
            float(timestamp) if type(timestamp) in (int, float) else None
        ), row


def test_schema_drift_counts_the_last_value_of_each_key(spark):
    values = generate_fuzzed_messages(STATION, [*STATION, "end", " end", "", 'a\\"b'])
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    fields = (
        field for value in values for field in (parse_json_object(value) or {}).items()
    )
    expected = Counter(
        (key, json_types.get(type(value), "null")) for key, value in fields
    )
    drift_df = topic_audits.detect_schema_drift(
        to_message_dataframe(spark, values)
    ).select("field_name", "json_type", "messages")
    assert_rows_equal(drift_df, [(*group, count) for group, count in expected.items()])


def test_reconcile_uses_topic_date_when_bronze_event_time_is_null(spark):
    bronze_df = create_small_dataframe(
        spark,
        [("Hub", 1, 90_000.5, None)] * 2 + [("Hub", 2, 90_000.5, None)],
        schemas.STATION_EVENT,
    )
    messages_df = create_small_dataframe(
        spark, [awkward.make_station_message(0, "Hub", 1, 90_000.5)], schemas.MESSAGE
    )
    assert_rows_equal(
        topic_audits.reconcile(bronze_df, messages_df),
        [(dt.date(1970, 1, 2), 2, 1, 1, 0, 0), (None, 1, 0, 0, 1, 0)],
    )


def parse_integer(value) -> int | None:
    if (
        isinstance(value, str)
        and value.isdigit()
        or type(value) in (int, float)
        and value == int(value)
    ):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def get_violations(event: dict) -> list[str]:
    checks = {
        name: isinstance(event.get(name), str)
        for name in event_validation.REQUIRED_STRING_FIELDS
    }
    checks |= {
        name: isinstance(event.get(name), str | None)
        for name in event_validation.OPTIONAL_STRING_FIELDS
    }
    checks["event_type"] = event.get("event_type") in ("TRIP_UPDATE", "SERVICE_ALERT")
    checks["delay_seconds"] = (
        event.get("delay_seconds") is None
        or parse_integer(event["delay_seconds"]) is not None
    )
    checks["raw"] = isinstance(event.get("raw"), dict)
    return sorted(name for name, is_valid in checks.items() if not is_valid)


def test_feed_validation_matches_python_reference(spark):
    values = generate_fuzzed_messages(
        VALID_FEED_FIELDS, [*schemas.FEED_EVENT.names, "delay_seconds", "raw", "extra"]
    )
    for row in records(
        event_validation.validate_messages(to_message_dataframe(spark, values))
    ):
        event = parse_json_object(row["value"])
        assert row["violations"] == (
            ["message"] if event is None else get_violations(event)
        ), row
        if not row["violations"]:
            assert json.loads(row["raw"]) == event["raw"]
            assert (row["trip_id"], row["entity_id"]) == (
                event.get("trip_id"),
                event["entity_id"],
            )
            assert row["delay_seconds"] == parse_integer(event.get("delay_seconds"))


def test_validation_preserves_numeric_precision(spark):
    delays = {
        "9223372036854775807.0": 2**63 - 1,
        "-9.223372036854775808E18": -(2**63),
        "9007199254740993.0": 2**53 + 1,
    }
    delays |= {
        "12000e-2": 120,
        "0.0012e+5": 120,
        "-0.0": 0,
        "0e99999999999": 0,
        "1" + "0" * 40 + "e-40": 1,
    }
    delays |= dict.fromkeys(
        [
            "120.00000000000000001",
            "1e-400",
            "1e400",
            "9223372036854775808.0",
            "1e19",
            '"#1.0"',
        ]
    )
    raw = '{"a":1e400,"b":[0.12345678901234567890123,-1.50E-3],"c":"#1.5","#2.5":"2.5,\\"#3.5\\""}'
    events = [
        {**VALID_FEED_FIELDS, "delay_seconds": literal, "raw": raw}
        for literal in delays
    ]
    values = [
        (
            "{" + ", ".join(f'"{key}": {text}' for key, text in event.items()) + "}"
        ).encode()
        for event in events
    ]
    rows = records(
        event_validation.validate_messages(to_message_dataframe(spark, values)).orderBy(
            "msg_offset"
        )
    )
    assert [row["delay_seconds"] for row in rows] == list(delays.values())
    assert [row["violations"] for row in rows] == [
        ["delay_seconds"] * (delay is None) for delay in delays.values()
    ]
    assert {row["raw"] for row in rows} == {raw}


def test_typed_events_require_only_four_fields(spark):
    rows = [
        ("TRIP_UPDATE", "any text", "e1", *[None] * 6, '{"note": 1}'),
        ("trip_update", None, None, *[None] * 6, "[]"),
    ]
    validated_df = event_validation.validate_events(
        create_small_dataframe(spark, rows, schemas.FEED_EVENT)
    )
    assert_rows_equal(event_validation.select_valid_rows(validated_df), rows[:1])
    assert_rows_equal(
        event_validation.select_rejected_rows(validated_df),
        [("entity_id, event_type, feed_timestamp_utc, raw",)],
    )


@pytest.mark.parametrize(
    ("timestamp", "expected"),
    [
        (1767225600.9, "2026-01-01T00:00:00Z"),
        (-1.5, "1969-12-31T23:59:59Z"),
        (-62135596800.5, "0001-01-01T00:00:00Z"),
        (253402300799.9, "9999-12-31T23:59:59Z"),
        (-62135596801.0, None),
        (253402300800.0, None),
        (1e30, None),
    ],
)
def test_event_time_is_truncated_toward_zero_and_null_out_of_range(
    spark, timestamp, expected
):
    messages_df = create_small_dataframe(
        spark, [awkward.make_station_message(0, "Hub", 1, timestamp)], schemas.MESSAGE
    )
    event_time = expected and dt.datetime.fromisoformat(expected)
    assert_rows_equal(
        station_events.extract_accepted_events(messages_df),
        [("Hub", 1, timestamp, event_time)],
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.text(), st.integers(-(2**31), 2**31 - 1), st.floats(allow_nan=False)
        ),
        min_size=20,
    )
)
def test_published_station_events_round_trip_exactly(spark, events):
    events = [*events, ('"Infinity"}', 0, awkward.INF), ("", 0, -awkward.INF)]
    bronze_df = create_small_dataframe(
        spark, [(*event, None) for event in events], schemas.STATION_EVENT
    )
    received_df = station_events.extract_accepted_events(
        station_events.to_messages(bronze_df)
    )
    assert_rows_equal(received_df.drop("event_time"), events, tolerance=0)


def test_station_event_publish_sends_one_unkeyed_message_per_row(spark, tables_dir):
    published_rows = records(layers.station_event_publish(spark, tables_dir))
    bronze_rows = records(
        read_table(spark, tables_dir, "bronze_events").drop("event_time")
    )
    assert {row.pop("msg_key") for row in published_rows} == {None}
    assert_rows_equal(
        [json.loads(row.pop("value")) for row in published_rows],
        bronze_rows,
        tolerance=0,
    )
    assert_rows_equal(published_rows, bronze_rows, tolerance=0)


def test_event_message_sink_sends_ten_fields_keyed_by_entity(spark, awkward_dir):
    def to_canonical_json(event: dict) -> str:
        return json.dumps(event, sort_keys=True)

    published_rows = records(steps.event_message_sink(spark, awkward_dir))
    events = records(read_table(spark, awkward_dir, "feed_events"))
    expected = [
        (
            event["entity_id"],
            to_canonical_json(event | {"raw": json.loads(event["raw"])}),
        )
        for event in events
    ]
    assert_rows_equal(
        [
            (row["msg_key"], to_canonical_json(json.loads(row["value"])))
            for row in published_rows
        ],
        expected,
    )


def test_fetch_time_requires_valid_timestamp_in_strict_format(spark):
    valid = [
        "2025-11-02T05:30:00Z",
        "2025-11-02T01:30:00-02:30",
        "2024-02-29T23:59:59+14:00",
        "0001-01-01T00:00:00Z",
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-11-02 05:30:00Z",
        "2025-11-02T05:30:60Z",
        "2025-11-02T05:30:00.5Z",
    ]
    invalid += [
        "2025-11-02T05:30:00Z\n",
        "2025-11-02T05:30:00+0100",
        "0000-01-01T00:00:00Z",
        "",
        None,
    ]
    timestamps_df = create_small_dataframe(
        spark,
        [(text,) for text in valid + invalid],
        schemas.record(feed_timestamp_utc=schemas.TEXT),
    )
    assert_rows_equal(
        feed_events.with_fetch_time(timestamps_df),
        [(text, dt.datetime.fromisoformat(text)) for text in valid],
    )
