"""Test binary snapshot processing against a pure-Python reference decoder and normalizer."""

import json
import os
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from headway import schemas
from headway.jobs import feeds as feed_jobs
from headway.operators.feed_decoding import SLICE_BYTES, decode_snapshots
from headway.operators.feed_events import normalize
from headway.plans import audits, feeds, streams
from headway.sources.tables import read_table, table_path
from headway.sources.workspace import create_small_dataframe
from headway.streaming.feeds import ingest_snapshots
from headway.streaming.running import CATCH_UP_TRIGGER
from tests import awkward, wire
from tests.comparing import assert_rows_equal, records

ENTITY_TYPE_BY_FEED = {"trips": "trip_update", "alerts": "alert"}


@pytest.fixture
def snapshots(spark, tables_dir) -> list[dict]:
    rows = records(read_table(spark, tables_dir, "feed_snapshots"))
    return [row | {"entities": wire.entities(row["content"])} for row in rows]


def get_nested_value(value, *path):
    for key in path:
        value = value[key] if value else None
    return value


def extract_events(snapshots: list[dict]) -> list[dict]:
    events = []
    for snapshot in snapshots:
        entity_type = ENTITY_TYPE_BY_FEED.get(snapshot["feed"])
        for entity in (
            entity for entity in snapshot["entities"] or [] if entity.get(entity_type)
        ):
            if entity_type == "alert":
                payload = {
                    name: None if code is None else str(code)
                    for name, code in entity[entity_type].items()
                }
            else:
                payload = {
                    name: get_nested_value(entity, entity_type, "trip", name) or None
                    for name in ("trip_id", "route_id")
                }
                payload["stop_id"] = (
                    get_nested_value(
                        entity, entity_type, "stop_time_update", 0, "stop_id"
                    )
                    or None
                )
                payload["delay_seconds"] = (
                    get_nested_value(
                        entity, entity_type, "stop_time_update", 0, "arrival", "delay"
                    )
                    or None
                )
            common_fields = {
                "event_type": (
                    "SERVICE_ALERT" if entity_type == "alert" else "TRIP_UPDATE"
                ),
                "feed_timestamp_utc": snapshot["fetched_at"].isoformat(
                    timespec="seconds"
                ),
                "entity_id": entity["id"] or "",
                "raw": json.dumps(payload, separators=(",", ":"), ensure_ascii=False),
            }
            events.append(
                dict.fromkeys(schemas.FEED_EVENT.names) | common_fields | payload
            )
    return events


def test_decode_feed_snapshots(spark, tables_dir, snapshots):
    expected = []
    for snapshot in snapshots:
        for position, entity in enumerate(snapshot["entities"] or [], 1):
            update = entity["trip_update"]
            alert = entity["alert"]
            stops = get_nested_value(update, "stop_time_update")
            expected.append(
                (
                    *(
                        snapshot["snapshot_id"],
                        position,
                        entity["id"],
                        bool(update),
                        bool(alert),
                    ),
                    *(
                        get_nested_value(update, "trip", "trip_id"),
                        get_nested_value(update, "trip", "route_id"),
                    ),
                    stops and [stop["stop_id"] for stop in stops],
                    stops
                    and [get_nested_value(stop, "arrival", "delay") for stop in stops],
                    *(
                        get_nested_value(alert, "cause"),
                        get_nested_value(alert, "effect"),
                    ),
                )
            )
    assert_rows_equal(feeds.decode_feed_snapshots(spark, tables_dir), expected)


def test_feed_ingest(spark, tables_dir, snapshots):
    expected = [
        (event["entity_id"], *event.values()) for event in extract_events(snapshots)
    ]
    assert_rows_equal(streams.feed_ingest(spark, tables_dir), expected)


def test_snapshots_to_warehouse(spark, tables_dir, snapshots):
    delays = defaultdict(list)
    alert_counts = Counter()
    for event in extract_events(snapshots):
        hour = event["feed_timestamp_utc"][:10], event["feed_timestamp_utc"][11:13]
        if event["event_type"] == "TRIP_UPDATE":
            delays[hour, event["route_id"]].append(event["delay_seconds"])
        else:
            alert_counts[hour] += 1
    expected = [
        (*hour, None, 0.0, 0.0, 0, alert_counts[hour])
        for hour in set(alert_counts) - {hour for hour, _ in delays}
    ]
    for (hour, route), route_delays in delays.items():
        non_null_delays = [float(delay) for delay in route_delays if delay] or [0.0]
        expected.append(
            (
                *hour,
                route,
                statistics.fmean(non_null_delays),
                max(non_null_delays),
                len(route_delays),
                alert_counts[hour],
            )
        )
    assert_rows_equal(feeds.snapshots_to_warehouse(spark, tables_dir), expected)


def test_feed_snapshot_audit(spark, tables_dir, snapshots):
    def audit_snapshot(snapshot: dict) -> tuple:
        entity_type = ENTITY_TYPE_BY_FEED.get(snapshot["feed"])
        entities = snapshot["entities"]
        if not entity_type or entities is None:
            return "undecodable" if entity_type else "unknown_feed", None, None
        same_content_rows = [
            row
            for row in snapshots
            if (row["feed"], row["content"]) == (snapshot["feed"], snapshot["content"])
        ]
        is_stale = any(
            row["fetched_at"] < snapshot["fetched_at"] for row in same_content_rows
        )
        ignored_count = sum(entity[entity_type] is None for entity in entities)
        return (
            "stale" if is_stale else "ok" if entities else "empty",
            len(entities),
            ignored_count,
        )

    expected = [
        (snapshot["snapshot_id"], *audit_snapshot(snapshot)) for snapshot in snapshots
    ]
    assert_rows_equal(audits.feed_snapshot_audit(spark, tables_dir), expected)


def decode(spark, *contents):
    rows = [
        (snapshot_id, "trips", awkward.epoch_to_datetime(0), content)
        for snapshot_id, content in enumerate(contents)
    ]
    return decode_snapshots(create_small_dataframe(spark, rows, schemas.FEED_SNAPSHOT))


def test_decoding_rejects_nested_corruption_but_tolerates_invalid_utf8_and_unknown_fields(
    spark,
):
    # Synthetic snapshots: one with a truncated varint in its arrival, one with an id that is not valid UTF-8.
    corrupt_entity = wire.field(
        2, wire.field(3, wire.field(2, wire.field(2, b"\x08\x80")))
    )
    non_utf8_entity = wire.field(
        2, wire.field(1, b"a\xff") + wire.field(99, b"\xff\xff")
    )
    decoded_df = decode(
        spark, non_utf8_entity + corrupt_entity, non_utf8_entity
    ).select("snapshot_id", "decode_error", "entity.id")
    assert_rows_equal(
        decoded_df, [(0, "broken wire format", None), (1, None, ["a\ufffd"])]
    )


def test_large_snapshots_decode_fully_and_preserve_row_alignment(spark):
    padding = wire.field(99, bytes(SLICE_BYTES // 2))
    contents = [
        padding + wire.encode({"entity": [{"id": "e"}] * count}) for count in range(40)
    ]
    decoded_df = decode(spark, *contents).selectExpr("snapshot_id", "size(entity)")
    assert_rows_equal(decoded_df, [(count, count) for count in range(40)])


def test_normalize_optionally_preserves_zero_delays(spark):
    on_time_entity = {"trip_update": {"stop_time_update": [{"arrival": {"delay": 0}}]}}
    decoded_df = decode(spark, wire.encode({"entity": [on_time_entity]}))
    assert_rows_equal(normalize(decoded_df).select("delay_seconds"), [(None,)])
    assert_rows_equal(
        normalize(decoded_df, keep_zero_delay=True).select("delay_seconds"), [(0,)]
    )


@pytest.mark.parametrize("job", [feed_jobs.archive_snapshots, feed_jobs.extract_events])
def test_undecodable_snapshots_are_quarantined_with_raw_bytes(
    spark, awkward_dir, at, job
):
    output_path, rejects_path = at("output", "rejects")
    job(spark, table_path(awkward_dir, "feed_snapshots"), output_path, rejects_path)
    undecodable_rows = [
        row
        for row in awkward.tables()["feed_snapshots"]
        if wire.entities(row[-1]) is None
    ]
    expected = [
        (*row, "no content" if row[-1] is None else "broken wire format")
        for row in undecodable_rows
    ]
    assert_rows_equal(
        spark.read.parquet(rejects_path).select(*schemas.FEED_SNAPSHOT.names, "reason"),
        expected,
    )


def test_incremental_ingest_publishes_each_file_once(spark, at):
    landing_path, topic_path, rejects_path, checkpoint_path = at(
        "landing", "topic", "rejects", "checkpoint"
    )

    def write_and_ingest(filename: str, *alert_ids: str) -> int:
        path = Path(landing_path, "alerts", filename)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            wire.encode(
                {
                    "entity": [
                        {"id": alert_id, "alert": {"cause": 3}}
                        for alert_id in alert_ids
                    ]
                }
            )
        )
        os.utime(path, (awkward.MIDNIGHT, awkward.MIDNIGHT))
        return ingest_snapshots(
            spark,
            f"binaryFile:{landing_path}",
            f"text:{topic_path}",
            rejects_path,
            checkpoint_path,
            CATCH_UP_TRIGGER,
        )

    assert [
        write_and_ingest("first.pb", "a", "b"),
        write_and_ingest("second.pb", "c"),
    ] == [2, 1]
    published_events = [
        json.loads(row.value) for row in spark.read.text(topic_path).collect()
    ]
    assert sorted(event["entity_id"] for event in published_events) == ["a", "b", "c"]
    assert {event["feed_timestamp_utc"] for event in published_events} == {
        "2025-11-02T00:00:00+00:00"
    }


def test_change_feed_replay_reconstructs_every_poll(spark, awkward_dir, at):
    changes = records(
        feed_jobs.build_change_feed(
            spark, table_path(awkward_dir, "decoded_snapshots"), *at("changes")
        )
    )
    snapshots_df = (
        read_table(spark, awkward_dir, "decoded_snapshots")
        .dropna()
        .orderBy("fetched_at", "snapshot_id")
    )
    for feed, entity_type in ENTITY_TYPE_BY_FEED.items():
        state, feed_changes = {}, [row for row in changes if row["feed"] == feed]
        polls = {
            row["fetched_at"]: row["entity"]
            for row in records(snapshots_df)
            if row["feed"] == feed
        }
        for fetched_at, entities in polls.items():
            state |= {
                row["entity_id"]: row[entity_type]
                for row in feed_changes
                if row["fetched_at"] == fetched_at
            }
            expected_state = {
                entity["id"]: entity[entity_type]
                for entity in entities
                if entity and entity["id"] and entity[entity_type]
            }
            assert {
                entity_id: content for entity_id, content in state.items() if content
            } == expected_state
