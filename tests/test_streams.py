"""Tests that streaming output matches batch output regardless of micro-batch boundaries, restarts and failures."""

import json
import logging
import os
import random
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from headway.jobs.layers import publish_events
from headway.plans import streams, streams_sql
from headway.plans.common_sql import ACCEPTED
from headway.sources.channels import parse_channel, read_messages, stream_messages
from headway.sources.tables import read_table, table_path
from headway.streaming import feeds, progress, stations
from headway.streaming.running import CATCH_UP_TRIGGER, batch_writer, running
from tests import awkward
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    records,
    run_sql,
    get_reference_sql,
)

STREAMED_TABLE = {
    streams.bronze_ingest: "station_messages",
    streams.stream_silver_dedup: "station_messages",
    streams.stream_station_metrics: "bronze_events",
    streams.stream_station_windows: "station_messages",
    streams.stream_quality_monitor: "station_messages",
    streams.stream_delay_alarms: "station_messages",
    streams.feed_ingest: "feed_snapshots",
    streams.stream_feed_landing: "feed_messages",
    streams.stream_route_hourly_features: "feed_messages",
    streams.stream_trip_status: "feed_messages",
    streams.stream_alert_episodes: "feed_events",
    streams.stream_delay_alert_context: "feed_events",
    streams.stream_predict_daily_model: "prediction_requests",
}


def wait_until(condition, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@pytest.mark.parametrize("query", STREAMED_TABLE, ids=lambda query: query.__name__)
def test_stream_handles_out_of_order_data_restart_and_batch_replay(
    spark, awkward_dir, tmp_path, at, monkeypatch, query
):
    monkeypatch.setattr(streams, "new_paths", lambda _, *names: at(*names))
    tables = awkward.tables()
    table_name = STREAMED_TABLE[query]
    rows = random.Random(0).sample(tables[table_name], len(tables[table_name]))
    input_dir = awkward.write_tables(
        tmp_path / "input", **tables | {table_name: rows[: len(rows) // 3]}
    )
    query(spark, input_dir)

    # Delete the commit log entry to simulate a crash just after the batch wrote its output.
    commit_files = list(tmp_path.glob("checkpoint/**/commits/*0*"))
    assert commit_files
    for path in commit_files:
        path.unlink()

    awkward.write_tables(tmp_path / "input", **{table_name: rows[len(rows) // 3 :]})
    result_df = query(spark, input_dir)
    if get_reference_sql(query):
        assert_matches_sql(result_df, get_reference_sql(query), input_dir)
    else:
        monkeypatch.undo()
        assert_rows_equal(result_df, query(spark, awkward_dir))


def test_late_trip_update_replaces_alert_only_hourly_row(spark, tmp_path, at):
    def process_event(offset: int, **fields):
        event = {
            "feed_timestamp_utc": "2025-10-29T02:10:00Z",
            "entity_id": "e",
            "raw": {},
            **fields,
        }
        input_dir = awkward.write_tables(
            tmp_path, feed_messages=[awkward.message(offset, event)]
        )
        topic = table_path(input_dir, "feed_messages")
        return feeds.maintain_route_features(
            spark, topic, *at("features", "checkpoint"), CATCH_UP_TRIGGER
        )

    assert_rows_equal(
        process_event(0, event_type="SERVICE_ALERT", delay_seconds=9),
        [("2025-10-29", "02", None, None, None, 0, 1)],
    )
    updated_df = process_event(
        1, event_type="TRIP_UPDATE", route_id="R1", delay_seconds=60
    )
    assert_rows_equal(updated_df, [("2025-10-29", "02", "R1", 60.0, 60.0, 1, 1)])
    files_before = set(tmp_path.glob("features/**/part-*"))
    assert (
        process_event(
            2, event_type="SERVICE_ALERT", feed_timestamp_utc="2025-10-29T03:10:00Z"
        ).count()
        == 2
    )
    assert files_before < set(tmp_path.glob("features/**/part-*"))


def test_unbounded_state_uses_rocksdb_state_store(spark, awkward_dir, at):
    stations.monitor_quality(
        spark,
        table_path(awkward_dir, "station_messages"),
        *at("report", "checkpoint"),
        CATCH_UP_TRIGGER,
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(*at("checkpoint"), "offsets", "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def backdate(path: Path, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


def test_late_file_with_old_mtime_is_ingested_exactly_once(spark, tmp_path, at):
    topic = table_path(tmp_path, "station_messages")
    message_counter = progress.FolderMessageCounter(spark, parse_channel(topic))
    for i, age_days in enumerate([0, 30, 0]):
        awkward.write_tables(
            tmp_path, station_messages=[awkward.make_station_message(i, "Hub", i, 1.5)]
        )
        backdate(Path(topic, f"part-{i}.parquet"), age_days)
        bronze_df = stations.ingest_bronze(
            spark, topic, *at("bronze", "checkpoint"), CATCH_UP_TRIGGER
        )
        assert message_counter.count() == i + 1
    assert_rows_equal(bronze_df.select("delay_minutes"), [(0,), (1,), (2,)])


def test_late_snapshot_with_old_mtime_is_published_exactly_once(spark, tmp_path, at):
    (tmp_path / "landing/alerts").mkdir(parents=True)
    # Protobuf snapshot containing one entity with id "a" and an empty alert.
    content = bytes.fromhex("12050a01612a00")
    published_counts = []
    for i, age_days in enumerate([0, 30, 0]):
        (tmp_path / f"landing/alerts/{i}.pb").write_bytes(content)
        backdate(tmp_path / f"landing/alerts/{i}.pb", age_days)
        output_paths = at("topic", "rejects", "checkpoint")
        published_counts.append(
            feeds.ingest_snapshots(
                spark, f"binaryFile:{tmp_path}/landing", *output_paths, CATCH_UP_TRIGGER
            )
        )
    assert published_counts == [1, 1, 1]


def test_all_messages_published_to_folder_are_consumed(spark, awkward_dir, at):
    topic, report_path, checkpoint_path = at("topic", "report", "checkpoint")
    published_count = sum(
        publish_events(spark, table_path(awkward_dir, "bronze_events"), topic)
        for _ in range(2)
    )
    assert published_count == 2 * len(awkward.tables()["bronze_events"])
    assert (
        read_messages(spark, topic)
        .select("msg_partition", "msg_offset")
        .distinct()
        .count()
        == published_count
    )
    hourly_rows = records(
        stations.monitor_quality(
            spark, topic, report_path, checkpoint_path, CATCH_UP_TRIGGER
        )
    )
    assert sum(row["messages"] for row in hourly_rows) == published_count


def test_each_feed_message_lands_in_exactly_one_table(spark, awkward_dir, at):
    events_path, quarantine_path, checkpoint_path = at(
        "events", "quarantine", "checkpoint"
    )
    events_df = feeds.land_events(
        spark,
        table_path(awkward_dir, "feed_messages"),
        events_path,
        quarantine_path,
        checkpoint_path,
        CATCH_UP_TRIGGER,
    )
    unmatched_df = read_table(spark, awkward_dir, "feed_messages").join(
        events_df, "msg_offset", "left_anti"
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path)
        .filter("reason != ''")
        .select(*unmatched_df.columns),
        unmatched_df,
    )


def test_messages_outside_lateness_bounds_go_to_side_table(spark, awkward_dir, at):
    board_path, side_table_path, checkpoint_path = at("board", "untimely", "checkpoint")
    topic = table_path(awkward_dir, "station_messages")
    stations.maintain_delay_board(
        spark, topic, board_path, side_table_path, checkpoint_path, CATCH_UP_TRIGGER
    )
    sql = f"""SELECT msg_offset FROM {ACCEPTED}
        WHERE (epoch(broker_time) - epoch(event_time) BETWEEN -300 AND 3600) IS NOT TRUE"""
    assert_rows_equal(
        spark.read.parquet(side_table_path).select("msg_offset"),
        run_sql(sql, awkward_dir),
    )


def test_running_ingestion_picks_up_new_files_and_feeds_gold(spark, tmp_path, at):
    messages = awkward.tables()["station_messages"]
    input_dir = awkward.write_tables(tmp_path / "input", station_messages=messages[:50])
    bronze_path, checkpoint_path = at("bronze", "checkpoint")
    ingest_args = (
        spark,
        table_path(input_dir, "station_messages"),
        bronze_path,
        checkpoint_path,
        "200 milliseconds",
    )
    ingest_thread = threading.Thread(
        target=stations.ingest_bronze, args=ingest_args, daemon=True
    )
    ingest_thread.start()
    wait_until(lambda: spark.streams.active)
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        awkward.write_tables(tmp_path / "staged", station_messages=messages[50:])
        (tmp_path / "staged/station_messages.parquet/part-0.parquet").rename(
            Path(ingest_args[1], "part-1.parquet")
        )
        wait_until(
            lambda: sum(batch.numInputRows for batch in query.recentProgress)
            == len(messages)
        )
    finally:
        query.stop()
        ingest_thread.join()
    gold_df = stations.maintain_gold(
        spark, bronze_path, *at("silver", "gold", "gold_checkpoint"), CATCH_UP_TRIGGER
    )
    sql = streams_sql.STREAM_STATION_METRICS.replace(
        "bronze_events", f"({streams_sql.BRONZE_INGEST})"
    )
    assert_matches_sql(gold_df, sql, input_dir)


def test_stream_failure_is_logged_and_raised(spark, at, caplog):
    topic, bronze_path, checkpoint_path = at("topic", "bronze", "checkpoint")
    Path(topic).mkdir()
    # Write a deliberately invalid Parquet file.
    Path(topic, "part-0.parquet").write_text("no footer here")
    with caplog.at_level(logging.ERROR), pytest.raises(StreamingQueryException):
        stations.ingest_bronze(
            spark, topic, bronze_path, checkpoint_path, CATCH_UP_TRIGGER
        )
    assert "ended with a failure" in caplog.text


def test_progress_accounts_for_every_message_across_restarts(spark, tmp_path, at):
    messages = awkward.tables()["station_messages"][-60:]
    topic = f"{table_path(tmp_path, 'station_messages')}?maxFilesPerTrigger=1"
    for batches in ([messages[:20]], [messages[20:40], messages[40:]]):
        for rows in batches:
            awkward.write_tables(tmp_path, station_messages=rows)
        progress_df = progress.ingest_bronze_monitored(
            spark, topic, *at("bronze", "progress", "checkpoint"), CATCH_UP_TRIGGER
        )
    expected = [
        (0, 20, 0, "caught_up"),
        (1, 20, 20, "overloaded"),
        (2, 20, 0, "caught_up"),
    ]
    assert_rows_equal(
        progress_df.select("batch_id", "messages", "backlog_messages", "status"),
        expected,
    )
    progress_rows = records(progress_df)
    assert (
        sum(row["accepted"] for row in progress_rows)
        == spark.read.parquet(*at("bronze")).count()
    )
    assert all(
        row["messages_per_second"] > 0 and row["commit_lag_seconds"] is not None
        for row in progress_rows
    )


def test_blocked_batch_is_recorded_as_stalled(spark, awkward_dir, at):
    progress_path, checkpoint_path = at("progress", "checkpoint")
    topic = parse_channel(table_path(awkward_dir, "station_messages"))
    release_event = threading.Event()
    writer = batch_writer(
        stream_messages(spark, topic), lambda batch_df, batch: release_event.wait(120)
    )
    with running(spark, writer, checkpoint_path, CATCH_UP_TRIGGER) as query:
        progress.IngestMonitor(
            spark, query, topic, progress_path, stall_seconds=0
        ).record()
        release_event.set()
        query.awaitTermination()
    expected_backlog = len(awkward.tables()["station_messages"])
    assert_rows_equal(
        spark.read.parquet(progress_path).select("status", "backlog_messages"),
        [("stalled", expected_backlog)],
    )


def test_offset_lag_is_summed_across_partitions():
    source = {
        "endOffset": {"delays": {"0": 10, "1": 7}},
        "latestOffset": {"delays": {"0": 15, "1": 7, "2": 3}},
    }
    assert progress.get_offset_lag(json.dumps({"sources": [source]})) == 8
