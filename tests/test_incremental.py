"""Test that incremental jobs are idempotent and recover from a failure at any step."""

import shutil
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from headway.jobs import feeds, incremental, layers, warehouse
from headway.plans import feeds_sql, layers_sql
from headway.schemas import LONG, STATION_EVENT, STATION_EVENT_KEY, TEXT, record
from headway.session import forced_settings
from headway.sources import partitioned
from headway.sources.partitioned import (
    MergeOnReadTable,
    InsertOnlyTable,
    PartitionSpec,
    PartitionedTable,
    single_partition,
)
from headway.sources.tables import table_path
from headway.sources.warehouse import FolderWarehouse
from headway.sources.workspace import create_small_dataframe
from headway.streaming.running import CATCH_UP_TRIGGER, write_batch
from headway.streaming.stations import maintain_gold
from tests import awkward
from tests.comparing import assert_matches_sql, assert_rows_equal, records, run_sql

KEY_TOTAL = record(key=TEXT, total=LONG)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash(*_):
    raise SimulatedCrash


def list_data_files(path: str) -> set[Path]:
    return set(Path(path).rglob("part-*.parquet"))


def add_up(changes):
    return changes.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def tally(spark, at) -> MergeOnReadTable:
    table = MergeOnReadTable(
        spark,
        *at("tally"),
        KEY_TOTAL,
        PartitionSpec("part", F.col("key")),
        ["key"],
        add_up,
    )
    table.add(create_small_dataframe(spark, [("a", 1), ("b", 1)], KEY_TOTAL), "one")
    return table


def test_add_is_idempotent_and_preserves_existing_files(spark, tally):
    existing_files = list_data_files(tally.path)
    for _ in range(2):
        tally.add(create_small_dataframe(spark, [("a", 10)], KEY_TOTAL), "ten")
    assert_rows_equal(tally.current(), [("a", 11), ("b", 1)])
    assert (
        existing_files < list_data_files(tally.path)
        and len(list_data_files(tally.path)) == 3
    )


def test_retry_completes_partial_write(spark, tally):
    changes = create_small_dataframe(spark, [("a", 10), ("b", 10)], KEY_TOTAL)
    existing_files = list_data_files(tally.path)
    tally.add(changes, "ten")
    (list_data_files(tally.path) - existing_files).pop().unlink()
    tally.add(changes, "ten")
    assert_rows_equal(tally.current(), [("a", 11), ("b", 11)])


def test_retry_does_not_commit_task_output_from_failed_job(spark, tally):
    changes = create_small_dataframe(spark, [("a", 10)], KEY_TOTAL)
    existing_files = list_data_files(tally.path)
    tally.add(changes, "ten")
    # Task output is staged in this directory until the job commits.
    staging_dir = Path(
        tally.path, "_temporary/0/task_202510290000_0001_m_000000/part=a"
    )
    staging_dir.mkdir(parents=True)
    shutil.move((list_data_files(tally.path) - existing_files).pop(), staging_dir)
    assert_rows_equal(tally.current(), [("a", 1), ("b", 1)])
    tally.add(changes, "ten")
    assert_rows_equal(tally.current(), [("a", 11), ("b", 1)])


def test_compaction_bounds_file_and_row_counts_when_loads_are_replayed(
    spark, tally, monkeypatch
):
    monkeypatch.setattr(partitioned, "SPARE_FILES", 2)
    for load_id in sorted([*"uvwxyz"] * 2):
        tally.add(create_small_dataframe(spark, [("a", 10)], KEY_TOTAL), load_id)
        assert len(list_data_files(f"{tally.path}/part=a")) <= 3
    assert tally.read().count() <= 5 and not list_data_files(f"{tally.path}/_staged")
    assert_rows_equal(tally.current(), [("a", 61), ("b", 1)])


def test_stream_sink_compacts_files_and_writes_each_batch_exactly_once(
    spark, at, monkeypatch
):
    monkeypatch.setattr(partitioned, "SPARE_FILES", 1)
    (path,), batches = at("log"), [
        [("a", 1)] * 2,
        [],
        [(None, 2)],
        [("a", 1)],
        [("b", 3)],
    ]
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        write_batch(
            create_small_dataframe(spark, batches[batch_id], KEY_TOTAL).coalesce(1),
            path,
            f"stream-{batch_id}",
        )
        assert len(list_data_files(path)) <= 2
    assert_rows_equal(
        spark.read.parquet(path).select(*KEY_TOTAL.names),
        [row for batch in batches for row in batch],
    )


def test_retry_restores_partition_lost_during_swap(spark, tally, monkeypatch):
    changes = create_small_dataframe(spark, [("a", 10), ("b", 10)], KEY_TOTAL)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(partitioned, "SPARE_FILES", 0)
        patch.setattr(PartitionedTable, "replace_partitions", crash)
        tally.add(changes, "ten")
    shutil.rmtree(f"{tally.path}/part=a")
    tally.add(changes, "ten")
    tally.add(changes, "ten more")
    assert_rows_equal(tally.current(), [("a", 21), ("b", 21)])


def test_upsert_retry_preserves_rows_appended_after_crash(spark, at, monkeypatch):
    store = FolderWarehouse(*at("warehouse"))
    schema = record(event_date=TEXT, key=TEXT, figure=LONG)
    store.append(
        create_small_dataframe(spark, [("2025-09-01", "a", 1)], schema), "figures"
    )
    changes = create_small_dataframe(spark, [("2025-09-01", "a", 2)], schema)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "replace_partitions", crash)
        store.upsert(changes, "figures", ["event_date", "key"])
    store.append(
        create_small_dataframe(spark, [("2025-09-01", "b", 3)], schema), "figures"
    )
    store.upsert(changes, "figures", ["event_date", "key"])
    assert_rows_equal(
        store.read(spark, "figures"), [("2025-09-01", "a", 2), ("2025-09-01", "b", 3)]
    )


def test_upsert_rejects_mismatched_partition_spec(spark, tally):
    with pytest.raises(ValueError, match="not laid out by partition"):
        PartitionedTable(spark, tally.path, KEY_TOTAL, single_partition()).upsert(
            create_small_dataframe(spark, [("a", 5)], KEY_TOTAL), ["key"]
        )


def test_rows_scanned_per_load_stay_constant_as_partition_grows(spark, at):
    silver = incremental.silver_table(spark, *at("silver"))
    scanned_row_counts = []
    for batch_id in range(6):
        seconds_df = spark.range(
            1_762_000_000 + 100 * batch_id, 1_762_000_100 + 100 * batch_id
        )
        events_df = seconds_df.selectExpr(
            "'Hub'", "1", "double(id)", "timestamp(id)"
        ).toDF(*silver.schema.names)
        inserted_df = silver.insert_unseen(
            events_df,
            STATION_EVENT_KEY,
            "one name, so that only times can be skipped by",
        )
        with forced_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert len(inserted_df.collect()) == 100
        scan = inserted_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
    assert scanned_row_counts == [100] * 6
    assert (
        incremental.compact_silver(spark, silver.path)
        == len(list_data_files(silver.path))
        == 1
    )
    assert silver.read().distinct().count() == silver.read().count() == 600


def test_deduplicates_events_with_extreme_timestamps(spark, at):
    timestamps = [
        -awkward.INF,
        -4e27,
        -0.5,
        0.0,
        1e-9,
        253402300799.9,
        1.7e12,
        awkward.INF,
        float("nan"),
    ]
    timestamps += [1_700_000_000.25 + 20_000 * step for step in range(60)]
    silver = incremental.silver_table(spark, *at("silver"))
    events_df = create_small_dataframe(
        spark, [("Hub", 1, timestamp, None) for timestamp in timestamps], silver.schema
    )
    assert [
        silver.insert_unseen(events_df, STATION_EVENT_KEY, load_id).count()
        for load_id in "ab"
    ] == [69, 0]


def test_first_gold_batch_is_shuffled_and_sorted_once(spark, at, monkeypatch, capsys):
    bronze_path, *output_paths = at("bronze", "silver", "gold", "checkpoint")
    seconds_expr = "1762000000 + id % 19000 * 10"
    columns = (
        "string(id % 5)",
        "1",
        f"double({seconds_expr})",
        f"timestamp({seconds_expr})",
    )
    spark.range(20_000).selectExpr(*columns).toDF(*STATION_EVENT.names).write.parquet(
        bronze_path
    )

    def explain_and_save(table, partitioned_df, mode):
        partitioned_df.explain()
        PartitionedTable._save(table, partitioned_df, mode)

    monkeypatch.setattr(InsertOnlyTable, "_save", explain_and_save)
    gold_df = maintain_gold(spark, bronze_path, *output_paths, CATCH_UP_TRIGGER)
    assert_rows_equal(
        gold_df.drop("last_event_time"),
        [(str(station), 1.0, 3_800) for station in range(5)],
    )
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_events_within_one_second_are_split_evenly_despite_duplicate_skew(spark, at):
    silver = incremental.silver_table(spark, *at("silver"))
    columns = (
        "'Hub'",
        "1",
        "1762000000 + least(id, 7999) / 1e4",
        "timestamp(1762000000)",
    )
    events_df = spark.range(80_000).selectExpr(*columns).toDF(*silver.schema.names)
    with forced_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            silver.insert_unseen(
                events_df, STATION_EVENT_KEY, "first", rescan=True
            ).count()
            == 8_000
        )
    for path in list_data_files(silver.path):
        timestamps = pq.read_table(path)["timestamp"].to_pylist()
        assert timestamps == sorted(timestamps) and len(timestamps) < 2_000


@pytest.mark.parametrize("clock", ["timestamp", None])
def test_load_stores_same_rows_with_and_without_rescan(spark, at, clock):
    partition_spec = (
        partitioned.partition_by_timestamp_day(clock) if clock else single_partition()
    )
    timestamps = [
        None,
        -awkward.INF,
        -4e27,
        -0.5,
        -0.0,
        0.0,
        1_762_000_000.25,
        1_762_000_000.5,
        1.7e12,
        float("nan"),
    ]
    rows = list(product(["Hub", "hub", "", None], [1, None], timestamps, [None, 0]))
    stored_dfs = []
    for rescan, path in enumerate(at("plain", "rescanned")):
        table = InsertOnlyTable(spark, path, STATION_EVENT, partition_spec)
        for load_id, input_rows, expected_count in (
            ("empty", [], 0),
            ("first", rows * 2, 144),
        ):
            events_df = create_small_dataframe(spark, input_rows, STATION_EVENT)
            assert (
                table.insert_unseen(
                    events_df, STATION_EVENT_KEY, load_id, bool(rescan)
                ).count()
                == expected_count
            )
        stored_dfs.append(spark.read.parquet(path))
    assert stored_dfs[0].exceptAll(stored_dfs[1]).isEmpty()


def test_merge_rejects_silver_not_seeded_for_incremental_loads(spark, awkward_dir, at):
    layers.build_silver(spark, table_path(awkward_dir, "bronze_events"), *at("silver"))
    with pytest.raises(ValueError, match="not laid out by partition_day"):
        incremental.merge_into_silver(
            spark, table_path(awkward_dir, "station_messages"), *at("silver")
        )


def test_load_inserts_only_new_keys(spark, at):
    table = InsertOnlyTable(spark, *at("seen"), KEY_TOTAL, single_partition())
    table.insert_unseen(
        create_small_dataframe(spark, [("a", 1), ("a", 1)], KEY_TOTAL), ["key"], "first"
    )
    inserted_df = table.insert_unseen(
        create_small_dataframe(spark, [("a", 1), ("b", 2)], KEY_TOTAL),
        ["key"],
        "second",
    )
    assert_rows_equal(table.read_with_loads(), [("a", 1, "first"), ("b", 2, "second")])
    assert_rows_equal(inserted_df, [("b", 2)])


def test_interrupted_silver_merge_can_be_retried(spark, awkward_dir, at):
    (silver_path,) = at("silver")
    topic_path = table_path(awkward_dir, "station_messages")
    incremental.seed_silver(
        spark, table_path(awkward_dir, "bronze_events"), silver_path
    )
    seed_files = list_data_files(silver_path)
    incremental.merge_into_silver(spark, topic_path, silver_path)
    max(
        list_data_files(silver_path) - seed_files,
        key=lambda path: path.stat().st_mtime_ns,
    ).unlink()
    merged_df = incremental.merge_into_silver(spark, topic_path, silver_path)
    assert_matches_sql(merged_df, layers_sql.SILVER_INCREMENTAL_MERGE, awkward_dir)


def test_dead_letter_recovery_inserts_repaired_events_exactly_once(spark, tmp_path, at):
    # Synthetic messages, most of them deliberately malformed, with the expected outcome and delay.
    cases = [
        ('{"station": "A", "delay_minutes": 1, "timestamp": 9.5}', None, None),
        ('{"station": "A", "delay_minutes": "1", "timestamp": 9.5}', "known", 1),
        ('{"station": "A", "delay_minutes": 2.0, "timestamp": 9.5}', "known", 2),
        (
            ' [ {"STATION": "B", "Station": "A", "delay_minutes": "-03", "timestamp": 9.5} ]\n',
            "recovered",
            -3,
        ),
        (
            '{"station": "A", "Station": "B", "Delay_Minutes": -30e-1, "timestamp": 95e-1}',
            "copy",
            -3,
        ),
        (
            '{"station": null, "Station": "A", "delay_minutes": 4, "timestamp": 9.5}',
            "unrepairable",
            None,
        ),
        (
            '[{"station": "A", "delay_minutes": 4, "timestamp": 9.5}, {}]',
            "unrepairable",
            None,
        ),
        (
            '[[{"station": "A", "delay_minutes": 4, "timestamp": 9.5}]]',
            "unrepairable",
            None,
        ),
        (
            '{"station": "A", "delay_minutes": 4, "timestamp": "9.5"}',
            "unrepairable",
            None,
        ),
    ]
    for delay in ('"+4"', '"4.0"', '" 4"', "4.5", "2147483648.0", "true"):
        cases.append(
            (
                f'{{"station": "A", "delay_minutes": {delay}, "timestamp": 9.5}}',
                "unrepairable",
                None,
            )
        )
    cases = [(text.encode(), *rest) for text, *rest in cases]
    cases += [(value, "unrepairable", None) for value in awkward.MALFORMED_MESSAGES]
    messages = [
        awkward.message(offset, case[0], awkward.MIDNIGHT + offset)
        for offset, case in enumerate(cases)
    ]
    input_dir = awkward.write_tables(
        tmp_path,
        station_messages=messages,
        bronze_events=[awkward.make_event("A", 2, 9.5)],
    )
    silver_path, dead_letter_path = at("silver", "dead_letters")
    incremental.seed_silver(spark, table_path(input_dir, "bronze_events"), silver_path)
    for _ in range(2):
        report_df = incremental.recover_dead_letters(
            spark,
            table_path(input_dir, "station_messages"),
            silver_path,
            dead_letter_path,
        )
        expected = [(offset, *case[1:]) for offset, case in enumerate(cases) if case[1]]
        assert_rows_equal(
            report_df.select("msg_offset", "outcome", "delay_minutes"), expected
        )
    silver_df = incremental.silver_table(spark, silver_path).read()
    dead_letter_df = spark.read.parquet(dead_letter_path)
    assert_rows_equal(
        silver_df, [awkward.make_event("A", delay, 9.5) for delay in (1, 2, -3)]
    )
    assert_rows_equal(
        dead_letter_df.select("value"),
        [case[:1] for case in cases if "unrepairable" in case],
    )


def test_gold_upsert_recovers_from_crash_without_double_counting(
    spark, awkward_dir, at, monkeypatch
):
    topic_path = table_path(awkward_dir, "station_messages")
    output_paths = at("silver", "gold")
    incremental.seed_gold(
        spark, table_path(awkward_dir, "bronze_events"), *output_paths
    )
    seed_files = list_data_files(output_paths[1])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MergeOnReadTable, "add", crash)
        incremental.upsert_gold(spark, topic_path, *output_paths)
    assert_matches_sql(
        incremental.upsert_gold(spark, topic_path, *output_paths),
        layers_sql.GOLD_INCREMENTAL_UPSERT,
        awkward_dir,
    )
    unchanged_sql = f"SELECT * REPLACE (0 AS new_events, 'unchanged' AS change) FROM ({layers_sql.GOLD_INCREMENTAL_UPSERT})"
    assert_rows_equal(
        incremental.upsert_gold(spark, topic_path, *output_paths),
        run_sql(unchanged_sql, awkward_dir),
    )
    assert seed_files < list_data_files(output_paths[1])
    exported_df = incremental.read_gold(spark, output_paths[1], *at("plain")).drop(
        "last_event_time"
    )
    assert_rows_equal(
        exported_df, run_sql(unchanged_sql, awkward_dir).drop(["new_events", "change"])
    )


def test_restatement_with_boundary_timestamps_preserves_history(spark, tmp_path, at):
    timestamps = [
        "2025-10-27T08:00:00Z",
        "9999-12-31T23:30:00-01:00",
        "0001-01-01T00:30:00+01:00",
    ]
    event = {"event_type": "TRIP_UPDATE", "entity_id": "e", "route_id": "R", "raw": {}}
    messages = [
        awkward.message(offset, {**event, "feed_timestamp_utc": timestamp})
        for offset, timestamp in enumerate(timestamps)
    ]
    timestamps.append("2025-10-26T23:00:00-09:00")
    historical_rows = [
        ("TRIP_UPDATE", timestamp, "e", None, "R", *[None] * 4, "{}")
        for timestamp in timestamps
    ]
    input_dir = awkward.write_tables(
        tmp_path / "input", feed_events=historical_rows * 2, feed_messages=messages
    )
    events_path, (late_path, features_path) = table_path(input_dir, "feed_events"), at(
        "late", "features"
    )
    feeds.build_route_features(spark, events_path, features_path)
    restated_df = incremental.restate_route_features(
        spark,
        table_path(input_dir, "feed_messages"),
        events_path,
        late_path,
        features_path,
    )
    assert_rows_equal(
        restated_df.select("event_date", "tu_events"),
        [("2025-10-27", 5), ("+10000-01-01", 3), ("0000-12-31", 3)],
    )


def test_overlapping_restatements_deduplicate_messages_and_preserve_other_partitions(
    spark, awkward_dir, tmp_path, at
):
    events_path, (late_path, features_path) = table_path(
        awkward_dir, "feed_events"
    ), at("late", "features")
    feeds.build_route_features(spark, events_path, features_path)
    unaffected_files = list_data_files(f"{features_path}/event_date=2025-11-03")
    messages = awkward.tables()["feed_messages"]
    for name, rows in {"first": messages[:200], "second": messages[100:]}.items():
        topic_path = table_path(
            awkward.write_tables(tmp_path / name, feed_messages=rows), "feed_messages"
        )
        restated_df = incremental.restate_route_features(
            spark, topic_path, events_path, late_path, features_path
        )
    assert_matches_sql(restated_df, feeds_sql.ROUTE_FEATURES_LATE_RESTATE, awkward_dir)
    assert (
        unaffected_files
        and list_data_files(f"{features_path}/event_date=2025-11-03")
        == unaffected_files
    )


def test_feature_upsert_is_idempotent(spark, awkward_dir, at):
    warehouse_path, bad_lines_path = at("warehouse", "bad_lines")
    warehouse.load_route_features(
        spark, table_path(awkward_dir, "route_hours"), warehouse_path
    )
    for _ in range(2):
        report_df = warehouse.upsert_route_features(
            spark,
            table_path(awkward_dir, "feature_csv"),
            warehouse_path,
            bad_lines_path,
        )
    assert {row["change"] for row in records(report_df)} == {"updated"}
    expected = run_sql(feeds_sql.WAREHOUSE_FEATURE_UPSERT, awkward_dir).drop("change")
    assert_rows_equal(
        FolderWarehouse(warehouse_path).read(spark, "gold_features"), expected
    )
    bad_lines_sql = f"FROM feature_csv SEMI JOIN (FROM ({feeds_sql.FEATURE_CSV_SCAN}) WHERE NOT good) USING (file_id, line_no)"
    assert_rows_equal(
        spark.read.parquet(bad_lines_path), run_sql(bad_lines_sql, awkward_dir)
    )
