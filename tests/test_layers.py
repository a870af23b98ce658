"""Test the bronze, silver and gold station batch jobs and the data quality suites."""

import logging
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from headway.jobs import feeds, layers
from headway.operators import quality
from headway.plans import feeds_sql
from headway.plans import layers as layer_queries
from headway.sources.layers import replace_layer
from headway.sources.tables import read_table, table_path
from tests import awkward
from tests.comparing import assert_matches_sql, assert_rows_equal, records, run_sql

BRONZE = [
    ("A", 4, 1.1),
    ("A", 4, 1.1),
    ("A", 4, 1.2),
    ("A", 61, 2.0),
    ("B", 0, 3.0),
    ("B", 60, 4.0),
]

MANIFEST_SQL = """SELECT timezone('UTC', event_time)::DATE AS event_date, count(*) AS row_count,
    count(DISTINCT station) AS stations, sum(delay_minutes)::BIGINT AS delay_sum,
    min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp FROM bronze_events GROUP BY 1"""


@pytest.fixture
def bronze(tmp_path) -> str:
    input_dir = awkward.write_tables(
        tmp_path, bronze_events=[awkward.make_event(*row) for row in BRONZE]
    )
    return table_path(input_dir, "bronze_events")


def test_refresh_logs_violations_keeps_invalid_rows_and_is_idempotent(
    spark, bronze, at, caplog
):
    caplog.set_level(logging.INFO, "headway")
    for _ in range(2):
        gold_df = layers.refresh_layers(spark, bronze, *at("silver", "gold"))
        assert_rows_equal(
            gold_df, [("A", 23.0, 3, 1, 1, False), ("B", 30.0, 2, 1, 1, False)]
        )
    assert "The silver suite failed: values_between (delay_minutes)" in caplog.text
    assert "num_events: long" in caplog.text


def test_strict_refresh_fails_before_writing_gold(spark, bronze, at):
    silver_path, gold_path = at("silver", "gold")
    with pytest.raises(layers.QualityError):
        layers.refresh_layers(spark, bronze, silver_path, gold_path, strict=True)
    assert not os.path.exists(gold_path)


def test_invalid_rows_are_quarantined_and_strict_mode_preserves_gold(
    spark, bronze, tmp_path, at
):
    silver_path, gold_path, quarantine_path = at("silver", "gold", "quarantine")
    layers.refresh_with_quarantine(
        spark, bronze, silver_path, gold_path, quarantine_path
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path),
        [(*awkward.make_event("A", 61, 2.0), "values_between")],
    )
    awkward.write_tables(tmp_path, bronze_events=[awkward.make_event("C", 1, 5.0)])
    with pytest.raises(layers.QualityError):
        layers.refresh_with_quarantine(
            spark, bronze, silver_path, gold_path, quarantine_path, strict=True
        )
    assert_rows_equal(spark.read.parquet(gold_path), [("A", 4.0, 2), ("B", 30.0, 2)])


def test_missing_column_fails_validation(spark, at):
    spark.range(3).select(F.col("id").alias("delay_minutes")).write.parquet(
        *at("silver")
    )
    expected = [
        ("column_exists", "station", None, None, False),
        ("values_between", "delay_minutes", 3, 0, True),
    ]
    assert_rows_equal(
        layers.validate_silver(spark, *at("silver")),
        [(*row, False) for row in expected],
    )
    report_df = quality.evaluate(spark.range(1), quality.silver_rules())
    assert_rows_equal(report_df.select("checked_rows", "success"), [(None, False)] * 2)


def test_range_rule_ignores_nulls_and_has_inclusive_bounds(spark):
    df = spark.sql("SELECT explode(array(0, 60, NULL)) AS delay")
    rules = [quality.values_between("delay", 0, 60)]
    assert_rows_equal(
        quality.evaluate(df, rules), [("values_between", "delay", 2, 0, True, True)]
    )
    assert [split_df.count() for split_df in quality.split_by_rules(df, rules)] == [
        3,
        0,
    ]


@pytest.mark.parametrize(
    "silver", ["{bronze}", "file://{bronze}/", "{bronze}/silver", "{bronze}/..", " "]
)
def test_job_does_not_overwrite_its_input(spark, bronze, silver):
    with pytest.raises(ValueError, match="silver path"):
        layers.build_silver(spark, bronze, silver.format(bronze=bronze))
    assert spark.read.parquet(bronze).count() == len(BRONZE)


def test_layer_preview(spark, awkward_dir):
    preview_counts = Counter(
        tuple(row.values())
        for row in records(layer_queries.layer_preview(spark, awkward_dir))
    )
    assert preview_counts.total() == 20 and preview_counts <= Counter(
        awkward.tables()["bronze_events"]
    )


def test_bronze_compaction(spark, tables_dir):
    manifest_df = layer_queries.bronze_compaction(spark, tables_dir)
    assert_matches_sql(
        manifest_df,
        f"SELECT *, 1::BIGINT AS file_count FROM ({MANIFEST_SQL})",
        tables_dir,
    )


def test_compaction_overwrites_previous_output_and_preserves_source(
    spark, awkward_dir, bronze, at
):
    source_path = table_path(awkward_dir, "bronze_events")
    source_files = set(Path(source_path).iterdir())
    layers.compact_bronze(spark, bronze, *at("compacted"))
    manifest_df = layers.compact_bronze(spark, source_path, *at("compacted"))
    assert_rows_equal(
        manifest_df.drop("file_count"), run_sql(MANIFEST_SQL, awkward_dir)
    )
    assert set(Path(source_path).iterdir()) == source_files


def test_compaction_detects_corrupted_row(spark, bronze, at, monkeypatch):
    def corrupt_and_write(df, *args):
        return replace_layer(df.replace(61, 62, "delay_minutes"), *args)

    monkeypatch.setattr(layers, "replace_layer", corrupt_and_write)
    with pytest.raises(layers.QualityError, match="Compaction read"):
        layers.compact_bronze(spark, bronze, *at("compacted"))


def test_dead_letters_preserve_raw_payload(spark, awkward_dir, at):
    rejected_df = layers.keep_rejected_messages(
        spark, table_path(awkward_dir, "station_messages"), *at("dead")
    )
    original_df = read_table(spark, awkward_dir, "station_messages").join(
        rejected_df, "msg_offset", "left_semi"
    )
    assert_rows_equal(rejected_df.drop("reason"), original_df)


def test_valid_and_rejected_feed_messages_reconcile_with_topic(spark, awkward_dir, at):
    validation_df = feeds.sort_out_messages(
        spark, table_path(awkward_dir, "feed_messages"), *at("events", "rejects")
    )
    assert_matches_sql(validation_df, feeds_sql.VALIDATE_EVENT_CONTRACT, awkward_dir)
