"""Tests for channels, warehouses, CSV files and the shared folder. Hostnames and credentials are fake."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter

from headway import schemas
from headway.jobs import feeds
from headway.jobs import warehouse as loading
from headway.operators.feature_lines import REQUIRED_COLUMNS, select_valid_lines
from headway.plans import steps
from headway.plans.feeds_sql import ROUTE_HOURLY_FEATURES
from headway.sources import channels, workspace
from headway.sources.csv_files import read_csv_lines
from headway.sources.tables import table_path
from headway.sources.warehouse import CatalogWarehouse, FolderWarehouse, open_warehouse
from headway.sources.workspace import create_small_dataframe
from tests import awkward
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture(params=["folder", "catalog"])
def warehouse(request, spark, tmp_path):
    if request.param == "folder":
        return open_warehouse(str(tmp_path / "warehouse"))
    spark.sql(f"CREATE DATABASE {tmp_path.name}")
    return open_warehouse(f"catalog:{tmp_path.name}")


def test_append_gold_appends_and_returns_row_count(spark, awkward_dir, warehouse):
    rows = awkward.tables()["route_hours"]
    counts = [
        loading.append_gold(spark, table_path(awkward_dir, "route_hours"), warehouse)
        for _ in range(2)
    ]
    assert counts == [len(rows)] * 2
    assert_rows_equal(warehouse.read(spark, "gold_features"), rows * 2)


def test_typed_load_fills_missing_measures_and_ignores_extra_columns(
    spark, at, warehouse
):
    gold_df = spark.sql(
        "SELECT DATE '2025-09-01' AS event_date, '07' AS EVENT_HOUR, 3 AS max_delay_seconds, 'x' AS note"
    )
    gold_df.write.parquet(*at("gold"))
    assert [
        loading.load_route_features(spark, *at("gold"), warehouse) for _ in range(2)
    ] == [1, 1]
    loaded_df = warehouse.read(spark, "gold_features")
    assert loaded_df.schema == schemas.ROUTE_FEATURES
    assert_rows_equal(loaded_df, [("2025-09-01", "07", None, 0.0, 3.0, 0, 0)] * 2)


def test_upsert_replaces_all_matching_rows_with_null_safe_keys(spark, warehouse):
    schema = schemas.record(event_date=schemas.TEXT, figure=schemas.LONG)
    warehouse.append(
        create_small_dataframe(
            spark, [(None, 1), (None, 2), ("", 3), ("2025-09-01", 4)], schema
        ),
        "figures",
    )
    warehouse.upsert(
        create_small_dataframe(spark, [(None, 5), ("2025-09-02", 6)], schema),
        "figures",
        ["event_date"],
    )
    assert_rows_equal(
        warehouse.read(spark, "figures"),
        [(None, 5), ("", 3), ("2025-09-01", 4), ("2025-09-02", 6)],
    )
    warehouse.replace(create_small_dataframe(spark, [], schema), "figures")
    assert warehouse.read(spark, "figures").isEmpty()


def test_date_partitioned_route_gold_loads_date_as_string(spark, awkward_dir, at):
    features_path, warehouse_path = at("features", "warehouse")
    feeds.build_route_features(
        spark, table_path(awkward_dir, "feed_events"), features_path
    )
    loading.append_gold(spark, features_path, warehouse_path)
    assert_matches_sql(
        FolderWarehouse(warehouse_path).read(spark, "gold_features"),
        ROUTE_HOURLY_FEATURES,
        awkward_dir,
    )


def test_folder_warehouse_rejects_mismatched_columns(spark, at):
    warehouse = FolderWarehouse(*at("warehouse"))
    warehouse.append(spark.range(1), "numbers")
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append(spark.range(1).toDF("other"), "numbers")


@pytest.mark.parametrize("load", [loading.append_gold, loading.load_route_features])
def test_load_requires_source_and_destination(spark, awkward_dir, at, load):
    with pytest.raises(ValueError, match="No gold path"):
        load(spark, "", *at("warehouse"))
    with pytest.raises(ValueError, match="No warehouse"):
        load(spark, table_path(awkward_dir, "route_hours"), "")


def test_open_warehouse_parses_addresses():
    assert open_warehouse("catalog:lake.transit") == CatalogWarehouse("lake.transit")
    assert open_warehouse("hdfs://cluster/tables") == FolderWarehouse(
        "hdfs://cluster/tables"
    )
    url = "jdbc:postgresql://db.example/transit"
    assert open_warehouse(url).table_options("gold") == {"url": url, "dbtable": "gold"}
    bigquery = open_warehouse("connector:bigquery?dataset=rail")
    assert bigquery.table_options("gold") == {"dataset": "rail", "table": "gold"}
    assert "made-up" not in repr(
        open_warehouse("connector:snowflake?sfPassword=made-up")
    )


def test_kafka_topic_is_read_from_earliest_offset(spark):
    topic = channels.parse_channel(
        "kafka://a.example:9092,b.example:9092/delays?maxOffsetsPerTrigger=10"
    )
    assert channels.build_kafka_read_options(spark, topic) == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "delays",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "10",
    }
    columns = "binary('k') key, binary('{}') value, 2 partition, 9L offset, timestamp_seconds(5) timestamp"
    messages_df = channels.from_kafka_records(spark.sql(f"SELECT {columns}"))
    assert messages_df.schema.toNullable() == schemas.MESSAGE
    assert_rows_equal(messages_df, [(9, 2, awkward.epoch_to_datetime(5), "k", b"{}")])


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [awkward.HEADER] + [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(2, 400)
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name in ("a.csv", "b.csv")
        for line in enumerate(lines, 1)
    ]
    lines = read_csv_lines(session, str(tmp_path)).select(
        "file_id", "line_no", "line_text", "width", "places.route_id"
    )
    assert_rows_equal(lines, [(*line, 7, 3) for line in expected])


def test_csv_columns_are_resolved_by_header_name(spark, at):
    reordered_path, wrong_header_path = at("reordered.csv", "foreign.csv")
    header = ",".join(
        f'"{name}"' for name in [*reversed(schemas.ROUTE_FEATURES.names), "note"]
    )
    Path(reordered_path).write_text(
        f'{header}\n1,2,3.5,NA," R ""1"", b",07,d,x\n', encoding="utf-8-sig"
    )
    valid_df = select_valid_lines(read_csv_lines(spark, reordered_path)).drop("file_id")
    assert_rows_equal(valid_df, [(2, "d", 7, ' R "1", b', None, 3.5, 2, 1, "x")])
    Path(wrong_header_path).write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="foreign.csv lacks event_date"):
        read_csv_lines(spark, wrong_header_path, REQUIRED_COLUMNS)


def test_unnumbered_lines_are_read_directly_from_source_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{awkward.HEADER}\nd,7,R,1,2,3,4\n")
    valid_df = select_valid_lines(
        read_csv_lines(spark, str(tmp_path), numbered=False)
    ).drop("file_id")
    assert_rows_equal(valid_df, [(None, "d", 7, "R", 1.0, 2.0, 3, 4)])
    assert (tmp_path / "a.csv").as_uri() in valid_df.inputFiles()


def test_scored_csv_preserves_line_breaks(spark, tmp_path):
    stations = ["A\nB", "A\r\nB", "A\rB", '"', "", None]
    input_dir = awkward.write_tables(
        tmp_path, warehouse_stations=[(station, 2.0, 1) for station in stations]
    )
    assert_rows_equal(
        steps.scored_csv_sink(spark, input_dir),
        [(station, 2.0, 1, 2.0) for station in stations],
    )


def test_missing_bronze_column_is_reported(spark, tmp_path):
    bronze_df = create_small_dataframe(
        spark, [("Hub", 1, 1.5, None)], schemas.STATION_EVENT
    )
    bronze_df.drop("station").write.parquet(table_path(tmp_path, "bronze_events"))
    report_df = steps.expect_column_exists(spark, str(tmp_path)).filter(
        "rule = 'column_exists'"
    )
    expected = [
        ("station", False),
        ("delay_minutes", True),
        ("timestamp", True),
        ("event_time", True),
    ]
    assert_rows_equal(report_df.select("column_name", "success"), expected)


def test_republishing_batch_is_idempotent(spark, at):
    messages_df, (topic,) = create_small_dataframe(
        spark, [("k", b"1"), ("k", b"1")], schemas.OUTGOING_MESSAGE
    ), at("topic")
    assert channels.publish(messages_df, topic, "first") == 2
    received = channels.read_messages(spark, topic).toArrow()
    assert (
        channels.publish(messages_df, topic, "first")
        == channels.publish(messages_df.limit(0), topic, "second")
        == 0
    )
    assert_rows_equal(channels.read_messages(spark, f"{topic}?tasks=3"), received)


def test_messages_without_broker_metadata_are_rejected(spark, at):
    create_small_dataframe(
        spark, [("k", b"1")], schemas.OUTGOING_MESSAGE
    ).write.parquet(*at("topic"))
    with pytest.raises(
        PySparkException, match="without partition, offset and arrival time"
    ):
        channels.read_messages(spark, *at("topic")).filter(
            "broker_time IS NOT NULL"
        ).collect()


@pytest.fixture
def connector_calls(spark, monkeypatch) -> list[tuple]:
    """Stub the generic load and save methods and record each call's format, mode, options and rows."""
    calls, options_by_instance = [], {}

    def fake_options(self, **options):
        options_by_instance[self] = options
        return self

    def load(self, format):
        calls.append((format, "load", options_by_instance[self]))
        return spark.range(2)

    def save(self, format, mode, **options):
        calls.append(
            (
                format,
                mode,
                options_by_instance.get(self, options),
                [row.asDict() for row in self._df.collect()],
            )
        )

    for cls, method in [(DataFrameReader, load), (DataFrameWriter, save)]:
        monkeypatch.setattr(cls, "options", fake_options)
        monkeypatch.setattr(cls, method.__name__, method)
    return calls


@pytest.mark.parametrize(
    ("address", "connector", "options"),
    [
        (
            "connector:bigquery?dataset=rail",
            "bigquery",
            {"dataset": "rail", "table": "gold"},
        ),
        (
            "connector:snowflake?sfSchema=rail",
            "snowflake",
            {"sfSchema": "rail", "dbtable": "gold"},
        ),
        (
            "jdbc:mysql://db.example/t?ssl=true#fetchsize=9&gold/partitionColumn=id&runs/numPartitions=4",
            "jdbc",
            {
                "url": "jdbc:mysql://db.example/t?ssl=true",
                "fetchsize": "9",
                "partitionColumn": "id",
                "dbtable": "gold",
            },
        ),
    ],
)
def test_warehouse_operations_delegate_to_connector(
    spark, connector_calls, address, connector, options
):
    warehouse = open_warehouse(address)
    warehouse.create_if_missing(spark, "gold", spark.range(0).schema)
    assert warehouse.append(spark.range(5, 6), "gold") == 1
    warehouse.upsert(spark.range(1, 3), "gold", ["id"])
    connector_calls[-1][3].sort(key=lambda row: row["id"])
    assert connector_calls == [
        (connector, "ignore", options, []),
        (connector, "append", options, [{"id": 5}]),
        (connector, "load", options),
        (connector, "overwrite", options, [{"id": 0}, {"id": 1}, {"id": 2}]),
    ]


def test_publish_passes_keyed_messages_to_kafka_writer(spark, connector_calls):
    assert (
        channels.publish(
            create_small_dataframe(spark, [("k", b"{}")], schemas.OUTGOING_MESSAGE),
            "kafka://a.example/t",
        )
        == 1
    )
    options = {"topic": "t", "kafka.bootstrap.servers": "a.example"}
    assert connector_calls == [
        ("kafka", "append", options, [{"key": "k", "value": b"{}"}])
    ]


def test_upsert_does_not_rewrite_other_date_partitions(spark, warehouse):
    schema = schemas.record(event_date=schemas.TEXT, figure=schemas.LONG)
    warehouse.append(
        create_small_dataframe(spark, [("2025-09-01", 1), ("2025-09-02", 2)], schema),
        "figures",
    )
    files_before = set(warehouse.read(spark, "figures").inputFiles())
    warehouse.upsert(
        create_small_dataframe(spark, [("2025-09-02", 3)], schema),
        "figures",
        ["event_date"],
    )
    assert len(files_before & set(warehouse.read(spark, "figures").inputFiles())) == 1
    assert_rows_equal(
        warehouse.read(spark, "figures"), [("2025-09-01", 1), ("2025-09-02", 3)]
    )


def test_append_gold_returns_zero_for_empty_input(spark, tmp_path, warehouse):
    input_dir = awkward.write_tables(tmp_path / "input", route_hours=[])
    assert (
        loading.append_gold(spark, table_path(input_dir, "route_hours"), warehouse) == 0
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in workspace.spool(spark.range(3)).inputFiles()
    )
    assert workspace.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
