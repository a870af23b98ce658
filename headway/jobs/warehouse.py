"""Jobs to load hourly route features into a warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.jobs import feeds
from headway.operators.feature_lines import LINE_KEY, REQUIRED_COLUMNS, parse_lines
from headway.operators.merging import join_null_safe, get_latest_per_key
from headway.operators.route_features import conform_to_warehouse_schema
from headway.schemas import ROUTE_FEATURES, ROUTE_KEY
from headway.sources.csv_files import read_csv_lines
from headway.sources.layers import validate_paths, replace_layer
from headway.sources.warehouse import Warehouse, open_warehouse
from headway.sources.workspace import cached, materialize, spool

log = logging.getLogger(__name__)

FEATURE_TABLE = "gold_features"


def append_gold(
    spark: SparkSession,
    gold_path: str,
    warehouse: Warehouse | str,
    table: str = FEATURE_TABLE,
) -> int:
    """Append gold Parquet data to a warehouse table unchanged. Returns the number of rows loaded."""
    validate_paths(spark, gold=gold_path)
    return _append(
        feeds.read_route_gold(spark, gold_path), open_warehouse(warehouse), table
    )


def load_route_features(
    spark: SparkSession,
    gold_path: str,
    warehouse: Warehouse | str,
    table: str = FEATURE_TABLE,
) -> int:
    """Conform the route gold layer to the seven-column warehouse schema and append it to ``table``.

    Creates the table if it is missing. Returns the number of rows inserted.
    """
    validate_paths(spark, gold=gold_path)
    return _insert_conformed(
        feeds.read_route_gold(spark, gold_path), open_warehouse(warehouse), table
    )


def load_snapshots(
    spark: SparkSession,
    snapshots_path: str,
    events_path: str,
    rejects_path: str,
    features_path: str,
    warehouse: Warehouse | str,
    table: str = FEATURE_TABLE,
) -> int:
    """Extract events from binary snapshots, build route features and load them. Returns the number of rows loaded."""
    validate_paths(
        spark,
        snapshots=snapshots_path,
        events=events_path,
        rejects=rejects_path,
        features=features_path,
    )
    destination = open_warehouse(warehouse)
    feeds.extract_events(spark, snapshots_path, events_path, rejects_path)
    return _insert_conformed(
        feeds.build_route_features(spark, events_path, features_path),
        destination,
        table,
    )


def upsert_route_features(
    spark: SparkSession,
    csv_path: str,
    warehouse: Warehouse | str,
    bad_lines_path: str,
    table: str = FEATURE_TABLE,
) -> DataFrame:
    """Upsert restated features from CSV exports, keeping the most recently exported valid line per key.

    Invalid lines go to ``bad_lines_path``. Returns each upserted key with its ``change``: updated or inserted.
    """
    validate_paths(spark, csv=csv_path, bad_lines=bad_lines_path)
    destination = open_warehouse(warehouse)
    destination.create_if_missing(spark, table, ROUTE_FEATURES)
    with cached(
        parse_lines(read_csv_lines(spark, csv_path, REQUIRED_COLUMNS)).drop(
            "fields", "places"
        )
    ) as parsed_df:
        replace_layer(
            parsed_df.filter(~F.col("good")).select(*LINE_KEY, "line_text"),
            bad_lines_path,
        )
        restated_df = conform_to_warehouse_schema(
            parsed_df.filter("good").withColumn("event_hour", F.col("hour_text")),
            *LINE_KEY
        )
        latest_df = spool(
            get_latest_per_key(restated_df, ROUTE_KEY, LINE_KEY).drop(*LINE_KEY)
        )
    report_df = materialize(
        _flag_existing_keys(destination.read(spark, table), latest_df)
    )
    destination.upsert(latest_df, table, ROUTE_KEY)
    return report_df


def _flag_existing_keys(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Flag each source key as updated or inserted. The target is queried only for the source's date range and null dates."""
    event_date = F.col("event_date")
    in_range_df = target_df.filter(
        event_date.isNull()
        | event_date.between(
            *source_df.agg(F.min(event_date), F.max(event_date)).first()
        )
    )
    existing_keys_df = in_range_df.select(
        *ROUTE_KEY, F.lit("updated").alias("change")
    ).distinct()
    return join_null_safe(
        source_df.select(*ROUTE_KEY), existing_keys_df, ROUTE_KEY, "left"
    ).fillna("inserted", ["change"])


def _insert_conformed(features_df: DataFrame, warehouse: Warehouse, table: str) -> int:
    warehouse.create_if_missing(features_df.sparkSession, table, ROUTE_FEATURES)
    return _append(conform_to_warehouse_schema(features_df), warehouse, table)


def _append(df: DataFrame, warehouse: Warehouse, table: str) -> int:
    row_count = warehouse.append(df, table)
    log.info("Loaded %d rows into %s", row_count, table)
    return row_count
