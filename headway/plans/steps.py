"""Query plans that run individual job steps in isolation to inspect intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import schemas
from headway.models import route_model, station_model
from headway.models.features import Features
from headway.models.line import Line, fit_ols, fit_ols_by_group
from headway.models.station_model import FEATURE, LABEL
from headway.operators import feed_events, quality, route_features, station_events
from headway.operators.event_validation import select_valid_rows, validate_events
from headway.operators.feature_lines import select_valid_lines
from headway.sources.channels import publish, stream_messages, stream_table
from headway.sources.csv_files import overwrite_csv
from headway.sources.layers import read_layer, replace_layer
from headway.sources.tables import read_table, read_topic, table_path
from headway.sources.warehouse import FolderWarehouse
from headway.sources.workspace import new_paths
from headway.streaming.running import CATCH_UP_TRIGGER, parquet_writer, run_stream


def _materialize_stream(stream_df: DataFrame) -> DataFrame:
    spark = stream_df.sparkSession
    sink_path, checkpoint_path = new_paths(spark, "sink", "checkpoint")
    run_stream(
        spark, parquet_writer(stream_df, sink_path), checkpoint_path, CATCH_UP_TRIGGER
    )
    return read_layer(spark, sink_path, stream_df.schema)


def _read_bronze_with_inferred_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read bronze with the schema inferred from its files, since the declared schema would mask a missing column."""
    return spark.read.parquet(table_path(sf_dir, "bronze_events"))


def message_stream_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the station topic as a new subscriber and return each message's partition, offset, broker time and size."""
    messages_df = stream_messages(spark, table_path(sf_dir, "station_messages"))
    return _materialize_stream(
        messages_df.select(
            *schemas.MESSAGE_KEY, "broker_time", F.length("value").alias("value_bytes")
        )
    )


def bronze_stream_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream station events to the checkpointed Parquet sink and read them back."""
    return _materialize_stream(
        stream_table(spark, table_path(sf_dir, "bronze_events"), schemas.STATION_EVENT)
    )


def layer_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the full bronze layer."""
    return read_table(spark, sf_dir, "bronze_events")


def layer_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed gold with the existing warehouse metrics, then overwrite it with metrics recomputed from bronze."""
    (gold_path,) = new_paths(spark, "gold")
    replace_layer(read_table(spark, sf_dir, "warehouse_stations"), gold_path)
    silver_df = station_events.deduplicate_events(layer_scan(spark, sf_dir))
    return replace_layer(station_events.compute_station_metrics(silver_df), gold_path)


def parse_station_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the three event fields of each station message; missing or wrongly typed fields become null."""
    parsed_df = station_events.parse_messages(
        read_topic(spark, sf_dir, "station_messages")
    )
    return parsed_df.select(*schemas.MESSAGE_KEY, *schemas.STATION_EVENT_KEY)


def drop_incomplete_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop parsed station messages that are missing any of the three event fields."""
    return station_events.drop_incomplete(parse_station_events(spark, sf_dir))


def derive_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add an event time with second precision to the complete station messages."""
    return station_events.with_event_time(drop_incomplete_events(spark, sf_dir))


def expect_column_exists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each station event column exists in bronze and contains no nulls."""
    rules = [quality.column_exists(name) for name in schemas.STATION_EVENT.names]
    rules += [quality.values_not_null(name) for name in schemas.STATION_EVENT.names]
    return quality.evaluate(_read_bronze_with_inferred_schema(spark, sf_dir), rules)


def expect_values_between(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bronze rows, including duplicates, whose delay is outside the valid range."""
    rule = quality.values_between(
        "delay_minutes", schemas.MIN_DELAY_MINUTES, schemas.MAX_DELAY_MINUTES
    )
    return quality.evaluate(_read_bronze_with_inferred_schema(spark, sf_dir), [rule])


def stamp_fetch_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each decoded snapshot's fetch time as the timestamp string used in its events."""
    snapshots_df = feed_events.with_feed_timestamp(
        read_table(spark, sf_dir, "decoded_snapshots")
    )
    return snapshots_df.select("snapshot_id", "feed_timestamp_utc")


def union_feed_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the union of trip updates and alerts from the decoded snapshots, including duplicates."""
    return feed_events.normalize(read_table(spark, sf_dir, "decoded_snapshots")).drop(
        "snapshot_id"
    )


def trip_update_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trip, route, first stop and delay of each trip update in the decoded snapshots."""
    return feed_events.filter_trip_updates(union_feed_events(spark, sf_dir))


def service_alert_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cause and effect of each alert in the decoded snapshots."""
    return feed_events.filter_service_alerts(union_feed_events(spark, sf_dir))


def pack_raw_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the ``raw`` payload of each data lake event from its fields."""
    return feed_events.with_raw_payload(read_table(spark, sf_dir, "feed_events"))


def event_message_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the valid data lake events to a topic as keyed JSON messages and read them back."""
    (topic_path,) = new_paths(spark, "topic")
    valid_df = select_valid_rows(
        validate_events(read_table(spark, sf_dir, "feed_events"))
    )
    publish(feed_events.to_messages(valid_df), topic_path)
    return read_layer(spark, topic_path, schemas.OUTGOING_MESSAGE).withColumn(
        "value", F.col("value").cast("string")
    )


def conform_warehouse_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform route gold to the seven-column warehouse schema without loading it."""
    return route_features.conform_to_warehouse_schema(
        read_table(spark, sf_dir, "route_hours")
    )


def fill_missing_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing values in the valid feature file rows to produce the route model's input."""
    return route_model.fill_missing(
        select_valid_lines(read_table(spark, sf_dir, "feature_csv"))
    )


def warehouse_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the station, mean delay and event count columns from the warehouse training table."""
    return station_model.select_gold_columns(
        FolderWarehouse(sf_dir).read(spark, "warehouse_stations")
    )


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training row's label, categorical columns and a feature vector of the remaining columns."""
    training_df = station_model.filter_training_rows(warehouse_scan(spark, sf_dir))
    features = Features.choose(training_df, LABEL)
    return training_df.select(
        *features.categories,
        features.vector().alias("features"),
        F.col(LABEL).alias("label")
    )


def fit_delay_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an OLS regression of station mean delay on event count."""
    return fit_ols_by_group(
        station_model.filter_training_rows(warehouse_scan(spark, sf_dir)),
        FEATURE,
        LABEL,
    )


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload the station model, then score the training rows with it."""
    training_df = station_model.filter_training_rows(warehouse_scan(spark, sf_dir))
    model = fit_ols(training_df, FEATURE, LABEL)
    if model is None:
        return training_df.withColumn("predicted_delay", F.lit(None).cast("double"))
    (model_path,) = new_paths(spark, "model")
    model.save(spark, model_path)
    return station_model.predict(training_df, Line.load(spark, model_path))


def model_mae(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved station model's mean absolute error on its training rows."""
    abs_error = F.abs(F.col(LABEL) - F.col("predicted_delay"))
    return model_roundtrip(spark, sf_dir).agg(
        F.count("*").alias("rows_seen"), F.avg(abs_error).alias("mae")
    )


def scored_csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the scored training rows to CSV and read them back."""
    return overwrite_csv(model_roundtrip(spark, sf_dir), *new_paths(spark, "scored"))
