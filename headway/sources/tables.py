"""Input tables for the named queries, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from headway import schemas
from headway.sources.channels import read_messages

TABLES = {
    "station_messages": schemas.MESSAGE,
    "bronze_events": schemas.STATION_EVENT,
    "feed_snapshots": schemas.FEED_SNAPSHOT,
    "decoded_snapshots": schemas.DECODED_SNAPSHOT,
    "feed_events": schemas.FEED_EVENT,
    "feed_messages": schemas.MESSAGE,
    "route_hours": schemas.ROUTE_FEATURES,
    "feature_csv": schemas.CSV_LINE,
    "warehouse_stations": schemas.STATION_GOLD,
    "prediction_requests": schemas.PREDICTION_REQUEST,
    "model_runs": schemas.MODEL_RUN,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the archived topic ``name``, ready to be parsed."""
    return read_messages(spark, table_path(folder, name))
