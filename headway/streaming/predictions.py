"""Streaming inference for prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from headway.jobs.station_training import DAILY_MODEL_SCHEMA
from headway.models.line import require_model
from headway.models.station_model import predict_by_date
from headway.schemas import DOUBLE, LONG, PREDICTION_REQUEST, record
from headway.sources.channels import Channel, stream_table
from headway.sources.layers import validate_paths, read_layer
from headway.streaming.running import (
    DEFAULT_TRIGGER,
    batch_writer,
    run_stream,
    write_batch,
)

DATED_PREDICTION = record(
    request_id=LONG, num_events=LONG, model_date=DateType(), predicted_delay=DOUBLE
)


def serve_predictions(
    spark: SparkSession,
    requests: Channel | str,
    models_path: str,
    predictions_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Score each request exactly once with the stored model for its date. Every batch reloads the latest models."""
    validate_paths(
        spark,
        models=models_path,
        predictions=predictions_path,
        checkpoint=checkpoint_path,
    )
    require_model(spark, models_path)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        write_batch(
            predict_by_date(
                batch_df, read_layer(spark, models_path, DAILY_MODEL_SCHEMA)
            ),
            predictions_path,
            batch_name,
        )

    stream = stream_table(spark, requests, PREDICTION_REQUEST)
    run_stream(spark, batch_writer(stream, process_batch), checkpoint_path, trigger)
    return read_layer(spark, predictions_path, DATED_PREDICTION)
