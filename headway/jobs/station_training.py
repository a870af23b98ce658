"""Jobs to train, log and apply the station delay model."""

import datetime as dt
import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from headway.jobs import layers
from headway.models import station_model
from headway.models.line import Line, fit_ols
from headway.models.station_model import FEATURE, LABEL
from headway.schemas import (
    DOUBLE,
    LONG,
    MODEL_RUN,
    PREDICTION_REQUEST,
    STATION_EVENT,
    TEXT,
    record,
)
from headway.sources.channels import Channel, read_messages
from headway.sources.layers import (
    validate_paths,
    unique_attempt_options,
    read_layer,
    replace_layer,
)
from headway.sources.warehouse import Warehouse, open_warehouse
from headway.sources.workspace import create_small_dataframe

log = logging.getLogger(__name__)

TRAINING_TABLE = "warehouse_stations"
RUN_LOG_TABLE = "model_runs"

METRICS_SCHEMA = record(mae=DOUBLE, timestamp=TEXT)
DAILY_MODEL_SCHEMA = record(
    model_date=DateType(), rows_seen=LONG, slope=DOUBLE, intercept=DOUBLE
)


@dataclass(frozen=True)
class ModelRun:
    """One row of the run log."""

    run_ts: dt.datetime
    model_name: str
    source_table: str
    rows_seen: int
    mae: float
    artifact_path: str

    def append_to_log(self, spark: SparkSession, warehouse: Warehouse) -> None:
        """Append this run to the run log table in ``warehouse``."""
        warehouse.append(
            create_small_dataframe(spark, [astuple(self)], MODEL_RUN), RUN_LOG_TABLE
        )


def to_utc_or_now(timestamp: dt.datetime | None) -> dt.datetime:
    """Convert ``timestamp`` to UTC, or return the current time if it is None. Naive datetimes are treated as UTC."""
    if timestamp is None:
        return dt.datetime.now(dt.UTC)
    return (
        timestamp.astimezone(dt.UTC)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=dt.UTC)
    )


def retrain(
    spark: SparkSession,
    warehouse: Warehouse | str,
    model_path: str,
    metrics_path: str,
    source_table: str = TRAINING_TABLE,
    log_warehouse: Warehouse | str | None = None,
    run_time: dt.datetime | None = None,
) -> ModelRun | None:
    """Run the daily training job: fit the model, overwrite the saved model and metrics, and log the run.

    The run is logged to ``log_warehouse``, which defaults to ``warehouse``. If there are no training rows,
    nothing is written and None is returned.
    """
    validate_paths(spark, model=model_path, metrics=metrics_path)
    train_df = station_model.filter_training_rows(
        open_warehouse(warehouse).read(spark, source_table)
    )
    model = fit_ols(train_df, FEATURE, LABEL)
    if model is None:
        log.warning(
            "%s has no usable rows; the saved model stays as it is", source_table
        )
        return None
    mae = model.mean_absolute_error(train_df, FEATURE, LABEL)
    run = ModelRun(
        to_utc_or_now(run_time),
        station_model.MODEL_NAME,
        source_table,
        model.rows_seen,
        mae,
        model_path,
    )
    model.save(spark, model_path)
    create_small_dataframe(
        spark, [(mae, run.run_ts.isoformat())], METRICS_SCHEMA
    ).write.mode("overwrite").json(metrics_path)
    run.append_to_log(spark, open_warehouse(log_warehouse or warehouse))
    log.info(
        "Trained on %d rows with a mean absolute error of %.4f minutes",
        model.rows_seen,
        mae,
    )
    return run


def answer_requests(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    predictions_path: str,
    rejects_path: str,
) -> DataFrame:
    """Score prediction requests with the saved model. Requests with null ``num_events`` go to ``rejects_path``."""
    validate_paths(
        spark,
        requests=requests_path,
        model=model_path,
        predictions=predictions_path,
        rejects=rejects_path,
    )
    model = Line.load(spark, model_path)
    requests_df = spark.read.schema(PREDICTION_REQUEST).parquet(requests_path)
    replace_layer(
        requests_df.filter(F.col(FEATURE).isNull()).withColumn(
            "reason", F.lit(FEATURE)
        ),
        rejects_path,
    )
    return replace_layer(
        station_model.predict(requests_df.drop("requested_at"), model), predictions_path
    )


def refresh_and_retrain(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    warehouse: Warehouse | str,
    model_path: str,
    metrics_path: str,
    table: str = TRAINING_TABLE,
) -> DataFrame:
    """Rebuild silver and gold, reload the training table, retrain, and predict each station's delay."""
    validate_paths(
        spark,
        bronze=bronze_path,
        silver=silver_path,
        gold=gold_path,
        model=model_path,
        metrics=metrics_path,
    )
    destination = open_warehouse(warehouse)
    layers.build_silver(spark, bronze_path, silver_path)
    gold_df = layers.build_gold(spark, silver_path, gold_path)
    destination.replace(gold_df, table)
    run = retrain(spark, destination, model_path, metrics_path, table)
    if run is None:
        return gold_df.withColumns(
            dict.fromkeys(["predicted_delay", "mae"], F.lit(None).cast("double"))
        )
    return station_model.predict(gold_df, Line.load(spark, model_path)).withColumn(
        "mae", F.lit(run.mae)
    )


def store_daily_models(
    spark: SparkSession,
    bronze_path: str,
    source: Channel | str,
    models_path: str,
    through: dt.date | None = None,
) -> DataFrame:
    """Append one model per date, up to and including ``through`` (default: today), to the model versions table.

    Stored versions are immutable, so a streaming query can read the table while new versions are appended.
    """
    validate_paths(spark, bronze=bronze_path, models=models_path)
    bronze_df = (
        spark.read.schema(STATION_EVENT)
        .parquet(bronze_path)
        .select(*STATION_EVENT.names)
    )
    end_date = (through or to_utc_or_now(None).date()).isoformat()
    models_df = station_model.fit_daily_models(
        bronze_df, read_messages(spark, source)
    ).filter(F.col("model_date") <= end_date)
    new_models_df = models_df.join(
        read_layer(spark, models_path, DAILY_MODEL_SCHEMA), "model_date", "left_anti"
    )
    new_models_df.hint("rebalance").write.mode("append").options(
        **unique_attempt_options()
    ).parquet(models_path)
    return read_layer(spark, models_path, DAILY_MODEL_SCHEMA)
