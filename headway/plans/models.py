"""Query plans that train, evaluate and apply the station and route delay models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.jobs import route_training, station_training
from headway.jobs.station_training import RUN_LOG_TABLE
from headway.models import forecasting, route_model, station_model
from headway.models.line import Line, fit_ols
from headway.operators.feature_lines import REQUIRED_COLUMNS
from headway.schemas import DOUBLE, LONG, ROUTE_FEATURES, TEXT, TIME, record
from headway.sources.tables import read_table, table_path
from headway.sources.warehouse import FolderWarehouse
from headway.sources.workspace import new_paths, create_small_dataframe

_RETRAINING = record(
    model_name=TEXT,
    source_table=TEXT,
    rows_seen=LONG,
    slope=DOUBLE,
    intercept=DOUBLE,
    mae=DOUBLE,
    log_rows=LONG,
    run_ts=TIME,
    artifact_path=TEXT,
)
_ANSWER = record(request_id=LONG, num_events=LONG, predicted_delay=DOUBLE)


def _copy_run_log(spark: SparkSession, sf_dir: str) -> FolderWarehouse:
    registry = FolderWarehouse(*new_paths(spark, "warehouse"))
    registry.append(read_table(spark, sf_dir, "model_runs"), RUN_LOG_TABLE)
    return registry


def retrain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily retraining job and return the saved coefficients, MAE and updated run log row count."""
    registry = _copy_run_log(spark, sf_dir)
    model_path, metrics_path = new_paths(spark, "model", "metrics")
    run = station_training.retrain(
        spark, FolderWarehouse(sf_dir), model_path, metrics_path, log_warehouse=registry
    )
    if run is None:
        return create_small_dataframe(spark, [], _RETRAINING)
    summary = {
        **vars(run),
        **vars(Line.load(spark, model_path)),
        "log_rows": registry.read(spark, RUN_LOG_TABLE).count(),
    }
    return create_small_dataframe(
        spark, [tuple(summary[name] for name in _RETRAINING.names)], _RETRAINING
    )


def training_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain the station model and return the run's JSON metrics record: its error and UTC timestamp."""
    model_path, metrics_path, registry_path = new_paths(
        spark, "model", "metrics", "warehouse"
    )
    if (
        station_training.retrain(
            spark,
            FolderWarehouse(sf_dir),
            model_path,
            metrics_path,
            log_warehouse=registry_path,
        )
        is None
    ):
        return create_small_dataframe(spark, [], station_training.METRICS_SCHEMA)
    return spark.read.schema(station_training.METRICS_SCHEMA).json(metrics_path)


def model_run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain the station model and return the updated run log."""
    registry = _copy_run_log(spark, sf_dir)
    model_path, metrics_path = new_paths(spark, "model", "metrics")
    station_training.retrain(
        spark, FolderWarehouse(sf_dir), model_path, metrics_path, log_warehouse=registry
    )
    return registry.read(spark, RUN_LOG_TABLE)


def predict_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the station model, then score each request that has an event count."""
    model_path, predictions_path, rejects_path = new_paths(
        spark, "model", "predictions", "rejects"
    )
    training_df = station_model.filter_training_rows(
        read_table(spark, sf_dir, "warehouse_stations")
    )
    model = fit_ols(training_df, station_model.FEATURE, station_model.LABEL)
    if model is None:
        return create_small_dataframe(spark, [], _ANSWER)
    model.save(spark, model_path)
    requests_path = table_path(sf_dir, "prediction_requests")
    return station_training.answer_requests(
        spark, requests_path, model_path, predictions_path, rejects_path
    )


def prediction_request_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily requests outside the training range, where the unclamped station model extrapolates."""
    requests_df = read_table(spark, sf_dir, "prediction_requests")
    gold_df = read_table(spark, sf_dir, "warehouse_stations")
    return station_model.compute_request_coverage(requests_df, gold_df)


def bronze_to_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild gold from bronze, load the warehouse, retrain, and return each station's predicted delay."""
    output_paths = new_paths(spark, "silver", "gold", "warehouse", "model", "metrics")
    return station_training.refresh_and_retrain(
        spark, table_path(sf_dir, "bronze_events"), *output_paths
    )


def least_absolute_delay_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the station model to minimize the reported metric, MAE, and compare it with least squares."""
    return station_model.fit_least_absolute_deviations(
        read_table(spark, sf_dir, "warehouse_stations")
    )


def delay_model_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the station model's error per station using leave-one-station-out cross-validation."""
    return station_model.cross_validate(read_table(spark, sf_dir, "warehouse_stations"))


def fit_formula_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the baseline route model on the feature files and return its coefficients and training errors."""
    return route_training.train_route_model(
        spark, table_path(sf_dir, "feature_csv"), *new_paths(spark, "model")
    )


def batch_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a baseline route model on route gold, save it, and use it to score the feature files."""
    model_path, scored_path = new_paths(spark, "model", "scored")
    route_training.train_route_model_on_gold(
        spark, table_path(sf_dir, "route_hours"), model_path, ",".join(REQUIRED_COLUMNS)
    )
    return route_training.score_features(
        spark, table_path(sf_dir, "feature_csv"), model_path, scored_path
    )


def route_gold_to_scored_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export route gold to CSV with day-part and previous-hour delay features, then train on it and score it."""
    output_paths = new_paths(spark, "export", "model", "scored")
    scored_df = route_training.export_train_and_score(
        spark, table_path(sf_dir, "route_hours"), *output_paths
    )
    column_types = {field.name: field.dataType for field in ROUTE_FEATURES}
    column_types |= {
        "event_hour": LONG,
        "day_part": TEXT,
        "previous_delay": DOUBLE,
        route_model.PREDICTION: DOUBLE,
    }
    return scored_df.select(
        *(F.col(name).cast(data_type) for name, data_type in column_types.items())
    )


def route_model_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the route model's daily holdout error on the last week, excluding the column that leaks the label."""
    return route_model.compute_holdout_errors(read_table(spark, sf_dir, "route_hours"))


def route_alert_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress each route's delay on the number of network alerts."""
    return route_model.fit_alert_sensitivity(read_table(spark, sf_dir, "route_hours"))


def route_model_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank candidate route models by validation error and report whether the best replaced the saved model.

    Return an empty report if there are no labelled hours.
    """
    if route_model.filter_labelled_hours(
        read_table(spark, sf_dir, "route_hours")
    ).isEmpty():
        return create_small_dataframe(spark, [], route_training.SELECTION_REPORT_SCHEMA)
    features_path = table_path(sf_dir, "route_hours")
    registry = _copy_run_log(spark, sf_dir)
    return route_training.select_route_model(
        spark, features_path, registry, *new_paths(spark, "versions")
    )


def next_hour_delay_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-hour-ahead forecasts and actuals of each route's mean delay for the last week."""
    return forecasting.forecast_next_hour(read_table(spark, sf_dir, "route_hours"))


def late_trip_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that a trip ends over five minutes late, given its first observation.

    Only trips from the last two days are scored.
    """
    return forecasting.predict_late_trip_probabilities(
        read_table(spark, sf_dir, "feed_events")
    )
