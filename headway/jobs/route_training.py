"""Jobs to train, select and apply the route delay model."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from headway.jobs.feeds import read_route_gold
from headway.jobs.station_training import RUN_LOG_TABLE, ModelRun, to_utc_or_now
from headway.models import route_model, route_search
from headway.models.additive import AdditiveModel
from headway.models.features import Features, infer_numeric_columns
from headway.models.route_model import (
    BASELINE_CATEGORICAL_FEATURES,
    BASELINE_NUMERIC_FEATURES,
    LABEL,
    PREDICTION,
    TEST_DAYS,
)
from headway.models.route_search import (
    DEFAULT_CANDIDATES,
    ModelCandidate,
    FittedCandidate,
)
from headway.operators.feature_lines import (
    LINE_KEY,
    REQUIRED_COLUMNS,
    select_valid_lines,
)
from headway.operators.route_features import with_time_context
from headway.schemas import DOUBLE, LONG, MODEL_RUN, ROUTE_FEATURES, TEXT, record
from headway.sources import filesystem
from headway.sources.csv_files import read_csv_lines, read_csv_table, overwrite_csv
from headway.sources.layers import validate_paths
from headway.sources.warehouse import Warehouse, open_warehouse
from headway.sources.workspace import cached, create_small_dataframe

log = logging.getLogger(__name__)

MIN_SPAN_ROWS = 30

FIT_REPORT_SCHEMA = record(
    rows_seen=LONG,
    **dict.fromkeys(BASELINE_NUMERIC_FEATURES.values(), DOUBLE),
    mae=DOUBLE,
    rmse=DOUBLE,
)
SELECTION_REPORT_SCHEMA = record(
    place=LONG,
    family=TEXT,
    features=TEXT,
    penalty=DOUBLE,
    validation_mae=DOUBLE,
    holdout_end=DateType(),
    holdout_rows=LONG,
    opponent=TEXT,
    saved_model_logged_mae=DOUBLE,
    saved_model_holdout_mae=DOUBLE,
    holdout_mae=DOUBLE,
    promoted=BooleanType(),
    artifact_path=TEXT,
)


def train_route_model(
    spark: SparkSession, csv_path: str, model_path: str, features: str | None = None
) -> DataFrame:
    """Fit the baseline route model on feature CSV files, save it, and report baseline coefficients, MAE and RMSE.

    ``features`` is a comma-separated list of input columns and defaults to all columns except the label. Extra
    CSV columns are treated as numeric if all their values are numeric, and as categorical otherwise.
    """
    validate_paths(spark, csv=csv_path, model=model_path)
    valid_df = select_valid_lines(
        read_csv_lines(spark, csv_path, REQUIRED_COLUMNS, numbered=False)
    ).drop(*LINE_KEY)
    with cached(route_model.fill_missing(valid_df)) as filled_df:
        train_df = infer_numeric_columns(
            filled_df, filled_df.columns[len(ROUTE_FEATURES) :]
        )
        model = route_model.fit_baseline(train_df, _parse_name_list(features))
        residual = F.col(LABEL) - F.col(PREDICTION)
        metric_exprs = (
            F.count("*"),
            F.avg(F.abs(residual)),
            F.sqrt(F.avg(residual * residual)),
        )
        rows_seen, mae, rmse = (
            route_search.add_prediction(model, train_df, PREDICTION)
            .agg(*metric_exprs)
            .first()
        )
    if not rows_seen:
        log.warning("%s has no good lines; the saved model stays as it is", csv_path)
        return create_small_dataframe(spark, [], FIT_REPORT_SCHEMA)
    model.save(model_path)
    return create_small_dataframe(
        spark,
        [(rows_seen, *map(model.slopes.get, BASELINE_NUMERIC_FEATURES), mae, rmse)],
        FIT_REPORT_SCHEMA,
    )


def train_route_model_on_gold(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    features: str | None = None,
) -> None:
    """Fit the baseline route model on the route gold layer and save it.

    ``features`` is a comma-separated list of input columns and defaults to all columns except the label.
    A model trained on empty input predicts null for every row.
    """
    validate_paths(spark, features=features_path, model=model_path)
    train_df = route_model.fill_missing(read_route_gold(spark, features_path))
    route_model.fit_baseline(train_df, _parse_name_list(features)).save(model_path)


def score_features(
    spark: SparkSession, csv_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Score labelled or unlabelled feature CSV files and overwrite the CSV output.

    Each valid line is written with its position, imputed values, any extra columns and ``predicted_avg_delay``.
    """
    validate_paths(spark, csv=csv_path, model=model_path, output=output_path)
    model = route_search.load_route_model(spark, model_path)
    features_df = route_model.fill_missing(
        select_valid_lines(read_csv_lines(spark, csv_path, REQUIRED_COLUMNS))
    )
    return overwrite_csv(
        route_search.add_prediction(model, features_df, PREDICTION), output_path
    )


def export_train_and_score(
    spark: SparkSession,
    features_path: str,
    csv_path: str,
    model_path: str,
    output_path: str,
    features: str | None = None,
) -> DataFrame:
    """Export the route gold layer with time context as CSV, then train on and score the exported files.

    ``features`` is a comma-separated list of input columns and defaults to all columns except the label.
    Dates and routes are categorical; other column types are inferred from their values. The output contains
    every column, with missing values imputed, plus ``predicted_avg_delay``.
    """
    validate_paths(
        spark,
        features=features_path,
        csv=csv_path,
        model=model_path,
        output=output_path,
    )
    overwrite_csv(with_time_context(read_route_gold(spark, features_path)), csv_path)
    with cached(read_csv_table(spark, csv_path)) as raw_df:
        typed_df = infer_numeric_columns(
            raw_df,
            [
                name
                for name in raw_df.columns
                if name not in BASELINE_CATEGORICAL_FEATURES
            ],
        )
        filled_df = Features([], [LABEL]).fill(
            Features.choose(typed_df, LABEL).fill(typed_df)
        )
        route_model.fit_baseline(filled_df, _parse_name_list(features)).save(model_path)
        return overwrite_csv(
            AdditiveModel.load(spark, model_path).predict(filled_df, PREDICTION),
            output_path,
        )


def _parse_name_list(names: str | None) -> list[str] | None:
    return None if names is None else [name.strip() for name in names.split(",")]


def select_route_model(
    spark: SparkSession,
    features_path: str,
    warehouse: Warehouse | str,
    versions_path: str,
    run_time: dt.datetime | None = None,
    span_days: int = TEST_DAYS,
    min_rows: int = MIN_SPAN_ROWS,
    *,
    candidates: Sequence[ModelCandidate] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Select a challenger route model and promote it only if its holdout MAE is lower than the champion's.

    The last ``span_days`` calendar days form the holdout set, and the preceding span is the validation set used
    to rank candidates. The job fails unless the training, validation and holdout sets each have at least
    ``min_rows`` rows; sparse trailing dates are skipped. The best candidate is refitted on all pre-holdout rows
    and compared with the champion (``opponent`` in the report): the latest model in the run log, or a fallback
    if that model is missing. Promotion saves and logs a new version. Returns the candidate ranking, with the
    promotion result on the top-ranked row.
    """
    validate_paths(spark, features=features_path, versions=versions_path)
    registry = open_warehouse(warehouse)
    run_ts = to_utc_or_now(run_time)
    last_run = _get_latest_route_run(spark, registry)
    labelled_df = route_model.fill_missing(
        route_model.filter_labelled_hours(read_route_gold(spark, features_path))
    )
    with cached(labelled_df.hint("rebalance")) as df:
        end_day = route_model.find_holdout_end_day(df, span_days, min_rows)
        if end_day is None:
            raise ValueError(
                f"{features_path} has no two spans of {span_days} days with {min_rows} rows in and before"
            )
        train_val_df, holdout_df = _split_by_day(
            _split_by_day(df, end_day)[0], end_day - span_days
        )
        ranking = route_search.rank_candidates(
            candidates, *_split_by_day(train_val_df, end_day - 2 * span_days)
        )
        champion_source, champion = _load_champion_model(last_run, train_val_df)
        holdout_fields = (
            dt.date(1970, 1, 1) + dt.timedelta(end_day),
            holdout_df.count(),
            champion_source,
        )
        challenger = route_search.fit_candidate(ranking[0][0], train_val_df)
        rows_seen, label_mean = train_val_df.agg(F.count("*"), F.avg(LABEL)).first()
        challenger_mae = route_search.mean_absolute_error(
            challenger, holdout_df, label_mean
        )
        champion_mae = route_search.mean_absolute_error(
            champion, holdout_df, label_mean
        )
        promoted = challenger_mae < champion_mae
        artifact_path = (
            f"{versions_path}/{run_ts:%Y%m%dT%H%M%S%f}" if promoted else None
        )
        if promoted:
            challenger.save(artifact_path)
            training_mae = route_search.mean_absolute_error(
                challenger, train_val_df, label_mean
            )
            run = ModelRun(
                run_ts,
                route_model.MODEL_NAME,
                features_path,
                rows_seen,
                training_mae,
                artifact_path,
            )
            run.append_to_log(spark, registry)

    log.info(
        "Holdout error %.2f s against %.2f s for the saved model; promoted: %s",
        challenger_mae,
        champion_mae,
        promoted,
    )
    shared_fields = (*holdout_fields, last_run.mae if last_run else None, champion_mae)
    report_rows = []
    for rank, (candidate, validation_mae) in enumerate(ranking, 1):
        promotion_fields = (
            (challenger_mae, promoted, artifact_path)
            if rank == 1
            else (None, False, None)
        )
        report_rows.append(
            (
                rank,
                *astuple(candidate),
                validation_mae,
                *shared_fields,
                *promotion_fields,
            )
        )
    return create_small_dataframe(spark, report_rows, SELECTION_REPORT_SCHEMA)


def _split_by_day(df: DataFrame, cutoff_day: int) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.unix_date("day") <= cutoff_day), df.filter(
        F.unix_date("day") > cutoff_day
    )


def _get_latest_route_run(spark: SparkSession, registry: Warehouse) -> Row | None:
    registry.create_if_missing(spark, RUN_LOG_TABLE, MODEL_RUN)
    runs_df = registry.read(spark, RUN_LOG_TABLE).filter(
        F.col("model_name") == route_model.MODEL_NAME
    )
    return (
        runs_df.orderBy(F.desc("run_ts"), "mae").select("mae", "artifact_path").first()
    )


def _load_champion_model(
    last_run: Row | None, train_df: DataFrame
) -> tuple[str, AdditiveModel | FittedCandidate]:
    """Return the champion's source and model, fitting a fallback if no saved model exists.

    The logged MAE cannot be used instead, because it was measured on different rows.
    """
    if (
        last_run
        and last_run.artifact_path
        and filesystem.exists(train_df.sparkSession, last_run.artifact_path)
    ):
        return "saved", route_search.load_route_model(
            train_df.sparkSession, last_run.artifact_path
        )
    log.warning(
        "The run log names no route model that still exists; a linear model stands in for it"
    )
    return "stand_in", route_model.fit_without_max_delay(train_df)
