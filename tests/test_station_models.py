"""Tests for the station delay model, its training job and the station comparison models."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import ArrayType

from headway import schemas
from headway.jobs import station_training
from headway.models import station_model, station_profiles
from headway.models.line import Line
from headway.plans import models, stations
from headway.plans.common_sql import DATED_SILVER, TRAINING_ROWS
from headway.sources.tables import read_table, table_path
from headway.sources.warehouse import FolderWarehouse
from headway.sources.workspace import create_small_dataframe
from tests import awkward
from tests.comparing import assert_rows_equal, records, run_sql

PLAUSIBLE_EVENTS_SQL = f"""SELECT station, event_date, hour(utc) AS hour, delay_minutes AS delay
    FROM {DATED_SILVER} WHERE delay BETWEEN 0 AND 60"""


def load_training_data(input_dir: str) -> tuple[np.ndarray, np.ndarray]:
    rows = run_sql(f"FROM {TRAINING_ROWS}", input_dir)
    return rows["num_events"].to_numpy().astype(float), rows["avg_delay"].to_numpy()


def test_retrain(spark, tables_dir):
    x, y = load_training_data(tables_dir)
    slope, intercept = np.polyfit(x, y, 1)
    mae = np.abs(y - intercept - slope * x).mean()
    run_count = read_table(spark, tables_dir, "model_runs").count() + 1
    (run,) = records(models.retrain(spark, tables_dir))
    assert run.pop("run_ts") and run.pop("artifact_path")
    assert_rows_equal(
        [run],
        [
            (
                "station_delay_model",
                "warehouse_stations",
                len(x),
                slope,
                intercept,
                mae,
                run_count,
            )
        ],
    )
    assert_rows_equal(
        models.training_metrics(spark, tables_dir).select("mae"), [(mae,)]
    )
    assert models.model_run_log(spark, tables_dir).count() == run_count


def test_retrain_overwrites_model_and_metrics_and_appends_to_run_log(spark, at):
    warehouse_path, model_path, metrics_path = at("warehouse", "model", "metrics")
    warehouse = FolderWarehouse(warehouse_path)

    def train(day: int, *gold_rows: tuple):
        uppercase_df = create_small_dataframe(
            spark, gold_rows, schemas.STATION_GOLD
        ).toDF("STATION", "AVG_DELAY", "NUM_EVENTS")
        warehouse.replace(uppercase_df, "gold")
        return station_training.retrain(
            spark,
            warehouse_path,
            model_path,
            metrics_path,
            "gold",
            run_time=dt.datetime(2026, 1, day),
        )

    train(1, ("A", 1.0, 7), ("B", 4.0, 7))
    assert Line.load(spark, model_path) == Line(2, 0.0, 2.5)
    train(2, ("A", 23.0, 3), ("B", 30.0, 2))
    assert train(3, ("A", awkward.NAN, 3)) is None
    assert Line.load(spark, model_path) == Line(2, -7.0, 44.0)
    assert_rows_equal(
        spark.read.json(metrics_path), [(0.0, "2026-01-02T00:00:00+00:00")]
    )
    runs = [
        (dt.datetime(2026, 1, day, tzinfo=dt.UTC), mae)
        for day, mae in [(1, 1.5), (2, 0.0)]
    ]
    expected = [
        (run_time, "station_delay_model", "gold", 2, mae, model_path)
        for run_time, mae in runs
    ]
    assert_rows_equal(warehouse.read(spark, "model_runs"), expected)


def test_prediction_requests_require_saved_model_and_non_null_feature(
    spark, awkward_dir, at
):
    model_path, predictions_path, rejects_path = at("model", "predictions", "rejects")
    requests_path = table_path(awkward_dir, "prediction_requests")
    with pytest.raises(FileNotFoundError, match="train one first"):
        station_training.answer_requests(
            spark, requests_path, model_path, predictions_path, rejects_path
        )
    assert not os.path.exists(predictions_path)
    Line(2, 1.0, 0.0).save(spark, model_path)
    station_training.answer_requests(
        spark, requests_path, model_path, predictions_path, rejects_path
    )
    expected_rejects = [
        (*row, "num_events")
        for row in awkward.tables()["prediction_requests"]
        if row[-1] is None
    ]
    assert_rows_equal(spark.read.parquet(rejects_path), expected_rejects)


def test_incremental_daily_models_match_full_backfill(spark, awkward_dir, at):
    history_paths = table_path(awkward_dir, "bronze_events"), table_path(
        awkward_dir, "station_messages"
    )
    incremental_path, backfill_path = at("stepwise", "at_once")
    initial_models = records(
        station_training.store_daily_models(
            spark, *history_paths, incremental_path, dt.date(2025, 11, 2)
        )
    )
    assert sorted(row["model_date"] for row in initial_models) == [
        dt.date.min,
        dt.date(2025, 11, 2),
    ]
    final_models = [
        station_training.store_daily_models(spark, *history_paths, path, dt.date.max)
        for path in (incremental_path, backfill_path)
    ]
    assert_rows_equal(*final_models)


def compute_min_mae(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum mean absolute error of any linear fit.

    At least one optimal line passes through a data point, with a slope equal to the weighted median of the
    slopes to the other points.
    """
    candidate_maes = [np.abs(y - np.median(y)).mean()]
    for dx, dy in ((x - x[i], y - y[i]) for i in range(len(x) if np.ptp(x) else 0)):
        slopes = dy[dx != 0] / dx[dx != 0]
        weights = np.abs(dx[dx != 0])
        order = np.argsort(slopes)
        median_slope = slopes[order][
            np.searchsorted(weights[order].cumsum(), weights.sum() / 2)
        ]
        candidate_maes.append(np.abs(dy - median_slope * dx).mean())
    return min(candidate_maes)


def assert_near_optimal_mae(fit: dict, x: np.ndarray, y: np.ndarray) -> None:
    assert fit["rows_seen"] == len(x)
    assert fit["mae"] == pytest.approx(
        np.abs(y - fit["intercept"] - fit["slope"] * x).mean()
    )
    assert fit["mae"] <= compute_min_mae(x, y) * 1.0002 + 1e-12


def test_least_absolute_delay_fit(spark, tables_dir):
    x, y = load_training_data(tables_dir)
    (fit,) = records(models.least_absolute_delay_fit(spark, tables_dir))
    assert_near_optimal_mae(fit, x, y)
    assert fit["least_squares_mae"] == pytest.approx(
        np.abs(y - np.polyval(np.polyfit(x, y, 1), x)).mean()
    )


@pytest.mark.parametrize(
    "points",
    [
        [(3, 1.0)],
        [(5, 1.0), (5, 2.0), (5, 90.0)],
        [(1, 0.1), (2, 0.2), (7, 0.7)],
        [(1, 1.0), (2, 2.0)] * 9 + [(3, 1e6)],
    ],
    ids=["one row", "constant feature", "exact line", "wild outlier"],
)
def test_least_absolute_fit_handles_degenerate_inputs(spark, points):
    gold_df = create_small_dataframe(
        spark, [(None, y, x) for x, y in points], schemas.STATION_GOLD
    )
    assert_near_optimal_mae(
        *records(station_model.fit_least_absolute_deviations(gold_df)),
        *np.array(points).T,
    )


def test_cross_validation_handles_constant_feature_in_training_fold(spark):
    gold_df = create_small_dataframe(
        spark, [("A", 1.0, 3), ("B", 2.0, 3), (None, 7.0, 10**15)], schemas.STATION_GOLD
    )
    assert_rows_equal(
        station_model.cross_validate(gold_df).where("station IS NULL"),
        [(None, 1, 5.5, 5.5)],
    )
    assert_rows_equal(
        station_model.cross_validate(gold_df.where("station = 'A'")),
        [("A", 1, None, None)],
    )


def test_station_adjusted_delay(spark, tables_dir):
    events = run_sql(PLAUSIBLE_EVENTS_SQL, tables_dir).to_pandas()
    station_dummies = pd.get_dummies(events.station, dtype=float)
    time_dummies = pd.get_dummies(
        events[["event_date", "hour"]].astype(str), dtype=float
    )
    design_matrix = np.hstack([station_dummies, time_dummies - time_dummies.mean()])
    coefficients = dict(
        zip(
            station_dummies.columns,
            np.linalg.lstsq(design_matrix, events.delay, rcond=1e-10)[0],
            strict=False,
        )
    )
    expected = [
        (station, len(rows), rows.delay.mean(), coefficients[station])
        for station, rows in events.groupby("station")
    ]
    assert_rows_equal(
        stations.station_adjusted_delay(spark, tables_dir), expected, tolerance=1e-7
    )


def test_station_profile_clusters(spark, sample_dir):
    events = run_sql(PLAUSIBLE_EVENTS_SQL, sample_dir).to_pandas()
    delays_by_station = events.groupby("station").delay
    band_means = events.groupby(["station", events.hour // 4]).delay.mean().unstack()
    profiles = band_means.sub(delays_by_station.mean(), axis=0).fillna(0)[
        delays_by_station.size() >= 24
    ]
    result = (
        stations.station_profile_clusters(spark, sample_dir)
        .toPandas()
        .set_index("station")
        .sort_index()
    )
    assert (
        result.num_events.to_dict()
        == delays_by_station.size()[profiles.index].to_dict()
    )
    assert set(result.cluster) == {0, 1, 2, 3}
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(result.cluster) == list(distances.argmin(axis=1))
    assert np.allclose(result.distance, distances.min(axis=1))
    assert (result.distance**2).sum() <= 0.65 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("shapes", [0, 1, 4, 5])
def test_no_empty_clusters_given_enough_distinct_profiles(spark, shapes):
    peaks = [0.0, 1e-6, 2e-6, 3e-6, 50.0][:shapes] * 30
    rows = [(str(i), 24, [peak] + [0.0] * 5) for i, peak in enumerate(peaks)]
    schema = schemas.record(
        station=schemas.TEXT, num_events=schemas.LONG, profile=ArrayType(schemas.DOUBLE)
    )
    result = records(
        station_profiles.cluster_profiles(create_small_dataframe(spark, rows, schema))
    )
    assert len(result) == len(rows)
    assert {row["cluster"] for row in result} == set(range(min(shapes, 4)))
