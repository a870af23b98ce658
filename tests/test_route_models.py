"""Test route models against NumPy least squares, and forecast accuracy on holdout data."""

import datetime as dt
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from headway import schemas
from headway.jobs import route_training
from headway.jobs.station_training import ModelRun
from headway.models import additive, forecasting
from headway.models.additive import AdditiveModel, fit_additive
from headway.models.line import Line
from headway.models.route_model import (
    BASELINE_CATEGORICAL_FEATURES,
    BASELINE_NUMERIC_FEATURES,
    COUNT_FEATURES,
    LABEL,
)
from headway.models.route_search import ModelCandidate
from headway.plans import models
from headway.plans.common_sql import TRIPS_WITH_FETCH_TIME, is_finite
from headway.plans.steps_sql import FILL_MISSING_FEATURES
from headway.sources.tables import read_table, table_path
from headway.sources.warehouse import FolderWarehouse
from headway.sources.workspace import create_small_dataframe
from tests import awkward
from tests.comparing import assert_rows_equal, records, run_sql

IMPUTED_GOLD_SQL = """SELECT coalesce(event_date, '0') AS event_date, coalesce(route_id, '0') AS route_id,
    coalesce(try_cast(event_hour AS BIGINT), 0) AS event_hour, coalesce(COLUMNS('tu_events|alerts_count'), 0),
    if(isfinite(avg_delay_seconds), avg_delay_seconds, 0) AS avg_delay_seconds,
    if(isfinite(max_delay_seconds), max_delay_seconds, 0) AS max_delay_seconds FROM route_hours"""

LABELLED_HOURS_SQL = """SELECT event_date, event_hour, route_id, avg_delay_seconds,
        coalesce(COLUMNS('tu_events|alerts_count'), 0), day > max(day) OVER () - 7 AS is_test
    FROM (SELECT *, try_cast(event_date AS DATE) AS day FROM route_hours)
    WHERE day::VARCHAR = event_date AND regexp_full_match(event_hour, '[01][0-9]|2[0-3]')
        AND route_id IS NOT NULL AND isfinite(avg_delay_seconds)"""


def fit_least_squares(train_pdf: pd.DataFrame, categorical_cols, numeric_cols):
    """Return the coefficients of ``numeric_cols`` and a function that predicts NaN for unseen categorical levels."""
    levels = [
        (name, level) for name in categorical_cols for level in train_pdf[name].unique()
    ]

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [pdf[name] for name in numeric_cols]
            + [pdf[name] == level for name, level in levels]
        )

    def predict(pdf: pd.DataFrame) -> np.ndarray:
        has_known_levels = np.all(
            [pdf[name].isin(train_pdf[name]) for name in categorical_cols], axis=0
        )
        return np.where(
            has_known_levels, build_design_matrix(pdf) @ coefficients, np.nan
        )

    coefficients = np.linalg.lstsq(
        build_design_matrix(train_pdf).astype(float), train_pdf[LABEL], rcond=1e-12
    )[0]
    return coefficients[: len(numeric_cols)], predict


def test_fit_formula_model(spark, tables_dir):
    features_pdf = run_sql(FILL_MISSING_FEATURES, tables_dir).to_pandas()
    slopes, predict = fit_least_squares(
        features_pdf, BASELINE_CATEGORICAL_FEATURES, BASELINE_NUMERIC_FEATURES
    )
    residuals = features_pdf[LABEL] - predict(features_pdf)
    expected = (
        len(features_pdf),
        *slopes,
        residuals.abs().mean(),
        np.sqrt((residuals**2).mean()),
    )
    assert_rows_equal(
        models.fit_formula_model(spark, tables_dir), [expected], tolerance=1e-8
    )


def test_batch_score(spark, tables_dir):
    _, predict = fit_least_squares(
        run_sql(IMPUTED_GOLD_SQL, tables_dir).to_pandas(),
        BASELINE_CATEGORICAL_FEATURES,
        BASELINE_NUMERIC_FEATURES,
    )
    features = run_sql(FILL_MISSING_FEATURES, tables_dir)
    predictions = [
        None if np.isnan(value) else value for value in predict(features.to_pandas())
    ]
    expected = [
        (*row.values(), value)
        for row, value in zip(records(features), predictions, strict=True)
    ]
    assert_rows_equal(models.batch_score(spark, tables_dir), expected, tolerance=1e-7)


def test_route_gold_to_scored_csv(spark, tables_dir):
    sql = f"""WITH keyed AS (
            SELECT *, try_cast(event_date || ' ' || event_hour || ':00' AS TIMESTAMP) AS start,
                if({is_finite(LABEL)}, avg_delay_seconds, NULL) AS delay
            FROM route_hours
            WHERE strftime(start, '%Y-%m-%d %H') = event_date || ' ' || event_hour AND route_id NOT NULL)
        SELECT event_date, hour(start) AS event_hour, if(route_id IN ('', 'NA', 'NaN'), '0', route_id) AS route_id,
            coalesce(delay, 0) AS {LABEL}, if({is_finite("max_delay_seconds")}, max_delay_seconds, 0) AS peak,
            coalesce(COLUMNS('tu_events|alerts_count'), 0),
            ['night', 'morning', 'afternoon', 'evening'][hour(start) // 6 + 1] AS day_part,
            (SELECT coalesce(avg(delay), 0) FROM keyed AS prior
                WHERE prior.route_id = now.route_id AND prior.start + INTERVAL 1 HOUR = now.start) AS previous
        FROM keyed AS now"""
    features_pdf = run_sql(sql, tables_dir).to_pandas()
    _, predict = fit_least_squares(
        features_pdf,
        [*BASELINE_CATEGORICAL_FEATURES, "day_part"],
        ["event_hour", "peak", *COUNT_FEATURES, "previous"],
    )
    expected = features_pdf.assign(predicted=predict(features_pdf)).to_dict("records")
    assert_rows_equal(
        models.route_gold_to_scored_csv(spark, tables_dir), expected, tolerance=1e-7
    )


def test_export_training_and_scoring_handle_edge_case_route_ids(spark, tmp_path):
    routes = {'a,"b"\n c': 'a,"b"\n c', "07": "07", "7": "7", "NA": "0"}
    route_hours = [
        ("2025-09-01", "07", route, float(len(route)), awkward.INF, None, 1)
        for route in routes
    ]
    scored_df = models.route_gold_to_scored_csv(
        spark, awkward.write_tables(tmp_path, route_hours=route_hours)
    )
    expected = [
        (output_id, 0.0, float(len(input_id))) for input_id, output_id in routes.items()
    ]
    assert_rows_equal(
        scored_df.select("route_id", "max_delay_seconds", "predicted_avg_delay"),
        expected,
    )


def test_route_model_holdout(spark, tables_dir):
    pdf = run_sql(LABELLED_HOURS_SQL, tables_dir).to_pandas()
    train_pdf = pdf[~pdf.is_test]
    test_pdf = pdf[pdf.is_test]
    _, predict = fit_least_squares(
        train_pdf, ["route_id", "event_hour"], COUNT_FEATURES
    )
    expected = []
    for date, day_pdf in test_pdf.assign(
        error=(test_pdf[LABEL] - predict(test_pdf)).abs()
    ).groupby("event_date"):
        scored_pdf = day_pdf.dropna()
        baseline_mae = (scored_pdf[LABEL] - train_pdf[LABEL].mean()).abs().mean()
        expected.append(
            (
                date,
                len(scored_pdf),
                len(day_pdf) - len(scored_pdf),
                scored_pdf.error.mean(),
                baseline_mae,
            )
        )
    assert_rows_equal(
        models.route_model_holdout(spark, tables_dir), expected, tolerance=1e-8
    )


@pytest.mark.parametrize(
    ("categories", "parts"),
    [(["route", "day"], 10), (["route", "day"], 1), (["route"], 10)],
    ids=["one pass", "several passes", "one category"],
)
def test_additive_fit_with_collinear_features(
    spark, at, monkeypatch, categories, parts
):
    monkeypatch.setattr(additive, "PARTS", parts)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "route": rng.choice(3, 60),
            "day": rng.choice(2, 60),
            "free": rng.normal(500, 3, 60),
        }
    )
    pdf = pdf.assign(
        twice=2 * pdf.free, constant=0.1, of_route=0.7 * pdf.route, of_day=pdf.day + 0.3
    )
    pdf[LABEL] = 5 * pdf.route - pdf.day + pdf.free + rng.normal(size=60)
    numeric_cols = ["free", "twice", "constant", "of_route", "of_day"]
    pdf["expected"] = fit_least_squares(pdf, categories, numeric_cols)[1](pdf)
    df = spark.createDataFrame(pdf)
    fit_additive(df, LABEL, categories, numeric_cols).save(*at("model"))
    scored_pdf = (
        AdditiveModel.load(spark, *at("model")).predict(df, "predicted").toPandas()
    )
    assert np.allclose(scored_pdf.predicted, scored_pdf.expected, rtol=0, atol=1e-6)


def test_additive_fit_with_high_cardinality_dates(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "route": rng.choice(40, 7_000),
            "day": np.arange(7_000) % 2_100,
            "x": rng.normal(9, 2, 7_000),
        }
    )
    pdf[LABEL] = pdf.route % 7 + np.sin(pdf.day) + 3 * pdf.x + rng.normal(size=7_000)
    slopes, predict = fit_least_squares(pdf, ["route", "day"], ["x"])
    df = spark.createDataFrame(pdf.assign(expected=predict(pdf)))
    model = fit_additive(df, LABEL, ["route", "day"], ["x"])
    assert model.slopes["x"] == pytest.approx(slopes[0], abs=1e-9)
    assert (
        model.predict(df, "predicted")
        .agg(F.expr("max(abs(expected - predicted))"))
        .first()[0]
        < 1e-7
    )


def test_extra_columns_are_features_by_default_and_preserved_in_scoring(spark, at):
    training_path, scoring_path, model_path, output_path = at(
        "training.csv", "scoring.csv", "model", "scored"
    )
    cases = [(wind, level) for wind in (0, 1, 2) for level in ("low", "high")]
    lines = [
        f"d,1,R,{4 * wind + 10 * (level == 'high')},1,1,1,{wind or 'NA'},{level}"
        for wind, level in cases
    ]
    Path(training_path).write_text(
        "\n".join([f"{awkward.HEADER},wind.speed,level", *lines])
    )
    Path(scoring_path).write_text(
        f'note,level,wind.speed,{awkward.HEADER}\n"a, b",high,5,d,1,R,0,1,1,1\n'
    )
    for features, wind, predicted in [
        (None, 5.0, 30.0),
        ("wind.speed", 5.0, 25.0),
        ("route_id, level", "5", 14.0),
    ]:
        route_training.train_route_model(spark, training_path, model_path, features)
        scored_df = route_training.score_features(
            spark, scoring_path, model_path, output_path
        )
        assert scored_df.columns[9:] == [
            "note",
            "level",
            "wind.speed",
            "predicted_avg_delay",
        ]
        assert_rows_equal([scored_df.first()[9:]], [("a, b", "high", wind, predicted)])
    with pytest.raises(ValueError, match="lacks the columns rain"):
        route_training.train_route_model(spark, training_path, model_path, "rain")


def test_model_trained_on_empty_input_still_outputs_valid_rows(spark, tmp_path, at):
    scoring_path, model_path, output_path = at("scoring.csv", "model", "scored")
    Path(scoring_path).write_text(f"{awkward.HEADER}\nd,1,R,0,1,1,1\n")
    input_dir = awkward.write_tables(tmp_path / "input", route_hours=[])
    route_training.train_route_model_on_gold(
        spark, table_path(input_dir, "route_hours"), model_path
    )
    route_training.score_features(spark, scoring_path, model_path, output_path)
    assert_rows_equal(
        spark.read.csv(output_path, header=True).select(
            "route_id", "predicted_avg_delay"
        ),
        [("R", None)],
    )


def test_additive_fit_has_no_limit_on_absorbed_levels(spark):
    df = spark.range(40_000).selectExpr(
        "id % 10000 AS route", "id % 7 AS day", "double(id % 13) AS x"
    )
    df = df.withColumn("y", F.expr("route % 97 + 3 * day + 2 * x"))
    model = fit_additive(df, "y", ["route", "day"], ["x"])
    assert model.slopes == pytest.approx({"x": 2.0})
    assert (
        model.predict(df, "predicted").agg(F.expr("max(abs(y - predicted))")).first()[0]
        < 1e-8
    )


def test_trains_on_csv_and_scores_files_with_or_without_label(spark, at):
    training_path, scoring_path, model_path, output_path = at(
        "training.csv", "scoring", "model", "scored"
    )
    rng = random.Random(0)
    features = [
        ("d1", hour, route, rng.randrange(99), rng.randrange(9), 1)
        for hour in range(9)
        for route in "AB"
    ]
    labelled_rows = [
        (*row[:3], 2.0 * row[3] + 10 * (row[2] == "B"), *row[3:]) for row in features
    ]
    Path(training_path).write_text(
        "\n".join([awkward.HEADER, *map(awkward.csv_line, labelled_rows)])
    )
    Path(scoring_path).mkdir()
    Path(scoring_path, "a.csv").write_text(f"{awkward.HEADER}\nd1,3,A,999,5,1,1\n")
    Path(scoring_path, "b.csv").write_text(
        f"{awkward.HEADER.replace(LABEL + ',', '')}\r\nd1,3,B,5,,1\r\n\r\nd1,3,C,5,1,1"
    )

    with pytest.raises(FileNotFoundError, match="train one first"):
        route_training.score_features(spark, scoring_path, model_path, output_path)
    with pytest.raises(ValueError, match="No csv path"):
        route_training.train_route_model(spark, "", model_path)
    assert route_training.train_route_model(
        spark, training_path, model_path
    ).first().rows_seen == len(labelled_rows)
    route_training.score_features(spark, training_path, model_path, output_path)
    route_training.score_features(spark, scoring_path, model_path, output_path)
    scored_df = spark.read.csv(output_path, header=True, inferSchema=True).select(
        "line_no", "route_id", "predicted_avg_delay"
    )
    assert_rows_equal(scored_df, [(2, "A", 10.0), (2, "B", 20.0), (4, "C", None)])


def test_route_model_selection_detects_route_alert_interaction(spark, tmp_path):
    tables = awkward.tables()
    route_hours = [
        (*row[:3], 9.0 * (row[6] or 0), *row[4:]) if row[2] == "CORE" else row
        for row in tables["route_hours"]
    ]
    input_dir = awkward.write_tables(
        tmp_path, route_hours=route_hours, model_runs=tables["model_runs"]
    )
    report = records(models.route_model_selection(spark, input_dir).orderBy("place"))
    validation_maes = [row["validation_mae"] for row in report]
    assert validation_maes == sorted(validation_maes)
    assert {row["family"] for row in report} == {"ridge", "lasso", "forest"}
    best_model = report[0]
    assert best_model["features"] == "route_sensitivity"
    assert (
        best_model["promoted"]
        and best_model["holdout_mae"] < best_model["saved_model_holdout_mae"]
    )


def test_only_a_better_model_is_promoted(spark, sample_dir, at):
    warehouse_dir, baseline_path, versions_dir, output_path = at(
        "warehouse", "weak", "versions", "scored"
    )
    features_path = table_path(sample_dir, "route_hours")
    registry = FolderWarehouse(warehouse_dir)
    zero_label_df = create_small_dataframe(
        spark,
        [("RX-CORE", 0.0)],
        schemas.record(route_id=schemas.TEXT, y=schemas.DOUBLE),
    )
    fit_additive(zero_label_df, "y", ["route_id"]).save(baseline_path)
    ModelRun(
        awkward.epoch_to_datetime(0),
        "route_delay_model",
        "route_hours",
        1,
        0.0,
        baseline_path,
    ).append_to_log(spark, registry)

    def run_selection(day: int, penalty: float):
        candidates = [ModelCandidate("ridge", "traffic", penalty)]
        now = dt.datetime(2026, 1, day)
        return route_training.select_route_model(
            spark,
            features_path,
            warehouse_dir,
            versions_dir,
            now,
            candidates=candidates,
        ).first()

    better = run_selection(1, penalty=0.1)
    worse = run_selection(2, penalty=1e4)
    assert better.promoted and not worse.promoted
    assert worse.saved_model_holdout_mae == pytest.approx(better.holdout_mae)
    assert_rows_equal(
        registry.read(spark, "model_runs").select("artifact_path"),
        [(baseline_path,), (better.artifact_path,)],
    )
    scored_df = route_training.score_features(
        spark, table_path(sample_dir, "feature_csv"), better.artifact_path, output_path
    )
    assert scored_df.count() == scored_df.dropna().count() > 0


def test_first_model_selection_does_not_require_run_log(spark, awkward_dir, at):
    features_path = table_path(awkward_dir, "route_hours")
    candidates = [ModelCandidate("ridge", "calendar", 1e4)]
    report_df = route_training.select_route_model(
        spark, features_path, *at("warehouse", "versions"), candidates=candidates
    )
    assert_rows_equal(
        report_df.select("saved_model_logged_mae", "promoted"), [(None, False)]
    )


def test_holdout_excludes_outlier_dates(spark, tmp_path, at):
    def run_selection(name: str, dates: list[str]):
        route_hours = [
            (date, "08", "R", float(index % 5), 9.0, 1, 0)
            for index, date in enumerate(dates)
        ]
        features_path = table_path(
            awkward.write_tables(tmp_path / name, route_hours=route_hours),
            "route_hours",
        )
        candidates = [ModelCandidate("ridge", "calendar", 1e4)]
        return route_training.select_route_model(
            spark, features_path, *at("warehouse", "versions"), candidates=candidates
        )

    regular_dates = [f"2025-09-{day:02}" for day in range(1, 22)]
    outlier_dates = [f"2035-01-0{day}" for day in range(1, 8)]
    report_df = run_selection("three weeks", regular_dates * 20 + outlier_dates).select(
        "holdout_end", "holdout_rows", "opponent"
    )
    assert_rows_equal(report_df, [(dt.date(2025, 9, 21), 140, "stand_in")])
    with pytest.raises(ValueError, match="no two spans of 7 days"):
        run_selection("two weeks", regular_dates[:14] * 20 + outlier_dates)


def test_route_scoring_rejects_station_model(spark, at):
    Line(1, 0.0, 0.0).save(spark, *at("model"))
    with pytest.raises(ValueError, match="another kind of model"):
        route_training.score_features(spark, *at("features", "model", "scored"))


def test_next_hour_delay_forecast(spark, tables_dir):
    sql = f"""WITH hours AS (
            SELECT route_id, (event_date || ' ' || event_hour || ':00')::TIMESTAMPTZ AS hour_start, is_test,
                avg(avg_delay_seconds) AS delay
            FROM ({LABELLED_HOURS_SQL}) GROUP BY ALL)
        SELECT now.route_id, now.hour_start, now.delay, prior.delay AS previous FROM hours AS now JOIN hours AS prior
            ON now.route_id = prior.route_id AND now.hour_start = prior.hour_start + INTERVAL 1 HOUR AND now.is_test"""
    result = models.next_hour_delay_forecast(spark, tables_dir).toArrow()
    assert_rows_equal(result.drop("predicted_delay"), run_sql(sql, tables_dir))
    actual, previous, predicted = (
        result[f"{name}_delay"].to_numpy()
        for name in ("actual", "previous", "predicted")
    )
    assert np.linalg.norm(actual - predicted) <= 0.95 * np.linalg.norm(
        actual - previous
    )


def test_forecasts_do_not_leak_current_or_future_labels(spark, awkward_dir):
    route_hours_df = read_table(spark, awkward_dir, "route_hours")
    at_or_after_cutoff = F.concat("event_date", "event_hour") >= "2025-09-1408"
    perturbed_df = route_hours_df.withColumn(
        LABEL, F.col(LABEL) + F.when(at_or_after_cutoff, 1_000).otherwise(0)
    )
    at_or_before_cutoff = "hour_start <= '2025-09-14T08:00:00Z'"
    before_df, after_df = (
        forecasting.forecast_next_hour(df).where(at_or_before_cutoff)
        for df in (route_hours_df, perturbed_df)
    )
    assert_rows_equal(after_df.drop("actual_delay"), before_df.drop("actual_delay"))


def test_late_trip_classifier(spark, tables_dir):
    trip_runs_sql = f"""SELECT trip_id, day, first(delay ORDER BY utc, delay DESC) AS first_delay,
            last(delay ORDER BY utc, delay) > 300 AS late, day >= max(day) OVER () - 1 AS is_test
        FROM (SELECT *, coalesce(delay_seconds, 0) AS delay FROM {TRIPS_WITH_FETCH_TIME})
        WHERE trip_id IS NOT NULL GROUP BY trip_id, day HAVING min(utc) < max(utc)"""
    result = models.late_trip_classifier(spark, tables_dir).toArrow()
    expected = run_sql(
        f"SELECT * EXCLUDE (is_test) FROM ({trip_runs_sql}) WHERE is_test", tables_dir
    )
    assert_rows_equal(result.drop("late_probability"), expected)
    labels = result["late"].to_numpy()
    probability = result["late_probability"].to_numpy()
    assert ((probability >= 0) & (probability <= 1)).all()
    if len(labels) >= 100:
        base_rate = (
            run_sql(
                f"SELECT late FROM ({trip_runs_sql}) WHERE NOT is_test", tables_dir
            )["late"]
            .to_numpy()
            .mean()
        )
        assert ((labels - probability) ** 2).mean() <= 0.8 * (
            (labels - base_rate) ** 2
        ).mean()
