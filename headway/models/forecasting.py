"""Forecasting models for a route's delay in the next hour and for whether a trip will end late."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.times import HOUR, timestamp_at_hour, utc_date, utc_hour
from headway.models.additive import fit_additive
from headway.models.route_model import (
    LABEL,
    TEST_DAYS,
    days_before_latest,
    filter_labelled_hours,
)
from headway.operators.feed_events import filter_trip_updates, with_fetch_time
from headway.schemas import LATE_THRESHOLD_SECONDS
from headway.sources.workspace import materialize

# Knots, in seconds, for the piecewise linear effect of the first delay, which is flat beyond the outer knots.
DELAY_KNOTS = (-300, 60, 150, 300, 600)

# Frequencies, in cycles per day, of the Fourier terms that encode the hour of day.
DAILY_HARMONICS = (1, 2, 3)


def forecast_next_hour(route_hours: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast the delay for each route and hour in the last ``test_days`` that has data for the previous hour.

    The model is trained on earlier dates, using route, hour of day, the previous hour's delay and the trailing
    24-hour mean. For an unseen route or hour of day, it falls back to the previous hour's delay.
    """
    features_df = materialize(_build_hourly_lag_features(route_hours))
    is_test = days_before_latest(features_df, "day") < test_days
    lagged_df = features_df.filter(F.col("previous_delay").isNotNull())
    test_df = lagged_df.filter(is_test)
    numeric_cols = ["previous_delay", "recent_delay"]
    model = fit_additive(
        lagged_df.filter(~is_test), "actual_delay", ["route_id", "hour"], numeric_cols
    )
    scored = (
        model.predict(test_df, "forecast")
        if model
        else test_df.withColumn("forecast", F.col("previous_delay"))
    )
    predicted = F.coalesce("forecast", "previous_delay").alias("predicted_delay")
    return scored.select(
        "route_id", "hour_start", "actual_delay", "previous_delay", predicted
    )


def _build_hourly_lag_features(route_hours: DataFrame) -> DataFrame:
    """Build lag features on one row per route and hour, so window partitions grow only with the time range."""
    route_window = Window.partitionBy("route_id").orderBy(F.unix_seconds("hour_start"))

    def trailing_mean(hours: int) -> Column:
        return F.avg("actual_delay").over(
            route_window.rangeBetween(-hours * HOUR, -HOUR)
        )

    return (
        filter_labelled_hours(route_hours)
        .groupBy("route_id", "day", "hour")
        .agg(F.avg(LABEL).alias("actual_delay"))
        .withColumn("hour_start", timestamp_at_hour(F.col("day"), F.col("hour")))
        .withColumns(
            {"previous_delay": trailing_mean(1), "recent_delay": trailing_mean(24)}
        )
    )


def aggregate_trip_runs(events: DataFrame) -> DataFrame:
    """Return the first observation and final ``late`` status for each trip and date with two or more fetch times."""
    fetch_seconds = F.unix_seconds("fetched_at")
    delay = F.zeroifnull("delay_seconds").alias("delay")
    return (
        with_fetch_time(filter_trip_updates(events, "trip_id"))
        .groupBy("trip_id", utc_date("fetched_at").alias("event_date"))
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.max(F.struct(-fetch_seconds, delay))["delay"].alias("first_delay"),
            (
                F.max(F.struct(fetch_seconds, delay))["delay"] > LATE_THRESHOLD_SECONDS
            ).alias("late"),
        )
        .filter(F.col("first_seen") < F.col("last_seen"))
    )


def predict_late_trip_probabilities(events: DataFrame, test_days: int = 2) -> DataFrame:
    """Predict the probability that each run in the last ``test_days`` ends late, given its first observation.

    A logistic regression on the first delay and the time of day is trained on earlier runs. If they do not
    include both classes, a run is predicted to end late only if it started late.
    """
    features = _first_observation_features()
    runs = materialize(aggregate_trip_runs(events)).withColumn(
        "features", array_to_vector(F.array(*features))
    )
    is_test = days_before_latest(runs, "event_date") < test_days
    train_df = runs.filter(~is_test).withColumn("label", F.col("late").cast("double"))
    test_df = runs.filter(is_test)
    if train_df.agg(F.min("late") < F.max("late")).first()[0]:
        # Score manually: model.transform would serialize its session, which fails once that has used an Observation.
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
        terms = (
            weight * value
            for weight, value in zip(
                model.coefficients.toArray().tolist(), features, strict=True
            )
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        probability = (F.col("first_delay") > LATE_THRESHOLD_SECONDS).cast("double")
    return test_df.select(
        "trip_id",
        "event_date",
        "first_delay",
        "late",
        probability.alias("late_probability"),
    )


def _first_observation_features() -> list[Column]:
    delay_segments = [
        F.least(F.greatest("first_delay", F.lit(low)), F.lit(high)).cast("double")
        for low, high in zip(DELAY_KNOTS, DELAY_KNOTS[1:], strict=False)
    ]
    angle = utc_hour("first_seen") * (2 * math.pi / 24)
    return [
        *delay_segments,
        *(
            trig_fn(angle * harmonic)
            for harmonic in DAILY_HARMONICS
            for trig_fn in (F.sin, F.cos)
        ),
    ]
