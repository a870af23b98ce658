"""Station delay model: a linear regression of a station's mean delay on its event count."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from headway.functions.columns import is_finite
from headway.functions.times import utc_date
from headway.models.absolute_line import fit_lad_regression
from headway.models.line import (
    LINEAR_MODEL_SCHEMA,
    Line,
    fit_ols,
    fit_ols_by_group_with_mae,
)
from headway.operators.merging import join_null_safe
from headway.operators.station_events import (
    extract_accepted_events,
    drop_null_event_time,
    has_plausible_delay,
)
from headway.schemas import DOUBLE, INT, LONG, STATION_EVENT_KEY, STATION_GOLD, record
from headway.sources.workspace import materialize, create_small_dataframe

MODEL_NAME = "station_delay_model"
FEATURE, LABEL = "num_events", "avg_delay"

# Sentinel date for the model trained on bronze only, which serves all dates before the first message.
BASE_DATE = dt.date.min

_LAD_FIT_SCHEMA = record(
    rows_seen=LONG, slope=DOUBLE, intercept=DOUBLE, mae=DOUBLE, least_squares_mae=DOUBLE
)
_CALENDAR_SCHEMA = record(position=INT, day=DateType())


def select_gold_columns(df: DataFrame) -> DataFrame:
    """Select the three gold columns from a warehouse table, normalizing name casing and numeric types."""
    return df.select(
        *(
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in STATION_GOLD
        )
    )


def filter_training_rows(gold: DataFrame) -> DataFrame:
    """Return the ``gold`` rows with a non-null feature and a finite label."""
    return select_gold_columns(gold).filter(
        F.col(FEATURE).isNotNull() & is_finite(LABEL)
    )


def predict(df: DataFrame, model: Line) -> DataFrame:
    """Drop rows with a null feature and add the model's unclamped ``predicted_delay``."""
    return df.filter(F.col(FEATURE).isNotNull()).withColumn(
        "predicted_delay", model.at(FEATURE)
    )


def compute_request_coverage(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Count the requests per day whose feature is null or outside the training range."""
    train_df = filter_training_rows(gold)
    feature = F.col(FEATURE)
    training_bounds = {
        "lowest": train_df.agg(F.min(FEATURE)).scalar(),
        "highest": train_df.agg(F.max(FEATURE)).scalar(),
    }
    return (
        requests.withColumns(training_bounds)
        .groupBy(utc_date("requested_at").alias("request_date"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(feature.isNull()).alias("rejected"),
            F.count_if(feature < F.col("lowest")).alias("below_training"),
            F.count_if(feature > F.col("highest")).alias("above_training"),
            (
                F.count_if(feature.between(F.col("lowest"), F.col("highest")))
                / F.count("*")
            ).alias("covered_share"),
        )
    )


def fit_least_absolute_deviations(gold: DataFrame) -> DataFrame:
    """Fit a LAD regression and report its ``mae`` alongside the OLS error. Empty if there is no training data."""
    train_df = filter_training_rows(gold)
    ols_model = fit_ols(train_df, FEATURE, LABEL)
    if ols_model is None:
        return create_small_dataframe(gold.sparkSession, [], _LAD_FIT_SCHEMA)
    lad_model = fit_lad_regression(train_df, FEATURE, LABEL, ols_model)
    mae_exprs = (
        F.avg(F.abs(F.col(LABEL) - model.at(FEATURE)))
        for model in (lad_model, ols_model)
    )
    return train_df.agg(
        F.count("*"), F.lit(lad_model.slope), F.lit(lad_model.intercept), *mae_exprs
    ).toDF(*_LAD_FIT_SCHEMA.names)


def cross_validate(gold: DataFrame) -> DataFrame:
    """Compute the leave-one-station-out MAE of the model and of a mean baseline, per station.

    Each station's moments are subtracted from the global moments to avoid refitting. The subtraction is
    numerically unstable only for stations with an extreme value, so those few folds are aggregated directly.
    """
    train_df = filter_training_rows(gold).withColumn(
        FEATURE, F.col(FEATURE).cast("double")
    )
    extreme_station_exprs = [
        agg_fn("station", name)
        for agg_fn in (F.min_by, F.max_by)
        for name in (FEATURE, LABEL)
    ]
    extreme_stations = list(dict.fromkeys(train_df.agg(*extreme_station_exprs).first()))
    holdout_conditions = [
        F.col("station").eqNullSafe(station) for station in extreme_stations
    ]
    global_moments, *fold_moments = train_df.agg(
        _moments(F.lit(True)),
        *(_moments(~is_held_out) for is_held_out in holdout_conditions)
    ).first()

    model = _leave_one_out_fit(global_moments, F.col("own"))
    for is_held_out, moments in zip(holdout_conditions, fold_moments, strict=True):
        slope = moments.sxy / moments.sxx if moments.sxx else 0.0
        model = F.when(
            is_held_out, _centred_line(F.lit(moments.x), F.lit(moments.y), F.lit(slope))
        ).otherwise(model)
    models = (
        train_df.groupBy("station")
        .agg(_moments(F.lit(True)).alias("own"))
        .select("station", model.alias("model"))
    )

    centred_label = F.col(LABEL) - F.col("model.y")
    centred_prediction = F.col("model.slope") * (F.col(FEATURE) - F.col("model.x"))
    return (
        join_null_safe(train_df, models, ["station"])
        .groupBy("station")
        .agg(
            F.count("*").alias("rows_held_out"),
            F.avg(F.abs(centred_label - centred_prediction)).alias("holdout_mae"),
            F.avg(F.abs(centred_label)).alias("baseline_mae"),
        )
    )


def _moments(condition: Column) -> Column:
    x, y = (F.when(condition, F.col(name)) for name in (FEATURE, LABEL))
    return F.struct(
        F.count(x).alias("rows"),
        F.avg(x).alias("x"),
        F.avg(y).alias("y"),
        F.when(F.min(x) < F.max(x), F.regr_sxx(y, x)).otherwise(0.0).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
    )


def _leave_one_out_fit(overall: Row, holdout: Column) -> Column:
    holdout_ratio = F.try_divide(holdout["rows"], overall.rows - holdout["rows"])
    dx = holdout["x"] - overall.x
    dy = holdout["y"] - overall.y
    sxx = F.lit(overall.sxx) - holdout["sxx"] - overall.rows * holdout_ratio * dx * dx
    sxy = F.lit(overall.sxy) - holdout["sxy"] - overall.rows * holdout_ratio * dx * dy
    slope = F.try_divide(sxy, sxx) if overall.sxx else F.lit(0.0)
    return _centred_line(
        F.lit(overall.x) - holdout_ratio * dx,
        F.lit(overall.y) - holdout_ratio * dy,
        slope,
    )


def _centred_line(x: Column, y: Column, slope: Column) -> Column:
    return F.struct(x, y, slope).cast(record(x=DOUBLE, y=DOUBLE, slope=DOUBLE))


def backtest(silver: DataFrame) -> DataFrame:
    """Simulate retraining at the end of each date with events, returning each model and its training error."""
    gold = _build_daily_gold_snapshots(
        drop_null_event_time(silver).withColumn("day", utc_date("event_time"))
    )
    return fit_ols_by_group_with_mae(gold, FEATURE, LABEL, ["day"]).withColumnRenamed(
        "day", "as_of_date"
    )


def fit_daily_models(bronze: DataFrame, messages: DataFrame) -> DataFrame:
    """Fit one model per ``model_date`` on bronze plus the messages received before that date.

    Events are deduplicated and must have a plausible delay. Dates with no new events reuse the previous model.
    """
    streamed_events = extract_accepted_events(messages, "broker_time").withColumn(
        "day", F.date_add(utc_date("broker_time"), 1)
    )
    deduplicated_events = (
        bronze.withColumn("day", F.lit(BASE_DATE.isoformat()).cast("date"))
        .unionByName(streamed_events.drop("broker_time"))
        .filter(has_plausible_delay())
        .groupBy(*STATION_EVENT_KEY)
        .agg(F.min("day").alias("day"))
    )
    last_day = F.coalesce(
        F.when(F.col("day") > BASE_DATE.isoformat(), F.date_sub("next_day", 1)), "day"
    )
    models = _fit_cumulative_regressions(deduplicated_events)
    return models.select(
        F.explode(F.sequence("day", last_day)).alias("model_date"),
        *LINEAR_MODEL_SCHEMA.names
    )


def _fit_cumulative_regressions(events: DataFrame) -> DataFrame:
    """Fit a regression on gold as of the end of each ``day`` with events; ``next_day`` is the next such day.

    New events replace a station's data point, updating five sufficient statistics. Every fit is derived from
    their running totals, so inactive stations add no work. Sums of counts are exact. The final unpartitioned
    window processes only one row per day.
    """
    daily_totals = events.groupBy("station", "day").agg(
        F.count("*").alias("events"), F.sum("delay_minutes").alias("delay")
    )
    station_window = Window.partitionBy("station").orderBy("day")
    global_window = Window.orderBy("day")
    running_count = F.sum("events").over(station_window)
    running_delay = F.sum("delay").over(station_window)

    def compute_sufficient_stats(
        event_count: Column, total_delay: Column
    ) -> dict[str, Column]:
        x = event_count.cast("decimal(18,0)")
        y = F.zeroifnull(F.try_divide(total_delay, event_count))
        return {
            "rows_seen": (event_count > 0).cast("long"),
            "x": x,
            "xx": x * x,
            "y": y,
            "xy": total_delay,
        }

    current = compute_sufficient_stats(running_count, running_delay)
    previous = compute_sufficient_stats(
        running_count - F.col("events"), running_delay - F.col("delay")
    )
    deltas = daily_totals.select(
        "day", *((current[name] - previous[name]).alias(name) for name in current)
    )
    running_sums = deltas.groupBy("day").agg(
        *(F.sum(F.sum(name)).over(global_window).alias(name) for name in current)
    )
    n, x, xx, y, xy = map(F.col, current)
    slope = F.zeroifnull(F.try_divide(n * xy.cast("double") - x * y, n * xx - x * x))
    model_cols = {
        "slope": slope,
        "intercept": (y - slope * x) / n,
        "next_day": F.lead("day").over(global_window),
    }
    return running_sums.withColumns(model_cols).select(
        "day", "next_day", *LINEAR_MODEL_SCHEMA.names
    )


def predict_by_date(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Score each request with a non-null feature using the `fit_daily_models` model in effect on its date."""
    is_base = F.col("model_date") == BASE_DATE.isoformat()
    latest_version, base_slope, base_intercept = models.agg(
        F.max(F.unix_date("model_date")),
        *(F.max(F.when(is_base, F.col(name))) for name in ("slope", "intercept"))
    ).first()
    slope = F.coalesce("slope", F.lit(base_slope))
    intercept = F.coalesce("intercept", F.lit(base_intercept))
    return (
        requests.filter(F.col(FEATURE).isNotNull())
        .withColumn("model_date", utc_date("requested_at"))
        .withColumn(
            "version", F.least(F.unix_date("model_date"), F.lit(latest_version))
        )
        .join(
            models.select(
                F.unix_date("model_date").alias("version"), "slope", "intercept"
            ),
            "version",
            "left",
        )
        .select(
            "request_id",
            FEATURE,
            "model_date",
            (intercept + slope * F.col(FEATURE)).alias("predicted_delay"),
        )
    )


def _build_daily_gold_snapshots(events: DataFrame) -> DataFrame:
    """Build a gold snapshot from daily totals for each ``day`` with events, forward-filling inactive stations."""
    daily_totals = materialize(
        events.groupBy("station", "day").agg(
            F.count("*").alias("events"), F.sum("delay_minutes").alias("delay")
        )
    )
    days = sorted(daily_totals.agg(F.collect_set("day")).first()[0])
    calendar = create_small_dataframe(
        events.sparkSession, list(enumerate(days)), _CALENDAR_SCHEMA
    )
    station_window = Window.partitionBy("station").orderBy("position")
    end_position = F.lead("position", 1, len(days)).over(station_window) - 1
    return (
        daily_totals.join(calendar, "day")
        .select(
            "station",
            F.sequence("position", end_position).alias("positions"),
            (
                F.sum("delay").over(station_window)
                / F.sum("events").over(station_window)
            ).alias(LABEL),
            F.sum("events").over(station_window).alias(FEATURE),
        )
        .withColumn("position", F.explode("positions"))
        .join(calendar, "position")
        .select("day", "station", LABEL, FEATURE)
    )
