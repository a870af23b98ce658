"""Linear models of a route's hourly mean delay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.columns import is_finite
from headway.functions.csv_fields import parse_integer
from headway.functions.times import parse_date, parse_hour
from headway.models.additive import AdditiveModel, fit_additive
from headway.models.features import Features
from headway.models.line import fit_ols_by_group_with_mae
from headway.sources.workspace import materialize

MODEL_NAME = "route_delay_model"
LABEL = "avg_delay_seconds"
PREDICTION = "predicted_avg_delay"
COUNT_FEATURES = ("tu_events", "alerts_count")

# Maps each standard numeric feature to the name under which its coefficient is reported.
BASELINE_NUMERIC_FEATURES = {
    "event_hour": "hour_coef",
    "max_delay_seconds": "max_delay_coef",
    "tu_events": "tu_events_coef",
    "alerts_count": "alerts_coef",
}
BASELINE_CATEGORICAL_FEATURES = ("route_id", "event_date")

TEST_DAYS = 7

# A date with less than this fraction of the typical daily row count is an outlier, e.g. from a faulty clock.
OUTLIER_DAY_FRACTION = 0.1


def fill_missing(features_df: DataFrame) -> DataFrame:
    """Parse the hour as an integer, then impute 0 for null or non-finite numbers and "0" for null categories."""
    parsed_df = features_df.withColumn(
        "event_hour", parse_integer(F.col("event_hour").cast("string"))
    )
    return Features(
        BASELINE_CATEGORICAL_FEATURES, [*BASELINE_NUMERIC_FEATURES, LABEL]
    ).fill(parsed_df)


def fit_baseline(
    df: DataFrame, feature_cols: Sequence[str] | None = None
) -> AdditiveModel:
    """Regress mean delay on ``feature_cols``, by default all other columns. Empty input gives an untrained model.

    The maximum delay causes target leakage, so the training error is optimistic; see `compute_holdout_errors`.
    """
    features = Features.choose(df, LABEL, feature_cols)
    terms = (
        sorted(features.categories, key=lambda name: name != "route_id"),
        features.numbers,
    )
    return fit_additive(features.fill(df), LABEL, *terms) or AdditiveModel.untrained(
        df.sparkSession, *terms
    )


def fit_without_max_delay(df: DataFrame) -> AdditiveModel | None:
    """Regress mean delay on route, hour of day and the two count features, so the model generalizes to new dates."""
    return fit_additive(df, LABEL, ["route_id", "event_hour"], COUNT_FEATURES)


def filter_labelled_hours(route_hours: DataFrame) -> DataFrame:
    """Keep rows with a route, a finite label and a valid date and hour, which are added as ``day`` and ``hour``."""
    return (
        route_hours.filter(F.col("route_id").isNotNull() & is_finite(LABEL))
        .withColumns(
            {
                "day": parse_date(F.col("event_date")),
                "hour": parse_hour(F.col("event_hour")),
            }
        )
        .filter(F.col("day").isNotNull() & F.col("hour").isNotNull())
        .fillna(0, list(COUNT_FEATURES))
    )


def days_before_latest(df: DataFrame, date_col: str) -> Column:
    """Return the number of days from ``date_col`` to its latest value in ``df``."""
    latest_day = df.agg(F.max(F.unix_date(date_col))).first()[0]
    return (latest_day or 0) - F.unix_date(date_col)


def find_holdout_end_day(df: DataFrame, span_days: int, min_rows: int) -> int | None:
    """Return the last ``day`` of the holdout period in days since the Unix epoch, or None if no date qualifies.

    This is the latest non-outlier date with at least ``min_rows`` in each of the span ending on it, the previous
    span and all earlier dates. The unpartitioned window processes only one row per date.
    """
    count = F.col("count")
    date_window = Window.orderBy("number")
    spans = [
        (1 - span_days, 0),
        (1 - 2 * span_days, -span_days),
        (Window.unboundedPreceding, -2 * span_days),
    ]
    min_span_count = F.least(
        *(
            F.zeroifnull(F.sum(count).over(date_window.rangeBetween(*span)))
            for span in spans
        )
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    typical_count = F.sum(F.pow(count, 2)).over(full_window) / F.sum(count).over(
        full_window
    )
    daily_counts = df.groupBy(F.unix_date("day").alias("number")).count()
    eligible_days = daily_counts.withColumn(
        "full",
        (min_span_count >= min_rows) & (count >= OUTLIER_DAY_FRACTION * typical_count),
    ).filter(F.col("full"))
    return eligible_days.agg(F.max("number")).first()[0]


def compute_holdout_errors(
    route_hours: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Compute the daily MAE of `fit_without_max_delay` and a training-mean baseline over the last ``test_days``."""
    labelled_df = materialize(filter_labelled_hours(route_hours))
    is_test = days_before_latest(labelled_df, "day") < test_days
    train_df = labelled_df.filter(~is_test)
    test_df = labelled_df.filter(is_test)
    model = fit_without_max_delay(train_df)
    scored = (
        model.predict(test_df, PREDICTION)
        if model
        else test_df.withColumn(PREDICTION, F.lit(None).cast("double"))
    )
    is_scored = F.col(PREDICTION).isNotNull()
    return (
        scored.withColumn("training_mean", train_df.agg(F.avg(LABEL)).scalar())
        .groupBy("event_date")
        .agg(
            F.count_if(is_scored).alias("scored_rows"),
            F.count_if(~is_scored).alias("unscored_rows"),
            F.avg(F.abs(F.col(LABEL) - F.col(PREDICTION))).alias("mae"),
            F.avg(
                F.when(is_scored, F.abs(F.col(LABEL) - F.col("training_mean")))
            ).alias("baseline_mae"),
        )
    )


def fit_alert_sensitivity(route_hours: DataFrame) -> DataFrame:
    """Regress mean delay on the network-wide alert count for each route, and report the training MAE."""
    is_valid = (
        F.col("route_id").isNotNull()
        & F.col("alerts_count").isNotNull()
        & is_finite(LABEL)
    )
    return fit_ols_by_group_with_mae(
        route_hours.filter(is_valid), "alerts_count", LABEL, ["route_id"]
    )
