"""Analyses of trip updates in normalized feed events."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.times import utc_date
from headway.operators.feed_events import filter_trip_updates, with_fetch_time
from headway.schemas import LATE_THRESHOLD_SECONDS

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Sketches keep 2**14 hashes: counts are exact below that, with a standard error of 0.8% above.
SKETCH_BITS = 14


def build_delay_history(events: DataFrame) -> DataFrame:
    """Return one row per period of constant reported delay for each trip, with its number of ``polls``.

    Periods are first computed per trip and day. Only a day's first and last periods can span midnight,
    so only those are merged using a window over the trip's full history.
    """
    daily_periods = _build_daily_periods(events)
    is_day_boundary = F.col("opens_day") | F.col("valid_to").isNull()
    trip_window = Window.partitionBy("trip_id").orderBy("valid_from")
    is_continuation = F.col("opens_day") & F.lag("delay_seconds").over(
        trip_window
    ).eqNullSafe(F.col("delay_seconds"))
    merged_periods = (
        daily_periods.filter(is_day_boundary)
        .withColumns(
            {
                "continues": is_continuation,
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(trip_window)
                ),
            }
        )
        .withColumn("period", F.count_if(~F.col("continues")).over(trip_window))
        .groupBy("trip_id", "period", "delay_seconds")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("polls").alias("polls"),
        )
    )
    return (
        daily_periods.filter(~is_day_boundary)
        .drop("opens_day")
        .unionByName(merged_periods.drop("period"))
    )


def _build_daily_periods(events: DataFrame) -> DataFrame:
    trip_day_window = Window.partitionBy("trip_id", "day")
    ordered_window = trip_day_window.orderBy("fetched_at")
    next_poll = F.coalesce(F.lead("poll").over(ordered_window), F.col("day_polls") + 1)
    return (
        with_fetch_time(filter_trip_updates(events, "trip_id"))
        .groupBy("trip_id", "fetched_at")
        .agg(F.max(F.zeroifnull("delay_seconds")).alias("delay_seconds"))
        .withColumn("day", utc_date("fetched_at"))
        .withColumns(
            {
                "poll": F.row_number().over(ordered_window),
                "previous": F.lag("delay_seconds").over(ordered_window),
                "day_polls": F.count("*").over(trip_day_window),
            }
        )
        .filter(~F.col("previous").eqNullSafe(F.col("delay_seconds")))
        .select(
            "trip_id",
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(ordered_window).alias("valid_to"),
            "delay_seconds",
            (next_poll - F.col("poll")).alias("polls"),
            (F.col("poll") == 1).alias("opens_day"),
        )
    )


def compute_punctuality(
    events: DataFrame, late_threshold_seconds: int = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Count the trips that ended on time per day and route. Each trip counts once, using its latest update."""
    latest_update = F.max(
        F.struct("fetched_at", F.zeroifnull("delay_seconds").alias("delay"))
    )
    on_time_count = F.count_if(F.col("final_delay") <= late_threshold_seconds)
    return (
        with_fetch_time(filter_trip_updates(events, "trip_id", "route_id"))
        .groupBy(utc_date("fetched_at").alias("event_date"), "route_id", "trip_id")
        .agg(latest_update["delay"].alias("final_delay"))
        .groupBy("event_date", "route_id")
        .agg(
            F.count("*").alias("runs"),
            on_time_count.alias("on_time_runs"),
            (on_time_count / F.count("*")).alias("on_time_share"),
            F.avg("final_delay").alias("avg_final_delay"),
        )
    )


def compute_on_time_bias(events: DataFrame) -> DataFrame:
    """Compare gold's mean delay with the mean that counts on-time (null delay) updates as 0, per day and route."""
    reported_avg = F.avg("delay_seconds")
    overall_avg = F.avg(F.zeroifnull("delay_seconds"))
    return (
        with_fetch_time(filter_trip_updates(events))
        .groupBy(utc_date("fetched_at").alias("event_date"), "route_id")
        .agg(
            F.count("*").alias("updates"),
            F.count_if(F.col("delay_seconds").isNull()).alias("updates_without_delay"),
            reported_avg.alias("reported_avg_delay"),
            overall_avg.alias("overall_avg_delay"),
            (reported_avg - overall_avg).alias("bias_seconds"),
        )
    )


def compute_delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of reported delay per route."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "delay_seconds", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        filter_trip_updates(events, "delay_seconds")
        .groupBy("route_id")
        .agg(
            F.count("*").alias("updates"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def estimate_distinct_trips(events: DataFrame) -> DataFrame:
    """Estimate distinct trip counts at each ``grain``: per route and day, per route, and network-wide.

    Totals are unions of the daily sketches. A theta sketch depends only on the set of trips, so duplicates
    and event order do not affect the estimates.
    """
    daily_sketches = (
        with_fetch_time(filter_trip_updates(events, "trip_id", "route_id"))
        .groupBy("route_id", utc_date("fetched_at").alias("event_date"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("trip_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    estimated_trips = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    grain = F.get(F.lit(["day", "route", "network"]), F.bit_count("rolled_up"))
    return (
        daily_sketches.rollup("route_id", "event_date")
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("rows").alias("updates"),
            F.rint(estimated_trips).cast("long").alias("trips"),
        )
        .select(grain.alias("grain"), "route_id", "event_date", "updates", "trips")
    )


def find_frequent_late_stops(
    events: DataFrame,
    min_share: Fraction = Fraction(1, 200),
    late_threshold_seconds: int = LATE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Find the stops that account for at least ``min_share`` of all late trip updates, using exact counts."""
    late_updates = filter_trip_updates(events, "stop_id").filter(
        F.col("delay_seconds") > late_threshold_seconds
    )
    counts = late_updates.groupBy("stop_id").agg(F.count("*").alias("late_updates"))
    return counts.withColumn(
        "total_late", counts.agg(F.sum("late_updates")).scalar()
    ).filter(
        F.col("late_updates") * min_share.denominator
        >= F.col("total_late") * min_share.numerator
    )
