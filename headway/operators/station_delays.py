"""Delay analytics on the silver table of deduplicated station events.

Events can be heavily skewed towards one station, so window functions run on individual events only when their count
is known to be small. Otherwise events are pre-aggregated to one row per delay value, second or day.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.text import normalize_name
from headway.functions.times import HOUR, MINUTE, utc_date, utc_hour
from headway.operators.merging import join_null_safe, join_summary
from headway.operators.sessions import sessionize
from headway.operators.station_events import drop_null_event_time
from headway.operators.time_ranges import add_range_sums
from headway.schemas import STATION_EVENT, STATION_EVENT_KEY
from headway.sources.workspace import spool


def compute_delay_rollup(silver: DataFrame) -> DataFrame:
    """Roll up delay metrics at four levels of ``grain``: station and hour, station and day, station, network."""
    hourly = (
        drop_null_event_time(silver)
        .groupBy(
            "station",
            utc_date("event_time").alias("event_date"),
            utc_hour("event_time").alias("event_hour"),
        )
        .agg(
            F.count("*").alias("events"),
            F.sum("delay_minutes").alias("total"),
            F.max("delay_minutes").alias("peak"),
        )
    )
    grain = F.get(
        F.lit(["hour", "day", "station", "network"]), F.bit_count("rolled_up")
    )
    return (
        hourly.rollup("station", "event_date", "event_hour")
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("events").alias("num_events"),
            (F.sum("total") / F.sum("events")).alias("avg_delay"),
            F.max("peak").alias("max_delay"),
        )
        .select(grain.alias("grain"), "*")
        .drop("rolled_up")
    )


def rank_worst_stations(
    silver: DataFrame, top_n: int = 10, min_events: int = 3
) -> DataFrame:
    """Return each day's ``top_n`` stations by mean delay, among those with at least ``min_events`` events."""
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("avg_delay"), F.desc("num_events"), "station"
    )
    return (
        drop_null_event_time(silver)
        .groupBy(utc_date("event_time").alias("event_date"), "station")
        .agg(
            F.avg("delay_minutes").alias("avg_delay"), F.count("*").alias("num_events")
        )
        .filter(F.col("num_events") >= min_events)
        .select(
            "event_date",
            F.row_number().over(rank_window).alias("place"),
            "station",
            "avg_delay",
            "num_events",
        )
        .filter(F.col("place") <= top_n)
    )


def compute_rolling_delay(silver: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Add the station's event count and mean delay over the ``window_seconds`` strictly before each event.

    Events with a null ``event_time`` are dropped. Most stations have too few events to benefit from per-second
    pre-aggregation, so the window runs directly on their events. Only hot stations are pre-aggregated and joined
    back, which keeps every window bounded.
    """
    events = spool(drop_null_event_time(silver).select(*STATION_EVENT.names))
    hot_stations = spool(_find_hot_stations(events))
    second = F.unix_seconds("event_time")
    measures = ["events", "delay_minutes"]
    ranges = {"prior": (-window_seconds, -1)}

    sparse = join_null_safe(events, hot_stations, ["station"], "left_anti").withColumn(
        "events", F.lit(1)
    )
    sparse = add_range_sums(sparse, ["station"], measures, ranges, second)

    dense = join_null_safe(events, hot_stations, ["station"], "left_semi").withColumn(
        "second", second
    )
    per_second = dense.groupBy("station", "second").agg(
        F.count("*").alias("events"), F.sum("delay_minutes").alias("delay_minutes")
    )
    prior_totals = add_range_sums(per_second, ["station"], measures, ranges).drop(
        *measures
    )
    # There may be nearly as many per-second rows as events, so neither side is worth broadcasting.
    dense = join_summary(dense, prior_totals.hint("merge"), ["station", "second"])

    prior_avg_delay = F.try_divide("prior_delay_minutes", "prior_events").alias(
        "prior_avg_delay"
    )
    columns = [*STATION_EVENT.names, "prior_events", prior_avg_delay]
    return sparse.select(columns).union(dense.select(columns))


def _find_hot_stations(events: DataFrame) -> DataFrame:
    """Return stations averaging over one event per second on any day, from their first to last active hour."""
    hour = utc_hour("event_time")
    return (
        events.groupBy("station", utc_date("event_time"))
        .agg((F.count("*") > (F.max(hour) - F.min(hour) + 1) * HOUR).alias("crowded"))
        .filter("crowded")
        .select("station")
        .distinct()
    )


def aggregate_sliding_windows(
    silver: DataFrame, duration: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Compute the count, sum and maximum of delays per station and sliding window."""
    return (
        silver.select(
            "station", F.window("event_time", duration, slide), "delay_minutes"
        )
        .groupBy(
            "station",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        )
        .agg(
            F.count("*").alias("num_events"),
            F.sum("delay_minutes").alias("total_delay"),
            F.max("delay_minutes").alias("max_delay"),
        )
    )


def sum_windows(windows: DataFrame) -> DataFrame:
    """Merge partial aggregates from `aggregate_sliding_windows` into one row per key."""
    measures = {"num_events": F.sum, "total_delay": F.sum, "max_delay": F.max}
    keys = [name for name in windows.columns if name not in measures]
    return windows.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )


def compute_delay_quantiles(
    silver: DataFrame, probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Compute delay quantiles per station, with one column for each entry in ``probabilities``.

    Each quantile is the smallest delay with at least that fraction of events at or below it.
    Delays are whole minutes, so a histogram gives exact quantiles from a few rows per station.
    """
    station_window = Window.partitionBy("station")
    histogram = (
        silver.groupBy("station", "delay_minutes")
        .count()
        .withColumn(
            "so_far", F.sum("count").over(station_window.orderBy("delay_minutes"))
        )
        .withColumn("events", F.sum("count").over(station_window))
    )
    quantiles = []
    for name, probability in probabilities.items():
        meets_threshold = (
            F.col("so_far") * probability.denominator
            >= F.col("events") * probability.numerator
        )
        quantiles.append(
            F.min(F.when(meets_threshold, F.col("delay_minutes"))).alias(name)
        )
    return histogram.groupBy("station").agg(*quantiles)


def find_delay_outliers(silver: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return events with a delay over ``iqr_multiplier`` interquartile ranges outside their station's quartiles."""
    quartiles = compute_delay_quantiles(
        silver, {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    q1 = F.col("q1").cast("long")
    q3 = F.col("q3").cast("long")
    margin = iqr_multiplier * (q3 - q1)
    return (
        join_summary(silver, quartiles, ["station"])
        .filter(~F.col("delay_minutes").between(q1 - margin, q3 + margin))
        .select(*STATION_EVENT_KEY, "q1", "q3")
    )


def find_disruption_episodes(
    silver: DataFrame, threshold_minutes: int = 15, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize each station's delays above ``threshold_minutes``, with at most ``gap_seconds`` between events."""
    delay = F.col("delay_minutes")
    severe_delays = (
        drop_null_event_time(silver)
        .filter(delay > threshold_minutes)
        .withColumns({"num_events": F.lit(1), "max_delay": delay, "total_delay": delay})
    )
    measures = {"num_events": F.sum, "max_delay": F.max, "total_delay": F.sum}
    return sessionize(
        severe_delays, ["station"], F.unix_seconds("event_time"), gap_seconds, measures
    ).select(
        "station",
        F.timestamp_seconds("first").alias("started_at"),
        F.timestamp_seconds("last").alias("ended_at"),
        *measures,
    )


def compute_delay_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute counts, mean delays and the Kolmogorov-Smirnov ``distance`` for each station present in both inputs."""
    sides = ("old", "new")
    station_window = Window.partitionBy("station")
    old_cdf, new_cdf = (
        F.try_divide(
            F.sum(side).over(station_window.orderBy("delay_minutes")),
            F.sum(side).over(station_window),
        )
        for side in sides
    )
    return (
        old.withColumn("side", F.lit("old"))
        .unionByName(new.withColumn("side", F.lit("new")))
        .groupBy("station", "delay_minutes")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
        .withColumn("difference", F.abs(old_cdf - new_cdf))
        .filter(F.col("difference").isNotNull())
        .groupBy("station")
        .agg(
            *(F.sum(side).alias(f"{side}_events") for side in sides),
            *(
                (F.sum(F.col(side) * F.col("delay_minutes")) / F.sum(side)).alias(
                    f"{side}_avg_delay"
                )
                for side in sides
            ),
            F.max("difference").alias("distance"),
        )
    )


def find_name_variants(silver: DataFrame) -> DataFrame:
    """Map station name variants to their most frequent spelling.

    Variants differ only in leading or trailing spaces, case or Unicode normalization form.
    """
    spellings = (
        silver.groupBy("station")
        .agg(F.count("*").alias("num_events"))
        .withColumn("name", normalize_name(F.col("station")))
    )
    groups = (
        spellings.groupBy("name")
        .agg(
            F.min_by("station", F.struct(-F.col("num_events"), "station")).alias(
                "main_station"
            ),
            F.sum("num_events").alias("group_events"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    return join_summary(spellings, groups, ["name"]).select(
        "station", "main_station", "num_events", "group_events"
    )
