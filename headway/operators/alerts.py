"""Service alert analytics. Alerts carry no route, so they are matched to trips by time only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.times import MINUTE, hour_start, utc_date
from headway.operators.feed_events import (
    filter_service_alerts,
    filter_trip_updates,
    with_fetch_time,
)
from headway.operators.sessions import merge_spans, sessionize
from headway.operators.time_ranges import add_range_sums

# Session gap: an alert is considered closed when it is not seen for longer than this.
EPISODE_GAP_SECONDS = 10 * MINUTE

# An alert is considered active for this many seconds after each sighting.
ALERT_ACTIVE_SECONDS = 10 * MINUTE

# The GTFS-Realtime effect code for significant delays, and the corresponding delay threshold.
SIGNIFICANT_DELAYS = "3"
SEVERE_DELAY_SECONDS = 15 * MINUTE

_POLL_MEASURES = {"polls": F.sum}


def count_by_cause_and_effect(events: DataFrame) -> DataFrame:
    """Count ``sightings`` and distinct ``alerts`` per day, cause and effect, with the share of daily sightings."""
    return (
        with_fetch_time(filter_service_alerts(events))
        .groupBy(utc_date("fetched_at").alias("event_date"), "cause", "effect")
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct("entity_id").alias("alerts"),
        )
        .withColumn(
            "share",
            F.col("sightings")
            / F.sum("sightings").over(Window.partitionBy("event_date")),
        )
    )


def compute_onset_impact(
    events: DataFrame, window_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Compute each alert's ``onset`` and the network-wide delays in the ``window_seconds`` before and after it.

    Updates are pre-aggregated per second and looked up once per onset, avoiding an alert-to-update range join.
    """
    epoch_second = F.unix_seconds("fetched_at")
    onsets = (
        with_fetch_time(filter_service_alerts(events))
        .groupBy("entity_id")
        .agg(F.min(epoch_second).alias("second"))
    )
    updates = with_fetch_time(filter_trip_updates(events, "delay_seconds")).select(
        epoch_second.alias("second"), "delay_seconds"
    )
    per_second_totals = (
        updates.unionByName(onsets.select("second"), allowMissingColumns=True)
        .groupBy("second")
        .agg(
            F.count("delay_seconds").alias("updates"),
            F.sum(F.col("delay_seconds").cast("decimal(20,0)")).alias("delay"),
        )
    )
    ranges = {"before": (-window_seconds, -1), "after": (0, window_seconds - 1)}
    metric_cols = []
    for period in ranges:
        count = F.col(f"{period}_updates")
        total = F.col(f"{period}_delay").cast("double")
        metric_cols += [
            count.alias(f"updates_{period}"),
            F.try_divide(total, count).alias(f"avg_delay_{period}"),
        ]
    range_totals = add_range_sums(per_second_totals, [], ["updates", "delay"], ranges)
    return onsets.join(range_totals, "second").select(
        "entity_id", F.timestamp_seconds("second").alias("onset"), *metric_cols
    )


def sightings(events: DataFrame) -> DataFrame:
    """Return the entity ID and fetch time of each service alert event."""
    return with_fetch_time(filter_service_alerts(events)).select(
        "entity_id", "fetched_at"
    )


def episodes(distinct_sightings: DataFrame) -> DataFrame:
    """Sessionize each alert's sightings into episodes, counting the ``polls`` in each."""
    poll_counts = distinct_sightings.withColumn("polls", F.lit(1))
    return _spans_to_episodes(
        sessionize(
            poll_counts,
            ["entity_id"],
            F.unix_seconds("fetched_at"),
            EPISODE_GAP_SECONDS,
            _POLL_MEASURES,
        )
    )


def join_episodes(parts: DataFrame) -> DataFrame:
    """Merge `episodes` computed from separate sets of sightings. The sets must be disjoint."""
    spans = parts.withColumns(
        {"first": F.unix_seconds("first_seen"), "last": F.unix_seconds("last_seen")}
    )
    return _spans_to_episodes(
        merge_spans(spans, ["entity_id"], EPISODE_GAP_SECONDS, _POLL_MEASURES)
    )


def _spans_to_episodes(spans: DataFrame) -> DataFrame:
    first_seen = F.timestamp_seconds("first")
    last_seen = F.timestamp_seconds("last")
    return spans.select(
        "entity_id",
        first_seen.alias("first_seen"),
        last_seen.alias("last_seen"),
        "polls",
    )


def build_context_facts(events: DataFrame) -> DataFrame:
    """Build facts for `count_active_alerts_per_delay`, in time buckets (``cell``) of `ALERT_ACTIVE_SECONDS`.

    A severely delayed trip yields its ``second`` and ``delay_seconds``. A delay alert sighting yields two facts:
    the start of its active interval (``since``) in its own bucket, and the end (``until``) in the next bucket.
    """
    epoch_second = F.unix_seconds("fetched_at")
    bucket = epoch_second - F.pmod(epoch_second, ALERT_ACTIVE_SECONDS)
    delayed_trips = filter_trip_updates(events, "trip_id").filter(
        F.col("delay_seconds") > SEVERE_DELAY_SECONDS
    )
    delay_alerts = filter_service_alerts(events).filter(
        F.col("effect") == SIGNIFICANT_DELAYS
    )
    null_bound = F.lit(None).cast("long")
    active_intervals = F.stack(
        F.lit(2),
        bucket,
        epoch_second,
        null_bound,
        bucket + ALERT_ACTIVE_SECONDS,
        null_bound,
        epoch_second + ALERT_ACTIVE_SECONDS,
    )
    trip_facts = with_fetch_time(delayed_trips).select(
        bucket.alias("cell"), "trip_id", epoch_second.alias("second"), "delay_seconds"
    )
    alert_facts = with_fetch_time(delay_alerts).select(
        "entity_id", active_intervals.alias("cell", "since", "until")
    )
    facts = trip_facts.unionByName(alert_facts, allowMissingColumns=True)
    return facts.withColumn("hour", hour_start(F.timestamp_seconds("cell")))


def condense_facts(facts: DataFrame) -> DataFrame:
    """Aggregate to one fact per trip and second, and per alert and bucket. Insensitive to duplicates and order."""
    return facts.groupBy("hour", "cell", "trip_id", "second", "entity_id").agg(
        F.max("delay_seconds").alias("delay_seconds"),
        F.min("since").alias("since"),
        F.max("until").alias("until"),
    )


def count_active_alerts_per_delay(facts: DataFrame) -> DataFrame:
    """Count the delay alerts active at the time of each severely delayed trip in the condensed ``facts``.

    Uses a sweep line: an alert contributes +1 on activation and -1 on expiry. The running sum within each
    time bucket is the active count, which avoids a range join between trips and alerts.
    """

    def make_delta(epoch_second: Column, change: int) -> Column:
        return F.struct(epoch_second.alias("second"), F.lit(change).alias("change"))

    active_since = F.col("since")
    expires_at = F.col("until") + 1
    deltas = F.array(
        make_delta(F.when(expires_at.isNotNull(), F.col("cell")), 1),
        make_delta(expires_at, -1),
        make_delta(
            F.when(active_since.isNotNull(), F.greatest(active_since, expires_at)), 1
        ),
        make_delta(F.col("second"), 0),
    )
    active_counts = (
        facts.select("cell", F.inline(deltas))
        .filter(F.col("second").isNotNull())
        .groupBy("cell", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "delay_alerts",
            F.sum("change").over(Window.partitionBy("cell").orderBy("second")),
        )
    )
    return (
        facts.filter(F.col("trip_id").isNotNull())
        .join(active_counts, ["cell", "second"])
        .select(
            "trip_id",
            F.timestamp_seconds("second").alias("fetched_at"),
            "delay_seconds",
            "delay_alerts",
        )
    )
