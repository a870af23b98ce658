"""Reports on trips, routes, alerts and the stop network, built from the real-time feeds."""

from pyspark.sql import DataFrame, SparkSession

from headway.jobs.feeds import build_trip_history
from headway.operators import alerts, stops, trips
from headway.sources.tables import read_table, table_path
from headway.sources.workspace import new_paths


def trip_delay_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history table, with one row per period in which a trip's reported delay was unchanged."""
    return build_trip_history(
        spark, table_path(sf_dir, "feed_events"), *new_paths(spark, "history")
    )


def route_punctuality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily punctuality per route, counting each trip once instead of once per poll."""
    return trips.compute_punctuality(read_table(spark, sf_dir, "feed_events"))


def route_on_time_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how much each route's daily mean delay is overstated because on-time trips have a null delay."""
    return trips.compute_on_time_bias(read_table(spark, sf_dir, "feed_events"))


def route_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each route's median and tail delay quantiles, which the mean and maximum do not capture."""
    return trips.compute_delay_quantiles(read_table(spark, sf_dir, "feed_events"))


def distinct_trips_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct trips in the feed per route and day, per route, and overall."""
    return trips.estimate_distinct_trips(read_table(spark, sf_dir, "feed_events"))


def frequent_delayed_stops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the stops that account for at least 0.5% of all late trip updates."""
    return trips.find_frequent_late_stops(read_table(spark, sf_dir, "feed_events"))


def alert_cause_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count service alert observations and distinct alerts by day, cause and effect."""
    return alerts.count_by_cause_and_effect(read_table(spark, sf_dir, "feed_events"))


def alert_onset_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare network delay in the 30 minutes before and after each alert first appeared."""
    return alerts.compute_onset_impact(read_table(spark, sf_dir, "feed_events"))


def route_stop_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct each route's full stop sequences from the feed's lists of remaining stops."""
    return stops.find_route_patterns(read_table(spark, sf_dir, "decoded_snapshots"))


def segment_delay_gain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the change in trip delay between each pair of consecutive stops."""
    return stops.compute_segment_delay_gain(
        read_table(spark, sf_dir, "decoded_snapshots")
    )


def arrival_forecast_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the error of the feed's earlier arrival estimates against its final one, by number of stops ahead."""
    return stops.compute_forecast_error(read_table(spark, sf_dir, "decoded_snapshots"))


def stop_network_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the stop graph; trips cannot propagate delay between them."""
    return stops.find_network_components(read_table(spark, sf_dir, "decoded_snapshots"))


def stop_importance_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stop's PageRank (its share of traffic flow) to show where delays matter most."""
    return stops.compute_stop_pagerank(read_table(spark, sf_dir, "decoded_snapshots"))


def disruption_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the stops downstream of the most delayed stop, with their distance in hops."""
    return stops.find_downstream_of_worst_stop(
        read_table(spark, sf_dir, "decoded_snapshots")
    )
