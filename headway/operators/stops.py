"""Stop-level and network analyses based on the full stop lists in decoded snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.times import utc_date
from headway.operators import graphs
from headway.operators.merging import join_summary
from headway.schemas import TRIPS_FEED
from headway.sources.workspace import spool


def _extract_stop_lists(decoded: DataFrame) -> DataFrame:
    return (
        decoded.filter(F.col("feed") == TRIPS_FEED)
        .select("fetched_at", F.explode("entity.trip_update").alias("update"))
        .select(
            "fetched_at",
            "update.trip.*",
            F.col("update.stop_time_update.stop_id").alias("stops"),
            F.col("update.stop_time_update.arrival.delay").alias("delays"),
        )
    )


def explode_stop_updates(decoded: DataFrame) -> DataFrame:
    """Explode stop lists into pairs of consecutive stops with their delays.

    Updates without a stop ID are dropped. ``to_stop`` is null if the next stop is missing or is the same stop.
    """

    def array_tail(column: str) -> Column:
        return F.slice(column, 2, F.array_size(column))

    stop_pairs = F.arrays_zip(
        F.col("stops").alias("from_stop"),
        F.col("delays").alias("from_delay"),
        array_tail("stops").alias("to_stop"),
        array_tail("delays").alias("to_delay"),
    )
    from_stop = F.col("from_stop")
    to_stop = F.col("to_stop")
    return (
        _extract_stop_lists(decoded)
        .select(F.inline(stop_pairs))
        .filter(from_stop != "")
        .withColumn(
            "to_stop", F.when((to_stop != "") & (to_stop != from_stop), to_stop)
        )
    )


def find_route_patterns(decoded: DataFrame) -> DataFrame:
    """Find each route's patterns: the sequences of upcoming stops that are not a suffix of a longer sequence.

    ``full_sightings`` counts exact matches of a pattern, and ``sightings`` also counts its proper suffixes.
    Stop lists are aggregated first and suffixes are joined by hash, which avoids pairwise sequence comparisons.
    """
    stops = F.col("stops")
    has_valid_ids = (
        (F.col("route_id") != "")
        & (F.array_size(stops) > 0)
        & F.forall(stops, lambda stop: stop != "")
    )
    stop_ids = F.filter(
        stops, lambda stop, index: ~stop.eqNullSafe(F.get(stops, index - 1))
    ).alias("stop_ids")
    counts = (
        _extract_stop_lists(decoded)
        .filter(has_valid_ids)
        .groupBy("route_id", stop_ids)
        .agg(F.count("*").alias("full_sightings"))
    )

    def hash_suffix(start: Column) -> Column:
        return F.unhex(
            F.sha2(
                F.to_json(
                    F.struct("route_id", F.slice("stop_ids", start, F.size("stop_ids")))
                ),
                256,
            )
        )

    sequences = spool(counts.withColumn("whole", hash_suffix(F.lit(1))))
    suffix_starts = sequences.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.size("stop_ids")))
    )
    counts_by_hash = sequences.select(F.col("whole").alias("ending"), "full_sightings")
    suffixes = spool(
        join_summary(
            suffix_starts.select("whole", hash_suffix(F.col("first")).alias("ending")),
            counts_by_hash,
            ["ending"],
        )
    )
    proper_suffixes = (
        suffixes.filter(F.col("whole") != F.col("ending"))
        .select(F.col("ending").alias("whole"))
        .distinct()
    )
    pattern_no = F.row_number().over(
        Window.partitionBy("route_id").orderBy(F.desc("full_sightings"), "stop_ids")
    )
    return (
        sequences.join(proper_suffixes, "whole", "left_anti")
        .join(
            suffixes.groupBy("whole").agg(F.sum("full_sightings").alias("sightings")),
            "whole",
        )
        .select(
            "route_id",
            pattern_no.alias("pattern_no"),
            "stop_ids",
            "full_sightings",
            "sightings",
        )
    )


def compute_segment_delay_gain(decoded: DataFrame) -> DataFrame:
    """Compute the delay gained on each segment between consecutive stops. Negative values mean trips recover time."""
    return (
        explode_stop_updates(decoded)
        .withColumn("gain", F.col("to_delay").cast("long") - F.col("from_delay"))
        .filter(F.col("to_stop").isNotNull() & F.col("gain").isNotNull())
        .groupBy("from_stop", "to_stop")
        .agg(
            F.count("*").alias("observations"),
            F.avg("gain").alias("avg_gain_seconds"),
            F.max("gain").alias("max_gain_seconds"),
        )
    )


def compute_forecast_error(decoded: DataFrame) -> DataFrame:
    """Compute arrival forecast error by ``stops_ahead``, relative to the day's last estimate for the trip and stop."""
    arrival_key = ["trip_id", "stop_id", "day"]
    estimates = (
        _extract_stop_lists(decoded)
        .select("*", F.posexplode("stops").alias("stops_ahead", "stop_id"))
        .withColumns(
            {
                "day": utc_date("fetched_at"),
                "delay": F.get("delays", "stops_ahead").cast("long"),
            }
        )
        .filter(
            (F.col("trip_id") != "")
            & (F.col("stop_id") != "")
            & F.col("delay").isNotNull()
        )
    )
    final_estimates = estimates.groupBy(*arrival_key).agg(
        F.max(F.struct("fetched_at", "delay")).alias("final")
    )
    error = F.col("delay") - F.col("final.delay")
    # Force a sort-merge join: Spark underestimates both sides from the much smaller nested table and may broadcast.
    return (
        join_summary(estimates, final_estimates.hint("merge"), arrival_key)
        .filter(F.col("fetched_at") < F.col("final.fetched_at"))
        .groupBy("stops_ahead")
        .agg(
            F.count("*").alias("estimates"),
            F.avg(error).alias("mean_error_seconds"),
            F.avg(F.abs(error)).alias("mae_seconds"),
        )
    )


def _build_network(decoded: DataFrame) -> DataFrame:
    """Build distinct edges with their ``weight`` and source stop ``delay``. ``dst`` is null at the end of a list."""
    return spool(
        explode_stop_updates(decoded)
        .groupBy(F.col("from_stop").alias("src"), F.col("to_stop").alias("dst"))
        .agg(
            F.count("*").alias("weight"),
            F.sum(F.greatest("from_delay", F.lit(0))).alias("delay"),
        )
    )


def _get_edges(network: DataFrame) -> DataFrame:
    return network.filter(F.col("dst").isNotNull())


def find_network_components(decoded: DataFrame) -> DataFrame:
    """Return each stop's connected component, identified by its smallest stop ID, and the component's size."""
    network = _build_network(decoded)
    component_labels = graphs.connected_components(_get_edges(network))
    stops = spool(
        network.select(F.col("src").alias("node"))
        .distinct()
        .join(component_labels, "node", "left")
        .select(
            F.col("node").alias("stop_id"), F.coalesce("label", "node").alias("label")
        )
    )
    components = stops.groupBy("label").agg(
        F.min("stop_id").alias("component"), F.count("*").alias("component_stops")
    )
    return join_summary(stops, components, ["label"]).drop("label")


def compute_stop_pagerank(decoded: DataFrame) -> DataFrame:
    """Compute the PageRank ``score`` of each connected stop, with edges weighted by observation count."""
    return graphs.pagerank(_get_edges(_build_network(decoded))).withColumnRenamed(
        "node", "stop_id"
    )


def find_downstream_of_worst_stop(decoded: DataFrame) -> DataFrame:
    """Find the stops reachable from the stop with the highest total delay, and their distance in ``hops``."""
    network = _build_network(decoded)
    worst_stop = spool(
        network.groupBy(F.col("src").alias("node"))
        .agg(F.sum("delay").alias("delay"), F.count("dst").alias("links"))
        .filter(F.col("links") > 0)
        .orderBy(F.desc("delay"), "node")
        .limit(1)
        .select("node")
    )
    return graphs.compute_hop_counts(_get_edges(network), worst_stop).select(
        F.col("node").alias("stop_id"), worst_stop.scalar().alias("source_stop"), "hops"
    )
