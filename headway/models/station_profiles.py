"""Models that compare stations by adjusted mean delay and by time-of-day delay profile."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.times import utc_date, utc_hour
from headway.models.additive import fit_additive
from headway.models.parallel import fit_in_parallel
from headway.operators.station_events import (
    drop_null_event_time,
    has_plausible_delay,
    compute_station_metrics,
)
from headway.sources.workspace import cached, materialize

log = logging.getLogger(__name__)

KMEANS_MAX_ITER = 1_000

BUCKET_HOURS = 4
BUCKETS_PER_DAY = 24 // BUCKET_HOURS


def compute_adjusted_delays(silver: DataFrame) -> DataFrame:
    """Compute each station's mean delay and its ``adjusted_delay``, which controls for date and hour effects.

    Date and hour effects average 0 over all events, so both columns have the same weighted mean.
    """
    valid_events = drop_null_event_time(silver).filter(has_plausible_delay())
    train_df = valid_events.select(
        "station",
        utc_date("event_time").alias("day"),
        utc_hour("event_time").alias("hour"),
        "delay_minutes",
    )
    with cached(train_df) as events:
        model = fit_additive(events, "delay_minutes", ["station", "day", "hour"])
        stations = compute_station_metrics(events).select(
            "station", "num_events", "avg_delay"
        )
        if model is None:
            return stations.withColumn("adjusted_delay", F.col("avg_delay"))
        station_effects = model.effects.filter(
            F.col("term") == "station"
        ).withColumnRenamed("level", "station")
        fitted = materialize(stations.join(station_effects, "station"))
    mean_residual = F.sum(
        F.col("num_events") * (F.col("avg_delay") - F.col("coefficient"))
    ) / F.sum("num_events")
    adjusted = F.col("coefficient") + fitted.agg(mean_residual).scalar()
    return fitted.select(
        "station", "num_events", "avg_delay", adjusted.alias("adjusted_delay")
    )


def build_daily_profiles(silver: DataFrame, min_events: int = 24) -> DataFrame:
    """Build each station's ``profile``: its mean delay per time-of-day bucket minus its overall mean."""
    delay = F.col("delay_minutes")
    bucket_deviations = [
        F.zeroifnull(F.avg(F.when(F.col("band") == bucket, delay)) - F.avg(delay))
        for bucket in range(BUCKETS_PER_DAY)
    ]
    return (
        drop_null_event_time(silver)
        .filter(has_plausible_delay())
        .withColumn("band", F.floor(utc_hour("event_time") / BUCKET_HOURS))
        .groupBy("station")
        .agg(
            F.count("*").alias("num_events"),
            F.array(*bucket_deviations).alias("profile"),
        )
        .filter(F.col("num_events") >= min_events)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Assign each station a k-means ``cluster`` and compute its profile's ``distance`` to the centroid.

    A few outlier stations can trap k-means in a local optimum, so the best of ``num_runs`` runs is used.
    """
    stations = materialize(profiles)
    profile_counts = stations.groupBy("profile").count()
    sample_rows = profile_counts.take(num_clusters + 1)
    if len(sample_rows) > num_clusters:
        assigned = _fit_best_kmeans(profile_counts, num_clusters, num_runs).transform(
            _with_features(stations)
        )
    else:
        distinct_profiles = F.lit(sorted(row.profile for row in sample_rows)).cast(
            "array<array<double>>"
        )
        assigned = stations.withColumn(
            "cluster",
            (F.array_position(distinct_profiles, F.col("profile")) - 1).cast("int"),
        )
    centroid = F.array(
        *(F.avg(F.col("profile")[bucket]) for bucket in range(BUCKETS_PER_DAY))
    )
    squared_diffs = [
        (F.col("profile")[bucket] - F.col("centre")[bucket]) ** 2
        for bucket in range(BUCKETS_PER_DAY)
    ]
    return assigned.join(
        assigned.groupBy("cluster").agg(centroid.alias("centre")), "cluster"
    ).select(
        "station", "num_events", "cluster", F.sqrt(sum(squared_diffs)).alias("distance")
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector("profile"))


def _fit_best_kmeans(
    profile_counts: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    with cached(_with_features(profile_counts.hint("rebalance"))) as train_df:

        def fit(seed: int) -> KMeansModel:
            kmeans = KMeans(
                k=num_clusters,
                seed=seed,
                initSteps=num_clusters,
                tol=0.0,
                maxIter=KMEANS_MAX_ITER,
            )
            return (
                kmeans.setWeightCol("count").setPredictionCol("cluster").fit(train_df)
            )

        best_model = min(
            fit_in_parallel(profile_counts.sparkSession, fit, range(num_runs)),
            key=lambda model: model.summary.trainingCost,
        )
    if best_model.summary.numIter >= KMEANS_MAX_ITER:
        log.warning(
            "K-means was stopped after %d steps, so some stations may lie nearer another cluster",
            KMEANS_MAX_ITER,
        )
    return best_model
