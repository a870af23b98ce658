"""Test that AQE splits skewed join partitions when one key has a third of the rows and auto-broadcast is disabled."""

import pytest
from pyspark.sql import functions as F

from headway.models import route_model, station_model
from headway.models.additive import fit_additive
from headway.operators import feed_audits, station_delays, stops

ROWS = 30_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return numbered rows with a skewed ``key``, in a session with AQE thresholds scaled down to kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")
    return session.range(ROWS, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 'hot', string(id % 2000))")
    )


def events(rows):
    seconds_expr = "if(key = 'hot', 0, id)"
    return rows.selectExpr(
        "key AS station",
        "int(id % 61) AS delay_minutes",
        f"{seconds_expr} + id / 1e5 AS timestamp",
        f"timestamp_seconds({seconds_expr}) AS event_time",
    )


def route_hours(rows):
    return rows.selectExpr(
        "key AS route_id", "sin(id) AS avg_delay_seconds", "id % 50 AS alerts_count"
    )


def outliers(rows):
    return station_delays.find_delay_outliers(events(rows))


def rolling_delay(rows):
    return station_delays.compute_rolling_delay(events(rows))


def lines_per_route(rows):
    return route_model.fit_alert_sensitivity(route_hours(rows))


def scoring(rows):
    return fit_additive(route_hours(rows), "avg_delay_seconds", ["route_id"]).predict(
        route_hours(rows), "predicted"
    )


def cross_validation(rows):
    return station_model.cross_validate(
        rows.selectExpr("key AS station", "sin(id) AS avg_delay", "id AS num_events")
    )


def stale_snapshots(rows):
    columns = (
        "id AS snapshot_id",
        "'trips' AS feed",
        "timestamp_seconds(id) AS fetched_at",
        "binary(key) AS content",
    )
    return feed_audits.audit_snapshots(rows.selectExpr(*columns))


def forecast_error(rows):
    stop_expr = (
        "named_struct('stop_id', key, 'arrival', named_struct('delay', int(id)))"
    )
    update_expr = f"named_struct('trip', named_struct('trip_id', 'T'), 'stop_time_update', array({stop_expr}))"
    entity_expr = f"array(named_struct('trip_update', {update_expr})) AS entity"
    return stops.compute_forecast_error(
        rows.selectExpr(
            "'trips' AS feed", "timestamp_seconds(id) AS fetched_at", entity_expr
        )
    )


@pytest.mark.parametrize(
    "analysis",
    [
        outliers,
        rolling_delay,
        lines_per_route,
        scoring,
        cross_validation,
        stale_snapshots,
        forecast_error,
    ],
)
def test_hot_key_triggers_skew_join_optimization(rows, capsys, analysis):
    result_df = analysis(rows)
    result_df.toArrow()
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out
