"""Test that approximate reports stay within their error bounds."""

from headway.operators import trips
from headway.plans import network
from headway.plans.common_sql import TRIPS_WITH_FETCH_TIME
from tests.comparing import assert_rows_equal, records, run_sql


def test_route_delay_quantiles(spark, tables_dir):
    sql = """SELECT route_id, list(delay_seconds ORDER BY delay_seconds) AS delays FROM feed_events
        WHERE event_type = 'TRIP_UPDATE' AND delay_seconds IS NOT NULL GROUP BY route_id"""
    delays_by_route = {
        row["route_id"]: row["delays"] for row in records(run_sql(sql, tables_dir))
    }
    for row in records(network.route_delay_quantiles(spark, tables_dir)):
        delays = delays_by_route.pop(row["route_id"])
        count = len(delays)
        assert row["updates"] == count
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            acceptable_delays = [
                delay
                for rank, delay in enumerate(delays, 1)
                if abs(rank - quantile * count) <= count / 1_000 + 1
            ]
            assert row[name] in acceptable_delays
    assert not delays_by_route


def test_distinct_trip_estimates_are_exact_at_low_cardinality(spark, tables_dir):
    sql = f"""SELECT ['day', 'route', NULL, 'network'][grouping(route_id, day) + 1] AS grain, route_id, day,
            count(*) AS updates, count(DISTINCT trip_id) AS trips
        FROM {TRIPS_WITH_FETCH_TIME} WHERE trip_id IS NOT NULL AND route_id IS NOT NULL GROUP BY ROLLUP (route_id, day)"""
    assert_rows_equal(
        network.distinct_trips_estimate(spark, tables_dir), run_sql(sql, tables_dir)
    )


def test_high_cardinality_trip_estimates_are_accurate_and_ignore_duplicates(spark):
    events_df = spark.range(120_000).selectExpr(
        "'TRIP_UPDATE' AS event_type",
        "concat('2025-10-0', 1 + id div 60000, 'T08:00:00Z') AS feed_timestamp_utc",
        "string(id % 90000) AS trip_id",
        "'CORE' AS route_id",
    )
    estimates = records(trips.estimate_distinct_trips(events_df).drop("updates"))
    for row in estimates:
        assert (
            abs(row["trips"] / (60_000 if row["grain"] == "day" else 90_000) - 1) < 0.03
        )
    assert_rows_equal(
        trips.estimate_distinct_trips(events_df.union(events_df).repartition(5)).drop(
            "updates"
        ),
        estimates,
    )
