"""DuckDB SQL reference queries for `headway.plans.network`."""

from headway.plans.common_sql import ALERTS_WITH_FETCH_TIME, TRIPS_WITH_FETCH_TIME

_STOPS = """(
    SELECT fetched_at, trip_id, (place - 1)::INTEGER AS stops_ahead,
        stops[place].stop_id AS stop_id, stops[place].arrival.delay::BIGINT AS delay,
        stops[place + 1].stop_id AS next_stop, stops[place + 1].arrival.delay AS next_delay
    FROM (
        SELECT fetched_at, e.trip_update.trip.trip_id AS trip_id, e.trip_update.stop_time_update AS stops,
            generate_subscripts(e.trip_update.stop_time_update, 1) AS place
        FROM (SELECT fetched_at, unnest(entity) AS e FROM decoded_snapshots WHERE feed = 'trips'))
    WHERE stop_id <> '')"""
_EDGES = f"(SELECT * FROM {_STOPS} WHERE next_stop <> '' AND next_stop <> stop_id)"

TRIP_DELAY_HISTORY = f"""
WITH observations AS (
    SELECT trip_id, fetched_at, max(coalesce(delay_seconds, 0)) AS delay_seconds
    FROM {TRIPS_WITH_FETCH_TIME} WHERE trip_id IS NOT NULL GROUP BY ALL
), versions AS (
    SELECT trip_id, min(fetched_at) AS valid_from, delay_seconds, count(*) AS polls FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY trip_id, delay_seconds ORDER BY fetched_at) AS island
        FROM observations)
    GROUP BY trip_id, delay_seconds, island
)
SELECT trip_id, valid_from, lead(valid_from) OVER (PARTITION BY trip_id ORDER BY valid_from) AS valid_to,
    delay_seconds, polls
FROM versions"""

ROUTE_PUNCTUALITY = f"""
WITH runs AS (
    SELECT day, route_id, coalesce(delay_seconds, 0) AS final_delay
    FROM {TRIPS_WITH_FETCH_TIME} WHERE trip_id IS NOT NULL AND route_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, route_id, trip_id ORDER BY utc DESC, final_delay DESC) = 1
)
SELECT day AS event_date, route_id, count(*) AS runs, count(*) FILTER (final_delay <= 300) AS on_time_runs,
    on_time_runs / count(*) AS on_time_share, avg(final_delay) AS avg_final_delay
FROM runs GROUP BY day, route_id"""

ROUTE_ON_TIME_BIAS = f"""
SELECT day AS event_date, route_id, count(*) AS updates, count(*) - count(delay_seconds) AS updates_without_delay,
    avg(delay_seconds) AS reported_avg_delay, avg(coalesce(delay_seconds, 0)) AS overall_avg_delay,
    reported_avg_delay - overall_avg_delay AS bias_seconds
FROM {TRIPS_WITH_FETCH_TIME} GROUP BY day, route_id"""

FREQUENT_DELAYED_STOPS = """
SELECT stop_id, count(*) AS late_updates, (sum(count(*)) OVER ())::BIGINT AS total_late
FROM feed_events WHERE event_type = 'TRIP_UPDATE' AND stop_id IS NOT NULL AND delay_seconds > 300
GROUP BY stop_id QUALIFY late_updates * 200 >= total_late"""

ALERT_CAUSE_EFFECT = f"""
SELECT day AS event_date, cause, effect, count(*) AS sightings, count(DISTINCT entity_id) AS alerts,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM {ALERTS_WITH_FETCH_TIME} GROUP BY day, cause, effect"""

ALERT_ONSET_IMPACT = f"""
SELECT alert.entity_id, onset,
    count(delay_seconds) FILTER (fetched_at < onset) AS updates_before,
    avg(delay_seconds) FILTER (fetched_at < onset) AS avg_delay_before,
    count(delay_seconds) FILTER (fetched_at >= onset) AS updates_after,
    avg(delay_seconds) FILTER (fetched_at >= onset) AS avg_delay_after
FROM (SELECT entity_id, min(fetched_at) AS onset FROM {ALERTS_WITH_FETCH_TIME} GROUP BY entity_id) AS alert
LEFT JOIN {TRIPS_WITH_FETCH_TIME} ON epoch(utc) >= epoch(onset) - 1800 AND epoch(utc) < epoch(onset) + 1800
GROUP BY ALL"""

SEGMENT_DELAY_GAIN = f"""
SELECT stop_id AS from_stop, next_stop AS to_stop, count(*) AS observations,
    avg(next_delay - delay) AS avg_gain_seconds, max(next_delay - delay) AS max_gain_seconds
FROM {_EDGES} WHERE next_delay - delay IS NOT NULL GROUP BY ALL"""

ARRIVAL_FORECAST_ERROR = f"""
WITH errors AS (
    SELECT stops_ahead, delay - first(delay) OVER latest_first AS error
    FROM {_STOPS} WHERE trip_id <> '' AND delay IS NOT NULL
    WINDOW latest_first AS (
        PARTITION BY trip_id, stop_id, timezone('UTC', fetched_at)::DATE ORDER BY fetched_at DESC, delay DESC)
    QUALIFY fetched_at < first(fetched_at) OVER latest_first
)
SELECT stops_ahead, count(*) AS estimates, avg(error) AS mean_error_seconds, avg(abs(error)) AS mae_seconds
FROM errors GROUP BY stops_ahead"""

STOP_NETWORK_COMPONENTS = f"""
WITH RECURSIVE links AS (
    SELECT stop_id, next_stop FROM {_EDGES} UNION SELECT next_stop, stop_id FROM {_EDGES}
), connected (origin, stop_id) AS (
    SELECT stop_id, stop_id FROM {_STOPS}
    UNION SELECT origin, next_stop FROM connected JOIN links USING (stop_id)
)
SELECT stop_id, min(origin) AS component, count(*) AS component_stops FROM connected GROUP BY stop_id"""

DISRUPTION_REACH = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT stop_id, next_stop FROM {_EDGES}
), source AS (
    SELECT stop_id FROM {_STOPS} SEMI JOIN links USING (stop_id)
    GROUP BY stop_id ORDER BY sum(if(delay > 0, delay, 0)) DESC, stop_id LIMIT 1
), walks (stop_id, source_stop, hops) AS (
    SELECT stop_id, stop_id, 0 FROM source
    UNION SELECT next_stop, source_stop, hops + 1 FROM walks JOIN links USING (stop_id)
    WHERE hops < (SELECT count(DISTINCT stop_id) FROM links)
)
SELECT stop_id, source_stop, min(hops) AS hops FROM walks GROUP BY ALL"""

ROUTE_STOP_PATTERNS = """
WITH lists AS (
    SELECT e.trip_update.trip.route_id, [s.stop_id FOR s IN e.trip_update.stop_time_update] AS stops
    FROM (SELECT unnest(entity) AS e FROM decoded_snapshots WHERE feed = 'trips')
), sequences AS (
    SELECT route_id, list_filter(stops, lambda stop, i: i = 1 OR stop != stops[i - 1]) AS stop_ids, count(*) AS seen
    FROM lists WHERE route_id != '' AND len(stops) > 0 AND len([s FOR s IN stops IF s != '']) = len(stops) GROUP BY ALL
), endings AS (
    SELECT route_id, a.stop_ids, a.seen, b.stop_ids AS ending, b.seen AS ending_seen
    FROM sequences a JOIN sequences b USING (route_id) WHERE a.stop_ids[-len(b.stop_ids):] = b.stop_ids
)
SELECT route_id, (row_number() OVER (PARTITION BY route_id ORDER BY seen DESC, stop_ids))::INTEGER AS pattern_no,
    stop_ids, seen AS full_sightings, sum(ending_seen)::BIGINT AS sightings
FROM endings ANTI JOIN (SELECT route_id, ending AS stop_ids FROM endings WHERE ending != endings.stop_ids)
    USING (route_id, stop_ids)
GROUP BY route_id, stop_ids, seen"""
