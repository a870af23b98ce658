"""DuckDB reference queries for `headway.plans.feeds`."""

from headway.plans.common_sql import (
    CHECKED_FEED_MESSAGES,
    CSV_LINES,
    RAW_PAYLOAD,
    VALID_FEED_MESSAGES,
    conform_features_sql,
    is_finite,
    is_nan,
    route_features_sql,
    fetch_time_sql,
)

NORMALIZE_DECODED_SNAPSHOTS = f"""
WITH entities AS (
    SELECT snapshot_id, feed, unnest(entity) AS e,
        strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S+00:00') AS feed_timestamp_utc
    FROM decoded_snapshots
), events AS (
    SELECT snapshot_id, 'TRIP_UPDATE' AS event_type, feed_timestamp_utc, coalesce(e.id, '') AS entity_id,
        nullif(e.trip_update.trip.trip_id, '') AS trip_id, nullif(e.trip_update.trip.route_id, '') AS route_id,
        nullif(e.trip_update.stop_time_update[1].stop_id, '') AS stop_id,
        nullif(e.trip_update.stop_time_update[1].arrival.delay, 0)::BIGINT AS delay_seconds
    FROM entities WHERE feed = 'trips' AND e.trip_update IS NOT NULL
    UNION ALL BY NAME
    SELECT snapshot_id, 'SERVICE_ALERT' AS event_type, feed_timestamp_utc, coalesce(e.id, '') AS entity_id,
        e.alert.cause::VARCHAR AS cause, e.alert.effect::VARCHAR AS effect
    FROM entities WHERE feed = 'alerts' AND e.alert IS NOT NULL
)
SELECT *, {RAW_PAYLOAD} AS raw FROM events"""

VALIDATE_EVENT_CONTRACT = f"""
SELECT msg_partition, msg_offset, violations = [] AS valid, violations FROM {CHECKED_FEED_MESSAGES}"""

ROUTE_HOURLY_FEATURES = route_features_sql("feed_events")

ROUTE_FEATURES_LATE_RESTATE = f"""
SELECT *, event_date IN (SELECT day::VARCHAR FROM {fetch_time_sql(VALID_FEED_MESSAGES)}) AS restated
FROM ({route_features_sql(f"(FROM feed_events UNION ALL BY NAME FROM {VALID_FEED_MESSAGES})")})"""

VALIDATE_ROUTE_FEATURES = f"""
WITH counts AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (
            try_cast(event_date AS DATE) IS NULL OR event_date LIKE '0000%'
            OR NOT regexp_full_match(event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) AS date_valid,
        count(*) FILTER (regexp_full_match(event_hour, '[01][0-9]|2[0-3]') IS NOT TRUE) AS hour_valid,
        count(*) FILTER (key_rows > 1) AS key_unique,
        count(*) FILTER ({is_nan("avg_delay_seconds")} OR {is_nan("max_delay_seconds")}) AS delays_not_nan,
        count(*) FILTER ({is_finite("avg_delay_seconds")} AND {is_finite("max_delay_seconds")}
            AND max_delay_seconds < avg_delay_seconds) AS max_covers_mean,
        count(*) FILTER ((tu_events >= 0 AND alerts_count >= 0) IS NOT TRUE) AS counts_valid
    FROM (SELECT *, count(*) OVER (PARTITION BY event_date, event_hour, route_id) AS key_rows FROM route_hours)
)
SELECT rule, checked_rows, unexpected_rows, unexpected_rows = 0 AS success
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule VALUE unexpected_rows)"""

FEATURE_CSV_SCAN = f"""
SELECT * EXCLUDE (hour_text) FROM {CSV_LINES} WHERE good
UNION ALL BY NAME SELECT file_id, line_no, good FROM {CSV_LINES} WHERE NOT good"""

WAREHOUSE_APPEND = "SELECT * FROM route_hours"

WAREHOUSE_TYPED_LOAD = conform_features_sql("route_hours")

WAREHOUSE_FEATURE_UPSERT = f"""
WITH latest AS (
    SELECT * REPLACE (hour_text AS event_hour) FROM {CSV_LINES} WHERE good
    QUALIFY row_number() OVER (PARTITION BY event_date, hour_text, route_id ORDER BY file_id DESC, line_no DESC) = 1
), winners AS (
    SELECT *, to_json([event_date, event_hour, route_id]) AS key FROM ({conform_features_sql("latest")})
), stored AS (
    SELECT *, to_json([event_date, event_hour, route_id]) AS key FROM ({conform_features_sql("route_hours")})
)
SELECT * EXCLUDE (key), if(key IN (SELECT key FROM stored), 'updated', 'inserted') AS change FROM winners
UNION ALL SELECT * EXCLUDE (key), 'unchanged' FROM stored ANTI JOIN winners USING (key)"""

SNAPSHOT_CHANGE_FEED = """
WITH polls AS (
    SELECT feed, fetched_at, arg_max(entity, snapshot_id) AS entity, row_number() OVER feeds AS poll,
        lag(fetched_at) OVER feeds AS previous_fetched_at
    FROM decoded_snapshots WHERE feed IN ('trips', 'alerts') AND entity IS NOT NULL GROUP BY feed, fetched_at
    WINDOW feeds AS (PARTITION BY feed ORDER BY fetched_at)
), entities AS (
    SELECT feed, poll, e.id AS entity_id, if(feed = 'trips', to_json(e.trip_update), to_json(e.alert)) AS content,
        if(feed = 'trips', len(e.trip_update.stop_time_update), NULL)::INTEGER AS stops
    FROM (SELECT feed, poll, unnest(entity) AS e, generate_subscripts(entity, 1) AS place FROM polls)
    WHERE e.id != '' AND content IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY feed, poll, e.id)
), differences AS (
    SELECT feed, poll, entity_id, if(now.content IS NULL, prior.stops, now.stops) AS stops_ahead,
        CASE WHEN prior.content IS NULL THEN 'added' WHEN now.content IS NULL THEN 'removed'
            ELSE 'changed' END AS change
    FROM entities AS now FULL JOIN (SELECT * REPLACE (poll + 1 AS poll) FROM entities) AS prior
        USING (feed, poll, entity_id)
    WHERE now.content IS DISTINCT FROM prior.content
)
SELECT feed, fetched_at, entity_id, change, previous_fetched_at, stops_ahead
FROM differences JOIN polls USING (feed, poll)"""
