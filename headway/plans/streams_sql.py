"""DuckDB batch queries that reproduce the final output tables of `headway.plans.streams`."""

from headway.plans.common_sql import (
    ACCEPTED,
    SILVER,
    ALERTS_WITH_FETCH_TIME,
    TRIPS_WITH_FETCH_TIME,
    TOPIC_EVENTS,
    VALID_FEED_MESSAGES,
    linear_fit_sql,
    route_features_sql,
    fetch_time_sql,
)

BRONZE_INGEST = f"SELECT * FROM {TOPIC_EVENTS}"

STREAM_SILVER_DEDUP = f"SELECT DISTINCT * FROM {TOPIC_EVENTS}"

STREAM_STATION_METRICS = f"""
SELECT station, avg(delay_minutes) AS avg_delay, count(*) AS num_events, max(event_time) AS last_event_time
FROM {SILVER} GROUP BY station"""

STREAM_STATION_WINDOWS = f"""
WITH timely AS (
    SELECT DISTINCT station, delay_minutes, "timestamp", event_time FROM {ACCEPTED}
    WHERE epoch_us(broker_time) - epoch_us(event_time) BETWEEN -300000000 AND 3600000000
), placed AS (
    SELECT *, (floor(epoch(event_time) / 900) - unnest([0, 1, 2, 3])) * 900 AS start FROM timely
)
SELECT station, to_timestamp(start) AS window_start, to_timestamp(start + 3600) AS window_end,
    count(*) AS num_events, avg(delay_minutes) AS avg_delay, max(delay_minutes) AS max_delay
FROM placed GROUP BY station, start"""

STREAM_QUALITY_MONITOR = f"""
SELECT to_timestamp(floor(epoch(broker_time) / 3600) * 3600) AS hour_start, count(*) AS messages,
    count(*) - count(station) AS rejected, count(*) FILTER (delay_minutes NOT BETWEEN 0 AND 60) AS out_of_range,
    count(station) - count(event_time) AS undated, out_of_range = 0 AS success
FROM station_messages LEFT JOIN {ACCEPTED} USING (msg_partition, msg_offset, broker_time) GROUP BY 1"""

STREAM_DELAY_ALARMS = f"""
WITH thresholds AS (
    SELECT station, list(delay_minutes ORDER BY delay_minutes)[(99 * count(*) + 99) // 100] AS usual
    FROM {SILVER} GROUP BY station
)
SELECT DISTINCT station, delay_minutes, "timestamp", coalesce(usual, 60) AS threshold
FROM {TOPIC_EVENTS} LEFT JOIN thresholds USING (station) WHERE delay_minutes > threshold"""

STREAM_FEED_LANDING = f"SELECT * EXCLUDE (broker_time) FROM {VALID_FEED_MESSAGES}"

STREAM_ROUTE_HOURLY_FEATURES = route_features_sql(VALID_FEED_MESSAGES)

STREAM_TRIP_STATUS = f"""
SELECT trip_id, fetched_at, route_id, stop_id, delay_seconds
FROM {fetch_time_sql(VALID_FEED_MESSAGES)} WHERE event_type = 'TRIP_UPDATE' AND trip_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY fetched_at DESC, broker_time DESC, msg_partition DESC, msg_offset DESC) = 1"""

STREAM_ALERT_EPISODES = f"""
WITH sightings AS (
    SELECT *, epoch(utc) - lag(epoch(utc)) OVER (PARTITION BY entity_id ORDER BY utc) > 600 AS opens
    FROM (SELECT DISTINCT entity_id, fetched_at, utc FROM {ALERTS_WITH_FETCH_TIME})
)
SELECT entity_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS polls
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY entity_id ORDER BY utc) AS episode FROM sightings)
GROUP BY entity_id, episode"""

STREAM_DELAY_ALERT_CONTEXT = f"""
SELECT trip.trip_id, trip.fetched_at, max(trip.delay_seconds) AS delay_seconds,
    count(DISTINCT alert.entity_id) AS delay_alerts
FROM (FROM {TRIPS_WITH_FETCH_TIME} WHERE trip_id IS NOT NULL AND delay_seconds > 900) AS trip
LEFT JOIN (FROM {ALERTS_WITH_FETCH_TIME} WHERE effect = '3') AS alert
    ON epoch(alert.utc) BETWEEN epoch(trip.utc) - 600 AND epoch(trip.utc)
GROUP BY ALL"""

STREAM_PREDICT_DAILY_MODEL = f"""
WITH requests AS (
    SELECT request_id, num_events, timezone('UTC', requested_at)::DATE AS model_date
    FROM prediction_requests WHERE num_events IS NOT NULL
), known AS (
    SELECT DISTINCT model_date, station, delay_minutes, "timestamp"
    FROM (SELECT DISTINCT model_date FROM requests)
    JOIN (FROM bronze_events UNION ALL BY NAME FROM {ACCEPTED})
        ON arrival_date IS NULL OR arrival_date < model_date
    WHERE delay_minutes BETWEEN 0 AND 60
), lines AS (
    SELECT model_date, {linear_fit_sql("mean_delay", "events")} FROM (
        SELECT model_date, station, avg(delay_minutes) AS mean_delay, count(*) AS events FROM known GROUP BY ALL)
    GROUP BY model_date
)
SELECT requests.*, intercept + slope * num_events AS predicted_delay
FROM requests LEFT JOIN lines USING (model_date)"""
