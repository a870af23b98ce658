"""DuckDB SQL reference queries for `headway.plans.layers`."""

from headway.plans.common_sql import (
    ACCEPTED,
    PARSED_STATION_MESSAGES,
    SILVER,
    TOPIC_EVENTS,
)

_METRICS = "station, avg(delay_minutes) AS avg_delay, count(*) AS num_events"
_UNEXPECTED = (
    f"(SELECT count(*) FROM {SILVER} WHERE delay_minutes NOT BETWEEN 0 AND 60)"
)

SILVER_DEDUP = f"SELECT * FROM {SILVER}"

VALIDATE_SUITE = f"""
SELECT *, {_UNEXPECTED} = 0 AS suite_success FROM (
    SELECT 'values_between' AS rule, 'delay_minutes' AS column_name, count(delay_minutes) AS checked_rows,
        {_UNEXPECTED} AS unexpected_rows, {_UNEXPECTED} = 0 AS success
    FROM {SILVER}
    UNION ALL SELECT 'column_exists', 'station', NULL, NULL, true)"""

STATION_METRICS = f"SELECT {_METRICS} FROM {SILVER} GROUP BY station"

GOLD_KEY_COUNTS = (
    "SELECT station, count(*) AS row_count FROM warehouse_stations GROUP BY station"
)

REFRESH_LAYERS = f"""
SELECT *, 1::BIGINT AS gold_rows, {_UNEXPECTED} AS unexpected_rows, {_UNEXPECTED} = 0 AS suite_success
FROM ({STATION_METRICS})"""

QUALITY_GATED_REFRESH = f"""
SELECT station, avg(delay_minutes) FILTER (passes) AS avg_delay, count(*) FILTER (passes) AS num_events,
    count(*) FILTER (NOT passes) AS quarantined
FROM (SELECT *, delay_minutes BETWEEN 0 AND 60 AS passes FROM {SILVER}) GROUP BY station"""

MESSAGES_TO_STATION_METRICS = (
    f"SELECT {_METRICS} FROM (SELECT DISTINCT * FROM {TOPIC_EVENTS}) GROUP BY station"
)

STATION_MESSAGE_REJECTS = f"""
SELECT msg_partition, msg_offset, broker_time,
    CASE WHEN body IS NULL THEN 'message' WHEN station IS NULL THEN 'station'
        WHEN delay_minutes IS NULL THEN 'delay_minutes' WHEN "timestamp" IS NULL THEN 'timestamp' END AS reason
FROM {PARSED_STATION_MESSAGES} WHERE reason IS NOT NULL"""

SILVER_INCREMENTAL_MERGE = f"""
SELECT *, NULL::DATE AS loaded_on FROM {SILVER}
UNION ALL
SELECT station, delay_minutes, "timestamp", event_time, min(arrival_date)
FROM {ACCEPTED} ANTI JOIN bronze_events USING (station, delay_minutes, "timestamp") GROUP BY ALL"""

GOLD_INCREMENTAL_UPSERT = f"""
SELECT {_METRICS}, count(loaded_on) AS new_events,
    CASE new_events WHEN 0 THEN 'unchanged' WHEN num_events THEN 'inserted' ELSE 'updated' END AS change
FROM ({SILVER_INCREMENTAL_MERGE}) GROUP BY station"""
