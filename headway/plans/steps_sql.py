"""DuckDB SQL reference queries for `headway.plans.steps`."""

from headway.plans.common_sql import (
    ACCEPTED,
    CSV_LINES,
    PARSED_STATION_MESSAGES,
    PREDICTED_DELAY,
    RAW_PAYLOAD,
    STATION_LINEAR_FIT,
    TRAINING_ROWS,
    conform_features_sql,
)
from headway.plans.feeds_sql import NORMALIZE_DECODED_SNAPSHOTS
from headway.plans.layers_sql import STATION_METRICS
from headway.schemas import STATION_EVENT

_POSITION_AND_FIELDS = 'msg_partition, msg_offset, station, delay_minutes, "timestamp"'

MESSAGE_STREAM_SOURCE = """
SELECT msg_partition, msg_offset, broker_time, octet_length(value)::INTEGER AS value_bytes FROM station_messages"""

BRONZE_STREAM_SINK = LAYER_SCAN = "SELECT * FROM bronze_events"

LAYER_OVERWRITE = STATION_METRICS

PARSE_STATION_EVENTS = f"SELECT {_POSITION_AND_FIELDS} FROM {PARSED_STATION_MESSAGES}"

DROP_INCOMPLETE_EVENTS = f"SELECT {_POSITION_AND_FIELDS} FROM {ACCEPTED}"

DERIVE_EVENT_TIME = f"SELECT {_POSITION_AND_FIELDS}, event_time FROM {ACCEPTED}"

_COLUMN_RULES = "\nUNION ALL".join(f"""
    SELECT 'values_not_null' AS rule, '{name}' AS column_name, count(*) AS checked_rows,
        count(*) - count("{name}") AS unexpected_rows, unexpected_rows = 0 AS success
    FROM bronze_events
    UNION ALL SELECT 'column_exists', '{name}', NULL, NULL, bool_or(column_name = '{name}')
    FROM (DESCRIBE bronze_events)""" for name in STATION_EVENT.names)
EXPECT_COLUMN_EXISTS = (
    f"SELECT *, bool_and(success) OVER () AS suite_success FROM ({_COLUMN_RULES})"
)

EXPECT_VALUES_BETWEEN = """
SELECT 'values_between' AS rule, 'delay_minutes' AS column_name, count(delay_minutes) AS checked_rows,
    count(*) FILTER (delay_minutes NOT BETWEEN 0 AND 60) AS unexpected_rows,
    unexpected_rows = 0 AS success, success AS suite_success
FROM bronze_events"""

STAMP_FETCH_TIME = """
SELECT snapshot_id, strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S+00:00') AS feed_timestamp_utc
FROM decoded_snapshots"""

UNION_FEED_EVENTS = (
    f"SELECT * EXCLUDE (snapshot_id) FROM ({NORMALIZE_DECODED_SNAPSHOTS})"
)

TRIP_UPDATE_EVENTS = f"{UNION_FEED_EVENTS} WHERE event_type = 'TRIP_UPDATE'"

SERVICE_ALERT_EVENTS = f"{UNION_FEED_EVENTS} WHERE event_type = 'SERVICE_ALERT'"

PACK_RAW_PAYLOAD = f"SELECT * REPLACE ({RAW_PAYLOAD} AS raw) FROM feed_events"

CONFORM_WAREHOUSE_ROWS = conform_features_sql("route_hours")

FILL_MISSING_FEATURES = f"""
SELECT file_id, line_no, coalesce(event_date, '0') AS event_date, coalesce(event_hour, 0) AS event_hour,
    coalesce(route_id, '0') AS route_id,
    coalesce(avg_delay_seconds, 0) AS avg_delay_seconds, coalesce(max_delay_seconds, 0) AS max_delay_seconds,
    coalesce(tu_events, 0) AS tu_events, coalesce(alerts_count, 0) AS alerts_count
FROM {CSV_LINES} WHERE good"""

WAREHOUSE_SCAN = "SELECT station, avg_delay, num_events FROM warehouse_stations"

ASSEMBLE_FEATURES = f"SELECT station, [num_events::DOUBLE] AS features, avg_delay AS label FROM {TRAINING_ROWS}"

FIT_DELAY_MODEL = f"SELECT * FROM {STATION_LINEAR_FIT}"

MODEL_ROUNDTRIP = SCORED_CSV_SINK = (
    f"SELECT *, {PREDICTED_DELAY} AS predicted_delay FROM {TRAINING_ROWS}"
)

MODEL_MAE = f"SELECT count(*) AS rows_seen, avg(abs(avg_delay - predicted_delay)) AS mae FROM ({MODEL_ROUNDTRIP})"
