"""Subqueries shared by the DuckDB reference queries."""

SILVER = "(SELECT DISTINCT * FROM bronze_events)"
DATED_SILVER = f"""(
    SELECT *, timezone('UTC', event_time) AS utc, utc::DATE AS event_date
    FROM {SILVER} WHERE event_time IS NOT NULL)"""


def json_body_sql(messages: str) -> str:
    """Build SQL that adds ``body`` to ``messages``: the parsed value if it is a UTF-8 JSON object, otherwise null."""
    return f"""(
    SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM {messages}))"""


PARSED_STATION_MESSAGES = f"""(
    SELECT msg_partition, msg_offset, broker_time, body,
        body ->> 'station' AS station,
        CASE WHEN json_type(body, 'delay_minutes') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'delay_minutes' AS INTEGER) END AS delay_minutes,
        CASE WHEN json_type(body, 'timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'timestamp' AS DOUBLE) END AS "timestamp"
    FROM {json_body_sql("station_messages")})"""

ACCEPTED = f"""(
    SELECT station, delay_minutes, "timestamp",
        CASE WHEN trunc("timestamp") BETWEEN -62135596800 AND 253402300799
            THEN timezone('UTC', make_timestamp(trunc("timestamp")::BIGINT * 1000000)) END AS event_time,
        msg_partition, msg_offset, broker_time, timezone('UTC', broker_time)::DATE AS arrival_date
    FROM {PARSED_STATION_MESSAGES}
    WHERE station IS NOT NULL AND delay_minutes IS NOT NULL AND "timestamp" IS NOT NULL)"""

TOPIC_EVENTS = (
    f"""(SELECT station, delay_minutes, "timestamp", event_time FROM {ACCEPTED})"""
)

CHECKED_FEED_MESSAGES = f"""(
    SELECT msg_partition, msg_offset, broker_time,
        body ->> 'event_type' AS event_type, body ->> 'feed_timestamp_utc' AS feed_timestamp_utc,
        body ->> 'entity_id' AS entity_id, body ->> 'trip_id' AS trip_id,
        body ->> 'route_id' AS route_id, body ->> 'stop_id' AS stop_id,
        try_cast(nullif(regexp_extract(body ->> 'delay_seconds', '^([+-]?[0-9]+)([.]0+)?$', 1), '') AS BIGINT)
            AS delay_seconds,
        body ->> 'cause' AS cause, body ->> 'effect' AS effect, (body -> 'raw')::VARCHAR AS raw,
        CASE WHEN body IS NULL THEN ['message'] ELSE list_sort(
            [name FOR name IN ['feed_timestamp_utc', 'entity_id']
                IF json_type(body, name) IS DISTINCT FROM 'VARCHAR']
            || [name FOR name IN ['trip_id', 'route_id', 'stop_id', 'cause', 'effect']
                IF json_type(body, name) NOT IN ('VARCHAR', 'NULL')]
            || if(event_type IN ('TRIP_UPDATE', 'SERVICE_ALERT'), [], ['event_type'])
            || if(json_type(body, 'raw') = 'OBJECT', [], ['raw'])
            || if(json_type(body, 'delay_seconds') <> 'NULL' AND delay_seconds IS NULL, ['delay_seconds'], [])
        ) END AS violations
    FROM {json_body_sql("feed_messages")})"""

VALID_FEED_MESSAGES = f"(SELECT * EXCLUDE (violations) FROM {CHECKED_FEED_MESSAGES} WHERE violations = [])"


def fetch_time_sql(events: str) -> str:
    """Build SQL that selects ``events`` with a valid fetch time, adding ``fetched_at``, ``utc`` and ``day``."""
    hour_re = "([01][0-9]|2[0-3])"
    min_sec_re = "[0-5][0-9]"
    timestamp_re = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{hour_re}:{min_sec_re}:{min_sec_re}(Z|[+-]{hour_re}:{min_sec_re})"
    return f"""(
    SELECT *, try_cast(feed_timestamp_utc AS TIMESTAMPTZ) AS fetched_at,
        timezone('UTC', fetched_at) AS utc, utc::DATE AS day
    FROM {events} WHERE regexp_full_match(feed_timestamp_utc, '{timestamp_re}') AND fetched_at IS NOT NULL)"""


TRIPS_WITH_FETCH_TIME = (
    f"(SELECT * FROM {fetch_time_sql('feed_events')} WHERE event_type = 'TRIP_UPDATE')"
)
ALERTS_WITH_FETCH_TIME = f"(SELECT * FROM {fetch_time_sql('feed_events')} WHERE event_type = 'SERVICE_ALERT')"


def route_features_sql(events: str) -> str:
    """Build SQL that aggregates ``events`` into hourly route features."""
    return f"""
WITH events AS (
    SELECT *, day::VARCHAR AS event_date, strftime(utc, '%H') AS event_hour FROM {fetch_time_sql(events)}
), routes AS (
    SELECT event_date, event_hour, route_id, avg(delay_seconds) AS avg_delay_seconds,
        max(delay_seconds)::DOUBLE AS max_delay_seconds, count(*) AS updates
    FROM events WHERE event_type = 'TRIP_UPDATE' GROUP BY ALL
), alerts AS (
    SELECT event_date, event_hour, count(*) AS sightings
    FROM events WHERE event_type = 'SERVICE_ALERT' GROUP BY ALL
)
SELECT event_date, event_hour, route_id, avg_delay_seconds, max_delay_seconds,
    coalesce(updates, 0) AS tu_events, coalesce(sightings, 0) AS alerts_count
FROM routes FULL JOIN alerts USING (event_date, event_hour)"""


RAW_PAYLOAD = """CASE WHEN event_type = 'TRIP_UPDATE'
        THEN to_json(struct_pack(trip_id, route_id, stop_id, delay_seconds))
        ELSE to_json(struct_pack(cause, effect)) END::VARCHAR"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|),'
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

CSV_LINES = f"""(
    WITH split AS (
        SELECT *, regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN}){{7}}') AS has_seven,
            [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)] AS texts
        FROM feature_csv WHERE line_no > 1
    ), present AS (
        SELECT *, [if(text IN ('', 'NA', 'NaN'), NULL, text) FOR text IN texts] AS f FROM split
    )
    SELECT file_id, line_no, f[2] AS hour_text,
        has_seven AND list_bool_and([
            text IS NULL OR (regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL)
            FOR text IN [f[2], f[6], f[7]]
        ]) AND list_bool_and([
            text IS NULL OR (regexp_full_match(text, '{_DECIMAL_PATTERN}')
                AND isfinite(try_cast(text AS DOUBLE)) IS TRUE)
            FOR text IN [f[4], f[5]]
        ]) AS good,
        f[1] AS event_date, try_cast(f[2] AS BIGINT) AS event_hour, f[3] AS route_id,
        try_cast(f[4] AS DOUBLE) AS avg_delay_seconds, try_cast(f[5] AS DOUBLE) AS max_delay_seconds,
        try_cast(f[6] AS BIGINT) AS tu_events, try_cast(f[7] AS BIGINT) AS alerts_count
    FROM present)"""


def is_nan(column: str) -> str:
    """Build a string-based NaN check. DuckDB can optimize ``isnan`` away using Parquet statistics, which omit NaN."""
    return f"({column}::VARCHAR LIKE '%nan')"


def is_finite(column: str) -> str:
    """Build an ``isfinite`` check with the same Parquet statistics workaround as `is_nan`."""
    return f"(isfinite({column}) AND NOT {is_nan(column)})"


def conform_features_sql(features: str) -> str:
    """Build SQL that conforms ``features`` to the seven warehouse columns, filling missing measures with 0."""
    return f"""
SELECT event_date, event_hour, route_id,
    if(NOT {is_nan("avg_delay_seconds")}, avg_delay_seconds, 0) AS avg_delay_seconds,
    if(NOT {is_nan("max_delay_seconds")}, max_delay_seconds, 0) AS max_delay_seconds,
    coalesce(tu_events, 0) AS tu_events, coalesce(alerts_count, 0) AS alerts_count
FROM {features}"""


TRAINING_ROWS = f"(SELECT * FROM warehouse_stations WHERE num_events IS NOT NULL AND {is_finite('avg_delay')})"


def linear_fit_sql(y: str, x: str) -> str:
    """Build the aggregate expressions for a least-squares regression of ``y`` on ``x``."""
    return f"""count(*) AS rows_seen, if(min({x}) < max({x}), regr_slope({y}, {x}), 0) AS slope,
    avg({y}) - slope * avg({x}) AS intercept"""


STATION_LINEAR_FIT = f"(SELECT {linear_fit_sql('avg_delay', 'num_events')} FROM {TRAINING_ROWS} HAVING count(*) > 0)"
PREDICTED_DELAY = f"(SELECT intercept FROM {STATION_LINEAR_FIT}) + (SELECT slope FROM {STATION_LINEAR_FIT}) * num_events"
