"""DuckDB reference queries for `headway.plans.audits`."""

from headway.plans.common_sql import ACCEPTED, TOPIC_EVENTS, json_body_sql
from headway.schemas import FEED_EVENT

LAYER_RECONCILIATION = f"""
WITH events AS (
    SELECT timezone('UTC', first(event_time ORDER BY landed, event_time DESC NULLS LAST))::DATE AS event_date,
        count(*) FILTER (landed) AS bronze, count(*) FILTER (NOT landed) AS topic
    FROM (SELECT *, true AS landed FROM bronze_events UNION ALL SELECT *, false FROM {TOPIC_EVENTS})
    GROUP BY station, delay_minutes, "timestamp"
)
SELECT event_date, sum(bronze)::BIGINT AS bronze_rows, sum(topic)::BIGINT AS topic_rows,
    count(*) FILTER (bronze > 0 AND topic > 0) AS in_both,
    count(*) FILTER (topic = 0) AS bronze_only, count(*) FILTER (bronze = 0) AS topic_only
FROM events GROUP BY event_date"""

STATION_SCHEMA_DRIFT = f"""
WITH members AS (
    SELECT broker_time, member.key AS field_name, arg_max(member.type, member.id) AS kind
    FROM {json_body_sql("station_messages")} AS message, json_each(message.body) AS member
    GROUP BY msg_partition, msg_offset, broker_time, member.key
), typed AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type
    FROM members
)
SELECT field_name, json_type, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    (field_name, json_type) IN (('station', 'string'), ('delay_minutes', 'number'), ('timestamp', 'number'))
        AS expected
FROM typed GROUP BY field_name, json_type"""

INGEST_LATENESS = f"""
SELECT *, messages / sum(messages) OVER (PARTITION BY arrival_date) AS share FROM (
    SELECT arrival_date,
        CASE WHEN lag IS NULL THEN 'undated' WHEN lag < 0 THEN 'early' WHEN lag <= 60 THEN 'minute'
            WHEN lag <= 3600 THEN 'hour' WHEN lag <= 86400 THEN 'day' ELSE 'later' END AS band,
        count(*) AS messages
    FROM (SELECT *, (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lag FROM {ACCEPTED})
    GROUP BY ALL)"""

TOPIC_PARTITION_HEALTH = f"""
SELECT msg_partition, count(*) AS messages, count(*) - count(station) AS rejected,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets, count(*) / sum(count(*)) OVER () AS share,
    (max(max(epoch_us(broker_time))) OVER () - max(epoch_us(broker_time))) / 1e6 AS idle_seconds
FROM station_messages LEFT JOIN {ACCEPTED} USING (msg_partition, msg_offset, broker_time) GROUP BY msg_partition"""

FEED_POLL_GAPS = """
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM (
    SELECT feed, fetched_at AS gap_start, lead(fetched_at) OVER (PARTITION BY feed ORDER BY fetched_at) AS gap_end
    FROM feed_snapshots)
WHERE gap_seconds > 240"""

FEED_EVENT_PROFILE = "\nUNION ALL".join(
    f"""
SELECT event_type, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
    count(*) FILTER ({name}::VARCHAR = '') AS empty_count, count(DISTINCT {name}) AS distinct_count,
    max(length({name}::VARCHAR))::INTEGER AS max_length
FROM feed_events GROUP BY event_type"""
    for name in FEED_EVENT.names
    if name != "event_type"
)
