"""DuckDB SQL reference queries for `headway.plans.stations`."""

from headway.plans.common_sql import DATED_SILVER, SILVER, TOPIC_EVENTS, linear_fit_sql

STATION_DELAY_ROLLUP = f"""
SELECT CASE grouping(station, event_date, event_hour)
        WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'station' ELSE 'network' END AS grain,
    station, event_date, event_hour,
    count(*) AS num_events, avg(delay_minutes) AS avg_delay, max(delay_minutes) AS max_delay
FROM (SELECT *, hour(utc)::INTEGER AS event_hour FROM {DATED_SILVER})
GROUP BY ROLLUP (station, event_date, event_hour) HAVING count(*) > 0"""

WORST_STATIONS_DAILY = f"""
SELECT event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY avg_delay DESC, num_events DESC, station)::INTEGER
        AS place,
    station, avg_delay, num_events
FROM (
    SELECT event_date, station, avg(delay_minutes) AS avg_delay, count(*) AS num_events
    FROM {DATED_SILVER} GROUP BY ALL HAVING count(*) >= 3)
QUALIFY place <= 10"""

STATION_ROLLING_DELAY = f"""
SELECT station, delay_minutes, "timestamp", event_time,
    count(*) OVER last_hour AS prior_events, avg(delay_minutes) OVER last_hour AS prior_avg_delay
FROM {DATED_SILVER}
WINDOW last_hour AS (PARTITION BY station ORDER BY epoch(utc) RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING)"""

STATION_DELAY_OUTLIERS = f"""
WITH quartiles AS (
    SELECT station, delays[(len(delays) + 3) // 4] AS q1, delays[(3 * len(delays) + 3) // 4] AS q3
    FROM (SELECT station, list(delay_minutes ORDER BY delay_minutes) AS delays FROM {SILVER} GROUP BY station)
)
SELECT station, delay_minutes, "timestamp", q1, q3 FROM {SILVER} JOIN quartiles USING (station)
WHERE delay_minutes > q3 + 3 * (q3::BIGINT - q1) OR delay_minutes < q1 - 3 * (q3::BIGINT - q1)"""

STATION_DISRUPTION_EPISODES = f"""
WITH heavy AS (
    SELECT *, epoch(utc) - lag(epoch(utc)) OVER (PARTITION BY station ORDER BY utc) > 1800 AS opens
    FROM {DATED_SILVER} WHERE delay_minutes > 15
)
SELECT station, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS num_events,
    max(delay_minutes) AS max_delay, sum(delay_minutes)::BIGINT AS total_delay
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station ORDER BY utc) AS episode FROM heavy)
GROUP BY station, episode"""

STATION_NAME_VARIANTS = f"""
SELECT station, first(station) OVER (same_name ORDER BY num_events DESC, station) AS main_station,
    num_events, (sum(num_events) OVER same_name)::BIGINT AS group_events
FROM (SELECT station, count(*) AS num_events FROM {SILVER} GROUP BY station)
WINDOW same_name AS (PARTITION BY lower(nfc_normalize(trim(station, ' '))))
QUALIFY count(*) OVER same_name > 1"""

STATION_DELAY_DRIFT = f"""
WITH events AS (
    SELECT *, true AS is_old FROM {SILVER} UNION ALL SELECT DISTINCT *, false FROM {TOPIC_EVENTS}
), shares AS (
    SELECT *,
        count(*) FILTER (is_old) OVER so_far / count(*) FILTER (is_old) OVER whole AS old_share,
        count(*) FILTER (NOT is_old) OVER so_far / count(*) FILTER (NOT is_old) OVER whole AS new_share
    FROM events WINDOW whole AS (PARTITION BY station), so_far AS (PARTITION BY station ORDER BY delay_minutes)
)
SELECT station, count(*) FILTER (is_old) AS old_events, count(*) FILTER (NOT is_old) AS new_events,
    avg(delay_minutes) FILTER (is_old) AS old_avg_delay, avg(delay_minutes) FILTER (NOT is_old) AS new_avg_delay,
    max(abs(old_share - new_share)) AS distance
FROM shares GROUP BY station HAVING old_events > 0 AND new_events > 0"""

DAILY_RETRAIN_BACKTEST = f"""
WITH gold AS (
    SELECT as_of_date, station, avg(delay_minutes) AS avg_delay, count(*) AS num_events
    FROM (SELECT DISTINCT event_date AS as_of_date FROM {DATED_SILVER})
    JOIN {DATED_SILVER} ON event_date <= as_of_date GROUP BY ALL
), lines AS (
    SELECT as_of_date, {linear_fit_sql("avg_delay", "num_events")} FROM gold GROUP BY as_of_date
)
SELECT lines.*, avg(abs(avg_delay - intercept - slope * num_events)) AS mae
FROM gold JOIN lines USING (as_of_date) GROUP BY ALL"""
