"""DuckDB SQL reference queries for `headway.plans.models`."""

from headway.plans.common_sql import (
    PREDICTED_DELAY,
    TRAINING_ROWS,
    is_finite,
    linear_fit_sql,
)
from headway.plans.layers_sql import STATION_METRICS

PREDICT_REQUESTS = f"""
SELECT * FROM (SELECT request_id, num_events, {PREDICTED_DELAY} AS predicted_delay FROM prediction_requests)
WHERE predicted_delay IS NOT NULL"""

PREDICTION_REQUEST_COVERAGE = f"""
SELECT timezone('UTC', requested_at)::DATE AS request_date, count(*) AS requests,
    count(*) - count(num_events) AS rejected, count(*) FILTER (num_events < lowest) AS below_training,
    count(*) FILTER (num_events > highest) AS above_training,
    count(*) FILTER (num_events BETWEEN lowest AND highest) / count(*) AS covered_share
FROM (
    SELECT *, (SELECT min(num_events) FROM {TRAINING_ROWS}) AS lowest,
        (SELECT max(num_events) FROM {TRAINING_ROWS}) AS highest
    FROM prediction_requests)
GROUP BY request_date"""

BRONZE_TO_PREDICTIONS = f"""
WITH gold AS ({STATION_METRICS}), line AS (SELECT {linear_fit_sql("avg_delay", "num_events")} FROM gold)
SELECT *, avg(abs(avg_delay - predicted_delay)) OVER () AS mae FROM (
    SELECT *, (SELECT intercept FROM line) + (SELECT slope FROM line) * num_events AS predicted_delay FROM gold)"""

DELAY_MODEL_CROSS_VALIDATION = f"""
WITH lines AS (
    SELECT held_out, {linear_fit_sql("avg_delay", "num_events")}, avg(avg_delay) AS mean_delay
    FROM (SELECT DISTINCT station AS held_out FROM {TRAINING_ROWS})
    JOIN {TRAINING_ROWS} ON station IS DISTINCT FROM held_out GROUP BY held_out
)
SELECT station, count(*) AS rows_held_out, avg(abs(avg_delay - intercept - slope * num_events)) AS holdout_mae,
    avg(abs(avg_delay - mean_delay)) AS baseline_mae
FROM {TRAINING_ROWS} LEFT JOIN lines ON station IS NOT DISTINCT FROM held_out GROUP BY station"""

ROUTE_ALERT_MODELS = f"""
WITH usable AS (
    FROM route_hours WHERE route_id IS NOT NULL AND alerts_count IS NOT NULL AND {is_finite("avg_delay_seconds")}
), lines AS (
    SELECT route_id, {linear_fit_sql("avg_delay_seconds", "alerts_count")} FROM usable GROUP BY route_id
)
SELECT lines.*, avg(abs(avg_delay_seconds - intercept - slope * alerts_count)) AS mae
FROM usable JOIN lines USING (route_id) GROUP BY ALL"""
