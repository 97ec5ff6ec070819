"""Reference SQL (DuckDB dialect) for the published forecast."""

from .traffic_sql import DENSE_CELL_GRID_SQL

PUBLISH_FORECAST_SQL = f"""
WITH open_cells AS (
  SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id FROM ({DENSE_CELL_GRID_SQL})
  WHERE is_open = 1 AND calendar_dt BETWEEN DATE '2025-04-14' AND DATE '2025-12-31'
),
own AS (
  SELECT model_name, calendar_dt, hour_local, poi_id, provider_id, target_group_id, avg(DISTINCT prediction) AS forecast
  FROM predictions GROUP BY ALL
),
peers AS (
  SELECT model_name, calendar_dt, hour_local, provider_id, target_group_id, round(avg(forecast)) AS peer_forecast
  FROM own SEMI JOIN (
    SELECT poi_id, provider_id, dayofweek, unnest(open_hours) AS open_hour FROM opening_hours
  ) h ON h.poi_id = own.poi_id AND h.provider_id = own.provider_id AND h.dayofweek = isodow(own.calendar_dt) - 1
     AND h.open_hour = own.hour_local
  GROUP BY ALL
),
models AS (SELECT DISTINCT model_name FROM predictions),
filled AS (
  SELECT model_name, c.*, coalesce(forecast, peer_forecast, 0) AS prediction
  FROM open_cells c CROSS JOIN models
  LEFT JOIN own USING (model_name, calendar_dt, hour_local, poi_id, provider_id, target_group_id)
  LEFT JOIN peers USING (model_name, calendar_dt, hour_local, provider_id, target_group_id)
),
counts AS (
  SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, num_tracking FROM trackings
  QUALIFY row_number() OVER (PARTITION BY calendar_dt, hour_local, poi_id, provider_id, target_group_id
                             ORDER BY loaded_at DESC, num_tracking DESC NULLS LAST) = 1
),
misses AS (
  SELECT model_name, poi_id, provider_id, abs(num_tracking - prediction) AS miss
  FROM filled JOIN counts USING (calendar_dt, hour_local, poi_id, provider_id, target_group_id)
  WHERE calendar_dt <= DATE '2025-06-30' AND num_tracking IS NOT NULL
),
best AS (
  SELECT poi_id, provider_id, model_name FROM misses GROUP BY poi_id, provider_id, model_name
  QUALIFY row_number() OVER (PARTITION BY poi_id, provider_id ORDER BY round(avg(miss), 6), model_name) = 1
),
fallback AS (
  SELECT model_name FROM models LEFT JOIN misses USING (model_name)
  GROUP BY model_name ORDER BY round(avg(miss), 6) NULLS LAST, model_name LIMIT 1
)
SELECT model_name, calendar_dt, hour_local, poi_id, provider_id, target_group_id, prediction
FROM filled LEFT JOIN (SELECT poi_id, provider_id, model_name AS best_name FROM best) USING (poi_id, provider_id)
WHERE calendar_dt >= DATE '2025-07-01' AND model_name = coalesce(best_name, (SELECT model_name FROM fallback))"""
