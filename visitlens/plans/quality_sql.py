"""Reference SQL (DuckDB dialect) for the jobs that watch over the visitor counts."""

from .traffic_sql import DENSE_CELL_GRID_SQL

COUNTER_OUTAGES_SQL = f"""
WITH open_hours AS (
  SELECT DISTINCT poi_id, provider_id, calendar_dt, hour_local FROM ({DENSE_CELL_GRID_SQL}) WHERE is_open = 1
),
heard AS (
  SELECT DISTINCT poi_id, provider_id, calendar_dt, hour_local, true AS is_heard
  FROM trackings WHERE num_tracking IS NOT NULL
),
numbered AS (
  SELECT o.*, is_heard,
    row_number() OVER (PARTITION BY o.poi_id, o.provider_id ORDER BY o.calendar_dt, o.hour_local) AS place,
    row_number() OVER (PARTITION BY o.poi_id, o.provider_id, is_heard ORDER BY o.calendar_dt, o.hour_local) AS own_place,
    count(*) OVER (PARTITION BY o.poi_id, o.provider_id) AS hours
  FROM open_hours o LEFT JOIN heard h
    ON h.poi_id = o.poi_id AND h.provider_id = o.provider_id AND h.calendar_dt = o.calendar_dt AND h.hour_local = o.hour_local
)
SELECT poi_id, provider_id,
  arg_min(calendar_dt, place) AS first_dt, arg_min(hour_local, place) AS first_hour,
  arg_max(calendar_dt, place) AS last_dt, arg_max(hour_local, place) AS last_hour,
  count(*) AS open_hours, max(place) = any_value(hours) AS is_ongoing
FROM numbered WHERE is_heard IS NULL
GROUP BY poi_id, provider_id, place - own_place"""

COUNT_COMPLETENESS_SQL = """
WITH delivered AS (
  SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - calendar_dt AS lag FROM trackings
),
known AS (
  SELECT days_after, provider_id, calendar_dt, num_tracking
  FROM (
    SELECT k.days_after, d.*, row_number() OVER (
      PARTITION BY k.days_after, calendar_dt, hour_local, poi_id, provider_id, target_group_id
      ORDER BY loaded_at DESC, num_tracking DESC NULLS LAST) AS rn
    FROM delivered d JOIN (SELECT CAST(unnest(range(30)) AS INTEGER) AS days_after) k ON d.lag <= k.days_after OR k.days_after = 29
  ) WHERE rn = 1
),
daily AS (
  SELECT days_after, provider_id, calendar_dt, coalesce(sum(num_tracking), 0) AS visitors FROM known GROUP BY ALL
),
compared AS (
  SELECT f.provider_id, CAST(k.days_after AS INTEGER) AS days_after, coalesce(d.visitors, 0) AS known, f.visitors AS final
  FROM daily f CROSS JOIN range(29) k(days_after)
  LEFT JOIN daily d ON d.provider_id = f.provider_id AND d.calendar_dt = f.calendar_dt AND d.days_after = k.days_after
  WHERE f.days_after = 29
)
SELECT provider_id, days_after, CAST(sum(known) AS BIGINT) AS num_tracking_known, CAST(sum(final) AS BIGINT) AS num_tracking_final,
  100.0 * sum(known) / nullif(sum(final), 0) AS pct_known, count(*) AS days, count(*) FILTER (known = final) AS complete_days
FROM compared GROUP BY provider_id, days_after"""
