"""Reference SQL (DuckDB dialect) for the jobs of visitor models; the tests compare their rows with it."""

from .calendars_sql import CLOSED_CALENDAR_FROM_RULES_SQL
from .seasonal_sql import SEASONAL_FEATURES_SQL
from .traffic_sql import CURRENT_TRACKINGS_SQL, HOURLY_ACTUALS_SQL

_TABLE = f"""WITH visitors AS (
  SELECT poi_id, provider_id, calendar_dt, CAST(sum(num_tracking) AS BIGINT) AS visitors
  FROM ({CURRENT_TRACKINGS_SQL}) WHERE provider_id = 6 AND num_tracking IS NOT NULL GROUP BY ALL
),
cal AS MATERIALIZED (SELECT poi_id, provider_id, calendar_dt, is_closed FROM ({CLOSED_CALENDAR_FROM_RULES_SQL}) WHERE provider_id = 6),
runs AS MATERIALIZED (
  SELECT poi_id, provider_id, min(calendar_dt) AS run_start, max(calendar_dt) AS run_end, CAST(count(*) AS INTEGER) AS n
  FROM (SELECT *, calendar_dt - CAST(row_number() OVER (PARTITION BY poi_id, provider_id ORDER BY calendar_dt) AS INTEGER) AS g
        FROM cal WHERE is_closed)
  GROUP BY poi_id, provider_id, g
),
near AS (
  SELECT c.*,
    (SELECT min(greatest(r.run_start, c.calendar_dt + 1)) FROM runs r
     WHERE r.poi_id = c.poi_id AND r.provider_id = c.provider_id AND r.run_end > c.calendar_dt) AS next_dt,
    (SELECT max(least(r.run_end, c.calendar_dt - 1)) FROM runs r
     WHERE r.poi_id = c.poi_id AND r.provider_id = c.provider_id AND r.run_start < c.calendar_dt) AS last_dt
  FROM cal c
),
training AS MATERIALIZED (
  SELECT v.poi_id, v.provider_id, v.calendar_dt, CASE WHEN v.calendar_dt < DATE '2025-07-01' THEN 'train' ELSE 'test' END AS split,
    v.visitors, CAST(isodow(v.calendar_dt) - 1 AS INTEGER) AS weekday, s.season_mar, s.season_jun, s.season_sep, s.season_dec,
    n.is_closed, CAST(n.next_dt - n.calendar_dt AS INTEGER) AS days_until_next, CAST(n.calendar_dt - n.last_dt AS INTEGER) AS days_since_last,
    x.n AS next_period_length, l.n AS last_period_length
  FROM visitors v
  JOIN ({SEASONAL_FEATURES_SQL}) s ON s.calendar_dt = v.calendar_dt
  LEFT JOIN near n ON n.poi_id = v.poi_id AND n.provider_id = v.provider_id AND n.calendar_dt = v.calendar_dt
  LEFT JOIN runs x ON x.poi_id = v.poi_id AND x.provider_id = v.provider_id AND n.next_dt BETWEEN x.run_start AND x.run_end
  LEFT JOIN runs l ON l.poi_id = v.poi_id AND l.provider_id = v.provider_id AND n.last_dt BETWEEN l.run_start AND l.run_end
)"""

VISITOR_TRAINING_TABLE_SQL = _TABLE + "\nSELECT * FROM training"

_scaled = lambda column, value: (
    f"CAST(CASE WHEN max({value}) FILTER (WHERE split = 'train') OVER () = min({value}) FILTER (WHERE split = 'train') OVER () "
    f"THEN 1 / (1 + exp(-{value})) ELSE ({value} - min({value}) FILTER (WHERE split = 'train') OVER ()) / "
    f"(max({value}) FILTER (WHERE split = 'train') OVER () - min({value}) FILTER (WHERE split = 'train') OVER ()) END AS FLOAT) AS {column}"
)
_index = lambda column: (
    f"coalesce((SELECT id FROM ids WHERE feature = '{column}' AND value = CAST({column} AS VARCHAR)), "
    f"(SELECT count(*) FROM ids WHERE feature = '{column}')) AS {column.removesuffix('_id')}_index"
)

PREPARE_VISITOR_FEATURES_SQL = _TABLE + f""",
counts AS (
  SELECT 'poi_id' AS feature, CAST(poi_id AS VARCHAR) AS value, count(*) AS n FROM training WHERE split = 'train' GROUP BY ALL
  UNION ALL SELECT 'weekday', CAST(weekday AS VARCHAR), count(*) FROM training WHERE split = 'train' GROUP BY ALL
),
ids AS MATERIALIZED (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value DESC) - 1 AS id FROM counts)
SELECT poi_id, provider_id, calendar_dt, split, visitors, weekday, is_closed, {_index("poi_id")}, {_index("weekday")},
  {", ".join(_scaled(c, c) for c in ("season_mar", "season_jun", "season_sep", "season_dec"))},
  {", ".join(_scaled(c, f"coalesce({c}, 0)") for c in ("days_until_next", "days_since_last", "next_period_length", "last_period_length"))}
FROM training"""

CLOSED_PERIOD_EFFECT_SQL = _TABLE + """,
days AS (SELECT * FROM training WHERE NOT is_closed AND days_until_next IS NOT NULL),
pairs AS (
  SELECT d.poi_id, d.provider_id, d.calendar_dt, any_value(d.days_until_next) AS days_until_next,
    any_value(d.next_period_length) AS next_period_length, any_value(d.visitors) AS visitors, avg(o.visitors) AS expected
  FROM days d JOIN days o ON o.poi_id = d.poi_id AND o.provider_id = d.provider_id AND o.weekday = d.weekday
    AND o.calendar_dt <> d.calendar_dt AND o.calendar_dt BETWEEN d.calendar_dt - 28 AND d.calendar_dt + 28
  GROUP BY d.poi_id, d.provider_id, d.calendar_dt
)
SELECT days_until_next, next_period_length, count(*) AS poi_days, CAST(sum(visitors) AS BIGINT) AS visitors,
  sum(expected) AS expected_visitors,
  CASE WHEN sum(expected) <> 0 THEN 100 * (sum(visitors) - sum(expected)) / sum(expected) END AS effect_pct
FROM pairs GROUP BY ALL"""

SHARE_SHIFT_SCAN_SQL = f"""
WITH daily AS MATERIALIZED (
  SELECT calendar_dt, gender_age, sum(num_tracking) AS n FROM ({HOURLY_ACTUALS_SQL})
  WHERE gender_age <> 'unknown_00' AND num_tracking IS NOT NULL GROUP BY ALL
),
groups AS (SELECT DISTINCT gender_age FROM daily),
dates AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-01-01' + 42, DATE '2025-12-31' - 41, INTERVAL 1 DAY) t(d)),
sums AS MATERIALIZED (
  SELECT d, gender_age,
    coalesce(sum(n) FILTER (WHERE calendar_dt < d), 0) AS pre, coalesce(sum(n) FILTER (WHERE calendar_dt >= d), 0) AS post
  FROM dates CROSS JOIN groups LEFT JOIN daily USING (gender_age)
  WHERE calendar_dt BETWEEN d - 42 AND d + 41 GROUP BY ALL
),
totals AS (SELECT d, sum(pre) AS pre, sum(post) AS post FROM sums GROUP BY d),
scan AS (
  SELECT dates.d AS calendar_dt, coalesce(any_value(t.pre), 0) AS pre, coalesce(any_value(t.post), 0) AS post,
    CASE WHEN any_value(t.pre) > 0 AND any_value(t.post) > 0 THEN sum(abs(100 * s.pre / t.pre - 100 * s.post / t.post)) / 2 END AS dist
  FROM dates LEFT JOIN totals t ON t.d = dates.d LEFT JOIN sums s ON s.d = dates.d GROUP BY dates.d
)
SELECT calendar_dt, CAST(pre AS BIGINT) AS num_tracking_pre, CAST(post AS BIGINT) AS num_tracking_post, dist AS share_distance,
  dist IS NOT NULL AND row_number() OVER (ORDER BY round(dist, 6) DESC NULLS LAST, calendar_dt) = 1 AS is_shift
FROM scan"""
