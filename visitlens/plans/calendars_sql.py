"""Reference SQL (DuckDB dialect) for the closed-day calendar jobs, default span."""

_SPAN = "generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)"

_CALENDAR = f"""
flags AS (
  SELECT entity_kind, entity_id, calendar_dt, bool_or(coalesce(is_closed, false)) AS is_closed
  FROM closed_days WHERE calendar_dt BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
  GROUP BY 1, 2, 3
),
entities AS (
  SELECT DISTINCT entity_kind, entity_id FROM closed_days
  UNION SELECT 'store', store_id FROM stores
),
cal AS (
  SELECT e.entity_kind, e.entity_id, CAST(s.d AS DATE) AS calendar_dt,
         coalesce(f.is_closed, false) AS is_closed, f.entity_id IS NOT NULL AS has_row
  FROM entities e CROSS JOIN {_SPAN} s(d)
  LEFT JOIN flags f ON f.entity_kind = e.entity_kind AND f.entity_id = e.entity_id
                   AND f.calendar_dt = CAST(s.d AS DATE)
),
runs AS (
  SELECT entity_kind, entity_id, min(calendar_dt) AS run_start, max(calendar_dt) AS run_end,
         CAST(count(*) AS INTEGER) AS run_length
  FROM (SELECT *, calendar_dt - CAST(row_number() OVER (PARTITION BY entity_kind, entity_id
                                                       ORDER BY calendar_dt) AS INTEGER) AS grp
        FROM cal WHERE is_closed)
  GROUP BY entity_kind, entity_id, grp
),
enc AS (
  SELECT c.entity_kind, c.entity_id, c.calendar_dt,
    CAST((SELECT min(x.calendar_dt) FROM cal x WHERE x.entity_kind = c.entity_kind AND x.entity_id = c.entity_id
          AND x.is_closed AND x.calendar_dt > c.calendar_dt) - c.calendar_dt AS INTEGER) AS days_until_next,
    CAST(c.calendar_dt - (SELECT max(x.calendar_dt) FROM cal x WHERE x.entity_kind = c.entity_kind
          AND x.entity_id = c.entity_id AND x.is_closed AND x.calendar_dt < c.calendar_dt) AS INTEGER)
      AS days_since_last
  FROM cal c
),
periods AS (
  SELECT e.*,
    (SELECT r.run_length FROM runs r WHERE r.entity_kind = e.entity_kind AND r.entity_id = e.entity_id
       AND e.calendar_dt + e.days_until_next BETWEEN r.run_start AND r.run_end) AS next_period_length,
    (SELECT r.run_length FROM runs r WHERE r.entity_kind = e.entity_kind AND r.entity_id = e.entity_id
       AND e.calendar_dt - e.days_since_last BETWEEN r.run_start AND r.run_end) AS last_period_length
  FROM enc e
)"""

CLOSED_CALENDAR_DENSE_SQL = f"WITH {_CALENDAR} SELECT * FROM cal"

CLOSED_RUNS_SQL = f"WITH {_CALENDAR} SELECT * FROM runs"

CLOSED_DISTANCE_ENCODING_SQL = f"WITH {_CALENDAR} SELECT * FROM enc"

CLOSED_PERIOD_ENCODING_SQL = f"WITH {_CALENDAR} SELECT * FROM periods"

DISTRICT_PERIOD_ENCODING_SQL = f"""WITH {_CALENDAR}
SELECT s.store_id, s.district_id, CAST(d.d AS DATE) AS calendar_dt,
       p.days_until_next, p.days_since_last, p.next_period_length, p.last_period_length
FROM stores s CROSS JOIN {_SPAN} d(d)
LEFT JOIN periods p ON p.entity_kind = 'district' AND p.entity_id = s.district_id
                   AND p.calendar_dt = CAST(d.d AS DATE)"""

STORE_DISTRICT_ENCODING_SQL = f"""WITH {_CALENDAR}
SELECT s.store_id, CAST(d.d AS DATE) AS calendar_dt,
       o.days_until_next AS store_days_until_next, o.days_since_last AS store_days_since_last,
       o.next_period_length AS store_next_period_length, o.last_period_length AS store_last_period_length,
       p.days_until_next AS district_days_until_next, p.days_since_last AS district_days_since_last,
       p.next_period_length AS district_next_period_length, p.last_period_length AS district_last_period_length
FROM stores s CROSS JOIN {_SPAN} d(d)
LEFT JOIN periods o ON o.entity_kind = 'store' AND o.entity_id = s.store_id AND o.calendar_dt = CAST(d.d AS DATE)
LEFT JOIN periods p ON p.entity_kind = 'district' AND p.entity_id = s.district_id
                   AND p.calendar_dt = CAST(d.d AS DATE)"""

DATE_PART_ENCODING_SQL = """
SELECT calendar_dt, CAST(isodow(calendar_dt) - 1 AS INTEGER) AS weekday, CAST(month(calendar_dt) AS INTEGER) AS month,
       CAST(year(calendar_dt) AS INTEGER) AS year, CAST(dayofyear(calendar_dt) AS INTEGER) AS day_of_year
FROM (SELECT DISTINCT calendar_dt FROM closed_days)"""

CLOSED_CALENDAR_FROM_RULES_SQL = """
WITH open_weekdays AS (
  SELECT DISTINCT poi_id, provider_id, dayofweek
  FROM (SELECT poi_id, provider_id, dayofweek, unnest(open_hours) AS h FROM opening_hours) WHERE h BETWEEN 0 AND 23
),
days AS (
  SELECT p.poi_id, p.provider_id, CAST(d.d AS DATE) AS calendar_dt
  FROM (SELECT DISTINCT poi_id, provider_id FROM opening_hours) p
  CROSS JOIN generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) d(d)
),
flags AS (
  SELECT d.*, w.poi_id IS NULL AS is_closed_weekday, s.poi_id IS NOT NULL AS is_holiday
  FROM days d
  LEFT JOIN open_weekdays w ON w.poi_id = d.poi_id AND w.provider_id = d.provider_id
        AND w.dayofweek = isodow(d.calendar_dt) - 1
  LEFT JOIN (SELECT DISTINCT poi_id, provider_id, calendar_dt FROM special_opening_hours) s
         ON s.poi_id = d.poi_id AND s.provider_id = d.provider_id AND s.calendar_dt = d.calendar_dt
)
SELECT *, is_closed_weekday OR is_holiday AS is_closed FROM flags"""
