"""Reference SQL (DuckDB dialect) for the forecast-evaluation reports.

Each constant states, in plain SQL over the tables registered as views, what
the matching job returns with its default parameters.  The tests run them in
DuckDB and compare the rows with the Spark jobs.
"""

_CURRENT = """
current AS (
  SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, num_tracking, loaded_at, deliveries
  FROM (
    SELECT *, count(*) OVER (PARTITION BY calendar_dt, hour_local, poi_id, provider_id, target_group_id) AS deliveries,
           row_number() OVER (PARTITION BY calendar_dt, hour_local, poi_id, provider_id, target_group_id
                              ORDER BY loaded_at DESC, num_tracking DESC NULLS LAST) AS rn
    FROM trackings
  ) WHERE rn = 1
)"""

_LABELS = """
labels AS (
  SELECT target_group_id, desc_gender, min_age,
    CASE WHEN min_age IS NULL THEN 'unknown'
         WHEN min_age BETWEEN 0 AND 10 THEN 'kids'
         WHEN min_age BETWEEN 15 AND 30 THEN 'young_adults'
         WHEN min_age BETWEEN 35 AND 60 THEN 'adults'
         WHEN min_age >= 65 THEN 'pensioner' END AS age_bucketized,
    printf('%s_%02d', coalesce(desc_gender, 'None'), coalesce(min_age, 0)) AS gender_age
  FROM target_groups
)"""

_HOURS = """
hours AS (
  SELECT DISTINCT poi_id, provider_id, dayofweek, h AS open_hour
  FROM (SELECT poi_id, provider_id, dayofweek, unnest(open_hours) AS h FROM opening_hours)
  WHERE h IS NOT NULL
)"""


def _grid(start: str, end: str) -> str:
    return f"""
live AS (
  SELECT p.poi_id, p.provider_id, min(s.batch_import_dt) AS live_from
  FROM pois p JOIN sites s ON p.site_id = s.site_id AND p.provider_id = s.provider_id
  WHERE p.provider_id = 6 AND p.inactive = 0
    AND EXISTS (SELECT 1 FROM poi_mapping m
                WHERE m.poi_id = p.poi_id AND m.provider_id = p.provider_id AND m.inactive = 0)
  GROUP BY p.poi_id, p.provider_id
),
days AS (
  SELECT CAST(d AS DATE) AS calendar_dt
  FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d)
),
poi_days AS (
  SELECT l.poi_id, l.provider_id, d.calendar_dt FROM live l JOIN days d ON d.calendar_dt >= l.live_from
),
special AS (SELECT DISTINCT poi_id, provider_id, calendar_dt FROM special_opening_hours),
grid AS (
  SELECT pd.calendar_dt, CAST(hr.h AS INTEGER) AS hour_local, pd.poi_id, pd.provider_id, g.target_group_id,
    CAST(pd.special AS INTEGER) AS is_special_dt,
    CAST(NOT pd.special AND list_contains(pd.open_hours, hr.h) AS INTEGER) AS is_open
  FROM (
    SELECT d.*,
      EXISTS (SELECT 1 FROM special sp WHERE sp.poi_id = d.poi_id AND sp.provider_id = d.provider_id
              AND sp.calendar_dt = d.calendar_dt) AS special,
      coalesce((SELECT list(oh.open_hour) FROM hours oh WHERE oh.poi_id = d.poi_id
                AND oh.provider_id = d.provider_id AND oh.dayofweek = isodow(d.calendar_dt) - 1), []) AS open_hours
    FROM poi_days d
  ) pd
  CROSS JOIN range(24) hr(h)
  CROSS JOIN target_groups g
)"""


def _hourly(start: str, end: str) -> str:
    return f"""WITH {_CURRENT}, {_LABELS}, {_HOURS}, {_grid(start, end)},
hourly AS (
  SELECT g.calendar_dt, g.hour_local, g.poi_id, g.provider_id, g.target_group_id,
    strftime(g.calendar_dt, '%Y-%m-%d') || ' ' || printf('%02d', g.hour_local) || ':00' AS calendar_dt_hour,
    l.desc_gender, l.min_age, l.age_bucketized, l.gender_age, g.is_special_dt, g.is_open, c.num_tracking
  FROM grid g
  JOIN labels l ON l.target_group_id = g.target_group_id
  LEFT JOIN current c
    ON c.calendar_dt = g.calendar_dt AND c.hour_local = g.hour_local AND c.poi_id = g.poi_id
   AND c.provider_id = g.provider_id AND c.target_group_id = g.target_group_id
  WHERE g.is_open = 1
)"""


def _model(name: str, model: str, start: str, end: str) -> str:
    return f"""
{name} AS (
  SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, avg(DISTINCT prediction) AS forecast
  FROM predictions
  WHERE model_name = '{model}' AND calendar_dt BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY calendar_dt, hour_local, poi_id, provider_id, target_group_id
),
{name}_peer AS (
  SELECT calendar_dt, hour_local, provider_id, target_group_id, round(avg(forecast)) AS avg_prediction
  FROM {name} f
  WHERE EXISTS (SELECT 1 FROM hours h WHERE h.poi_id = f.poi_id AND h.provider_id = f.provider_id
                AND h.dayofweek = isodow(f.calendar_dt) - 1 AND h.open_hour = f.hour_local)
  GROUP BY calendar_dt, hour_local, provider_id, target_group_id
)"""


START, END = "2024-01-01", "2025-12-31"

CURRENT_TRACKINGS_SQL = f"WITH {_CURRENT} SELECT * FROM current"

HOURLY_ACTUALS_SQL = _hourly(START, END) + "\nSELECT * FROM hourly"

WEEKLY_ACTUALS_SQL = _hourly(START, END) + """
SELECT strftime(calendar_dt, '%Y%W') AS year_week, CAST(sum(num_tracking) AS BIGINT) AS num_tracking,
       count(*) AS open_cells, count(num_tracking) AS cells_with_count
FROM hourly GROUP BY 1"""

DENSE_CELL_GRID_SQL = f"WITH {_HOURS}, {_grid(START, END)} SELECT * FROM grid"

PEER_AVERAGE_SQL = f"""WITH {_HOURS}, {_model('m', 'fc_base_2024w40', START, END)}
SELECT 'fc_base_2024w40' AS model_name, * FROM m_peer"""

FILLED_FORECAST_SQL = f"""WITH {_HOURS}, {_grid(START, END)}, {_model('m', 'fc_base_2024w40', START, END)}
SELECT g.calendar_dt, g.hour_local, g.poi_id, g.provider_id, g.target_group_id,
       'fc_base_2024w40' AS model_name, g.is_open,
       CASE WHEN m.forecast IS NOT NULL THEN 'prediction' ELSE 'average' END AS prediction_type,
       CASE WHEN m.forecast IS NOT NULL THEN m.forecast
            WHEN g.is_open = 1 THEN coalesce(p.avg_prediction, 0) ELSE 0 END AS prediction
FROM grid g
LEFT JOIN m ON m.calendar_dt = g.calendar_dt AND m.hour_local = g.hour_local AND m.poi_id = g.poi_id
           AND m.provider_id = g.provider_id AND m.target_group_id = g.target_group_id
LEFT JOIN m_peer p ON p.calendar_dt = g.calendar_dt AND p.hour_local = g.hour_local
           AND p.provider_id = g.provider_id AND p.target_group_id = g.target_group_id"""


def _comparison(start: str = START, end: str = END) -> str:
    return _hourly(start, end) + "," + _model("b", "fc_base_2024w40", start, end) + "," + \
        _model("e", "fc_transfer_2025w17", start, end) + """,
cmp AS (
  SELECT h.calendar_dt, h.hour_local, h.poi_id, h.provider_id, h.target_group_id, h.calendar_dt_hour,
         h.desc_gender, h.min_age, h.age_bucketized, h.is_special_dt, h.is_open,
         CASE WHEN b.forecast IS NOT NULL THEN 'prediction' ELSE 'average' END AS prediction_type_baseline,
         'prediction' AS prediction_type_evaluation,
         h.num_tracking,
         coalesce(b.forecast, bp.avg_prediction, 0) AS prediction_baseline,
         e.forecast AS prediction_evaluation,
         h.gender_age
  FROM hourly h
  JOIN e ON e.calendar_dt = h.calendar_dt AND e.hour_local = h.hour_local AND e.poi_id = h.poi_id
        AND e.provider_id = h.provider_id AND e.target_group_id = h.target_group_id AND e.forecast IS NOT NULL
  LEFT JOIN b ON b.calendar_dt = h.calendar_dt AND b.hour_local = h.hour_local AND b.poi_id = h.poi_id
        AND b.provider_id = h.provider_id AND b.target_group_id = h.target_group_id
  LEFT JOIN b_peer bp ON bp.calendar_dt = h.calendar_dt AND bp.hour_local = h.hour_local
        AND bp.provider_id = h.provider_id AND bp.target_group_id = h.target_group_id
)"""


HOURLY_MODEL_COMPARISON_SQL = _comparison() + "\nSELECT * EXCLUDE (gender_age) FROM cmp"

POI_MODEL_ERROR_SQL = _comparison() + """
SELECT poi_id, provider_id, count(*) AS cells, CAST(sum(num_tracking) AS BIGINT) AS num_tracking,
       avg(abs(prediction_baseline - num_tracking)) AS mae_baseline,
       avg(abs(prediction_evaluation - num_tracking)) AS mae_evaluation,
       avg(prediction_baseline - num_tracking) AS bias_baseline,
       avg(prediction_evaluation - num_tracking) AS bias_evaluation
FROM cmp WHERE num_tracking IS NOT NULL AND target_group_id <> 41 GROUP BY 1, 2"""

_WEEKLY = """,
weekly AS (
  SELECT strftime(calendar_dt, '%Y%W') AS year_week, CAST(sum(num_tracking) AS BIGINT) AS num_tracking,
         sum(prediction_baseline) AS prediction_baseline, sum(prediction_evaluation) AS prediction_evaluation
  FROM cmp WHERE target_group_id <> 41 GROUP BY 1
),
weekly_dt AS (
  SELECT *, CAST(
    date_trunc('week', make_date(CAST(substr(year_week, 1, 4) AS INTEGER), 1, 7))
    + INTERVAL 7 DAY * (CAST(substr(year_week, 5, 2) AS INTEGER) - 1) AS DATE) AS year_week_dt
  FROM weekly
)"""

WEEKLY_MODEL_COMPARISON_SQL = _comparison() + _WEEKLY + "\nSELECT * FROM weekly_dt ORDER BY year_week"

WEEKLY_REPORT_PREVIEW_SQL = _comparison() + _WEEKLY + "\nSELECT * FROM weekly_dt ORDER BY year_week LIMIT 5"

SEASONALITY_COMPARISON_SQL = _comparison() + _WEEKLY + """
SELECT year_week_dt, CAST(sum(coalesce(num_tracking, 0)) AS BIGINT) AS num_tracking,
       sum(coalesce(prediction_baseline, 0)) AS prediction_baseline,
       sum(coalesce(prediction_evaluation, 0)) AS prediction_evaluation
FROM weekly_dt GROUP BY 1"""

FORECAST_DISTRIBUTION_SQL = _comparison() + """,
t AS (
  SELECT gender_age, CAST(coalesce(sum(num_tracking), 0) AS BIGINT) AS num_tracking,
         coalesce(sum(prediction_evaluation), 0) AS prediction_evaluation
  FROM cmp WHERE gender_age <> 'unknown_00' GROUP BY 1
)
SELECT *, CASE WHEN sum(num_tracking) OVER () = 0 THEN NULL
               ELSE 100.0 * num_tracking / sum(num_tracking) OVER () END AS pct_tracking,
          CASE WHEN sum(prediction_evaluation) OVER () = 0 THEN NULL
               ELSE 100.0 * prediction_evaluation / sum(prediction_evaluation) OVER () END AS pct_prediction
FROM t"""


def _distribution(key: str, where: str, start: str = START, end: str = END) -> str:
    return _hourly(start, end) + f"""
, t AS (
  SELECT {key}, CAST(coalesce(sum(num_tracking), 0) AS BIGINT) AS num_tracking
  FROM hourly WHERE {where} GROUP BY 1
)
SELECT *, CASE WHEN sum(num_tracking) OVER () = 0 THEN NULL
               ELSE 100.0 * num_tracking / sum(num_tracking) OVER () END AS pct
FROM t"""


GENDER_AGE_DISTRIBUTION_SQL = _distribution("gender_age", "gender_age <> 'unknown_00'")
GENDER_DISTRIBUTION_SQL = _distribution("desc_gender", "desc_gender IS NOT NULL")


def _shift(key: str, where: str) -> str:
    base = _hourly("2025-03-03", "2025-05-25")
    return base + f"""
, pre AS (
  SELECT {key}, CAST(coalesce(sum(num_tracking), 0) AS BIGINT) AS n FROM hourly
  WHERE {where} AND calendar_dt BETWEEN DATE '2025-03-03' AND DATE '2025-04-13' GROUP BY 1
), post AS (
  SELECT {key}, CAST(coalesce(sum(num_tracking), 0) AS BIGINT) AS n FROM hourly
  WHERE {where} AND calendar_dt BETWEEN DATE '2025-04-14' AND DATE '2025-05-25' GROUP BY 1
), a AS (
  SELECT {key}, n AS num_tracking_pre,
         CASE WHEN sum(n) OVER () = 0 THEN NULL ELSE 100.0 * n / sum(n) OVER () END AS pct_pre FROM pre
), b AS (
  SELECT {key}, n AS num_tracking_post,
         CASE WHEN sum(n) OVER () = 0 THEN NULL ELSE 100.0 * n / sum(n) OVER () END AS pct_post FROM post
)
SELECT a.{key}, num_tracking_pre, pct_pre, num_tracking_post, pct_post, pct_post - pct_pre AS pct_change
FROM a JOIN b ON a.{key} = b.{key}"""


GENDER_AGE_SHIFT_SQL = _shift("gender_age", "gender_age <> 'unknown_00'")
GENDER_SHIFT_SQL = _shift("desc_gender", "desc_gender IS NOT NULL")

_SHIFT_DAILY = f"""WITH {_CURRENT}, {_HOURS},
facts AS (
  SELECT c.*, g.min_age FROM current c
  JOIN target_groups g ON g.target_group_id = c.target_group_id
  WHERE c.provider_id = 6 AND c.calendar_dt BETWEEN DATE '2025-03-03' AND DATE '2025-05-25'
    AND EXISTS (SELECT 1 FROM poi_mapping m WHERE m.poi_id = c.poi_id AND m.provider_id = 6
                AND m.inactive = 0 AND m.batch_import_dt <= DATE '2025-02-24')
    AND c.poi_id IN (SELECT poi_id FROM predictions WHERE model_name = 'fc_transfer_2025w17_long')
    AND EXISTS (SELECT 1 FROM hours h WHERE h.poi_id = c.poi_id AND h.provider_id = c.provider_id
                AND h.dayofweek = isodow(c.calendar_dt) - 1 AND h.open_hour = c.hour_local)
),
daily AS (
  SELECT calendar_dt, strftime(calendar_dt, '%G%V') AS year_week,
         CAST(sum(num_tracking) AS BIGINT) AS num_tracking,
         CAST(sum(CASE WHEN min_age >= 50 THEN num_tracking ELSE 0 END) AS BIGINT) AS num_above_50,
         CAST(sum(CASE WHEN target_group_id <> 41 THEN num_tracking ELSE 0 END) AS BIGINT) AS num_actuals,
         count(DISTINCT poi_id) AS num_pois
  FROM facts GROUP BY 1
)"""

DAILY_SHIFT_MONITOR_SQL = _SHIFT_DAILY + "\nSELECT * FROM daily ORDER BY calendar_dt"

WEEKLY_SHIFT_MONITOR_SQL = _SHIFT_DAILY + """,
weeks AS (
  SELECT d.year_week, min(CAST(date_trunc('week', d.calendar_dt) AS DATE)) AS week_start, count(*) AS days,
         CAST(sum(d.num_tracking) AS BIGINT) AS num_tracking, CAST(sum(num_above_50) AS BIGINT) AS num_above_50,
         CAST(sum(num_actuals) AS BIGINT) AS num_actuals,
         any_value((SELECT count(DISTINCT poi_id) FROM facts f WHERE strftime(f.calendar_dt, '%G%V') = d.year_week))
           AS num_pois
  FROM daily d GROUP BY 1
)
SELECT w.*, 100.0 * (w.num_tracking - p.num_tracking) / nullif(p.num_tracking, 0) AS tracking_change_pct,
       100.0 * (w.num_above_50 - p.num_above_50) / nullif(p.num_above_50, 0) AS above_50_change_pct,
       100.0 * (w.num_actuals - p.num_actuals) / nullif(p.num_actuals, 0) AS actuals_change_pct
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7 ORDER BY w.year_week"""

SHIFT_TIMELINE_SQL = _SHIFT_DAILY + """
SELECT calendar_dt, CAST(coalesce(num_tracking, 0) AS BIGINT) AS num_tracking,
       CAST(coalesce(num_above_50, 0) AS BIGINT) AS num_above_50,
       CASE WHEN calendar_dt < DATE '2025-04-14' THEN 'pre' ELSE 'post' END AS period
FROM daily ORDER BY calendar_dt"""

VALIDATION_WINDOW_CELLS_SQL = _hourly("2025-04-14", "2025-06-08") + """
SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, num_tracking,
       DATE '2025-04-14' AS validation_from_dt, DATE '2025-06-08' AS validation_to_dt, 1 AS is_in_validation
FROM hourly"""

CALENDAR_KEYS_SQL = """
SELECT calendar_dt, CAST(isodow(calendar_dt) - 1 AS INTEGER) AS weekday, CAST(month(calendar_dt) AS INTEGER) AS month,
       strftime(calendar_dt, '%Y%m') AS year_month, strftime(calendar_dt, '%Y%W') AS year_week,
       strftime(calendar_dt, '%G%V') AS iso_year_week,
       CAST(calendar_dt - (isodow(calendar_dt) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
       CAST(dayofyear(calendar_dt) AS INTEGER) AS day_of_year, strftime(calendar_dt, '%m-%d') AS month_day,
       CAST(datediff('day', DATE '0001-01-01', calendar_dt) + 1 AS INTEGER) AS ordinal
FROM (SELECT DISTINCT calendar_dt FROM trackings)"""

EXPANDED_OPENING_HOURS_SQL = f"WITH {_HOURS} SELECT poi_id, provider_id, dayofweek, open_hour FROM hours"

DISTINCT_SPECIAL_DATES_SQL = "SELECT DISTINCT poi_id, provider_id, calendar_dt FROM special_opening_hours"

TARGET_GROUP_LABELS_SQL = f"WITH {_LABELS} SELECT * FROM labels"

LIVE_POI_DAYS_SQL = f"WITH {_grid(START, END)} SELECT poi_id, provider_id, calendar_dt FROM poi_days"

TRACKINGS_IN_OPEN_HOURS_SQL = f"""WITH {_CURRENT}, {_HOURS}
SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, num_tracking FROM current c
WHERE EXISTS (SELECT 1 FROM hours h WHERE h.poi_id = c.poi_id AND h.provider_id = c.provider_id
              AND h.dayofweek = isodow(c.calendar_dt) - 1 AND h.open_hour = c.hour_local)"""

MODEL_COVERED_POIS_SQL = """
SELECT model_name, poi_id, provider_id, min(calendar_dt) AS first_dt, max(calendar_dt) AS last_dt,
       count(DISTINCT (calendar_dt, hour_local, target_group_id)) AS cells
FROM predictions GROUP BY 1, 2, 3"""

TRACKINGS_VALIDATION_SQL = """
WITH t AS (
  SELECT t.*,
    NOT EXISTS (SELECT 1 FROM pois p WHERE p.poi_id = t.poi_id AND p.provider_id = t.provider_id) AS unknown_poi,
    NOT EXISTS (SELECT 1 FROM target_groups g WHERE g.target_group_id = t.target_group_id) AS unknown_group,
    t.hour_local NOT BETWEEN 0 AND 23 AS bad_hour,
    t.num_tracking IS NULL AS null_count,
    t.loaded_at > CAST(CAST(t.calendar_dt AS TIMESTAMP) + INTERVAL 1 HOUR * (t.hour_local + 25) AS TIMESTAMPTZ) AS late
  FROM trackings t
)
SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, num_tracking, loaded_at, 'unknown_poi' AS reason
FROM t WHERE unknown_poi
UNION ALL SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, num_tracking, loaded_at, 'unknown_group'
FROM t WHERE unknown_group
UNION ALL SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, num_tracking, loaded_at, 'bad_hour'
FROM t WHERE bad_hour
UNION ALL SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, num_tracking, loaded_at, 'null_count'
FROM t WHERE null_count
UNION ALL SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, num_tracking, loaded_at, 'late'
FROM t WHERE late"""

_CHUNKS = _hourly("2025-04-01", "2025-04-16") + """,
chunks AS (
  SELECT calendar_dt, hour_local, poi_id, provider_id, target_group_id, gender_age, num_tracking,
         CAST((calendar_dt - DATE '2025-04-01') // 2 AS INTEGER) AS chunk,
         CAST(DATE '2025-04-01' + CAST(2 * ((calendar_dt - DATE '2025-04-01') // 2) AS INTEGER) AS DATE)
           AS chunk_start,
         CAST(least(DATE '2025-04-01' + CAST(2 * ((calendar_dt - DATE '2025-04-01') // 2) + 1 AS INTEGER),
                    DATE '2025-04-16') AS DATE) AS chunk_end
  FROM hourly
)"""

HOURLY_EXTRACT_CHUNKS_SQL = _CHUNKS + "\nSELECT * FROM chunks"

CHUNK_CAPPED_EXTRACT_SQL = _CHUNKS + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY chunk
                               ORDER BY calendar_dt, hour_local, poi_id, provider_id, target_group_id) AS rn
  FROM chunks) WHERE rn <= 1000"""
