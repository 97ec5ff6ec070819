"""Reference SQL (DuckDB dialect) for the seasonal encodings and the daily series."""


def _curve(months: list[int], dates: str = "SELECT DISTINCT calendar_dt FROM trackings") -> str:
    n = len(months)
    doys = ", ".join(f"dayofyear(make_date(y, {m}, 1))" for m in months)
    return f"""
dates AS ({dates}),
p AS (
  SELECT calendar_dt, y, CAST(dayofyear(calendar_dt) AS DOUBLE) AS mean,
         CAST(make_date(y, 12, 31) - make_date(y, 1, 1) AS INTEGER) AS period,
         (make_date(y, {months[1]}, 1) - make_date(y, {months[0]}, 1)) / 2.0 AS sigma,
         [{doys}] AS doys
  FROM (SELECT calendar_dt, year(calendar_dt) AS y FROM dates)
),
curve AS (
  SELECT p.calendar_dt, CAST(t.x AS INTEGER) AS x,
    (exp(-0.5 * pow((t.x - p.period - p.mean) / p.sigma, 2)) + exp(-0.5 * pow((t.x - p.mean) / p.sigma, 2))
     + exp(-0.5 * pow((t.x + p.period - p.mean) / p.sigma, 2))) / (p.sigma * sqrt(2 * pi())) AS density,
    CAST((len(list_filter(p.doys, lambda a: a <= t.x)) - 1 + {n}) % {n} AS INTEGER) AS anchor_index
  FROM p, LATERAL (SELECT unnest(range(1, p.period + 1)) AS x) t
)"""


_SEASONS = f"""WITH {_curve([3, 6, 9, 12])},
features AS (
  SELECT calendar_dt,
         sum(density) FILTER (WHERE anchor_index = 0) AS season_mar,
         sum(density) FILTER (WHERE anchor_index = 1) AS season_jun,
         sum(density) FILTER (WHERE anchor_index = 2) AS season_sep,
         sum(density) FILTER (WHERE anchor_index = 3) AS season_dec
  FROM curve GROUP BY calendar_dt
)"""

SEASONAL_CURVE_SQL = f"WITH {_curve([3, 6, 9, 12])} SELECT * FROM curve"

SEASONAL_FEATURES_SQL = _SEASONS + "\nSELECT * FROM features"

SEASONAL_FEATURES_CUSTOM_ANCHORS_SQL = f"""WITH {_curve(list(range(1, 13)))}
SELECT calendar_dt, anchor_index, anchor_index + 1 AS anchor_month, 1 AS anchor_day, sum(density) AS feature
FROM curve GROUP BY calendar_dt, anchor_index"""

_SERIES = """
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY calendar_dt, hour_local, poi_id, provider_id, target_group_id
                                 ORDER BY loaded_at DESC, num_tracking DESC NULLS LAST) AS rn
    FROM trackings WHERE provider_id = 6) WHERE rn = 1
),
series AS (
  SELECT calendar_dt, CAST(coalesce(sum(num_tracking), 0) AS BIGINT) AS visitors, count(*) AS cells
  FROM current GROUP BY calendar_dt
)"""

DAILY_TRAFFIC_SERIES_SQL = f"WITH {_SERIES} SELECT * FROM series"

DAILY_TIME_SPLIT_SQL = f"""WITH {_SERIES}
SELECT calendar_dt, CASE WHEN row_number() OVER (ORDER BY calendar_dt) <= 720 THEN 'train' ELSE 'test' END AS split
FROM series"""

DAILY_FEATURES_JOINED_SQL = f"""WITH {_SERIES}, {_curve([3, 6, 9, 12], "SELECT calendar_dt FROM series")},
features AS (
  SELECT calendar_dt,
         sum(density) FILTER (WHERE anchor_index = 0) AS season_mar,
         sum(density) FILTER (WHERE anchor_index = 1) AS season_jun,
         sum(density) FILTER (WHERE anchor_index = 2) AS season_sep,
         sum(density) FILTER (WHERE anchor_index = 3) AS season_dec
  FROM curve GROUP BY calendar_dt
)
SELECT s.calendar_dt, s.visitors, f.season_mar, f.season_jun, f.season_sep, f.season_dec,
       CAST(isodow(s.calendar_dt) - 1 AS INTEGER) AS weekday
FROM series s LEFT JOIN features f ON f.calendar_dt = s.calendar_dt"""
