"""Forecast-evaluation jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from tests.oracle import assert_same_rows, data_root, duck
from visitlens.plans import traffic as T
from visitlens.plans import traffic_sql as S

CASES = [
    ("calendar_keys", T.calendar_keys, S.CALENDAR_KEYS_SQL, False),
    ("expanded_opening_hours", T.expanded_opening_hours, S.EXPANDED_OPENING_HOURS_SQL, False),
    ("distinct_special_dates", T.distinct_special_dates, S.DISTINCT_SPECIAL_DATES_SQL, False),
    ("target_group_labels", T.target_group_labels, S.TARGET_GROUP_LABELS_SQL, False),
    ("live_poi_days", T.live_poi_days, S.LIVE_POI_DAYS_SQL, False),
    ("dense_cell_grid", T.dense_cell_grid, S.DENSE_CELL_GRID_SQL, False),
    ("trackings_in_open_hours", T.trackings_in_open_hours, S.TRACKINGS_IN_OPEN_HOURS_SQL, False),
    ("model_covered_pois", T.model_covered_pois, S.MODEL_COVERED_POIS_SQL, False),
    ("peer_average", T.peer_average, S.PEER_AVERAGE_SQL, False),
    ("filled_forecast", T.filled_forecast, S.FILLED_FORECAST_SQL, False),
    ("hourly_actuals", T.hourly_actuals, S.HOURLY_ACTUALS_SQL, False),
    ("weekly_actuals", T.weekly_actuals, S.WEEKLY_ACTUALS_SQL, False),
    ("hourly_model_comparison", T.hourly_model_comparison, S.HOURLY_MODEL_COMPARISON_SQL, False),
    ("weekly_model_comparison", T.weekly_model_comparison, S.WEEKLY_MODEL_COMPARISON_SQL, True),
    ("weekly_report_preview", T.weekly_report_preview, S.WEEKLY_REPORT_PREVIEW_SQL, True),
    ("seasonality_comparison", T.seasonality_comparison, S.SEASONALITY_COMPARISON_SQL, False),
    ("forecast_distribution", T.forecast_distribution, S.FORECAST_DISTRIBUTION_SQL, False),
    ("gender_age_distribution", T.gender_age_distribution, S.GENDER_AGE_DISTRIBUTION_SQL, False),
    ("gender_distribution", T.gender_distribution, S.GENDER_DISTRIBUTION_SQL, False),
    ("gender_age_shift", T.gender_age_shift, S.GENDER_AGE_SHIFT_SQL, False),
    ("gender_shift", T.gender_shift, S.GENDER_SHIFT_SQL, False),
    ("daily_shift_monitor", T.daily_shift_monitor, S.DAILY_SHIFT_MONITOR_SQL, True),
    ("weekly_shift_monitor", T.weekly_shift_monitor, S.WEEKLY_SHIFT_MONITOR_SQL, True),
    ("poi_model_error", T.poi_model_error, S.POI_MODEL_ERROR_SQL, False),
    ("shift_timeline", T.shift_timeline, S.SHIFT_TIMELINE_SQL, True),
    ("validation_window_cells", T.validation_window_cells, S.VALIDATION_WINDOW_CELLS_SQL, False),
    ("current_trackings", T.current_trackings, S.CURRENT_TRACKINGS_SQL, False),
    ("trackings_validation", T.trackings_validation, S.TRACKINGS_VALIDATION_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, job, sql, ordered):
    root = data_root(sf)
    assert_same_rows(job(spark, root), duck(root), sql, ordered=ordered)


def test_comparison_reads_each_model_once(spark, sf001):
    weekly = T.weekly_model_comparison(spark, sf001)
    weekly.collect()
    plan = weekly._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet [model_name") == 2 and "ReusedExchange" in plan
