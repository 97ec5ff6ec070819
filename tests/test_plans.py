"""Plan shape of the main jobs: native operators only, no cartesian joins, pruned and filtered scans."""

import re

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_root
from visitlens.plans import calendars, census, traffic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


SQL_ONLY = [
    traffic.weekly_model_comparison,
    traffic.hourly_actuals,
    traffic.filled_forecast,
    traffic.peer_average,
    traffic.daily_shift_monitor,
    traffic.trackings_in_open_hours,
    calendars.closed_period_encoding,
    calendars.store_district_encoding,
    census.census_encoded,
]


@pytest.mark.parametrize("job", SQL_ONLY, ids=[j.__name__ for j in SQL_ONLY])
def test_no_python_and_no_cartesian(spark, job):
    plan = plan_text(job(spark, data_root("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


def test_trackings_scan_is_pruned_and_filtered(spark):
    df = traffic.daily_shift_monitor(spark, data_root("sf0.01"))
    formatted = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = [b for b in formatted.split("\n\n") if "Scan parquet" in b and "loaded_at" in b]
    assert blocks, formatted
    for block in blocks:
        pushed = re.search(r"PushedFilters: \[([^\]]*)\]", block).group(1)
        assert "GreaterThanOrEqual(calendar_dt,2025-03-03)" in pushed and "EqualTo(provider_id,6)" in pushed
        read = re.search(r"ReadSchema: struct<([^>]*)>", block).group(1)
        assert read.count(":") == 7  # the cell key, count and load time only


def test_large_grid_is_not_broadcast(spark):
    from visitlens.operators import grid

    t = spark.range(10).withColumnRenamed("id", "x")
    guarded = grid.guard_cell_joins(t, 10**9, 1000)
    joined = guarded.join(spark.range(5).withColumnRenamed("id", "x"), "x")
    assert "SortMergeJoin" in joined._jdf.queryExecution().sparkPlan().toString()


def test_covered_pois_are_counted_in_tasks_that_follow_the_rows(spark, monkeypatch):
    from visitlens.operators import forecast

    monkeypatch.setattr(forecast, "COVERED_ROWS", 40)
    hours = [*range(24), 24, 63, 64, -1, 1000, None]  # made-up hours, some of them no hour of a day
    rows = spark.createDataFrame(
        [("m", poi, 6, None if poi == 3 else f"2025-01-0{day}", h, g) for poi in (1, 2, 3) for day in (1, 2)
         for h in hours for g in (1, 2, None) for _ in range(2)],
        "model_name string, poi_id long, provider_id long, day string, hour_local int, target_group_id long",
    ).withColumn("calendar_dt", F.to_date("day"))
    found = forecast.model_covered_pois(rows)
    # No task keeps the cells of a whole file: the first aggregation follows the exchange by POI-day.
    below = plan_text(found).split("REPARTITION_BY_NUM")
    assert len(below) == 2 and "Aggregate" not in below[1] and f", {1080 // 40 + 1})" in below[0].rsplit("Exchange", 1)[1]
    assert {r.poi_id: (str(r.first_dt), str(r.last_dt), r.cells) for r in found.collect()} == {
        1: ("2025-01-01", "2025-01-02", 2 * 29 * 2), 2: ("2025-01-01", "2025-01-02", 2 * 29 * 2), 3: ("None", "None", 0),
    }
