"""Visitor-model jobs against reference SQL, hand-computed days, and the error of a simple forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, data_root, duck
from visitlens.operators import hourly_model, shifts, training
from visitlens.plans import traffic, visitors, visitors_sql
from visitlens.sources.tables import CELL_KEY, SCHEMAS


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_training_table(spark, sf):
    root = data_root(sf)
    assert_same_rows(visitors.visitor_training_table(spark, root), duck(root), visitors_sql.VISITOR_TRAINING_TABLE_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_closed_period_effect(spark, sf):
    root = data_root(sf)
    assert_same_rows(visitors.closed_period_effect(spark, root), duck(root), visitors_sql.CLOSED_PERIOD_EFFECT_SQL)


def test_closed_period_effect_leaves_out_the_day_itself(spark):
    monday = dt.date(2025, 3, 3)
    days = [(0, 100), (7, 200), (14, 600), (49, 50)]  # the last is over 28 days from all others
    rows = [(1, 6, monday + dt.timedelta(n), 0, visitors, False, 6, 1) for n, visitors in days]
    rows.append((1, 6, monday + dt.timedelta(21), 0, 9999, True, 6, 1))
    table = spark.createDataFrame(rows, "poi_id long, provider_id long, calendar_dt date, weekday int, visitors long, "
                                        "is_closed boolean, days_until_next int, next_period_length int")
    # expected: 400 for the first, 350 for the second, 150 for the third
    assert [tuple(r) for r in training.closed_period_effect(table).collect()] == [(6, 1, 3, 900, 900.0, 0.0)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_share_shift_scan(spark, sf):
    root = data_root(sf)
    assert_same_rows(visitors.share_shift_scan(spark, root), duck(root), visitors_sql.SHARE_SHIFT_SCAN_SQL)


def test_share_shift_scan_equals_the_distributions_of_both_windows(spark):
    root, day = data_root("sf0.01"), dt.date(2025, 4, 14)
    shares = [
        {r.gender_age: r.pct for r in traffic.gender_age_distribution(spark, root, a.isoformat(), b.isoformat()).collect()}
        for a, b in ((day - dt.timedelta(42), day - dt.timedelta(1)), (day, day + dt.timedelta(41)))
    ]
    distance = sum(abs(shares[0].get(k, 0) - shares[1].get(k, 0)) for k in shares[0].keys() | shares[1].keys()) / 2
    row = visitors.share_shift_scan(spark, root).where(F.col("calendar_dt") == F.lit(day)).first()
    assert row.share_distance == pytest.approx(distance)


def test_shift_of_two_groups(spark):
    """Ten days; from the sixth on all visitors belong to the other group."""
    first = dt.date(2025, 1, 1)
    daily = spark.createDataFrame([(first + dt.timedelta(k), "a" if k < 5 else "b", 10) for k in range(10)],
                                  "calendar_dt date, gender_age string, num_tracking long")
    scan = shifts.share_shift_scan(daily, daily.select("gender_age").distinct(), "2025-01-01", "2025-01-10", 3)
    found = {r.calendar_dt.day: (r.num_tracking_pre, r.num_tracking_post, round(r.share_distance, 6), r.is_shift) for r in scan.collect()}
    assert set(found) == {4, 5, 6, 7, 8}
    assert found[6] == (30, 30, 100.0, True) and found[5] == (30, 30, 66.666667, False)
    nothing = shifts.share_shift_scan(daily.where("num_tracking = 0"), daily.select("gender_age").distinct(), "2025-01-01", "2025-01-10", 3)
    assert {tuple(r)[1:] for r in nothing.collect()} == {(0, 0, None, False)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hourly_forecast_beats_the_mean_of_earlier_counts(spark, sf, tmp_path):
    root = data_root(sf)
    found = visitors.hourly_visitor_forecast(spark, root, out=str(tmp_path / "forecast"))
    assert [f"{name} {kind}" for name, kind in found.dtypes] == SCHEMAS["predictions"].split(", ")
    actual = traffic.hourly_actuals(spark, root).select(*CELL_KEY, "num_tracking").checkpoint()
    later = F.col("calendar_dt") >= visitors.TEST_FROM
    assert found.count() == actual.where(later).count() == found.where("prediction >= 0").select(CELL_KEY).distinct().count()
    earlier = actual.where(~later & F.col("num_tracking").isNotNull())
    of_pair = earlier.groupBy("poi_id", "provider_id", "target_group_id").agg(F.avg("num_tracking").alias("pair"))
    of_group = earlier.groupBy("target_group_id").agg(F.avg("num_tracking").alias("group"))
    judged = (
        actual.where(later & F.col("num_tracking").isNotNull()).join(found, CELL_KEY)
        .join(of_pair, ["poi_id", "provider_id", "target_group_id"], "left").join(of_group, "target_group_id", "left")
    )
    simple = F.coalesce("pair", "group", F.lit(0.0))
    error, simple_error = judged.agg(
        F.avg(F.abs(F.col("num_tracking") - F.col("prediction"))), F.avg(F.abs(F.col("num_tracking") - simple))
    ).first()
    assert error < 0.7 * simple_error


def test_hourly_model_without_history(spark):
    key = "calendar_dt date, hour_local int, poi_id long, provider_id long, target_group_id long"
    day = dt.date(2025, 3, 3)
    none = spark.createDataFrame([], key + ", num_tracking long")
    cells = spark.createDataFrame([(day, 9, p, 6, g) for p in (1, 2) for g in (1, 2, 3)], key)
    assert {r.prediction for r in hourly_model.fit_hourly_model(none).predict(cells).collect()} == {0.0}
    known = [(day - dt.timedelta(k), 9, 1, 6, g, 10 * g) for k in range(1, 60) for g in (1, 2)]
    model = hourly_model.fit_hourly_model(spark.createDataFrame(known, key + ", num_tracking long"))
    found = {(r.poi_id, r.target_group_id): r.prediction for r in model.predict(cells).collect()}
    assert found[1, 1] == pytest.approx(10, rel=0.1) and found[2, 2] == pytest.approx(20, rel=0.1) and found[2, 3] == pytest.approx(15, rel=0.2)
