"""Outages and completeness of visitor counts, against reference SQL and hand-made days."""

import datetime as dt

import pytest

from tests.oracle import assert_same_rows, data_root, duck
from visitlens.operators import quality
from visitlens.plans import quality as jobs
from visitlens.plans import quality_sql

CASES = [
    ("counter_outages", jobs.counter_outages, quality_sql.COUNTER_OUTAGES_SQL),
    ("count_completeness", jobs.count_completeness, quality_sql.COUNT_COMPLETENESS_SQL),
]
DAY = dt.date(2025, 3, 3)
DELIVERY = "calendar_dt date, hour_local int, poi_id long, provider_id long, target_group_id long, num_tracking long, loaded_at timestamp"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), duck(root), sql)


def _at(days, hour=12):
    return dt.datetime.combine(DAY + dt.timedelta(days), dt.time(hour), dt.timezone.utc)


def test_outages_span_closed_hours_and_end_at_a_zero(spark):
    days = spark.createDataFrame([(p, 6, DAY + dt.timedelta(k), [9, 10, 17]) for p in (1, 2) for k in (0, 3)],
                                 "poi_id long, provider_id long, calendar_dt date, open_hours array<int>")
    rows = [(DAY, 9, 1, 6, 1, 5, _at(1)), (DAY, 10, 1, 6, 1, None, _at(1)), (DAY, 12, 1, 6, 1, 7, _at(1)),
            (DAY + dt.timedelta(3), 10, 1, 6, 2, 0, _at(4))]
    found = {tuple(r) for r in quality.counter_outages(days, spark.createDataFrame(rows, DELIVERY)).collect()}
    later = DAY + dt.timedelta(3)
    assert found == {(1, 6, DAY, 10, later, 9, 3, False), (1, 6, later, 17, later, 17, 1, True), (2, 6, DAY, 9, later, 17, 6, True)}


def test_completeness_follows_each_correction(spark):
    rows = [(DAY, 9, 1, 6, 1, 10, _at(0)), (DAY, 9, 1, 6, 1, 4, _at(2)), (DAY, 9, 1, 6, 1, 4, _at(2)),
            (DAY, 10, 1, 6, 1, 6, _at(40)), (DAY, 9, 1, 7, 1, None, _at(1))]
    found = {(r.provider_id, r.days_after): tuple(r)[2:] for r in quality.count_completeness(spark.createDataFrame(rows, DELIVERY), 3).collect()}
    assert found[6, 0] == found[6, 1] == (10, 10, 100.0, 1, 1)
    assert found[6, 2] == found[6, 3] == (4, 10, 40.0, 1, 0)
    assert found[7, 0] == (0, 0, None, 1, 1) and len(found) == 8
