"""Closed-day calendar jobs: reference SQL on the given tables, and hand-checked values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, data_root, duck
from visitlens.operators import closed_days as cd
from visitlens.plans import calendars as C
from visitlens.plans import calendars_sql as S

CASES = [
    ("closed_calendar_dense", C.closed_calendar_dense, S.CLOSED_CALENDAR_DENSE_SQL),
    ("closed_runs", C.closed_runs, S.CLOSED_RUNS_SQL),
    ("closed_distance_encoding", C.closed_distance_encoding, S.CLOSED_DISTANCE_ENCODING_SQL),
    ("closed_period_encoding", C.closed_period_encoding, S.CLOSED_PERIOD_ENCODING_SQL),
    ("district_period_encoding", C.district_period_encoding, S.DISTRICT_PERIOD_ENCODING_SQL),
    ("store_district_encoding", C.store_district_encoding, S.STORE_DISTRICT_ENCODING_SQL),
    ("closed_calendar_from_rules", C.closed_calendar_from_rules, S.CLOSED_CALENDAR_FROM_RULES_SQL),
    ("date_part_encoding", C.date_part_encoding, S.DATE_PART_ENCODING_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), duck(root), sql)


def _encode(spark, closed, start, end):
    rows = [("store", 1, d, True) for d in closed]
    # a repeated row and a NULL flag must not change anything
    rows += [("store", 1, closed[0], True), ("store", 1, dt.date.fromisoformat(start), None)]
    days = spark.createDataFrame(rows, "entity_kind string, entity_id long, calendar_dt date, is_closed boolean")
    ents = days.select(*cd.ENTITY).distinct()
    cal = cd.dense_calendar(ents, cd.closed_flags(days, start, end), start, end)
    enc = cd.period_encoding(cal, cd.ENTITY)
    return {r["calendar_dt"]: tuple(r[c] for c in cd.ENCODING) for r in enc.collect()}


def test_weekly_pattern_with_holidays(spark):
    # Sundays plus 2021-04-02, 2021-04-05 and 2021-05-24 closed (Easter and Whitsun 2021).
    start, end = "2021-03-01", "2021-06-30"
    d0 = dt.date(2021, 3, 7)
    closed = [d0 + dt.timedelta(days=7 * i) for i in range(17)]
    closed += [dt.date(2021, 4, 2), dt.date(2021, 4, 5), dt.date(2021, 5, 24)]
    enc = _encode(spark, closed, start, end)
    expect = {
        "2021-03-28": (5, 7), "2021-03-29": (4, 1), "2021-04-01": (1, 4), "2021-04-02": (2, 5),
        "2021-04-03": (1, 1), "2021-04-04": (1, 2), "2021-04-05": (6, 1),
        "2021-05-14": (2, 5), "2021-05-16": (7, 7), "2021-05-22": (1, 6), "2021-05-23": (1, 7),
        "2021-05-24": (6, 1),
    }
    for day, (until, since) in expect.items():
        got = enc[dt.date.fromisoformat(day)]
        assert got[:2] == (until, since), day
    assert enc[dt.date(2021, 5, 23)] == (1, 7, 2, 1)
    assert enc[dt.date(2021, 5, 24)] == (6, 1, 1, 2)
    assert enc[dt.date(2021, 5, 17)][2] == 2


def test_edges_are_null(spark):
    enc = _encode(spark, [dt.date(2025, 5, 18), dt.date(2025, 5, 25), dt.date(2025, 5, 26), dt.date(2025, 6, 1)],
                  "2025-05-01", "2025-06-30")
    assert enc[dt.date(2025, 5, 25)] == (1, 7, 2, 1)
    assert enc[dt.date(2025, 5, 26)] == (6, 1, 1, 2)
    assert enc[dt.date(2025, 5, 1)][1] is None and enc[dt.date(2025, 5, 1)][3] is None
    assert enc[dt.date(2025, 6, 30)][0] is None and enc[dt.date(2025, 6, 30)][2] is None


def test_calendar_from_rules(spark):
    ents = spark.createDataFrame([("store", 1), ("store", 2)], "entity_kind string, entity_id long")
    hol = spark.createDataFrame([(dt.date(2021, 4, 2),), (dt.date(2021, 4, 5),)], "calendar_dt date")
    cal = cd.calendar_from_rules(ents, "2021-03-29", "2021-04-11", closed_weekdays=[6], holidays=hol)
    closed = sorted({r["calendar_dt"] for r in cal.where("is_closed").collect()})
    assert closed == [dt.date(2021, 4, 2), dt.date(2021, 4, 4), dt.date(2021, 4, 5), dt.date(2021, 4, 11)]
    assert cal.count() == 2 * 14
    enc = {r["calendar_dt"]: (r["days_until_next"], r["days_since_last"])
           for r in cd.period_encoding(cal, cd.ENTITY).where("entity_id = 1").collect()}
    assert enc[dt.date(2021, 4, 3)] == (1, 1)
    assert enc[dt.date(2021, 4, 5)] == (6, 1)
