"""Feature preparation by specification on several tables, and joins with a table of windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, data_root, duck
from visitlens.operators import census
from visitlens.operators.features import FeatureSpec, FeatureTransform
from visitlens.operators.windows import in_window_table
from visitlens.plans import visitors, visitors_sql
from visitlens.sources.tables import read_table


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_visitor_features(spark, sf, tmp_path):
    root = data_root(sf)
    found = visitors.prepare_visitor_features(spark, root, out=str(tmp_path))
    assert_same_rows(found, duck(root), visitors_sql.PREPARE_VISITOR_FEATURES_SQL)
    table = spark.read.parquet(str(tmp_path / "table"))
    again = FeatureTransform.load(spark, str(tmp_path / "state")).transform(table).select(*found.columns)
    assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))


def test_census_records_by_specification(spark):
    """The general transform prepares clean census records like the census job does."""
    raw = read_table(spark, data_root("sf0.01"), "census_records")
    valid = census.valid_records(raw)
    spec = FeatureSpec(numeric=tuple(census.NUMERIC), categories={c: f"{c}_id" for c in census.CATEGORIES})
    found = FeatureTransform.fit(valid.where("split = 'train'"), spec).transform(valid)
    columns = ["record_id", *census.NUMERIC]
    own = found.select(*columns, *[F.col(f"{c}_id").alias(c) for c in census.CATEGORIES])
    wanted = census.FittedTransform.fit(raw).transform(raw).select(*columns, *census.CATEGORIES)
    assert own.exceptAll(wanted).count() == wanted.exceptAll(own).count() == 0


def test_customers_by_specification(spark):
    customers = read_table(spark, data_root("sf0.01"), "customer")
    spec = FeatureSpec(numeric=("c_acctbal",), categories={"c_mktsegment": "segment"})
    found = FeatureTransform.fit(customers, spec).transform(customers)
    assert found.columns == [*customers.columns, "segment"]
    low, high, kinds = found.agg(F.min("c_acctbal"), F.max("c_acctbal"), F.count_distinct("c_mktsegment", "segment")).first()
    assert (low, high) == (0.0, 1.0) and kinds == customers.select("c_mktsegment").distinct().count()


def test_unseen_missing_and_constant_values(spark):
    rows = spark.createDataFrame([("a", 5.0, None, 1), ("a", 5.0, 2.0, 2), ("b", 5.0, 4.0, 3)], "kind string, x double, y double, n int")
    fitted = FeatureTransform.fit(rows, FeatureSpec(numeric=("x",), optional=("y",), categories={"kind": "id"}))
    new = spark.createDataFrame([("c", 0.0, None, 1), (None, None, 8.0, 2), ("b", 1.0, 1.0, 3)], rows.schema)
    assert [tuple(r) for r in fitted.transform(new).orderBy("n").collect()] == [
        ("c", 0.5, 0.0, 1, 2), (None, None, 2.0, 2, 2), ("b", pytest.approx(0.731059), 0.25, 3, 1)
    ]
    nothing = FeatureTransform.fit(rows.where("n > 9"), FeatureSpec(numeric=("x",), categories={"kind": "id"})).transform(rows)
    assert {(r.x, r.id) for r in nothing.collect()} == {(None, 0)}


def test_many_overlapping_windows(spark):
    first = dt.date(2025, 1, 1)
    days = spark.range(400).selectExpr("id % 7 poi_id", "date_add(date '2024-12-01', int(id)) calendar_dt")
    windows = spark.range(3000).selectExpr(
        "id window_id", "id % 9 poi_id", "date_add(date '2025-01-01', int(id * 37 % 300)) from_dt",
        "date_add(date '2025-01-01', int(id * 37 % 300 + id % 90 - 5)) to_dt",
    ).union(spark.createDataFrame([(-1, 1, None, first), (-2, 1, first, None)], "a long, b long, c date, d date"))
    found = in_window_table(days, windows, ["poi_id"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    plain = days.join(windows, (days.poi_id == windows.poi_id) & days.calendar_dt.between(windows.from_dt, windows.to_dt)).select(
        days.poi_id, "calendar_dt", "window_id", "from_dt", "to_dt"
    )
    assert found.count() > 10_000 and found.exceptAll(plain).count() == plain.exceptAll(found).count() == 0
