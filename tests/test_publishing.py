"""The published forecast against reference SQL, and the choice of a model on hand-made errors."""

import pytest

from tests.oracle import assert_same_rows, data_root, duck
from visitlens.operators.selection import choose_models
from visitlens.plans.publishing import publish_forecast
from visitlens.plans.publishing_sql import PUBLISH_FORECAST_SQL
from visitlens.sources.tables import SCHEMAS


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_published_forecast(spark, sf, tmp_path):
    root = data_root(sf)
    published = publish_forecast(spark, root, out=str(tmp_path / "published"))
    assert [f"{name} {kind}" for name, kind in published.dtypes] == SCHEMAS["predictions"].split(", ")
    assert_same_rows(published, duck(root), PUBLISH_FORECAST_SQL)
    chosen = {(r.poi_id, r.model_name) for r in spark.read.parquet(str(tmp_path / "published" / "models")).collect()}
    assert {tuple(r) for r in published.select("poi_id", "model_name").distinct().collect()} <= chosen


def test_choice_of_a_model(spark):
    errors = spark.createDataFrame(
        [(1, 6, "b", 10, 2.0), (1, 6, "a", 10, 2.0000000001), (2, 6, "a", 100, 5.0), (2, 6, "b", 100, 4.0)],
        "poi_id long, provider_id long, model_name string, cells long, error double",
    )
    models = spark.createDataFrame([("b",), ("a",), ("c",)], "model_name string")
    pois = spark.createDataFrame([(1, 6), (2, 6), (3, 6)], "poi_id long, provider_id long")
    assert {r.poi_id: r.model_name for r in choose_models(errors, models, pois).collect()} == {1: "a", 2: "b", 3: "b"}
    assert {r.model_name for r in choose_models(errors.where("cells = 0"), models, pois).collect()} == {"a"}
