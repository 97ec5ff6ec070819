"""Seasonal encodings and daily series against reference SQL, golden values and model acceptance."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, data_root, duck
from visitlens.operators import models as SM
from visitlens.operators import seasonality as SE
from visitlens.plans import seasonal as P
from visitlens.plans import seasonal_sql as S

CASES = [
    ("seasonal_curve", P.seasonal_curve, S.SEASONAL_CURVE_SQL),
    ("seasonal_features", P.seasonal_features, S.SEASONAL_FEATURES_SQL),
    ("seasonal_features_custom_anchors", P.seasonal_features_custom_anchors, S.SEASONAL_FEATURES_CUSTOM_ANCHORS_SQL),
    ("daily_traffic_series", P.daily_traffic_series, S.DAILY_TRAFFIC_SERIES_SQL),
    ("daily_time_split", P.daily_time_split, S.DAILY_TIME_SPLIT_SQL),
    ("daily_features_joined", P.daily_features_joined, S.DAILY_FEATURES_JOINED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), duck(root), sql)


GOLDEN = {
    # published example values (spring, summer, autumn, winter anchors: Mar, Jun, Sep, Dec 1)
    dt.date(2021, 4, 15): (0.6827, 0.1547, 0.0030, 0.1596),
    dt.date(2021, 5, 10): (0.6172, 0.3133, 0.0071, 0.0624),
    dt.date(2021, 12, 10): (0.0419, 0.0145, 0.4037, 0.5398),
    dt.date(2020, 2, 29): (0.473496, 0.022181, 0.025833, 0.478490),
    dt.date(2025, 1, 1): (0.101196, 0.004661, 0.249519, 0.644624),
    dt.date(2025, 12, 31): (0.101196, 0.004661, 0.249519, 0.644624),
}


def test_golden_values(spark):
    dates = spark.createDataFrame([(d,) for d in GOLDEN], "calendar_dt date")
    for r in SE.seasonal_features(dates).collect():
        want = GOLDEN[r["calendar_dt"]]
        got = (r["season_mar"], r["season_jun"], r["season_sep"], r["season_dec"])
        places = 4 if len(str(want[0])) <= 6 else 6
        assert got == pytest.approx(want, abs=0.6 * 10 ** -places)
        assert sum(got) == pytest.approx(1.0, abs=0.02)


def test_custom_anchors_validate():
    with pytest.raises(ValueError):
        SE.validate_anchors([(2, 30), (6, 1)])
    with pytest.raises(ValueError):
        SE.validate_anchors([(6, 1), (3, 1)])
    with pytest.raises(ValueError):
        SE.anchors(4, 4)


def test_seasonal_forecast_beats_the_mean(spark):
    root = data_root("sf0.01")
    f = P.seasonal_forecast(spark, root).toPandas()
    series = P.daily_features_joined(spark, root).toPandas()
    train_mean = series[series.calendar_dt < dt.date(2025, 7, 1)].visitors.mean()
    assert (f.prediction >= 0).all()
    assert (f.prediction - f.visitors).abs().mean() < (train_mean - f.visitors).abs().mean()


def test_per_poi_models_mostly_beat_their_mean(spark):
    out = P.per_poi_seasonal_forecast(spark, data_root("sf0.01")).toPandas()
    judged = out[out.test_days >= 30]
    assert len(judged) > 0
    assert (judged.mae_model < judged.mae_mean).mean() >= 0.5
    assert (out.train_days >= 60).all()


def test_season_count_search_beats_the_mean(spark):
    root = data_root("sf0.01")
    found = P.season_count_search(spark, root).toPandas()
    best = found[found.is_best]
    assert set(found.groupby("poi_id").n_seasons.apply(tuple)) == {(2, 3, 4, 6, 12)}
    assert len(best) == found.poi_id.nunique() > 0
    assert best.set_index("poi_id").mae_model.to_dict() == found.groupby("poi_id").mae_model.min().to_dict()
    assert (best.mae_model * best.test_days).sum() < (best.mae_mean * best.test_days).sum()


def test_season_count_search_finds_a_yearly_wave(spark):
    """Visitors made for the test follow the features of three seasons exactly, so three seasons forecast them without error."""
    first = dt.date(2023, 1, 1)
    dates = spark.createDataFrame([(first + dt.timedelta(k),) for k in range(1000)], "calendar_dt date")
    encoded = SE.season_arrays(dates, (2, 3, 4))
    wave = F.round(1e6 * (F.col("seasons_3")[0] + 3 * F.col("seasons_3")[1] + 7 * F.col("seasons_3")[2])).cast("long")
    series = encoded.select("*", F.lit(1).cast("long").alias("poi_id"), F.lit(6).cast("long").alias("provider_id"), wave.alias("visitors"))
    late = series.where("calendar_dt >= '2024-12-01'").withColumn("poi_id", F.lit(2).cast("long"))
    found = {r.n_seasons: r for r in SM.search_season_counts(series.union(late), (2, 3, 4), ("2025-01-01", "2025-04-01", "2025-07-01")).collect()}
    assert {n for n, r in found.items() if r.is_best} == {3} and found[3].mae_model < 1 < found[2].mae_model
    assert {r.poi_id for r in found.values()} == {1} and {r.test_days for r in found.values()} == {181}


def test_neural_forecast_beats_the_mean_on_held_out_days(spark):
    out = P.seasonal_neural_forecast(spark, data_root("sf0.01")).toPandas()
    series = P.per_poi_seasonal_forecast(spark, data_root("sf0.01")).toPandas()
    out["err"] = (out.prediction - out.visitors).abs()
    per_poi = out.groupby("poi_id").err.mean()
    judged = series.set_index("poi_id").loc[per_poi.index]
    assert (out.prediction >= 0).all()
    assert (per_poi < judged.mae_mean).mean() >= 0.5
