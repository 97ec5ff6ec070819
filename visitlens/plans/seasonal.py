"""Seasonal encodings, daily visitor series and forecast models over the tracking facts.

Each public function takes ``(spark, root)`` plus keyword parameters and
returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import weekday0
from ..operators import forecast as fc
from ..operators import grid, models, seasonality, traffic
from ..operators.joins import bounded_broadcast
from ..sources.tables import CELL_KEY, Tables

# Horizon of the precomputed encoding table joined to the daily series.
TABLE_START = "2020-01-01"
TABLE_END = "2029-12-31"
FORECAST_CUTOFF = "2025-07-01"
MONTH_STARTS = [(m, 1) for m in range(1, 13)]


def _dates(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).trackings.select("calendar_dt").distinct()


def seasonal_curve(spark: SparkSession, root: str, n: int = 4, shift: int = 2) -> DataFrame:
    return seasonality.seasonal_curve(_dates(spark, root), n, shift)


def seasonal_features(spark: SparkSession, root: str, n: int = 4, shift: int = 2) -> DataFrame:
    return seasonality.seasonal_features(_dates(spark, root), n, shift)


def seasonal_features_custom_anchors(spark: SparkSession, root: str,
                                     anchors: Sequence[tuple[int, int]] = tuple(MONTH_STARTS)) -> DataFrame:
    return seasonality.seasonal_features_long(_dates(spark, root), anchors)


def daily_traffic_series(spark: SparkSession, root: str, provider_id: int = grid.MAIN_PROVIDER) -> DataFrame:
    counts = traffic.current_counts(Tables(spark, root).trackings.where(F.col("provider_id") == provider_id))
    return models.daily_series(counts)


def daily_time_split(spark: SparkSession, root: str, n_train: int = 720) -> DataFrame:
    return models.time_split(daily_traffic_series(spark, root), n_train)


def encoding_table(spark: SparkSession, start: str = TABLE_START, end: str = TABLE_END) -> DataFrame:
    """The precomputed seasonal table, broadcast: it has exactly one row per day of the horizon."""
    import datetime as dt

    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    return bounded_broadcast(seasonality.seasonality_table(spark, start, end), known_rows=max(days, 0))


def _encodings_for(spark: SparkSession, root: str) -> DataFrame:
    """The encoding table, its horizon widened to every date that has traffic."""
    first, last = Tables(spark, root).trackings.agg(F.min("calendar_dt").cast("string"), F.max("calendar_dt").cast("string")).first()
    return encoding_table(spark, min(TABLE_START, first or TABLE_START), max(TABLE_END, last or TABLE_END))


def daily_features_joined(spark: SparkSession, root: str) -> DataFrame:
    series = daily_traffic_series(spark, root)
    return series.join(_encodings_for(spark, root), ["calendar_dt"], "left").select(
        "calendar_dt", "visitors", *models.SEASONS, weekday0("calendar_dt").alias("weekday")
    )


def seasonal_forecast(spark: SparkSession, root: str, cutoff: str = FORECAST_CUTOFF) -> DataFrame:
    """Fit on days before ``cutoff``, forecast the rest (only fitted coefficients reach the driver)."""
    joined = daily_features_joined(spark, root).checkpoint(eager=True)
    c = F.lit(cutoff).cast("date")
    fitted = models.fit_seasonal_regression(joined.where(F.col("calendar_dt") < c))
    return models.predict(fitted, joined.where(F.col("calendar_dt") >= c)).select(
        "calendar_dt", "visitors", "prediction"
    )


def per_poi_seasonal_forecast(spark: SparkSession, root: str, cutoff: str = FORECAST_CUTOFF,
                              min_train_days: int = 60, provider_id: int = grid.MAIN_PROVIDER) -> DataFrame:
    counts = traffic.current_counts(Tables(spark, root).trackings.where(F.col("provider_id") == provider_id))
    series = models.daily_series(counts, keys=("poi_id", "provider_id"))
    feats = series.join(_encodings_for(spark, root), ["calendar_dt"], "left").withColumn(
        "weekday", weekday0("calendar_dt")
    )
    return models.fit_poi_models(feats, cutoff, min_train_days)


SEASON_COUNTS = (2, 3, 4, 6, 12)
BACKTEST_QUARTERS = ("2025-01-01", "2025-04-01", "2025-07-01", "2025-10-01", "2026-01-01")


def season_count_search(spark: SparkSession, root: str, season_counts: tuple[int, ...] = SEASON_COUNTS,
                        quarters: tuple[str, ...] = BACKTEST_QUARTERS, provider_id: int = grid.MAIN_PROVIDER) -> DataFrame:
    """Choose for each POI how many seasons to encode, by the errors of seasonal models over past quarters."""
    counts = traffic.current_counts(Tables(spark, root).trackings.where(F.col("provider_id") == provider_id))
    series = models.daily_series(counts, keys=("poi_id", "provider_id")).drop("cells")
    encodings = bounded_broadcast(seasonality.season_arrays(_dates(spark, root).checkpoint(), season_counts).checkpoint())
    return models.search_season_counts(series.join(encodings, "calendar_dt"), season_counts, quarters)


ADAPT_MODEL = "fc_base_2024w40"
ADAPT_TRAIN = ("2025-04-14", "2025-06-30")
ADAPT_APPLY = ("2025-07-01", "2025-12-31")


def adapt_forecast(spark: SparkSession, root: str, model_name: str = ADAPT_MODEL,
                   train: tuple[str, str] = ADAPT_TRAIN, apply: tuple[str, str] = ADAPT_APPLY) -> DataFrame:
    """Keep the base forecast frozen and learn one scale per target group on post-shift cells.

    The mapping is ``adapted = base x ratio_group`` with the ratio of summed
    actuals to summed base forecasts over the training cells; a common
    weekly shape of the base model is preserved, while group shares follow
    the recent data.  Groups are those of the target-group dimension, so the
    broadcast mapping has a fixed size.
    """
    t = Tables(spark, root)

    def base_in(lo: str, hi: str) -> DataFrame:
        return fc.model_cells(t.predictions, model_name, lo, hi).where(
            F.col("forecast_exact").isNotNull()
        ).select(*CELL_KEY, F.col("forecast_exact").cast("double").alias("base_prediction"))

    counts = traffic.current_counts(
        t.trackings.where(F.col("calendar_dt").between(F.lit(train[0]).cast("date"), F.lit(train[1]).cast("date")))
    ).where(F.col("num_tracking").isNotNull())
    groups = bounded_broadcast(t.target_groups.select("target_group_id"))
    training = base_in(*train).join(counts, CELL_KEY, "inner").join(groups, ["target_group_id"])
    ratios = models.group_ratios(training).checkpoint()  # one row per group, learned once
    return models.adapt(base_in(*apply), ratios).select(*CELL_KEY, "base_prediction", "adapted_prediction")


def seasonal_neural_forecast(spark: SparkSession, root: str, cutoff: str = FORECAST_CUTOFF,
                             min_train_days: int = 60, provider_id: int = grid.MAIN_PROVIDER) -> DataFrame:
    """Per POI, a 5-unit ReLU network on the four season features forecasts the held-out days."""
    counts = traffic.current_counts(Tables(spark, root).trackings.where(F.col("provider_id") == provider_id))
    series = models.daily_series(counts, keys=("poi_id", "provider_id"))
    feats = series.join(_encodings_for(spark, root), ["calendar_dt"], "left")
    return models.fit_poi_neural(feats, cutoff, min_train_days)
