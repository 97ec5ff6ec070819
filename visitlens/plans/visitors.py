"""Jobs for visitor models: training tables, the hourly forecast, and the search for shifts in the visitor mix.

Each public function takes ``(spark, root)`` (the folder holding the Parquet
tables) plus keyword parameters, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast, grid, shifts, traffic, training
from ..operators.closed_days import ENCODING
from ..operators.features import FeatureSpec, FeatureTransform
from ..operators.hourly_model import fit_hourly_model
from ..operators.models import SEASONS
from ..operators.windows import in_window_table
from ..session import work_path
from ..sources.tables import CELL_KEY, POI_KEY, SCHEMAS, Tables
from .traffic import BASELINE_MODEL, END, START, group_labels, open_cells, open_facts, peers_bounded

TEST_FROM = "2025-07-01"
VISITOR_FEATURES = FeatureSpec(
    numeric=tuple(SEASONS), optional=tuple(ENCODING), categories={"poi_id": "poi_index", "weekday": "weekday_index"}
)


def _training_rows(spark: SparkSession, root: str, test_from: str, provider_id: int) -> DataFrame:
    t = Tables(spark, root)
    own = F.col("provider_id") == provider_id
    visitors = training.daily_visitors(traffic.current_counts(t.trackings.where(own)))
    periods = training.poi_period_encodings(t.opening_hours.where(own), t.special_opening_hours.where(own), START, END)
    return training.training_table(visitors, periods, test_from)


def visitor_training_table(spark: SparkSession, root: str, test_from: str = TEST_FROM,
                           provider_id: int = grid.MAIN_PROVIDER, out: str | None = None) -> DataFrame:
    """Write each POI's daily visitors with their calendar encodings, one folder per split, and read them back."""
    rows = _training_rows(spark, root, test_from, provider_id)
    out = out or work_path(spark, "visitor_training_table")
    rows.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def closed_period_effect(spark: SparkSession, root: str, provider_id: int = grid.MAIN_PROVIDER) -> DataFrame:
    """How visitor numbers change ahead of closed periods, by days until the period and its length."""
    return training.closed_period_effect(_training_rows(spark, root, TEST_FROM, provider_id))


def share_shift_scan(spark: SparkSession, root: str, start: str = START, end: str = END, window_days: int = 42) -> DataFrame:
    """For every date, how much the gender-age shares differ between the weeks before and after it."""
    t = Tables(spark, root)
    known = F.col("gender_age") != "unknown_00"
    daily = open_facts(spark, t, start, end).where(known).groupBy("gender_age", "calendar_dt").agg(
        F.sum("num_tracking").alias("num_tracking")
    )
    groups = group_labels(t).where(known).select("gender_age").distinct()
    return shifts.share_shift_scan(daily, groups, start, end, window_days)


def hourly_visitor_forecast(spark: SparkSession, root: str, start: str = TEST_FROM, end: str = END,
                            model_name: str = "fc_hourly", out: str | None = None) -> DataFrame:
    """Forecast every open cell of [start, end] from the counts before ``start``; written like the predictions table."""
    t = Tables(spark, root)
    last = (dt.date.fromisoformat(start) - dt.timedelta(days=1)).isoformat()
    model = fit_hourly_model(open_facts(spark, t, START, last).where("num_tracking is not null"))
    cells = open_cells(spark, t, start, end).select(*CELL_KEY)
    out = out or work_path(spark, "hourly_visitor_forecast")
    model.predict(cells).select(F.lit(model_name).alias("model_name"), *CELL_KEY, "prediction").write.mode("overwrite").parquet(out)
    return spark.read.schema(SCHEMAS["predictions"]).parquet(out)


def prepare_visitor_features(spark: SparkSession, root: str, spec: FeatureSpec = VISITOR_FEATURES, out: str | None = None) -> DataFrame:
    """Prepare the training table for a neural model: fit on its train rows, write each split and the fitted state."""
    out = out or work_path(spark, "visitor_features")
    rows = visitor_training_table(spark, root, out=f"{out}/table")
    fitted = FeatureTransform.fit(rows.where("split = 'train'"), spec)
    fitted.save(f"{out}/state")
    prepared = fitted.transform(rows).select(
        *POI_KEY, "calendar_dt", "split", "visitors", "weekday", "is_closed", *spec.categories.values(), *spec.numeric, *spec.optional
    )
    prepared.write.mode("overwrite").partitionBy("split").parquet(f"{out}/prepared")
    return spark.read.schema(prepared.schema).parquet(f"{out}/prepared").select(*prepared.columns)


def campaign_delivery(spark: SparkSession, root: str, bookings: DataFrame, model_name: str = BASELINE_MODEL) -> DataFrame:
    """How many visitors passed each booked POI, against the visitors that ``model_name`` forecast for the same cells.

    ``bookings`` has ``booking_id``, ``poi_id``, ``from_dt`` and ``to_dt``
    (inclusive) and may overlap.  Only open cells with a count matter.  They
    are summed per POI and day before they meet the bookings.
    """
    t = Tables(spark, root)
    hours = t.dimension_sizes()["open_hours"]
    predictions = forecast.joinable(t.predictions)
    forecasts = forecast.model_cells(predictions, model_name, START, END)
    peers = peers_bounded(t, forecast.peer_average(predictions, t.opening_hours, model_name, START, END, hours_bound=hours), START, END)
    counted = open_facts(spark, t, START, END).where("num_tracking is not null").select(*CELL_KEY, "num_tracking", "is_open")
    exact = F.sum(F.col("prediction").cast(forecast.EXACT))
    daily = forecast.fill_forecast(counted, forecasts, peers).groupBy("poi_id", "calendar_dt").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("num_tracking").alias("num_tracking"), exact.alias("prediction")
    )
    sums = in_window_table(daily, bookings, ["poi_id"]).groupBy("booking_id").agg(
        *[F.sum(c).alias(c) for c in ("cells", "num_tracking", "prediction")]
    )
    prediction = F.coalesce(F.col("prediction").cast("double"), F.lit(0.0))
    return bookings.join(sums, "booking_id", "left").select(
        "booking_id", "poi_id", "from_dt", "to_dt", F.coalesce("cells", F.lit(0)).alias("cells"),
        F.coalesce("num_tracking", F.lit(0)).alias("num_tracking"), prediction.alias("prediction"),
        F.try_divide(100.0 * F.col("num_tracking"), prediction).alias("delivery_pct"),
    )
