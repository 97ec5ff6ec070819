"""Training tables for visitor models, and what closed periods do to visitor numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import weekday0
from ..sources.tables import POI_KEY
from .closed_days import ENCODING, calendar_from_opening_hours, period_encoding
from .models import SEASONS
from .seasonality import seasonal_features


def poi_period_encodings(opening_hours: DataFrame, special_dates: DataFrame, start: str, end: str) -> DataFrame:
    """Each POI's days in the span: whether it is closed, and where its neighbouring closed periods lie."""
    calendar = calendar_from_opening_hours(opening_hours, special_dates, start, end).select(*POI_KEY, "calendar_dt", "is_closed")
    return period_encoding(calendar, POI_KEY)


def daily_visitors(counts: DataFrame) -> DataFrame:
    """Visitors per POI and day, for days with at least one non-NULL current count."""
    return counts.where("num_tracking is not null").groupBy(*POI_KEY, "calendar_dt").agg(F.sum("num_tracking").alias("visitors"))


def training_table(visitors: DataFrame, periods: DataFrame, test_from: str) -> DataFrame:
    """Daily visitors with their split and the weekday, season and closed-period encodings side by side.

    Seasons are encoded once per date.  A day outside ``periods`` keeps its
    row, with NULL closed-period values.
    """
    seasons = seasonal_features(visitors.select("calendar_dt").distinct())
    split = F.when(F.col("calendar_dt") < F.lit(test_from).cast("date"), "train").otherwise("test")
    return visitors.join(periods, [*POI_KEY, "calendar_dt"], "left").join(seasons, "calendar_dt", "left").select(
        *POI_KEY, "calendar_dt", split.alias("split"), "visitors", weekday0("calendar_dt").alias("weekday"),
        *SEASONS, "is_closed", *ENCODING,
    )


def closed_period_effect(table: DataFrame, days_around: int = 28) -> DataFrame:
    """Visitors of open days against ordinary days of the same weekday, by distance to and length of the next closed period.

    A day is expected to have the mean visitors of the POI's other open days
    of that weekday within ``days_around`` days; a day without any is left out.
    """
    near = Window.partitionBy(*POI_KEY, "weekday").orderBy(F.unix_date("calendar_dt")).rangeBetween(-days_around, days_around)
    others = F.count(F.lit(1)).over(near) - 1
    expected = F.try_divide((F.sum("visitors").over(near) - F.col("visitors")).cast("double"), others)
    days = table.where("not is_closed and days_until_next is not null").withColumn("_expected", expected)
    sums = days.where("_expected is not null").groupBy("days_until_next", "next_period_length").agg(
        F.count(F.lit(1)).alias("poi_days"), F.sum("visitors").alias("visitors"), F.sum("_expected").alias("expected_visitors")
    )
    change = F.try_divide(100 * (F.col("visitors") - F.col("expected_visitors")), F.col("expected_visitors"))
    return sums.withColumn("effect_pct", change)
