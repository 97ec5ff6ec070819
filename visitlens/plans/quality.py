"""Jobs that watch over the visitor counts: outages of counters and the completeness of recent days.

Each public function takes ``(spark, root)`` (the folder holding the Parquet
tables) plus keyword parameters, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import grid, quality
from ..sources.tables import Tables
from .traffic import END, START, poi_calendar


def counter_outages(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """List the stretches of opening hours in which a POI delivered no counts."""
    t = Tables(spark, root)
    sizes = t.dimension_sizes()
    days = grid.open_poi_days(poi_calendar(spark, t, start, end, hours_bound=sizes["open_hours"], spread=False))
    deliveries = t.trackings.where(
        (F.col("provider_id") == grid.MAIN_PROVIDER) & F.col("calendar_dt").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    # Without target groups there is nothing to count, so no cell is open.
    return quality.counter_outages(days.where(F.lit(sizes["target_groups"] > 0)), deliveries)


def count_completeness(spark: SparkSession, root: str, max_days: int = 28) -> DataFrame:
    """Show how complete the counts of a day are after each number of days."""
    return quality.count_completeness(Tables(spark, root).trackings, max_days)
