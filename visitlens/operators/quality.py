"""How complete the visitor counts are: silent counters, and days whose counts are still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import CELL_KEY, POI_KEY
from .traffic import delivery_rank


def counter_outages(open_days: DataFrame, trackings: DataFrame) -> DataFrame:
    """Runs of open hours in which a POI delivered no count, as long as they can be.

    ``open_days`` has one row per POI and date with its ``open_hours``.  An
    hour is silent if no delivery of any target group gives it a count (0 is
    a count).  Closed hours and days between two silent hours don't end an
    outage.  Deliveries shrink to one row of hours per POI and date before
    they meet the calendar, so the windows hold a POI's open hours only.
    """
    heard = (
        trackings.where(F.col("num_tracking").isNotNull())
        .groupBy(*POI_KEY, "calendar_dt").agg(F.collect_set("hour_local").alias("heard"))
    )
    hours = (
        open_days.join(heard, [*POI_KEY, "calendar_dt"], "left")
        .select(*POI_KEY, "calendar_dt", "heard", F.explode("open_hours").alias("hour"))
        .select(*POI_KEY, F.struct("calendar_dt", "hour").alias("at"),
                F.coalesce(F.array_contains("heard", F.col("hour")), F.lit(False)).alias("is_heard"))
    )
    in_order = Window.partitionBy(*POI_KEY).orderBy("at")
    # Silent hours with equally many heard hours before them follow one another.
    numbered = hours.select(
        *POI_KEY, "at", "is_heard", F.count_if("is_heard").over(in_order).alias("run"),
        F.lead("at").over(in_order).isNull().alias("is_last"),
    )
    return (
        numbered.where(~F.col("is_heard")).groupBy(*POI_KEY, "run")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("open_hours"),
             F.bool_or("is_last").alias("is_ongoing"))
        .select(*POI_KEY, F.col("first.calendar_dt").alias("first_dt"), F.col("first.hour").alias("first_hour"),
                F.col("last.calendar_dt").alias("last_dt"), F.col("last.hour").alias("last_hour"), "open_hours", "is_ongoing")
    )


def count_completeness(trackings: DataFrame, max_days: int = 28) -> DataFrame:
    """Per provider, the share of the final visitor counts that is known 0 to ``max_days`` days after their date.

    What is known after k days are the current counts that follow from the
    deliveries loaded by the end (UTC) of the k-th day.  Each cell becomes a
    few steps, one per day on which its count changed, and the steps are
    summed per date, so the days aren't computed one by one over all cells.
    """
    loaded_day = F.floor(F.unix_seconds("loaded_at") / 86400)
    lag = F.greatest(F.lit(0), F.least(F.lit(max_days + 1), loaded_day - F.unix_date("calendar_dt"))).cast("int")
    latest = trackings.groupBy(*CELL_KEY, lag.alias("lag")).agg(F.max(delivery_rank()).alias("latest"))
    count = F.coalesce("latest.num_tracking", F.lit(0))
    before = F.coalesce(F.lag(count).over(Window.partitionBy(*CELL_KEY).orderBy("lag")), F.lit(0))
    steps = (
        latest.select("provider_id", "calendar_dt", "lag", (count - before).alias("step"))
        .groupBy("provider_id", "calendar_dt", "lag").agg(F.sum("step").alias("step"))
    )
    days = (
        steps.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("days_after"))
        .groupBy("provider_id", "days_after", "calendar_dt")
        .agg(F.sum(F.when(F.col("lag") <= F.col("days_after"), F.col("step")).otherwise(0)).alias("known"), F.sum("step").alias("final"))
    )
    known, final = F.sum("known"), F.sum("final")
    return days.groupBy("provider_id", "days_after").agg(
        known.alias("num_tracking_known"), final.alias("num_tracking_final"),
        F.try_divide(100.0 * known, final).alias("pct_known"),
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("known") == F.col("final")).alias("complete_days"),
    )
