"""Finding the day on which the mix of visitors shifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_shift_scan(daily: DataFrame, groups: DataFrame, start: str, end: str, window_days: int, key: str = "gender_age") -> DataFrame:
    """Compare the group shares of the ``window_days`` before each date with those from it on.

    ``daily`` has ``calendar_dt``, ``key`` and ``num_tracking``, at most one
    row per date and group; ``groups`` lists the groups.  Both windows are
    differences of running sums over a row per date and group, so the cost
    doesn't depend on their length.  ``share_distance`` is half the summed
    absolute difference of the percentages, NULL if a window has no visitors;
    ``is_shift`` marks the earliest date with the largest one.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    span = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    dense = groups.select(key, F.explode(span).alias("calendar_dt")).join(daily, [key, "calendar_dt"], "left")
    by_group = Window.partitionBy(key).orderBy("calendar_dt")
    running = dense.select(key, "calendar_dt", F.sum(F.coalesce("num_tracking", F.lit(0))).over(by_group).alias("_sum"))
    before = F.lag("_sum", 1, 0).over(by_group)
    sums = running.select(
        key, "calendar_dt",
        (before - F.lag("_sum", window_days + 1, 0).over(by_group)).alias("_pre"),
        (F.lead("_sum", window_days - 1).over(by_group) - before).alias("_post"),
    ).where(F.col("calendar_dt").between(F.date_add(first, window_days), F.date_sub(last, window_days - 1)))
    of_date = Window.partitionBy("calendar_dt")
    pre, post = F.sum("_pre").over(of_date), F.sum("_post").over(of_date)
    apart = F.abs(F.try_divide(100.0 * F.col("_pre"), pre) - F.try_divide(100.0 * F.col("_post"), post))
    scan = sums.withColumn("_apart", apart).groupBy("calendar_dt").agg(
        F.sum("_pre").alias("num_tracking_pre"), F.sum("_post").alias("num_tracking_post"), (F.sum("_apart") / 2).alias("share_distance")
    )
    # One row per date is left, so a window over all of them stays small.
    best = F.row_number().over(Window.orderBy(F.round("share_distance", 6).desc_nulls_last(), "calendar_dt"))
    return scan.withColumn("is_shift", (best == 1) & F.col("share_distance").isNotNull())
