"""Seasonal date encodings: similarity of a date to each season of its year.

For a date ``d`` in year ``y`` with anchors ``a_0 < ... < a_(n-1)`` placed in
``y``: the mean is d's day of year, the period is the days from January 1
to December 31 of ``y`` (364, or 365 in leap years), sigma is half the days
from ``a_0`` to ``a_1``.  A wrapped normal density ``w(x)`` is evaluated at
``x = 1..period``; day ``x`` belongs to the latest anchor at or before it
(days before the first anchor belong to the last one).  Feature ``i`` sums
``w`` over the days of anchor ``i``.

The features are computed on the distinct dates only: each date is
exploded to the days of its year (whole-stage generated code), and a
grouped sum per date folds them back with a partial aggregate, so only one
row per date and task crosses the shuffle.  The cost is linear in the
number of distinct dates.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import wrapped_gaussian

MONTH_ABBR = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def anchors(n: int = 4, shift: int = 2) -> list[tuple[int, int]]:
    """(month, day) anchors on the first of month ``1 + i * (12 // n) + shift``."""
    if n < 2:
        raise ValueError("at least two anchors are needed")
    months = [1 + i * (12 // n) + shift for i in range(n)]
    if months[-1] > 12 or months[0] < 1:
        raise ValueError(f"n={n}, shift={shift} place an anchor outside the year")
    return [(m, 1) for m in months]


def validate_anchors(pairs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Check month-day anchors: at least two, valid days, strictly increasing."""
    pairs = [(int(m), int(d)) for m, d in pairs]
    if len(pairs) < 2:
        raise ValueError("at least two anchors are needed")
    for m, d in pairs:
        if not 1 <= m <= 12 or not 1 <= d <= calendar.monthrange(2000, m)[1]:
            raise ValueError(f"anchor ({m}, {d}) is not a date")
    if any(a >= b for a, b in zip(pairs, pairs[1:])):
        raise ValueError("anchors must be in increasing order")
    return pairs


def _terms(d: Column, pairs: Sequence[tuple[int, int]]):
    y = F.year(d)
    # A day missing in the year (such as Feb 29 in 2025) rejects the anchor, with and without ANSI mode.
    adates = [
        F.coalesce(F.make_date(y, F.lit(m), F.lit(dd)), F.raise_error(F.lit(f"anchor ({m}, {dd}) is not in every year")).cast("date"))
        for m, dd in pairs
    ]
    adoys = [F.dayofyear(a) for a in adates]
    period = F.datediff(F.make_date(y, F.lit(12), F.lit(31)), F.make_date(y, F.lit(1), F.lit(1)))
    sigma = F.datediff(adates[1], adates[0]).cast("double") / F.lit(2.0)
    mean = F.dayofyear(d).cast("double")
    return adoys, period, sigma, mean


def season_names(pairs: Sequence[tuple[int, int]]) -> list[str]:
    names = [f"season_{MONTH_ABBR[m - 1]}" + ("" if d == 1 else f"{d:02d}") for m, d in pairs]
    return names


def _curve_rows(dates: DataFrame, pairs: Sequence[tuple[int, int]], date_col: str) -> DataFrame:
    adoys, period, sigma, mean = _terms(F.col(date_col), pairs)
    rows = dates.select(date_col, *[a.alias(f"_a{i}") for i, a in enumerate(adoys)], period.alias("_p"),
                        sigma.alias("_s"), mean.alias("_m"), F.explode(F.sequence(F.lit(1), period)).alias("x"))
    x = F.col("x")
    # index of the latest anchor at or before x: the number of anchors not after x, minus one
    idx = sum((F.col(f"_a{i}") <= x).cast("int") for i in range(len(pairs))) - F.lit(1)
    return rows.select(
        date_col,
        x.cast("int").alias("x"),
        wrapped_gaussian(x.cast("double"), F.col("_m"), F.col("_s"), F.col("_p").cast("double")).alias("density"),
        F.pmod(idx, F.lit(len(pairs))).cast("int").alias("anchor_index"),
    )


def _fold(n: int) -> list[Column]:
    return [F.sum(F.when(F.col("anchor_index") == i, F.col("density")).otherwise(F.lit(0.0))) for i in range(n)]


def seasonal_features(dates: DataFrame, n: int = 4, shift: int = 2, date_col: str = "calendar_dt") -> DataFrame:
    """One row per distinct date with a named column per season (``season_mar`` ...)."""
    pairs = anchors(n, shift)
    curve = _curve_rows(dates.select(date_col).distinct(), pairs, date_col)
    sums = _fold(len(pairs))
    return curve.groupBy(date_col).agg(*[c.alias(name) for c, name in zip(sums, season_names(pairs))])


def season_arrays(dates: DataFrame, season_counts: Sequence[int], date_col: str = "calendar_dt") -> DataFrame:
    """One row per distinct date with an array ``seasons_<n>`` of its features for each number of seasons ``n``.

    The anchors are the first days of the months divisible by ``12 / n``.
    """
    found = dates.select(date_col).distinct()
    for n in season_counts:
        names = season_names(anchors(n, 12 // n - 1))
        features = seasonal_features(dates, n, 12 // n - 1, date_col)
        found = found.join(features.select(date_col, F.array(*names).alias(f"seasons_{n}")), date_col)
    return found


def seasonal_features_long(dates: DataFrame, pairs: Sequence[tuple[int, int]],
                           date_col: str = "calendar_dt") -> DataFrame:
    """One row per distinct date and anchor: index, month, day and feature value (0 where no day belongs to the anchor)."""
    pairs = validate_anchors(pairs)
    curve = _curve_rows(dates.select(date_col).distinct(), pairs, date_col)
    months = F.array(*[F.lit(m) for m, _ in pairs])
    days = F.array(*[F.lit(d) for _, d in pairs])
    per_date = curve.groupBy(date_col).agg(F.array(*_fold(len(pairs))).alias("features"))
    return per_date.select(date_col, F.posexplode("features").alias("anchor_index", "feature")).select(
        date_col, "anchor_index",
        F.get(months, F.col("anchor_index")).alias("anchor_month"),
        F.get(days, F.col("anchor_index")).alias("anchor_day"),
        "feature",
    )


def seasonal_curve(dates: DataFrame, n: int = 4, shift: int = 2, date_col: str = "calendar_dt") -> DataFrame:
    """Every day x = 1..period of each date's year with its density and anchor index."""
    return _curve_rows(dates, anchors(n, shift), date_col)


def seasonality_table(spark, start: str, end: str, n: int = 4, shift: int = 2) -> DataFrame:
    """Features for every date in [start, end], for joining to facts by date.

    The dates are generated by ``spark.range`` over the default parallelism,
    so the encoding of a long horizon is spread over all tasks.
    """
    import datetime as dt

    n_days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    days = spark.range(0, max(n_days, 0), numPartitions=spark.sparkContext.defaultParallelism).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("calendar_dt")
    )
    return seasonal_features(days, n, shift)
