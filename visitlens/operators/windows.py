"""Joining rows with a table of date windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_window_table(rows: DataFrame, windows: DataFrame, keys: Sequence[str] = (), date: str = "calendar_dt",
                    from_col: str = "from_dt", to_col: str = "to_dt", bucket_days: int = 28) -> DataFrame:
    """Each row of ``rows`` beside every window (inclusive) of the same ``keys`` that holds its date.

    Dates are cut into buckets of ``bucket_days``.  A window joins the buckets
    it touches by equality, and the exact bounds are checked afterwards, so
    windows may overlap and be many without comparing every row with every
    window.  ``bucket_days`` near the usual window length works best.  Windows
    that end before they begin, or lack a bound, hold nothing.
    """
    bucket = lambda day: F.floor(F.unix_date(day) / bucket_days)
    touched = F.sequence(bucket(F.col(from_col)), bucket(F.col(to_col)))
    spread = windows.where(F.col(from_col) <= F.col(to_col)).withColumn("_bucket", F.explode(touched))
    return (
        rows.withColumn("_bucket", bucket(F.col(date))).join(spread, [*keys, "_bucket"])
        .where(F.col(date).between(F.col(from_col), F.col(to_col))).drop("_bucket")
    )
