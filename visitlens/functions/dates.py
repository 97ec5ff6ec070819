"""Calendar keys as native Column expressions.

All of them stay inside whole-stage code generation; none needs a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day number of 1970-01-01 when 0001-01-01 is day 1 (proleptic Gregorian).
ORDINAL_OF_UNIX_EPOCH = 719163


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday0(d: str | Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_col(d))


def year_month(d: str | Column) -> Column:
    """'yyyyMM'."""
    return F.date_format(_col(d), "yyyyMM")


def week_number_monday(d: str | Column) -> Column:
    """Monday-based week of the year; days before the first Monday are week 0."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def year_week(d: str | Column) -> Column:
    """Four-digit year and two-digit Monday-based week, e.g. 2025-01-01 -> '202500'."""
    d = _col(d)
    return F.format_string("%04d%02d", F.year(d), week_number_monday(d))


def iso_year_week(d: str | Column) -> Column:
    """ISO week-year and two-digit ISO week, e.g. 2024-12-30 -> '202501'."""
    d = _col(d)
    return F.format_string("%04d%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


def week_start_of_key(key: str | Column) -> Column:
    """Monday of a Monday-based 'yyyyWW' key; week 00 starts on the Monday before January 1."""
    key = _col(key)
    y = F.substring(key, 1, 4).cast("int")
    w = F.substring(key, 5, 2).cast("int")
    first_monday = F.next_day(F.date_sub(F.make_date(y, F.lit(1), F.lit(1)), 1), "Mon")
    return F.date_add(first_monday, (w - 1) * 7)


def week_start(d: str | Column) -> Column:
    """Monday on or before the date: the start of its Monday-based week."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def date_hour_label(d: str | Column, hour: str | Column) -> Column:
    """'YYYY-MM-DD HH:00' with a two-digit hour."""
    return F.format_string("%s %02d:00", F.date_format(_col(d), "yyyy-MM-dd"), _col(hour))


def month_day(d: str | Column) -> Column:
    """'MM-dd'."""
    return F.date_format(_col(d), "MM-dd")


def ordinal(d: str | Column) -> Column:
    """Day number with 0001-01-01 as day 1."""
    return (F.unix_date(_col(d)) + F.lit(ORDINAL_OF_UNIX_EPOCH)).cast("int")


def day_span(start: str, end: str, name: str = "calendar_dt") -> Column:
    """An array expression of every date from start to end inclusive (empty if start > end)."""
    s = F.lit(start).cast("date")
    e = F.lit(end).cast("date")
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>")).alias(name)


def calendar_key_columns(d: str = "calendar_dt") -> list[Column]:
    """The week, month and day keys every report shares, as named columns."""
    c = F.col(d)
    return [
        weekday0(c).alias("weekday"),
        F.month(c).alias("month"),
        year_month(c).alias("year_month"),
        year_week(c).alias("year_week"),
        iso_year_week(c).alias("iso_year_week"),
        week_start(c).alias("week_start"),
        F.dayofyear(c).alias("day_of_year"),
        month_day(c).alias("month_day"),
        ordinal(c).alias("ordinal"),
    ]
