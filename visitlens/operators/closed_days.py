"""Closed-day calendars of stores and districts, and the encodings built on them.

A calendar holds one row per entity and day of a fixed span.  Every
encoding is a window partitioned by entity and ordered by date, so one
entity's calendar (at most one row per day of the span) meets in one task,
whatever the number of entities.  Looking backwards uses a running frame
(``unboundedPreceding .. -1``); looking forwards uses the same frame over a
descending order, because an ``unboundedFollowing`` frame is recomputed
for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import weekday0
from .joins import bounded_broadcast

ENTITY = ["entity_kind", "entity_id"]
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2025-12-31"
ENCODING = ["days_until_next", "days_since_last", "next_period_length", "last_period_length"]


def _span(start: str, end: str) -> Column:
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def closed_flags(closed_days: DataFrame, start: str, end: str) -> DataFrame:
    """One row per entity and listed day in the span: closed if any row says so."""
    return (
        closed_days.where(F.col("calendar_dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .groupBy(*ENTITY, "calendar_dt")
        .agg(F.bool_or(F.coalesce("is_closed", F.lit(False))).alias("is_closed"))
        .withColumn("has_row", F.lit(True))
    )


def calendar_entities(closed_days: DataFrame, stores: DataFrame) -> DataFrame:
    """Entities of the calendars: those listed in closed_days and every store."""
    listed = closed_days.select(*ENTITY)
    store_rows = stores.select(F.lit("store").alias("entity_kind"), F.col("store_id").alias("entity_id"))
    return listed.unionByName(store_rows).distinct()


def dense_calendar(entities: DataFrame, flags: DataFrame, start: str, end: str,
                   keys: Sequence[str] = ENTITY) -> DataFrame:
    """Every day of the span for each entity, closed or open, with ``has_row``."""
    days = entities.select(*keys, F.explode(_span(start, end)).alias("calendar_dt"))
    return (
        days.join(flags, [*keys, "calendar_dt"], "left")
        .select(
            *keys,
            "calendar_dt",
            F.coalesce("is_closed", F.lit(False)).alias("is_closed"),
            F.coalesce("has_row", F.lit(False)).alias("has_row"),
        )
    )


def calendar_from_rules(entities: DataFrame, start: str, end: str, closed_weekdays: Sequence[int] = (6,),
                        holidays: DataFrame | None = None, keys: Sequence[str] = ENTITY) -> DataFrame:
    """A closed-day calendar from rules: regularly closed weekdays (Monday 0) plus listed holidays.

    ``holidays`` holds ``calendar_dt`` and optionally the entity keys; a
    holiday without keys closes every entity.  One row per entity and day.
    """
    days = entities.select(*keys, F.explode(_span(start, end)).alias("calendar_dt"))
    weekly = weekday0("calendar_dt").isin(list(closed_weekdays)) if closed_weekdays else F.lit(False)
    out = days.withColumn("_weekly", weekly)
    if holidays is None:
        return out.select(*keys, "calendar_dt", F.col("_weekly").alias("is_closed"))
    hkeys = [k for k in keys if k in holidays.columns]
    marks = holidays.select(*hkeys, "calendar_dt").distinct().withColumn("_holiday", F.lit(True))
    if not hkeys:
        marks = bounded_broadcast(marks)
    return out.join(marks, [*hkeys, "calendar_dt"], "left").select(
        *keys, "calendar_dt", (F.col("_weekly") | F.coalesce("_holiday", F.lit(False))).alias("is_closed")
    )


def calendar_from_opening_hours(opening_hours: DataFrame, special_dates: DataFrame, start: str, end: str) -> DataFrame:
    """Each POI's days in the span, closed on weekdays without an open hour (0 to 23) and on its special dates."""
    opens = F.exists("open_hours", lambda hour: hour.between(0, 23))
    weekdays = opening_hours.groupBy("poi_id", "provider_id").agg(
        F.collect_set(F.when(opens, F.col("dayofweek"))).alias("weekdays")
    )
    special = special_dates.select("poi_id", "provider_id", "calendar_dt").distinct().withColumn("special", F.lit(True))
    closed_weekday = ~F.array_contains("weekdays", weekday0("calendar_dt"))
    holiday = F.coalesce("special", F.lit(False))
    return (
        weekdays.select("*", F.explode(_span(start, end)).alias("calendar_dt"))
        .join(special, ["poi_id", "provider_id", "calendar_dt"], "left")
        .select("poi_id", "provider_id", "calendar_dt", closed_weekday.alias("is_closed_weekday"),
                holiday.alias("is_holiday"), (closed_weekday | holiday).alias("is_closed"))
    )


def closed_runs(calendar: DataFrame, keys: Sequence[str] = ENTITY, flag: str = "is_closed") -> DataFrame:
    """Each maximal run of consecutive closed days with its first and last day and length."""
    closed = calendar.where(F.col(flag))
    w = Window.partitionBy(*keys).orderBy("calendar_dt")
    grp = F.date_sub(F.col("calendar_dt"), F.row_number().over(w).cast("int"))
    return (
        closed.withColumn("_grp", grp)
        .groupBy(*keys, "_grp")
        .agg(F.min("calendar_dt").alias("run_start"), F.max("calendar_dt").alias("run_end"))
        .select(*keys, "run_start", "run_end",
                (F.datediff("run_end", "run_start") + 1).cast("int").alias("run_length"))
    )


def period_encoding(calendar: DataFrame, keys: Sequence[str], flag: str = "is_closed",
                    prefix: str = "", with_lengths: bool = True) -> DataFrame:
    """Distances to the neighbouring closed days and the lengths of their closed runs.

    Neighbours are strict: a closed day looks past itself.  A length is that
    of the whole run containing the neighbouring closed day.  NULL where the
    calendar has no closed day on that side.
    """
    closed = F.col(flag)
    d = F.col("calendar_dt")
    by_closed = Window.partitionBy(*keys, flag).orderBy("calendar_dt")
    grp = F.date_sub(d, F.row_number().over(by_closed).cast("int"))
    out = calendar.withColumn(f"_grp_{prefix}", grp)
    run = Window.partitionBy(*keys, flag, f"_grp_{prefix}")
    out = out.withColumn(f"_len_{prefix}", F.when(closed, F.count(F.lit(1)).over(run)))
    mark = F.when(closed, F.struct(d.alias("d"), F.col(f"_len_{prefix}").cast("int").alias("n")))
    before = Window.partitionBy(*keys).orderBy(d.asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(d.desc()).rowsBetween(Window.unboundedPreceding, -1)
    out = out.withColumn(f"_last_{prefix}", F.max(mark).over(before)).withColumn(
        f"_next_{prefix}", F.min(mark).over(after)
    )
    cols = [
        F.datediff(F.col(f"_next_{prefix}.d"), d).cast("int").alias(f"{prefix}days_until_next"),
        F.datediff(d, F.col(f"_last_{prefix}.d")).cast("int").alias(f"{prefix}days_since_last"),
    ]
    if with_lengths:
        cols += [
            F.col(f"_next_{prefix}.n").alias(f"{prefix}next_period_length"),
            F.col(f"_last_{prefix}.n").alias(f"{prefix}last_period_length"),
        ]
    keep = [c for c in calendar.columns]
    return out.select(*keep, *cols)


def district_flags(closed_days: DataFrame, start: str, end: str) -> DataFrame:
    """Closed flags of district calendars, keyed by ``district_id``."""
    return closed_flags(closed_days.where(F.col("entity_kind") == "district"), start, end).select(
        F.col("entity_id").alias("district_id"), "calendar_dt", F.col("is_closed").alias("district_closed")
    )


def store_days(stores: DataFrame, closed_days: DataFrame, start: str, end: str) -> DataFrame:
    """One row per store and day with the store's own and its district's closed flag.

    The district flags are a fixed-size table (districts x days) and are
    broadcast behind a size check; the store flags are a shuffle join.
    """
    own = closed_flags(closed_days.where(F.col("entity_kind") == "store"), start, end).select(
        F.col("entity_id").alias("store_id"), "calendar_dt", F.col("is_closed").alias("store_closed")
    )
    days = stores.select("store_id", "district_id", F.explode(_span(start, end)).alias("calendar_dt"))
    return (
        days.join(own, ["store_id", "calendar_dt"], "left")
        .join(bounded_broadcast(district_flags(closed_days, start, end)), ["district_id", "calendar_dt"], "left")
        .select(
            "store_id", "district_id", "calendar_dt",
            F.coalesce("store_closed", F.lit(False)).alias("store_closed"),
            F.coalesce("district_closed", F.lit(False)).alias("district_closed"),
        )
    )


def date_parts(dates: DataFrame) -> DataFrame:
    """Weekday (Monday 0), month, year and day of year of each date."""
    d = F.col("calendar_dt")
    return dates.select(
        "calendar_dt", weekday0(d).alias("weekday"), F.month(d).alias("month"), F.year(d).alias("year"),
        F.dayofyear(d).alias("day_of_year"),
    )
