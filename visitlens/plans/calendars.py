"""Closed-day calendar jobs: dense calendars, closed runs and date encodings.

Each public function takes ``(spark, root)`` plus keyword parameters and
returns a lazy DataFrame over ``closed_days`` and ``stores`` of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import closed_days as cd
from ..operators.joins import bounded_broadcast
from ..session import partitions, work_path
from ..sources.tables import Tables

START = cd.DEFAULT_START
END = cd.DEFAULT_END


def _calendar(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    t = Tables(spark, root)
    entities = cd.calendar_entities(t.closed_days, t.stores).repartition(partitions(spark), *cd.ENTITY)
    return cd.dense_calendar(entities, cd.closed_flags(t.closed_days, start, end), start, end)


def closed_calendar_dense(spark: SparkSession, root: str, start: str = START, end: str = END,
                          out: str | None = None) -> DataFrame:
    """Write the dense calendar table (partitioned by entity kind) and read it back."""
    out = out or work_path(spark, "closed_calendar_dense")
    _calendar(spark, root, start, end).write.mode("overwrite").partitionBy("entity_kind").parquet(out)
    return spark.read.parquet(out).select("entity_kind", "entity_id", "calendar_dt", "is_closed", "has_row")


def closed_runs(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    return cd.closed_runs(_calendar(spark, root, start, end))


def closed_distance_encoding(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    enc = cd.period_encoding(_calendar(spark, root, start, end), cd.ENTITY, with_lengths=False)
    return enc.select(*cd.ENTITY, "calendar_dt", "days_until_next", "days_since_last")


def closed_period_encoding(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    enc = cd.period_encoding(_calendar(spark, root, start, end), cd.ENTITY)
    return enc.select(*cd.ENTITY, "calendar_dt", *cd.ENCODING)


def district_period_encoding(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """The four closed-period values of each store's district calendar, per store and day.

    The encoding runs once per district (a fixed-size calendar) and is then
    broadcast to the store-days, so its cost does not grow with the stores.
    """
    t = Tables(spark, root)
    districts = t.stores.select("district_id").distinct()
    flags = cd.district_flags(t.closed_days, start, end).withColumnRenamed("district_closed", "is_closed")
    calendar = cd.dense_calendar(districts, flags.withColumn("has_row", F.lit(True)), start, end,
                                 keys=["district_id"])
    enc = cd.period_encoding(calendar, ["district_id"]).select("district_id", "calendar_dt", *cd.ENCODING)
    stores = t.stores.repartition(partitions(spark), "store_id")
    days = stores.select("store_id", "district_id", F.explode(cd._span(start, end)).alias("calendar_dt"))
    return days.join(bounded_broadcast(enc), ["district_id", "calendar_dt"], "left").select(
        "store_id", "district_id", "calendar_dt", *cd.ENCODING
    )


def store_district_encoding(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Store and district encodings side by side: one window pass over each store's days."""
    t = Tables(spark, root)
    days = cd.store_days(t.stores.repartition(partitions(spark), "store_id"), t.closed_days, start, end)
    enc = cd.period_encoding(days, ["store_id"], flag="store_closed", prefix="store_")
    enc = cd.period_encoding(enc, ["store_id"], flag="district_closed", prefix="district_")
    return enc.select(
        "store_id", "calendar_dt",
        *[f"store_{c}" for c in cd.ENCODING],
        *[f"district_{c}" for c in cd.ENCODING],
    )


def date_part_encoding(spark: SparkSession, root: str) -> DataFrame:
    dates = Tables(spark, root).closed_days.select("calendar_dt").distinct()
    return cd.date_parts(dates)


def closed_calendar_from_rules(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Closed days of every POI with opening hours, from its weekly hours and special closing dates."""
    t = Tables(spark, root)
    return cd.calendar_from_opening_hours(t.opening_hours, t.special_opening_hours, start, end)
