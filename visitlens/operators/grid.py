"""The dense hourly grid of live cells and the dimensions it is built from.

The grid is ``dates x 24 hours x live POIs x target groups``.  It is built in
two steps so that every join runs at POI-day granularity, never per cell:

1. live POI-days: one row per active, live POI and date (go-live taken from
   its site), with that weekday's open hours as a de-duplicated array and the
   special-day flag attached by small equi-joins;
2. the POI-days are spread over the cluster and only then expanded to hours
   and target groups with ``explode`` (a generator inside whole-stage code
   generation, no join).

Only the open cells are needed by the reports, so ``open_cells`` explodes
the open-hours array rather than all 24 hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import weekday0
from ..sources.tables import POI_KEY
from .joins import bounded_broadcast

MAIN_PROVIDER = 6
UNKNOWN_GROUP = 41
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2025-12-31"
# Target groups per list that POI-hours are expanded by.
GROUPS_PER_LIST = 1_000


def expanded_opening_hours(opening_hours: DataFrame) -> DataFrame:
    """One row per distinct (POI, weekday, open hour); NULL or empty arrays give none."""
    return (
        opening_hours.select(*POI_KEY, "dayofweek", F.explode("open_hours").alias("open_hour"))
        .where(F.col("open_hour").isNotNull())
        .distinct()
    )


def opening_hours_bound(opening_hours: DataFrame) -> int:
    """Upper bound on the rows of ``expanded_opening_hours``: all listed hours (one scan, no shuffle)."""
    return int(opening_hours.agg(F.sum(F.coalesce(F.size("open_hours"), F.lit(0)).cast("bigint"))).first()[0] or 0)


def open_hour_sets(opening_hours: DataFrame) -> DataFrame:
    """One row per (POI, weekday) with its distinct open hours (0 to 23) as a sorted array."""
    return (
        expanded_opening_hours(opening_hours)
        .where(F.col("open_hour").between(0, 23))
        .groupBy(*POI_KEY, "dayofweek")
        .agg(F.array_sort(F.collect_set("open_hour")).alias("open_hours"))
    )


def distinct_special_dates(special_opening_hours: DataFrame) -> DataFrame:
    """Each POI's special closing dates once."""
    return special_opening_hours.select(*POI_KEY, "calendar_dt").distinct()


def age_bucket(min_age: Column) -> Column:
    """Age bucket of a group's minimum age; ages in a gap of the buckets give NULL."""
    return (
        F.when(min_age.isNull(), F.lit("unknown"))
        .when(min_age.between(0, 10), F.lit("kids"))
        .when(min_age.between(15, 30), F.lit("young_adults"))
        .when(min_age.between(35, 60), F.lit("adults"))
        .when(min_age >= 65, F.lit("pensioner"))
    )


def gender_age(desc_gender: Column, min_age: Column) -> Column:
    """'<gender>_<age, at least two digits>'; NULL age is '00', NULL gender 'None'."""
    return F.format_string("%s_%02d", F.coalesce(desc_gender, F.lit("None")), F.coalesce(min_age, F.lit(0)))


def target_group_labels(target_groups: DataFrame) -> DataFrame:
    """Each target group with its age bucket and gender-age key."""
    return target_groups.select(
        "target_group_id",
        "desc_gender",
        "min_age",
        age_bucket(F.col("min_age")).alias("age_bucketized"),
        gender_age(F.col("desc_gender"), F.col("min_age")).alias("gender_age"),
    )


def live_pois(pois: DataFrame, sites: DataFrame, poi_mapping: DataFrame,
              provider_id: int = MAIN_PROVIDER) -> DataFrame:
    """Active POIs of a provider with the first date they are live.

    A POI qualifies on a date if some ``pois`` row with inactive 0 has a site
    live on or before it and some ``poi_mapping`` row has inactive 0; so the
    go-live date is the earliest site date over the qualifying rows.
    """
    active = pois.where((F.col("provider_id") == provider_id) & (F.col("inactive") == 0))
    site_dates = sites.where(F.col("provider_id") == provider_id).select("site_id", "provider_id", "batch_import_dt")
    mapped = (
        poi_mapping.where((F.col("provider_id") == provider_id) & (F.col("inactive") == 0))
        .select(*POI_KEY)
        .distinct()
    )
    return (
        active.join(site_dates, ["site_id", "provider_id"], "inner")
        .join(mapped, POI_KEY, "left_semi")
        .groupBy(*POI_KEY)
        .agg(F.min("batch_import_dt").alias("live_from"))
    )


def live_poi_days(pois: DataFrame, sites: DataFrame, poi_mapping: DataFrame,
                  start: str = DEFAULT_START, end: str = DEFAULT_END,
                  provider_id: int = MAIN_PROVIDER) -> DataFrame:
    """One row per (POI, date) in [start, end] on which the POI is active and live.

    The go-live condition (a theta join on dates) becomes a ``sequence`` from
    the later of start and go-live to end, exploded per POI.
    """
    s = F.lit(start).cast("date")
    e = F.lit(end).cast("date")
    first = F.greatest(s, F.col("live_from"))
    days = F.when(first <= e, F.sequence(first, e)).otherwise(F.array().cast("array<date>"))
    return live_pois(pois, sites, poi_mapping, provider_id).select(
        *POI_KEY, F.explode(days).alias("calendar_dt")
    )


def poi_days_with_calendar(poi_days: DataFrame, opening_hours: DataFrame,
                           special_opening_hours: DataFrame, num_partitions: int | None,
                           hours_bound: int | None = None) -> DataFrame:
    """Attach the weekday's open hours and the special-day flag to each POI-day.

    Both joins run on POI-days, which are POIs x dates, far fewer rows than
    cells.  With ``num_partitions`` the result is hash-spread over that many
    tasks so that a later cell expansion runs in parallel.
    """
    hours = bounded_broadcast(open_hour_sets(opening_hours).withColumnRenamed("dayofweek", "_weekday"),
                              known_rows=hours_bound)
    special = distinct_special_dates(special_opening_hours).withColumn("_special", F.lit(1))
    out = (
        poi_days.withColumn("_weekday", weekday0("calendar_dt"))
        .join(hours, [*POI_KEY, "_weekday"], "left")
        .join(special, [*POI_KEY, "calendar_dt"], "left")
        .select(
            *POI_KEY,
            "calendar_dt",
            F.coalesce("open_hours", F.array().cast("array<int>")).alias("open_hours"),
            F.coalesce("_special", F.lit(0)).alias("is_special_dt"),
        )
    )
    return out.repartition(num_partitions, "calendar_dt", *POI_KEY) if num_partitions else out


GROUP_FIELDS = ["target_group_id", "desc_gender", "min_age", "age_bucketized", "gender_age"]


def with_target_groups(poi_days: DataFrame, target_groups: DataFrame, n_groups: int) -> DataFrame:
    """Attach the labelled target groups to each POI-day as an array ``_groups``, ready to be exploded.

    The groups come in lists of about ``GROUPS_PER_LIST`` and a POI-day is
    repeated once per list, so there is no join per cell and no array that
    grows with the number of groups.
    """
    n_lists = -(-n_groups // GROUPS_PER_LIST) or 1
    lists = (
        target_group_labels(target_groups)
        .groupBy(F.pmod(F.xxhash64("target_group_id"), F.lit(n_lists)).cast("int").alias("_list"))
        .agg(F.sort_array(F.collect_list(F.struct(*GROUP_FIELDS))).alias("_groups"))
    )
    numbered = poi_days.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_lists - 1))).alias("_list"))
    return numbered.join(bounded_broadcast(lists, known_rows=n_groups), "_list").drop("_list")


def guard_cell_joins(cells: DataFrame, n_cells: int, max_broadcast_rows: int) -> DataFrame:
    """Keep a large generated grid out of broadcast joins.

    Spark's size estimate of an ``explode`` ignores how many rows it
    generates, so a grid built from small dimensions looks tiny to the
    planner.  Unless a proven bound on its cells (see ``cell_bound``) is
    small, the grid joins through a shuffle (sort-merge) instead.
    """
    return cells.hint("merge") if n_cells > max_broadcast_rows else cells


def cell_bound(pois: DataFrame, start: str, end: str, n_groups: int) -> int:
    """Upper bound on grid cells: POI rows x days x 24 hours x groups (a metadata-cheap count)."""
    import datetime as dt

    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    return pois.count() * max(days, 0) * 24 * n_groups


def dense_grid(poi_calendar: DataFrame) -> DataFrame:
    """Every cell of the POI-days (with their target groups): all 24 hours and all groups, with open flags."""
    hour = F.col("hour_local")
    return (
        poi_calendar.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_local"))
        .select("*", F.explode("_groups").alias("_g"))
        .select(
            "calendar_dt",
            "hour_local",
            *POI_KEY,
            F.col("_g.target_group_id").alias("target_group_id"),
            "is_special_dt",
            ((F.col("is_special_dt") == 0) & F.array_contains("open_hours", hour)).cast("int").alias("is_open"),
        )
    )


def open_cells(poi_calendar: DataFrame) -> DataFrame:
    """Only the open cells: open hours of non-special POI-days, for every group.

    The group attributes (gender, age, bucket, gender-age key) come along from
    the lists, so reports need no join to the group dimension.
    """
    return (
        poi_calendar.where(F.col("is_special_dt") == 0)
        .select("*", F.explode("open_hours").alias("hour_local"))
        .select("*", F.explode("_groups").alias("_g"))
        .select(
            "calendar_dt",
            "hour_local",
            *POI_KEY,
            *[F.col(f"_g.{f}").alias(f) for f in GROUP_FIELDS],
            F.lit(0).alias("is_special_dt"),
            F.lit(1).alias("is_open"),
        )
    )


def open_poi_days(poi_calendar: DataFrame) -> DataFrame:
    """POI-days that have open cells: not special, with at least one open hour."""
    return poi_calendar.where((F.col("is_special_dt") == 0) & (F.size("open_hours") > 0)).select(
        *POI_KEY, "calendar_dt", "open_hours"
    )


def keep_open_cells(rows: DataFrame, poi_calendar: DataFrame, labels: DataFrame,
                    poi_days_bound: int) -> DataFrame:
    """Rows (keyed by the cell key) that are open grid cells, with their group attributes.

    A cell is open if its POI-day is live and not special, its hour is in
    that day's open hours and its group is a target group.  The test runs
    at POI-day grain: the rows join the open POI-days (broadcast behind a
    proven bound of POIs x days, else a shuffle join) and the small group
    dimension, so the grid itself is never generated.
    """
    days = open_poi_days(poi_calendar)
    days = bounded_broadcast(days, known_rows=poi_days_bound)
    return (
        rows.join(days, [*POI_KEY, "calendar_dt"], "inner")
        .where(F.array_contains("open_hours", F.col("hour_local")))
        .drop("open_hours")
        .join(labels, ["target_group_id"], "inner")
        .withColumn("is_special_dt", F.lit(0))
        .withColumn("is_open", F.lit(1))
    )


def open_cell_counts(poi_calendar: DataFrame, keys: list, n_groups: int) -> DataFrame:
    """Number of open cells per grouping of POI-days (open hours x groups), without generating cells.

    ``keys`` are Column expressions over the POI-day columns (such as the
    week of ``calendar_dt``).
    """
    return open_poi_days(poi_calendar).groupBy(*keys).agg(
        (F.sum(F.size("open_hours").cast("bigint")) * F.lit(n_groups)).alias("open_cells")
    )
