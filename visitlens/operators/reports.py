"""Evaluation reports over the open cells of the hourly grid.

Every report is one lazy plan: open cells (see ``grid``) left-joined to the
current counts and the models' forecasts on the cell key, then reduced.  The
facts and forecasts are aggregated by exactly the cell key, so their output
is already hash-partitioned for the joins and only the grid side shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_hour_label, iso_year_week, week_start, week_start_of_key, weekday0, year_week
from ..sources.tables import CELL_KEY, POI_KEY
from .forecast import PEER_KEY
from .grid import MAIN_PROVIDER, UNKNOWN_GROUP, expanded_opening_hours, opening_hours_bound
from .joins import bounded_broadcast
from .ranking import rank_within

HOURLY_COLUMNS = [
    *CELL_KEY, "calendar_dt_hour", "desc_gender", "min_age", "age_bucketized", "gender_age",
    "is_special_dt", "is_open", "num_tracking",
]


def hourly_actuals(cells: DataFrame, counts: DataFrame) -> DataFrame:
    """Every open cell with its group attributes and current count (NULL if none)."""
    return (
        cells.join(counts.select(*CELL_KEY, "num_tracking"), CELL_KEY, "left")
        .withColumn("calendar_dt_hour", date_hour_label("calendar_dt", "hour_local"))
        .select(*HOURLY_COLUMNS)
    )


def weekly_actuals(hourly: DataFrame) -> DataFrame:
    """Per Monday-based week: summed counts, open cells and cells with a count."""
    return (
        hourly.groupBy(year_week("calendar_dt").alias("year_week"))
        .agg(
            F.sum("num_tracking").cast("bigint").alias("num_tracking"),
            F.count(F.lit(1)).alias("open_cells"),
            F.count("num_tracking").alias("cells_with_count"),
        )
    )


def weekly_actuals_from(open_cells_per_week: DataFrame, open_facts: DataFrame) -> DataFrame:
    """Weekly actuals from open-cell counts per week and the current counts of open cells."""
    sums = open_facts.groupBy(year_week("calendar_dt").alias("year_week")).agg(
        F.sum("num_tracking").cast("bigint").alias("num_tracking"),
        F.count("num_tracking").alias("cells_with_count"),
    )
    return open_cells_per_week.join(sums, ["year_week"], "left").select(
        "year_week", "num_tracking", F.col("open_cells").cast("bigint").alias("open_cells"),
        F.coalesce("cells_with_count", F.lit(0)).cast("bigint").alias("cells_with_count"),
    )


COMPARISON_COLUMNS = [
    *CELL_KEY, "calendar_dt_hour", "desc_gender", "min_age", "age_bucketized", "is_special_dt", "is_open",
    "prediction_type_baseline", "prediction_type_evaluation", "num_tracking",
    "prediction_baseline", "prediction_evaluation",
]


def model_comparison_cells(cells: DataFrame, counts: DataFrame, evaluated: DataFrame,
                           baseline: DataFrame, baseline_peers: DataFrame) -> DataFrame:
    """Open cells the evaluated model predicted, with both models' filled forecasts.

    An open cell keeps only if the evaluated model has its own forecast, so
    that side is an inner join on non-NULL forecasts (no outer join to
    undo).  The baseline falls back to its peer average, then 0.
    """
    base = baseline.select(*CELL_KEY, F.col("forecast_exact").alias("_base"))
    peers = baseline_peers.select(*PEER_KEY, F.col("avg_prediction").alias("_peer"))
    if evaluated is cells:
        # the cells already are the evaluated model's open forecast cells
        joined = cells.withColumn("prediction_evaluation", F.col("forecast_exact").cast("double"))
    else:
        ev = evaluated.where(F.col("forecast_exact").isNotNull()).select(
            *CELL_KEY, F.col("forecast_exact").cast("double").alias("prediction_evaluation")
        )
        joined = cells.join(ev, CELL_KEY, "inner")
    joined = (
        joined.join(base, CELL_KEY, "left")
        .join(counts.select(*CELL_KEY, "num_tracking"), CELL_KEY, "left")
        .join(peers, PEER_KEY, "left")
    )
    return joined.select(
        *CELL_KEY,
        date_hour_label("calendar_dt", "hour_local").alias("calendar_dt_hour"),
        "desc_gender", "min_age", "age_bucketized", "is_special_dt", "is_open",
        F.when(F.col("_base").isNotNull(), F.lit("prediction")).otherwise(F.lit("average"))
        .alias("prediction_type_baseline"),
        F.lit("prediction").alias("prediction_type_evaluation"),
        "num_tracking",
        F.coalesce(F.col("_base").cast("double"), F.col("_peer"), F.lit(0.0)).alias("prediction_baseline"),
        "prediction_evaluation",
        "gender_age",
    )


def weekly_model_comparison(comparison: DataFrame, exclude_group: int | None = UNKNOWN_GROUP) -> DataFrame:
    """Per Monday-based week: actuals and both filled forecasts, ordered by week."""
    rows = comparison
    if exclude_group is not None:
        rows = rows.where(F.col("target_group_id") != exclude_group)
    return (
        rows.groupBy(year_week("calendar_dt").alias("year_week"))
        .agg(
            F.sum("num_tracking").cast("bigint").alias("num_tracking"),
            F.sum("prediction_baseline").alias("prediction_baseline"),
            F.sum("prediction_evaluation").alias("prediction_evaluation"),
        )
        .withColumn("year_week_dt", week_start_of_key("year_week"))
        .orderBy("year_week")
    )


def seasonality_comparison(weekly: DataFrame) -> DataFrame:
    """Weekly sums regrouped by the week's Monday, merging the halves of a week across New Year."""
    return (
        weekly.groupBy("year_week_dt")
        .agg(
            F.sum(F.coalesce("num_tracking", F.lit(0))).cast("bigint").alias("num_tracking"),
            F.sum(F.coalesce("prediction_baseline", F.lit(0.0))).alias("prediction_baseline"),
            F.sum(F.coalesce("prediction_evaluation", F.lit(0.0))).alias("prediction_evaluation"),
        )
        .orderBy("year_week_dt")
    )


def shift_monitor_facts(counts: DataFrame, poi_mapping: DataFrame, predictions: DataFrame,
                        target_groups: DataFrame, opening_hours: DataFrame, start: str, end: str,
                        model_name: str, live_by: str, provider_id: int = MAIN_PROVIDER) -> DataFrame:
    """Current counts of live, model-covered POIs inside regular opening hours (special dates stay)."""
    live = (
        poi_mapping.where(
            (F.col("provider_id") == provider_id)
            & (F.col("inactive") == 0)
            & (F.col("batch_import_dt") <= F.lit(live_by).cast("date"))
        )
        .select(*POI_KEY)
        .distinct()
    )
    covered = predictions.where(F.col("model_name") == F.lit(model_name)).select("poi_id").distinct()
    # Live POIs the model covers: at most one row per mapped POI, so the set is
    # bounded by the mapping dimension and the facts never shuffle on a POI key.
    live_covered = bounded_broadcast(live.join(covered, ["poi_id"], "left_semi"), known_rows=poi_mapping.count())
    hours = bounded_broadcast(expanded_opening_hours(opening_hours).select(
        *POI_KEY, F.col("dayofweek").alias("_weekday"), F.col("open_hour").alias("hour_local")
    ), known_rows=opening_hours_bound(opening_hours))
    groups = bounded_broadcast(target_groups.select("target_group_id", "min_age"))
    return (
        counts.where(
            (F.col("provider_id") == provider_id)
            & F.col("calendar_dt").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        )
        .join(live_covered, POI_KEY, "left_semi")
        .withColumn("_weekday", weekday0("calendar_dt"))
        .join(hours, [*POI_KEY, "_weekday", "hour_local"], "left_semi")
        .join(groups, ["target_group_id"], "inner")
    )


def _shift_sums(age_threshold: int, exclude_group: int) -> list[Column]:
    """Total, over-threshold and known-group visitors, and reporting POIs."""
    c = F.col("num_tracking")
    return [
        F.sum(c).cast("bigint").alias("num_tracking"),
        F.sum(F.when(F.col("min_age") >= age_threshold, c).otherwise(F.lit(0))).cast("bigint").alias("num_above_50"),
        F.sum(F.when(F.col("target_group_id") != exclude_group, c).otherwise(F.lit(0))).cast("bigint")
        .alias("num_actuals"),
        F.count_distinct("poi_id").alias("num_pois"),
    ]


def weekly_shift_monitor(facts: DataFrame, age_threshold: int = 50, exclude_group: int = UNKNOWN_GROUP) -> DataFrame:
    """The sums of the daily monitor per ISO week, with their change from the week before in percent.

    A change is NULL if the week seven days earlier has no row, no value or 0.
    The window only holds one row per week.
    """
    weeks = facts.groupBy(week_start("calendar_dt").alias("week_start")).agg(
        F.count_distinct("calendar_dt").alias("days"), *_shift_sums(age_threshold, exclude_group)
    )
    before = Window.partitionBy().orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)

    def change(name: str) -> Column:
        previous = F.first(name).over(before).cast("double")
        return F.try_divide(F.lit(100.0) * (F.col(name) - previous), previous)

    return weeks.select(
        iso_year_week("week_start").alias("year_week"), "week_start", "days",
        "num_tracking", "num_above_50", "num_actuals", "num_pois",
        change("num_tracking").alias("tracking_change_pct"), change("num_above_50").alias("above_50_change_pct"),
        change("num_actuals").alias("actuals_change_pct"),
    ).orderBy("year_week")


def poi_model_error(cells: DataFrame, exclude_group: int = UNKNOWN_GROUP) -> DataFrame:
    """Mean absolute and mean error of both models per POI, over the comparison cells that have a count."""
    def error(model: str) -> Column:
        return F.col(f"prediction_{model}") - F.col("num_tracking")

    return (
        cells.where(F.col("num_tracking").isNotNull() & (F.col("target_group_id") != exclude_group))
        .groupBy(*POI_KEY)
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.sum("num_tracking").cast("bigint").alias("num_tracking"),
            *[F.avg(F.abs(error(m))).cast("double").alias(f"mae_{m}") for m in ("baseline", "evaluation")],
            *[F.avg(error(m)).cast("double").alias(f"bias_{m}") for m in ("baseline", "evaluation")],
        )
    )


def daily_shift_monitor(facts: DataFrame, age_threshold: int = 50,
                        exclude_group: int = UNKNOWN_GROUP) -> DataFrame:
    """Per day: ISO week, total, over-threshold and known-group visitors, reporting POIs."""
    return (
        facts.groupBy("calendar_dt")
        .agg(*_shift_sums(age_threshold, exclude_group))
        .select("calendar_dt", iso_year_week("calendar_dt").alias("year_week"),
                "num_tracking", "num_above_50", "num_actuals", "num_pois")
        .orderBy("calendar_dt")
    )


def shift_timeline(daily: DataFrame, shift_date: str) -> DataFrame:
    """Daily totals with NULL as 0, marked 'pre' before the shift date and 'post' from it."""
    return daily.select(
        "calendar_dt",
        F.coalesce("num_tracking", F.lit(0)).cast("bigint").alias("num_tracking"),
        F.coalesce("num_above_50", F.lit(0)).cast("bigint").alias("num_above_50"),
        F.when(F.col("calendar_dt") < F.lit(shift_date).cast("date"), F.lit("pre"))
        .otherwise(F.lit("post")).alias("period"),
    ).orderBy("calendar_dt")


def share(col: str) -> Column:
    """100 x value / total over all rows; NULL when the total is 0.

    Used on already aggregated rows (one per group), so the global window
    holds only as many rows as there are groups.
    """
    total = F.sum(col).over(Window.partitionBy())
    return F.try_divide(F.col(col).cast("double") * F.lit(100.0), total.cast("double"))


def distribution(hourly: DataFrame, key: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Percentage share of actual visitors per key value (NULL keys dropped)."""
    rows = hourly.where(F.col(key).isNotNull())
    for value in exclude:
        rows = rows.where(F.col(key) != F.lit(value))
    totals = rows.groupBy(key).agg(
        F.coalesce(F.sum("num_tracking"), F.lit(0)).cast("bigint").alias("num_tracking")
    )
    return totals.select(key, "num_tracking", share("num_tracking").alias("pct"))


def distribution_over(keys: DataFrame, open_facts: DataFrame, key: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Shares per key: every key of ``keys`` (NULL keys dropped) with its summed counts, 0 if none."""
    rows = keys.where(F.col(key).isNotNull())
    facts = open_facts.where(F.col(key).isNotNull())
    for value in exclude:
        rows = rows.where(F.col(key) != F.lit(value))
        facts = facts.where(F.col(key) != F.lit(value))
    sums = facts.groupBy(key).agg(F.sum("num_tracking").alias("_n"))
    totals = rows.join(sums, [key], "left").select(
        key, F.coalesce("_n", F.lit(0)).cast("bigint").alias("num_tracking")
    )
    return totals.select(key, "num_tracking", share("num_tracking").alias("pct"))


def distribution_shift_over(keys: DataFrame, open_facts: DataFrame, key: str, in_pre: Column, in_post: Column,
                            exclude: Sequence[str] = ()) -> DataFrame:
    """Shares of two periods side by side from one aggregation of the facts.

    ``keys`` are the keys present in both periods; ``in_pre`` / ``in_post``
    tell whether a fact row falls in each period (periods may overlap).
    """
    rows = keys.where(F.col(key).isNotNull())
    facts = open_facts.where(F.col(key).isNotNull())
    for value in exclude:
        rows = rows.where(F.col(key) != F.lit(value))
        facts = facts.where(F.col(key) != F.lit(value))
    n = F.col("num_tracking")
    sums = facts.groupBy(key).agg(
        F.sum(F.when(in_pre, n)).alias("_pre"), F.sum(F.when(in_post, n)).alias("_post")
    )
    both = rows.join(sums, [key], "left").select(
        key,
        F.coalesce("_pre", F.lit(0)).cast("bigint").alias("num_tracking_pre"),
        F.coalesce("_post", F.lit(0)).cast("bigint").alias("num_tracking_post"),
    )
    return both.select(
        key, "num_tracking_pre", share("num_tracking_pre").alias("pct_pre"),
        "num_tracking_post", share("num_tracking_post").alias("pct_post"),
    ).withColumn("pct_change", F.col("pct_post") - F.col("pct_pre"))


def distribution_shift(pre: DataFrame, post: DataFrame, key: str) -> DataFrame:
    """Shares of two periods side by side; a key present in one period only is dropped."""
    a = pre.select(key, F.col("num_tracking").alias("num_tracking_pre"), F.col("pct").alias("pct_pre"))
    b = post.select(key, F.col("num_tracking").alias("num_tracking_post"), F.col("pct").alias("pct_post"))
    return a.join(b, [key], "inner").withColumn("pct_change", F.col("pct_post") - F.col("pct_pre"))


def forecast_distribution(comparison: DataFrame, exclude: Sequence[str] = ("unknown_00",)) -> DataFrame:
    """Actual against evaluated-forecast shares per gender-age group."""
    rows = comparison
    for value in exclude:
        rows = rows.where(F.col("gender_age") != F.lit(value))
    totals = rows.groupBy("gender_age").agg(
        F.coalesce(F.sum("num_tracking"), F.lit(0)).cast("bigint").alias("num_tracking"),
        F.coalesce(F.sum("prediction_evaluation"), F.lit(0.0)).alias("prediction_evaluation"),
    )
    return totals.select(
        "gender_age", "num_tracking", "prediction_evaluation",
        share("num_tracking").alias("pct_tracking"),
        share("prediction_evaluation").alias("pct_prediction"),
    )


def in_windows(hourly: DataFrame, windows: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per cell and validation window containing its date.

    The windows are a parameter list, so they become an array literal that
    each row filters and explodes: no range join.  Reversed windows are
    dropped up front; the scan is limited to the span of the valid ones.
    """
    valid = [(a, b) for a, b in windows if a <= b]
    if not valid:
        return hourly.where(F.lit(False)).select(
            *CELL_KEY, "num_tracking",
            F.lit(None).cast("date").alias("validation_from_dt"),
            F.lit(None).cast("date").alias("validation_to_dt"),
            F.lit(1).alias("is_in_validation"),
        )
    lo = min(a for a, _ in valid)
    hi = max(b for _, b in valid)
    arr = F.array(*[
        F.struct(F.lit(a).cast("date").alias("f"), F.lit(b).cast("date").alias("t")) for a, b in valid
    ])
    d = F.col("calendar_dt")
    hits = F.filter(arr, lambda w: (w["f"] <= d) & (d <= w["t"]))
    return (
        hourly.where(d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
        .select(*CELL_KEY, "num_tracking", F.explode(hits).alias("_w"))
        .select(
            *CELL_KEY, "num_tracking",
            F.col("_w.f").alias("validation_from_dt"),
            F.col("_w.t").alias("validation_to_dt"),
            F.lit(1).alias("is_in_validation"),
        )
    )


def daily_reporting_pois_approx(trackings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct POIs and the exact row count.

    The sketch is a fixed-size partial aggregate, so a day's rows never have
    to meet in one task and the estimate stays cheap on very large tables.
    """
    return trackings.groupBy("calendar_dt").agg(
        F.approx_count_distinct(F.struct(*POI_KEY), rsd=relative_sd).cast("double").alias("est_pois"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def chunk_columns(start: str, end: str, days: int) -> list[Column]:
    """Chunk number, first and last date of each row's ``days``-long chunk."""
    s = F.lit(start).cast("date")
    e = F.lit(end).cast("date")
    chunk = F.floor(F.datediff("calendar_dt", s) / F.lit(days)).cast("int")
    chunk_start = F.date_add(s, chunk * days)
    return [
        chunk.alias("chunk"),
        chunk_start.alias("chunk_start"),
        F.least(F.date_add(chunk_start, days - 1), e).alias("chunk_end"),
    ]


EXTRACT_COLUMNS = [*CELL_KEY, "gender_age", "num_tracking", "chunk", "chunk_start", "chunk_end"]


def chunked_extract(hourly: DataFrame, start: str, end: str, days: int = 2) -> DataFrame:
    """Hourly actuals in [start, end] with their chunk columns."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    if days < 1:
        raise ValueError("days must be at least 1")
    d = F.col("calendar_dt")
    return (
        hourly.where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select(*CELL_KEY, "gender_age", "num_tracking", *chunk_columns(start, end, days))
    )


# Largest cap for which Spark cuts each chunk to n rows before the shuffle
# (spark.sql.optimizer.windowGroupLimitThreshold).
WINDOW_LIMIT_MAX = 1000


def cap_per_chunk(extract: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of each chunk in cell order (``n <= 0``: no cap).

    Up to ``WINDOW_LIMIT_MAX``, ``row_number() <= n`` lets Spark insert a
    partial per-chunk limit before the shuffle, so each task sends at most
    ``n`` rows per chunk.  Larger caps number the rows with a global sort
    (``ranking.rank_within``), so no chunk is sorted in one task.
    """
    if n <= 0:
        return extract
    if n > WINDOW_LIMIT_MAX:
        ranked = rank_within(extract, "chunk", [F.col(c) for c in CELL_KEY], name="_rn")
        return ranked.where(F.col("_rn") < n).select(*extract.columns)
    w = Window.partitionBy("chunk").orderBy(*CELL_KEY)
    return extract.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
