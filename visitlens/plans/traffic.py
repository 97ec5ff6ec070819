"""Forecast-evaluation jobs over the visitor tables of one folder.

Each public function takes ``(spark, root)`` (the folder holding the Parquet
tables) plus keyword parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import calendar_key_columns, year_week
from ..operators import forecast as fc
from ..operators import grid, reports, traffic
from ..operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from ..session import partitions, work_path
from ..sources.current_table import apply_batch, read_current
from ..sources.tables import CELL_KEY, Tables

START = grid.DEFAULT_START
END = grid.DEFAULT_END
BASELINE_MODEL = "fc_base_2024w40"
EVALUATED_MODEL = "fc_transfer_2025w17"
SHIFT_MODEL = "fc_transfer_2025w17_long"
SHIFT_START = "2025-03-03"
SHIFT_END = "2025-05-25"
SHIFT_DATE = "2025-04-14"
LIVE_BY = "2025-02-24"
PRE_WINDOW = ("2025-03-03", "2025-04-13")
POST_WINDOW = ("2025-04-14", "2025-05-25")
VALIDATION_WINDOWS = [("2025-04-14", "2025-06-08")]


def _in_range(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where(F.col("calendar_dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def poi_calendar(spark: SparkSession, t: Tables, start: str, end: str,
                 provider_id: int = grid.MAIN_PROVIDER, hours_bound: int | None = None,
                 spread: bool = True) -> DataFrame:
    days = grid.live_poi_days(t.pois, t.sites, t.poi_mapping, start, end, provider_id)
    return grid.poi_days_with_calendar(days, t.opening_hours, t.special_opening_hours,
                                       partitions(spark) if spread else None, hours_bound)


def _cells(spark: SparkSession, t: Tables, start: str, end: str, open_only: bool,
           hours_bound: int | None = None) -> DataFrame:
    n_groups = t.dimension_sizes()["target_groups"]
    cal = poi_calendar(spark, t, start, end, hours_bound=hours_bound)
    cal = grid.with_target_groups(cal, t.target_groups, n_groups)
    cells = grid.open_cells(cal) if open_only else grid.dense_grid(cal)
    return grid.guard_cell_joins(cells, poi_days_bound(t, start, end) * 24 * n_groups, BROADCAST_MAX_ROWS)


def poi_days_bound(t: Tables, start: str, end: str) -> int:
    """Proven bound on POI-days: POI rows x days in the range."""
    import datetime as dt

    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    return t.dimension_sizes()["pois"] * max(days, 0)


def peers_bounded(t: Tables, peers: DataFrame, start: str, end: str) -> DataFrame:
    """Broadcast peer averages when their proven size allows.

    Peer rows are keyed by (date, hour, provider, group) and only exist for
    providers with opening hours, so days x 24 x those providers x groups
    bounds them; with few providers they are small, and the join that falls
    back to them then needs no shuffle of the cell-grain rows.
    """
    import datetime as dt

    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    sizes = t.dimension_sizes()
    bound = max(days, 0) * 24 * sizes["providers"] * sizes["target_groups"]
    return bounded_broadcast(peers, known_rows=bound)


def group_labels(t: Tables) -> DataFrame:
    """Labelled target groups, broadcast if there are few enough."""
    return bounded_broadcast(grid.target_group_labels(t.target_groups), known_rows=t.dimension_sizes()["target_groups"])


def open_facts(spark: SparkSession, t: Tables, start: str, end: str) -> DataFrame:
    """Current counts of open grid cells in [start, end] with group attributes (grid not generated)."""
    cal = poi_calendar(spark, t, start, end, hours_bound=t.dimension_sizes()["open_hours"],
                       spread=False)
    return grid.keep_open_cells(current_counts_in(t, start, end), cal, group_labels(t),
                                poi_days_bound(t, start, end))


def open_cells(spark: SparkSession, t: Tables, start: str, end: str, hours_bound: int | None = None) -> DataFrame:
    return _cells(spark, t, start, end, open_only=True, hours_bound=hours_bound)


def all_cells(spark: SparkSession, t: Tables, start: str, end: str, hours_bound: int | None = None) -> DataFrame:
    return _cells(spark, t, start, end, open_only=False, hours_bound=hours_bound)


def current_counts_in(t: Tables, start: str, end: str) -> DataFrame:
    return traffic.current_counts(_in_range(t.trackings, start, end))


# --- dimension views -------------------------------------------------------

def expanded_opening_hours(spark: SparkSession, root: str) -> DataFrame:
    return grid.expanded_opening_hours(Tables(spark, root).opening_hours)


def distinct_special_dates(spark: SparkSession, root: str) -> DataFrame:
    return grid.distinct_special_dates(Tables(spark, root).special_opening_hours)


def target_group_labels(spark: SparkSession, root: str) -> DataFrame:
    return grid.target_group_labels(Tables(spark, root).target_groups)


def live_poi_days(spark: SparkSession, root: str, start: str = START, end: str = END,
                  provider_id: int = grid.MAIN_PROVIDER) -> DataFrame:
    t = Tables(spark, root)
    return grid.live_poi_days(t.pois, t.sites, t.poi_mapping, start, end, provider_id)


def dense_cell_grid(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    return all_cells(spark, Tables(spark, root), start, end)


def calendar_keys(spark: SparkSession, root: str) -> DataFrame:
    dates = Tables(spark, root).trackings.select("calendar_dt").distinct()
    return dates.select("calendar_dt", *calendar_key_columns("calendar_dt"))


def model_covered_pois(spark: SparkSession, root: str) -> DataFrame:
    return fc.model_covered_pois(Tables(spark, root).predictions)


# --- facts -----------------------------------------------------------------

def current_trackings(spark: SparkSession, root: str, out: str | None = None,
                      later_from: str = "2025-12-01") -> DataFrame:
    """Keep the current fact table: apply the deliveries loaded before ``later_from``, then upsert the later ones."""
    deliveries = Tables(spark, root).trackings
    out = out or work_path(spark, "current_trackings")
    later = F.coalesce(F.col("loaded_at") >= F.lit(later_from).cast("timestamp"), F.lit(False))
    apply_batch(deliveries.where(~later), out, f"before {later_from}")
    apply_batch(deliveries.where(later), out, f"from {later_from}")
    return read_current(spark, out)


def trackings_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every delivery; write failures to a quarantine table and only valid deliveries to the current table.

    A delivery that fails any check waits in quarantine; ``apply_batch`` adds it once it is released.

    The two writes each scan the deliveries once; re-scanning is cheaper
    than writing and re-reading a checkpointed copy of the whole fact table.
    """
    t = Tables(spark, root)
    out = out or work_path(spark, "trackings_validation")
    checked = traffic.validate_deliveries(t.trackings, t.pois, t.target_groups)
    traffic.failed_deliveries(checked).write.mode("overwrite").parquet(f"{out}/quarantine")
    apply_batch(traffic.accepted_deliveries(checked), f"{out}/current", "valid deliveries")
    return spark.read.parquet(f"{out}/quarantine")


def trackings_in_open_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    hours = bounded_broadcast(grid.expanded_opening_hours(t.opening_hours).select(
        "poi_id", "provider_id", F.col("dayofweek").alias("_weekday"), F.col("open_hour").alias("hour_local")
    ), known_rows=t.dimension_sizes()["open_hours"])
    return (
        traffic.current_counts(t.trackings)
        .withColumn("_weekday", F.weekday("calendar_dt"))
        .join(hours, ["poi_id", "provider_id", "_weekday", "hour_local"], "left_semi")
        .select(*CELL_KEY, "num_tracking")
    )


def daily_reporting_pois_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_reporting_pois_approx(Tables(spark, root).trackings)


# --- forecasts -------------------------------------------------------------

def peer_average(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL,
                 start: str = START, end: str = END) -> DataFrame:
    t = Tables(spark, root)
    return fc.peer_average(t.predictions, t.opening_hours, model_name, start, end,
                           hours_bound=t.dimension_sizes()["open_hours"])


def filled_forecast(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL,
                    start: str = START, end: str = END) -> DataFrame:
    t = Tables(spark, root)
    bound = t.dimension_sizes()["open_hours"]
    cells = all_cells(spark, t, start, end, hours_bound=bound)
    predictions = fc.joinable(t.predictions)
    filled = fc.fill_forecast(
        cells,
        fc.model_cells(predictions, model_name, start, end),
        peers_bounded(t, fc.peer_average(predictions, t.opening_hours, model_name, start, end,
                                         hours_bound=bound), start, end),
    )
    return filled.select(*CELL_KEY, F.lit(model_name).alias("model_name"), "is_open", "prediction_type",
                         "prediction")


# --- reports ---------------------------------------------------------------

def hourly_actuals(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    t = Tables(spark, root)
    return reports.hourly_actuals(open_cells(spark, t, start, end), current_counts_in(t, start, end))


def weekly_actuals(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """Weekly sums over open cells, computed at POI-day grain (the grid is not generated)."""
    t = Tables(spark, root)
    bound = t.dimension_sizes()["open_hours"]
    cal = poi_calendar(spark, t, start, end, hours_bound=bound, spread=False)
    n_groups = t.dimension_sizes()["target_groups"]
    cells = grid.open_cell_counts(cal, [year_week("calendar_dt").alias("year_week")], n_groups)
    facts = grid.keep_open_cells(current_counts_in(t, start, end), cal, group_labels(t),
                                 poi_days_bound(t, start, end))
    return reports.weekly_actuals_from(cells, facts)


def comparison_cells(spark: SparkSession, t: Tables, start: str, end: str, baseline: str,
                     evaluated: str) -> DataFrame:
    """Open cells the evaluated model predicted: its forecast cells are tested against the
    open POI-days (the grid is not generated), then the other measures join on the cell key.

    The baseline's forecasts and its peer averages come from one scan and shuffle."""
    bound = t.dimension_sizes()["open_hours"]
    cal = poi_calendar(spark, t, start, end, hours_bound=bound, spread=False)
    ev = fc.model_cells(t.predictions, evaluated, start, end).where(F.col("forecast_exact").isNotNull())
    cells = grid.keep_open_cells(ev, cal, group_labels(t), poi_days_bound(t, start, end))
    predictions = fc.joinable(t.predictions)
    return reports.model_comparison_cells(
        cells,
        current_counts_in(t, start, end),
        cells,
        fc.model_cells(predictions, baseline, start, end),
        peers_bounded(t, fc.peer_average(predictions, t.opening_hours, baseline, start, end, hours_bound=bound), start, end),
    )


def hourly_model_comparison(spark: SparkSession, root: str, start: str = START, end: str = END,
                            baseline: str = BASELINE_MODEL, evaluated: str = EVALUATED_MODEL) -> DataFrame:
    cells = comparison_cells(spark, Tables(spark, root), start, end, baseline, evaluated)
    return cells.select(*reports.COMPARISON_COLUMNS)


def weekly_model_comparison(spark: SparkSession, root: str, start: str = START, end: str = END,
                            baseline: str = BASELINE_MODEL, evaluated: str = EVALUATED_MODEL) -> DataFrame:
    cells = comparison_cells(spark, Tables(spark, root), start, end, baseline, evaluated)
    return reports.weekly_model_comparison(cells)


def weekly_report_preview(spark: SparkSession, root: str, n: int = 5, **params) -> DataFrame:
    """The first ``n`` weeks of the weekly comparison (a top-n by week key)."""
    return weekly_model_comparison(spark, root, **params).orderBy("year_week").limit(n)


def seasonality_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.seasonality_comparison(weekly_model_comparison(spark, root))


def forecast_distribution(spark: SparkSession, root: str, start: str = START, end: str = END,
                          baseline: str = BASELINE_MODEL, evaluated: str = EVALUATED_MODEL) -> DataFrame:
    cells = comparison_cells(spark, Tables(spark, root), start, end, baseline, evaluated)
    return reports.forecast_distribution(cells)


def poi_model_error(spark: SparkSession, root: str, start: str = START, end: str = END,
                    baseline: str = BASELINE_MODEL, evaluated: str = EVALUATED_MODEL) -> DataFrame:
    """How far both models miss the actual counts of each POI."""
    return reports.poi_model_error(comparison_cells(spark, Tables(spark, root), start, end, baseline, evaluated))


def _shift_facts(spark: SparkSession, root: str, start: str = SHIFT_START, end: str = SHIFT_END,
                 model_name: str = SHIFT_MODEL, live_by: str = LIVE_BY) -> DataFrame:
    t = Tables(spark, root)
    return reports.shift_monitor_facts(
        traffic.current_counts(_in_range(t.trackings, start, end)), t.poi_mapping, t.predictions,
        t.target_groups, t.opening_hours, start, end, model_name, live_by,
    )


def daily_shift_monitor(spark: SparkSession, root: str, **params) -> DataFrame:
    """Daily visitors around a data shift (``start``, ``end``, ``model_name``, ``live_by``)."""
    return reports.daily_shift_monitor(_shift_facts(spark, root, **params))


def weekly_shift_monitor(spark: SparkSession, root: str, **params) -> DataFrame:
    """The shift monitor per ISO week, with the parameters of ``daily_shift_monitor``."""
    return reports.weekly_shift_monitor(_shift_facts(spark, root, **params))


def shift_timeline(spark: SparkSession, root: str, shift_date: str = SHIFT_DATE, **params) -> DataFrame:
    return reports.shift_timeline(daily_shift_monitor(spark, root, **params), shift_date)


def _shares(spark: SparkSession, t: Tables, key: str, exclude: Sequence[str], start: str, end: str) -> DataFrame:
    """Shares per key over the open cells of [start, end], at POI-day grain.

    Every open POI-hour carries all target groups, so when the window has any
    open cell every group key is present (with 0 if it has no count).
    """
    cal = poi_calendar(spark, t, start, end, hours_bound=t.dimension_sizes()["open_hours"], spread=False)
    has_cells = grid.open_poi_days(cal).limit(1).count() > 0
    facts = grid.keep_open_cells(current_counts_in(t, start, end), cal, group_labels(t),
                                 poi_days_bound(t, start, end))
    keys = group_labels(t).select(key).distinct().where(F.lit(has_cells))
    return reports.distribution_over(keys, facts, key, exclude)


def gender_age_distribution(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    return _shares(spark, Tables(spark, root), "gender_age", ("unknown_00",), start, end)


def gender_distribution(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    return _shares(spark, Tables(spark, root), "desc_gender", (), start, end)


def _shift(spark: SparkSession, root: str, key: str, exclude: Sequence[str],
           pre: tuple[str, str], post: tuple[str, str]) -> DataFrame:
    """Shares before and after a shift from one pass over the facts of both windows.

    Every open POI-hour carries all target groups, so a key is present in a
    window exactly when the window has an open cell; keys present in both
    windows come from the group dimension, and the two windows' sums are
    conditional sums of one aggregation.
    """
    t = Tables(spark, root)
    lo, hi = min(pre[0], post[0]), max(pre[1], post[1])
    cal = poi_calendar(spark, t, lo, hi, hours_bound=t.dimension_sizes()["open_hours"], spread=False)
    days = grid.open_poi_days(cal)

    def inside(w: tuple[str, str]):
        return F.col("calendar_dt").between(F.lit(w[0]).cast("date"), F.lit(w[1]).cast("date"))

    present = days.agg(F.max(inside(pre).cast("int")).alias("a"), F.max(inside(post).cast("int")).alias("b")).first()
    both = bool(present and present["a"] and present["b"])
    facts = grid.keep_open_cells(current_counts_in(t, lo, hi), cal, group_labels(t), poi_days_bound(t, lo, hi))
    keys = group_labels(t).select(key).distinct().where(F.lit(both))
    return reports.distribution_shift_over(keys, facts, key, inside(pre), inside(post), exclude)


def gender_age_shift(spark: SparkSession, root: str, pre: tuple[str, str] = PRE_WINDOW,
                     post: tuple[str, str] = POST_WINDOW) -> DataFrame:
    return _shift(spark, root, "gender_age", ("unknown_00",), pre, post)


def gender_shift(spark: SparkSession, root: str, pre: tuple[str, str] = PRE_WINDOW,
                 post: tuple[str, str] = POST_WINDOW) -> DataFrame:
    return _shift(spark, root, "desc_gender", (), pre, post)


def validation_window_cells(spark: SparkSession, root: str,
                            windows: Sequence[tuple[str, str]] = tuple(VALIDATION_WINDOWS)) -> DataFrame:
    valid = [(a, b) for a, b in windows if a <= b]
    lo = min((a for a, _ in valid), default=START)
    hi = max((b for _, b in valid), default=START)
    return reports.in_windows(hourly_actuals(spark, root, lo, hi), valid)


# --- extracts and snapshots --------------------------------------------------

EXTRACT_START = "2025-04-01"
EXTRACT_END = "2025-04-16"


def hourly_extract_chunks(spark: SparkSession, root: str, start: str = EXTRACT_START, end: str = EXTRACT_END,
                          days: int = 2, out: str | None = None) -> DataFrame:
    """Write the extract with one folder per chunk and read the union back."""
    from ..sources.extracts import read_chunks, write_chunks

    extract = reports.chunked_extract(hourly_actuals(spark, root, start, end), start, end, days)
    out = out or work_path(spark, "hourly_extract_chunks")
    write_chunks(extract, out)
    return read_chunks(spark, out).select(*reports.EXTRACT_COLUMNS)


def chunk_capped_extract(spark: SparkSession, root: str, n: int = 1000, start: str = EXTRACT_START,
                         end: str = EXTRACT_END, days: int = 2) -> DataFrame:
    extract = reports.chunked_extract(hourly_actuals(spark, root, start, end), start, end, days)
    return reports.cap_per_chunk(extract, n)


def snapshot_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save hourly actuals as a headed CSV snapshot and reload it under their schema."""
    from ..sources.snapshot import read_snapshot, write_snapshot

    hourly = hourly_actuals(spark, root)
    out = out or work_path(spark, "snapshot")
    write_snapshot(hourly, out)
    return read_snapshot(spark, out, hourly.schema)
