"""Model forecasts per cell, the peer-average fallback and the filled forecast.

A model's forecast of a cell is the mean of its distinct non-NULL
predictions for that cell.  Prediction rows are hash-partitioned once on the
cell key; de-duplication and the mean then run inside that partitioning, so
the forecast costs one shuffle (``avg(DISTINCT ...)`` would plan two) and
comes out partitioned on exactly the key the reports join on.  The mean is
taken in decimal arithmetic so that the peer average, which is rounded to a
whole number, sees the exact mean rather than a binary approximation of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import weekday0
from ..sources.tables import CELL_KEY, POI_KEY
from .grid import expanded_opening_hours
from .joins import bounded_broadcast

PEER_KEY = ["calendar_dt", "hour_local", "provider_id", "target_group_id"]
# Decimal type for exact means of forecasts given to a few decimal places.
EXACT = "decimal(28,10)"
# Prediction rows per task when the cells of each POI are counted.
COVERED_ROWS = 2_000_000


def model_cells(predictions: DataFrame, model_name: str, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """One row per cell the model predicted, with ``forecast_exact`` (decimal, NULL if none).

    The model is a filter, not a grouping key, so the output is partitioned
    by the cell key alone.
    """
    rows = predictions.where(F.col("model_name") == F.lit(model_name))
    if start is not None:
        rows = rows.where(F.col("calendar_dt") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("calendar_dt") <= F.lit(end).cast("date"))
    return mean_forecasts(rows, CELL_KEY)


def joinable(predictions: DataFrame) -> DataFrame:
    """The predictions that can join a cell: those without a NULL in their keys.

    A join implies this filter for its own side only.  Spark shares a scan and
    shuffle between equal plans, so a report that needs forecasts and their
    peer averages states it for both.
    """
    return predictions.where(" and ".join(f"{key} is not null" for key in ("model_name", *CELL_KEY)))


def mean_forecasts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The mean of the distinct predictions per ``keys``, as ``forecast_exact``."""
    # A set per cell drops repeated rows before the shuffle, so a cell predicted very often stays small.
    values = rows.groupBy(*keys).agg(F.collect_set(F.col("prediction").cast(EXACT)).alias("_p"))
    total = F.aggregate("_p", F.lit(0).cast(EXACT), lambda total, p: (total + p).cast(EXACT))
    return values.select(*keys, F.try_divide(total, F.size("_p")).cast(EXACT).alias("forecast_exact"))


def peer_average(predictions: DataFrame, opening_hours: DataFrame, model_name: str,
                 start: str | None = None, end: str | None = None, hours_bound: int | None = None) -> DataFrame:
    """Rounded mean forecast over a provider's POIs per date, hour and group.

    Only cells inside regular opening hours count (special dates, inactive
    and not-yet-live POIs count too).  The opening-hours semi join runs
    against the de-duplicated (POI, weekday, hour) dimension.
    """
    cells = model_cells(predictions, model_name, start, end)
    return peer_means(cells, opening_hours, PEER_KEY, hours_bound).select(
        F.lit(model_name).alias("model_name"), *PEER_KEY, "avg_prediction"
    )


def peer_means(cells: DataFrame, opening_hours: DataFrame, keys: list[str], hours_bound: int | None = None) -> DataFrame:
    """The rounded mean of ``forecast_exact`` per ``keys`` over the cells in regular opening hours.

    Cells outside them are marked, not filtered: a filter would move below the
    aggregation of ``cells``, and a report that also needs the cells
    themselves could then not share their scan and shuffle.
    """
    hours = bounded_broadcast(expanded_opening_hours(opening_hours).select(
        *POI_KEY, F.col("dayofweek").alias("_weekday"), F.col("open_hour").alias("hour_local"), F.lit(True).alias("_regular")
    ), known_rows=hours_bound)
    marked = cells.withColumn("_weekday", weekday0("calendar_dt")).join(hours, [*POI_KEY, "_weekday", "hour_local"], "left")
    mean = F.avg(F.when(F.col("_regular"), F.col("forecast_exact")))
    return (
        marked.groupBy(*keys).agg(F.round(mean, 0).cast("double").alias("avg_prediction"), F.count("_regular").alias("_cells"))
        .where("_cells > 0").drop("_cells")
    )


def fill_forecast(cells: DataFrame, model_forecast: DataFrame, peers: DataFrame,
                  suffix: str = "") -> DataFrame:
    """Give every cell of ``cells`` (which carries ``is_open``) one forecast.

    Open cell: the model's forecast, else the peer average, else 0.  Closed
    cell: the forecast, else 0.  ``prediction_type`` is 'prediction' when the
    model's own forecast exists, 'average' otherwise.
    """
    f = model_forecast.select(*CELL_KEY, F.col("forecast_exact").alias("_fc"))
    p = peers.select(*PEER_KEY, F.col("avg_prediction").alias("_peer"))
    fc = F.col("_fc").cast("double")
    filled = (
        F.when(F.col("_fc").isNotNull(), fc)
        .when(F.col("is_open") == 1, F.coalesce(F.col("_peer"), F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )
    kind = F.when(F.col("_fc").isNotNull(), F.lit("prediction")).otherwise(F.lit("average"))
    return (
        cells.join(f, CELL_KEY, "left")
        .join(p, PEER_KEY, "left")
        .withColumn(f"prediction_type{suffix}", kind)
        .withColumn(f"prediction{suffix}", filled)
        .drop("_fc", "_peer")
    )


def model_covered_pois(predictions: DataFrame) -> DataFrame:
    """The POIs each model covers, with first and last date and distinct cells.

    All rows of a POI-day meet in one task, which keeps one set of hours per
    target group, as bits of a number.  The number of tasks follows the rows,
    so that the sets of one task stay small however large a file is.
    """
    spark = predictions.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, predictions.count() // COVERED_ROWS + 1)
    poi_day = ["model_name", *POI_KEY, "calendar_dt"]
    hours = (
        predictions.select(*poi_day, "target_group_id", "hour_local").repartition(tasks, *poi_day)
        # Bit k of block b stands for hour 64 * b + k, so any whole number counts as an hour.
        .groupBy(*poi_day, "target_group_id", F.shiftright("hour_local", 6).alias("_block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, hour_local)")).alias("_hours"))
    )
    known = F.col("calendar_dt").isNotNull() & F.col("target_group_id").isNotNull()
    return hours.groupBy("model_name", *POI_KEY).agg(
        F.min("calendar_dt").alias("first_dt"),
        F.max("calendar_dt").alias("last_dt"),
        F.coalesce(F.sum(F.when(known, F.bit_count("_hours"))), F.lit(0)).cast("bigint").alias("cells"),
    )
