"""Choosing a forecast model per POI by its error on recent counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import CELL_KEY, POI_KEY
from .forecast import PEER_KEY
from .joins import bounded_broadcast

MODEL_CELL = ["model_name", *CELL_KEY]
MODEL_PEERS = ["model_name", *PEER_KEY]


def filled_by_model(cells: DataFrame, forecasts: DataFrame, peers: DataFrame) -> DataFrame:
    """``cells`` (open cells, each with a ``model_name``) with that model's ``prediction``: its own, else its peer average, else 0."""
    prediction = F.coalesce(F.col("forecast_exact").cast("double"), "avg_prediction", F.lit(0.0))
    return (
        cells.join(forecasts, MODEL_CELL, "left").join(peers, MODEL_PEERS, "left")
        .withColumn("prediction", prediction).drop("forecast_exact", "avg_prediction")
    )


def model_errors(filled: DataFrame) -> DataFrame:
    """Per POI and model, the mean absolute error of ``prediction`` against ``num_tracking``: ``cells``, ``error``."""
    miss = F.abs(F.col("num_tracking") - F.col("prediction"))
    return filled.groupBy(*POI_KEY, "model_name").agg(F.count(F.lit(1)).alias("cells"), F.avg(miss).alias("error"))


def choose_models(errors: DataFrame, models: DataFrame, pois: DataFrame) -> DataFrame:
    """One row per POI of ``pois``: the ``model_name`` of its smallest error, and that ``error``.

    Errors are compared at 6 decimals, and ties go to the first name.  A POI
    without errors of its own takes the model with the smallest error over
    the cells of all POIs together (its ``error`` is NULL), and the first of
    ``models`` if there are no errors at all.
    """
    best = F.min(F.struct(F.round("error", 6).alias("rounded"), "model_name", "error")).alias("best")
    own = errors.groupBy(*POI_KEY).agg(best)
    overall = errors.groupBy("model_name").agg((F.sum(F.col("error") * F.col("cells")) / F.sum("cells")).alias("error"))
    default = F.coalesce(overall.agg(best).select("best.model_name").scalar(), models.agg(F.min("model_name")).scalar())
    return pois.join(bounded_broadcast(own), POI_KEY, "left").select(
        *POI_KEY, F.coalesce("best.model_name", default).alias("model_name"), F.col("best.error").alias("error")
    )
