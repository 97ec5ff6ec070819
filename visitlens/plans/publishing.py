"""Publishing forecasts: the best model of each POI supplies the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast, grid, selection
from ..operators.joins import bounded_broadcast
from ..session import work_path
from ..sources.tables import CELL_KEY, POI_KEY, SCHEMAS, Tables
from .traffic import open_cells, open_facts

VALIDATION = ("2025-04-14", "2025-06-30")
PUBLICATION = ("2025-07-01", "2025-12-31")


def publish_forecast(spark: SparkSession, root: str, validation: tuple[str, str] = VALIDATION,
                     publication: tuple[str, str] = PUBLICATION, out: str | None = None) -> DataFrame:
    """Write the hourly forecast of every open cell of ``publication``, each POI's from its own best model.

    The best model is the one whose filled forecast missed the POI's counts
    of ``validation`` least; later counts have no influence.  ``out`` gets
    two tables: ``models`` (each POI's model and its error) and ``forecast``,
    laid out like the predictions table and returned.
    """
    t = Tables(spark, root)
    hours_bound = t.dimension_sizes()["open_hours"]
    out = out or work_path(spark, "published_forecast")

    def forecasts(window: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
        inside = F.col("calendar_dt").between(*[F.lit(day).cast("date") for day in window])
        own = forecast.mean_forecasts(forecast.joinable(t.predictions).where(inside), selection.MODEL_CELL)
        return own, forecast.peer_means(own, t.opening_hours, selection.MODEL_PEERS, hours_bound)

    models = t.predictions.select("model_name").distinct()
    names = models.agg(F.collect_set("model_name")).scalar()
    counted = open_facts(spark, t, *validation).where("num_tracking is not null").select(*CELL_KEY, "num_tracking")
    judged = selection.filled_by_model(counted.withColumn("model_name", F.explode(names)), *forecasts(validation))
    pois = grid.live_pois(t.pois, t.sites, t.poi_mapping).select(*POI_KEY)
    selection.choose_models(selection.model_errors(judged), models, pois).write.mode("overwrite").parquet(f"{out}/models")

    chosen = bounded_broadcast(spark.read.parquet(f"{out}/models").select(*POI_KEY, "model_name"))
    cells = open_cells(spark, t, *publication).select(*CELL_KEY).join(chosen, POI_KEY)
    published = selection.filled_by_model(cells, *forecasts(publication)).select("model_name", *CELL_KEY, "prediction")
    published.write.mode("overwrite").parquet(f"{out}/forecast")
    return spark.read.schema(SCHEMAS["predictions"]).parquet(f"{out}/forecast")
