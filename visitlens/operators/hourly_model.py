"""One model of hourly visitors for all POIs and target groups.

The level of a POI and group is its mean count, drawn towards what similar
ones have where there are few counts.  Boosted trees learn how far counts lie
above or below that level by hour, weekday, month and level.  Counts with equal
features are averaged first, so the trees see at most one row per POI, group,
hour, weekday and month, however long the history is.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import weekday0
from ..sources.tables import POI_KEY
from .joins import bounded_broadcast

FEATURES = ["hour_local", "weekday", "month", "log_level"]
#: Counts that weigh as much as the fallback in a level.
PRIOR_COUNTS = 5.0


class HourlyModel:
    """Levels of POIs and groups, and the trees that turn a level into an hour's expected count.

    ``pairs`` is the number of rows of ``levels``; the other two tables have no more.
    """

    def __init__(self, levels: DataFrame, poi_factors: DataFrame, group_means: DataFrame, pairs: int, overall: float,
                 trees: GBTRegressionModel | None):
        self.levels, self.poi_factors, self.group_means, self.pairs = levels, poi_factors, group_means, pairs
        self.overall, self.trees = overall, trees

    def predict(self, cells: DataFrame) -> DataFrame:
        """``cells`` with ``prediction``, 0 or more; it is 0 everywhere if nothing was learned."""
        if self.trees is None:
            return cells.withColumn("prediction", F.lit(0.0))
        scored = self.trees.transform(_assembled(_with_keys(self._with_level(cells))))
        return scored.select(*cells.columns, (F.greatest("_ratio", F.lit(0.0)) * F.col("level")).alias("prediction"))

    def _with_level(self, cells: DataFrame) -> DataFrame:
        """The learned level; else the group's mean times the POI's factor, as far as either is known."""
        joined = (
            cells.join(bounded_broadcast(self.levels, known_rows=self.pairs), [*POI_KEY, "target_group_id"], "left")
            .join(bounded_broadcast(self.poi_factors, known_rows=self.pairs), POI_KEY, "left")
            .join(bounded_broadcast(self.group_means, known_rows=self.pairs), "target_group_id", "left")
        )
        fallback = F.coalesce("group_mean", F.lit(self.overall)) * F.coalesce("poi_factor", F.lit(1.0))
        return joined.withColumn("level", F.coalesce("level", fallback)).drop("poi_factor", "group_mean")


def _with_keys(cells: DataFrame) -> DataFrame:
    return cells.withColumns({"weekday": weekday0("calendar_dt"), "month": F.month("calendar_dt")})


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rows.withColumn("log_level", F.log1p("level")))


def fit_hourly_model(history: DataFrame, trees: int = 20, depth: int = 5) -> HourlyModel:
    """Learn from ``history``, which has the cell key and a non-NULL ``num_tracking`` per row."""
    keys = [*POI_KEY, "target_group_id"]
    profiles = _with_keys(history).groupBy(*keys, "hour_local", "weekday", "month").agg(
        F.avg("num_tracking").alias("mean"), F.count(F.lit(1)).alias("n")
    ).checkpoint()
    total = F.sum(F.col("mean") * F.col("n"))
    per_cell = profiles.groupBy(*keys).agg(total.alias("total"), F.sum("n").alias("n")).checkpoint()
    pairs, overall = per_cell.agg(F.count(F.lit(1)), F.try_divide(F.sum("total"), F.sum("n"))).first()
    group_means = per_cell.groupBy("target_group_id").agg((F.sum("total") / F.sum("n")).alias("group_mean"))
    expected = per_cell.join(bounded_broadcast(group_means, known_rows=pairs), "target_group_id")
    poi_factors = expected.groupBy(*POI_KEY).agg(
        F.coalesce(F.try_divide(F.sum("total"), F.sum(F.col("n") * F.col("group_mean"))), F.lit(1.0)).alias("poi_factor")
    )
    prior = F.col("group_mean") * F.col("poi_factor")
    levels = expected.join(bounded_broadcast(poi_factors, known_rows=pairs), POI_KEY).select(
        *keys, ((F.col("total") + PRIOR_COUNTS * prior) / (F.col("n") + PRIOR_COUNTS)).alias("level")
    )
    if not overall:
        return HourlyModel(levels, poi_factors, group_means, pairs, 0.0, None)
    rows = profiles.join(bounded_broadcast(levels, known_rows=pairs), keys).where("level > 0").select(
        "hour_local", "weekday", "month", "level", (F.col("mean") / F.col("level")).alias("ratio"), (F.col("n") * F.col("level")).alias("weight")
    )
    learner = GBTRegressor(
        featuresCol="_features", labelCol="ratio", weightCol="weight", predictionCol="_ratio", maxIter=trees, maxDepth=depth,
        stepSize=0.3, seed=11,
    )
    return HourlyModel(levels, poi_factors, group_means, pairs, overall, learner.fit(_assembled(rows)))
