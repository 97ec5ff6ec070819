"""Feature preparation by specification: which columns are numbers, which may be missing, which are categories.

Statistics come from training rows only and are frozen.  Columns that the
specification doesn't name pass through unchanged, so one transform serves any
table.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .census import scale
from .joins import bounded_broadcast
from .ranking import rank_within


@dataclass(frozen=True)
class FeatureSpec:
    """The roles of a table's columns; ``categories`` maps each category to the column that gets its id."""

    numeric: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    categories: dict[str, str] = field(default_factory=dict)


class FeatureTransform:
    """The ranges of numbers and the ids of category values, as found in training rows."""

    def __init__(self, spec: FeatureSpec, ranges: dict[str, list[float | None]], vocabulary: DataFrame):
        self.spec, self.ranges, self.vocabulary = spec, ranges, vocabulary
        self.sizes = {row.feature: row.n for row in vocabulary.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}

    @classmethod
    def fit(cls, train: DataFrame, spec: FeatureSpec) -> FeatureTransform:
        """One pass for all ranges, and one for all categories: ids count from 0 by falling frequency, then falling text."""
        numbers = [*spec.numeric, *spec.optional]
        filled = [F.coalesce(F.col(c), F.lit(0)) if c in spec.optional else F.col(c) for c in numbers]
        found = train.agg(F.count(F.lit(1)), *[f(c).cast("double") for c in filled for f in (F.min, F.max)]).first()
        ranges = {c: list(found[1 + 2 * k:3 + 2 * k]) for k, c in enumerate(numbers)}
        values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in spec.categories]
        pairs = train.select(F.explode(F.array(*values) if values else F.expr("array(struct('' feature, string(null) value))")).alias("_v"))
        counts = pairs.select("_v.*").where("value is not null").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        return cls(spec, ranges, rank_within(counts, "feature", [F.desc("n"), F.desc("value")], "id").select("feature", "value", "id"))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Numbers scaled to the training range (not clipped) as floats; ids of categories beside their columns.

        Missing optional numbers count as 0.  A value that no training row has,
        or a missing one, gets the number of known values as its id.
        """
        scaled = {
            c: scale(F.coalesce(F.col(c), F.lit(0)) if c in self.spec.optional else F.col(c), *own).cast("float")
            for c, own in self.ranges.items()
        }
        out = rows.withColumns(scaled)
        for column, index in self.spec.categories.items():
            own, size = self.vocabulary.where(F.col("feature") == column), self.sizes.get(column, 0)
            ids = bounded_broadcast(own.select(F.col("value").alias("_value"), F.col("id").alias("_id")), known_rows=size)
            joined = out.join(ids, F.col(column).cast("string") == F.col("_value"), "left").drop("_value")
            out = joined.withColumn(index, F.coalesce("_id", F.lit(size).cast("bigint"))).drop("_id")
        return out

    def save(self, path: str) -> None:
        """Write the specification with its ranges, and the ids, below ``path``."""
        state = json.dumps({"spec": asdict(self.spec), "ranges": self.ranges})
        self.vocabulary.sparkSession.createDataFrame([(state,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/spec")
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTransform:
        """A saved transform; nothing is fitted again."""
        state = json.loads(spark.read.text(f"{path}/spec").first()[0])
        spec = state["spec"]
        return cls(
            FeatureSpec(tuple(spec["numeric"]), tuple(spec["optional"]), spec["categories"]), state["ranges"],
            spark.read.parquet(f"{path}/vocabulary"),
        )
