"""The current tracking counts as a Parquet table that grows by batches of deliveries.

A batch is reduced to one row per cell and written to a partition named after
it, by date; writing it again replaces it.  Streams append to a table of the
same columns through Spark's own file sink.  Readers take the latest delivery
of each cell, so batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.traffic import current_trackings, merge_cells

CELLS_SCHEMA = (
    "hour_local int, poi_id bigint, provider_id bigint, target_group_id bigint, num_tracking bigint, "
    "loaded_at timestamp, deliveries bigint, calendar_dt date"
)


def apply_batch(deliveries: DataFrame, path: str, batch: str) -> None:
    """Upsert deliveries into the table at ``path``; the same ``batch`` with the same deliveries changes nothing."""
    current_trackings(deliveries).withColumn("batch", F.lit(batch)).hint("rebalance", "calendar_dt").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch", "calendar_dt").parquet(path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """One row per cell: its current count, that delivery's load time and the number of deliveries."""
    return merge_cells(spark.read.schema(CELLS_SCHEMA).parquet(path))
