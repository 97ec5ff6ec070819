"""Row numbers within groups from a global sort, with no group held by one task.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside one task;
a very large group (a hot feature, a long tail of ties, a big chunk) then
decides the job's memory and time.  Here the rows are range-partitioned and
sorted globally and checkpointed, so each row keeps its partition and
position; a small table of rows per (partition, group) gives every
partition's offset within each group, and a row's number is that offset plus
its position in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import bounded_broadcast


def rank_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name``: the 0-based row number within ``group`` in ``order``, and ``group_size``.

    ``order`` must make rows unique within a group for a deterministic
    numbering.
    """
    sorted_rows = df.orderBy(F.col(group), *order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")
    ).checkpoint(eager=True)
    per_part = sorted_rows.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    running = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", group, "_first",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias("group_size"),
    )
    return (
        sorted_rows.join(bounded_broadcast(offsets), ["_part", group])
        .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint"))
        .drop("_part", "_pos", "_first", "_offset")
    )
