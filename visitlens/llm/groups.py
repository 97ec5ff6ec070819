"""Comparing all rows within groups of any size, in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import partitions


def in_block_pairs(rows: DataFrame, group: str, row_id: str, block_rows: int) -> DataFrame:
    """Deal each group into blocks; any two of its rows share exactly one value of ``(group, _i, _j)``.

    ``_own`` is a row's block, and equals ``_i`` or ``_j``.  A group of up to
    ``block_rows`` rows is one block.
    """
    large = rows.groupBy(group).count().where(F.col("count") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1))
    dealt = rows.join(large, group, "left").withColumn("_own", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
    dealt = (
        dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumn("_i", F.least("_own", "_other")).withColumn("_j", F.greatest("_own", "_other")).drop("count", "_other")
    )
    # Few bytes can mean much work here, so the number of tasks doesn't follow the bytes.
    return dealt.repartition(partitions(rows.sparkSession), group, "_i", "_j")


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the lowest row number that each row can reach."""
    labels = np.arange(len(linked))
    while True:
        new = np.minimum(labels, np.where(linked, labels, len(linked)).min(axis=1, initial=len(linked)))
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
