"""Tracking deliveries: the current count per cell, validation and quarantine.

A cell is ``(calendar_dt, hour_local, poi_id, provider_id, target_group_id)``.
The same cell can be delivered many times.  The current count of a cell is
the one of its latest delivery (by ``loaded_at``); on a tie the larger count
wins and a NULL count ranks lowest.

The merge is a max over a struct, so Spark computes it with a partial
aggregate before the shuffle: a venue delivered thousands of times per cell
sends one row per cell and map task, however hot it is.  The same max makes
the merge associative, commutative and idempotent, so deliveries can be
merged in any batches and any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import CELL_KEY
from .joins import bounded_broadcast

# Winner order of a delivery: latest load time, then a present count, then the larger count.
def delivery_rank(loaded_at: str = "loaded_at", count: str = "num_tracking") -> Column:
    return F.struct(
        F.col(loaded_at).alias("loaded_at"),
        F.col(count).isNotNull().alias("has_count"),
        F.col(count).alias("num_tracking"),
    )


def current_trackings(trackings: DataFrame, with_deliveries: bool = True) -> DataFrame:
    """One row per cell with its current count, load time and number of deliveries."""
    aggs = [F.max(delivery_rank()).alias("_w")]
    if with_deliveries:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    out = trackings.groupBy(*CELL_KEY).agg(*aggs)
    cols = [*CELL_KEY, F.col("_w.num_tracking").alias("num_tracking"), F.col("_w.loaded_at").alias("loaded_at")]
    if with_deliveries:
        cols.append(F.col("deliveries"))
    return out.select(*cols)


def current_counts(trackings: DataFrame) -> DataFrame:
    """The cell key and its current ``num_tracking`` only (what the reports join)."""
    return (
        trackings.select(*CELL_KEY, "loaded_at", "num_tracking")
        .groupBy(*CELL_KEY)
        .agg(F.max(delivery_rank()).alias("_w"))
        .select(*CELL_KEY, F.col("_w.num_tracking").alias("num_tracking"))
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """One row per cell from rows of several ``current_trackings`` results, in whichever order they arrived."""
    return (
        cells.groupBy(*CELL_KEY)
        .agg(F.max(delivery_rank()).alias("_w"), F.sum("deliveries").alias("deliveries"))
        .select(*CELL_KEY, "_w.num_tracking", "_w.loaded_at", "deliveries")
    )


# Reasons a delivery is set aside, in the order they are checked.
REASONS = ["unknown_poi", "unknown_group", "bad_hour", "null_count", "late"]


def late_deadline(d: str = "calendar_dt", hour: str = "hour_local", grace_hours: int = 24) -> Column:
    """End of the cell's hour (UTC) plus the grace period, as a timestamp."""
    seconds = F.unix_date(F.col(d)).cast("bigint") * 86400 + (F.col(hour).cast("bigint") + 1 + grace_hours) * 3600
    return F.timestamp_seconds(seconds)


def validate_deliveries(trackings: DataFrame, pois: DataFrame, target_groups: DataFrame,
                        grace_hours: int = 24) -> DataFrame:
    """Every delivery with ``reasons``: the array of checks it fails (empty when valid).

    The POI and group lookups are left joins against the de-duplicated
    dimension keys, broadcast behind a size check: a venue holding a large
    share of all deliveries then never meets a shuffle on its key.
    """
    known_pois = bounded_broadcast(
        pois.select("poi_id", "provider_id").distinct().withColumn("_poi_known", F.lit(True))
    )
    known_groups = bounded_broadcast(
        target_groups.select("target_group_id").distinct().withColumn("_group_known", F.lit(True))
    )
    checked = (
        trackings.join(known_pois, ["poi_id", "provider_id"], "left")
        .join(known_groups, ["target_group_id"], "left")
    )
    checks = [
        F.when(F.col("_poi_known").isNull(), F.lit("unknown_poi")),
        F.when(F.col("_group_known").isNull(), F.lit("unknown_group")),
        F.when(~F.col("hour_local").between(0, 23), F.lit("bad_hour")),
        F.when(F.col("num_tracking").isNull(), F.lit("null_count")),
        F.when(F.col("loaded_at") > late_deadline(grace_hours=grace_hours), F.lit("late")),
    ]
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return checked.select(*CELL_KEY, "num_tracking", "loaded_at", reasons.alias("reasons"))


def failed_deliveries(validated: DataFrame) -> DataFrame:
    """One row per delivery and failed check (a delivery failing two checks gives two rows)."""
    return validated.select(
        *CELL_KEY, "num_tracking", "loaded_at", F.explode("reasons").alias("reason")
    )


def accepted_deliveries(validated: DataFrame) -> DataFrame:
    """Deliveries that pass every check and so may flow on to the current table."""
    return validated.where(F.size("reasons") == 0).drop("reasons")
