"""Join helpers: broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    ``known_rows`` is a proven upper bound on the rows of ``df`` computed by
    the caller (such as the rows of the table it derives from times a fixed
    fan-out); without it the check runs a bounded count that stops reading
    after ``max_rows + 1`` rows.  Larger sides are returned unchanged, so
    Spark plans a shuffle join (adaptive execution may still broadcast from
    runtime statistics).
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
