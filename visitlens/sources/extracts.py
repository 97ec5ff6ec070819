"""Date-chunked extracts: one folder per chunk, read back as one table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def write_chunks(extract: DataFrame, path: str, chunk_col: str = "chunk") -> None:
    """Write each chunk to its own folder ``<path>/<chunk_col>=<n>`` in one distributed write.

    Rows are rebalanced by chunk: adaptive execution hashes them by chunk,
    splits a large chunk over several tasks and merges small ones.
    """
    extract.hint("rebalance", chunk_col).write.mode("overwrite").partitionBy(chunk_col).parquet(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The union of all chunk folders; the chunk number comes back from the folder name."""
    return spark.read.option("basePath", path).parquet(path)


def append_extracts(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing in a frame become NULL."""
    frames = list(frames)
    if not frames:
        raise ValueError("no extracts to append")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
