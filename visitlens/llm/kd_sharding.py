"""Sharding by a k-d tree over document metadata.

The documents are split again and again along the metadata dimension in which
they spread widest, at the point where their bytes divide in the wanted
proportion, until every leaf is one shard.  Shards are then nearly equal in
bytes, and documents with like metadata share a shard.

All steps are grouped sums over a narrow table of ids, sizes and coordinates;
only sums per node and bin reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Metadata that documents are split along, as far as the table has these columns.
DIMENSIONS = ("source", "lang", "n_chars")
#: A split may miss the wanted bytes by this share of a shard, if no single document is larger.
TOLERANCE = 0.001
#: Bytes that a document takes besides its text.
ROW_BYTES = 16

_COORDINATE_BITS = 16
_TIE_BITS = 24
_BINS = 1024
_ROWS_PER_BLOCK = 100_000


@dataclass
class Level:
    """The splits of one level: for each box its dimension, its border and the numbers of its halves one level down."""

    dimension: list[int]
    border: list[int]
    low: list[int]
    high: list[int]


def shard_documents(docs: DataFrame, shards: int = 40, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """One row per row of ``docs`` with its shard and its place there.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``size`` (UTF-8
    bytes of the text and 16 more), ``text_crc32``, ``law`` (``bytes``: shards
    are near equal in bytes), ``shard``, ``slot`` (0, 1, ... in each shard)
    and ``grown_shard`` (null: adding a shard moves documents between all).

    A null text has no bytes.  Null metadata counts as the lowest value.
    Documents with equal metadata, however many, are split by a hash of
    their id.  A single document is never split, so one that is larger than
    a shard's share makes its shard larger.  An empty table gives an empty
    result.
    """
    table = stored(_coordinates(docs, dimensions), "kd_sharding")
    keys = [F.col(name) for name in table.columns if name.startswith("_key")]
    rows, total = table.agg(F.count(F.lit(1)), F.sum("size")).first()
    boxes, levels = [shards], []  # how many shards each box of the last level is to hold
    while max(boxes) > 1:
        level, boxes = _split_boxes(_located(table, keys, levels), keys, boxes, TOLERANCE * (total or 0) / shards)
        levels.append(level)
    placed = _located(table, keys, levels).select("doc_id", "size", "text_crc32", F.col("_box").alias("shard"))
    return _numbered(placed, int(rows // shards // _ROWS_PER_BLOCK) + 1).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _coordinates(docs: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Ids, sizes and one integer key per dimension: the scaled value, then a hash of the id that breaks ties."""
    kinds = dict(docs.dtypes)
    names = [name for name in dimensions if name in kinds]
    numeric = [name for name in names if kinds[name] != "string"]
    bounds = docs.agg(F.count(F.lit(1)), *[f(F.col(n).cast("double")) for n in numeric for f in (F.min, F.max)]).first()[1:]
    scale, tie = 1 << _COORDINATE_BITS, F.pmod(F.xxhash64("doc_id"), F.lit(1 << _TIE_BITS))
    keys = []
    for name in names:
        if name in numeric:
            low, high = (float(x or 0) for x in bounds[2 * numeric.index(name):][:2])
            place = (F.col(name).cast("double") - low) / ((high - low) or 1.0) * (scale - 1)
        else:
            place = F.pmod(F.xxhash64(name), F.lit(scale))
        place = F.when(F.col(name).isNull(), 0).otherwise(place).cast("bigint")
        keys.append(place * (1 << _TIE_BITS) + tie)
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        *[key.alias(f"_key{k}") for k, key in enumerate(keys or [tie])],
    )


def _at(values: list[int], box: Column) -> Column:
    return F.lit(values)[box]


def _key_along(keys: list[Column], dimension: Column) -> Column:
    chosen = keys[0]
    for k, key in enumerate(keys[1:], 1):
        chosen = F.when(dimension == k, key).otherwise(chosen)
    return chosen


def _located(table: DataFrame, keys: list[Column], levels: list[Level]) -> DataFrame:
    """Add ``_box``, the number of the box of the last level that a row lies in."""
    table, box = table.withColumn("_box", F.lit(0)), F.col("_box")
    for level in levels:
        table = table.withColumn("_low", _key_along(keys, _at(level.dimension, box)) < _at(level.border, box))
        table = table.withColumn("_box", F.when(F.col("_low"), _at(level.low, box)).otherwise(_at(level.high, box)))
    return table


def _split_boxes(table: DataFrame, keys: list[Column], boxes: list[int], tolerance: float) -> tuple[Level, list[int]]:
    """Split every box that is to hold several shards, all of them in the same passes over the table."""
    extents = {
        row["_box"]: row
        for row in table.groupBy("_box")
        .agg(F.sum("size").alias("bytes"), *[f(key).alias(f"{f.__name__}{k}") for k, key in enumerate(keys) for f in (F.min, F.max)])
        .collect()
    }
    level, halves = Level([], [], [], []), []
    start, stop, below, wanted = [], [], [], []
    for number, shards in enumerate(boxes):
        row = extents.get(number)
        spans = [row[f"max{k}"] - row[f"min{k}"] for k in range(len(keys))] if row else [0]
        widest = spans.index(max(spans))
        level.dimension.append(widest)
        level.low.append(len(halves))
        halves += [shards // 2, shards - shards // 2] if shards > 1 else [1]
        level.high.append(len(halves) - 1)
        start.append(row[f"min{widest}"] if row else 0)
        stop.append(row[f"max{widest}"] + 1 if row else 0)
        below.append(0)
        wanted.append(row.bytes * (shards // 2) / shards if row else 0)
    level.border = [0] * len(boxes)
    searched = {number for number, shards in enumerate(boxes) if shards > 1 and number in extents}
    while searched:
        width = [max(1, -(-(b - a) // _BINS)) for a, b in zip(start, stop)]
        box, key = F.col("_box"), F.col("_key")
        place = F.when(
            (key >= _at(start, box)) & (key < _at(stop, box)), F.floor((key - _at(start, box)) / _at(width, box))
        )
        found = (
            table.withColumn("_key", _key_along(keys, _at(level.dimension, box)))
            .groupBy("_box", place.alias("bin")).agg(F.sum("size").alias("bytes")).collect()
        )
        bins: dict[int, list] = {number: [] for number in searched}
        for row in found:
            if row.bin is not None and row["_box"] in bins:
                bins[row["_box"]].append((row.bin, row.bytes))
        for number, own in bins.items():
            for place, size in sorted(own):
                if below[number] + size >= wanted[number]:
                    break
                below[number] += size
            start[number] += place * width[number]
            stop[number] = start[number] + width[number]
            if size <= tolerance or width[number] == 1:
                level.border[number] = stop[number] if wanted[number] - below[number] > size / 2 else start[number]
                searched.remove(number)
    return level, halves


def _numbered(placed: DataFrame, blocks: int) -> DataFrame:
    """Add ``slot``: blocks of bounded size are numbered each on its own, from where the block before ends."""
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy("shard", "_block").orderBy("doc_id", "text_crc32")
    return placed.withColumn("_place", F.row_number().over(inside)).join(starts, ["shard", "_block"]).withColumn(
        "slot", F.col("_start") + F.col("_place") - 1
    )
