"""Near-duplicate embeddings: spherical k-means cells, cosine products within cells.

A vector is also a guest in the cells whose border is near.  Of two similar
vectors on either side of a border, the nearer one lies within half their
distance of it, so comparing the vectors at home in a cell with its guests
finds pairs across borders.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .groups import in_block_pairs
from .storage import stored

#: Vectors that the cell centres are fitted on, and how many a cell should hold.
SAMPLE = 20_000
CELL_VECTORS = 1_000
MAX_CELLS = 1_024
_ROUNDS = 8
_BLOCK = 4_096
_ROWS = 512  # vectors compared with all others of a block at a time

_PARTIAL = "id bigint, links bigint, root bigint"


def link_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers.
    Vectors with a cosine of at least ``least``, in double precision, are
    linked; no pair below it is.  ``n_links`` counts the others a vector is
    linked with, ``component_id`` is the smallest id reachable by links.
    Vectors that are null, zero or hold null or non-finite numbers link with
    nothing, nor do vectors of different length.  Equal vectors are one class
    from the start.

    A guest stays out of a cell if a similar vector there would have to
    differ from it almost only across the border: by over 4 times what a
    random direction does in as many dimensions as the data spread over.  In
    up to 16 such dimensions no pair is lost.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).mapInArrow(_units, "vec_id bigint, vector binary"), "vectors")
    classes = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")), "vector_classes")
    found = stored(_compare(stored(_in_cells(classes, least), "vector_cells"), least), "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = classes.join(links, "id", "left").join(components, "id", "left").select(
        "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 as bytes; null where nothing can be compared."""
    for batch in batches:
        units = []
        for value in batch.column(1):
            numbers = np.array([math.nan if x is None else x for x in value.as_py() or []], np.float64)
            if len(numbers) and np.isfinite(numbers).all() and numbers.any():
                numbers = numbers / np.abs(numbers).max()
                units.append((numbers / np.sqrt((numbers * numbers).sum()) + 0.0).tobytes())
            else:
                units.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["vec_id", "vector"])


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    return np.frombuffer(b"".join(v[:8 * width].ljust(8 * width, b"\0") for v in vectors), np.float64).reshape(-1, width)


def fit_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: centres of length 1 that maximise the cosine with their vectors."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)]
    for _ in range(_ROUNDS):
        home = np.argmax(sample @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _in_cells(classes: DataFrame, least: float) -> DataFrame:
    """Each class in its home cell, and as a guest in the cells within reach."""
    size = classes.count()
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow().column(0).to_pylist()
    width = max((len(v) // 8 for v in sample), default=1)
    cells = max(1, min(MAX_CELLS, size // CELL_VECTORS, len(sample)))
    centres = fit_centres(_matrix(sample, width), cells) if sample else np.zeros((1, width))
    reach = math.sqrt(max(0.0, 2 - 2 * least)) / 2 * min(1.0, 4 / math.sqrt(spread_dimensions(_matrix(sample, width), centres)))
    sent = classes.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = sent.value
        apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
        for batch in batches:
            near = _matrix(batch.column("vector").to_pylist(), width) @ centres.T
            home = np.argmax(near, 1)
            every = np.arange(len(home))
            row, cell = np.nonzero((near[every, home][:, None] - near) / apart[home] <= reach)
            ends = np.cumsum(np.bincount(row, minlength=len(home)))
            cells = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(cell, pa.int64()))
            placed = pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home, pa.int64()), cells], [*batch.schema.names, "home", "cells"]
            ).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*placed.columns, pa.array(cell, pa.int64())], [*placed.schema.names, "cell"])

    rows = classes.select("id", "n", "vector")
    return rows.mapInArrow(assign, "id bigint, n bigint, vector binary, home bigint, cells array<bigint>, cell bigint")


def spread_dimensions(vectors: np.ndarray, centres: np.ndarray) -> float:
    """Over how many dimensions vectors differ from their cell's centre: 1 if all along one line."""
    if not len(vectors):
        return 1.0
    rest = vectors - centres[np.argmax(vectors @ centres.T, 1)]
    spread = rest.T @ rest
    return max(1.0, float(np.trace(spread) ** 2 / max((spread * spread).sum(), 1e-300)))


def _compare(placed: DataFrame, least: float) -> DataFrame:
    """Links between the vectors at home in each cell and all its vectors, and for each linked vector one that it is connected with.

    A pair whose vectors are guests of each other's cell is met in both; each
    vector then counts the link at home.
    """
    def block(table: pa.Table) -> pa.Table:
        ids, n, homes, cell, own, first = (table.column(c).to_numpy() for c in ("id", "n", "home", "cell", "_own", "_i"))
        vectors = table.column("vector").to_pylist()
        lengths = np.array([len(v) for v in vectors])
        matrix = _matrix(vectors, int(lengths.max()) // 8)
        two_blocks = (own != first).any()  # pairs within either are compared elsewhere
        at_home = np.flatnonzero(homes == cell)
        guest = homes != cell
        visits = table.column("cells").combine_chunks()
        width = int(visits.values.to_numpy().max()) + 1
        visited = np.unique(np.repeat(np.arange(len(ids)), visits.value_lengths().to_numpy()) * width + visits.flatten().to_numpy())
        linked = np.zeros((len(at_home), len(ids)), bool)
        links = np.zeros(len(ids), np.int64)
        for start in range(0, len(at_home), _ROWS):
            rows = at_home[start:start + _ROWS]
            similar = (matrix[rows] @ matrix.T >= least) & (lengths[rows][:, None] == lengths)
            similar[np.arange(len(rows)), rows] = False
            if two_blocks:
                similar &= own[rows][:, None] != own
            linked[start:start + _ROWS] = similar
            links[rows] += similar @ n
            row, other = np.nonzero(similar & guest)
            there = np.isin(rows[row] * width + homes[other], visited)
            np.add.at(links, other[~there], n[rows[row[~there]]])
        some = linked.any(0)
        some[at_home] |= linked.any(1)
        lowest = _lowest_reached(linked, at_home)
        return pa.table({"id": ids[some], "links": links[some], "root": ids[lowest[some]]})

    return in_block_pairs(placed, "cell", "id", _BLOCK).groupBy("cell", "_i", "_j").applyInArrow(block, _PARTIAL)


def _lowest_reached(linked: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The lowest number that each column can reach, where row ``k`` of ``linked`` holds the links of column ``rows[k]``."""
    busy = np.flatnonzero(linked.any(1))
    linked, rows = linked[busy], rows[busy]
    labels = np.arange(linked.shape[1], dtype=np.int32)
    while len(rows):
        new = labels.copy()
        for links, row in zip(linked, rows):
            joined = np.flatnonzero(links)
            lowest = min(new[row], new[joined].min())
            new[row] = lowest
            new[joined] = np.minimum(new[joined], lowest)
        if (new == labels).all():
            break
        labels = new
    return labels
