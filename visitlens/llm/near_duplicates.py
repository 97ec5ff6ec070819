"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch holds its smallest
values.  Lists of the documents that keep a value give candidate pairs, an
estimate on the smallest values of both documents together sorts out most of
them, and the full sets decide.

Two similar documents share at least half of their sketches, so at least one
of the values that the lists use: the rarer half of each sketch.  Values that
very many documents keep are thus only used for documents that have no rarer
ones.  The smallest sets are whole in their sketches, and lists of their
subsets find all their links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from .components import connected_components
from .groups import in_block_pairs, lowest_linked
from .memory import releasing
from .storage import stored
from .words import hash_words, mix, row_slices, shingle_hashes, text_bytes

SKETCH_SIZE = 48
#: An estimate may fall this much below the wanted similarity, over four standard deviations.
MARGIN = 0.25
#: Lists of up to this many documents give all pairs; longer ones are divided, and what stays long is compared in blocks.
_LIST_DOCS = 8
_LIKE_SALTS = np.array([0x5851F42D4C957F2D, 0x14057B7EF767814F], np.uint64)
_LIKE_ROWS = 256
_BLOCK_DOCS = 512


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    have at least ``percent`` % of their union in common (Jaccard).  Words are
    split at white space and compared without case of A-Z; a document with
    fewer words is one shingle.  ``component_id`` is the smallest ``doc_id``
    reachable by links, and the document with that id is ``kept``.  Null,
    empty and blank texts have no shingle and link with nothing.  Documents
    with equal sets form one class from the start, so copies cost no pairs.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    sketches = stored(docs.mapInArrow(_sketcher(shingle_words), "doc_id bigint, n_shingles bigint, set_id binary, sketch array<bigint>"), "sketches")
    classes = stored(
        sketches.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "classes",
    )
    clusters = stored(connected_components(_candidates(classes, percent)), "clusters")
    links = _links(docs, clusters, shingle_words, percent)
    components = connected_components(links)
    found = classes.select("set_id", "id").join(components, "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component")
    )
    return sketches.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def _sets(batch: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, firsts = hash_words(*text_bytes(batch.column("text")))
    for a, b in zip(firsts[:-1], firsts[1:]):
        yield np.unique(shingle_hashes(words[a:b], shingle_words))


def _sketcher(shingle_words: int):
    @releasing
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            sizes, ids, sketches = [], [], []
            for values in _sets(batch, shingle_words):
                sizes.append(len(values))
                ids.append(np.array([values.sum(), np.bitwise_xor.reduce(mix(values), initial=0)], np.uint64).tobytes())
                sketches.append(values[:SKETCH_SIZE].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "sketch"],
            )

    return sketch


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Links that connect all documents that may be similar: short ones by common subsets, longer ones by common sketch values."""
    whole = min(SKETCH_SIZE, 299 // (100 - percent) if percent < 100 else SKETCH_SIZE)
    longer = classes.where(F.floor(100 * F.col("n") / percent) > whole)
    least = percent / 100 - MARGIN
    lists = _lists(longer)
    pairs = _short_pairs(classes.where(F.col("n") <= whole), percent).union(_listed_pairs(lists)).distinct()
    return _similar_sketches(pairs, classes, least).union(_long_list_links(lists, longer, least))


def _short_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Links between sets so small that similar ones differ in one or two shingles.

    Each set is listed under itself and under what remains without one or two
    of its shingles.  All sets of a list that are similar through the common
    part are similar to the one that adds least to it, so a list of any length
    gives one pair per set and loses no link.
    """
    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, common, removed = [], [], [], []
            for doc, values in zip(batch.column("id").to_pylist(), batch.column("sketch").to_pylist()):
                parts = mix(np.array(values, np.int64).astype(np.uint64))
                n, total = len(parts), parts.sum(dtype=np.uint64)
                first, second = np.triu_indices(n, 1)
                for k, key in enumerate((total[None], total - parts, total - parts[first] - parts[second])):
                    if 100 * (n - k) >= percent * n and k < n:
                        ids += [doc] * len(key)
                        keys.append(key.astype(np.int64))
                        common += [n - k] * len(key)
                        removed += [k] * len(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.concatenate(keys) if keys else [], pa.int64()), pa.array(common, pa.int32()), pa.array(removed, pa.int32())],
                ["id", "key", "common", "removed"],
            )

    listed = classes.select("id", "sketch").mapInArrow(subsets, "id bigint, key bigint, common int, removed int")
    nearest = listed.groupBy("key").agg(F.min(F.struct("removed", "id")).alias("nearest"), F.count(F.lit(1)).alias("count"))
    union = F.col("common") + F.col("removed") + F.col("nearest.removed")
    return (
        listed.join(nearest.where("count > 1"), "key")
        .where((F.col("id") != F.col("nearest.id")) & (100 * F.col("common") >= percent * union))
        .select(F.least("id", "nearest.id").alias("a"), F.greatest("id", "nearest.id").alias("b"))
    )


def _lists(classes: DataFrame) -> DataFrame:
    """The lists of the values among the rarer half of each sketch: ``id``, ``value``, ``like`` and the list's length ``docs``.

    A long list is divided by ``like``, in which two sketches agree about as
    often as they overlap: documents that only share a common passage part,
    similar ones stay together in many of their lists.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _LIKE_ROWS):
                part = batch.slice(at, _LIKE_ROWS)
                sketch = _padded(part.column("sketch"))
                real = sketch != _NONE
                like = np.zeros_like(sketch)
                for salt in _LIKE_SALTS:
                    others = np.where(real, mix(sketch + salt), 0)
                    order = np.where(real[:, None, :], mix(sketch[:, :, None] ^ others[:, None, :]), _NONE)
                    like = mix(like ^ order.min(2))
                sizes = real.sum(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column("id").to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes).astype(np.int32)),
                     pa.array(sketch[real].astype(np.int64)), pa.array(like[real].astype(np.int64))],
                    ["id", "size", "value", "like"],
                )

    counts = classes.select(F.explode("sketch").alias("value")).groupBy("value").count().where("count > 1")
    shared = classes.select("id", "sketch").mapInArrow(listed, "id bigint, size int, value bigint, like bigint").join(counts, "value")
    own = Window.partitionBy("id")
    rarer = stored(
        shared.withColumn("place", F.row_number().over(own.orderBy("count", "value")))
        .withColumn("alone", F.col("size") - F.count(F.lit(1)).over(own))
        .where(F.col("place") + F.col("alone") <= F.floor(F.col("size") / 2) + 1)
        .select("id", "value", F.when(F.col("count") > _LIST_DOCS, F.col("like")).alias("like")), "lists",
    )
    divided = rarer.where("like is not null")
    lengths = divided.groupBy("value", "like").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    return rarer.where("like is null").withColumn("docs", F.lit(0).cast("bigint")).unionByName(divided.join(lengths, ["value", "like"]))


def _listed_pairs(lists: DataFrame) -> DataFrame:
    """All pairs of the short lists."""
    short = (
        lists.where(F.col("docs") <= _LIST_DOCS).groupBy("value", "like")
        .agg(F.sort_array(F.collect_list("id")).alias("ids")).where("size(ids) > 1")
    )
    pairs = F.expr("flatten(transform(ids, (a, k) -> transform(slice(ids, k + 2, size(ids)), b -> struct(a, b))))")
    return short.select(F.explode(pairs).alias("pair")).select("pair.a", "pair.b")


def _long_list_links(lists: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Links that connect what is similar within the long lists, from a comparison of all their pairs of sketches.

    Up to the smaller of their last values two sketches are complete, and the
    share of common values there estimates the similarity.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sketch = table.column("id").to_numpy(), _padded(table.column("sketch").combine_chunks())
        real = sketch != _NONE
        sizes = real.sum(1)
        last = np.where(sizes == SKETCH_SIZE, sketch[:, -1], _NONE - np.uint64(1))
        within = np.stack([np.searchsorted(own[:n], last, "right") for own, n in zip(sketch, sizes)])
        starts = np.cumsum(sizes) - sizes
        distinct, at = np.unique(sketch[real], return_inverse=True)
        has = np.zeros(len(distinct), np.int64)
        linked = np.zeros((len(ids), len(ids)), bool)
        for k, (start, size) in enumerate(zip(starts, sizes)):
            has[at[start:start + size]] = 1
            common = np.add.reduceat(has[at], starts)
            has[at[start:start + size]] = 0
            union = np.minimum(within[k], size) + np.minimum(within[:, k], sizes) - common
            linked[k] = common >= least * union
        lowest = lowest_linked(linked)
        joined = lowest != np.arange(len(ids))
        return pa.table({"a": ids[lowest[joined]], "b": ids[joined]})

    # ``like`` is drawn anew for every value, so it names the list.
    long = lists.where(F.col("docs") > _LIST_DOCS).select("id", "like").join(classes.select("id", "sketch"), "id")
    return in_block_pairs(long, "like", "id", _BLOCK_DOCS).groupBy("like", "_i", "_j").applyInArrow(compare, "a bigint, b bigint")


def _similar_sketches(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The pairs whose estimated similarity is at least ``least``."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (_padded(batch.column(name)) for name in ("sketch_a", "sketch_b"))
                both = np.sort(np.concatenate((left, right), 1), 1)
                repeat = both[:, 1:] == both[:, :-1]
                real = both != _NONE
                place = np.cumsum(np.concatenate((real[:, :1], ~repeat & real[:, 1:]), 1), 1)  # in the union
                size = np.minimum(place[:, -1], SKETCH_SIZE)
                common = (repeat & real[:, 1:] & (place[:, 1:] <= SKETCH_SIZE)).sum(1)
                batch = batch.filter(pa.array(common >= least * size))
            yield batch.select(["a", "b"])

    sides = [classes.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(estimate, "a bigint, b bigint")


_NONE = np.uint64((1 << 64) - 1)


def _padded(column: pa.ListArray) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    table = np.full((len(lengths), SKETCH_SIZE), _NONE)
    table[np.arange(SKETCH_SIZE) < lengths[:, None]] = column.flatten().to_numpy().astype(np.uint64)
    return table


def _links(docs: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirm links on full sets within each cluster; enough of them to connect what belongs together."""
    @releasing
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [values.tobytes() for values in _sets(batch, shingle_words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("component"), pa.array(sets, pa.binary())], ["id", "component", "values"]
            )

    def confirm(table: pa.Table) -> pa.Table:
        ids, own = table.column("id").to_numpy(), table.column("_own").to_numpy()
        order = np.argsort(ids, kind="stable")
        sets = [np.frombuffer(table.column("values")[int(k)].as_py(), np.uint64) for k in order]
        ids, own = ids[order], own[order]
        sizes = np.array([len(values) for values in sets])
        starts = np.cumsum(sizes) - sizes
        distinct, at = np.unique(np.concatenate(sets), return_inverse=True)
        linked = np.zeros((len(ids), len(ids)), bool)
        has = np.zeros(len(distinct), np.int64)
        for k in range(len(ids)):
            has[at[starts[k]:starts[k] + sizes[k]]] = 1
            common = np.add.reduceat(has[at], starts)
            linked[k] = 100 * common >= percent * (sizes[k] + sizes - common)
            has[at[starts[k]:starts[k] + sizes[k]]] = 0
        lowest = lowest_linked(linked)
        joined = lowest != np.arange(len(ids))
        return pa.table({"a": ids[lowest[joined]], "b": ids[joined]})

    wanted = bounded_broadcast(clusters.select(F.col("id").alias("doc_id"), "component"))
    sets = docs.join(wanted, "doc_id").select("doc_id", "component", "text").mapInArrow(full_sets, "id bigint, component bigint, values binary")
    return (
        in_block_pairs(stored(sets, "shingle_sets"), "component", "id", _BLOCK_DOCS)
        .groupBy("component", "_i", "_j").applyInArrow(confirm, "a bigint, b bigint")
    )
