"""Finds and removes passages that repeat, within a document or across documents.

Every window of ``MIN_BYTES`` bytes belongs to the smallest hash among the
short byte strings in it.  Equal windows have equal keys, so only stretches of
text whose key occurs more than once can repeat.  Stretches that are equal as
a whole are settled by a grouped minimum; for the others an enhanced suffix
array over the stretches of some keys finds all maximal repeats with all their
occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import partitions
from .memory import releasing
from .storage import stored
from .words import _BASE, _power_tables, mix, row_slices, text_bytes

MIN_BYTES = 100
_GRAM = 24
_PIECE = 1 << 19  # bytes hashed at a time
#: Stretches whose suffixes are sorted together take about this many bytes.
_BUCKET_BYTES = 1 << 18
#: A key with more different stretches is settled window by window, spread over all tasks.
_HOT_KEY = 5_000

#: Tables with arrays are broadcast if these hold at most so many entries in all.
_SENT_ENTRIES = 2_000_000

STRETCHES = "doc_id bigint, start bigint, size int, key bigint, digest bigint, again boolean"
_RANGES = "doc_id bigint, first bigint, stop bigint"


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row ``(doc_id, spans)`` per document with repeated passages.

    A byte is in a span if a string of ``min_bytes`` bytes that covers it also
    starts earlier: in a document with a smaller ``doc_id``, or before it in
    the same document; both may overlap.  ``spans`` are byte ranges
    ``(first, stop)`` of the text in UTF-8, in order and apart.  Null, empty and shorter texts have none.  Matches never cross
    documents; rows with the same ``doc_id`` count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    stretches = docs.mapInArrow(_stretches(min_bytes), STRETCHES)
    # A key repeats in several stretches, or within one whose text is periodic.
    several = stretches.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("inside")).where("n > 1 or inside")
    places = stored(stretches.join(several.select("key"), "key"), "stretches")

    place = F.struct("doc_id", "start")
    firsts = stored(
        places.groupBy("key", "digest").agg(
            F.min(F.struct("doc_id", "start", "size")).alias("first"), F.count(F.lit(1)).alias("n"), F.max("again").alias("again")
        ), "first_stretches",
    )
    later = (
        places.join(firsts.where("n > 1").select("key", "digest", "first"), ["key", "digest"])
        .where(place != F.struct("first.doc_id", "first.start"))
        .select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("size")).alias("stop"))
    )
    mixed = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.max("again").alias("inside")).where("count > 1 or inside")
    per_doc = firsts.join(mixed, "key").groupBy("first.doc_id").agg(F.collect_list(F.struct("first.start", "first.size", "key", "count")).alias("places"))
    wanted = _sent(stored(per_doc, "mixed_stretches"), "places")
    open_keys = stored(docs.join(wanted, "doc_id").mapInArrow(_cut_out, "doc_id bigint, start bigint, key bigint, count bigint, body binary"), "stretch_bytes")
    few, hot = open_keys.where(F.col("count") <= _HOT_KEY), open_keys.where(F.col("count") > _HOT_KEY)
    size = few.agg(F.sum(F.octet_length("body") + 1)).first()[0] or 0
    bucket = F.pmod(F.xxhash64("key"), F.lit(int(size // _BUCKET_BYTES) + 1))
    # Sorting suffixes takes long for its bytes, so the number of tasks doesn't follow the bytes.
    buckets = few.withColumn("bucket", bucket).repartition(partitions(docs.sparkSession), "bucket")
    inner = buckets.groupBy("bucket").applyInArrow(_repeats_in(min_bytes), _RANGES)
    ranges = later.union(inner).union(_repeated_windows(hot, min_bytes))
    spans = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "stop")).alias("spans"))
    return stored(spans.mapInArrow(_merge_spans, spans.schema), "repeated_spans")


def _sent(rows: DataFrame, arrays: str) -> DataFrame:
    """``rows`` marked for broadcast if the entries of their ``arrays`` are few enough."""
    entries = rows.agg(F.sum(F.size(arrays) + 1)).first()[0] or 0
    return bounded_broadcast(rows, _SENT_ENTRIES, known_rows=entries)


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())]))
    for batch in row_slices(batches):
        spans = [[{"first": first, "stop": stop} for first, stop in _merged(own)] for own in batch.column("spans").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])


def _repeated_windows(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Ranges of the windows that occur earlier, by a grouped minimum over all windows."""
    offsets = F.sequence(F.lit(0), F.octet_length("body") - min_bytes)
    windows = rows.select("doc_id", "start", "body", F.explode(offsets).alias("offset")).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"),
        F.md5(F.substring("body", F.col("offset") + 1, F.lit(min_bytes))).alias("digest"),
    )
    place = F.struct("doc_id", "start")
    first = windows.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return windows.join(first, "digest").where(place != F.col("first")).select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + min_bytes).alias("stop")
    )


def _stretches(min_bytes: int):
    """Runs of consecutive windows with the same key: where they start, how many bytes they cover."""
    grams = min_bytes - _GRAM + 1

    @releasing
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            # Windows of long texts are dealt into pieces that share the bytes between them.
            pieces = [
                (doc, a, min(b, a + _PIECE))
                for doc, (first, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                for a in range(first, b - min_bytes + 1, _PIECE - min_bytes + 1)
            ]
            while pieces:
                size, n = 0, 0
                while n < len(pieces) and (n == 0 or size + pieces[n][2] - pieces[n][1] <= _PIECE):
                    size += pieces[n][2] - pieces[n][1]
                    n += 1
                doc, start, stop = (np.array(column) for column in zip(*pieces[:n]))
                del pieces[:n]
                data = np.concatenate([raw[a:b] for a, b in zip(start, stop)])
                ends = np.cumsum(stop - start)
                power, inverse = _power_tables(len(data))
                sums = np.zeros(len(data) + 1, np.uint64)
                np.cumsum(_CODES_EXACT[data] * power[:len(data)], out=sums[1:])
                gram = mix((sums[_GRAM:] - sums[:-_GRAM]) * inverse[:len(data) - _GRAM + 1])
                # The low bits make room for the place, to get the first and the last smallest hash of each window.
                place = np.arange(len(gram), dtype=np.uint64)
                low = _sliding_min(gram & ~_PLACE | place, grams) & _PLACE
                high = _PLACE - (_sliding_min(gram & ~_PLACE | (_PLACE - place), grams) & _PLACE)
                key = gram[low.astype(np.int64)]
                new = np.ones(len(key), bool)
                new[1:] = key[1:] != key[:-1]
                inside = np.ones(len(key) + min_bytes, bool)
                for end in ends.tolist():  # windows that would reach into the next piece
                    inside[end - min_bytes + 1:end] = False
                    new[end:end + 1] = True
                inside = inside[:len(key)]
                first = np.flatnonzero(new & inside)
                last = np.append(first[1:], len(key)) if len(first) else first
                piece = np.searchsorted(ends, first, "right")
                last = np.minimum(last, ends[piece] - min_bytes + 1)
                offset = start[piece] - np.concatenate(([0], ends[:-1]))[piece] - bounds[doc[piece]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[doc[piece]]), pa.array(first + offset, pa.int64()),
                    pa.array(last - first + min_bytes - 1, pa.int32()), pa.array(key[first].view(np.int64)),
                    pa.array(mix((sums[last + min_bytes - 1] - sums[first]) * inverse[first]).view(np.int64)),
                    pa.array(low[first] != high[last - 1]),
                ], ["doc_id", "start", "size", "key", "digest", "again"])

    return scan


_CODES_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_PLACE = np.uint64((1 << 20) - 1)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:width - size], values[size - width:]) if width < size else values


@releasing
def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each stretch."""
    for batch in row_slices(batches):
        raw, bounds = text_bytes(batch.column("text"))
        data = raw.tobytes()
        places = batch.column("places")
        inner = places.flatten()
        count = np.diff(places.offsets.to_numpy())
        start, size = (inner.field(k).to_numpy() for k in (0, 1))
        begin = np.repeat(bounds[:-1], count) + start
        body = [data[a:b] for a, b in zip(begin.tolist(), (begin + size).tolist())]
        columns = [pa.array(np.repeat(batch.column("doc_id").to_numpy(), count)), *map(inner.field, (0, 2, 3)), pa.array(body, pa.binary())]
        for k in range(0, max(1, len(body)), 20_000):
            yield pa.RecordBatch.from_arrays([column.slice(k, 20_000) for column in columns], ["doc_id", "start", "key", "count", "body"])


def suffix_array(symbols: np.ndarray, min_common: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many symbols each has in common with the one before (0 if under ``min_common``).

    Sorts by the first symbol, then by twice as many each time; from then on
    only suffixes that are still tied take part.
    """
    n = len(symbols)
    order = np.argsort(symbols)
    head = np.concatenate(([True], symbols[order][1:] != symbols[order][:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    ranks, length = [rank.astype(np.int32)], 1
    while length < n:
        alone = head & np.append(head[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        own = order[tied]
        following = np.where(own + length < n, rank[np.minimum(own + length, n - 1)] + 1, 0)
        pair = rank[own] * (n + 1) + following
        turn = np.argsort(pair)
        own, pair = own[turn], pair[turn]
        order[tied] = own
        head[tied] = np.concatenate(([True], pair[1:] != pair[:-1]))
        rank[own] = np.maximum.accumulate(np.where(head[tied], tied, 0))
        ranks.append(rank.astype(np.int32))
        length *= 2
    common = np.zeros(n, np.int64)
    level = min(len(ranks) - 1, int(min_common).bit_length() - 1)
    near = np.flatnonzero(ranks[level][order[1:]] == ranks[level][order[:-1]]) + 1
    a, b = order[near], order[near - 1]
    same = np.zeros(len(near), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + same, b + same
        fits = np.maximum(x, y) + (1 << level) <= n
        same += (fits & (ranks[level][np.minimum(x, n - 1)] == ranks[level][np.minimum(y, n - 1)])) * (1 << level)
    common[near] = np.where(same >= min_common, same, 0)
    return order, common


def maximal_repeats(symbols: np.ndarray, min_length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all places of every repeat that cannot be extended to either side without losing a place.

    Scans the common prefixes with a stack, which visits their intervals from
    the inside out; an interval is a maximal repeat if its suffixes are
    preceded by different symbols.
    """
    order, common = suffix_array(symbols, min_length)
    before = np.where(order > 0, symbols[order - 1], -1)
    changes = np.concatenate(([0], np.cumsum(before[1:] != before[:-1])))
    long = common >= min_length
    border = np.diff(np.concatenate(([False], long, [False])).astype(np.int8))
    for start, stop in zip(np.flatnonzero(border == 1).tolist(), np.flatnonzero(border == -1).tolist()):
        stack = [(0, start - 1)]
        for k, value in enumerate([*common[start:stop].tolist(), 0], start):
            left = k - 1
            while stack[-1][0] > value:
                length, left = stack.pop()
                if changes[k - 1] > changes[left]:
                    yield length, order[left:k]
            if stack[-1][0] < value:
                stack.append((value, left))


def _repeats_in(min_bytes: int):
    def ranges(table: pa.Table) -> pa.Table:
        """Ranges of the stretches that also occur earlier, by their maximal repeats."""
        doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        bodies = table.column("body").to_pylist()
        sizes = np.array([len(body) for body in bodies])
        begin = np.cumsum(sizes + 1) - sizes - 1
        symbols = np.frombuffer(b"\0".join(bodies) + b"\0", np.uint8).astype(np.int64)
        symbols[begin + sizes] = 256 + np.arange(len(bodies))  # each stretch ends in a sign of its own
        turn = np.unique(doc, return_inverse=True)[1]
        when = np.repeat((turn << 40) + start - begin, sizes + 1) + np.arange(len(symbols))  # orders all places
        cover = np.zeros(len(symbols) + 1, np.int64)
        for length, places in maximal_repeats(symbols, min_bytes):
            times = when[places]
            later = places[times != times.min()]
            cover[later] += 1
            cover[later + length] -= 1
        border = np.diff(np.concatenate(([False], np.cumsum(cover) > 0, [False])).astype(np.int8))
        first, stop = np.flatnonzero(border == 1), np.flatnonzero(border == -1)
        own = np.searchsorted(begin, first, "right") - 1
        shift = start[own] - begin[own]
        return pa.table({"doc_id": doc[own], "first": first + shift, "stop": stop + shift})

    return ranges


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, stop in sorted((span["first"], span["stop"]) for span in spans or []):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((first, stop))
    return merged


def _without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    borders = [0, *(border for span in spans for border in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))


def removal_report(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Per document its bytes, the removed bytes and maximal runs of them, and the digest of what remains."""
    @releasing
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data, merged = (text or "").encode(), _merged(spans)
                kept = _without(data, merged)
                rows.append((doc_id, len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (*[pa.int64()] * 4, pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            )

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return docs.join(_sent(repeated_spans(docs, min_bytes), "spans"), "doc_id", "left").mapInArrow(report, schema)


def without_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of ``text``; other columns stay as they are.

    A cut keeps characters whole, so a few more bytes than the span's may stay.  Null texts stay null.
    """
    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                if spans:
                    data, whole = text.encode(), []
                    for first, stop in _merged(spans):
                        while first < stop and data[first] & 0xC0 == 0x80:
                            first += 1
                        while first < stop < len(data) and data[stop] & 0xC0 == 0x80:
                            stop -= 1
                        whole.append((first, stop))
                    text = _without(data, whole).decode()
                texts.append(text)
            columns = [pa.array(texts, batch.schema.field("text").type) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = docs.columns
    spans = _sent(repeated_spans(docs, min_bytes).withColumnRenamed("spans", "_spans"), "_spans")
    return docs.join(spans, "doc_id", "left").mapInArrow(cut, docs.schema)
