"""Finds benchmark items inside training texts by spaced-seed hashing.

A seed is a fixed mask over a few consecutive words that ignores some of the
positions, so two passages still meet when words under the ignored positions
differ.  Seeds shared by an item and a text are verified by laying the item
over the text at that place and looking for the stretch with the most equal
words among those in which nearly all words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .memory import releasing
from .storage import without_ids
from .words import NON_WORD, hash_words, mix, row_slices, text_bytes

#: Positions that count ("1") and positions that may differ ("0").  Wherever the changed words are, at least one
#: mask fits into every stretch with 13 equal words that make up 80 % of it.
MASKS = ("11111011", "1101100111", "1110010111", "1110000101011", "1011001010011", "1111111")
#: An overlap needs this many equal words and this share of equal words.
MIN_EQUAL_WORDS = 13
MIN_SHARE = 0.8
#: Items are matched in blocks of at most about this many bytes; each block is one pass over the texts.
BLOCK_BYTES = 16 << 20

RESULT = "doc_id bigint, item_id bigint, equal_words int, overlap_words int, first_word int"


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    min_equal_words: int = MIN_EQUAL_WORDS,
    min_share: float = MIN_SHARE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per text and benchmark item that overlap, with the best overlap's size and place.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of letters, digits
    and non-ASCII characters; case and ASCII punctuation don't matter.  An overlap has at
    least ``min_equal_words`` equal words (for a shorter item: all of its
    words, if it has 8 or more) which make up ``min_share`` of the stretch.
    Null and empty texts overlap with nothing; a repeated item or text gives
    a row for each.

    Every item is compared with every text.  Items are dealt into blocks of
    bounded size; each block goes to all executors and is one pass over the
    texts, so neither side is shuffled and a very common passage costs no
    more than any other.
    """
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    spark = docs.sparkSession
    found = None
    for k in range(blocks):
        block = items.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k))
        sent = spark.sparkContext.broadcast(block.select("item_id", "text").toArrow())

        @releasing
        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = SeedIndex(sent.value, min_equal_words, min_share)
            for batch in row_slices(batches):
                yield index.overlaps(batch)

        part = docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(scan, RESULT)
        found = part if found is None else found.union(part)
    return found


def without_overlaps(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item was found."""
    return without_ids(docs, overlaps)


class SeedIndex:
    """The seeds of one block of benchmark items."""

    def __init__(self, items: pa.Table, min_equal_words: int, min_share: float):
        self.ids = items.column("item_id").to_pylist()
        self.min_share = min_share
        self.words, self.firsts = _words(items.column("text").combine_chunks())
        lengths = np.diff(self.firsts)
        self.needed = np.minimum(min_equal_words, lengths)
        self.seeds = []
        for mask in MASKS:
            at = _inside(self.firsts, len(mask), lengths >= 8)
            seeds = _seed_hashes(self.words, mask)[at]
            order = np.argsort(seeds, kind="stable")
            seeds, at = seeds[order], at[order]
            probe = np.zeros(1 << 20, bool)  # sorts out nearly all places of a text at once
            probe[(seeds >> np.uint64(44)).astype(np.int64)] = True
            self.seeds.append((mask, seeds, at, probe))

    def overlaps(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words, firsts = _words(batch.column("text"))
        diagonals = []
        for mask, seeds, places, probe in self.seeds:
            hashes = _seed_hashes(words, mask)
            at = np.flatnonzero(probe[(hashes >> np.uint64(44)).astype(np.int64)])
            lo, hi = np.searchsorted(seeds, hashes[at], "left"), np.searchsorted(seeds, hashes[at], "right")
            at, lo, n = at[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
            doc = np.searchsorted(firsts, at, "right") - 1
            inside = at + len(mask) <= firsts[doc + 1]
            at, lo, n, doc = at[inside], lo[inside], n[inside], doc[inside]
            hit = np.repeat(lo - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum()) if len(n) else lo
            place = places[hit]
            item = np.searchsorted(self.firsts, place, "right") - 1
            diagonals.append(np.stack([np.repeat(doc, n), item, np.repeat(at, n) - (place - self.firsts[item])], 1))
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for doc, item, shift in np.unique(np.concatenate(diagonals), axis=0).tolist():
            best = self._best_stretch(words, int(firsts[doc]), int(firsts[doc + 1]), item, shift)
            if best and best > found.get((doc, item), (0, 0, 0)):
                found[doc, item] = best
        ids = batch.column("doc_id").to_pylist()
        rows = [(ids[doc], self.ids[item], *best) for (doc, item), best in sorted(found.items())]
        columns = list(zip(*rows)) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
        names = ["doc_id", "item_id", "equal_words", "overlap_words", "first_word"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    def _best_stretch(self, words: np.ndarray, first: int, end: int, item: int, shift: int) -> tuple[int, int, int] | None:
        """Equal words, length and first word of the best stretch with the item laid over the text at ``shift``.

        Of all stretches with the wanted share of equal words, the best has the most of them.
        """
        a, b = int(self.firsts[item]), int(self.firsts[item + 1])
        lo, hi = max(first, shift), min(end, shift + b - a)
        equal = words[lo:hi] == self.words[a + lo - shift:a + hi - shift]
        starts = np.flatnonzero(equal)
        if len(starts) < self.needed[item]:
            return None
        # A stretch has the wanted share if the score doesn't fall over it; the slack takes up rounding.
        score = np.concatenate(([0.0], np.cumsum(equal - self.min_share))) + 1e-9 * np.arange(len(equal) + 1)
        ahead = np.maximum.accumulate(score[::-1])  # the highest score from each place on, last place first
        stops = len(equal) - np.searchsorted(ahead, score[starts])
        count = np.concatenate(([0], np.cumsum(equal)))
        n = count[stops] - count[starts]
        stops = starts[count[stops] - 1] + 1  # without differing words at the end
        best = np.lexsort((stops - starts, -n))[0]
        start, stop, n = int(starts[best]), int(stops[best]), int(n[best])
        return (n, stop - start, lo + start - first) if n >= self.needed[item] else None


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(*text_bytes(pc.utf8_lower(texts)), NON_WORD)


def _seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The masked hash at every word; the last places lack words and match nothing that is looked up."""
    total = np.full(len(words), len(mask), np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            shifted = np.zeros(len(words), np.uint64)
            shifted[:max(0, len(words) - k)] = words[k:]
            total = total * np.uint64(0x9E3779B97F4A7C15) + shifted
    return mix(total)


def _inside(firsts: np.ndarray, span: int, wanted: np.ndarray) -> np.ndarray:
    """The word places of the wanted texts where a seed of ``span`` words fits."""
    places = [np.arange(a, b - span + 1) for a, b, ok in zip(firsts[:-1], firsts[1:], wanted) if ok and b - a >= span]
    return np.concatenate(places) if places else np.empty(0, np.int64)
