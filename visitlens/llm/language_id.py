"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text recognises every
substring of that text.  A new text is parsed greedily into the longest
phrases found there; the language whose text explains it with the fewest
phrases, normalised for the size of the labelled text, wins.

A greedy parse with a suffix automaton only ever follows the next byte or
starts a new phrase, so it is one table lookup per byte.  Texts are cut into
blocks that are parsed side by side, a byte of every block at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .memory import releasing
from .words import row_slices, text_bytes

UNKNOWN = "und"
#: The labelled text learned per language: at most this many documents and bytes.
SAMPLE_DOCS = 200
SAMPLE_BYTES = 24_000

_SYMBOLS = 64
_PADDING = _SYMBOLS - 1
_BLOCK = 512  # phrases end at block borders
_LANES = 1 << 14  # blocks parsed side by side

RESULT = "doc_id bigint, lang_pred string, score double"


def _symbol_table() -> np.ndarray:
    """Classes of UTF-8 bytes: 0 for all but letters, small and capital letters alike."""
    table = np.zeros(256, np.uint8)
    for k in range(26):
        table[ord("a") + k] = table[ord("A") + k] = 1 + k
    table[0x80:0xC0] = 27 + (np.arange(0x80, 0xC0) & 0x1F)
    table[0xC0:0xC3], table[0xC3], table[0xC4:0xE0], table[0xE0:] = 59, 60, 61, 62
    return table


_SYMBOL = _symbol_table()

Models = dict[str, tuple[np.ndarray, float]]


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES) -> Models:
    """Learn each value of ``lang`` from a bounded sample of its texts.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  Rows without label or
    text teach nothing.  Of every language the ``sample_docs`` rows with the
    smallest hash of their id are taken, an equal share of ``sample_bytes``
    from each.
    """
    known = labelled.where("lang is not null and text is not null and text != ''")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= sample_docs)
    texts = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    share = max(200, sample_bytes // sample_docs)
    rows = texts.select("lang", "_place", F.substring("text", 1, 20 * share).alias("text")).collect()
    models: Models = {}
    for lang in sorted({row.lang for row in rows}):
        own = sorted((row._place, row.text) for row in rows if row.lang == lang)
        each = max(share, sample_bytes // len(own))
        symbols, _ = _symbols(*text_bytes(pa.array([text[:each] for _, text in own])))
        if symbols.any():
            symbols = symbols[:sample_bytes]
            models[lang] = automaton(symbols), math.log2(len(symbols) + 1)
    return models


def automaton(symbols: np.ndarray) -> np.ndarray:
    """The greedy parser of a text as a table: ``table[state + symbol]`` is the next state, plus 1 at a new phrase."""
    follow, link, length, last = [[-1] * _SYMBOLS], [-1], [0], 0
    for c in symbols.tolist():
        new = len(follow)
        follow.append([-1] * _SYMBOLS)
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and follow[p][c] < 0:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(follow)
                follow.append(follow[q][:])
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[new] = twin
                while p >= 0 and follow[p][c] == q:
                    follow[p][c] = twin
                    p = link[p]
        last = new
    table = np.array(follow, np.int32)
    restart = np.maximum(table[0], 0) * _SYMBOLS + 1
    table = np.where(table >= 0, table * _SYMBOLS, restart).astype(np.int32)
    table[:, _PADDING] = np.arange(len(table)) * _SYMBOLS
    return table.ravel()


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """One row ``(doc_id, lang_pred, score)`` per row of ``docs``, which has ``doc_id`` and ``text``.

    ``score`` tells by what share the language needs fewer phrases than the
    runner-up (0: a tie, which the first in the alphabet wins).  Texts that
    are null or hold no letter, and all texts if nothing was learned, are
    ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)

    @releasing
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value, UNKNOWN], object)
        for batch in row_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            costs = _costs(texts, sent.value)
            order = np.argsort(costs, axis=1, kind="stable")
            best = np.take_along_axis(costs, order[:, :1], 1)[:, 0]
            second = np.take_along_axis(costs, order[:, 1:2], 1)[:, 0] if len(sent.value) > 1 else np.full(len(best), np.inf)
            known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool) & (len(sent.value) > 0)
            pick = np.where(known, order[:, 0], len(sent.value))
            score = np.where(known, 1 - best / np.maximum(second, 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[pick], pa.string()), pa.array(np.clip(score, 0, 1), pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(predict, RESULT)


def _symbols(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes with each run of non-letters as one 0, and the new bounds of the texts."""
    symbols = _SYMBOL[raw]
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0
    return symbols[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def _costs(texts: pa.Array, models: Models) -> np.ndarray:
    """Phrases of each text in each language, times the bits that point to a phrase."""
    symbols, bounds = _symbols(*text_bytes(texts))
    lengths = np.diff(bounds)
    blocks = -(-lengths // _BLOCK)
    text_of = np.repeat(np.arange(len(lengths)), blocks)
    start = bounds[text_of] + (np.arange(len(text_of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * _BLOCK
    stop = np.minimum(start + _BLOCK, bounds[text_of + 1])
    padded = np.concatenate((symbols, np.full(_BLOCK, _PADDING, np.uint8)))
    costs = np.zeros((len(lengths), max(1, len(models))))
    by_size = np.argsort(start - stop, kind="stable")  # blocks of like length together
    for at in range(0, len(by_size), _LANES):
        own = by_size[at:at + _LANES]
        size = stop[own] - start[own]
        steps = np.arange(int(size.max()))[:, None]
        rows = padded[start[own] + steps]
        rows[steps >= size] = _PADDING
        rows = rows.astype(np.int32)
        for k, (table, bits) in enumerate(models.values()):
            state, new, phrases = (np.zeros(len(own), np.int32) for _ in range(3))
            for row in rows:
                np.add(state, row, out=state)
                np.take(table, state, out=state, mode="clip")
                np.bitwise_and(state, 1, out=new)
                np.add(phrases, new, out=phrases)
                np.subtract(state, new, out=state)
            costs[:, k] += np.bincount(text_of[own], (phrases + 1) * bits, len(lengths))
    return costs
