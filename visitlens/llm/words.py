"""Words and word shingles of many texts at once, as 64-bit hashes over Arrow string buffers.

A word is a maximal run of bytes that are not separators; A-Z compare as a-z.
A word's hash is a polynomial over its bytes, taken from one running sum over
the whole buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters tab to carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Everything in ASCII that is no letter or digit.
NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 19  # bytes hashed at a time, so that the working arrays stay in cache


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so that the memory for a piece doesn't follow the size of a batch."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, len(batch), rows))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (bijective)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; the common size is kept, larger ones are made when needed."""
    size = max(n, _PIECE) + 1
    if size in _powers:
        return _powers[size]
    tables = []
    for factor in (_BASE, _INVERSE):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if size == _PIECE + 1:
        _powers[size] = tuple(tables)
    return tuple(tables)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and the offsets of its texts (null: empty)."""
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(raw: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more closes the last)."""
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    n = len(raw)
    hashes, firsts, at = [], [], 0
    text_starts = np.unique(bounds)
    while at < n:
        end = min(n, at + _PIECE)
        if end < n:
            end = _cut(raw, text_starts, is_separator, at, end)
        piece = raw[at:end]
        inside = ~is_separator[piece]
        breaks = np.zeros(len(piece) + 1, bool)
        breaks[0] = breaks[-1] = True
        lo, hi = np.searchsorted(text_starts, (at, end))
        breaks[text_starts[lo:hi] - at] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | breaks[1:-1]
        last = inside
        last[:-1] &= ~inside[1:] | breaks[1:-1]
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * power[:len(piece)], out=sums[1:])
        hashes.append(mix((sums[stop] - sums[start]) * inverse[start]))
        firsts.append(start + at)
        at = end
    words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    starts = np.concatenate(firsts) if firsts else np.empty(0, np.int64)
    return words, np.searchsorted(starts, bounds)


def _cut(raw: np.ndarray, text_starts: np.ndarray, is_separator: np.ndarray, at: int, end: int) -> int:
    """The last place up to ``end`` where no word is cut, or the first after it if a single word fills the piece."""
    seen = np.flatnonzero(is_separator[raw[at + 1:end + 1]])
    before = text_starts[np.searchsorted(text_starts, end, "right") - 1]
    best = max(before, at + 1 + seen[-1] if len(seen) else at)
    while best <= at:
        ahead = np.flatnonzero(is_separator[raw[end:end + _PIECE]])
        following = text_starts[np.searchsorted(text_starts, end)] if end <= text_starts[-1] else len(raw)
        limit = min(following, end + _PIECE, len(raw))
        if len(ahead) and end + ahead[0] <= limit:
            return end + ahead[0]
        if limit == following or limit == len(raw):
            return limit
        end = limit
    return best


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` consecutive words of one text; a shorter text is one run as a whole."""
    if len(words) == 0:
        return words
    n = max(1, len(words) - size + 1)
    total = np.full(n, min(size, len(words)), np.uint64)
    for k in range(min(size, len(words))):
        total = mix(total * np.uint64(_BASE) + words[k:k + n])
    return total
