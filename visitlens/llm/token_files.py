"""Token-id files: ids of all documents in order, compressed block by block.

A block is coded by a range coder.  For every id three predictions compete:
what followed the last two ids before (order 2), what followed the last id
(order 1), and how often each id occurred so far (order 0).  The probability
range is shared among them by how often each was right at its present
confidence, all learned while coding.  Many stretches of the block are coded
side by side with one common model, a step of all stretches at a time.

Every block starts afresh, carries the ids of its documents, and ends in a
checksum, so it can be read alone and damage is noticed.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import partitions
from .storage import stored

END_ID = 2
BLOCK_IDS = 1 << 20
_LANES = 4096
_REFRESH = 16  # steps between updates of the id frequencies
_SHARE_BITS = 16
#: Magic, ids, largest id + 1, documents, whether the last goes on in the next block, 32-bit words, lanes, bytes after this head.
_HEAD = struct.Struct("<4sQII?QIQ")
_MAGIC = b"TID2"
#: A file holds the ids of about this many bytes of text.
FILE_BYTES = 256 << 20
#: Encodings of words kept at a time.
MAX_WORDS = 1_000_000
_GROUP_CHARS = 8_000_000
#: Signs that never join the letters before them; an apostrophe may.
_CLOSING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

U32, U64 = np.uint32, np.uint64


class _Model:
    """The predictions that coder and decoder keep alike."""

    def __init__(self, vocabulary: int, lanes: int):
        self.bits = max(18, int(vocabulary).bit_length() + 2)
        #: By the last id and by the last two: the id that followed, times 4, plus the confidence in it (0 to 3).
        self.next1, self.next2 = np.zeros(vocabulary, np.int64), np.zeros(1 << 18, np.int64)
        self.counts = np.zeros(vocabulary, np.int64)
        self.right = np.ones((16, 3), np.int64)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.seen: list[np.ndarray] = []
        self._share()
        self._frequencies()

    def _share(self) -> None:
        total = self.right.sum(1, keepdims=True)
        self.share = 1 + self.right * ((1 << _SHARE_BITS) - 3) // total
        self.share[:, 0] += (1 << _SHARE_BITS) - self.share.sum(1)
        self.share_from = np.cumsum(self.share, 1) - self.share

    def _frequencies(self) -> None:
        spare = (1 << self.bits) - len(self.counts)
        self.frequency = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        self.frequency[int(np.argmax(self.counts))] += (1 << self.bits) - int(self.frequency.sum())
        self.frequency_from = np.cumsum(self.frequency) - self.frequency
        self.id_at = None

    def ids_at(self, places: np.ndarray) -> np.ndarray:
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(len(self.frequency)), self.frequency)
        return self.id_at[places]

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What orders 2 and 1 expect in each lane, and the row of their confidence."""
        self.context = (self.before * 40503 + self.last * 9973) & ((1 << 18) - 1)
        self.known2, self.known1 = self.next2.take(self.context), self.next1.take(self.last)
        self.expected2, self.expected1 = self.known2 >> 2, self.known1 >> 2
        self.row = (self.known2 & 3) * 4 + (self.known1 & 3)
        return self.expected2, self.expected1, self.row

    def learn(self, ids: np.ndarray, kind: np.ndarray) -> None:
        fresh = ids << 2
        for table, at, known in ((self.next2, self.context, self.known2), (self.next1, self.last, self.known1)):
            sure = known & 3
            changed = np.where(sure > 0, known - 1, fresh)
            table[at] = np.where(known ^ fresh == sure, known + (sure < 3), changed)
        self.right += np.bincount(self.row * 3 + kind, minlength=48).reshape(16, 3)
        self._share()
        self.before, self.last = self.last, ids
        self.seen.append(ids)
        if len(self.seen) == _REFRESH:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=len(self.counts))
            self.seen = []
            self._frequencies()


class _Ranges:
    """The range coder's interval in every lane; 32 bits leave it whenever it gets narrow."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, U64), np.full(lanes, (1 << 64) - 1, U64)

    def narrow(self, lanes, start: np.ndarray, size: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Keep the part [start, start + size) of 2**bits; returns the lanes that shift, and the words they shift out."""
        unit = self.range[lanes] >> U64(bits)
        low, width = self.low[lanes] + unit * start.astype(U64), unit * size.astype(U64)
        short = np.flatnonzero(width < U64(1 << 32))
        edge, rest = low[short], width[short]
        out = edge >> U64(32)
        rest = np.minimum(rest, U64(1 << 32) - (edge & U64(0xFFFFFFFF)))  # so that no carry can reach the word shifted out
        low[short], width[short] = edge << U64(32), rest << U64(32)
        self.low[lanes], self.range[lanes] = low, width
        return (short if isinstance(lanes, slice) else lanes[short]), out


def pack_ids(ids: np.ndarray, vocabulary: int) -> tuple[int, bytes]:
    """Code ids below ``vocabulary``; returns the lanes used and the lanes' lengths and words."""
    lanes = int(min(_LANES, max(1, len(ids) // 64)))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, ranges, everywhere = _Model(vocabulary, lanes), _Ranges(lanes), slice(None)
    out, used = np.zeros((lanes, 2 * steps + 2), U32), np.zeros(lanes, np.int64)

    def put(shift: tuple[np.ndarray, np.ndarray]) -> None:
        at, words = shift
        out[at, used[at]] = words
        used[at] += 1

    for now in grid:
        expected2, expected1, row = model.predict()
        kind = np.where(now == expected2, 2, np.where(now == expected1, 1, 0))
        put(ranges.narrow(everywhere, model.share_from[row, kind], model.share[row, kind], _SHARE_BITS))
        rest = np.flatnonzero(kind == 0)
        put(ranges.narrow(rest, model.frequency_from[now[rest]], model.frequency[now[rest]], model.bits))
        model.learn(now, kind)
    lane = np.arange(lanes)
    put((lane, ranges.low >> U64(32)))
    put((lane, ranges.low & U64(0xFFFFFFFF)))
    return lanes, used.astype("<u4").tobytes() + out[np.arange(out.shape[1]) < used[:, None]].astype("<u4").tobytes()


def unpack_ids(data: bytes, n: int, vocabulary: int, lanes: int) -> np.ndarray:
    """The ids that ``pack_ids`` has coded."""
    steps = -(-n // lanes)
    words = np.frombuffer(data, "<u4").astype(U64)
    used, words = words[:lanes].astype(np.int64), np.concatenate((words[lanes:], np.zeros(2, U64)))
    at = np.cumsum(used) - used
    code = (words[at] << U64(32)) | words[at + 1]
    at += 2
    model, ranges, everywhere = _Model(vocabulary, lanes), _Ranges(lanes), slice(None)

    def place(own, bits: int) -> np.ndarray:
        found = (code[own] - ranges.low[own]) // (ranges.range[own] >> U64(bits))
        return np.minimum(found, U64((1 << bits) - 1)).astype(np.int64)

    def take(shift: tuple[np.ndarray, np.ndarray]) -> None:
        own = shift[0]
        code[own] = (code[own] << U64(32)) | words[at[own]]
        at[own] += 1

    grid = np.zeros((steps, lanes), np.int64)
    for now in grid:
        expected2, expected1, row = model.predict()
        where, border = place(everywhere, _SHARE_BITS), model.share_from[row]
        kind = (where >= border[:, 1]).astype(np.int64) + (where >= border[:, 2])
        take(ranges.narrow(everywhere, model.share_from[row, kind], model.share[row, kind], _SHARE_BITS))
        now[:] = np.where(kind == 2, expected2, expected1)
        rest = np.flatnonzero(kind == 0)
        now[rest] = model.ids_at(place(rest, model.bits))
        take(ranges.narrow(rest, model.frequency_from[now[rest]], model.frequency[now[rest]], model.bits))
        model.learn(now, kind)
    return grid.T.ravel()[:n]


def write_block(doc_ids: list[int], parts: list[np.ndarray], goes_on: bool = False) -> bytes:
    """A block with the given ids per document; ``goes_on`` tells that the last document continues in the next block."""
    ids = np.concatenate(parts) if parts else np.empty(0, np.int64)
    vocabulary = int(ids.max()) + 1 if len(ids) else 1
    lanes, words = pack_ids(ids, vocabulary) if len(ids) else (0, b"")
    body = np.array(doc_ids, "<i8").tobytes() + np.array([len(p) for p in parts], "<i8").tobytes() + words
    head = _HEAD.pack(_MAGIC, len(ids), vocabulary, len(parts), goes_on, len(words) // 4, lanes, len(body))
    return head + body + struct.pack("<I", zlib.crc32(head + body))


def read_blocks(data: memoryview) -> Iterator[tuple[int, np.ndarray]]:
    """Every document's id and token ids in the order of the file."""
    at, begun = 0, []
    while at < len(data):
        magic, n, vocabulary, docs, goes_on, _, lanes, size = _HEAD.unpack_from(data, at)
        end = at + _HEAD.size + size
        if magic != _MAGIC or zlib.crc32(data[at:end]) != struct.unpack_from("<I", data, end)[0]:
            raise ValueError(f"damaged block at byte {at}")
        body = data[at + _HEAD.size:end]
        doc_ids, lengths = (np.frombuffer(body, "<i8", docs, k * 8 * docs) for k in (0, 1))
        ids = unpack_ids(bytes(body[16 * docs:]), n, vocabulary, lanes) if n else np.empty(0, np.int64)
        for k, (doc_id, own) in enumerate(zip(doc_ids.tolist(), np.split(ids, np.cumsum(lengths)[:-1]))):
            begun.append(own)
            if not goes_on or k + 1 < docs:
                yield doc_id, np.concatenate(begun)
                begun = []
        at = end + 5  # the checksum and the line end after each block


class WordEncoder:
    """Ids of texts by a tokenizers vocabulary in which no token spans white space; each word is encoded once."""

    _SPACE = regex.compile(r"\s+")

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: Ids of words of letters alone, and of all other words and the signs that close a word.
        self.letters: dict[str, bytes] = {}
        self.others: dict[str, bytes] = {}
        tokens = self.tokenizer.get_vocab(True)
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[k for token, k in tokens.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        if any(c in text for text in texts for c in "\x1c\x1d\x1e\x1f"):
            # Other splits also take these four separators for white space; the vocabulary's pattern takes them for signs.
            split = pa.array([self._SPACE.split(text) for text in texts], pa.list_(pa.large_string()))
        else:
            split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._ids(words.dictionary), pa.large_binary()).take(words.indices)
        _, borders, data = ids.buffers()
        borders = np.frombuffer(borders, "<i8")[split.offsets.to_numpy()] // 4
        return np.split(np.frombuffer(data or b"", "<u4", borders[-1]), borders[1:-1])

    def _ids(self, distinct: pa.Array) -> list[bytes]:
        """The ids of distinct words: most are letters and closing signs, which are encoded apart."""
        if len(self.letters) + len(self.others) > MAX_WORDS:
            self.letters.clear()
            self.others.clear()
        words, bases = (
            strings.to_numpy(zero_copy_only=False).tolist() for strings in (distinct, pc.utf8_rtrim(distinct, characters=_CLOSING))
        )
        begin = list(map(self.letters.get, bases))
        # A view of the known words is never subtracted: that would walk through all of them.
        self._learn_letters(list({base for base, ids in zip(bases, begin) if ids is None and base.isalpha()}))
        begin = [self.letters.get(base, b"") if ids is None else ids for base, ids in zip(bases, begin)]
        rest = [word[len(base):] if ids else word for word, base, ids in zip(words, bases, begin)]
        self._learn_others([word for word in set(rest) if word not in self.others])
        return [ids + end for ids, end in zip(begin, map(self.others.__getitem__, rest))]

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters go to the tokenizer many at a time; where their ends don't show, they are left out."""
        for k in range(0, len(words), 1000):
            some = words[k:k + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                data, borders = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.letters.update(zip(some, (data[a:b] for a, b in zip(borders, borders[1:]))))

    def _learn_others(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.others[word] = np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    """Kept between the tasks of a Python worker, with the words it knows."""
    return WordEncoder(vocabulary)


def write_token_files(
    docs: DataFrame, path: str, vocabulary_file: str | None = None, block_ids: int = BLOCK_IDS, file_bytes: int = FILE_BYTES
) -> None:
    """Write the ids of all texts, each closed by ``END_ID``, to files in the new folder ``path``.

    ``docs`` has ``doc_id`` and ``text`` (null: empty).  Files and the
    documents in them are in ascending order of ``doc_id``.  The vocabulary
    defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names; its tokens may not span white space.
    """
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        doc_ids, parts, size = [], [], 0
        for doc_id, ids in _encoded(encoder, batches):
            ids = np.append(ids, U32(END_ID))
            while size + len(ids) >= block_ids:
                room = block_ids - size
                yield _one(write_block([*doc_ids, doc_id], [*parts, ids[:room]], goes_on=room < len(ids)))
                ids, doc_ids, parts, size = ids[room:], [], [], 0
            if len(ids):
                doc_ids.append(doc_id)
                parts.append(ids)
                size += len(ids)
        if parts:
            yield _one(write_block(doc_ids, parts))

    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(partitions(docs.sparkSession), text_bytes // file_bytes + 1)
    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text")).repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    # The text writer puts each block's bytes and a line end into one file per task, on any file system.
    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string").alias("value")).write.text(path)


def _one(block: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])


def _encoded(encoder: WordEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        doc_ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            doc_ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > _GROUP_CHARS:
                yield from zip(doc_ids, encoder.encode(texts))
                doc_ids, texts, size = [], [], 0
        yield from zip(doc_ids, encoder.encode(texts))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, start = [], 0
                for doc_id, ids in read_blocks(memoryview(content.as_buffer())):
                    rows.append((file, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                kinds = (pa.string(), *[pa.int64()] * 4)
                names = ["file", "doc_id", "begin", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    schema = "file string, doc_id bigint, begin bigint, n_tokens bigint, ids_crc32 bigint"
    rows = stored(spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content").mapInArrow(scan, schema), "token_files")
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("first"), F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")  # one row per file
    )
    return rows.join(F.broadcast(files), "file").select("doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
