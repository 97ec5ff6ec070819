"""Byte-level BPE encoding by a walk over the trie of distinct words.

The BPE encoding of a word's prefix ends in exactly one token, and which one
follows from the last tokens of its shorter prefixes: a token fits after
another if merging the two side by side leaves them as they are.  Sorted
words visit the trie of their letters depth first, so the last tokens along
the current path are kept and every shared prefix is computed once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .memory import releasing

#: How texts are split before merging: contractions, letters, numbers, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNKS = regex.compile(r" (?=\S)")
LOOSE_SPACE = regex.compile(r" (?:\s|$)")

#: Encodings kept between groups of texts; beyond it they are computed anew.  Words are only looked up for new chunks, so few are enough.
MAX_WORDS = 50_000
MAX_CHUNKS = 300_000
MAX_PAIRS = 250_000
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 500_000

RESULT = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def byte_of_letter() -> dict[str, int]:
    """Vocabulary files show each byte as a letter: printable Latin-1 as itself, the others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary (the content of its JSON file)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        byte = byte_of_letter()
        self.ids = {bytes(byte[c] for c in token): k for token, k in spec["model"]["vocab"].items()}
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
        merges = [tuple(bytes(byte[c] for c in part) for part in pair) for pair in pairs]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        self.codes = {token: k.to_bytes(4, "little") for token, k in self.ids.items()}
        lengths: dict[bytes, set[int]] = {}
        for token in self.ids:
            lengths.setdefault(token[-3:], set()).add(len(token))
        #: Lengths of the tokens that end in three given bytes, the longest first; all may be followed by 2 and 1.
        self.lengths = {end: (*sorted(own - {1, 2}, reverse=True), 2, 1) for end, own in lengths.items()}
        self.special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        self.pieces = {k: token for token, k in self.ids.items()} | {k: text.encode() for text, k in self.special.items()}
        strings = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, strings)) + ")") if strings else None
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether two tokens side by side stay as they are.

        Undoes their merges at the common border, the latest first.  The parts
        that meet there merge if their own merge comes before the one that
        takes either of them into a larger part; of equal merges the left one
        comes first.
        """
        key = before, token
        known = self.fits.get(key)
        if known is not None:
            return known
        left, right, taken = before, token, float("inf")
        while True:
            if self.ranks.get((left, right), taken) < taken:
                known = False
                break
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left is None and made_right is None:
                known = True
                break
            if made_right is None or made_left is not None and made_left[0] > made_right[0]:
                taken, left = made_left[0], made_left[2]
            else:
                taken, right = made_right[0] + 0.5, made_right[1]
        self.fits[key] = known
        return known

    def learn(self, words: Iterable[str]) -> None:
        """Add the encodings of ``words``, going depth first through the trie of their bytes."""
        if len(self.fits) > MAX_PAIRS:
            self.fits.clear()
        codes_of, fits, lengths, short = self.codes, self.fits, self.lengths, (2, 1)
        path, last, codes = b"", [b""], [b""]
        for word, text in sorted((word.encode(), word) for word in words):
            shared, limit = 0, min(len(path), len(word))
            while shared < limit and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], codes[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in lengths.get(word[max(0, end - 3):end], short):
                    start = end - size
                    if start < 0:
                        continue
                    token = word[start:end]
                    if token in codes_of:
                        if start:
                            pair = last[start], token
                            if not (fits[pair] if pair in fits else self._fits(*pair)):
                                continue
                        last.append(token)
                        codes.append(codes[start] + codes_of[token])
                        break
            path = word
            self.words[text] = codes[-1]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; special tokens are recognised in texts."""
        parts = [
            [text] if not any(s in text for s in self.special) else self.split_special.split(text) for text in texts
        ]
        # A space before a visible character always starts a word.
        chunks = [CHUNKS.split(part) if LOOSE_SPACE.search(part) else part.split(" ") for own in parts for part in own[::2]]
        if len(self.chunks) > MAX_CHUNKS:
            self.chunks.clear()
        new: set[str] = set()
        for own in chunks:
            new.update(own[1:])
        # A view of what is known is never subtracted: that would walk through all of it.
        new = {chunk for chunk in new if chunk not in self.chunks}
        first = [WORDS.findall(own[0]) for own in chunks]
        rest = {chunk: WORDS.findall(" " + chunk) for chunk in new}
        words = {word for own in first for word in own}.union(*rest.values())
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        self.learn([word for word in words if word not in self.words])
        code, chunk_code = self.words.__getitem__, self.chunks.__getitem__
        self.chunks.update((chunk, b"".join(map(code, own))) for chunk, own in rest.items())
        codes = (b"".join(map(code, own)) + b"".join(map(chunk_code, more[1:])) for own, more in zip(first, chunks))
        return [
            b"".join(self.special[part].to_bytes(4, "little") if k % 2 else next(codes) for k, part in enumerate(own))
            for own in parts
        ]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; byte sequences that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Encode and decode every text: one row per document with token count and digests of ids and decoded text.

    ``docs`` has ``doc_id`` and ``text`` (null: empty, no tokens);
    ``vocabulary_file`` is read here and sent to the executors, and defaults
    to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    def digests(encoder: ByteBpe, ids: list, texts: list[str]) -> pa.RecordBatch:
        codes = encoder.encode(texts)
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()),
            pa.array([len(code) // 4 for code in codes], pa.int64()),
            pa.array([hashlib.sha256(code).hexdigest() for code in codes], pa.string()),
            pa.array([hashlib.sha256(encoder.decode(code).encode()).hexdigest() for code in codes], pa.string()),
        ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_encoded(docs, digests, RESULT, vocabulary_file)


def tokenize(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and its ``token_ids`` (null text: none)."""
    def ids_of(encoder: ByteBpe, ids: list, texts: list[str]) -> pa.RecordBatch:
        codes = encoder.encode(texts)
        flat = pa.array(np.frombuffer(b"".join(codes), "<u4").astype(np.int32))
        offsets = pa.array(np.cumsum([0, *(len(code) // 4 for code in codes)]), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "token_ids"])

    return map_encoded(docs, ids_of, "doc_id bigint, token_ids array<int>", vocabulary_file)


def map_encoded(docs: DataFrame, make, schema: str, vocabulary_file: str | None = None) -> DataFrame:
    """Apply ``make(encoder, doc_ids, texts)`` to the documents in groups of bounded size."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe(sent.value)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            start, size = 0, 0
            for k in range(len(ids)):
                size += len(texts[k].as_py() or "")
                if size >= GROUP_CHARS or k + 1 == len(ids):
                    yield make(encoder, ids[start:k + 1], [text or "" for text in texts[start:k + 1].to_pylist()])
                    start, size = k + 1, 0

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(run, schema)
