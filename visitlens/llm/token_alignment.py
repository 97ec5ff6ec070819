"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes, so two tokens are linked where they share
bytes, and every place where both end a token closes a group.  Long stretches
are cut alike: there the token ends of one side equal those of the other at a
constant shift of the index.  Such stretches are skipped by comparing ever
longer pieces; only the groups between them are walked token by token.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import WORDS, byte_of_letter
from .storage import stored

#: Linked id pairs whose counts are sent to all tasks; the counts of rarer pairs are joined by a shuffle.
COMMON_LINKS = 1_000_000
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 500_000
#: Texts of groups kept at a time.
KEPT_NAMES = 500_000

_SHIFT = 16  # a link is its first id times 2**16 plus its second
ALIGNED = (
    "row_id bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "links map<bigint,int>"
)


class Tokenizers:
    """The byte-level BPE of a JSON file, and a SentencePiece model, with the bytes of their tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        spec = json.loads(vocabulary)
        byte = byte_of_letter()
        special = {token["content"] for token in spec.get("added_tokens", [])}
        ranks = {bytes(byte[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.sizes_a = {k: len(token) for token, k in ranks.items()}
        self.names = GroupNames()
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(self.b.id_to_piece(list(range(len(self.b)))))
        ]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int], list[int], list[int]]]:
        """Each text's ids and the byte offsets where they end, for both; nothing where either changes the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = (" " + text).encode()
            a = self.a.encode_ordinary(" " + text)
            parts_b = list(map(self.bytes_b.__getitem__, b))
            if text and self.a.decode_bytes(a) == whole == b"".join(parts_b):
                yield a, b, list(accumulate(map(self.sizes_a.__getitem__, a))), list(accumulate(map(len, parts_b)))
            else:
                yield [], [], [], []


class GroupNames(dict):
    """The text ``a|b`` of a group of one token each, made once per link."""

    def __missing__(self, link: int) -> str:
        if len(self) >= KEPT_NAMES:
            self.clear()
        name = self[link] = f"{link >> _SHIFT}|{link & (1 << _SHIFT) - 1}"
        return name


def equal_stretch(a: list[int], b: list[int], i: int, j: int) -> int:
    """How many ends from ``a[i]`` and ``b[j]`` on are equal; the compared pieces double until they differ."""
    n, step, size = 0, 8, len(a)
    while i + n < size and a[i + n:i + n + step] == b[j + n:j + n + step]:
        n += step
        step *= 2
    while step > 1:
        step //= 2
        if a[i + n:i + n + step] == b[j + n:j + n + step]:
            n += step
    return min(n, size - i)


def irregular_groups(ends_a: list[int], ends_b: list[int]) -> tuple[list[tuple[int, int, int, int]], list[int], list[int]]:
    """The groups of more than two tokens as ``(from_a, to_a, from_b, to_b)``, and the indexes of the tokens linked there."""
    groups, linked_a, linked_b = [], [], []
    i = j = 0
    while i < len(ends_a):
        end_a, end_b = ends_a[i], ends_b[j]
        if end_a == end_b:
            n = equal_stretch(ends_a, ends_b, i, j)
            i, j = i + n, j + n
            continue
        from_a, from_b = i, j
        linked_a.append(i)
        linked_b.append(j)
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
            linked_a.append(i)
            linked_b.append(j)
        i, j = i + 1, j + 1
        groups.append((from_a, i, from_b, j))
    return groups, linked_a, linked_b


def align(a: list[int], b: list[int], ends_a: list[int], ends_b: list[int], names: dict[int, str]) -> tuple[list[str], np.ndarray]:
    """The groups of both id lists as text (``a1,a2|b1``), and all links as numbers.

    Outside the irregular groups, both sides have the same number of tokens,
    and the first belongs to the first, the second to the second, and so on.
    """
    irregular, linked_a, linked_b = irregular_groups(ends_a, ends_b)
    ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
    alone_a, alone_b = np.ones(len(a), bool), np.ones(len(b), bool)
    alone_a[linked_a] = alone_b[linked_b] = False
    single = ids_a[alone_a] << _SHIFT | ids_b[alone_b]
    single_names = list(map(names.__getitem__, single.tolist()))
    groups: list[str] = []
    done = taken = 0  # tokens of a, and single groups, that ``groups`` covers
    for from_a, to_a, from_b, to_b in irregular:
        before = taken + from_a - done
        groups += single_names[taken:before]
        groups.append(",".join(map(str, a[from_a:to_a])) + "|" + ",".join(map(str, b[from_b:to_b])))
        done, taken = to_a, before
    groups += single_names[taken:]
    return groups, np.concatenate((single, ids_a[linked_a] << _SHIFT | ids_b[linked_b]))


@lru_cache(maxsize=1)
def _tokenizers(vocabulary: str, model: bytes) -> Tokenizers:
    """Kept between the tasks of a Python worker."""
    return Tokenizers(vocabulary, model)


def align_documents(docs: DataFrame, vocabulary_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Every document's alignment: numbers of tokens, groups and links, a digest of the groups, and its different links."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(vocabulary_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(model_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast((vocabulary, file.read()))

    def rows(ids: list[tuple], texts: list[str]) -> pa.RecordBatch:
        tokenizers = _tokenizers(*sent.value)
        found, keys, times, offsets = [], [], [], [0]
        for (row_id, doc_id), (a, b, ends_a, ends_b) in zip(ids, tokenizers.encode(texts)):
            groups, links = align(a, b, ends_a, ends_b, tokenizers.names)
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
            found.append((row_id, doc_id, len(a), len(b), len(groups), len(links), digest))
            different, own_times = np.unique(links, return_counts=True)
            keys.append(different)
            times.append(own_times)
            offsets.append(offsets[-1] + len(different))
        columns = [pa.array(c, kind) for c, kind in zip(zip(*found), [*[pa.int64()] * 6, pa.string()])]
        columns.append(pa.MapArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys)), pa.array(np.concatenate(times).astype(np.int32))
        ))
        return pa.RecordBatch.from_arrays(
            columns, ["row_id", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for row_id, doc_id, text in zip(batch.column("row_id").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append((row_id, doc_id))
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= GROUP_CHARS:
                    yield rows(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield rows(ids, texts)

    numbered = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("bigint"), "text")
    return numbered.mapInArrow(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """``(link, documents, is_best)``: how many documents hold a link, and whether its first id has no more frequent one."""
    counts = aligned.select(F.explode("links").alias("link", "times")).groupBy("link").agg(F.count(F.lit(1)).alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("link", _SHIFT)))
    return counts.withColumn("is_best", F.col("documents") == most)


def align_tokenizers(
    docs: DataFrame, vocabulary_file: str | None = None, model_file: str | None = None, common_links: int = COMMON_LINKS
) -> DataFrame:
    """Align both tokenizers over every text and rate each document's links by how common they are.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  One row
    per row of ``docs``: ``doc_id, n_a, n_b, n_groups, n_links``, ``n_best``
    (links that are the most frequent partner of their first id, by documents;
    ties included), ``count_sum`` (documents per link, summed) and
    ``groups_sha256``.  Texts that are null, empty or changed by a tokenizer
    count 0 everywhere and have an empty digest.
    """
    aligned = stored(align_documents(docs, vocabulary_file, model_file), "aligned_tokens")
    counts = stored(count_links(aligned), "link_counts")
    different, held = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("documents"), F.lit(0))).first()
    # At most ``common_links`` links can be in more documents than this.
    limit = held // common_links if different > common_links else 0
    common = F.broadcast(counts.where(F.col("documents") > limit))
    summary = ["row_id", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    rated = aligned.select(*summary, F.explode_outer("links").alias("link", "times")).join(common, "link", "left")
    sums = [
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.coalesce(F.col("documents") * F.col("times"), F.lit(0))).alias("count_sum"),
    ]
    found = rated.groupBy(*summary).agg(*sums)
    if limit:
        rare = counts.where(F.col("documents") <= limit)
        links = aligned.select("row_id", F.explode("links").alias("link", "times"))
        more = links.join(rare, "link").groupBy("row_id").agg(*sums)
        more = more.select("row_id", F.col("n_best").alias("more_best"), F.col("count_sum").alias("more_sum"))
        found = found.join(more, "row_id", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
        })
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
