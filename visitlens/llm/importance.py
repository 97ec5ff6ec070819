"""Importance resampling: draw documents that resemble a target collection.

Words, or runs of one to two words, are hashed into buckets.  A bucket's gain
is the logarithm of how much more frequent it is in the target texts than in
the corpus; a document's weight is the mean gain of its features, and random
noise turns the highest weights into a sample without replacement.

Frequent words are looked up: their CRC states, and the buckets of frequent
word pairs, are sent to all tasks.  Any other feature is hashed directly, which
gives the same bucket, so the lookup tables only save time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import rank_within
from .storage import stored

#: Words and pairs in the lookup tables, and different ones that a task counts at a time to find them.
FREQUENT = 20_000
COUNTED = 500_000

_OTHERS = bytes(b for b in range(128) if not chr(b).isalnum())
_FOLD = bytes.maketrans(
    _OTHERS + bytes(range(ord("A"), ord("Z") + 1)), b" " * len(_OTHERS) + bytes(range(ord("a"), ord("z") + 1))
)

FEATURES = "doc_id bigint, n_words bigint, n_features bigint, buckets array<int>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A to Z lower-cased."""
    return text.encode().translate(_FOLD).split() if text else []


class States(dict):
    """CRC states of frequent words; others are computed on the spot and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class WordBuckets(dict):
    """Buckets of frequent words; others are hashed directly."""

    def __init__(self, states: States, buckets: int):
        super().__init__((word, state % buckets) for word, state in states.items())
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        return crc32(word) % self.buckets


class PairBuckets(dict):
    """Buckets of frequent word pairs; others continue the first word's CRC state."""

    def __init__(self, pairs: list[tuple[bytes, bytes]], states: States, buckets: int):
        self.states, self.buckets = states, buckets
        super().__init__((pair, self.__missing__(pair)) for pair in pairs)

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


def frequent_features(docs: DataFrame, longest: int = 1, size: int = FREQUENT) -> list[tuple[bytes, ...]]:
    """About the ``size`` most frequent words (and word pairs, if ``longest`` is 2) of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[bytes, ...]] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                words = words_of(text.as_py())
                for n in range(1, longest + 1):
                    seen.update(zip(*(words[k:] for k in range(n))))
                if len(seen) > COUNTED:
                    seen = Counter(dict(seen.most_common(COUNTED // 2)))
        top = seen.most_common(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(f) for f, _ in top], pa.list_(pa.binary())), pa.array([n for _, n in top], pa.int64())],
            ["feature", "n"],
        )

    counted = docs.select("text").mapInArrow(count, "feature array<binary>, n bigint")
    top = counted.groupBy("feature").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "feature").limit(size)
    return [tuple(bytes(word) for word in row.feature) for row in top.collect()]


def hashed_features(docs: DataFrame, frequent: list[tuple[bytes, ...]], longest: int, buckets: int) -> DataFrame:
    """Every document's features as bucket numbers, repeats included."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = States((f[0], crc32(f[0])) for f in sent.value if len(f) == 1)
        of_word = WordBuckets(states, buckets)
        of_pair = PairBuckets([f for f in sent.value if len(f) == 2], states, buckets)
        for batch in batches:
            n_words, found = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                own = list(map(of_word.__getitem__, words))
                if longest == 2:
                    own.extend(map(of_pair.__getitem__, zip(words, words[1:])))
                n_words.append(len(words))
                found.append(np.array(own, np.int32))
            sizes = [len(own) for own in found]
            flat = np.concatenate(found) if found else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(flat)),
            ], ["doc_id", "n_words", "n_features", "buckets"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(run, FEATURES)


def bucket_totals(features: DataFrame, buckets: int) -> list[int]:
    """How many features all documents together have in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("buckets").flatten().to_numpy(), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    totals = [0] * buckets
    rows = features.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed frequency ratio, target to corpus, rounded down."""
    size = len(corpus)
    s, t = float(sum(corpus) + size), float(sum(target) + size)
    return np.array([
        math.floor(1000 * math.log((own_t + 1) * s / ((own_s + 1) * t))) for own_s, own_t in zip(corpus, target)
    ], np.int64)


def mean_gains(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Every document's ``weight``: the mean gain of its features, rounded down (0 without features)."""
    sent = features.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column("buckets")
            sums = np.concatenate(([0], np.cumsum(sent.value[buckets.flatten().to_numpy()])))
            ends = np.concatenate(([0], np.cumsum(batch.column("n_features").to_numpy())))
            weights = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(np.diff(ends), 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_words", "n_features")), pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return features.mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10, min_words: int = 20,
    seed: int = 2024, frequent: int = FREQUENT,
) -> DataFrame:
    """Draw ``percent`` % of the documents with ``min_words`` words or more, preferring those that resemble ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns
    are ignored.  One row per row of ``docs``: ``doc_id, n_features, weight,
    score, rank``; ``rank`` counts from 1 by falling score, ties by ``doc_id``,
    and is null for documents not drawn.  Null and empty texts have no
    features and weight 0.  Repeated rows are drawn independently of each
    other but with equal noise.  ``longest`` is 1 (words) or 2 (words and pairs).
    """
    if longest not in (1, 2):
        raise ValueError("longest must be 1 or 2")
    lookup = frequent_features(docs, longest, frequent)
    features = stored(hashed_features(docs, lookup, longest, buckets), "hashed_features")
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), lookup, longest, buckets)
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(wanted, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    return draw(stored(mean_gains(features, gains).withColumn("score", F.col("weight") + noise), "scores"), percent, min_words)


def draw(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Number the highest scores.

    Scores are whole numbers within a narrow range, so counting them gives the
    lowest drawn score, and only rows from there on are sorted.
    """
    eligible = F.col("n_words") >= min_words
    counts = sorted(scored.where(eligible).groupBy("score").count().collect(), reverse=True)
    wanted = sum(row[1] for row in counts) * percent // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*result, F.lit(None).cast("bigint").alias("rank"))
    above, lowest = 0, None
    for lowest, n in counts:
        above += n
        if above >= wanted:
            break
    candidate = eligible & (F.col("score") >= lowest)
    ranked = rank_within(
        scored.where(candidate).withColumn("_all", F.lit(0)), "_all", [F.desc("score"), F.col("doc_id"), F.col("n_features")]
    )
    rank = F.when(F.col("rank") < wanted, F.col("rank") + 1)
    return ranked.select(*result, rank.alias("rank")).union(
        scored.where(~candidate).select(*result, F.lit(None).cast("bigint"))
    )
