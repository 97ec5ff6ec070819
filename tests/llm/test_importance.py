"""Importance resampling against a plain computation with regular expressions and dictionaries."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from visitlens.llm import importance


def expected_rows(docs, target, longest, buckets, percent, min_words, seed):
    def features(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    s, t = Counter(b for _, _, own in found for b in own), Counter(b for text in target for b in features(text)[1])
    size_s, size_t = s.total() + buckets, t.total() + buckets
    rows = {}
    for doc_id, n_words, own in found:
        gains = [math.floor(1000 * math.log((t[b] + 1) * size_s / ((s[b] + 1) * size_t))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[doc_id] = [n_words, len(own), weight, score, None]
    order = sorted((doc_id for doc_id, row in rows.items() if row[0] >= min_words), key=lambda d: (-rows[d][3], d))
    for rank, doc_id in enumerate(order[:len(order) * percent // 100], 1):
        rows[doc_id][4] = rank
    return {doc_id: tuple(row[1:]) for doc_id, row in rows.items()}


def made_up_texts(n):
    rng = random.Random(3)
    words = ["visit", "Store", "x1", "été", "漢字", "a", "THE", "the", "of", *(f"w{k}" for k in range(200))]
    signs = [" ", "  ", "\n", "-", "'", "\x00", "\x1c", "_"]
    return ["".join(rng.choice(words) + rng.choice(signs) for _ in range(rng.choice([0, 1, 15, 25, 80]))) for _ in range(n)]


@pytest.mark.parametrize("longest, frequent", [(1, 20_000), (1, 5), (2, 50)])
def test_equals_plain_computation(spark, longest, frequent):
    texts = [None, "", "?!", "the " * 100_000, *made_up_texts(300)]
    docs = [(7 * k - 20, text) for k, text in enumerate(texts)]
    target = [None, "", *made_up_texts(20)]
    found = importance.resample(
        spark.createDataFrame([(d, t, "kept out") for d, t in docs], "doc_id long, text string, weight string").repartition(5),
        spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"),
        longest=longest, buckets=500, percent=30, min_words=20, seed=9, frequent=frequent,
    )
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected_rows(docs, target, longest, 500, 30, 20, 9)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    text = " ".join(f"w{k}" for k in range(30))
    assert importance.resample(none, none).collect() == []
    twice = importance.resample(spark.createDataFrame([(1, text), (1, text), (2, "short")], "doc_id long, text string"), none, percent=100)
    assert sorted((r.doc_id, r.rank or 0) for r in twice.collect()) == [(1, 1), (1, 2), (2, 0)]


def test_frequent_words_are_counted_over_all_partitions(spark):
    docs = spark.createDataFrame([("b a a",), ("a b c",), (None,)], "text string").repartition(3)
    assert importance.frequent_features(docs, 1, 2) == [(b"a",), (b"b",)]
    assert (b"a", b"b") in importance.frequent_features(docs, 2, 10)
