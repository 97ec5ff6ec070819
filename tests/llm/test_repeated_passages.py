"""Removal of repeated passages against a table of all windows, and suffix arrays against sorting."""

import hashlib
import random

import numpy as np

from visitlens.llm import repeated_passages
from visitlens.llm.repeated_passages import maximal_repeats, removal_report, suffix_array, without_repeats


def by_windows(rows, size=100):
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for k in range(len(data) - size + 1):
            if data[k:k + size] in seen:
                removed[k:k + size] = b"\1" * size
            seen.add(data[k:k + size])
        kept = bytes(x for x, gone in zip(data, removed) if not gone)
        runs = sum(gone and not (k and removed[k - 1]) for k, gone in enumerate(removed))
        found[doc_id] = len(data), sum(removed), runs, hashlib.sha256(kept).hexdigest()
    return found


def made_up_documents():
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("abcdeé fgh") for _ in range(n))
    passages = [text(n) for n in (99, 100, 101, 130, 400)]
    rows = [(2000, None), (2001, ""), (2002, "é" * 400)]
    for k in range(120):
        parts = [
            rng.choice([text(rng.choice([0, 1, 30, 200])), rng.choice(passages), rng.choice(passages)[:rng.randint(80, 400)],
                        "ab" * rng.choice([10, 60, 300]), "x" * rng.choice([99, 100, 101, 250])])
            for _ in range(rng.choice([0, 1, 2, 4]))
        ]
        rows.append((k * 7 % 1009, "".join(parts)))
    return rows


def test_removal_matches_all_windows(spark, monkeypatch):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for hot_key in (5000, 1):
        monkeypatch.setattr(repeated_passages, "_HOT_KEY", hot_key)
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in removal_report(docs).collect()}
        assert found == by_windows(rows)


def test_cut_texts_keep_other_columns_and_whole_characters(spark):
    passage = "é" + "word " * 30
    rows = [(1, passage, "a"), (2, "è" + passage[1:] + "end", "b"), (3, None, None)]
    found = {r.doc_id: r for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    assert found[3].text is None and found[2].spans == "b"
    assert found[2].text.startswith("è") and found[2].text.endswith("end") and len(found[2].text) < 20


def test_suffix_array_and_repeats():
    for seed in range(60):
        symbols = np.random.default_rng(seed).integers(0, 3, 1 + seed)
        own = symbols.tolist()
        order, common = suffix_array(symbols)
        assert order.tolist() == sorted(range(len(own)), key=lambda k: own[k:])
        repeats = {(length, tuple(sorted(places.tolist()))) for length, places in maximal_repeats(symbols, 2)}
        for length, places in repeats:
            assert len({tuple(own[k:k + length]) for k in places}) == 1
            assert len({own[k - 1] if k else None for k in places}) > 1
