"""Groups of near-duplicate documents and vectors against a comparison of all pairs."""

import itertools
import math
import random
import re

import numpy as np
import pytest

from visitlens.llm.components import connected_components
from visitlens.llm import embedding_duplicates
from visitlens.llm.embedding_duplicates import link_vectors
from visitlens.llm.groups import lowest_linked
from visitlens.llm.near_duplicates import near_duplicates


def lowest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_documents_match_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghijklmnopq") + rng.choice("xyz") for _ in range(n)) for n in (1, 2, 5, 40, 90, 200)]
    rows = [(-5, None), (-4, ""), (-3, " \t\n"), (-2, "One"), (-1, "one ")]
    for k in range(250):
        words = rng.choice(base).split()
        for _ in range(rng.choice([0, 0, 1, 3, 8])):
            words[rng.randrange(len(words))] = rng.choice(["new", "é", "Other"])
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    for size in (2, 5):
        sets = {i: shingles(t, size) for i, t in rows}
        links = [
            (a, b) for a, b in itertools.combinations(sets, 2)
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ]
        expected = lowest_reachable(sets, links)
        found = {r.doc_id: r for r in near_duplicates(docs, size).collect()}
        assert {i: r.component_id for i, r in found.items()} == expected
        assert all(r.n_shingles == len(sets[i]) and r.kept == (expected[i] == i) for i, r in found.items())


def test_similar_pairs_among_thousands_with_the_same_words(spark):
    rng = random.Random(11)
    passages = [[f"p{k}w{n}" for n in range(12)] for k in range(14)]  # every document is made of the same passages
    rows = []
    for k in range(700):
        words = [w for passage in rng.sample(passages, 5) for w in passage]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:-2]))]
    short = "one two three four five six".split()
    rows += [(5000 + k, " ".join(short + [f"end{k}"])) for k in range(400)] + [(6000, " ".join(short))]
    sets = {i: shingles(t, 2) for i, t in rows}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == lowest_reachable(sets, links)


def test_each_of_many_filled_in_forms_finds_its_only_copy(spark):
    rng = random.Random(7)
    fields = [[[f"f{f}a{a}w{n}" for n in range(6)] for a in range(3)] for f in range(20)]
    rows = []
    for k in range(1500):
        words = [w for answers in fields for w in rng.choice(answers)]
        copy = list(words)
        for place in rng.sample(range(len(words)), 4):
            copy[place] = f"new{k}"
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(copy))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    sets = [shingles(text, 2) for _, text in rows]
    column = {shingle: k for k, shingle in enumerate(set().union(*sets))}
    holds = np.zeros((len(sets), len(column)), np.float32)
    for row, own in zip(holds, sets):
        row[[column[shingle] for shingle in own]] = 1
    common, sizes = holds @ holds.T, holds.sum(1)
    links = np.argwhere(np.triu(100 * common >= 80 * (sizes[:, None] + sizes - common), 1)).tolist()
    assert {r.doc_id: r.component_id for r in found} == lowest_reachable(range(len(rows)), links)


def test_vectors_match_all_pairs(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(k, [x + rng.gauss(0, 0.12) for x in rng.choice(centres)]) for k in range(200)]
    rows += [(200, rows[0][1]), (201, None), (202, [0.0] * 8), (203, [math.nan] * 8), (204, [None] * 8), (205, []), (206, [1.0])]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    links = [(a, b) for (a, v), (b, w) in itertools.combinations(rows[:201], 2) if cosine(v, w) >= 0.95]
    assert len(found) == len(rows)
    assert {i: r.component_id for i, r in found.items()} == lowest_reachable(found, links)
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in pair for pair in links) for i in found}


@pytest.mark.parametrize("dimensions, spread", [(16, 16), (64, 64), (384, 12)])
def test_links_across_cells_match_all_pairs(spark, monkeypatch, dimensions, spread):
    """Ten cells and more; the vectors of the last case differ in few directions only."""
    monkeypatch.setattr(embedding_duplicates, "CELL_VECTORS", 400)
    rng = np.random.default_rng(dimensions)
    base = rng.normal(size=(3000, spread))
    copies = base[:1500] + rng.normal(size=(1500, spread)) * 0.28 * rng.uniform(0.3, 1.3, (1500, 1))
    vectors = np.concatenate((base, copies)) @ np.linalg.qr(rng.normal(size=(dimensions, spread)))[0].T
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    assert linked.sum() > 1000
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(8)).collect()}
    assert [found[k].n_links for k in range(len(rows))] == linked.sum(1).tolist()
    assert [found[k].component_id for k in range(len(rows))] == lowest_linked(linked).tolist()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


def test_empty_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
