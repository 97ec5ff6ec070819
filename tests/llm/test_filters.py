"""Language identification, benchmark overlaps, licences and shards on small made-up rows."""

import itertools
import random
import textwrap
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from tests.oracle import data_root
from visitlens.llm.decontamination import SeedIndex, find_overlaps, without_overlaps
from visitlens.llm.kd_sharding import shard_documents
from visitlens.llm.language_id import UNKNOWN, fit_languages, identify
from visitlens.llm.licence_texts import TEXTS
from visitlens.llm.licences import scan_licences
from visitlens.sources.tables import read_table


def test_language_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs.where(held_out), fit_languages(docs.where(~held_out))).join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (4, "12 !?", "en"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = fit_languages(docs)
    assert {r.doc_id: r.lang_pred for r in identify(docs, models).collect()} == {1: "en", 2: "de", 3: UNKNOWN, 4: UNKNOWN, 5: UNKNOWN}
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {UNKNOWN}


def test_benchmark_items_are_found_with_substitutions(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    item = [word() for _ in range(30)]
    changed = [w if k % 9 else word() for k, w in enumerate(item)]
    around = lambda words: " ".join([word() for _ in range(20)] + words + [word() for _ in range(20)])
    rows = [
        (1, around(item)), (2, around(changed).upper()), (3, around([])), (4, around(item[:7])), (5, None), (6, ""),
        (7, ", ".join(item[5:20])), (1, around([])),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(9, " ".join(item)), (10, "a b"), (11, None)], "item_id long, text string")
    for size in (16 << 20, 50):
        found = find_overlaps(docs, items, block_bytes=size)
        assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 9), (2, 9), (7, 9)]
    assert sorted(r.doc_id for r in without_overlaps(docs, found).collect()) == [3, 4, 5, 6]
    assert find_overlaps(docs, items.limit(0)).count() == 0


def test_every_allowed_choice_of_changed_words_is_found():
    for n, changes in ((15, 2), (16, 1), (16, 3), (18, 2), (20, 3), (25, 5)):
        places = list(itertools.combinations(range(n), changes))
        places = places[::max(1, len(places) // 600)] + [tuple(range(4, n, 5))[:changes]]
        item = [f"w{k}" for k in range(n)]
        texts = [" ".join(["before", *("new" if k in changed else w for k, w in enumerate(item)), "after"]) for changed in places]
        index = SeedIndex(pa.table({"item_id": [1], "text": [" ".join(item)]}), 13, 0.8)
        found = index.overlaps(pa.record_batch({"doc_id": range(len(texts)), "text": texts})).to_pylist()
        assert [row["doc_id"] for row in found] == list(range(len(texts)))
        assert all(row["equal_words"] >= 13 and row["equal_words"] >= 0.8 * row["overlap_words"] for row in found)


def test_licences_however_they_are_written(spark):
    mit = "Copyright (c) 2020 A. Person\n" + TEXTS["MIT"].replace("\n", " ").upper().replace("COPIES", "copies")
    rows = [
        (1, mit), (2, TEXTS["ISC"] + " more"), (3, "Text.\nThis work is licensed under the GNU General Public Licence, version 3.\n"),
        (4, None), (5, ""), (6, "Copyright 2020"),
    ]
    found = {r.doc_id: (r.licence, r.notices) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1][0] == "MIT" and found[3] == (None, ["GPL-3.0"])
    assert found[2] == found[4] == found[5] == found[6] == (None, [])


def test_licence_files_as_they_are_distributed(spark):
    # The holders are made up for the test.
    wrapped = lambda text, width: "\n".join(textwrap.wrap(" ".join(text.split()), width))
    isc = TEXTS["ISC"].replace("above copyright", "above\ncopyright")
    rows = [
        ("MIT", "MIT License\n\nCopyright (c) 2020 A. Person\n\n" + wrapped(TEXTS["MIT"], 78)),
        ("MIT", "The MIT License (MIT)\nCopyright Some Authors\n" + TEXTS["MIT"]),
        ("ISC", "ISC License\n\nCopyright 2019, A. Person\n" + isc),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, A. Person\nAll rights reserved.\n" + TEXTS["BSD-3-Clause"]),
    ]
    folder = Path("/usr/share/common-licenses")
    for name, file in (("Apache-2.0", "Apache-2.0"), ("GPL-3.0", "GPL-3"), ("LGPL-2.1", "LGPL-2.1"), ("MPL-2.0", "MPL-2.0")):
        if (folder / file).exists():
            rows.append((name, (folder / file).read_text()))
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.licence for r in scan_licences(docs).collect()} == {k: name for k, (name, _) in enumerate(rows)}


def test_shards_are_even_and_slots_gapless(spark):
    docs = read_table(spark, data_root("sf0.01"), "documents")
    rows = shard_documents(docs, 7).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text.encode() for r in docs.select("doc_id", "text").collect()}
    sizes, slots = [0] * 7, [[] for _ in range(7)]
    for row in rows:
        assert (row.size, row.text_crc32) == (len(texts[row.doc_id]) + 16, zlib.crc32(texts[row.doc_id]))
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    assert all(sorted(own) == list(range(len(own))) for own in slots)


def test_shards_of_few_or_equal_documents(spark):
    rows = [(k, "same", None, "s") for k in range(50)] + [(60, None, 5, None), (60, None, 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, source string")
    found = shard_documents(docs, 4).collect()
    counts = [sum(r.shard == k for r in found) for k in range(4)]
    assert sum(counts) == 52 and max(counts) - min(counts) <= 3
    assert shard_documents(docs.limit(0), 4).count() == 0 and shard_documents(docs.limit(2), 40).count() == 2
