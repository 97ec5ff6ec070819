"""The whole corpus pipeline on a small made-up folder with odd rows."""

import os
import random

import corpus_pipeline
from visitlens.llm import bpe


def made_up_text(rng, words=80):
    return " ".join("".join(rng.choice("aeioubdklmnprst") for _ in range(rng.randint(2, 9))) for _ in range(words))


def write(spark, folder, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    texts = [made_up_text(rng) for _ in range(12)]
    leak, passage = made_up_text(rng, 25), made_up_text(rng, 40)
    docs = [(k, text, "xx", "s") for k, text in enumerate(texts)]
    docs += [
        (100, None, "xx", "s"), (101, "", None, None), (102, "12 34 !?", "xx", None),  # no language
        (103, texts[3], "xx", "s"), (104, texts[4] + " more", None, "s"),  # copies
        (105, f"{made_up_text(rng)} {leak} {made_up_text(rng)}", "xx", "s"),  # holds a benchmark item
        (106, f"first {passage} end", "xx", "s"), (107, f"{texts[5][::-1]} {passage} {texts[6][::-1]}", "xx", "s"),  # a passage in two texts
        (108, made_up_text(rng, 100_000), "xx", "s"),
    ]
    write(spark, tmp_path, docs, [(1, leak), (2, None)])
    found = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(12), 106, 107, 108}
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        encoder = bpe.ByteBpe(file.read())
    text = lambda doc_id: encoder.decode(b"".join(k.to_bytes(4, "little") for k in found[doc_id]))
    assert all(text(k) == texts[k] for k in range(12)) and text(106) == f"first {passage} end"
    assert passage[20:-20] not in text(107) and text(107).startswith(texts[5][::-1]) and text(107).endswith(texts[6][::-1])


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
