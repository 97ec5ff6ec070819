"""Token alignment against a plain comparison of all token spans."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from visitlens.llm import token_alignment
from visitlens.llm.bpe import byte_of_letter


def spans(parts):
    at, found = 0, []
    for part in parts:
        found.append((at, at + len(part)))
        at += len(part)
    return found


def expected_rows(docs):
    folder = os.environ["TOKENIZER_DIR"]
    a_of = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_of.encode_special_tokens = True
    b_of = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = byte_of_letter()
    found = {}
    for doc_id, text in docs:
        whole = " " + (text or "")
        a, b = a_of.encode(whole, add_special_tokens=False).ids, b_of.encode(text or "")
        bytes_a = [bytes(byte[c] for c in a_of.id_to_token(k)) for k in a]
        pieces = [b_of.id_to_piece(k) for k in b]
        bytes_b = [bytes.fromhex(p[3:5]) if b_of.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, pieces)]
        if not text or not b"".join(bytes_a) == whole.encode() == b"".join(bytes_b):
            found[doc_id] = [], [], [], []
            continue
        spans_a, spans_b = spans(bytes_a), spans(bytes_b)
        links = [(x, y) for x, (f, t) in zip(a, spans_a) for y, (g, u) in zip(b, spans_b) if f < u and g < t]
        groups, start = [], 0
        for end in sorted({t for _, t in spans_a} & {u for _, u in spans_b}):
            sides = [",".join(str(k) for k, (f, t) in zip(ids, own) if start <= f and t <= end) for ids, own in ((a, spans_a), (b, spans_b))]
            groups.append("|".join(sides))
            start = end
        found[doc_id] = a, b, groups, links
    counts = Counter(link for *_, links in found.values() for link in set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return {doc_id: (
        len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[0]] for link in links),
        sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
    ) for doc_id, (a, b, groups, links) in found.items()}


def odd_texts():
    rng = random.Random(5)
    words = ["the", "store", "Besucher", "été", "漢字", "x²", "don't", "1234567", "😀", "ththre", "tion", "  ", "\n", "\t", "|", "é"]
    texts = [rng.choice([" ", ""]).join(rng.choice(words) for _ in range(rng.choice([1, 2, 30, 120]))) for _ in range(150)]
    return [None, "", " ", "▁ changes", "<s>a</s> <|endoftext|> <unk>", "\x00", " " * 500, "a" * 3000, *texts]


@pytest.mark.parametrize("common_links", [1_000_000, 20])
def test_equals_plain_comparison(spark, common_links):
    docs = [(3 * k, text) for k, text in enumerate(odd_texts())]
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, links string").repartition(4)
    found = token_alignment.align_tokenizers(table, common_links=common_links)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected_rows(docs)


def test_very_long_and_repeated_rows(spark):
    text = "visitors per hour " * 40_000 + "a" * 100_000 + " " * 100_000
    docs = spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string")
    rows = sorted(map(tuple, token_alignment.align_tokenizers(docs).collect()))
    assert rows[0] == rows[1] and rows[0][1] > 120_000 and rows[2] == (2, 0, 0, 0, 0, 0, 0, "")


def test_empty_table(spark):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_equal_stretches_end_at_the_first_difference():
    for same in range(20):
        a, b = [*range(same), 100, 200], [*range(same), 101, 200]
        assert token_alignment.equal_stretch(a, [-1, *b], 0, 1) == same
    assert token_alignment.equal_stretch([1, 2, 3], [1, 2, 3], 0, 0) == 3
