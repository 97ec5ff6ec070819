"""Encoders against the tokenizers library, and exact round trips of token files and archives."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from visitlens.llm import token_files, warc
from visitlens.llm.bpe import ByteBpe, encode_documents, tokenize


def odd_texts():
    rng = random.Random(2)
    signs = "aAbBzéeèt hTn \t\n,.x漢's're09½²<|>ǅßΣ̈  😀\x1c\x85\xa0"
    texts = ["".join(rng.choice(signs) for _ in range(rng.choice([0, 1, 2, 5, 40, 300]))) for _ in range(400)]
    return texts + ["a<|endoftext|> b", "<|endoftext|><|startoftext|>", " " * 300, "a" * 2000, "two  spaces\n  here "]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_byte_bpe_matches_library(spark):
    texts, tokenizer = odd_texts(), library("byte_bpe_50k.json")
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in encode_documents(docs).collect()}
    ids = {r.doc_id: r.token_ids for r in tokenize(docs).collect()}
    assert found[-1].n_tokens == 0 and ids[-1] == []
    for k, text in enumerate(texts):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[k] == expected
        assert found[k].ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        decoded = tokenizer.decode(expected, skip_special_tokens=False)
        assert found[k].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_bytes_that_are_no_text_decode_to_replacement_signs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = ByteBpe(file.read())
    half = encoder.ids["é".encode()[:1]]
    assert encoder.decode(half.to_bytes(4, "little")) == "�"


@pytest.mark.parametrize("n", [1, 63, 64, 1000, 30000])
@pytest.mark.parametrize("vocabulary", [1, 3, 50000])
def test_range_coder_round_trip(n, vocabulary):
    ids = np.random.default_rng(n).integers(0, vocabulary, n)
    ids[n // 2:] = ids[:n - n // 2]
    lanes, words = token_files.pack_ids(ids, vocabulary)
    assert (token_files.unpack_ids(words, n, vocabulary, lanes) == ids).all()


def test_known_words_are_not_walked_through_again():
    class Known(dict):
        def keys(self):
            raise AssertionError("all known words visited")

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    encoder.letters, encoder.others = Known(), Known()
    tokenizer = library("word_bpe_49k.json")
    # made-up texts: signs beside letters and numbers, special tokens, rare white space and separators
    for texts in (
        ["", "  Hello, world! it's 2024, (one)...  two", "a\u2028b\u3000c\u00a0d", "x\u2013, y\u2013 z1, 12. don't, 'tis l'"],
        ["Hello, again <|endoftext|> end<|endoftext|>, A\u0308rger; \u00c4rger", "\u01c5, \u4e2d\u6587. \U0001f600!", ","],
        ["one\x1ctwo \x1d three, \x1f", "Hello,"], [" "], [],
    ):
        expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [ids.tolist() for ids in encoder.encode(texts)] == expected


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    texts, tokenizer = odd_texts(), library("word_bpe_49k.json")
    docs = spark.createDataFrame([*((3 * k, text) for k, text in enumerate(texts)), (-1, None)], "doc_id long, text string")
    token_files.write_token_files(docs.repartition(4), str(tmp_path / "ids"))
    found = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for doc_id, text in [(-1, ""), *((3 * k, text) for k, text in enumerate(texts))]:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID], "<u4")
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_documents_that_span_blocks(spark, tmp_path):
    """Id 2, which closes documents, is also the ordinary token ``#``; blocks that end on one split no document."""
    tokenizer = library("word_bpe_49k.json")
    texts = ["# " * (k % 7 * 30) + "# # word " * (k % 5) for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), block_ids=64, file_bytes=1000)
    found = sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "ids")).collect()))
    start, expected = 0, []
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected


def test_damaged_block_is_noticed():
    block = bytearray(token_files.write_block([1, 2], [np.arange(50), np.arange(9)]) + b"\n")
    assert [(d, ids.tolist()) for d, ids in token_files.read_blocks(memoryview(block))] == [(1, [*range(50)]), (2, [*range(9)])]
    block[60] ^= 1
    with pytest.raises(ValueError, match="damaged block at byte 0"):
        list(token_files.read_blocks(memoryview(block)))


def test_pages_survive_the_archive(spark, tmp_path):
    pages = [(5, "http://a/ b", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://c", ""), (7, "http://d", None), (8, "x", "WARC/1.1\r\n\r\n")]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(docs, str(tmp_path / "w"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == 5 and all(r.gap is None for r in found.values())
    assert found["urn:page:3"].payload.decode() == "<p>é</p>" and found["urn:page:5"].refers_to == "urn:page:3"
    assert found["urn:page:5"].payload_bytes == 9 and found["urn:page:9"].refers_to == "urn:page:7"


@pytest.mark.parametrize("packed", [True, False])
def test_reader_goes_on_after_damage(packed):
    # The bytes are damaged on purpose.
    records = [warc.record(k, f"http://host/{k}", b"payload %d " % k * 40) for k in range(6)]
    parts = [warc.gzip_member(r) if packed else r for r in records]
    broken = bytearray(b"".join(parts))
    start = len(parts[0]) + len(parts[1])
    broken[start + len(parts[2]) // 2] ^= 0xFF
    broken = bytes(broken[:len(broken) - 30])
    found = list(warc.salvage(broken))
    assert [f.headers["warc-record-id"] for f in found if not f.gap] == [f"<urn:page:{k}>" for k in (0, 1, 3, 4)]
    assert [(f.offset, f.length) for f in found if f.gap] == [(start, len(parts[2])), (len(broken) - len(parts[5]) + 30, len(parts[5]) - 30)]
    assert sum(f.length for f in found) == len(broken)


def test_one_damaged_record_in_a_member_loses_only_itself():
    """The archive is damaged on purpose."""
    records = [warc.record(k, None, f"page {k}".encode() * 50) for k in range(4)]
    broken = records[1].replace(b"page 1page", b"page 7page", 1)
    whole = warc.gzip_member(b"".join([records[0], broken, *records[2:]]))
    ids = lambda data: [f.gap or f.headers["warc-record-id"] for f in warc.salvage(data)]
    names = [f"<{warc.page_uri(k)}>" for k in range(4)]
    assert ids(whole + warc.gzip_member(records[1])) == [names[0], "block digest differs", names[2], names[3], names[1]]


def test_records_before_the_damage_of_a_member_are_kept():
    """The archive is cut off and overwritten on purpose."""
    rng = random.Random(4)
    records = [warc.record(k, None, rng.randbytes(3000)) for k in range(6)]
    member = warc.gzip_member(b"".join(records))
    cut = list(warc.salvage(member[:len(member) // 2]))
    assert len([f for f in cut if not f.gap]) >= 2 and cut[-1].gap == "compressed member is cut off"
    overwritten = member[:len(member) // 2] + b"\xff" * 200 + member[len(member) // 2 + 200:]
    found = list(warc.salvage(overwritten + warc.gzip_member(records[5])))
    assert [f.headers["warc-record-id"] for f in found if not f.gap][:2] == [f"<{warc.page_uri(k)}>" for k in (0, 1)]
    assert found[-1].headers["warc-record-id"] == f"<{warc.page_uri(5)}>"
