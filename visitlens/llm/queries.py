"""The corpus operators applied to whole tables of one folder.

Each function takes ``(spark, root)``, reads ``<root>/<table>.parquet``, and
returns one row per document, page or vector unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..session import work_path
from . import (
    bpe, decontamination, embedding_duplicates, importance, kd_sharding, language_id, licences, near_duplicates,
    repeated_passages, token_alignment, token_files, url_filter, warc,
)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by 80 % or more."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), shingle_words=2, percent=80)


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, over all rows whatever their labels."""
    return embedding_duplicates.link_vectors(read_table(spark, root, "embeddings"), least=0.95)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occur earlier in the corpus."""
    return repeated_passages.removal_report(read_table(spark, root, "documents"), min_bytes=100)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 40 shards of nearly equal bytes by a k-d tree over their metadata."""
    return kd_sharding.shard_documents(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to compressed archives and read back; equal payloads are stored once."""
    path = work_path(spark, "page_archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    number = lambda uri: F.regexp_extract(uri, r"(-?\d+)$", 1).cast("bigint")
    return warc.read_archives(spark, path, payloads=False).where("gap is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each document is or names."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token ids written to compressed files and read back: where each begins, its length and checksum."""
    path = work_path(spark, "token_ids")
    token_files.write_token_files(read_table(spark, root, "documents"), path)
    return token_files.read_token_files(spark, path)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of three quarters of them.

    ``held_out`` marks the documents whose labels were not used.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents")
    models = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE encoding and of the text decoded from it."""
    return bpe.encode_documents(read_table(spark, root, "documents"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item found in its text; clean documents have no row."""
    return decontamination.find_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return importance.resample(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"),
        longest=1, buckets=10_000, percent=10, min_words=20, seed=2024,
    )


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the byte-level BPE and of the SentencePiece model line up in every document."""
    return token_alignment.align_tokenizers(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed: by rules, else by a model learned from the addresses that rules decide."""
    return url_filter.filter_urls(
        read_table(spark, root, "pages"), blocked=["net/", "example.com/de/"], allowed=["example.net/en/", "org/fr/"]
    )
