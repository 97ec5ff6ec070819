"""Prepares a folder's documents for language-model training.

``run`` applies the stages in order.  Each stage gets all documents that the
one before kept and returns them with the same columns; the last returns token
ids.  Between stages the documents are written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.llm import bpe, decontamination, language_id, near_duplicates, repeated_passages
from visitlens.llm.storage import stored, without_ids
from visitlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without any letter."""
    found = language_id.identify(docs, language_id.fit_languages(docs))
    return without_ids(docs, found.where(found.lang_pred == language_id.UNKNOWN))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_ids(docs, near_duplicates.near_duplicates(docs, shingle_words=5, percent=80).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier in the corpus; all documents stay."""
    return repeated_passages.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_overlaps(docs, decontamination.find_overlaps(docs, read_table(spark, sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    return bpe.tokenize(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents in ``<sf_dir>/documents.parquet`` that pass all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
