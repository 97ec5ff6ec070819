"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.joins import bounded_broadcast
from ..session import work_path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = work_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``; the texts are only shuffled if there are very many ids."""
    return docs.join(bounded_broadcast(stored(ids.select("doc_id"), "dropped_ids")), "doc_id", "left_anti").select(docs.columns)
