"""Census records from delimited text files in the source layout.

A line holds record_id, then the fifteen source fields in order, joined by
', '.  The test file starts with one line to skip and ends each record with
a period.  Fields are read by position under a declared all-text schema,
then cleaned and cast, so stray spaces, tabs or an empty field never shift
a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_token
from ..operators.census import CATEGORIES, NUMERIC, RAW_FIELDS

LINE_SCHEMA = T.StructType(
    [T.StructField("record_id", T.StringType())] + [T.StructField(n, T.StringType()) for n, _ in RAW_FIELDS]
)
# The separator is a comma; the space after it belongs to the token and is cleaned away.
READ_OPTIONS = {"sep": ",", "quote": "\u0000", "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def _read(spark: SparkSession, path: str, skip_first_line: bool) -> DataFrame:
    return (
        spark.read.schema(LINE_SCHEMA)
        .options(**READ_OPTIONS)
        .option("header", "true" if skip_first_line else "false")
        .csv(path)
    )


def _typed(df: DataFrame, split: str, strip_period: bool) -> DataFrame:
    label = F.col("label")
    if strip_period:
        label = F.regexp_replace(label, r"\.$", "")
    return df.select(
        clean_token("record_id").cast("bigint").alias("record_id"),
        F.lit(split).alias("split"),
        *[clean_token(c).cast("double").alias(c) for c in NUMERIC],
        *[clean_token(c).alias(c) for c in CATEGORIES],
        clean_token(label).alias("label"),
    )


def read_census_text(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Both files as one DataFrame of records; fnlwgt and education_num are dropped."""
    train = _typed(_read(spark, train_path, skip_first_line=False), "train", strip_period=False)
    test = _typed(_read(spark, test_path, skip_first_line=True), "test", strip_period=True)
    return train.unionByName(test)
