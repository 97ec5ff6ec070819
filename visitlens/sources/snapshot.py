"""CSV snapshots of report rows that reload unchanged under an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# NULL is written as this token, so that it stays apart from an empty string
# (which is written as a quoted "").  Text that begins with a backslash gets
# another one, so that no text looks like the token.
NULL_TOKEN = "\\N"
# Options shared by writer and reader: a header row, the NULL token, white
# space kept, quotes escaped by doubling, and records that may span lines.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _texts(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV shards under ``path``, compressed with gzip: report rows repeat most of their text."""
    marked = {c: F.when(F.startswith(df[c], F.lit("\\")), F.concat(F.lit("\\"), df[c])).otherwise(df[c]) for c in _texts(df.schema)}
    df.withColumns(marked).write.mode("overwrite").options(**CSV_OPTIONS).csv(path, compression="gzip")


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot back under ``schema``; malformed lines fail the job."""
    rows = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    plain = {c: F.when(F.startswith(rows[c], F.lit("\\")), F.substring(rows[c], 2, 2**31 - 1)).otherwise(rows[c]) for c in _texts(schema)}
    return rows.withColumns(plain)
