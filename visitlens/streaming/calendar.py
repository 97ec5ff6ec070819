"""A stored table of date encodings, and its join with counts that arrive as a stream.

Each date is encoded once: the table is filled for a long span at first, and
afterwards grows only by dates that it lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import weekday0
from ..operators.joins import bounded_broadcast
from ..operators.models import SEASONS
from ..operators.seasonality import seasonal_features
from .trackings import TRACKINGS_SCHEMA

ENCODINGS_SCHEMA = "calendar_dt date, weekday int, month int, " + ", ".join(f"{c} double" for c in SEASONS)


def encode_dates(dates: DataFrame) -> DataFrame:
    """One row per distinct ``calendar_dt``: weekday (Monday 0), month and the similarity to each season."""
    return seasonal_features(dates).select("calendar_dt", weekday0("calendar_dt").alias("weekday"), F.month("calendar_dt").alias("month"), *SEASONS)


def store_encodings(spark: SparkSession, path: str, start: str, end: str) -> None:
    """Fill the table at ``path`` for [start, end]; an existing one only gets the dates of the span that it lacks."""
    span = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("calendar_dt"))
    spark.createDataFrame([], ENCODINGS_SCHEMA).write.mode("ignore").parquet(path)
    add_dates(span, path)


def add_dates(dates: DataFrame, path: str) -> None:
    """Encode and append those of ``dates`` that the table lacks; one job writes at a time."""
    known = dates.sparkSession.read.schema(ENCODINGS_SCHEMA).parquet(path)
    missing = dates.select("calendar_dt").distinct().join(known, "calendar_dt", "left_anti").checkpoint()
    if not missing.isEmpty():
        encode_dates(missing).coalesce(1).write.mode("append").parquet(path)


def start_encoded_counts_stream(spark: SparkSession, source: str, encodings: str, sink: str, checkpoint: str,
                                max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Write every delivery that arrives in ``source`` to ``sink``, with the encodings of its date.

    A batch has its own folder in ``sink``, which is replaced if the batch is
    repeated after a stop, so no row is lost or written twice.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        add_dates(batch, encodings)
        known = bounded_broadcast(batch.sparkSession.read.schema(ENCODINGS_SCHEMA).parquet(encodings))
        batch.join(known, "calendar_dt").write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    stream = spark.readStream.schema(TRACKINGS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
