"""Streaming upsert of tracking deliveries into the current table.

Deliveries arrive as files in any order and batches, and are appended through
Spark's file sink, which counts a batch repeated after a stop once.  No
watermark drops late rows: a delivery weeks after its hour still replaces an
older one when the table is read.  Daily totals are read off the current
table, so they always agree with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

TRACKINGS_SCHEMA = T.StructType([
    T.StructField("calendar_dt", T.DateType()), T.StructField("hour_local", T.IntegerType()),
    T.StructField("poi_id", T.LongType()), T.StructField("provider_id", T.LongType()),
    T.StructField("target_group_id", T.LongType()), T.StructField("num_tracking", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def daily_totals(current: DataFrame) -> DataFrame:
    """Per date and provider: summed current counts (NULL if none) and distinct cells."""
    return current.groupBy("calendar_dt", "provider_id").agg(
        F.sum("num_tracking").cast("bigint").alias("num_tracking"),
        F.count(F.lit(1)).alias("cells"),
    )


def start_current_table_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream from a folder of delivery files (Parquet); read the table with ``read_current``."""
    stream = (
        spark.readStream.schema(TRACKINGS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )
    writer = (
        stream.withColumn("deliveries", F.lit(1).cast("bigint")).writeStream.format("parquet").partitionBy("calendar_dt")
        .option("path", table).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
