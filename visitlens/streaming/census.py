"""Applying the frozen census transform to records arriving as a stream.

The fitted state is loaded once and applied as a stateless projection (map
literals for the vocabularies), so the stream keeps no state and the state
never changes while it runs.  The Parquet file sink with a checkpoint
writes every record exactly once, also across a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.census import FittedTransform


def start_transform_stream(spark: SparkSession, transform_path: str, source: str, schema: StructType,
                           sink: str, checkpoint: str, max_files_per_trigger: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    fitted = FittedTransform.load(spark, transform_path)
    records = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = (
        fitted.transform(records).writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
