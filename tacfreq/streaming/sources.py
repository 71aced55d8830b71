"""Staged records as a stream of files.

Staged files land in ``<landing>/event_type=<type>/`` as they arrive. The file
source picks them up oldest first, a bounded number per micro-batch, so a
backlog is replayed in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from tacfreq.schema import EVENT_TYPE
from tacfreq.sources.tables import text_keys


def landing_schema(record_schema: StructType) -> StructType:
    """Record columns plus the ``event_type`` taken from the directory name."""
    fields = [f for f in record_schema.fields if f.name != EVENT_TYPE]
    return StructType(fields + [StructField(EVENT_TYPE, StringType(), True)])


def read_staged_stream(
    spark: SparkSession,
    landing: str,
    record_schema: StructType,
    files_per_batch: int = 1,
) -> DataFrame:
    """A streaming DataFrame of staged records with ``event_type``."""
    stream = (
        spark.readStream.schema(landing_schema(record_schema))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )
    return text_keys(stream)


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    """Process what has landed and stop, or keep running (every ``interval``
    when one is given)."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer
