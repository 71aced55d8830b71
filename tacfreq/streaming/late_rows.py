"""Tracking late staged records as staged files stream in.

A record is late when it is loaded more than ``max_delay`` days after its call
date (only records with a valid ``YYYY-MM-DD`` call date have a delay). Per type
and call date the stream keeps the number of late records and the largest
delay; both only grow. Each batch writes its updated rows to a folder named
after the batch id, so a replayed batch overwrites instead of adding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tacfreq.functions.dates import iso_date
from tacfreq.schema import CALL_DATE, EVENT_TYPE, LOAD_DATE
from tacfreq.streaming.sources import with_trigger
from tacfreq.streaming.state import compact, current_state

SCOPE_KEY = (EVENT_TYPE, CALL_DATE)


def late_records(stream: DataFrame, max_delay: int = 2) -> DataFrame:
    """Per type and call date: late records and the largest delay so far."""
    day = iso_date(F.col(CALL_DATE))
    dated = stream.select(
        EVENT_TYPE,
        day.alias(CALL_DATE),
        F.datediff(F.col(LOAD_DATE), day).alias("delay"),
    )
    late = dated.where(F.col("delay") > max_delay)
    return late.groupBy(*SCOPE_KEY).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("delay").alias("max_delay"),
    )


def start_late_rows_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    max_delay: int = 2,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start tracking late records of a stream of staged records; see
    ``start_frequency_stream`` for ``available_now`` and ``interval``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (
        late_records(stream, max_delay)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


VALUES = ("late_rows", "max_delay")


def current_late_rows(spark: SparkSession, output: str) -> DataFrame:
    """Latest late-record counts per type and call date (both only grow)."""
    state = current_state(spark, output, SCOPE_KEY, VALUES)
    if state is None:
        schema = "event_type string, call_event_date date, late_rows bigint, max_delay int"
        return spark.createDataFrame([], schema)
    return state


def compact_late_rows(spark: SparkSession, output: str) -> int | None:
    """Snapshot the late-record counts so readers skip the batches it covers."""
    return compact(spark, output, SCOPE_KEY, VALUES)
