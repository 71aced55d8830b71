"""Running device frequencies as staged records stream in.

Earlier records on listed pairs, as they are when the stream first starts, are a
fixed base. Each micro-batch keeps the
streamed records on listed pairs, drops devices the base already has for the
key, drops devices already streamed (Spark keeps them in the state store, for
every date, so late records of any date count correctly) and counts the new
devices per key. Base and streamed devices are disjoint, so a key's frequency
is the base count plus the streamed count, and it only grows.

Restart safety: the stream's checkpoint records which files and state each
batch saw, and every batch writes its updated counts to a folder named after
the batch id, overwriting it when a batch is replayed after a failure, so
nothing is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tacfreq.operators.frequency import tac_frequency
from tacfreq.operators import sizing
from tacfreq.operators.scope import ListedScope
from tacfreq.schema import CALL_DATE, DEVICE, EVENT_TYPE, FREQUENCY, FREQUENCY_KEY, TAC
from tacfreq.sources.optional import read_optional
from tacfreq.streaming.sources import with_trigger
from tacfreq.streaming.state import compact, current_state

DEVICE_KEY = (*FREQUENCY_KEY, DEVICE)

# Model and device may be NULL, and NULL must match NULL. Each is matched as a
# (value, is-null) pair of non-null columns: exact, and an ordinary equi-join
# whose keys a pre-partitioned base can serve without a new shuffle.
MATCH_KEY = (EVENT_TYPE, CALL_DATE, "tac_value", "tac_missing", "device_value", "device_missing")


def _with_match_key(frame: DataFrame) -> DataFrame:
    return frame.select(
        *DEVICE_KEY,
        F.coalesce(F.col(TAC), F.lit("")).alias("tac_value"),
        F.col(TAC).isNull().alias("tac_missing"),
        F.coalesce(F.col(DEVICE), F.lit("")).alias("device_value"),
        F.col(DEVICE).isNull().alias("device_missing"),
    )


def _base_devices(scope: ListedScope, history: DataFrame) -> DataFrame:
    return scope.restrict(history.select(*DEVICE_KEY)).distinct()


def _fixed(frame: DataFrame, path: str) -> DataFrame:
    """The frame as it was when ``path`` was first written. Records that have
    since moved from the stream to the earlier records, or dates listed since,
    must not change what the stream counts against."""
    spark = frame.sparkSession
    chosen = read_optional(spark, f"{path}/chosen")
    if chosen is None or chosen.isEmpty():  # the name is written last, so an interrupted start leaves none
        name = f"rows-{uuid.uuid4().hex}"
        frame.write.parquet(f"{path}/{name}")
        spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").parquet(f"{path}/chosen")
        chosen = spark.read.parquet(f"{path}/chosen")
    return spark.read.schema(frame.schema).parquet(f"{path}/{chosen.agg(F.min('name')).first()[0]}")


def _fixed_base(history: DataFrame, pairs: DataFrame, output: str) -> tuple[ListedScope, DataFrame]:
    """The listed pairs and the base devices of the stream that writes to
    ``output``, kept beside it from its first start on."""
    scope = ListedScope(_fixed(pairs, f"{output.rstrip('/')}-listed"))
    return scope, _fixed(_base_devices(scope, history), f"{output.rstrip('/')}-base")


def _prepared_base(devices: DataFrame) -> DataFrame:
    """The base devices as match keys, computed once.

    Broadcast when a count shows them small; otherwise hash-partitioned on the
    match key, sorted by it and kept, so each micro-batch shuffles and sorts
    only its own records.
    """
    keys = _with_match_key(devices).select(*MATCH_KEY)
    if devices.count() <= sizing.BROADCAST_ROW_LIMIT:
        return F.broadcast(keys.persist(StorageLevel.MEMORY_AND_DISK))
    partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = keys.repartition(partitions, *MATCH_KEY).sortWithinPartitions(*MATCH_KEY)
    placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()
    return placed


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def start_frequency_stream(
    stream: DataFrame,
    history: DataFrame,
    pairs: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start counting new devices per key from a stream of staged records.

    ``stream`` carries ``event_type`` and record columns; ``history`` the
    earlier records; ``pairs`` the listed pairs. With ``available_now`` the
    query processes what has landed and stops; otherwise it keeps running,
    every ``interval`` (such as ``"5 minutes"``) when one is given.
    """
    scope, devices = _fixed_base(history, pairs, output)
    base = _prepared_base(devices)
    scoped = _with_match_key(scope.restrict(stream.select(*DEVICE_KEY)))
    unseen = scoped.join(base, on=list(MATCH_KEY), how="left_anti").select(*DEVICE_KEY)
    new = unseen.dropDuplicates(list(DEVICE_KEY))
    counts = new.groupBy(*FREQUENCY_KEY).agg(F.count(F.lit(1)).alias("streamed"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_batch(output))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def streamed_counts(spark: SparkSession, output: str) -> DataFrame | None:
    """Latest streamed device count per key (counts only grow, so the
    largest is the latest); None before the first batch."""
    return current_state(spark, output, FREQUENCY_KEY, ["streamed"])


def compact_frequency_stream(spark: SparkSession, output: str) -> int | None:
    """Snapshot the streamed counts so readers skip the batches it covers."""
    return compact(spark, output, FREQUENCY_KEY, ["streamed"])


def current_frequencies(
    spark: SparkSession, history: DataFrame, pairs: DataFrame, output: str
) -> DataFrame:
    """Frequency per key so far: base devices plus streamed new devices."""
    base = tac_frequency(_fixed_base(history, pairs, output)[1]).withColumnRenamed(FREQUENCY, "base")
    streamed = streamed_counts(spark, output)
    if streamed is None:
        return base.withColumnRenamed("base", FREQUENCY)
    same = [base[c].eqNullSafe(streamed[c]) for c in FREQUENCY_KEY]
    joined = base.join(streamed, on=same, how="full")
    keys = [F.coalesce(base[c], streamed[c]).alias(c) for c in FREQUENCY_KEY]
    total = F.coalesce(F.col("base"), F.lit(0)) + F.coalesce(F.col("streamed"), F.lit(0))
    return joined.select(*keys, total.cast("bigint").alias(FREQUENCY))
