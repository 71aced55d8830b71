"""Reading and compacting the per-batch outputs of a stream.

Each micro-batch writes the keys it changed, with their new values, to
``<output>/batch_id=<n>/``. Values only grow, so the current value of a key is
its largest value over all batches. A compaction writes that state, as of the
largest batch id it saw, to ``<output>_snapshots/upto=<n>/``; readers then
combine the newest snapshot with the batches after it, which partition pruning
on ``batch_id`` keeps to the new folders. Nothing is deleted: the batch
folders stay until an operator removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacfreq.sources.files import read_optional


def _snapshots(output: str) -> str:
    return f"{output.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, output: str) -> tuple[DataFrame | None, int]:
    stored = read_optional(spark, _snapshots(output))
    if stored is None:
        return None, -1
    upto = stored.agg(F.max("upto")).first()[0]
    return stored.where(F.col("upto") == upto).drop("upto"), upto


def current_state(
    spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str]
) -> DataFrame | None:
    """Largest value per key over the newest snapshot and the batches after
    it; None before the first batch."""
    snapshot, upto = _latest_snapshot(spark, output)
    updates = read_optional(spark, output)
    parts = []
    if snapshot is not None:
        parts.append(snapshot.select(*keys, *values))
    if updates is not None:
        parts.append(updates.where(F.col("batch_id") > upto).select(*keys, *values))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    largest: list[Column] = [F.max(v).alias(v) for v in values]
    return rows.groupBy(*keys).agg(*largest)


def compact(spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str]) -> int | None:
    """Write the current state as a snapshot covering every batch written so
    far; return the largest batch id it covers (None when there is none).
    Safe to run while the stream runs: later batches are read on top of it."""
    updates = read_optional(spark, output)
    if updates is None:
        return None
    upto = updates.agg(F.max("batch_id")).first()[0]
    snapshot, done = _latest_snapshot(spark, output)
    if upto is None or upto <= done:
        return done if done >= 0 else None
    newer = (F.col("batch_id") > done) & (F.col("batch_id") <= upto)
    parts = [updates.where(newer).select(*keys, *values)]
    if snapshot is not None:
        parts.append(snapshot.select(*keys, *values))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    state = rows.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])
    state.write.mode("overwrite").parquet(f"{_snapshots(output)}/upto={upto}")
    return upto
