"""Comparing the members of buckets, however large a bucket is.

Near-duplicate search puts rows that may be alike into one bucket. A bucket of
up to ``TILE_ROWS`` rows is compared in one task. A larger one is cut into
parts, and every pair of parts meets in a task of its own, so no task holds an
unbounded bucket and no pair of rows is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacfreq.storage import stored

TILE_ROWS = 2000


def tiled(rows: DataFrame, item: str, limit: int = TILE_ROWS) -> DataFrame:
    """Deal ``rows`` (with a ``bucket``) to tiles: each comes with ``tile`` and
    ``side``. Two rows of a tile are to be compared unless both have the same
    side other than 0; every two rows of a bucket meet so exactly once."""
    large = stored(rows.groupBy("bucket").count().where(F.col("count") > limit), "large-buckets")
    parts = F.ceil(F.col("count") / limit).cast("int")
    sized = rows.join(large, "bucket", "left").withColumn("_parts", F.coalesce(parts, F.lit(1)))
    own = F.pmod(F.xxhash64(F.lit("part"), item), "_parts").cast("int")
    dealt = sized.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    side = F.when(low == high, 0).when(F.col("_own") == low, 1).otherwise(2)
    return dealt.select(
        *[c for c in rows.columns if c != "bucket"], F.xxhash64("bucket", low, high).alias("tile"), side.alias("side")
    )


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no value of it is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def compared(tiles: DataFrame, compare: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Bring each tile's rows together and hand whole tiles, several at a time
    and sorted, to ``compare``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            yield from compare(table)

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, schema)


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` for all i. ``root`` maps every
    element to the least of its set, and does so again afterwards."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root[:] = root[root]
