"""Join-side sizing: broadcast a side only after counting it.

A broadcast copies a whole table to every executor, so a side is broadcast only
when a count proves it small. Beyond the limit the side is stored and read back,
and the join is a shuffle join of two scans. Only such a join has its skewed
partitions split by adaptive execution: a side that comes straight from an
aggregation is already dealt out by its key and fixes the partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacfreq.storage import stored

# Most rows a join side may hold to be broadcast. Frequency and manifest rows
# are a few short strings and a number, so this stays near 50 MB.
BROADCAST_ROW_LIMIT = 500_000


def _limit(limit: int | None) -> int:
    return BROADCAST_ROW_LIMIT if limit is None else limit


# Frames persisted inside each open ``released_after`` block.
_open_blocks: list[list[DataFrame]] = []


@contextmanager
def released_after() -> Iterator[None]:
    """Unpersist, on leaving the block, every frame ``keep`` persisted inside
    it. Use around work that ends in its own actions, such as a write; lazy
    frames built inside stay correct after it, just recomputed."""
    block: list[DataFrame] = []
    _open_blocks.append(block)
    try:
        yield
    finally:
        _open_blocks.remove(block)
        for frame in block:
            frame.unpersist()


def keep(frame: DataFrame) -> DataFrame:
    """The frame persisted (memory, then disk); lost blocks are recomputed
    from lineage."""
    kept = frame.persist(StorageLevel.MEMORY_AND_DISK)
    for block in _open_blocks:
        block.append(kept)
    return kept


def counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """The frame kept and its row count, so that the count and later uses
    share one computation."""
    kept = keep(frame)
    return kept, kept.count()


def fits_broadcast(rows: int, limit: int | None = None) -> bool:
    """Whether a join side of ``rows`` rows may be broadcast."""
    return rows <= _limit(limit)


def materialize_for_join(frame: DataFrame, limit: int | None = None) -> DataFrame:
    """Compute an aggregated join side once, then broadcast it when it has at
    most ``limit`` rows (default ``BROADCAST_ROW_LIMIT``); otherwise store it,
    so that a hot key of the other side can be split."""
    kept, rows = counted(frame)
    if fits_broadcast(rows, limit):
        return F.broadcast(kept)
    side = stored(kept, "join-side")
    kept.unpersist()
    return side
