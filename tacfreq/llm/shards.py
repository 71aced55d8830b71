"""Large sets of 64-bit keys, counted by Spark and looked up by every task.

Tasks send keys as packed arrays, one row per shard, after combining their own;
each shard is merged in one task and stored as sorted arrays in the shared
folder. Tasks map these files into memory to look keys up, so a lookup costs no
shuffle, and no key is too frequent: however often it occurs, each task sends it
once.

The shared folder must be mounted where the tasks run (a path or ``file:`` URL).
Files are put in place whole, so a repeated task does no harm.
"""

from __future__ import annotations

import os
import resource
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tacfreq.llm.texts import mixed, release_memory
from tacfreq.llm.tiles import whole_groups
from tacfreq.storage import new_work_folder

# Files a worker keeps open: half of what the system lets it.
OPEN_FILES = min(resource.getrlimit(resource.RLIMIT_NOFILE)[0], 1 << 16) // 2

# Keys a task holds before it sends them on.
HELD_KEYS = 4_000_000


def shard_number(spark: SparkSession) -> int:
    """Four shards per shuffle partition, which is sized to the data."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def mounted_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared one, as a path that tasks can open."""
    url = new_work_folder(spark, name)
    path = url.removeprefix("file://").removeprefix("file:")
    if "://" in path:
        raise ValueError(f"spark.checkpoint.dir must be a mounted path for this job, not {url}")
    os.makedirs(path, exist_ok=True)
    return path


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key."""
    return ((mixed(keys) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def save(folder: str, name: str, shard: int, values: np.ndarray) -> None:
    part = f"{folder}/{name}-{shard}-{uuid.uuid4().hex}.part"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, f"{folder}/{name}-{shard}.npy")


@lru_cache(maxsize=OPEN_FILES)
def opened(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def load(folder: str, name: str, shard: int) -> np.ndarray:
    """A stored array, mapped into memory; empty if the shard has none. A worker
    opens a file once and keeps it, however many texts it looks up."""
    try:
        return opened(f"{folder}/{name}-{shard}.npy")
    except FileNotFoundError:
        return np.zeros(0, np.uint64)


def pack(shards: np.ndarray, number: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per shard with the bytes of its values of every column."""
    order = np.argsort(shards, kind="stable")
    cuts = np.searchsorted(shards[order], np.arange(number + 1))
    full = np.flatnonzero(np.diff(cuts))
    packed = {name: values[order] for name, values in columns.items()}
    rows = [pa.array([values[cuts[s] : cuts[s + 1]].tobytes() for s in full], pa.binary()) for values in packed.values()]
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *rows], ["shard", *columns])


def unpack(table: pa.Table, name: str, kind) -> np.ndarray:
    """The values of a packed column, end to end."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def merged(packed: DataFrame, merge: Callable[[int, pa.Table], tuple], schema: str) -> DataFrame:
    """Bring the rows of each shard together and call ``merge`` for it, which
    stores what it makes and returns one row about it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            shard = table.column("shard").to_numpy()
            cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True])
            rows = [merge(int(shard[a]), table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
            names = [field.split()[0] for field in schema.split(",")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
        release_memory()

    return packed.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, schema)


def combined(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys, sorted, and the sum of the counts of each."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def positions(stored: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in a sorted array, or -1."""
    if not len(stored):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
    return np.where(stored[at] == keys, at, -1)


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that has keys, and where these stand."""
    shard = shard_of(keys, shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(cuts)):
        yield int(s), order[cuts[s] : cuts[s + 1]]


def _planes(keys: np.ndarray) -> np.ndarray:
    """Sorted keys with their first bytes together, which compresses well."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8).T)


def _send(keys: np.ndarray, counts: np.ndarray, number: int) -> pa.RecordBatch:
    """One row per shard: the keys seen once, and the others with counts."""
    shard, rows = shard_of(keys, number), []
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(number + 1))
    for s in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[s] : cuts[s + 1]]
        single = counts[own] == 1
        often = own[~single]
        rows.append((int(s), _planes(keys[own[single]]).tobytes(), _planes(keys[often]).tobytes(), counts[often].astype(np.int64).tobytes()))
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "once", "often", "counts"])


SENT = "shard int, once binary, often binary, counts binary"


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys that tasks have sent to a shard, and the counts of each."""

    def keys(name: str) -> list[np.ndarray]:
        parts = table.column(name).to_pylist()
        return [np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for p in parts if p]

    once, often = keys("once"), keys("often")
    single = np.ones(sum(map(len, once)), np.int64)
    return combined(
        np.concatenate([np.zeros(0, np.uint64), *once, *often]), np.r_[single, unpack(table, "counts", np.int64)]
    )


def counted(parts: Iterable[np.ndarray], number: int, most: int = HELD_KEYS) -> Iterator[pa.RecordBatch]:
    """Combine the keys of a task, ``most`` of them at once."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for keys in parts:
        held.append(combined(keys))
        if sum(len(k) for k, _ in held) > most:
            keys, counts = combined(*map(np.concatenate, zip(*held)))
            held = [(keys, counts)]
            if len(keys) > most // 2:
                yield _send(keys, counts, number)
                held = []
    if held:
        yield _send(*combined(*map(np.concatenate, zip(*held))), number)
