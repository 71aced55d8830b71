"""Writing enriched records as Parquet partitioned by type and date.

Two sinks:

* ``partitioned_write`` replaces the whole output;
* ``partition_replace`` replaces only the (type, date) partitions the run
  produced, leaves all others as they are, and clears listed partitions that
  now have no records, so a rerun never leaves stale rows behind.

On disk the type directory is named ``call_event_detail`` by default, the name
the store of earlier records uses, so the output can be read back as history.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark.sql import DataFrame

from tacfreq.schema import CALL_DATE, EVENT_TYPE, HISTORY_TYPE_COLUMN

# Partitions cleared side by side: each is a Spark job without tasks to speak of.
CLEARED_AT_ONCE = 32

# Characters a partition directory name escapes as %XX, as Spark writes them.
PATH_ESCAPES = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(0x01, 0x20)} | {chr(0x7F)}


def escape_partition_value(value: str) -> str:
    """A partition value as it appears in a directory name."""
    return "".join(f"%{ord(ch):02X}" if ch in PATH_ESCAPES else ch for ch in value)


def _normalized(path: str) -> str:
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme in ("", "file") else f"{parsed.scheme}://{parsed.netloc}{parsed.path}"
    return posixpath.normpath(local).rstrip("/") + "/"


def check_disjoint(output: str, inputs: list[str]) -> None:
    """Refuse an output that lies inside an input or holds one: overwriting
    it would destroy records the run still reads."""
    out = _normalized(output)
    for path in inputs:
        other = _normalized(path)
        if out.startswith(other) or other.startswith(out):
            raise ValueError(f"output {output} overlaps input {path}")


def _on_disk(frame: DataFrame, type_dir: str) -> DataFrame:
    return frame.withColumnRenamed(EVENT_TYPE, type_dir) if type_dir != EVENT_TYPE else frame


def partitioned_write(
    frame: DataFrame,
    output: str,
    type_dir: str = HISTORY_TYPE_COLUMN,
    rebalance: bool = True,
) -> None:
    """Replace the whole output with ``frame``, partitioned by type and date.

    With ``rebalance`` the rows are grouped by partition before writing, and
    adaptive execution splits large partitions, so each directory gets a few
    large files instead of one small file per task.
    """
    data = _on_disk(frame, type_dir)
    if rebalance:
        data = data.hint("rebalance", type_dir, CALL_DATE)
    data.write.mode("overwrite").partitionBy(type_dir, CALL_DATE).parquet(output)


def partition_replace(
    frame: DataFrame,
    output: str,
    clear: list[tuple[str, str]] = (),
    type_dir: str = HISTORY_TYPE_COLUMN,
    rebalance: bool = True,
) -> None:
    """Replace the (type, date) partitions present in ``frame`` and empty the
    partitions named in ``clear``; every other partition is kept.

    Clearing writes an empty file set over the partition directory, several
    directories at once. It is not atomic with the main write, and both are safe to
    repeat.
    """
    data = _on_disk(frame, type_dir)
    if rebalance:
        data = data.hint("rebalance", type_dir, CALL_DATE)
    (
        data.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(type_dir, CALL_DATE)
        .parquet(output)
    )
    empty = frame.sparkSession.createDataFrame([], data.drop(type_dir, CALL_DATE).schema)

    def clear_one(partition: tuple[str, str]) -> None:
        event_type, call_date = map(escape_partition_value, partition)
        empty.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{type_dir}={event_type}/{CALL_DATE}={call_date}")

    with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
        list(pool.map(clear_one, clear))
