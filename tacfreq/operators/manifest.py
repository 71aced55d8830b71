"""Readings of the manifest: which (event type, date) pairs a run processes.

The input is one row per raw manifest line (``line_id``, ``event_type``,
``line``). The first-cell reading, which runs use, takes the first cell of each
line that is not blank; the every-cell reading takes every non-empty cell, also of
a line of blanks. Both are kept because they disagree on lines such as
``2026-02-22,2026-02-23``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacfreq.functions.manifest import first_cell, manifest_cells
from tacfreq.schema import EVENT_DATE, EVENT_TYPE


def first_cells(lines: DataFrame) -> DataFrame:
    """One row per line that holds more than spaces and tabs: ``line_id``,
    ``event_type`` and ``event_date`` = the first cell, NULL when it is empty."""
    return lines.where(F.col("line").rlike(r"[^ \t]")).select(
        "line_id", EVENT_TYPE, first_cell(F.col("line")).alias(EVENT_DATE)
    )


def all_cells(lines: DataFrame) -> DataFrame:
    """One row per cell of every non-empty line, empty cells included:
    ``line_id``, ``cell_no`` (from 1), ``event_type``, ``value``."""
    return lines.where(F.col("line") != "").select(
        "line_id",
        EVENT_TYPE,
        F.posexplode(manifest_cells(F.col("line"))).alias("pos", "value"),
    ).select("line_id", (F.col("pos") + 1).alias("cell_no"), EVENT_TYPE, "value")


def every_cell(lines: DataFrame) -> DataFrame:
    """One row per non-empty cell of every line: ``event_type``, ``event_date``."""
    return (
        all_cells(lines)
        .where(F.col("value") != "")
        .select(EVENT_TYPE, F.col("value").alias(EVENT_DATE))
    )


def listed_pairs(lines: DataFrame) -> DataFrame:
    """The distinct (event_type, event_date) pairs a run processes, by the
    first-cell reading, NULL dates left out."""
    return (
        first_cells(lines)
        .where(F.col(EVENT_DATE).isNotNull())
        .select(EVENT_TYPE, EVENT_DATE)
        .distinct()
    )


def every_cell_pairs(lines: DataFrame) -> DataFrame:
    """The distinct pairs of the every-cell reading."""
    return every_cell(lines).distinct()


def manifest_union(manifests: dict[str, DataFrame], spark: SparkSession | None = None) -> DataFrame:
    """Stack per-type manifests of lines (``line_id``, ``line``) into one
    table of lines tagged with their type. Types without a manifest add
    nothing; with none at all the result is an empty table of lines (which
    needs ``spark``), so a run finds nothing to do instead of failing."""
    frames = [
        frame.select("line_id", F.lit(event_type).alias(EVENT_TYPE), "line")
        for event_type, frame in manifests.items()
    ]
    if not frames:
        if spark is None:
            raise ValueError("no manifest to stack and no session to make an empty one")
        return spark.createDataFrame([], "line_id bigint, event_type string, line string")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def filter_event_type(pairs: DataFrame, event_types: list[str] | tuple[str, ...]) -> DataFrame:
    """The manifest rows of the given types."""
    return pairs.where(F.col(EVENT_TYPE).isin(list(event_types)))
