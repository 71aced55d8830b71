"""Readers for a store kept as tables: one stage table per type, one table of
earlier records and one table of manifest lines.

Every reader is lazy and returns all columns; callers select what they need and
Catalyst prunes the Parquet scans to those columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tacfreq.schema import (
    CALL_DATE,
    DEVICE,
    EVENT_TYPE,
    FREQUENCY,
    HISTORY_TABLE,
    HISTORY_TYPE_COLUMN,
    MANIFEST_TABLE,
    RECORD_COLUMNS,
    SIM,
    STAGE_TABLES,
    STORED_FREQUENCY,
    TAC,
)
from tacfreq.sources.optional import empty_records, read_optional

# Columns compared as text by the jobs, whatever type a store keeps them in.
TEXT_KEYS = (CALL_DATE, TAC, DEVICE, SIM)


@dataclass(frozen=True)
class CallStore:
    """Where the tables of one store are.

    ``stage`` maps each event type to the path of its stage table, ``history``
    is the table of earlier records and ``manifest`` the table of manifest
    lines (``line_id``, ``event_type``, ``line``).
    """

    stage: dict[str, str] = field(default_factory=dict)
    history: str | None = None
    manifest: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> CallStore:
        """The store whose tables are ``<name>.parquet`` files in one folder."""
        base = folder.rstrip("/")
        return cls(
            stage={t: f"{base}/{name}.parquet" for t, name in STAGE_TABLES.items()},
            history=f"{base}/{HISTORY_TABLE}.parquet",
            manifest=f"{base}/{MANIFEST_TABLE}.parquet",
        )


def tag_event_type(frame: DataFrame, event_type: str) -> DataFrame:
    """The rows with their event type as a leading constant column."""
    return frame.select(F.lit(event_type).alias(EVENT_TYPE), *frame.columns)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames whose columns agree by name, whatever their order."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_stage(spark: SparkSession, store: CallStore, tolerant: bool = False) -> DataFrame:
    """All staged records of all types, with ``event_type`` taken from the table.

    A type without a table adds no rows; without any, the result is empty and
    typed like the earlier records.
    """
    frames = []
    for event_type, path in store.stage.items():
        frame = read_optional(spark, path, tolerant=tolerant)
        if frame is not None:
            frames.append(tag_event_type(text_keys(frame), event_type))
    if not frames:
        history = read_optional(spark, store.history) if store.history else None
        frames.append(tag_event_type(text_keys(empty_records(spark, history.schema if history else None)), ""))
    return union_by_name(frames)


def text_keys(frame: DataFrame) -> DataFrame:
    """Key columns as text: binary device hashes decoded as UTF-8, other key
    types (such as a DATE call date) cast to string. String columns are left
    untouched so their filters still reach the Parquet scan."""
    types = {f.name: f.dataType for f in frame.schema.fields}
    recast = [n for n in TEXT_KEYS if n in types and not isinstance(types[n], StringType)]
    if not recast:
        return frame
    return frame.withColumns({n: F.col(n).cast("string") for n in recast})


def history_records(raw: DataFrame, type_column: str = HISTORY_TYPE_COLUMN) -> DataFrame:
    """Earlier records aligned to the stage layout.

    The type column becomes ``event_type``, key columns become text, the record
    columns follow in record order and the stale stored count is kept apart as
    ``stored_tac_frequency`` (NULL when the store has none).
    """
    present = set(raw.columns)
    keyed = text_keys(raw)
    stored = F.col(FREQUENCY) if FREQUENCY in present else F.lit(None).cast("bigint")
    record = [c for c in RECORD_COLUMNS if c in present]
    extra = [c for c in raw.columns if c not in RECORD_COLUMNS and c not in (type_column, FREQUENCY)]
    return keyed.select(
        F.col(type_column).alias(EVENT_TYPE),
        *record,
        *extra,
        stored.alias(STORED_FREQUENCY),
    )


def read_history(spark: SparkSession, store: CallStore) -> DataFrame:
    """All earlier records, aligned to the stage layout (see ``history_records``)."""
    return history_records(spark.read.parquet(store.history))


def read_manifest_lines(spark: SparkSession, store: CallStore) -> DataFrame:
    """Raw manifest lines: ``line_id``, ``event_type``, ``line``; none without
    a manifest."""
    found = read_optional(spark, store.manifest)
    if found is None:
        return spark.createDataFrame([], "line_id bigint, event_type string, line string")
    return found.select("line_id", EVENT_TYPE, "line")
