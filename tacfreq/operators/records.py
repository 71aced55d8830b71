"""Record-level projections and renames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tacfreq.schema import EVENT_TYPE, RECORD_COLUMNS


def record_projection(frame: DataFrame, with_type: bool = True) -> DataFrame:
    """The 69 record columns in record order (after ``event_type`` when
    asked), dropping any other column; raises if a record column is missing."""
    missing = [c for c in RECORD_COLUMNS if c not in frame.columns]
    if missing:
        raise ValueError(f"records lack columns: {', '.join(missing)}")
    lead = [EVENT_TYPE] if with_type else []
    return frame.select(*lead, *RECORD_COLUMNS)


def rename_columns(frame: DataFrame, renames: dict[str, str]) -> DataFrame:
    """The frame with columns renamed; every old name must exist."""
    absent = [old for old in renames if old not in frame.columns]
    if absent:
        raise ValueError(f"no such columns: {', '.join(absent)}")
    return frame.withColumnsRenamed(renames)


def require_columns(frame: DataFrame, columns: tuple[str, ...], what: str) -> None:
    """Raise when ``frame`` lacks any of ``columns``.

    Counting must not run on a column that is absent: read through an explicit
    schema it would turn into NULLs, and all NULL devices count as one.
    """
    missing = [c for c in columns if c not in frame.columns]
    if missing:
        raise ValueError(f"{what} lack key columns: {', '.join(missing)}")
