"""Readers for a store laid out as files, as the batch job receives it.

* stage: Parquet in ``<stage>.<type>/``, one dataset per event type;
* history: Parquet in ``<root>/call_event_detail=<type>/call_event_date=<date>/``;
* manifest: headerless CSV text in ``<dates>.<type>`` (a file or a directory).

A missing or empty dataset reads as an empty table; other errors, such as a
denied permission, are raised. Corrupt files fail a read unless it is asked
to be tolerant.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tacfreq.operators.scope import as_scope, date_limits
from tacfreq.schema import CALL_DATE, EVENT_TYPE, EVENT_TYPES, HISTORY_TYPE_COLUMN
from tacfreq.sources.optional import NO_DATA_CONDITIONS, empty_records, read_optional
from tacfreq.sources.tables import history_records, tag_event_type, text_keys, union_by_name

log = logging.getLogger(__name__)

def stage_path(prefix: str, event_type: str) -> str:
    """Location of one type's staged records."""
    return f"{prefix}.{event_type}"


def read_stage_files(
    spark: SparkSession,
    prefix: str,
    event_types: tuple[str, ...] = EVENT_TYPES,
    schema: StructType | None = None,
    tolerant: bool = False,
) -> DataFrame:
    """Staged records of the given types, each tagged with its type.

    A type without data adds no rows, and without any data the table is empty.
    """
    frames = []
    for event_type in event_types:
        frame = read_optional(spark, stage_path(prefix, event_type), schema, tolerant)
        if frame is not None:
            frames.append(tag_event_type(text_keys(frame), event_type))
    if not frames:
        return tag_event_type(empty_records(spark), "")
    return union_by_name(frames)


def _text_partitions(schema: StructType, columns: tuple[str, ...]) -> StructType:
    """The schema with partition columns read as text, so that a directory
    ``call_event_date=2026-02-25`` stays the string it is compared with."""
    fields = [
        StructField(f.name, StringType(), True) if f.name in columns else f
        for f in schema.fields
    ]
    present = {f.name for f in fields}
    fields += [StructField(c, StringType(), True) for c in columns if c not in present]
    return StructType(fields)


def read_history_files(
    spark: SparkSession,
    root: str,
    pairs: DataFrame | None = None,
    type_column: str = HISTORY_TYPE_COLUMN,
    schema: StructType | None = None,
    tolerant: bool = False,
) -> DataFrame | None:
    """Earlier records under ``root``, aligned to the stage layout, or None
    when there are none and no schema is given.

    With ``pairs`` (listed event_type, event_date) only the partitions of
    listed dates are read; the exact pairs are applied by the caller.
    """
    partition_columns = (type_column, CALL_DATE)
    if schema is None:
        found = read_optional(spark, root, None, tolerant, basePath=root)
        if found is None:
            return None
        schema = found.schema
    raw = read_optional(
        spark, root, _text_partitions(schema, partition_columns), tolerant, basePath=root
    )
    records = history_records(raw, type_column)
    return records if pairs is None else records.where(date_limits(as_scope(pairs)))


def read_manifest_files(
    spark: SparkSession, prefix: str, event_types: tuple[str, ...] = EVENT_TYPES
) -> DataFrame:
    """Raw manifest lines of all types (``line_id``, ``event_type``, ``line``)
    from headerless CSV files ``<prefix>.<type>``, each a file or a directory.

    Lines are read as text and parsed by the same rules as a manifest table, so
    a quoted cell, a blank and a junk cell mean the same in both. A type
    without a manifest adds no lines.
    """
    frames = []
    for event_type in event_types:
        path = f"{prefix}.{event_type}"
        try:
            text = spark.read.text(path)
        except AnalysisException as error:
            if error.getCondition() not in NO_DATA_CONDITIONS:
                raise
            log.warning("no manifest at %s", path)
            continue
        frames.append(text.select(F.lit(event_type).alias(EVENT_TYPE), F.col("value").alias("line")))
    schema = "line_id bigint, event_type string, line string"
    if not frames:
        return spark.createDataFrame([], schema)
    lines = union_by_name(frames)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), EVENT_TYPE, "line")
