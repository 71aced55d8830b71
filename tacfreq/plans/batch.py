"""The batch job: inputs to partitioned Parquet for all types and listed dates.

One plan and one write cover every type, so writing one type can never erase
another. The run is skipped, leaving earlier output intact, when no listed type
has staged records. The output may not overlap an input.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tacfreq.operators.manifest import every_cell_pairs, listed_pairs
from tacfreq.operators.scope import date_limits
from tacfreq.operators.sizing import released_after
from tacfreq.plans.enrich import INCREMENTAL, RESTATE, enrich
from tacfreq.plans.quality import listed_partitions_plan
from tacfreq.schema import (
    CALL_DATE,
    EVENT_DATE,
    EVENT_TYPE,
    EVENT_TYPES,
    FREQUENCY,
    HISTORY_TYPE_COLUMN,
    RECORD_COLUMNS,
    SCOPE,
)
from tacfreq.sinks.parquet import check_disjoint, partition_replace, partitioned_write
from tacfreq.sources.files import (
    read_history_files,
    read_manifest_files,
    read_optional,
    read_stage_files,
)
from tacfreq.storage import stored

log = logging.getLogger(__name__)

REPLACE = "replace"
OVERWRITE = "overwrite"


@dataclass
class BatchRun:
    """What a run did: the per-partition ``plan`` (``event_type``,
    ``event_date``, ``action``, ``rows``) and the enriched records it wrote
    (None when it wrote nothing)."""

    plan: DataFrame
    written: DataFrame | None


def output_schema(enriched: DataFrame, type_dir: str = HISTORY_TYPE_COLUMN) -> StructType:
    """Schema to read the output back with, partition columns as text."""
    fields = [f for f in enriched.schema.fields if f.name not in (EVENT_TYPE, CALL_DATE)]
    return StructType(
        fields + [StructField(type_dir, StringType(), True), StructField(CALL_DATE, StringType(), True)]
    )


def read_output(spark: SparkSession, output: str, schema: StructType,
                type_dir: str = HISTORY_TYPE_COLUMN) -> DataFrame | None:
    """Enriched records under ``output`` with ``event_type``; None if none."""
    frame = read_optional(spark, output, schema, basePath=output)
    if frame is None:
        return None
    return frame.withColumnRenamed(type_dir, EVENT_TYPE)


def partitions_to_clear(
    spark: SparkSession, plan: DataFrame, output: str, schema: StructType,
    type_dir: str = HISTORY_TYPE_COLUMN,
) -> list[tuple[str, str]]:
    """Listed partitions of active types that get no rows now but have some in
    the output. Only the folders of these partitions are read."""
    existing = read_output(spark, output, schema, type_dir)
    if existing is None:
        return []
    emptied = plan.where(F.col("action") == "clear").select(EVENT_TYPE, F.col(EVENT_DATE).alias(CALL_DATE))
    held = existing.where(date_limits(emptied)).select(EVENT_TYPE, CALL_DATE).distinct()
    return [(r[0], r[1]) for r in held.join(emptied, on=[EVENT_TYPE, CALL_DATE], how="left_semi").collect()]


def enrich_batch(
    spark: SparkSession,
    stage: DataFrame,
    history: DataFrame | None,
    lines: DataFrame,
    output: str,
    mode: str = INCREMENTAL,
    sink: str = REPLACE,
    input_paths: list[str] = (),
    type_dir: str = HISTORY_TYPE_COLUMN,
    record_only: bool = False,
    every_cell: bool = False,
) -> BatchRun:
    """Enrich and write; return what the run did. With ``record_only`` the
    output holds no columns but those of the record and the frequency. With
    ``every_cell`` all cells of a manifest line name dates, not the first alone.

    ``sink`` is ``replace`` (only touched partitions change, listed ones left
    without rows are cleared) or ``overwrite`` (the output is replaced).
    """
    if sink not in (REPLACE, OVERWRITE):
        raise ValueError(f"unknown sink {sink!r}")
    check_disjoint(output, list(input_paths))
    pairs = every_cell_pairs(lines) if every_cell else listed_pairs(lines)
    emitted = None
    if mode == RESTATE and history is not None:
        emitted = stage.select(*SCOPE).unionByName(history.select(*SCOPE))
    plan = stored(listed_partitions_plan(pairs, stage, emitted), "partitions-plan")
    if plan.where(F.col("action") != "skip").isEmpty():
        log.warning("no listed type has staged records; nothing written")
        return BatchRun(plan, None)
    for (absent,) in plan.where(F.col("action") == "skip").select(EVENT_TYPE).distinct().collect():
        log.warning("no staged records of type %s; its partitions stay as they are", absent)
    with released_after():
        enriched = enrich(stage, history, pairs, mode)
        if record_only:
            record = [c for c in RECORD_COLUMNS if c in enriched.columns]
            enriched = enriched.select(EVENT_TYPE, *record, FREQUENCY)
        if sink == OVERWRITE:
            partitioned_write(enriched, output, type_dir)
        else:
            clear = partitions_to_clear(spark, plan, output, output_schema(enriched, type_dir), type_dir)
            partition_replace(enriched, output, clear, type_dir)
    return BatchRun(plan, enriched)


def enrich_batch_files(
    spark: SparkSession,
    stage_prefix: str,
    history_root: str,
    dates_prefix: str,
    output: str,
    mode: str = INCREMENTAL,
    sink: str = REPLACE,
    tolerant: bool = False,
    type_dir: str = HISTORY_TYPE_COLUMN,
    record_only: bool = False,
    every_cell: bool = False,
) -> BatchRun:
    """The batch job on a store laid out as files: stage in
    ``<stage_prefix>.<type>/``, history under ``<history_root>/`` partitioned by
    type and date, manifests in ``<dates_prefix>.<type>``. History is read only
    for the listed types and dates."""
    lines = read_manifest_files(spark, dates_prefix)
    stage = read_stage_files(spark, stage_prefix, tolerant=tolerant)
    pairs = every_cell_pairs(lines) if every_cell else listed_pairs(lines)
    history = read_history_files(spark, history_root, pairs, type_column=type_dir, tolerant=tolerant)
    inputs = [f"{stage_prefix}.{t}" for t in EVENT_TYPES] + [f"{dates_prefix}.{t}" for t in EVENT_TYPES]
    return enrich_batch(
        spark, stage, history, lines, output, mode, sink, [*inputs, history_root], type_dir, record_only, every_cell
    )
