"""Enrichment: attach to each record the device frequency of its key.

Three ways to run, one plan:

* first run - counts over staged records only, emits staged records;
* incremental - counts over staged and earlier records, emits staged records
  only, so earlier output is never revised;
* restate - counts over both and emits both, for every type that has staged
  records; a record held by both inputs is emitted twice.

Every way keeps only records on listed (type, date) pairs, counts all NULL
devices of a key as one, and gives records without a model a NULL frequency.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacfreq.operators.frequency import attach_frequency, merge_stage_history, tac_frequency
from tacfreq.operators.records import require_columns
from tacfreq.operators.scope import ListedScope, active_types, of_types
from tacfreq.schema import (
    DEVICE,
    EVENT_TYPE,
    FREQUENCY,
    FREQUENCY_KEY,
    RECORD_COLUMNS,
    STORED_FREQUENCY,
)

FIRST_RUN = "first_run"
INCREMENTAL = "incremental"
RESTATE = "restate"
MODES = (FIRST_RUN, INCREMENTAL, RESTATE)


def counted_rows(
    scope: ListedScope,
    stage: DataFrame,
    history: DataFrame | None,
    columns: tuple[str, ...] = (*FREQUENCY_KEY, DEVICE),
    with_source: bool = False,
) -> DataFrame:
    """Staged and earlier records on listed pairs, narrowed to ``columns``.

    Repeats are kept. With ``with_source`` a boolean ``from_stage`` column tells
    the inputs apart.
    """
    parts = [(stage, True)] + ([(history, False)] if history is not None else [])
    frames = []
    for frame, from_stage in parts:
        cols = [F.col(c) for c in columns]
        if with_source:
            cols.append(F.lit(from_stage).alias("from_stage"))
        frames.append(scope.restrict(frame.select(*cols)))
    return reduce(DataFrame.unionByName, frames)


def output_columns(frame: DataFrame) -> list[str]:
    """Type, the record columns the input has in record order, any other
    columns, then the frequency."""
    present = set(frame.columns)
    record = [c for c in RECORD_COLUMNS if c in present]
    other = [c for c in frame.columns if c not in RECORD_COLUMNS and c not in (EVENT_TYPE, FREQUENCY)]
    return [EVENT_TYPE, *record, *other, FREQUENCY]


def enrich(
    stage: DataFrame,
    history: DataFrame | None,
    pairs: DataFrame,
    mode: str = INCREMENTAL,
) -> DataFrame:
    """Records on listed pairs with their ``tac_frequency`` attached.

    ``stage`` and ``history`` carry ``event_type`` and record columns with text
    keys; ``pairs`` holds the listed (event_type, event_date) pairs.
    """
    if mode not in MODES:
        raise ValueError(f"unknown enrichment mode {mode!r}; use one of {MODES}")
    require_columns(stage, (*FREQUENCY_KEY, DEVICE), "staged records")
    if history is not None:
        require_columns(history, (*FREQUENCY_KEY, DEVICE), "earlier records")
    scope = ListedScope(pairs)
    counted_history = None if mode == FIRST_RUN else history
    frequencies = tac_frequency(counted_rows(scope, stage, counted_history))

    # A frequency the records already carry is stale; the new one replaces it.
    emitted = scope.restrict(stage.drop(FREQUENCY, STORED_FREQUENCY))
    if mode == RESTATE and history is not None:
        emitted = merge_stage_history(emitted, scope.restrict(history))
        emitted = of_types(emitted, active_types(pairs, stage))
    enriched = attach_frequency(emitted, frequencies)
    return enriched.select(*output_columns(enriched))


def enrich_first_run(stage: DataFrame, pairs: DataFrame) -> DataFrame:
    """Counts over staged records only; emits staged records."""
    return enrich(stage, None, pairs, FIRST_RUN)


def enrich_incremental(stage: DataFrame, history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Counts over staged and earlier records; emits staged records only."""
    return enrich(stage, history, pairs, INCREMENTAL)


def enrich_restate(stage: DataFrame, history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Counts over staged and earlier records; emits both, for active types."""
    return enrich(stage, history, pairs, RESTATE)
