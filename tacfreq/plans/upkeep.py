"""Keeping the stores in order: repairing staged records before a run, listing what
it has to process, and keeping the store of earlier records right after it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tacfreq.functions.dates import any_date_text, is_iso_date
from tacfreq.operators.frequency import attach_frequency, tac_frequency
from tacfreq.operators.scope import date_limits
from tacfreq.operators.sizing import materialize_for_join
from tacfreq.plans.quality import RECORD_KEY, distinct_records
from tacfreq.schema import (
    CALL_DATE,
    DEVICE,
    EVENT_DATE,
    EVENT_TYPE,
    EVENT_TYPES,
    FREQUENCY,
    HISTORY_TYPE_COLUMN,
    RECORD_COLUMNS,
    TAC,
)
from tacfreq.sinks.parquet import partitioned_write
from tacfreq.storage import stored


def _trimmed(column: str) -> Column:
    """The text without blanks at its ends, NULL when nothing is left."""
    text = F.trim(column)
    return F.when(text != "", text)


def clean_records(stage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staged records repaired, and those set aside for want of a date.

    Call dates get one format, keys lose their blanks, device hashes become
    lower case, and records that are then equal stay once. Records set aside are
    unchanged. Cleaning clean records changes nothing.
    """
    rows = stage.select(*RECORD_KEY)
    day = any_date_text(F.col(CALL_DATE))
    repaired = {CALL_DATE: day, TAC: _trimmed(TAC), DEVICE: F.lower(_trimmed(DEVICE))}
    dated = rows.where(day.isNotNull()).withColumns(repaired)
    return distinct_records(dated), rows.where(day.isNull())


def records_to_add(run: DataFrame, store: DataFrame) -> DataFrame:
    """The records of a finished run that the store of earlier records lacks,
    in the store's layout, equal ones once.

    Records are equal when type and all record columns are, NULL equal to NULL.
    Copies share their date and id, so of the store only the run's dates are
    read, and only records with an id of the run are compared in full.
    """
    types = {f.name: f.dataType for f in store.schema.fields}
    keys = [HISTORY_TYPE_COLUMN, *RECORD_COLUMNS]
    once = distinct_records(run.select(*RECORD_KEY, FREQUENCY)).withColumnRenamed(EVENT_TYPE, HISTORY_TYPE_COLUMN)
    new = once.select(*[(F.col(c) if c in once.columns else F.lit(None)).cast(types[c]).alias(c) for c in store.columns])

    by_id = [HISTORY_TYPE_COLUMN, "id"]
    ids = materialize_for_join(new.select(*by_id).distinct())
    near = store.where(date_limits(run)).select(*keys)
    held = near.join(ids, on=[near[c].eqNullSafe(ids[c]) for c in by_id], how="left_semi")
    return new.join(held, on=[new[c].eqNullSafe(held[c]) for c in keys], how="left_anti")


def repaired_history(history: DataFrame) -> DataFrame:
    """Earlier records, equal ones once whatever count they were stored with, and
    their device counts taken anew over all of them."""
    once = stored(distinct_records(history.select(*RECORD_KEY)), "distinct-history")
    counts = tac_frequency(once.where(F.col(TAC).isNotNull()))
    return attach_frequency(once, counts).withColumnRenamed(EVENT_TYPE, HISTORY_TYPE_COLUMN)


def new_dates(stage: DataFrame, known: list[DataFrame]) -> DataFrame:
    """The types and dates with staged records that no table of ``known`` holds:
    ``event_type``, ``event_date`` and ``new_records``, equal ones counted once.

    Records are equal when type and all record columns are, NULL equal to NULL. Of the
    known records only the staged dates are read, and only those with a staged id are
    compared in full.
    """
    rows = distinct_records(stage.where(is_iso_date(F.col(CALL_DATE))).select(*RECORD_KEY))
    ids = materialize_for_join(rows.select(EVENT_TYPE, "id").distinct())
    dates = date_limits(rows)
    held = reduce(DataFrame.unionByName, [table.where(dates).select(*RECORD_KEY) for table in known])
    held = held.join(ids, on=[held[c].eqNullSafe(ids[c]) for c in (EVENT_TYPE, "id")], how="left_semi")
    new = rows.join(held, on=[rows[c].eqNullSafe(held[c]) for c in RECORD_KEY], how="left_anti")
    listed = new.groupBy(EVENT_TYPE, F.col(CALL_DATE).alias(EVENT_DATE))
    return listed.agg(F.count(F.lit(1)).alias("new_records"))


def write_manifests(pairs: DataFrame, prefix: str) -> None:
    """Write ``<prefix>.<type>`` for every type, one date per line. A type without
    dates gets an empty manifest, so an earlier one lists nothing any more."""
    for event_type in EVENT_TYPES:
        dates = pairs.where(F.col(EVENT_TYPE) == event_type).select(EVENT_DATE).distinct()
        dates.coalesce(1).write.mode("overwrite").text(f"{prefix}.{event_type}")


# Folders cannot be named by an empty text, so files tell which keys are one.
EMPTY_KEYS = "empty_keys"


def write_store(records: DataFrame, output: str) -> None:
    """Write earlier records by type and date, in whatever layout they have."""
    empty = [F.when(F.col(key) == "", F.lit(key)) for key in (HISTORY_TYPE_COLUMN, CALL_DATE)]
    partitioned_write(records.withColumn(EMPTY_KEYS, F.concat_ws(",", *empty)), output)


def read_store(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The records that ``write_store`` has written, in the layout of ``schema``."""
    found = spark.read.schema(StructType([*schema.fields, StructField(EMPTY_KEYS, StringType())])).parquet(output)
    keys = {key: F.when(F.col(EMPTY_KEYS).contains(key), "").otherwise(F.col(key)) for key in (HISTORY_TYPE_COLUMN, CALL_DATE)}
    return found.withColumns(keys).select(*schema.names)
