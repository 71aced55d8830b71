"""Lazily loaded inputs of one store, shared by the jobs of a single call."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tacfreq.operators.manifest import listed_pairs
from tacfreq.operators.scope import ListedScope
from tacfreq.schema import EVENT_TYPE, FREQUENCY, HISTORY_TYPE_COLUMN
from tacfreq.sources.files import read_optional
from tacfreq.sources.tables import CallStore, history_records, read_manifest_lines, read_stage


class StoreInputs:
    """The DataFrames of a store whose tables lie in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = CallStore.in_folder(folder)

    @cached_property
    def stage(self) -> DataFrame:
        """Staged records of all types, tagged with ``event_type``."""
        return read_stage(self.spark, self.store)

    @cached_property
    def raw_history(self) -> DataFrame:
        """The store of earlier records as written; before the first run, when
        there is none, an empty table shaped like the stage."""
        found = read_optional(self.spark, self.store.history)
        if found is not None:
            return found
        record = [f for f in self.stage.schema.fields if f.name != EVENT_TYPE]
        schema = StructType(
            [StructField(HISTORY_TYPE_COLUMN, StringType()), *record, StructField(FREQUENCY, LongType())]
        )
        return self.spark.createDataFrame([], schema)

    @cached_property
    def history(self) -> DataFrame:
        """Earlier records aligned to the stage layout, keys as text."""
        return history_records(self.raw_history)

    @cached_property
    def lines(self) -> DataFrame:
        """Raw manifest lines."""
        return read_manifest_lines(self.spark, self.store)

    @cached_property
    def pairs(self) -> DataFrame:
        """Listed (event_type, event_date) pairs, first-cell reading."""
        return listed_pairs(self.lines)

    @cached_property
    def scope(self) -> ListedScope:
        """The listed pairs prepared for semi-joins."""
        return ListedScope(self.pairs)
