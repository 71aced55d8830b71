"""Device-frequency operators: distinct devices, counts and their attachment.

The frequency of a key (event_type, call_event_date, tac_code) is the number of
distinct devices among the counted records with that key. All records without a
device hash count as one device, a device seen in several records counts once,
and a device reported under two models counts under each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacfreq.functions.counting import distinct_count
from tacfreq.operators.sizing import materialize_for_join
from tacfreq.schema import DEVICE, FREQUENCY, FREQUENCY_KEY, STORED_FREQUENCY

Keys = Sequence[str]


def key_projection(records: DataFrame, keys: Keys = FREQUENCY_KEY, entity: str = DEVICE) -> DataFrame:
    """Narrow records to the key and entity columns the counts need."""
    return records.select(*keys, entity)


def distinct_devices(records: DataFrame, keys: Keys = FREQUENCY_KEY, entity: str = DEVICE) -> DataFrame:
    """One row per distinct key and device; NULL is a value here."""
    return key_projection(records, keys, entity).distinct()


def group_count(records: DataFrame, keys: Keys = FREQUENCY_KEY, name: str = "record_count") -> DataFrame:
    """Number of records per key, repeated records each counted."""
    return records.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def tac_frequency(
    records: DataFrame,
    keys: Keys = FREQUENCY_KEY,
    entity: str = DEVICE,
    name: str = FREQUENCY,
) -> DataFrame:
    """Distinct devices per key, all NULL devices counting as one.

    Includes one row per scope for records without a model; that row never
    matches a record when attached, because NULL keys do not join.
    """
    return records.groupBy(*keys).agg(distinct_count(entity).alias(name))


def attach_frequency(records: DataFrame, frequencies: DataFrame, keys: Keys = FREQUENCY_KEY) -> DataFrame:
    """Each record with the frequency of its key; NULL when the record has no
    model or its key was not counted.

    The frequency table is aggregated, hence far smaller than the records. It is
    computed once and broadcast when a count shows it small, so the wide records
    are never shuffled; otherwise it is stored and joined by shuffle, where
    adaptive execution splits the partition of a popular model.
    """
    side = materialize_for_join(frequencies.select(*keys, FREQUENCY))
    joined = records.join(side, on=list(keys), how="left")
    return joined.select(*records.columns, FREQUENCY)


def merge_stage_history(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Staged and earlier records stacked by column name, repeats kept.

    The stale stored count of earlier records is dropped so it cannot be
    mistaken for the one computed now.
    """
    old = history.drop(STORED_FREQUENCY, FREQUENCY)
    return stage.drop(FREQUENCY).unionByName(old, allowMissingColumns=True)


def device_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct union of two tables of (key, device) rows."""
    return left.unionByName(right).distinct()
