"""Scoping records to the manifest and to the types a run processes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacfreq.operators import sizing
from tacfreq.schema import CALL_DATE, EVENT_DATE, EVENT_TYPE, EVENT_TYPES, TAC


def as_scope(pairs: DataFrame) -> DataFrame:
    """Listed pairs renamed to the record's scope columns."""
    return pairs.select(EVENT_TYPE, F.col(EVENT_DATE).alias(CALL_DATE))


# Most listed pairs a scope applies as a literal filter instead of a join.
LITERAL_FILTER_LIMIT = 10_000


def date_limits(dates: DataFrame) -> Column:
    """A filter on the call date that reaches the scans and partition folders:
    the call dates of a table, or their range when there are too many to name."""
    found = dates.select(CALL_DATE).where(F.col(CALL_DATE).isNotNull()).distinct()
    named = [row[0] for row in found.limit(LITERAL_FILTER_LIMIT + 1).collect()]
    if len(named) <= LITERAL_FILTER_LIMIT:
        return F.col(CALL_DATE).isin(named)
    low, high = found.agg(F.min(CALL_DATE), F.max(CALL_DATE)).first()
    return F.col(CALL_DATE).between(low, high)


def _pair(event_type: Column, call_date: Column) -> Column:
    return F.struct(event_type.alias(EVENT_TYPE), call_date.alias(CALL_DATE))


class ListedScope:
    """The listed pairs, prepared once for every scoping step of one plan.

    The manifest is parsed once and kept. A manifest of at most
    ``LITERAL_FILTER_LIMIT`` pairs (read whole in one job) becomes a filter:
    ``(event_type, call_event_date) IN (listed pairs)``, a hash-set lookup
    inside generated code, plus ``IN`` filters on type and date alone that
    Parquet uses to skip row groups and a partitioned store uses to skip
    directories. A larger manifest is counted and joined: broadcast into a
    semi-join when within the broadcast limit, otherwise a shuffle join. Its
    dates still limit what is scanned.
    Either way records are filtered where they are read.
    """

    def __init__(self, pairs: DataFrame):
        self.pairs = pairs
        kept = sizing.keep(as_scope(pairs))
        head = kept.limit(LITERAL_FILTER_LIMIT + 1).collect()
        count = len(head) if len(head) <= LITERAL_FILTER_LIMIT else kept.count()
        self.frame = F.broadcast(kept) if count <= sizing.BROADCAST_ROW_LIMIT else kept
        self.listed = self.dates = None
        if count > LITERAL_FILTER_LIMIT:
            self.dates = date_limits(kept)
        if count <= LITERAL_FILTER_LIMIT:
            listed = sorted({(row[EVENT_TYPE], row[CALL_DATE]) for row in head})
            types = sorted({t for t, _ in listed})
            dates = sorted({d for _, d in listed})
            exact = _pair(F.col(EVENT_TYPE), F.col(CALL_DATE)).isin(
                [_pair(F.lit(t), F.lit(d)) for t, d in listed]
            )
            self.listed = F.col(EVENT_TYPE).isin(types) & F.col(CALL_DATE).isin(dates) & exact

    def restrict(self, records: DataFrame) -> DataFrame:
        """Records whose (event_type, call_event_date) equals a listed pair.

        A date listed twice never doubles a record, and a record with an
        unlisted or NULL date is dropped.
        """
        if self.listed is not None:
            return records.where(self.listed)
        kept = records.where(self.dates).join(self.frame, on=[EVENT_TYPE, CALL_DATE], how="left_semi")
        return kept.select(*records.columns)

    def flag(self, records: DataFrame, name: str = "listed") -> DataFrame:
        """Records with a boolean column telling whether they are on a listed pair."""
        marked = self.frame.withColumn(name, F.lit(True))
        joined = records.join(marked, on=[EVENT_TYPE, CALL_DATE], how="left")
        flag = F.coalesce(F.col(name), F.lit(False)).alias(name)
        return joined.select(*records.columns, flag)


def filter_event_date(records: DataFrame, call_date: str) -> DataFrame:
    """Records of one call date, compared as text."""
    return records.where(F.col(CALL_DATE) == F.lit(call_date))


def known_tac(records: DataFrame) -> DataFrame:
    """Records that name a device model."""
    return records.where(F.col(TAC).isNotNull())


def present_types(stage: DataFrame, event_types: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Event types with at least one staged record, on any date.

    Each type is probed with a one-row limit: the type filter removes the
    other types' tables from the scan and each task stops at its first row,
    so the stage is not read in full.
    """
    probes = [stage.where(F.col(EVENT_TYPE) == t).select(EVENT_TYPE).limit(1) for t in event_types]
    return reduce(DataFrame.unionByName, probes)


def active_types(pairs: DataFrame, stage: DataFrame) -> DataFrame:
    """Types a run processes: listed in a manifest and present in the stage.

    A type with staged records but no manifest lines, or with lines but an
    empty stage, is skipped.
    """
    listed = pairs.select(EVENT_TYPE).distinct()
    return listed.join(present_types(stage), on=EVENT_TYPE, how="left_semi")


def of_types(records: DataFrame, types: DataFrame) -> DataFrame:
    """Records whose type is in a table of event types.

    The table holds at most one row per known event type (it comes from
    ``active_types``), so broadcasting it is bounded by construction.
    """
    return records.join(F.broadcast(types.select(EVENT_TYPE)), on=EVENT_TYPE, how="left_semi")
