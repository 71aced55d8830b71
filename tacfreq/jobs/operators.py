"""Jobs built around single operators of the enrichment: scans, projections,
filters, joins and unions, each applied to the whole store.

They are the steps of the enrichment made visible one at a time, for checking
a store or debugging a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacfreq.functions.dates import iso_date
from tacfreq.jobs.inputs import StoreInputs
from tacfreq.jobs.expected_sql import RECORD_LIST, STORE_CTES, distinct_sql
from tacfreq.operators.frequency import attach_frequency as attach
from tacfreq.operators.frequency import key_projection, tac_frequency
from tacfreq.operators.frequency import merge_stage_history as stack_stage_history
from tacfreq.operators.manifest import filter_event_type as of_listed_types
from tacfreq.operators.manifest import manifest_union as stack_manifests
from tacfreq.operators.records import record_projection as project_record
from tacfreq.operators.records import rename_columns as rename
from tacfreq.operators.scope import filter_event_date as of_date
from tacfreq.operators.scope import known_tac
from tacfreq.operators.sizing import materialize_for_join
from tacfreq.plans.enrich import counted_rows
from tacfreq.schema import (
    CALL_DATE,
    EVENT_TYPE,
    EVENT_TYPES,
    FREQUENCY,
    FREQUENCY_KEY,
    HISTORY_TYPE_COLUMN,
    RECORD_COLUMNS,
    STORED_FREQUENCY,
    TAC,
)
from tacfreq.sources.tables import read_stage, union_by_name

_KNOWN_TYPES = ", ".join(f"'{t}'" for t in EVENT_TYPES)


def stage_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All staged records of all types, tagged with their type."""
    return StoreInputs(spark, folder).stage.select(EVENT_TYPE, *RECORD_COLUMNS)


STAGE_SCAN_SQL = STORE_CTES + f"SELECT event_type, {RECORD_LIST} FROM stage"


def history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All earlier records in the stage layout, with the stored count apart."""
    return StoreInputs(spark, folder).history


HISTORY_SCAN_SQL = STORE_CTES + "SELECT * FROM history"


def _read_stage_with(spark: SparkSession, folder: str, tolerant: bool) -> DataFrame:
    store = StoreInputs(spark, folder).store
    return read_stage(spark, store, tolerant).select(EVENT_TYPE, *RECORD_COLUMNS)


def optional_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records read so that a type without data adds no rows instead
    of failing the run."""
    return _read_stage_with(spark, folder, tolerant=False)


OPTIONAL_SCAN_SQL = STAGE_SCAN_SQL


def tolerant_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records read skipping unreadable files."""
    return _read_stage_with(spark, folder, tolerant=True)


TOLERANT_SCAN_SQL = STAGE_SCAN_SQL


def tag_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Record id and call date of every staged record with the type its
    table stands for."""
    return StoreInputs(spark, folder).stage.select(EVENT_TYPE, "id", CALL_DATE)


TAG_EVENT_TYPE_SQL = STORE_CTES + "SELECT event_type, id, call_event_date FROM stage"


def record_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier records cut to the 69 record columns in record order."""
    return project_record(StoreInputs(spark, folder).history)


RECORD_PROJECTION_SQL = STORE_CTES + f"SELECT event_type, {RECORD_LIST} FROM history"


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stored keys and counts of earlier records under the names the jobs
    use: the type as ``event_type``, the stale count as ``stored_tac_frequency``."""
    raw = StoreInputs(spark, folder).raw_history
    keys = raw.select(HISTORY_TYPE_COLUMN, "id", CALL_DATE, TAC, FREQUENCY)
    return rename(keys, {HISTORY_TYPE_COLUMN: EVENT_TYPE, FREQUENCY: STORED_FREQUENCY})


RENAME_COLUMNS_SQL = STORE_CTES + """
SELECT event_type, id, call_event_date, tac_code, stored_tac_frequency FROM history
"""


def drop_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key rows of staged records on listed pairs joined to their frequency on
    the key names, so each key column appears once."""
    s = StoreInputs(spark, folder)
    freq = tac_frequency(counted_rows(s.scope, s.stage, s.history))
    rows = s.scope.restrict(key_projection(s.stage))
    joined = rows.join(materialize_for_join(freq), on=list(FREQUENCY_KEY), how="left")
    return joined.select(*FREQUENCY_KEY, "imei_hash", FREQUENCY)


DROP_JOIN_KEYS_SQL = STORE_CTES + """
SELECT c.event_type, c.call_event_date, c.tac_code, c.imei_hash, f.tac_frequency
FROM counted c LEFT JOIN frequencies f
  ON f.event_type = c.event_type AND f.call_event_date = c.call_event_date AND f.tac_code = c.tac_code
WHERE c.from_stage
"""


def filter_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Listed pairs of the known event types."""
    return of_listed_types(StoreInputs(spark, folder).pairs, EVENT_TYPES)


FILTER_EVENT_TYPE_SQL = STORE_CTES + f"""
SELECT event_type, event_date FROM listed WHERE event_type IN ({_KNOWN_TYPES})
"""


def _latest_staged_day(stage: DataFrame) -> str | None:
    """The latest valid call date in the stage, as text (one value)."""
    latest = stage.select(F.max(iso_date(F.col(CALL_DATE))).alias("d")).first()["d"]
    return None if latest is None else latest.isoformat()


def filter_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records of the latest call date: the day a daily run is about."""
    s = StoreInputs(spark, folder)
    day = _latest_staged_day(s.stage)
    records = s.stage.select(EVENT_TYPE, *RECORD_COLUMNS)
    return records.where(F.lit(False)) if day is None else of_date(records, day)


FILTER_EVENT_DATE_SQL = STORE_CTES + f"""
SELECT event_type, {RECORD_LIST} FROM stage
WHERE call_event_date = (
  SELECT strftime(max(TRY_STRPTIME(call_event_date, '%Y-%m-%d')::DATE), '%Y-%m-%d') FROM stage
  WHERE regexp_full_match(call_event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
"""


def filter_known_tac(spark: SparkSession, folder: str) -> DataFrame:
    """Key rows of earlier records on listed pairs that name a model: the
    earlier-record input of a per-day count that skips unknown models."""
    s = StoreInputs(spark, folder)
    return known_tac(s.scope.restrict(key_projection(s.history)))


FILTER_KNOWN_TAC_SQL = STORE_CTES + """
SELECT event_type, call_event_date, tac_code, imei_hash FROM counted
WHERE NOT from_stage AND tac_code IS NOT NULL
"""


def restrict_to_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records on listed pairs; a date listed twice adds nothing."""
    s = StoreInputs(spark, folder)
    return s.scope.restrict(s.stage.select(EVENT_TYPE, *RECORD_COLUMNS))


RESTRICT_TO_MANIFEST_SQL = STORE_CTES + f"""
SELECT s.event_type, {", ".join("s." + c for c in RECORD_COLUMNS)}
FROM stage s JOIN listed l ON l.event_type = s.event_type AND l.event_date = s.call_event_date
"""


def attach_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier records on listed pairs with the frequency recomputed over
    staged and earlier records, replacing the stale stored one."""
    s = StoreInputs(spark, folder)
    freq = tac_frequency(counted_rows(s.scope, s.stage, s.history))
    records = s.scope.restrict(s.history.select(EVENT_TYPE, *RECORD_COLUMNS))
    return attach(records, freq)


ATTACH_FREQUENCY_SQL = STORE_CTES + f"""
SELECT h.event_type, {", ".join("h." + c for c in RECORD_COLUMNS)}, f.tac_frequency
FROM history h
JOIN listed l ON l.event_type = h.event_type AND l.event_date = h.call_event_date
LEFT JOIN frequencies f
  ON f.event_type = h.event_type AND f.call_event_date = h.call_event_date AND f.tac_code = h.tac_code
"""


def attach_frequency_one_day(spark: SparkSession, folder: str) -> DataFrame:
    """A per-day count on the latest staged day: within that day and each
    type, staged key rows get the count of distinct devices per model over
    staged and earlier rows of the day with a known model, joined on the model
    alone, as a run scoped to one type and day does."""
    s = StoreInputs(spark, folder)
    day = _latest_staged_day(s.stage)
    frames = [_one_day(s.stage, s.history, event_type, day) for event_type in EVENT_TYPES]
    return union_by_name(frames)


def _day_keys(frame: DataFrame, event_type: str, day: str | None) -> DataFrame:
    keys = frame.select(EVENT_TYPE, CALL_DATE, TAC, "imei_hash").where(F.col(EVENT_TYPE) == event_type)
    return keys.where(F.lit(False)) if day is None else of_date(keys, day)


def _one_day(stage: DataFrame, history: DataFrame, event_type: str, day: str | None) -> DataFrame:
    staged = _day_keys(stage, event_type, day)
    earlier = known_tac(_day_keys(history, event_type, day))
    devices = earlier.select(TAC, "imei_hash").unionByName(staged.select(TAC, "imei_hash"))
    freq = tac_frequency(devices, keys=(TAC,))
    joined = staged.join(materialize_for_join(freq), on=[TAC], how="left")
    return joined.select(*FREQUENCY_KEY, "imei_hash", FREQUENCY)


ATTACH_FREQUENCY_ONE_DAY_SQL = STORE_CTES + f"""
, day AS (
  SELECT strftime(max(TRY_STRPTIME(call_event_date, '%Y-%m-%d')::DATE), '%Y-%m-%d') AS d FROM stage
  WHERE regexp_full_match(call_event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), staged AS (
  SELECT event_type, call_event_date, tac_code, imei_hash FROM stage WHERE call_event_date = (SELECT d FROM day)
), devices AS (
  SELECT event_type, tac_code, imei_hash FROM staged
  UNION ALL SELECT event_type, tac_code, imei_hash FROM history
  WHERE call_event_date = (SELECT d FROM day) AND tac_code IS NOT NULL
), freq AS (
  SELECT event_type, tac_code, {distinct_sql("imei_hash")} AS tac_frequency FROM devices GROUP BY ALL
)
SELECT s.event_type, s.call_event_date, s.tac_code, s.imei_hash, f.tac_frequency
FROM staged s LEFT JOIN freq f ON f.event_type = s.event_type AND f.tac_code = s.tac_code
"""


def merge_stage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Staged and earlier records stacked by column name, stale counts dropped."""
    s = StoreInputs(spark, folder)
    merged = stack_stage_history(s.stage, s.history)
    return merged.select(EVENT_TYPE, *RECORD_COLUMNS)


MERGE_STAGE_HISTORY_SQL = STORE_CTES + f"""
SELECT event_type, {RECORD_LIST} FROM stage
UNION ALL SELECT event_type, {RECORD_LIST} FROM history
"""


def manifest_union(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest lines of each known type, read apart and stacked."""
    lines = StoreInputs(spark, folder).lines
    per_type = {t: lines.where(F.col(EVENT_TYPE) == t).select("line_id", "line") for t in EVENT_TYPES}
    return stack_manifests(per_type)


MANIFEST_UNION_SQL = f"""
SELECT line_id, event_type, line FROM event_dates WHERE event_type IN ({_KNOWN_TYPES})
"""
