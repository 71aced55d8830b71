"""Jobs that compute and attach device frequencies.

Each job takes a Spark session and the folder that holds the store's tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacfreq.jobs.inputs import StoreInputs
from tacfreq.jobs.expected_sql import RECORD_LIST, STORE_CTES, distinct_sql
from tacfreq.operators.frequency import device_union as union_devices
from tacfreq.operators.frequency import distinct_devices as distinct_device_rows
from tacfreq.operators.frequency import group_count as count_records
from tacfreq.operators.frequency import key_projection as project_keys
from tacfreq.operators.frequency import tac_frequency as frequency_of
from tacfreq.plans import enrich as enrichment
from tacfreq.plans import release, reports
from tacfreq.plans.enrich import counted_rows


def tac_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices per type, date and model over staged and earlier
    records on listed pairs, with one row for records without a model."""
    s = StoreInputs(spark, folder)
    return frequency_of(counted_rows(s.scope, s.stage, s.history))


TAC_FREQUENCY_SQL = STORE_CTES + "SELECT * FROM frequencies"


def distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (type, date, model, device) on listed pairs."""
    s = StoreInputs(spark, folder)
    return distinct_device_rows(counted_rows(s.scope, s.stage, s.history))


DISTINCT_DEVICES_SQL = STORE_CTES + """
SELECT DISTINCT event_type, call_event_date, tac_code, imei_hash FROM counted
"""


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per type, date and model on listed pairs, repeats counted."""
    s = StoreInputs(spark, folder)
    return count_records(counted_rows(s.scope, s.stage, s.history))


GROUP_COUNT_SQL = STORE_CTES + """
SELECT event_type, call_event_date, tac_code, count(*) AS record_count FROM counted GROUP BY ALL
"""


def enrich_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records on listed pairs with frequencies over staged records."""
    s = StoreInputs(spark, folder)
    return enrichment.enrich(s.stage, None, s.pairs, enrichment.FIRST_RUN)


ENRICH_FIRST_RUN_SQL = STORE_CTES + f"""
, scoped AS (
  SELECT s.* FROM stage s JOIN listed l ON l.event_type = s.event_type AND l.event_date = s.call_event_date
), freq AS (
  SELECT event_type, call_event_date, tac_code, {distinct_sql("imei_hash")} AS tac_frequency
  FROM scoped GROUP BY ALL
)
SELECT e.event_type, {", ".join("e." + c for c in RECORD_LIST.split(", "))}, f.tac_frequency
FROM scoped e LEFT JOIN freq f
  ON f.event_type = e.event_type AND f.call_event_date = e.call_event_date AND f.tac_code = e.tac_code
"""


def enrich_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records on listed pairs with frequencies over staged and
    earlier records; earlier records are not emitted."""
    s = StoreInputs(spark, folder)
    return enrichment.enrich(s.stage, s.history, s.pairs, enrichment.INCREMENTAL)


ENRICH_INCREMENTAL_SQL = STORE_CTES + f"""
SELECT e.event_type, {", ".join("e." + c for c in RECORD_LIST.split(", "))}, f.tac_frequency
FROM stage e
JOIN listed l ON l.event_type = e.event_type AND l.event_date = e.call_event_date
LEFT JOIN frequencies f
  ON f.event_type = e.event_type AND f.call_event_date = e.call_event_date AND f.tac_code = e.tac_code
"""


def enrich_restate(spark: SparkSession, folder: str) -> DataFrame:
    """Staged and earlier records on listed pairs of types with staged records,
    all with frequencies over both inputs."""
    s = StoreInputs(spark, folder)
    return enrichment.enrich(s.stage, s.history, s.pairs, enrichment.RESTATE)


ENRICH_RESTATE_SQL = STORE_CTES + f"""
, emitted AS (
  SELECT event_type, {RECORD_LIST} FROM stage
  UNION ALL SELECT event_type, {RECORD_LIST} FROM history
)
SELECT e.event_type, {", ".join("e." + c for c in RECORD_LIST.split(", "))}, f.tac_frequency
FROM emitted e
JOIN listed l ON l.event_type = e.event_type AND l.event_date = e.call_event_date
LEFT JOIN frequencies f
  ON f.event_type = e.event_type AND f.call_event_date = e.call_event_date AND f.tac_code = e.tac_code
WHERE e.event_type IN (SELECT event_type FROM stage)
"""


def low_frequency_records(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Staged records on listed pairs whose model was seen on fewer than ``k``
    distinct devices that day: the records the counts exist to expose."""
    s = StoreInputs(spark, folder)
    return reports.low_frequency_records(s.scope, s.stage, s.history, k)


LOW_FREQUENCY_RECORDS_SQL = STORE_CTES + """
SELECT e.event_type, e.id, e.call_event_date, e.tac_code, e.imei_hash, f.tac_frequency
FROM stage e
JOIN listed l ON l.event_type = e.event_type AND l.event_date = e.call_event_date
JOIN frequencies f
  ON f.event_type = e.event_type AND f.call_event_date = e.call_event_date AND f.tac_code = e.tac_code
WHERE f.tac_frequency < 5
"""


def tac_frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many models have each device count, per listed type and date."""
    s = StoreInputs(spark, folder)
    return reports.histogram(reports.listed_frequencies(s.scope, s.stage, s.history))


TAC_FREQUENCY_HISTOGRAM_SQL = STORE_CTES + """
SELECT event_type, call_event_date, tac_frequency, count(*) AS tacs
FROM frequencies WHERE tac_code IS NOT NULL GROUP BY ALL
"""


def top_tacs_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The models with most devices per listed type and date, ties kept."""
    s = StoreInputs(spark, folder)
    return reports.top_models(reports.listed_frequencies(s.scope, s.stage, s.history), k)


TOP_TACS_PER_DAY_SQL = STORE_CTES + """
SELECT * FROM (
  SELECT event_type, call_event_date, tac_code, tac_frequency,
         CAST(rank() OVER (PARTITION BY event_type, call_event_date ORDER BY tac_frequency DESC) AS INTEGER) AS rank
  FROM frequencies WHERE tac_code IS NOT NULL
) WHERE rank <= 10
"""


def devices_with_multiple_tacs(spark: SparkSession, folder: str) -> DataFrame:
    """Devices reported under two or more models on one listed type and date."""
    s = StoreInputs(spark, folder)
    return reports.multi_model_devices(s.scope, s.stage, s.history)


DEVICES_WITH_MULTIPLE_TACS_SQL = STORE_CTES + """
SELECT event_type, call_event_date, imei_hash, count(DISTINCT tac_code) AS tacs
FROM counted WHERE imei_hash IS NOT NULL AND tac_code IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT tac_code) >= 2
"""


def new_tacs_in_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Models in staged records on listed pairs that no earlier record has."""
    s = StoreInputs(spark, folder)
    return reports.new_models(s.scope, s.stage, s.history)


NEW_TACS_IN_STAGE_SQL = STORE_CTES + f"""
SELECT tac_code, min(call_event_date) AS first_date, {distinct_sql("imei_hash")} AS devices
FROM counted
WHERE from_stage AND tac_code IS NOT NULL
  AND tac_code NOT IN (SELECT tac_code FROM history WHERE tac_code IS NOT NULL)
GROUP BY tac_code
"""


def tac_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day, active days and devices of each model over all
    records with a valid call date."""
    s = StoreInputs(spark, folder)
    return reports.model_lifetime(s.stage, s.history)


TAC_LIFETIME_SQL = STORE_CTES + f"""
, dated AS (
  SELECT tac_code, TRY_STRPTIME(call_event_date, '%Y-%m-%d')::DATE AS day, imei_hash
  FROM (SELECT tac_code, call_event_date, imei_hash FROM stage
        UNION ALL SELECT tac_code, call_event_date, imei_hash FROM history)
  WHERE tac_code IS NOT NULL AND regexp_full_match(call_event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
)
SELECT tac_code, min(day) AS first_date, max(day) AS last_date,
       count(DISTINCT day) AS active_days, {distinct_sql("imei_hash")} AS devices
FROM dated WHERE day IS NOT NULL GROUP BY tac_code
"""


def tac_frequency_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices per model over the seven days ending on each listed
    date, per type."""
    s = StoreInputs(spark, folder)
    return reports.rolling_frequency(s.scope, s.stage, s.history)


TAC_FREQUENCY_ROLLING_7D_SQL = STORE_CTES + f"""
, dated AS (
  SELECT event_type, tac_code, imei_hash, TRY_STRPTIME(call_event_date, '%Y-%m-%d')::DATE AS day
  FROM (SELECT event_type, tac_code, call_event_date, imei_hash FROM stage
        UNION ALL SELECT event_type, tac_code, call_event_date, imei_hash FROM history)
  WHERE tac_code IS NOT NULL AND regexp_full_match(call_event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), keys AS (
  SELECT DISTINCT event_type, call_event_date, tac_code,
         TRY_STRPTIME(call_event_date, '%Y-%m-%d')::DATE AS end_day
  FROM counted
  WHERE tac_code IS NOT NULL AND regexp_full_match(call_event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND TRY_STRPTIME(call_event_date, '%Y-%m-%d') IS NOT NULL
)
SELECT k.event_type, k.call_event_date, k.tac_code, {distinct_sql("d.imei_hash")} AS devices_7d
FROM keys k JOIN dated d
  ON d.event_type = k.event_type AND d.tac_code = k.tac_code
 AND d.day BETWEEN k.end_day - 6 AND k.end_day
GROUP BY k.event_type, k.call_event_date, k.tac_code
"""


def distinct_subscribers_per_tac(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct SIMs per type, date and model on listed pairs."""
    s = StoreInputs(spark, folder)
    return reports.subscriber_frequency(s.scope, s.stage, s.history)


DISTINCT_SUBSCRIBERS_PER_TAC_SQL = STORE_CTES + f"""
SELECT event_type, call_event_date, tac_code, {distinct_sql("imsi_hash")} AS subscribers
FROM counted WHERE tac_code IS NOT NULL GROUP BY ALL
"""


def tac_device_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's share of all distinct devices on a listed type and date."""
    s = StoreInputs(spark, folder)
    return reports.device_share(s.scope, s.stage, s.history)


TAC_DEVICE_SHARE_SQL = STORE_CTES + f"""
, per_scope AS (
  SELECT event_type, call_event_date, {distinct_sql("imei_hash")} AS all_devices FROM counted GROUP BY ALL
)
SELECT f.event_type, f.call_event_date, f.tac_code, f.tac_frequency, p.all_devices,
       f.tac_frequency / p.all_devices AS share
FROM frequencies f JOIN per_scope p USING (event_type, call_event_date)
WHERE f.tac_code IS NOT NULL
"""


def tac_frequency_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices per type, date and model over all records, whatever
    the manifest lists."""
    s = StoreInputs(spark, folder)
    return reports.backfill_frequencies(s.stage, s.history)


TAC_FREQUENCY_BACKFILL_SQL = STORE_CTES + f"""
SELECT event_type, call_event_date, tac_code, {distinct_sql("imei_hash")} AS tac_frequency
FROM (SELECT event_type, call_event_date, tac_code, imei_hash FROM stage
      UNION ALL SELECT event_type, call_event_date, tac_code, imei_hash FROM history)
WHERE call_event_date IS NOT NULL AND tac_code IS NOT NULL
GROUP BY ALL
"""


def tac_frequency_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stage-only versus combined device counts of staged models on listed pairs."""
    s = StoreInputs(spark, folder)
    return reports.frequency_changes(s.scope, s.stage, s.history)


TAC_FREQUENCY_CHANGES_SQL = STORE_CTES + f"""
, both_counts AS (
  SELECT event_type, call_event_date, tac_code,
         count(DISTINCT CASE WHEN from_stage THEN imei_hash END)
           + max(CASE WHEN from_stage AND imei_hash IS NULL THEN 1 ELSE 0 END) AS stage_frequency,
         {distinct_sql("imei_hash")} AS combined_frequency
  FROM counted WHERE tac_code IS NOT NULL GROUP BY ALL
)
SELECT event_type, call_event_date, tac_code, stage_frequency, combined_frequency,
       combined_frequency - stage_frequency AS added_by_history
FROM both_counts WHERE stage_frequency > 0
"""


def daily_scope_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed type and date: staged and earlier records, models, devices
    and records without a model."""
    s = StoreInputs(spark, folder)
    return reports.scope_summary(s.scope, s.stage, s.history)


DAILY_SCOPE_SUMMARY_SQL = STORE_CTES + f"""
SELECT event_type, call_event_date,
       sum(CASE WHEN from_stage THEN 1 ELSE 0 END)::BIGINT AS stage_rows,
       sum(CASE WHEN from_stage THEN 0 ELSE 1 END)::BIGINT AS history_rows,
       count(DISTINCT tac_code) AS tacs,
       {distinct_sql("imei_hash")} AS devices,
       sum(CASE WHEN tac_code IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_tac_rows
FROM counted GROUP BY ALL
"""


def history_partition_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Key columns of earlier records on listed pairs, device hash as text."""
    s = StoreInputs(spark, folder)
    keys = s.history.select("event_type", "call_event_date", "tac_code", "imei_hash")
    return s.scope.restrict(keys)


HISTORY_PARTITION_SCAN_SQL = STORE_CTES + """
SELECT event_type, call_event_date, tac_code, imei_hash FROM counted WHERE NOT from_stage
"""


def binary_string_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier records with the device hash stored as bytes read as text."""
    s = StoreInputs(spark, folder)
    return s.history.select("id", "event_type", "call_event_date", "tac_code", "imei_hash")


BINARY_STRING_SCAN_SQL = STORE_CTES + """
SELECT id, event_type, call_event_date, tac_code, imei_hash FROM history
"""


def key_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Key and device columns of staged and earlier records on listed pairs."""
    s = StoreInputs(spark, folder)
    return counted_rows(s.scope, s.stage, s.history)


KEY_PROJECTION_SQL = STORE_CTES + """
SELECT event_type, call_event_date, tac_code, imei_hash FROM counted
"""


def device_union(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (key, device) rows of staged and earlier records on listed pairs."""
    s = StoreInputs(spark, folder)
    stage_devices = s.scope.restrict(project_keys(s.stage))
    history_devices = s.scope.restrict(project_keys(s.history))
    return union_devices(stage_devices, history_devices)


DEVICE_UNION_SQL = DISTINCT_DEVICES_SQL


def tac_frequency_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed type and date: staged records, records without a model and
    records whose model was seen on fewer than 2, 5 and 10 devices."""
    s = StoreInputs(spark, folder)
    return reports.risk_profile(s.scope, s.stage, s.history)


TAC_FREQUENCY_RISK_PROFILE_SQL = STORE_CTES + """
, per_key AS (
  SELECT s.event_type, s.call_event_date, s.tac_code, count(*) AS records
  FROM stage s JOIN listed l ON l.event_type = s.event_type AND l.event_date = s.call_event_date
  GROUP BY ALL
), keyed AS (
  SELECT p.*, f.tac_frequency FROM per_key p LEFT JOIN frequencies f
    ON f.event_type = p.event_type AND f.call_event_date = p.call_event_date AND f.tac_code = p.tac_code
)
SELECT event_type, call_event_date,
       CAST(sum(records) AS BIGINT) AS records,
       CAST(sum(CASE WHEN tac_code IS NULL THEN records ELSE 0 END) AS BIGINT) AS no_model,
       CAST(sum(CASE WHEN tac_frequency < 2 THEN records ELSE 0 END) AS BIGINT) AS below_2,
       CAST(sum(CASE WHEN tac_frequency < 5 THEN records ELSE 0 END) AS BIGINT) AS below_5,
       CAST(sum(CASE WHEN tac_frequency < 10 THEN records ELSE 0 END) AS BIGINT) AS below_10
FROM keyed GROUP BY ALL
"""


def tac_frequency_first_run_vs_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """How far the device counts of a date's first load lie below those known
    now, since later runs never revise them."""
    s = StoreInputs(spark, folder)
    return reports.first_run_shortfall(s.scope, s.stage, s.history)


TAC_FREQUENCY_FIRST_RUN_VS_INCREMENTAL_SQL = STORE_CTES + f"""
, loaded AS (
  SELECT r.event_type, r.call_event_date, r.tac_code, r.imei_hash, r.load_date,
         min(r.load_date) OVER (PARTITION BY r.event_type, r.call_event_date) AS first_load
  FROM (SELECT event_type, call_event_date, tac_code, imei_hash, load_date FROM stage
        UNION ALL SELECT event_type, call_event_date, tac_code, imei_hash, load_date FROM history) r
  JOIN listed l ON l.event_type = r.event_type AND l.event_date = r.call_event_date
), both_counts AS (
  SELECT event_type, call_event_date, tac_code,
         count(DISTINCT coalesce(imei_hash, '')) FILTER (load_date = first_load) AS first_run_frequency,
         {distinct_sql("imei_hash")} AS incremental_frequency
  FROM loaded WHERE tac_code IS NOT NULL GROUP BY ALL
)
SELECT *, incremental_frequency - first_run_frequency AS added_later FROM both_counts
"""


def identifying_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which combinations of model, place, network and truncated number single
    out one device on a listed type and date, to decide what a release hides."""
    s = StoreInputs(spark, folder)
    return release.identifying_columns(s.scope, s.stage, s.history)


IDENTIFYING_COLUMNS_SQL = STORE_CTES + f"""
, known AS (
  SELECT r.* FROM (SELECT event_type, {RECORD_LIST} FROM stage UNION ALL SELECT event_type, {RECORD_LIST} FROM history) r
  JOIN listed l ON l.event_type = r.event_type AND l.event_date = r.call_event_date
  WHERE r.imei_hash IS NOT NULL
), per_pair AS (
  SELECT event_type, call_event_date, count(DISTINCT imei_hash) AS devices FROM known GROUP BY ALL
), per_set AS (
""" + "  UNION ALL\n".join(f"""
  SELECT event_type, call_event_date, '{"+".join(chosen)}' AS column_set, count(*) AS groups,
         count(DISTINCT CASE WHEN n = 1 THEN device END) AS singled_out
  FROM (SELECT event_type, call_event_date, {", ".join(chosen)}, count(DISTINCT imei_hash) AS n, min(imei_hash) AS device
        FROM known GROUP BY ALL)
  GROUP BY ALL
""" for chosen in release.column_sets()) + """
)
SELECT event_type, call_event_date, column_set, devices, groups, singled_out
FROM per_set JOIN per_pair USING (event_type, call_event_date)
"""
