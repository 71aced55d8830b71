"""Jobs that check the inputs of the enrichment and read the manifest.

Each job takes a Spark session and the folder that holds the store's tables and
returns a lazy DataFrame; ``*_SQL`` constants state the same in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacfreq.jobs.inputs import StoreInputs
from tacfreq.jobs.expected_sql import RECORD_LIST, STORE_CTES, distinct_sql
from tacfreq.operators import manifest
from tacfreq.operators.scope import active_types as types_to_process
from tacfreq.plans import quality
from tacfreq.schema import EVENT_TYPE, RECORD_COLUMNS

ISO_SQL = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "AND TRY_STRPTIME({c}, '%Y-%m-%d') IS NOT NULL)"
)


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The first cell of each non-empty manifest line (the first-cell
    reading): repeats kept, an empty first cell as NULL, junk kept."""
    s = StoreInputs(spark, folder)
    return manifest.first_cells(s.lines).select(EVENT_TYPE, "event_date")


MANIFEST_SCAN_SQL = STORE_CTES + "SELECT event_type, event_date FROM first_cells"


def manifest_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty cell of every manifest line (the every-cell reading)."""
    s = StoreInputs(spark, folder)
    return manifest.every_cell(s.lines)


MANIFEST_FLATTEN_SQL = STORE_CTES + """
SELECT event_type, value AS event_date FROM all_cells WHERE value <> ''
"""


def listed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct (type, date) pairs a run processes."""
    return StoreInputs(spark, folder).pairs


LISTED_DATES_SQL = STORE_CTES + "SELECT event_type, event_date FROM listed"


def active_types(spark: SparkSession, folder: str) -> DataFrame:
    """Types a run processes: listed in a manifest and present in the stage."""
    s = StoreInputs(spark, folder)
    return types_to_process(s.pairs, s.stage)


ACTIVE_TYPES_SQL = STORE_CTES + """
SELECT DISTINCT event_type FROM listed WHERE event_type IN (SELECT event_type FROM stage)
"""


def manifest_reader_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs on which the first-cell and every-cell readings disagree."""
    return quality.manifest_reader_diff(StoreInputs(spark, folder).lines)


MANIFEST_READER_DIFF_SQL = STORE_CTES + """
, f AS (SELECT DISTINCT event_type, event_date FROM first_cells WHERE event_date IS NOT NULL),
  e AS (SELECT DISTINCT event_type, value AS event_date FROM all_cells WHERE value <> '')
SELECT event_type, event_date, 'first_cell' AS only_in FROM (SELECT * FROM f EXCEPT SELECT * FROM e)
UNION ALL
SELECT event_type, event_date, 'every_cell' AS only_in FROM (SELECT * FROM e EXCEPT SELECT * FROM f)
"""


def manifest_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every manifest cell: empty, malformed, repeated, no_records or ok."""
    s = StoreInputs(spark, folder)
    return quality.manifest_issues(s.lines, s.stage, s.history)


MANIFEST_ISSUES_SQL = STORE_CTES + f"""
, with_records AS (
  SELECT DISTINCT event_type, call_event_date FROM stage WHERE call_event_date IS NOT NULL
  UNION SELECT DISTINCT event_type, call_event_date FROM history
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_type, value ORDER BY line_id, cell_no) AS nth
  FROM all_cells
)
SELECT c.line_id, c.cell_no, c.event_type, c.value,
  CASE WHEN c.value = '' THEN 'empty'
       WHEN NOT {ISO_SQL.format(c="c.value")} THEN 'malformed'
       WHEN c.nth > 1 THEN 'repeated'
       WHEN r.event_type IS NULL THEN 'no_records'
       ELSE 'ok' END AS status
FROM ranked c LEFT JOIN with_records r
  ON r.event_type = c.event_type AND r.call_event_date = c.value
"""


def duplicate_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records delivered more than once, with the number of copies."""
    return quality.duplicate_records(StoreInputs(spark, folder).stage)


DUPLICATE_STAGE_ROWS_SQL = STORE_CTES + f"""
SELECT event_type, id, call_event_date, count(*) AS copies
FROM stage GROUP BY event_type, {RECORD_LIST} HAVING count(*) > 1
"""


def stage_history_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records the store already holds, with copies in each input."""
    s = StoreInputs(spark, folder)
    return quality.stage_history_copies(s.stage, s.history)


_SAME_RECORD = " AND ".join(
    f"s.{c} IS NOT DISTINCT FROM h.{c}" for c in (EVENT_TYPE, *RECORD_COLUMNS)
)
STAGE_HISTORY_COPIES_SQL = STORE_CTES + f"""
, s AS (SELECT event_type, {RECORD_LIST}, count(*) AS stage_copies FROM stage GROUP BY ALL),
  h AS (SELECT event_type, {RECORD_LIST}, count(*) AS history_copies
        FROM history GROUP BY event_type, {RECORD_LIST})
SELECT s.event_type, s.id, s.call_event_date, s.stage_copies, h.history_copies
FROM s JOIN h ON {_SAME_RECORD}
"""


def late_stage_dates(spark: SparkSession, folder: str) -> DataFrame:
    """(type, date) pairs with new staged records although earlier records
    exist, and whether the manifest lists them."""
    s = StoreInputs(spark, folder)
    return quality.late_stage_dates(s.scope, s.stage, s.history)


LATE_STAGE_DATES_SQL = STORE_CTES + """
, sp AS (SELECT event_type, call_event_date, count(*) AS stage_rows FROM stage
         WHERE call_event_date IS NOT NULL GROUP BY ALL),
  hp AS (SELECT event_type, call_event_date, count(*) AS history_rows FROM history GROUP BY ALL)
SELECT sp.event_type, sp.call_event_date, sp.stage_rows, hp.history_rows,
       EXISTS (SELECT 1 FROM listed l
               WHERE l.event_type = sp.event_type AND l.event_date = sp.call_event_date) AS listed
FROM sp JOIN hp ON sp.event_type = hp.event_type AND sp.call_event_date = hp.call_event_date
"""


def null_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged (type, date): NULL and malformed model and device keys."""
    return quality.null_key_profile(StoreInputs(spark, folder).stage)


NULL_KEY_PROFILE_SQL = STORE_CTES + """
SELECT event_type, call_event_date, count(*) AS "rows",
  count(*) FILTER (WHERE tac_code IS NULL) AS null_tac_rows,
  count(*) FILTER (WHERE imei_hash IS NULL) AS null_imei_rows,
  count(*) FILTER (WHERE tac_code IS NOT NULL AND NOT regexp_full_match(tac_code, '[0-9]{8}')) AS odd_tac_rows,
  count(*) FILTER (WHERE imei_hash IS NOT NULL AND NOT regexp_full_match(imei_hash, '[0-9a-f]{40}')) AS odd_imei_rows
FROM stage GROUP BY ALL
"""


def unlisted_stage_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged (type, date) pairs that no manifest lists."""
    s = StoreInputs(spark, folder)
    return quality.unlisted_stage_dates(s.scope, s.stage)


UNLISTED_STAGE_DATES_SQL = STORE_CTES + """
SELECT event_type, call_event_date, count(*) AS stage_rows FROM stage s
WHERE call_event_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listed l
                  WHERE l.event_type = s.event_type AND l.event_date = s.call_event_date)
GROUP BY ALL
"""


def listed_partitions_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a run writes, clears or skips each listed output partition."""
    s = StoreInputs(spark, folder)
    return quality.listed_partitions_plan(s.pairs, s.stage)


LISTED_PARTITIONS_PLAN_SQL = STORE_CTES + """
SELECT l.event_type, l.event_date,
  CASE WHEN l.event_type NOT IN (SELECT event_type FROM stage) THEN 'skip'
       WHEN c.n IS NOT NULL THEN 'write' ELSE 'clear' END AS action,
  CAST(coalesce(c.n, 0) AS BIGINT) AS "rows"
FROM listed l LEFT JOIN (
  SELECT event_type, call_event_date, count(*) AS n FROM stage GROUP BY ALL
) c ON c.event_type = l.event_type AND c.call_event_date = l.event_date
"""


def record_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and extra record columns, with types, of each stage table and
    the store of earlier records."""
    s = StoreInputs(spark, folder)
    tables = {path.rstrip("/").split("/")[-1].removesuffix(".parquet"): spark.read.parquet(path)
              for path in [*s.store.stage.values(), s.store.history]}
    return quality.record_schema_check(spark, tables)


def history_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored (type, date): records, repeats, models, devices and stored counts."""
    s = StoreInputs(spark, folder)
    return quality.history_inventory(s.raw_history, s.history)


HISTORY_PARTITION_INVENTORY_SQL = STORE_CTES + f"""
, dist AS (
  SELECT call_event_detail AS event_type, call_event_date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM call_history) GROUP BY ALL
)
SELECT h.event_type, h.call_event_date, count(*) AS "rows",
       count(*) - d.distinct_rows AS repeated_rows,
       count(DISTINCT h.tac_code) AS tacs,
       {distinct_sql("h.imei_hash")} AS devices,
       count(h.stored_tac_frequency) AS stored_frequency_rows
FROM history h JOIN dist d ON d.event_type = h.event_type AND d.call_event_date = h.call_event_date
GROUP BY h.event_type, h.call_event_date, d.distinct_rows
"""


def stale_frequency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored keys whose stored counts disagree with a recount over the store."""
    return quality.stale_frequency_audit(StoreInputs(spark, folder).history)


STALE_FREQUENCY_AUDIT_SQL = STORE_CTES + f"""
, recount AS (
  SELECT event_type, call_event_date, tac_code, {distinct_sql("imei_hash")} AS recount
  FROM history WHERE tac_code IS NOT NULL GROUP BY ALL
)
SELECT h.event_type, h.call_event_date, h.tac_code, r.recount,
       min(h.stored_tac_frequency) AS stored_min, max(h.stored_tac_frequency) AS stored_max,
       count(*) FILTER (WHERE h.stored_tac_frequency <> r.recount) AS mismatched_rows
FROM history h JOIN recount r
  ON r.event_type = h.event_type AND r.call_event_date = h.call_event_date AND r.tac_code = h.tac_code
GROUP BY h.event_type, h.call_event_date, h.tac_code, r.recount
HAVING count(*) FILTER (WHERE h.stored_tac_frequency <> r.recount) > 0
"""


def load_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records per type and days between call and load."""
    return quality.load_delay_profile(StoreInputs(spark, folder).stage)


LOAD_DELAY_PROFILE_SQL = STORE_CTES + f"""
SELECT event_type,
       CAST(load_date - TRY_STRPTIME(call_event_date, '%Y-%m-%d')::DATE AS INTEGER) AS delay_days,
       count(*) AS "rows"
FROM stage WHERE {ISO_SQL.format(c="call_event_date")} GROUP BY ALL
"""


def stale_output_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions of the last run's output that a rerun would clear: listed
    again, but without staged records."""
    s = StoreInputs(spark, folder)
    output = spark.read.parquet(f"{folder.rstrip('/')}/enriched_output.parquet")
    return quality.stale_output_partitions(s.pairs, s.stage, output)


STALE_OUTPUT_PARTITIONS_SQL = STORE_CTES + """
SELECT o.event_type, o.call_event_date, count(*) AS stale_rows
FROM enriched_output o JOIN listed l ON l.event_type = o.event_type AND l.event_date = o.call_event_date
WHERE o.event_type IN (SELECT event_type FROM stage)
  AND NOT EXISTS (SELECT 1 FROM stage s WHERE s.event_type = o.event_type AND s.call_event_date = o.call_event_date)
GROUP BY ALL
"""


def network_usage_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Usage and charges per sending network and load day, to check partners'
    bills; a record delivered again is charged once."""
    s = StoreInputs(spark, folder)
    return quality.network_usage_charges(s.stage, s.history)


NETWORK_USAGE_CHARGES_SQL = STORE_CTES + f"""
, records AS (
  SELECT DISTINCT event_type, {RECORD_LIST} FROM
    (SELECT event_type, {RECORD_LIST} FROM stage UNION ALL SELECT event_type, {RECORD_LIST} FROM history)
)
SELECT load_date, sender, event_type, tap_currency, count(*) AS records,
       CAST(sum(total_call_event_duration) AS DECIMAL(38,0)) AS duration,
       CAST(sum(data_volume_incoming) AS DECIMAL(38,0)) AS data_in,
       CAST(sum(data_volume_outgoing) AS DECIMAL(38,0)) AS data_out,
       CAST(sum(total_charge) AS DECIMAL(28,6)) AS charge, CAST(sum(tax_value) AS DECIMAL(28,6)) AS tax
FROM records GROUP BY ALL
"""
