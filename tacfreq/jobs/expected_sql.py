"""Shared parts of the expected SQL that states what the jobs return.

The expected SQL is DuckDB text over views named after the store's tables
(``stage_gprs_call`` ... ``call_history``, ``event_dates``). The tests run it
and compare its rows with the Spark jobs' rows. ``STORE_CTES`` defines:

* ``stage`` - staged records of all types with ``event_type``;
* ``history`` - earlier records in record order, device hash as text, the
  stored count as ``stored_tac_frequency``;
* ``first_cells``, ``listed`` - the first-cell manifest reading;
* ``all_cells`` - every cell of every non-empty line with its number;
* ``counted`` - key, device and SIM of staged and earlier records on listed
  pairs, with ``from_stage``.
"""

from __future__ import annotations

from tacfreq.schema import RECORD_COLUMNS, STAGE_TABLES

RECORD_LIST = ", ".join(RECORD_COLUMNS)
HISTORY_RECORD_LIST = ", ".join(
    "decode(imei_hash) AS imei_hash" if c == "imei_hash" else c for c in RECORD_COLUMNS
)

UNQUOTE = (
    "CASE WHEN length({c}) >= 2 AND starts_with({c}, '\"') AND ends_with({c}, '\"') "
    "THEN substr({c}, 2, length({c}) - 2) ELSE {c} END"
)

# Number of distinct values of a column, all NULLs counting as one.
def distinct_sql(column: str) -> str:
    """SQL aggregate: distinct values of ``column``, NULLs as one value."""
    return f"(count(DISTINCT {column}) + max(CASE WHEN {column} IS NULL THEN 1 ELSE 0 END))"


# Seconds since 1970 in UTC at which a record starts, NULL when not told.
UTC_SECONDS = """CASE WHEN regexp_full_match(local_timestamp, '[0-9]{14}')
       AND regexp_full_match(utc_time_offset, '[+-]([01][0-9]|2[0-3])[0-5][0-9]')
  THEN CAST(epoch(try_strptime(local_timestamp, '%Y%m%d%H%M%S')) AS BIGINT)
       - CAST(utc_time_offset[1] || '1' AS BIGINT)
         * (CAST(utc_time_offset[2:3] AS BIGINT) * 3600 + CAST(utc_time_offset[4:5] AS BIGINT) * 60) END"""

STAGE_UNION = "\n  UNION ALL ".join(
    f"SELECT '{event_type}' AS event_type, {RECORD_LIST} FROM {table}"
    for event_type, table in STAGE_TABLES.items()
)

STORE_CTES = f"""
WITH stage AS (
  {STAGE_UNION}
),
history AS (
  SELECT call_event_detail AS event_type, {HISTORY_RECORD_LIST},
         tac_frequency AS stored_tac_frequency
  FROM call_history
),
first_cells AS (
  SELECT line_id, event_type, NULLIF({UNQUOTE.format(c="split_part(line, ',', 1)")}, '') AS event_date
  FROM event_dates WHERE regexp_matches(line, '[^ \\t]')
),
listed AS (
  SELECT DISTINCT event_type, event_date FROM first_cells WHERE event_date IS NOT NULL
),
all_cells AS (
  SELECT line_id, CAST(pos AS INTEGER) AS cell_no, event_type,
         {UNQUOTE.format(c="raw")} AS value
  FROM (
    SELECT line_id, event_type, unnest(string_split(line, ',')) AS raw,
           unnest(generate_series(1, len(string_split(line, ',')))) AS pos
    FROM event_dates WHERE line <> ''
  )
),
counted AS (
  SELECT s.event_type, s.call_event_date, s.tac_code, s.imei_hash, s.imsi_hash, true AS from_stage
  FROM stage s JOIN listed l ON l.event_type = s.event_type AND l.event_date = s.call_event_date
  UNION ALL
  SELECT h.event_type, h.call_event_date, h.tac_code, h.imei_hash, h.imsi_hash, false AS from_stage
  FROM history h JOIN listed l ON l.event_type = h.event_type AND l.event_date = h.call_event_date
),
frequencies AS (
  SELECT event_type, call_event_date, tac_code, {distinct_sql("imei_hash")} AS tac_frequency
  FROM counted GROUP BY ALL
)
"""
