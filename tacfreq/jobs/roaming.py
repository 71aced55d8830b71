"""Reports on what SIMs do abroad, over staged and earlier records.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacfreq.jobs.expected_sql import RECORD_LIST, STORE_CTES, UTC_SECONDS
from tacfreq.jobs.inputs import StoreInputs
from tacfreq.plans import roaming


def roaming_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each SIM's trips: records with no pause of over 48 hours between them."""
    s = StoreInputs(spark, folder)
    return roaming.roaming_trips(s.stage, s.history)


ROAMING_TRIPS_SQL = STORE_CTES + f"""
, records AS (SELECT DISTINCT event_type, {RECORD_LIST} FROM
              (SELECT event_type, {RECORD_LIST} FROM stage UNION ALL SELECT event_type, {RECORD_LIST} FROM history)),
spans AS (
  SELECT *, start + greatest(coalesce(total_call_event_duration, 0), 0) AS stop
  FROM (SELECT *, {UTC_SECONDS} AS start FROM records) WHERE imsi_hash IS NOT NULL AND start IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN start - max(stop) OVER (PARTITION BY imsi_hash ORDER BY start
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 48 * 3600
                 THEN 0 ELSE 1 END AS begins FROM spans
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY imsi_hash ORDER BY start) AS trip FROM marked)
SELECT imsi_hash, TIMESTAMP '1970-01-01' + to_seconds(min(start)) AS trip_start,
       TIMESTAMP '1970-01-01' + to_seconds(max(stop)) AS trip_end, count(*) AS records,
       count(DISTINCT sender) AS networks, CAST(sum(data_volume_incoming) AS DECIMAL(38,0)) AS data_in,
       CAST(sum(data_volume_outgoing) AS DECIMAL(38,0)) AS data_out
FROM numbered GROUP BY imsi_hash, trip
"""


def sims_in_two_networks(spark: SparkSession, folder: str) -> DataFrame:
    """SIMs in use in two networks at the same time, a sign of cloned SIMs."""
    s = StoreInputs(spark, folder)
    return roaming.sims_in_two_networks(s.stage, s.history)


SIMS_IN_TWO_NETWORKS_SQL = STORE_CTES + f"""
, spans AS (
  SELECT DISTINCT imsi_hash, sender, start, start + total_call_event_duration AS stop
  FROM (SELECT *, {UTC_SECONDS} AS start FROM
        (SELECT event_type, {RECORD_LIST} FROM stage UNION ALL SELECT event_type, {RECORD_LIST} FROM history))
  WHERE imsi_hash IS NOT NULL AND sender IS NOT NULL AND start IS NOT NULL AND total_call_event_duration > 0
),
marked AS (
  SELECT *, CASE WHEN start <= max(stop) OVER (PARTITION BY imsi_hash, sender ORDER BY start
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS begins FROM spans
),
busy AS (
  SELECT imsi_hash, sender, min(start) AS start, max(stop) AS stop
  FROM (SELECT *, sum(begins) OVER (PARTITION BY imsi_hash, sender ORDER BY start) AS run FROM marked)
  GROUP BY imsi_hash, sender, run
)
SELECT a.imsi_hash, a.sender AS network_a, b.sender AS network_b,
       TIMESTAMP '1970-01-01' + to_seconds(min(greatest(a.start, b.start))) AS first_overlap,
       CAST(sum(least(a.stop, b.stop) - greatest(a.start, b.start)) AS BIGINT) AS overlap_seconds
FROM busy a JOIN busy b
  ON a.imsi_hash = b.imsi_hash AND a.sender < b.sender AND a.start < b.stop AND b.start < a.stop
GROUP BY a.imsi_hash, a.sender, b.sender
"""
