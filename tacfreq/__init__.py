"""Device-frequency enrichment of mobile call-event records on Spark.

For each event type and each date a manifest lists, the jobs count the distinct
devices (``imei_hash``) per device model (``tac_code``) over newly staged and
earlier records, attach that count to every record as ``tac_frequency`` and
write Parquet partitioned by type and date. Around that core sit reports on the
counts, data-quality checks, streaming variants and file-level readers and
writers.
"""

from tacfreq.schema import EVENT_TYPES, RECORD_COLUMNS

__all__ = ["EVENT_TYPES", "RECORD_COLUMNS"]
