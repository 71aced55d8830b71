"""Jobs that write records and read them back.

Each writes into a fresh folder under the session's shared checkpoint folder
and returns the written records or their main columns. The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacfreq.jobs.counts import ENRICH_INCREMENTAL_SQL
from tacfreq.jobs.expected_sql import RECORD_LIST, STORE_CTES, UTC_SECONDS, distinct_sql
from tacfreq.jobs.inputs import StoreInputs
from tacfreq.plans import batch, models, release, upkeep
from tacfreq.plans.enrich import INCREMENTAL, RESTATE, enrich, output_columns
from tacfreq.sinks.parquet import partitioned_write as write_all
from tacfreq.schema import EVENT_TYPE, EVENT_TYPES, RECORD_COLUMNS
from tacfreq.sources.files import read_manifest_files, stage_path
from tacfreq.storage import new_work_folder, stored


def _read_back(spark: SparkSession, output: str, like: DataFrame) -> DataFrame:
    written = batch.read_output(spark, output, batch.output_schema(like))
    return written.select(*output_columns(like))


def _empty_like(stage: DataFrame) -> DataFrame:
    """No records, in the enriched layout (for a run that wrote nothing)."""
    records = stage.withColumn("tac_frequency", F.lit(None).cast("bigint"))
    return records.select(*output_columns(records)).where(F.lit(False))


def enrich_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run: incremental enrichment of all types and listed
    dates, written by partition replacement."""
    s = StoreInputs(spark, folder)
    output = new_work_folder(spark, "enriched")
    run = batch.enrich_batch(
        spark, s.stage, s.history, s.lines, output,
        mode=INCREMENTAL, sink=batch.REPLACE,
        input_paths=[*s.store.stage.values(), s.store.history, s.store.manifest],
    )
    return _empty_like(s.stage) if run.written is None else _read_back(spark, output, run.written)


def partition_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental enrichment written twice by partition replacement; the
    second run must leave the same records."""
    s = StoreInputs(spark, folder)
    output = new_work_folder(spark, "replaced")
    runs = [
        batch.enrich_batch(spark, s.stage, s.history, s.lines, output, INCREMENTAL, batch.REPLACE)
        for _ in range(2)
    ]
    last = runs[-1].written
    return _empty_like(s.stage) if last is None else _read_back(spark, output, last)


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Restating enrichment (staged and earlier records) replacing a whole
    output partitioned by type and date."""
    s = StoreInputs(spark, folder)
    output = new_work_folder(spark, "restated")
    enriched = enrich(s.stage, s.history, s.pairs, RESTATE)
    write_all(enriched, output)
    return _read_back(spark, output, enriched)


def legacy_enrich_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The older batch run: every date that any manifest cell names, written
    with the record columns, the device count and the type alone."""
    s = StoreInputs(spark, folder)
    output = new_work_folder(spark, "record-only")
    run = batch.enrich_batch(spark, s.stage, s.history, s.lines, output, record_only=True, every_cell=True)
    found = _empty_like(s.stage) if run.written is None else _read_back(spark, output, run.written)
    return found.select(
        "id", "call_event_date", "filename", "tac_code", "imei_hash", "load_date", "tac_frequency",
        F.col("event_type").alias("call_event_detail"),
    )


LEGACY_ENRICH_BATCH_SQL = STORE_CTES + f"""
, dates AS (SELECT DISTINCT event_type, value AS event_date FROM all_cells WHERE value <> ''),
known AS (
  SELECT event_type, call_event_date, tac_code, {distinct_sql("imei_hash")} AS tac_frequency
  FROM (SELECT event_type, call_event_date, tac_code, imei_hash FROM stage
        UNION ALL SELECT event_type, call_event_date, tac_code, imei_hash FROM history)
  GROUP BY ALL
)
SELECT s.id, s.call_event_date, s.filename, s.tac_code, s.imei_hash, s.load_date, k.tac_frequency,
       s.event_type AS call_event_detail
FROM stage s JOIN dates d ON d.event_type = s.event_type AND d.event_date = s.call_event_date
LEFT JOIN known k
  ON k.event_type = s.event_type AND k.call_event_date = s.call_event_date AND k.tac_code = s.tac_code
"""


def anonymised_release(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Staged records on listed dates, ready to pass on: the model is hidden
    wherever fewer than ``k`` devices share it that day."""
    s = StoreInputs(spark, folder)
    written = stored(release.anonymised_records(s.scope, s.stage, s.history, k), "release")
    return written.select(
        "event_type", "id", "call_event_date", "tac_code", "imei_hash", "device_type", "manufacturer", "suppressed"
    )


ANONYMISED_RELEASE_SQL = STORE_CTES + """
SELECT e.event_type, e.id, e.call_event_date,
       CASE WHEN f.tac_frequency < 5 THEN NULL ELSE e.tac_code END AS tac_code, e.imei_hash,
       CASE WHEN f.tac_frequency < 5 THEN NULL ELSE e.device_type END AS device_type,
       CASE WHEN f.tac_frequency < 5 THEN NULL ELSE e.manufacturer END AS manufacturer,
       coalesce(f.tac_frequency < 5, false) AS suppressed
FROM stage e JOIN listed l ON l.event_type = e.event_type AND l.event_date = e.call_event_date
LEFT JOIN frequencies f
  ON f.event_type = e.event_type AND f.call_event_date = e.call_event_date AND f.tac_code = e.tac_code
"""


def clean_stage_records(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records repaired and stored: one date format, uniform keys, no
    repeats. Those without a usable date are stored apart, unchanged."""
    clean, set_aside = upkeep.clean_records(StoreInputs(spark, folder).stage)
    stored(set_aside, "records-set-aside")
    return stored(clean, "clean-records").select(
        "event_type", "id", "call_event_date", "filename", "tac_code", "imei_hash", "load_date"
    )


CLEAN_STAGE_RECORDS_SQL = STORE_CTES + """
, trimmed AS (
  SELECT * REPLACE (trim(call_event_date, ' ') AS call_event_date, nullif(trim(tac_code, ' '), '') AS tac_code,
                    lower(nullif(trim(imei_hash, ' '), '')) AS imei_hash)
  FROM stage
), dated AS (
  SELECT * REPLACE (strftime(CASE
      WHEN regexp_full_match(call_event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(call_event_date, '%Y-%m-%d')
      WHEN regexp_full_match(call_event_date, '[0-9]{8}') THEN try_strptime(call_event_date, '%Y%m%d')
      WHEN regexp_full_match(call_event_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN try_strptime(call_event_date, '%d.%m.%Y')
    END, '%Y-%m-%d') AS call_event_date)
  FROM trimmed
)
SELECT event_type, id, call_event_date, filename, tac_code, imei_hash, load_date
FROM (SELECT DISTINCT * FROM dated WHERE call_event_date IS NOT NULL)
"""


def history_update(spark: SparkSession, folder: str) -> DataFrame:
    """The store of earlier records with those of an incremental run added, so
    that the next run counts their devices; written by type and date."""
    s = StoreInputs(spark, folder)
    run = stored(enrich(s.stage, s.history, s.pairs, INCREMENTAL), "run-records")
    output = new_work_folder(spark, "history")
    upkeep.write_store(s.raw_history.unionByName(upkeep.records_to_add(run, s.raw_history)), output)
    return upkeep.read_store(spark, output, s.raw_history.schema).select(
        "id", "call_event_detail", "call_event_date", "tac_code", "imei_hash", "tac_frequency", "filename", "load_date"
    )


HISTORY_UPDATE_SQL = STORE_CTES + f"""
, run AS ({ENRICH_INCREMENTAL_SQL}),
added AS (SELECT event_type, {RECORD_LIST} FROM run EXCEPT SELECT event_type, {RECORD_LIST} FROM history)
SELECT id, call_event_detail, call_event_date, tac_code, imei_hash, tac_frequency, filename, load_date
FROM call_history
UNION ALL
SELECT a.id, a.event_type, a.call_event_date, a.tac_code, encode(a.imei_hash), f.tac_frequency, a.filename, a.load_date
FROM added a LEFT JOIN frequencies f
  ON f.event_type = a.event_type AND f.call_event_date = a.call_event_date AND f.tac_code = a.tac_code
"""


def history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The store of earlier records written anew: each record once, device hashes as
    text, device counts recomputed. The old store stays as it is."""
    repaired = upkeep.repaired_history(StoreInputs(spark, folder).history)
    output = new_work_folder(spark, "repaired-history")
    upkeep.write_store(repaired, output)
    return upkeep.read_store(spark, output, repaired.schema).select(
        "id", "call_event_detail", "call_event_date", "tac_code", "imei_hash", "tac_frequency", "filename", "load_date"
    )


HISTORY_REPAIR_SQL = STORE_CTES + f"""
, records AS (SELECT DISTINCT event_type, {RECORD_LIST} FROM history),
counts AS (
  SELECT event_type, call_event_date, tac_code, {distinct_sql("imei_hash")} AS tac_frequency
  FROM records WHERE tac_code IS NOT NULL GROUP BY ALL
)
SELECT r.id, r.event_type AS call_event_detail, r.call_event_date, r.tac_code, r.imei_hash, c.tac_frequency,
       r.filename, r.load_date
FROM records r LEFT JOIN counts c
  ON c.event_type = r.event_type AND c.call_event_date = r.call_event_date AND c.tac_code = r.tac_code
"""


def next_run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifests for the next run: every type and date with staged records that
    neither the store of earlier records nor the last run's output holds."""
    s = StoreInputs(spark, folder)
    output = spark.read.parquet(f"{folder.rstrip('/')}/enriched_output.parquet")
    pairs = stored(upkeep.new_dates(s.stage, [s.history, output]), "new-dates")
    prefix = new_work_folder(spark, "dates")
    upkeep.write_manifests(pairs, prefix)
    written = read_manifest_files(spark, prefix).select(EVENT_TYPE, F.col("line").alias("event_date"))
    return written.join(pairs, [EVENT_TYPE, "event_date"])


NEXT_RUN_MANIFEST_SQL = STORE_CTES + f"""
, new AS (
  SELECT event_type, {RECORD_LIST} FROM stage
  EXCEPT (SELECT event_type, {RECORD_LIST} FROM history UNION ALL SELECT event_type, {RECORD_LIST} FROM enriched_output)
)
SELECT event_type, call_event_date AS event_date, count(*) AS new_records FROM new
WHERE regexp_full_match(call_event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(call_event_date, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
"""


def fill_missing_models(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records whose missing model is the one that their device last reported;
    stored per type with all record columns, so that a run can read them."""
    s = StoreInputs(spark, folder)
    filled = models.fill_missing_models(s.stage, s.history)
    prefix = new_work_folder(spark, "filled-stage")
    for event_type in EVENT_TYPES:
        own = filled.where(F.col(EVENT_TYPE) == event_type)
        own.select(*RECORD_COLUMNS).write.parquet(stage_path(prefix, event_type))
    return filled.select(EVENT_TYPE, "id", "call_event_date", "tac_code", "imei_hash", "filled")


FILL_MISSING_MODELS_SQL = STORE_CTES + f"""
, reports AS (
  SELECT imei_hash, {UTC_SECONDS} AS moment, min(tac_code) AS model
  FROM (SELECT imei_hash, local_timestamp, utc_time_offset, tac_code FROM stage
        UNION ALL SELECT imei_hash, local_timestamp, utc_time_offset, tac_code FROM history)
  WHERE tac_code IS NOT NULL AND imei_hash IS NOT NULL GROUP BY ALL
)
SELECT s.event_type, s.id, s.call_event_date, coalesce(s.tac_code, r.model) AS tac_code, s.imei_hash,
       s.tac_code IS NULL AND r.model IS NOT NULL AS filled
FROM (SELECT *, {UTC_SECONDS} AS moment FROM stage) s
ASOF LEFT JOIN (FROM reports WHERE moment IS NOT NULL) r ON s.imei_hash = r.imei_hash AND s.moment >= r.moment
"""


def coarsened_release(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Staged records on listed dates to pass on without device or subscriber ids: of
    model, place, network and truncated number each keeps what ``k`` devices share.
    Records that share too little are stored apart."""
    s = StoreInputs(spark, folder)
    released, withheld = release.coarsened_records(s.scope, s.stage, k)
    stored(withheld, "withheld-records")
    return stored(released, "coarsened-release")


_LEVELS = [[release.QUASI_IDENTIFIERS.index(c) + 1 for c in chosen] for chosen in release.column_sets()]
_ROUNDS = ["".join(map(str, level)) for level in sorted(_LEVELS, key=lambda level: -len(level))] + [""]
_ROUND_SQL = """
, round{n} AS MATERIALIZED (
  SELECT * EXCLUDE (devices),
         count(DISTINCT coalesce(imei_hash, '-')) OVER (PARTITION BY {columns}) AS devices
  FROM {before} WHERE devices < 5
)"""
COARSENED_RELEASE_SQL = (
    STORE_CTES
    + """
, round0 AS (
  SELECT s.*, 0 AS devices FROM stage s JOIN listed l ON l.event_type = s.event_type AND l.event_date = s.call_event_date
)"""
    + "".join(
        _ROUND_SQL.format(
            n=n, before=f"round{n - 1}",
            columns=", ".join(["event_type", "call_event_date", *(release.QUASI_IDENTIFIERS[int(c) - 1] for c in shown)]),
        )
        for n, shown in enumerate(_ROUNDS, 1)
    )
    + "\nUNION ALL ".join(
        "\nSELECT event_type, call_event_date, "
        + ", ".join(c if str(i) in shown else f"NULL AS {c}" for i, c in enumerate(release.QUASI_IDENTIFIERS, 1))
        + f", {', '.join(release.MEASURES)}, '{shown}' AS shown, devices FROM round{n} WHERE devices >= 5"
        for n, shown in enumerate(_ROUNDS, 1)
    )
)
