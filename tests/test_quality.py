"""Quality and manifest jobs against their expected SQL, plus the schema check."""

from __future__ import annotations

import pytest

from tacfreq.jobs import quality
from tests.conftest import assert_same_rows

CASES = [
    ("manifest_scan", quality.manifest_scan, quality.MANIFEST_SCAN_SQL),
    ("manifest_flatten", quality.manifest_flatten, quality.MANIFEST_FLATTEN_SQL),
    ("listed_dates", quality.listed_dates, quality.LISTED_DATES_SQL),
    ("active_types", quality.active_types, quality.ACTIVE_TYPES_SQL),
    ("manifest_reader_diff", quality.manifest_reader_diff, quality.MANIFEST_READER_DIFF_SQL),
    ("manifest_issues", quality.manifest_issues, quality.MANIFEST_ISSUES_SQL),
    ("duplicate_stage_rows", quality.duplicate_stage_rows, quality.DUPLICATE_STAGE_ROWS_SQL),
    ("stage_history_copies", quality.stage_history_copies, quality.STAGE_HISTORY_COPIES_SQL),
    ("late_stage_dates", quality.late_stage_dates, quality.LATE_STAGE_DATES_SQL),
    ("null_key_profile", quality.null_key_profile, quality.NULL_KEY_PROFILE_SQL),
    ("unlisted_stage_dates", quality.unlisted_stage_dates, quality.UNLISTED_STAGE_DATES_SQL),
    ("listed_partitions_plan", quality.listed_partitions_plan, quality.LISTED_PARTITIONS_PLAN_SQL),
    ("history_partition_inventory", quality.history_partition_inventory,
     quality.HISTORY_PARTITION_INVENTORY_SQL),
    ("stale_frequency_audit", quality.stale_frequency_audit, quality.STALE_FREQUENCY_AUDIT_SQL),
    ("load_delay_profile", quality.load_delay_profile, quality.LOAD_DELAY_PROFILE_SQL),
    ("stale_output_partitions", quality.stale_output_partitions, quality.STALE_OUTPUT_PARTITIONS_SQL),
    ("network_usage_charges", quality.network_usage_charges, quality.NETWORK_USAGE_CHARGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_record_schema_check(spark, sf001):
    rows = {(r.table_name, r.column_name): (r.status, r.data_type)
            for r in quality.record_schema_check(spark, sf001).collect()}
    assert rows[("stage_gprs_call", "charge")] == ("present", "decimal(18,6)")
    assert rows[("stage_gprs_call", "load_date")] == ("present", "date")
    assert rows[("call_history", "imei_hash")] == ("present", "binary")
    assert rows[("call_history", "call_event_detail")] == ("extra", "string")
    assert rows[("call_history", "tac_frequency")] == ("extra", "bigint")
    assert sum(1 for (t, _), (s, _) in rows.items() if t == "stage_mo_call" and s == "present") == 69
    assert not any(s == "missing" for s, _ in rows.values())
