"""The frequency jobs against their expected SQL on two stores: the regular
one and one with extra NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tacfreq.jobs import counts
from tests.conftest import assert_same_rows

CASES = [
    ("tac_frequency", counts.tac_frequency, counts.TAC_FREQUENCY_SQL),
    ("distinct_devices", counts.distinct_devices, counts.DISTINCT_DEVICES_SQL),
    ("group_count", counts.group_count, counts.GROUP_COUNT_SQL),
    ("enrich_first_run", counts.enrich_first_run, counts.ENRICH_FIRST_RUN_SQL),
    ("enrich_incremental", counts.enrich_incremental, counts.ENRICH_INCREMENTAL_SQL),
    ("enrich_restate", counts.enrich_restate, counts.ENRICH_RESTATE_SQL),
    ("low_frequency_records", counts.low_frequency_records, counts.LOW_FREQUENCY_RECORDS_SQL),
    ("tac_frequency_histogram", counts.tac_frequency_histogram, counts.TAC_FREQUENCY_HISTOGRAM_SQL),
    ("top_tacs_per_day", counts.top_tacs_per_day, counts.TOP_TACS_PER_DAY_SQL),
    ("devices_with_multiple_tacs", counts.devices_with_multiple_tacs, counts.DEVICES_WITH_MULTIPLE_TACS_SQL),
    ("new_tacs_in_stage", counts.new_tacs_in_stage, counts.NEW_TACS_IN_STAGE_SQL),
    ("tac_lifetime", counts.tac_lifetime, counts.TAC_LIFETIME_SQL),
    ("tac_frequency_rolling_7d", counts.tac_frequency_rolling_7d, counts.TAC_FREQUENCY_ROLLING_7D_SQL),
    ("distinct_subscribers_per_tac", counts.distinct_subscribers_per_tac, counts.DISTINCT_SUBSCRIBERS_PER_TAC_SQL),
    ("tac_device_share", counts.tac_device_share, counts.TAC_DEVICE_SHARE_SQL),
    ("tac_frequency_backfill", counts.tac_frequency_backfill, counts.TAC_FREQUENCY_BACKFILL_SQL),
    ("tac_frequency_changes", counts.tac_frequency_changes, counts.TAC_FREQUENCY_CHANGES_SQL),
    ("daily_scope_summary", counts.daily_scope_summary, counts.DAILY_SCOPE_SUMMARY_SQL),
    ("tac_frequency_risk_profile", counts.tac_frequency_risk_profile, counts.TAC_FREQUENCY_RISK_PROFILE_SQL),
    ("history_partition_scan", counts.history_partition_scan, counts.HISTORY_PARTITION_SCAN_SQL),
    ("binary_string_scan", counts.binary_string_scan, counts.BINARY_STRING_SCAN_SQL),
    ("key_projection", counts.key_projection, counts.KEY_PROJECTION_SQL),
    ("device_union", counts.device_union, counts.DEVICE_UNION_SQL),
    ("tac_frequency_first_run_vs_incremental", counts.tac_frequency_first_run_vs_incremental,
     counts.TAC_FREQUENCY_FIRST_RUN_VS_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
