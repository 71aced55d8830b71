"""Single-operator jobs against their expected SQL."""

from __future__ import annotations

import pytest

from tacfreq.jobs import operators as jobs
from tests.conftest import assert_same_rows

NAMES = [
    "stage_scan", "history_scan", "optional_scan", "tolerant_scan", "tag_event_type",
    "record_projection", "rename_columns", "drop_join_keys", "filter_event_type",
    "filter_event_date", "filter_known_tac", "restrict_to_manifest", "attach_frequency",
    "attach_frequency_one_day", "merge_stage_history", "manifest_union",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, sf001, name):
    job = getattr(jobs, name)
    sql = getattr(jobs, name.upper() + "_SQL")
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql_on_odd_rows(spark, odd, name):
    job = getattr(jobs, name)
    sql = getattr(jobs, name.upper() + "_SQL")
    assert_same_rows(job(spark, odd), odd, sql)
