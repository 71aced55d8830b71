"""Trips and overlapping use of SIMs, against their expected SQL and by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tacfreq.functions.times import utc_seconds, utc_time
from tacfreq.jobs import roaming as jobs
from tacfreq.plans import roaming
from tacfreq.schema import EVENT_TYPE, RECORD_COLUMNS
from tests.conftest import assert_same_rows

CASES = {
    "roaming_trips": (jobs.roaming_trips, jobs.ROAMING_TRIPS_SQL),
    "sims_in_two_networks": (jobs.sims_in_two_networks, jobs.SIMS_IN_TWO_NETWORKS_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_rows_match_sql(spark, request, store, name):
    folder = request.getfixturevalue(store)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), folder, sql)


def test_moments_are_read_strictly(spark):
    texts = {
        ("20260301003000", "+0100"): datetime(2026, 2, 28, 23, 30), ("20260301003000", "-0530"): datetime(2026, 3, 1, 6, 0),
        ("20260230120000", "+0000"): None, ("20260301240000", "+0000"): None, ("20260301003000", "0100"): None,
        ("2026030100300", "+0100"): None, ("20260301003000", "+0160"): None, (None, "+0100"): None, ("20260301003000", None): None,
    }
    rows = spark.createDataFrame(list(texts), "a string, b string")
    at = utc_time(utc_seconds(F.col("a"), F.col("b")))
    assert {(r.a, r.b): r.at for r in rows.select("a", "b", at.alias("at")).collect()} == texts


@pytest.fixture
def records(spark, odd):
    """Make records from (id, SIM, network, local time, seconds)."""
    like = spark.read.parquet(f"{odd}/stage_gprs_call.parquet").schema

    def make(rows):
        columns = ["id", "imsi_hash", "sender", "local_timestamp", "total_call_event_duration"]
        frame = spark.createDataFrame(rows, "id long, imsi_hash string, sender string, local_timestamp string, total_call_event_duration long")
        rest = [F.lit("+0000" if f.name == "utc_time_offset" else None).cast(f.dataType).alias(f.name) for f in like if f.name not in columns]
        return frame.select(F.lit("gprsCall").alias(EVENT_TYPE), "*", *rest).select(EVENT_TYPE, *RECORD_COLUMNS)

    return make


def test_a_pause_of_just_48_hours_does_not_end_a_trip(records):
    rows = [
        (1, "sim", "A", "20260201000000", 3600), (1, "sim", "A", "20260201000000", 3600), (2, "sim", "B", "20260203010000", -5),
        (3, "sim", "B", "20260205010001", None), (4, None, "B", "20260205010001", 1),
    ]
    trips = roaming.roaming_trips(records(rows[:2]), records(rows[2:])).orderBy("trip_start").collect()
    assert [(t.records, t.networks, t.trip_end) for t in trips] == [
        (2, 2, datetime(2026, 2, 3, 1)), (1, 1, datetime(2026, 2, 5, 1, 0, 1)),
    ]
    assert trips[0].data_in is None


def test_overlaps_across_bins_count_each_moment_once(records):
    rows = [
        (1, "sim", "B", "20260201000000", 7200), (2, "sim", "B", "20260201003000", 600), (3, "sim", "A", "20260201014000", 3600),
        (4, "sim", "C", "20260201024000", 60), (5, "one", "A", "20260201000000", 60), (6, "one", "A", "20260201000000", 90),
    ]
    found = roaming.sims_in_two_networks(records(rows), records(rows[:1])).collect()
    assert [tuple(r) for r in found] == [("sim", "A", "B", datetime(2026, 2, 1, 1, 40), 1200)]
