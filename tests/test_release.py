"""Jobs that clean, release and keep records, against their expected SQL and
the laws they follow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tacfreq.jobs import batch, counts
from tacfreq.jobs.inputs import StoreInputs
from tacfreq.plans import models, upkeep
from tacfreq.plans.enrich import INCREMENTAL, enrich
from tacfreq.sources.files import read_manifest_files
from tacfreq.sources.tables import history_records
from tacfreq.storage import stored
from tests.conftest import assert_same_rows

CASES = {
    "legacy_enrich_batch": (batch.legacy_enrich_batch, batch.LEGACY_ENRICH_BATCH_SQL),
    "anonymised_release": (batch.anonymised_release, batch.ANONYMISED_RELEASE_SQL),
    "clean_stage_records": (batch.clean_stage_records, batch.CLEAN_STAGE_RECORDS_SQL),
    "history_update": (batch.history_update, batch.HISTORY_UPDATE_SQL),
    "history_repair": (batch.history_repair, batch.HISTORY_REPAIR_SQL),
    "next_run_manifest": (batch.next_run_manifest, batch.NEXT_RUN_MANIFEST_SQL),
    "fill_missing_models": (batch.fill_missing_models, batch.FILL_MISSING_MODELS_SQL),
    "coarsened_release": (batch.coarsened_release, batch.COARSENED_RELEASE_SQL),
    "identifying_columns": (counts.identifying_columns, counts.IDENTIFYING_COLUMNS_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_rows_match_sql(spark, request, store, name):
    folder = request.getfixturevalue(store)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), folder, sql)


def test_cleaning_twice_changes_nothing(spark, odd):
    once = stored(upkeep.clean_records(StoreInputs(spark, odd).stage)[0], "once")
    twice, set_aside = upkeep.clean_records(once)
    assert set_aside.isEmpty()
    assert twice.exceptAll(once).isEmpty() and once.exceptAll(twice).isEmpty()


def test_updating_twice_adds_nothing(spark, odd):
    s = StoreInputs(spark, odd)
    added = stored(upkeep.records_to_add(enrich(s.stage, s.history, s.pairs, INCREMENTAL), s.raw_history), "added")
    assert not added.isEmpty()
    store = stored(s.raw_history.unionByName(added), "store")
    again = enrich(s.stage, history_records(store), s.pairs, INCREMENTAL)
    assert upkeep.records_to_add(again, store).isEmpty()


def test_filling_twice_changes_nothing(spark, odd):
    inputs = StoreInputs(spark, odd)
    once = stored(models.fill_missing_models(inputs.stage, inputs.history), "filled")
    again = models.fill_missing_models(once.drop("filled"), inputs.history)
    assert once.where("filled").count() > 0 and again.where("filled").isEmpty()


def test_the_last_model_is_found_across_hours_and_ties(spark):
    reports = [("a", 10, "T2"), ("a", 10, "T1"), ("a", 4000, "T3"), ("b", 90_000, "T4")]
    asked = {("a", 9): None, ("a", 10): "T1", ("a", 3999): "T1", ("a", 4000): "T3", ("a", 900_000): "T3", ("b", 89_999): None}
    frames = (spark.createDataFrame(reports, "device string, at long, model string"), spark.createDataFrame(list(asked), "device string, at long"))
    found = {(r.device, r.at): r.model for r in models.last_models(*frames).collect()}
    assert {key: found.get(key) for key in asked} == asked


def test_every_released_combination_is_shared(spark, sf001):
    released = batch.coarsened_release(spark, sf001)
    assert released.where("devices < 5").isEmpty()
    assert {r.shown for r in released.select("shown").distinct().collect()} > {""}


def test_repairing_a_repaired_history_changes_nothing(spark, odd):
    once = stored(upkeep.repaired_history(StoreInputs(spark, odd).history), "repaired")
    twice = upkeep.repaired_history(history_records(once))
    assert twice.exceptAll(once).isEmpty() and once.exceptAll(twice).isEmpty()


def test_the_written_store_keeps_empty_keys(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, "t", ""), (2, "t", None), (3, "", "2024-01-01"), (4, "t", "2024-01-01")],
        "id long, call_event_detail string, call_event_date string",
    )
    upkeep.write_store(rows, f"{tmp_path}/store")
    assert sorted(map(str, upkeep.read_store(spark, f"{tmp_path}/store", rows.schema).collect())) == sorted(map(str, rows.collect()))


def test_an_earlier_manifest_leaves_no_date_behind(spark, tmp_path):
    dates = spark.createDataFrame([("gprsCall", "2024-01-01"), ("gprsCall", "2024-01-01")], "event_type string, event_date string")
    upkeep.write_manifests(dates.withColumn("event_type", F.lit("supplServiceEvent")), f"{tmp_path}/dates")
    upkeep.write_manifests(dates, f"{tmp_path}/dates")
    assert [(r.event_type, r.line) for r in read_manifest_files(spark, f"{tmp_path}/dates").collect()] == [("gprsCall", "2024-01-01")]
