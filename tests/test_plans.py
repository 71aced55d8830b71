"""Plan shape and properties of the enrichment.

Plans: counting reads only key columns of the store, the file-layout reader
prunes partitions, the wide records are not shuffled for scoping or
attaching, and no Python runs in any plan. Properties: the enrichment keeps
every scoped record once, and gives a NULL frequency exactly when the model
is missing.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tacfreq.functions.dates import iso_date
from tacfreq.jobs import counts, quality
from tacfreq.jobs.inputs import StoreInputs
from tacfreq.plans.enrich import enrich
from tacfreq.sources.files import read_history_files
from tacfreq.sources.tables import text_keys


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_counting_reads_only_key_columns_of_the_store(spark, sf001):
    plan = _plan(counts.tac_frequency(spark, sf001))
    history_scans = [line for line in plan.splitlines() if "call_history.parquet" in line]
    assert history_scans
    for line in history_scans:
        schema = line.split("ReadSchema: ")[1]
        assert "json_object" not in schema and "charge" not in schema


def test_incremental_enrichment_does_not_shuffle_records(spark, sf001):
    plan = _plan(counts.enrich_incremental(spark, sf001))
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [counts.enrich_restate, counts.tac_frequency_rolling_7d,
                                 quality.manifest_issues, quality.duplicate_stage_rows])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_history_files_are_pruned_to_listed_partitions(spark, tmp_path):
    root = str(tmp_path / "history")
    rows = [(1, "gprsCall", "2024-01-01", "T1", "a"), (2, "gprsCall", "2024-01-02", "T1", "b")]
    frame = spark.createDataFrame(
        rows, "id bigint, call_event_detail string, call_event_date string, tac_code string, imei_hash string"
    )
    frame.write.partitionBy("call_event_detail", "call_event_date").parquet(root)
    pairs = spark.createDataFrame([("gprsCall", "2024-01-01")], "event_type string, event_date string")
    history = read_history_files(spark, root, pairs)
    scan = [line for line in _plan(history).splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "PartitionFilters: []" not in scan
    assert [r.id for r in history.collect()] == [1]
    assert history.schema["call_event_date"].dataType.simpleString() == "string"


def test_enrichment_keeps_each_scoped_record_once(spark, sf001):
    s = StoreInputs(spark, sf001)
    scoped = s.scope.restrict(s.stage).count()
    enriched = counts.enrich_incremental(spark, sf001)
    assert enriched.count() == scoped
    assert enriched.where(F.col("tac_code").isNull() != F.col("tac_frequency").isNull()).isEmpty()


def test_date_typed_call_date_gives_same_result(spark, sf001):
    s = StoreInputs(spark, sf001)
    as_text = enrich(s.stage, s.history, s.pairs)
    typed_stage = s.stage.withColumn("call_event_date", iso_date(F.col("call_event_date")))
    as_date = enrich(text_keys(typed_stage), s.history, s.pairs)
    text_rows = {(r.id, r.call_event_date, r.tac_frequency) for r in as_text.collect()}
    date_rows = {(r.id, r.call_event_date, r.tac_frequency) for r in as_date.collect()}
    iso = {row for row in text_rows if len(row[1]) == 10 and row[1][4] == "-"}
    assert date_rows == iso


def test_large_frequency_table_falls_back_to_shuffle_join(spark, sf001, monkeypatch):
    from tacfreq.operators import sizing

    expected = sorted(tuple(r) for r in counts.enrich_incremental(spark, sf001).collect())
    monkeypatch.setattr(sizing, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = counts.enrich_incremental(spark, sf001)
        joins = [line for line in _plan(shuffled).splitlines() if "LeftOuter" in line]
        assert joins and all("SortMergeJoin" in line for line in joins)
        assert sorted(tuple(r) for r in shuffled.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_copies_with_many_staged_ids(spark, sf001, monkeypatch):
    from tacfreq.operators import sizing
    from tests.conftest import assert_same_rows

    monkeypatch.setattr(sizing, "BROADCAST_ROW_LIMIT", 0)
    assert_same_rows(quality.stage_history_copies(spark, sf001), sf001, quality.STAGE_HISTORY_COPIES_SQL)


def test_large_manifest_is_joined(spark, sf001, monkeypatch):
    from tacfreq.operators import scope
    from tests.conftest import assert_same_rows

    monkeypatch.setattr(scope, "LITERAL_FILTER_LIMIT", 0)
    frame = counts.tac_frequency(spark, sf001)
    assert "LeftSemi" in _plan(frame)
    assert_same_rows(frame, sf001, counts.TAC_FREQUENCY_SQL)


def test_small_manifest_is_a_filter(spark, sf001):
    plan = _plan(counts.tac_frequency(spark, sf001))
    assert "LeftSemi" not in plan
    assert "INSET" in plan.upper() or "IN ([" in plan


def test_frames_kept_in_a_block_are_released(spark):
    from tacfreq.operators.sizing import keep, released_after

    outside = keep(spark.range(3))
    with released_after():
        inside = keep(spark.range(5))
        assert inside.count() == 5 and inside.is_cached
    assert not inside.is_cached
    assert outside.is_cached
    outside.unpersist()
