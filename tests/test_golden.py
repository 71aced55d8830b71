"""Hand-worked rows for the NULL, scope and history rules of the enrichment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tacfreq.operators.manifest import listed_pairs
from tacfreq.plans.enrich import enrich

G, MO, MT, SS = "gprsCall", "mobileOriginatedCall", "mobileTerminatedCall", "supplServiceEvent"
D1, D2, D3, D4 = "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"

MANIFEST = [(1, G, D1), (2, G, D1), (3, G, D2), (4, G, D4), (5, MO, D1), (6, MT, D1)]

# id, event_type, call_event_date, imei_hash, tac_code, first run, incremental, restate
STAGE = [
    (1, G, D1, "a", "T1", 3, 4, 4),
    (2, G, D1, "a", "T1", 3, 4, 4),
    (3, G, D1, "b", "T1", 3, 4, 4),
    (4, G, D1, None, "T1", 3, 4, 4),
    (5, G, D1, None, "T1", 3, 4, 4),
    (6, G, D1, "c", None, None, None, None),
    (7, G, D1, "a", "T2", 1, 1, 1),
    (8, G, D2, "a", "T1", 1, 1, 1),
    (9, G, D3, "a", "T1", "-", "-", "-"),
    (10, MO, D1, "a", "T1", 1, 1, 1),
    (11, MO, D2, "a", "T1", "-", "-", "-"),
    (12, SS, D1, "a", "T1", "-", "-", "-"),
    (13, G, None, "a", "T1", "-", "-", "-"),
]
HISTORY = [
    (101, G, D1, "a", "T1", "-", "-", 4),
    (102, G, D1, "d", "T1", "-", "-", 4),
    (103, G, D1, "e", None, "-", "-", None),
    (104, G, D1, "f", "T3", "-", "-", 1),
    (105, G, D4, "a", "T1", "-", "-", 1),
    (106, MT, D1, "a", "T1", "-", "-", "-"),
]
SCHEMA = "id bigint, event_type string, call_event_date string, imei_hash string, tac_code string"


@pytest.fixture(scope="module")
def inputs(spark):
    stage = spark.createDataFrame([r[:5] for r in STAGE], SCHEMA)
    history = spark.createDataFrame([r[:5] for r in HISTORY], SCHEMA)
    lines = spark.createDataFrame(MANIFEST, "line_id bigint, event_type string, line string")
    return stage, history, listed_pairs(lines)


@pytest.mark.parametrize("mode,column", [("first_run", 5), ("incremental", 6), ("restate", 7)])
def test_golden_frequencies(spark, inputs, mode, column):
    stage, history, pairs = inputs
    rows = STAGE + (HISTORY if mode == "restate" else [])
    expected = {r[0]: r[column] for r in rows if r[column] != "-"}
    out = enrich(stage, None if mode == "first_run" else history, pairs, mode)
    got = {r.id: r.tac_frequency for r in out.collect()}
    assert got == expected
    assert out.where(F.col("id") == 6).first().call_event_date == D1


def test_repeating_rows_changes_no_frequency(spark, inputs):
    stage, history, pairs = inputs
    once = {r.id: r.tac_frequency for r in enrich(stage, history, pairs).collect()}
    twice = enrich(stage.unionByName(stage), history.unionByName(history), pairs).collect()
    assert len(twice) == 2 * len(once)
    assert all(once[r.id] == r.tac_frequency for r in twice)


def test_incremental_not_below_first_run(spark, inputs):
    stage, history, pairs = inputs
    first = {r.id: r.tac_frequency for r in enrich(stage, None, pairs, "first_run").collect()}
    later = {r.id: r.tac_frequency for r in enrich(stage, history, pairs).collect()}
    assert first.keys() == later.keys()
    for key, value in first.items():
        assert (value is None) == (later[key] is None)
        assert value is None or later[key] >= value


def test_restate_agrees_with_incremental_on_staged_rows(spark, inputs):
    stage, history, pairs = inputs
    later = {r.id: r.tac_frequency for r in enrich(stage, history, pairs).collect()}
    restated = {r.id: r.tac_frequency for r in enrich(stage, history, pairs, "restate").collect()}
    assert all(restated[k] == v for k, v in later.items())


def test_missing_key_column_is_refused(spark, inputs):
    stage, history, pairs = inputs
    with pytest.raises(ValueError):
        enrich(stage.drop("imei_hash"), history, pairs)
    with pytest.raises(ValueError):
        enrich(stage, history.drop("tac_code"), pairs)


def test_stale_frequency_on_staged_records_is_replaced(spark, inputs):
    stage, history, pairs = inputs
    stale = stage.withColumn("tac_frequency", F.lit(999).cast("bigint"))
    fresh = {r.id: r.tac_frequency for r in enrich(stage, history, pairs).collect()}
    out = enrich(stale, history, pairs)
    assert out.columns.count("tac_frequency") == 1
    assert {r.id: r.tac_frequency for r in out.collect()} == fresh
