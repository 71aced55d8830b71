"""Hot keys are split, large manifests still limit scans, sketches stay small."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tacfreq.operators import scope, sizing
from tacfreq.operators.frequency import attach_frequency, tac_frequency
from tacfreq.plans.approx import approx_frequencies, frequency_quantiles

KEYS = "event_type string, call_event_date string, tac_code string, imei_hash string"


@pytest.fixture
def small_partitions(spark):
    wanted = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_hot_model_is_split_when_the_counts_are_not_broadcast(spark, small_partitions, monkeypatch, tmp_path):
    monkeypatch.setattr(sizing, "BROADCAST_ROW_LIMIT", 0)
    model = F.when(F.col("id") % 10 < 7, "hot").otherwise(F.col("id").cast("string"))
    spark.range(0, 60_000, 1, 8).select(
        F.lit("gprsCall").alias("event_type"), F.lit("2024-01-01").alias("call_event_date"),
        model.alias("tac_code"), F.sha2(F.col("id").cast("string"), 256).alias("imei_hash"),
    ).write.parquet(str(tmp_path / "records"))
    records = spark.read.parquet(str(tmp_path / "records"))
    joined = attach_frequency(records, tac_frequency(records))
    assert joined.where("tac_code = 'hot' and tac_frequency = 42000").count() == 42_000
    joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_large_manifest_still_limits_the_dates_scanned(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scope, "LITERAL_FILTER_LIMIT", 1)
    spark.createDataFrame([("gprsCall", "2024-01-01", "T1", "a")], KEYS).write.parquet(str(tmp_path / "records"))
    pairs = spark.createDataFrame([("gprsCall", f"2024-01-0{n}") for n in (1, 2, 3)], "event_type string, event_date string")
    restricted = scope.ListedScope(pairs).restrict(spark.read.parquet(str(tmp_path / "records")))
    plan = restricted._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(call_event_date,2024-01-01)" in plan and restricted.count() == 1


def test_estimate_of_a_very_common_model(spark):
    rows = spark.range(0, 150_000, 1, 4).select(
        F.lit("gprsCall").alias("event_type"), F.lit("2024-01-01").alias("call_event_date"),
        F.lit("T1").alias("tac_code"), F.col("id").cast("string").alias("imei_hash"),
    )
    pairs = spark.createDataFrame([("gprsCall", "2024-01-01")], "event_type string, event_date string")
    found = approx_frequencies(scope.ListedScope(pairs), rows, rows.limit(0)).collect()
    assert abs(found[0]["tac_frequency"] - 150_000) < 7_500


def test_type_without_models_has_a_quantile_row(spark):
    rows = spark.createDataFrame([("gprsCall", "2024-01-01", None, 3)], "event_type string, call_event_date string, tac_code string, tac_frequency bigint")
    assert [tuple(r) for r in frequency_quantiles(rows).collect()] == [("gprsCall", None, None, None)]


@pytest.mark.parametrize("job", ["stage_history_copies", "manifest_issues", "late_stage_dates", "tac_frequency_rolling_7d"])
def test_reports_read_only_the_dates_of_history_they_need(spark, sf0001, job):
    from tacfreq.jobs import counts, quality

    frame = getattr(quality, job, None) or getattr(counts, job)
    plan = frame(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    scans = plan.split("call_history") if "call_history" in plan else [plan]
    assert "call_event_date" in scans[0] and (" IN (" in plan or " INSET " in plan)
