"""Approximate frequency jobs for volumes where exact counting costs too much.

Their results have no single right value, so the tests hold them to error
bounds against the exact jobs instead of to expected SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacfreq.jobs.inputs import StoreInputs
from tacfreq.plans import approx, reports


def tac_frequency_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per listed type, date and model."""
    s = StoreInputs(spark, folder)
    return approx.approx_frequencies(s.scope, s.stage, s.history)


def heavy_tacs_approx(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Models holding at least ``min_share`` of the records of a listed type and date."""
    s = StoreInputs(spark, folder)
    return approx.heavy_models(s.scope, s.stage, s.history, min_share)


def tac_frequency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-model device
    counts per event type over listed dates."""
    s = StoreInputs(spark, folder)
    return approx.frequency_quantiles(reports.listed_frequencies(s.scope, s.stage, s.history))
