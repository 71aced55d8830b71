"""Job: devices and SIMs linked by use across all staged and earlier records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacfreq.jobs.inputs import StoreInputs
from tacfreq.plans import linkage


def device_sim_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each device with the component of devices and SIMs it is linked to."""
    s = StoreInputs(spark, folder)
    return linkage.device_sim_components([s.stage, s.history])
