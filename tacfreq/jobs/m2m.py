"""Job: machine-to-machine classification of every device in the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacfreq.jobs.inputs import StoreInputs
from tacfreq.plans import m2m
from tacfreq.storage import stored


def m2m_device_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on devices whose records carry an m2m flag over all staged and
    earlier records, and score every device; devices without a flag get a
    predicted one."""
    s = StoreInputs(spark, folder)
    records = s.stage.unionByName(s.history.drop("stored_tac_frequency"), allowMissingColumns=True)
    features = stored(m2m.device_features(records), "device-features")
    return m2m.score(m2m.train(features), features)
