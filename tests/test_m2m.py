"""The classifier beats the majority class on held-out devices."""

from __future__ import annotations

from pyspark.sql import functions as F

from tacfreq.jobs.inputs import StoreInputs
from tacfreq.jobs.m2m import m2m_device_classifier
from tacfreq.plans import m2m


def test_held_out_accuracy(spark, sf001):
    s = StoreInputs(spark, sf001)
    records = s.stage.unionByName(s.history.drop("stored_tac_frequency"), allowMissingColumns=True)
    features = m2m.device_features(records).where(F.col("label").isNotNull()).persist()
    held_out = F.abs(F.xxhash64("imei_hash")) % 5 == 0
    model = m2m.train(features.where(~held_out))
    test = m2m.score(model, features.where(held_out)).collect()
    accuracy = sum(r.predicted_m2m == r.m2m_flag for r in test) / len(test)
    majority = max(sum(r.m2m_flag for r in test), sum(not r.m2m_flag for r in test)) / len(test)
    assert len(test) > 50
    assert accuracy >= majority + 0.03 and accuracy >= 0.85


def test_every_device_scored_once(spark, sf0001):
    out = m2m_device_classifier(spark, sf0001)
    rows = out.collect()
    assert len(rows) == len({r.imei_hash for r in rows})
    assert all(0.0 <= r.m2m_probability <= 1.0 for r in rows)
    assert all(r.labeled == (r.m2m_flag is not None) for r in rows)
