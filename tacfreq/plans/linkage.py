"""Devices and SIMs linked by use, directly or through chains.

A device that shows up with several SIMs, each of which shows up with other
devices, links those devices across subscribers. The graph has a node per
device and per SIM and an edge per record that holds both; each device is
reported with its component, named by the component's least device hash, and
the component's numbers of devices and SIMs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacfreq.operators.components import connected_components
from tacfreq.operators.sizing import materialize_for_join
from tacfreq.schema import DEVICE, SIM

# Node labels: devices sort before SIMs, so every component's least node is
# its least device (every component has one, since edges join the two kinds).
DEVICE_MARK, SIM_MARK = "0", "1"


def _strip(label: str):
    return F.col(label).substr(F.lit(2), F.length(F.col(label)))


def device_sim_components(frames: list[DataFrame]) -> DataFrame:
    """Per device with a SIM: ``imei_hash``, ``component_id``, ``devices``, ``sims``."""
    pairs = [f.select(DEVICE, SIM) for f in frames]
    used = pairs[0]
    for more in pairs[1:]:
        used = used.unionByName(more)
    used = used.where(F.col(DEVICE).isNotNull() & F.col(SIM).isNotNull()).distinct()
    edges = used.select(
        F.concat(F.lit(DEVICE_MARK), F.col(DEVICE)).alias("src"),
        F.concat(F.lit(SIM_MARK), F.col(SIM)).alias("dst"),
    )
    nodes = connected_components(edges).withColumn(
        "is_device", F.col("node").startswith(DEVICE_MARK)
    )
    sizes = nodes.groupBy("component").agg(
        F.sum(F.col("is_device").cast("bigint")).alias("devices"),
        F.sum((~F.col("is_device")).cast("bigint")).alias("sims"),
    )
    devices = nodes.where(F.col("is_device")).join(materialize_for_join(sizes), on="component")
    return devices.select(
        _strip("node").alias(DEVICE),
        _strip("component").alias("component_id"),
        "devices",
        "sims",
    )
