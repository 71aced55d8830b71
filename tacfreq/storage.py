"""Working folders on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Jobs that must cut lineage or keep intermediate tables write there, never
    to a machine-local folder, so a lost executor cannot take data with it.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return base.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared folder and read back: computed once,
    safe from lost executors, and a plain scan for what follows."""
    path = new_work_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
