"""Models that records lack, taken from what their device last reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tacfreq.functions.times import utc_seconds
from tacfreq.operators.sizing import materialize_for_join
from tacfreq.schema import DEVICE, TAC
from tacfreq.storage import stored

HOUR = 3600


def last_models(reports: DataFrame, asked: DataFrame) -> DataFrame:
    """For each ``device`` and moment ``at`` of ``asked`` the ``model`` that the
    latest of ``reports`` (``device``, ``at``, ``model``) at or before it names.

    At most one row per device and second is left after combining, so the search
    within an hour never sees more than 3600 moments, and the search over earlier
    hours one row per hour: a device with a third of all records stays spread.
    """
    points = reports.unionByName(asked.select("device", "at", F.lit(None).cast("string").alias("model")))
    moments = stored(points.groupBy("device", "at").agg(F.min("model").alias("model")), "model-reports")
    moments = moments.withColumn("hour", F.floor(F.col("at") / HOUR))

    upto_now = Window.partitionBy("device", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    within = moments.withColumn("model", F.last("model", ignorenulls=True).over(upto_now))
    earlier_hours = Window.partitionBy("device").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("device", "hour").agg(F.max(F.when(F.col("model").isNotNull(), F.struct("at", "model"))).alias("last"))
    carried = hours.select("device", "hour", F.last("last.model", ignorenulls=True).over(earlier_hours).alias("carried"))
    found = within.join(carried, ["device", "hour"])
    return found.select("device", "at", F.coalesce("model", "carried").alias("model")).where(F.col("model").isNotNull())


def fill_missing_models(stage: DataFrame, history: DataFrame) -> DataFrame:
    """The staged records with ``filled``: true where the model was missing and now
    is the one that the same device last reported, in any staged or earlier record
    of any type, at or before the record's own time. Of several models at that time
    the least counts. A model that is present never changes.

    Only devices that lack a model somewhere are searched, and only records that
    lack one are joined.
    """
    at = utc_seconds(F.col("local_timestamp"), F.col("utc_time_offset")).alias("at")
    lacking = F.col(TAC).isNull()
    seen = [rows.select(F.col(DEVICE).alias("device"), at, F.col(TAC).alias("model")) for rows in (stage, history)]
    timed = seen[0].unionByName(seen[1]).where("device is not null and at is not null")
    asked = seen[0].where("device is not null and at is not null and model is null").select("device", "at").distinct()
    devices = materialize_for_join(asked.select("device").distinct())
    reports = timed.where("model is not null").join(devices, "device", "left_semi")

    known = materialize_for_join(last_models(reports, asked))
    open_records = stage.where(lacking).withColumns({"at": at, "device": F.col(DEVICE)}).join(known, ["device", "at"], "left")
    values = [F.col("model").alias(c) if c == TAC else F.col(c) for c in stage.columns]
    filled = open_records.select(*values, F.col("model").isNotNull().alias("filled"))
    return stage.where(~lacking).withColumn("filled", F.lit(False)).unionByName(filled)
