"""What SIMs do abroad: trips, and use in two networks at once.

Both reports cut time into bins before they compare records of a SIM, so a SIM that
holds a large share of all records is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tacfreq.functions.times import DAY, utc_seconds, utc_time
from tacfreq.operators.frequency import merge_stage_history
from tacfreq.operators.sizing import materialize_for_join
from tacfreq.plans.quality import RECORD_KEY, distinct_records
from tacfreq.schema import SIM

HOURS_BETWEEN_TRIPS = 48

# Seconds of the bins in which the networks of a SIM are compared.
OVERLAP_BIN = 900


def _spans(records: DataFrame) -> DataFrame:
    """The records of a known SIM and time with ``start`` and ``stop`` in seconds."""
    start = utc_seconds(F.col("local_timestamp"), F.col("utc_time_offset"))
    lasted = F.greatest(F.coalesce("total_call_event_duration", F.lit(0)), F.lit(0))
    timed = records.withColumn("start", start).withColumn("stop", F.col("start") + lasted)
    return timed.where(F.col(SIM).isNotNull() & F.col("start").isNotNull())


def roaming_trips(stage: DataFrame, history: DataFrame, hours: int = HOURS_BETWEEN_TRIPS) -> DataFrame:
    """Per SIM its trips, which are over ``hours`` hours without a running record
    apart: ``trip_start``, ``trip_end``, ``records``, ``networks``, ``data_in`` and
    ``data_out``. A record delivered again counts once.

    Records of a SIM that begin within one bin (a day, or the pause if shorter) always
    belong to one trip, so they are summed up per network first; trips are then told
    apart on a row per SIM, bin and network.
    """
    pause = hours * 3600
    records = distinct_records(merge_stage_history(stage, history).select(*RECORD_KEY))
    volumes = {"data_in": "data_volume_incoming", "data_out": "data_volume_outgoing"}
    bins = _spans(records).groupBy(SIM, F.floor(F.col("start") / min(DAY, pause)).alias("bin"), "sender").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.count(F.lit(1)).alias("records"),
        *[F.sum(F.col(c).cast("decimal(20,0)")).alias(name) for name, c in volumes.items()],
    )
    in_order = Window.partitionBy(SIM).orderBy("bin")
    before = F.max("stop").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    first = F.min("start").over(Window.partitionBy(SIM, "bin"))
    begins = F.when(before.isNull() | (first - before > pause), F.col("bin"))
    trips = bins.withColumn("begins", begins).withColumn(
        "trip", F.max("begins").over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    )
    return trips.groupBy(SIM, "trip").agg(
        utc_time(F.min("start")).alias("trip_start"), utc_time(F.max("stop")).alias("trip_end"),
        F.sum("records").alias("records"), F.count_distinct("sender").alias("networks"),
        *[F.sum(name).cast("decimal(38,0)").alias(name) for name in volumes],
    ).drop("trip")


def _busy(spans: DataFrame) -> DataFrame:
    """Spans (``start``, ``stop``) of a SIM in a network, cut into bins and joined
    where they touch. A bin keeps a row per second at most, however many there are."""
    place = (SIM, "sender", "bin")
    bins = F.sequence(F.floor(F.col("start") / OVERLAP_BIN), F.floor((F.col("stop") - 1) / OVERLAP_BIN))
    cut = spans.withColumn("bin", F.explode(bins)).select(
        *place, F.greatest("start", F.col("bin") * OVERLAP_BIN).alias("start"),
        F.least("stop", (F.col("bin") + 1) * OVERLAP_BIN).alias("stop"),
    )
    longest = cut.groupBy(*place, "start").agg(F.max("stop").alias("stop"))
    in_order = Window.partitionBy(*place).orderBy("start")
    before = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("start") > before), F.col("start"))
    runs = longest.withColumn("begins", begins).withColumn("run", F.max("begins").over(in_order))
    return runs.groupBy(*place, "run").agg(F.max("stop").alias("stop")).withColumnRenamed("run", "start")


def sims_in_two_networks(stage: DataFrame, history: DataFrame) -> DataFrame:
    """SIMs in use in two networks at one time: ``network_a`` before ``network_b``,
    ``first_overlap`` and ``overlap_seconds``, each moment counted once. Records that
    only touch don't overlap, and repeated ones change nothing.

    Most SIMs use one network and leave before anything is compared.
    """
    columns = (SIM, "sender", "local_timestamp", "utc_time_offset", "total_call_event_duration")
    spans = _spans(stage.select(*columns).unionByName(history.select(*columns)))
    spans = spans.where(F.col("sender").isNotNull() & (F.col("stop") > F.col("start"))).select(SIM, "sender", "start", "stop")
    several = spans.groupBy(SIM).agg(F.min("sender").alias("a"), F.max("sender").alias("b")).where("a < b").select(SIM)
    busy = _busy(spans.join(materialize_for_join(several), SIM, "left_semi"))

    a = busy.select(SIM, "bin", F.col("sender").alias("network_a"), F.col("start").alias("start_a"), F.col("stop").alias("stop_a"))
    b = busy.select(SIM, "bin", F.col("sender").alias("network_b"), F.col("start").alias("start_b"), F.col("stop").alias("stop_b"))
    both = a.join(b, [SIM, "bin"]).where("network_a < network_b and start_a < stop_b and start_b < stop_a")
    start, stop = F.greatest("start_a", "start_b"), F.least("stop_a", "stop_b")
    return both.groupBy(SIM, "network_a", "network_b").agg(
        utc_time(F.min(start)).alias("first_overlap"), F.sum(stop - start).alias("overlap_seconds")
    )
