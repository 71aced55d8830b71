"""Approximate answers for volumes where exact distinct counting costs too much.

Exact device counts shuffle every distinct (key, device) pair. The estimates
here keep a sketch per key instead (HyperLogLog for distinct counts, a
Greenwald-Khanna summary for quantiles), which Spark merges across tasks, so the
shuffle carries one sketch per key and task. A distinct-count sketch starts as a
short list of devices and has its full size only where there are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacfreq.operators.scope import ListedScope, known_tac
from tacfreq.plans.enrich import counted_rows
from tacfreq.schema import DEVICE, EVENT_TYPE, FREQUENCY, FREQUENCY_KEY, SCOPE, TAC

# Two to this power is the most entries a distinct-count sketch grows to. The
# standard error is then below 1%, so an error of 5% is over five of them away.
SKETCH_LOG_SIZE = 14

# Rank accuracy of the quantile summary: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_frequencies(scope: ListedScope, stage: DataFrame, history: DataFrame) -> DataFrame:
    """Estimated distinct devices per key with a model, NULL devices as one."""
    rows = known_tac(counted_rows(scope, stage, history))
    device = F.col(DEVICE)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(device, SKETCH_LOG_SIZE)) + F.max(F.when(device.isNull(), 1).otherwise(0))
    return rows.groupBy(*FREQUENCY_KEY).agg(estimate.cast("bigint").alias(FREQUENCY))


def heavy_models(
    scope: ListedScope, stage: DataFrame, history: DataFrame, min_share: float = 0.05
) -> DataFrame:
    """Models holding at least ``min_share`` of the records of a listed scope.

    Counting records per model and scope is already a small aggregation: every
    task combines its rows before the shuffle, so the counts are exact at the
    cost of one sketch-sized exchange. ``est_rows`` is that count.
    """
    rows = counted_rows(scope, stage, history, columns=(*SCOPE, TAC))
    per_model = rows.groupBy(*FREQUENCY_KEY).agg(F.count(F.lit(1)).alias("est_rows"))
    per_scope = per_model.groupBy(*SCOPE).agg(F.sum("est_rows").alias("scope_rows"))
    joined = known_tac(per_model).join(per_scope, on=list(SCOPE), how="inner")
    return joined.where(F.col("est_rows") >= F.col("scope_rows") * min_share).select(
        *FREQUENCY_KEY, "est_rows"
    )


def frequency_quantiles(
    frequencies: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the frequencies of the
    keys with a model, per event type; NULL for a type without such keys."""
    known = F.when(F.col(TAC).isNotNull(), F.col(FREQUENCY))
    q = F.percentile_approx(known, [0.5, 0.9, 0.99], accuracy)
    per_type = frequencies.groupBy(EVENT_TYPE).agg(q.alias("q"))
    return per_type.select(
        EVENT_TYPE,
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
