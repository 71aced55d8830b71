"""Passing records on without exposing single devices."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacfreq.functions.counting import distinct_count
from tacfreq.operators.scope import ListedScope, known_tac
from tacfreq.operators.sizing import counted, fits_broadcast, materialize_for_join
from tacfreq.plans.enrich import counted_rows
from tacfreq.plans.reports import listed_frequencies
from tacfreq.schema import DEVICE, EVENT_TYPE, FREQUENCY, FREQUENCY_KEY, RECORD_COLUMNS, SCOPE, TAC
from tacfreq.storage import stored

# Columns that tell the device model, hidden together.
MODEL_COLUMNS = (TAC, "device_type", "manufacturer")

# Columns that a release may hold and that together may single out a device.
QUASI_IDENTIFIERS = (TAC, "location_area", "sender", "msisdn_trunc_hash")

# What a coarsened release tells of a record beside these.
MEASURES = ("total_call_event_duration", "data_volume_incoming", "data_volume_outgoing")


def column_sets(columns: tuple[str, ...] = QUASI_IDENTIFIERS) -> list[tuple[str, ...]]:
    """All non-empty subsets of the columns, each in their order."""
    return [chosen for size in range(1, len(columns) + 1) for chosen in combinations(columns, size)]


def anonymised_records(scope: ListedScope, stage: DataFrame, history: DataFrame, k: int = 5) -> DataFrame:
    """Staged records on listed pairs with ``suppressed``: true where fewer than
    ``k`` devices share the model that day, and the model is hidden.

    Only the rare models are joined to the records; a record without a model
    has nothing to hide and stays as it is.
    """
    rare = known_tac(listed_frequencies(scope, stage, history)).where(F.col(FREQUENCY) < k)
    side = materialize_for_join(rare.select(*FREQUENCY_KEY, F.lit(True).alias("rare")))
    records = scope.restrict(stage.select(EVENT_TYPE, *RECORD_COLUMNS)).join(side, on=list(FREQUENCY_KEY), how="left")
    hidden = [F.when(F.col("rare").isNull(), F.col(c)).alias(c) if c in MODEL_COLUMNS else c for c in RECORD_COLUMNS]
    return records.select(EVENT_TYPE, *hidden, F.col("rare").isNotNull().alias("suppressed"))


def identifying_columns(
    scope: ListedScope, stage: DataFrame, history: DataFrame, columns: tuple[str, ...] = QUASI_IDENTIFIERS
) -> DataFrame:
    """Per listed pair and set of columns: the pair's devices, the groups of
    records that agree in these columns, and the devices alone in a group.

    A group has one device when its least and greatest are the same, which is
    combined in each task before the shuffle; no group's devices are gathered.
    """
    rows = counted_rows(scope, stage, history, columns=(*SCOPE, *columns, DEVICE)).where(F.col(DEVICE).isNotNull())
    views = [
        F.struct(
            F.lit("+".join(chosen)).alias("column_set"),
            *[(F.col(c) if c in chosen else F.lit(None).cast("string")).alias(c) for c in columns],
        )
        for chosen in column_sets(columns)
    ]
    viewed = rows.distinct().select(*SCOPE, DEVICE, F.explode(F.array(*views)).alias("view"))
    groups = viewed.groupBy(*SCOPE, "view").agg(F.min(DEVICE).alias("least"), F.max(DEVICE).alias("most"))
    per_set = groups.groupBy(*SCOPE, F.col("view.column_set").alias("column_set")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_distinct(F.when(F.col("least") == F.col("most"), F.col("least"))).alias("singled_out"),
    )
    devices = rows.groupBy(*SCOPE).agg(F.count_distinct(DEVICE).alias("devices"))
    return per_set.join(devices, on=list(SCOPE)).select(*SCOPE, "column_set", "devices", "groups", "singled_out")


def _marked(rows: DataFrame, marks: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``rows`` joined to ``marks`` on ``keys``, NULL equal to NULL."""
    renamed = marks.withColumnsRenamed({key: f"_{key}" for key in keys})
    joined = rows.join(renamed, on=[F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], how=how)
    return joined.drop(*[f"_{key}" for key in keys])


def shared_columns(
    records: DataFrame, k: int, columns: tuple[str, ...] = QUASI_IDENTIFIERS
) -> DataFrame:
    """What may be shown of each combination of ``columns`` on a type and date:
    ``shown`` (the numbers of the columns, from 1) and ``devices``, or NULL for both.

    Subsets of the columns are tried from the largest on. A combination shows the
    first in which at least ``k`` devices, of those not yet released, agree. Records
    with equal columns always fare alike, so all rounds run on the distinct
    combinations and devices, not on the records.
    """
    keys = [*SCOPE, *columns]
    left = stored(records.select(*keys, DEVICE).distinct(), "release-candidates")
    found = []
    for chosen in [*sorted(column_sets(columns), key=lambda c: -len(c)), ()]:
        group = [*SCOPE, *chosen]
        shared = left.groupBy(*group).agg(distinct_count(DEVICE).alias("devices")).where(F.col("devices") >= k)
        shared, groups = counted(shared)
        if groups:
            side = F.broadcast(shared) if fits_broadcast(groups) else stored(shared, "shared-columns")
            tried = stored(_marked(left, side, group, "left"), "release-round")
            number = "".join(str(columns.index(c) + 1) for c in chosen)
            released = tried.where(F.col("devices").isNotNull()).select(*keys, "devices").distinct()
            found.append(released.withColumn("shown", F.lit(number)))
            left = tried.where(F.col("devices").isNull()).drop("devices")
        shared.unpersist()
    withheld = left.select(*keys).distinct().withColumns({"devices": F.lit(None).cast("long"), "shown": F.lit(None).cast("string")})
    return reduce(DataFrame.unionByName, [*found, withheld])


def coarsened_records(
    scope: ListedScope, stage: DataFrame, k: int = 5, columns: tuple[str, ...] = QUASI_IDENTIFIERS
) -> tuple[DataFrame, DataFrame]:
    """Staged records on listed pairs without device or subscriber ids, and those
    withheld (unchanged). Of ``columns`` a released record keeps those named by
    ``shown``, so that at least ``k`` devices share every released combination."""
    records = scope.restrict(stage.select(EVENT_TYPE, *RECORD_COLUMNS))
    marks = stored(shared_columns(records, k, columns), "release-marks")
    marked = _marked(records, materialize_for_join(marks), [*SCOPE, *columns], "inner")
    kept = [F.when(F.col("shown").contains(str(n)), F.col(c)).alias(c) for n, c in enumerate(columns, 1)]
    released = marked.where(F.col("shown").isNotNull()).select(*SCOPE, *kept, *MEASURES, "shown", "devices")
    return released, marked.where(F.col("shown").isNull()).drop("shown", "devices")
