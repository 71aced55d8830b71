"""Reports on device frequencies.

Each report takes the staged and earlier records (``event_type`` plus record
columns with text keys) and, where it is scoped to the manifest, a
``ListedScope``. All distinct counts treat NULL devices of a group as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tacfreq.functions.counting import distinct_count
from tacfreq.functions.dates import iso_date
from tacfreq.operators.frequency import tac_frequency
from tacfreq.operators.scope import ListedScope, date_limits, known_tac
from tacfreq.operators.sizing import materialize_for_join
from tacfreq.plans.enrich import counted_rows
from tacfreq.schema import (
    CALL_DATE,
    DEVICE,
    EVENT_DATE,
    EVENT_TYPE,
    FREQUENCY,
    FREQUENCY_KEY,
    LOAD_DATE,
    SCOPE,
    SIM,
    TAC,
)
from tacfreq.storage import stored


def listed_frequencies(scope: ListedScope, stage: DataFrame, history: DataFrame | None) -> DataFrame:
    """Frequency of every key among records on listed pairs, the NULL model
    included as one key per scope."""
    return tac_frequency(counted_rows(scope, stage, history))


def histogram(frequencies: DataFrame) -> DataFrame:
    """Per scope and frequency value, how many models have that frequency."""
    return (
        known_tac(frequencies)
        .groupBy(*SCOPE, FREQUENCY)
        .agg(F.count(F.lit(1)).alias("tacs"))
    )


def top_models(frequencies: DataFrame, k: int = 10) -> DataFrame:
    """The models ranked at most ``k`` by frequency within each scope.

    rank = 1 + number of models of the scope with a strictly higher frequency,
    so ties can give more than ``k`` rows. Spark limits each window group
    before the shuffle, so a scope with very many models still sends at most a
    few rows per task.
    """
    by_scope = Window.partitionBy(*SCOPE).orderBy(F.col(FREQUENCY).desc())
    ranked = known_tac(frequencies).withColumn("rank", F.rank().over(by_scope))
    return ranked.where(F.col("rank") <= k).select(*FREQUENCY_KEY, FREQUENCY, "rank")


def multi_model_devices(scope: ListedScope, stage: DataFrame, history: DataFrame | None) -> DataFrame:
    """Devices reported under at least two models on one scope."""
    rows = counted_rows(scope, stage, history)
    known = rows.where(F.col(DEVICE).isNotNull() & F.col(TAC).isNotNull())
    return (
        known.groupBy(*SCOPE, DEVICE)
        .agg(F.count_distinct(TAC).alias("tacs"))
        .where(F.col("tacs") >= 2)
    )


def new_models(scope: ListedScope, stage: DataFrame, history: DataFrame) -> DataFrame:
    """Models in staged records on listed pairs that no earlier record has.

    The staged side is aggregated per model before the anti-join, so only one
    row per model meets the distinct models of the store.
    """
    staged = known_tac(scope.restrict(stage.select(*SCOPE, TAC, DEVICE)))
    per_model = staged.groupBy(TAC).agg(
        F.min(CALL_DATE).alias("first_date"),
        distinct_count(DEVICE).alias("devices"),
    )
    seen = known_tac(history.select(TAC)).distinct()
    return per_model.join(seen, on=TAC, how="left_anti")


def model_lifetime(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Per model over all records with a valid call date: first and last day,
    active days and distinct devices."""
    rows = [
        known_tac(frame.select(TAC, iso_date(F.col(CALL_DATE)).alias("day"), DEVICE))
        for frame in (stage, history)
    ]
    dated = rows[0].unionByName(rows[1]).where(F.col("day").isNotNull())
    return dated.groupBy(TAC).agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count_distinct("day").alias("active_days"),
        distinct_count(DEVICE).alias("devices"),
    )


def rolling_frequency(
    scope: ListedScope, stage: DataFrame, history: DataFrame, days: int = 7
) -> DataFrame:
    """Distinct devices per model over the ``days`` valid days ending on each
    listed date, per type, for models seen on the listed date itself.

    Each distinct (type, model, day, device) is fanned out to the window ends
    it belongs to, the ends are kept only when listed, and the devices are
    counted per end: one pass, no per-date loop, no all-pairs join.
    """
    # Valid listed days as dates. A valid date text is in canonical form, so
    # equal dates mean equal text and matching on dates is matching on text.
    listed_day = iso_date(F.col(EVENT_DATE))
    ends = materialize_for_join(
        scope.pairs.select(EVENT_TYPE, listed_day.alias("day")).where(F.col("day").isNotNull()).distinct()
    )
    # Each listed end with the days of its window: at most ``days`` rows per
    # listed pair. Joining records to it keeps only days inside some window
    # (a store spanning years is cut to those days) and yields exactly the
    # (record, window end) pairs, with no fan-out to unlisted ends.
    windows = materialize_for_join(
        ends.select(
            EVENT_TYPE,
            F.col("day").alias("end"),
            F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))).alias("day"),
        )
    )
    in_reach = date_limits(windows.select(F.date_format("day", "yyyy-MM-dd").alias(CALL_DATE)))
    rows = [
        known_tac(f.where(in_reach).select(EVENT_TYPE, TAC, iso_date(F.col(CALL_DATE)).alias("day"), DEVICE))
        for f in (stage, history)
    ]
    in_windows = rows[0].unionByName(rows[1]).join(
        windows.select(EVENT_TYPE, "day").distinct(), on=[EVENT_TYPE, "day"], how="left_semi"
    )
    dated = in_windows.distinct()
    on_day = dated.select(EVENT_TYPE, TAC, "day").join(ends, on=[EVENT_TYPE, "day"], how="left_semi").distinct()
    paired = dated.join(windows, on=[EVENT_TYPE, "day"], how="inner")
    counts = paired.groupBy(EVENT_TYPE, F.col("end").alias("day"), TAC).agg(
        distinct_count(DEVICE).alias("devices_7d")
    )
    joined = on_day.join(counts, on=[EVENT_TYPE, "day", TAC], how="inner")
    return joined.select(
        EVENT_TYPE, F.date_format("day", "yyyy-MM-dd").alias(CALL_DATE), TAC, "devices_7d"
    )


def subscriber_frequency(scope: ListedScope, stage: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct SIMs per key among records on listed pairs, known models only."""
    rows = counted_rows(scope, stage, history, columns=(*FREQUENCY_KEY, SIM))
    return tac_frequency(known_tac(rows), entity=SIM, name="subscribers")


def device_share(scope: ListedScope, stage: DataFrame, history: DataFrame) -> DataFrame:
    """Each model's frequency as a share of all distinct devices of its scope."""
    rows = counted_rows(scope, stage, history)
    per_model = known_tac(tac_frequency(rows))
    per_scope = rows.groupBy(*SCOPE).agg(distinct_count(DEVICE).alias("all_devices"))
    return per_model.join(per_scope, on=list(SCOPE), how="inner").select(
        *FREQUENCY_KEY,
        FREQUENCY,
        "all_devices",
        (F.col(FREQUENCY) / F.col("all_devices")).alias("share"),
    )


def frequency_changes(scope: ListedScope, stage: DataFrame, history: DataFrame) -> DataFrame:
    """Stage-only versus combined frequency for each staged key on listed pairs.

    Devices are first reduced to one row per key and device telling whether
    the stage holds it; both counts then come from one aggregation.
    """
    rows = known_tac(counted_rows(scope, stage, history, with_source=True))
    per_device = rows.groupBy(*FREQUENCY_KEY, DEVICE).agg(
        F.max(F.col("from_stage").cast("int")).alias("in_stage")
    )
    per_key = per_device.groupBy(*FREQUENCY_KEY).agg(
        F.sum("in_stage").cast("bigint").alias("stage_frequency"),
        F.count(F.lit(1)).alias("combined_frequency"),
    )
    return per_key.where(F.col("stage_frequency") > 0).select(
        *FREQUENCY_KEY,
        "stage_frequency",
        "combined_frequency",
        (F.col("combined_frequency") - F.col("stage_frequency")).alias("added_by_history"),
    )


def backfill_frequencies(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Frequency of every key over all records, whatever the manifest lists;
    records without a date or model are left out."""
    parts = [f.select(*FREQUENCY_KEY, DEVICE) for f in (stage, history)]
    rows = parts[0].unionByName(parts[1]).where(
        F.col(CALL_DATE).isNotNull() & F.col(TAC).isNotNull()
    )
    return tac_frequency(rows)


def scope_summary(scope: ListedScope, stage: DataFrame, history: DataFrame) -> DataFrame:
    """Per listed scope with records: staged and earlier records, models,
    devices and records without a model."""
    rows = counted_rows(scope, stage, history, with_source=True)
    return rows.groupBy(*SCOPE).agg(
        F.sum(F.col("from_stage").cast("bigint")).alias("stage_rows"),
        F.sum((~F.col("from_stage")).cast("bigint")).alias("history_rows"),
        F.count_distinct(TAC).alias("tacs"),
        distinct_count(DEVICE).alias("devices"),
        F.sum(F.col(TAC).isNull().cast("bigint")).alias("null_tac_rows"),
    )


def low_frequency_records(
    scope: ListedScope, stage: DataFrame, history: DataFrame, k: int = 5
) -> DataFrame:
    """Staged records on listed pairs whose model was seen on fewer than ``k``
    distinct devices that day (counted over staged and earlier records).

    These are the records an incremental enrichment marks with a frequency
    below ``k``. The rare keys are selected first, so only they are joined
    back to the records; records without a model never match.
    """
    rare = known_tac(listed_frequencies(scope, stage, history)).where(F.col(FREQUENCY) < k)
    records = scope.restrict(stage.select(EVENT_TYPE, "id", CALL_DATE, TAC, DEVICE))
    side = materialize_for_join(rare)
    return records.join(side, on=list(FREQUENCY_KEY), how="inner").select(
        EVENT_TYPE, "id", CALL_DATE, TAC, DEVICE, FREQUENCY
    )


def risk_profile(
    scope: ListedScope, stage: DataFrame, history: DataFrame, thresholds: tuple[int, ...] = (2, 5, 10)
) -> DataFrame:
    """Per listed scope: the staged records an incremental run emits, those
    without a model, and those whose model was seen on fewer than each
    threshold of distinct devices (the records at re-identification risk).

    Records are counted per key first, so only two aggregated tables meet.
    """
    per_key = scope.restrict(stage.select(*FREQUENCY_KEY)).groupBy(*FREQUENCY_KEY).agg(
        F.count(F.lit(1)).alias("records")
    )
    frequencies = listed_frequencies(scope, stage, history)
    # Records without a model never match a frequency, as in the enrichment.
    same = [per_key[c].eqNullSafe(frequencies[c]) for c in FREQUENCY_KEY]
    keyed = per_key.join(frequencies, on=same, how="left").select(
        per_key[EVENT_TYPE], per_key[CALL_DATE], per_key[TAC], "records",
        F.when(per_key[TAC].isNotNull(), frequencies[FREQUENCY]).alias(FREQUENCY),
    )
    bands = [
        F.sum(F.when(F.col(FREQUENCY) < k, F.col("records")).otherwise(0)).cast("bigint").alias(f"below_{k}")
        for k in thresholds
    ]
    return keyed.groupBy(*SCOPE).agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum(F.when(F.col(TAC).isNull(), F.col("records")).otherwise(0)).cast("bigint").alias("no_model"),
        *bands,
    )


def first_run_shortfall(scope: ListedScope, stage: DataFrame, history: DataFrame) -> DataFrame:
    """Per model on listed pairs, the devices that the pair's first load held,
    those known now, and the difference.

    Each device is reduced to its first load before anything is counted.
    """
    rows = counted_rows(scope, stage, history, columns=(*FREQUENCY_KEY, DEVICE, LOAD_DATE))
    devices = stored(rows.groupBy(*FREQUENCY_KEY, DEVICE).agg(F.min(LOAD_DATE).alias("seen")), "first-loads")
    first = materialize_for_join(devices.groupBy(*SCOPE).agg(F.min("seen").alias("first")))
    in_first = F.sum((F.col("seen") == F.col("first")).cast("bigint"))
    counts = known_tac(devices).join(first, on=list(SCOPE)).groupBy(*FREQUENCY_KEY).agg(
        in_first.alias("first_run_frequency"), F.count(F.lit(1)).alias("incremental_frequency")
    )
    return counts.withColumn("added_later", F.col("incremental_frequency") - F.col("first_run_frequency"))
