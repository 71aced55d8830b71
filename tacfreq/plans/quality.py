"""Data-quality checks on the inputs of the enrichment.

They find what silently changes the output: repeated deliveries, records the
store already holds, dates nobody listed, malformed keys and manifest cells,
and stored counts that no longer match a recount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacfreq.functions.counting import distinct_count
from tacfreq.functions.dates import iso_date, is_iso_date
from tacfreq.functions.validity import is_device_hash, is_tac
from tacfreq.operators.manifest import all_cells, every_cell_pairs, listed_pairs
from tacfreq.operators.scope import ListedScope, date_limits, known_tac, present_types
from tacfreq.operators.sizing import counted, fits_broadcast, materialize_for_join
from tacfreq.schema import (
    CALL_DATE,
    DEVICE,
    EVENT_DATE,
    EVENT_TYPE,
    FREQUENCY_KEY,
    HISTORY_TYPE_COLUMN,
    LOAD_DATE,
    RECORD_COLUMNS,
    SCOPE,
    STORED_FREQUENCY,
    TAC,
)

RECORD_KEY = (EVENT_TYPE, *RECORD_COLUMNS)


def _repeated_ids(records: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(type, id, ...) values held by more than one record.

    Copies of a record share its id, so only records with a repeated id can be
    copies. Finding those first on two narrow columns keeps the wide grouping
    on all record columns to a small share of the rows.
    """
    return (
        records.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*keys)
    )


def distinct_records(rows: DataFrame) -> DataFrame:
    """The rows with equal ones once, NULL equal to NULL.

    Copies share their id, so only rows with a repeated id, or none, are compared
    on all columns; the others pass as they are.
    """
    by_id = [EVENT_TYPE, "id"]
    known = rows.where(F.col("id").isNotNull())
    repeated = materialize_for_join(_repeated_ids(known, tuple(by_id)))
    suspects = known.join(repeated, on=by_id, how="left_semi").unionByName(rows.where(F.col("id").isNull()))
    single = known.join(repeated, on=by_id, how="left_anti")
    return single.select(*rows.columns).unionByName(suspects.select(*rows.columns).distinct())


def duplicate_records(stage: DataFrame) -> DataFrame:
    """Groups of identical staged records (type and all 69 columns equal,
    NULL equal to NULL) with more than one record."""
    candidates = materialize_for_join(_repeated_ids(stage, (EVENT_TYPE, "id")))
    suspects = stage.join(candidates, on=[EVENT_TYPE, "id"], how="left_semi")
    groups = suspects.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(EVENT_TYPE, "id", CALL_DATE, "copies")


def stage_history_copies(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Staged records that the store already holds, with how often each input
    holds them. Records match on type and all 69 columns, NULL equal to NULL."""
    # The store is far larger than the stage: filter it by the staged ids,
    # then filter the stage by the ids that matched, and group only those.
    # With many staged ids, they are first met with the store's ids on two
    # narrow columns; the ids both hold are few, as copies are rare.
    history = history.where(date_limits(stage) | F.col(CALL_DATE).isNull())
    stage_ids, rows = counted(stage.select(EVENT_TYPE, "id").distinct())
    if fits_broadcast(rows):
        held_ids = F.broadcast(stage_ids)
    else:
        store_ids = history.select(EVENT_TYPE, "id").distinct()
        held_ids = materialize_for_join(store_ids.join(stage_ids, on=[EVENT_TYPE, "id"], how="inner"))
    held = history.select(*RECORD_KEY).join(held_ids, on=[EVENT_TYPE, "id"], how="left_semi")
    right = held.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("history_copies"))
    matched_ids = materialize_for_join(right.select(EVENT_TYPE, "id").distinct())
    staged = stage.select(*RECORD_KEY).join(matched_ids, on=[EVENT_TYPE, "id"], how="left_semi")
    left = staged.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("stage_copies"))
    condition = [left[c].eqNullSafe(right[c]) for c in RECORD_KEY]
    matched = left.join(right, on=condition, how="inner")
    return matched.select(
        left[EVENT_TYPE], left["id"], left[CALL_DATE], "stage_copies", "history_copies"
    )


def late_stage_dates(scope: ListedScope, stage: DataFrame, history: DataFrame) -> DataFrame:
    """(type, date) pairs with both staged and earlier records, and whether
    the manifest lists them."""

    def per_scope(frame: DataFrame, name: str) -> DataFrame:
        dated = frame.select(*SCOPE).where(F.col(CALL_DATE).isNotNull())
        return dated.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias(name))

    earlier = history.where(date_limits(stage))
    both = per_scope(stage, "stage_rows").join(per_scope(earlier, "history_rows"), on=list(SCOPE))
    return scope.flag(both).select(*SCOPE, "stage_rows", "history_rows", "listed")


def null_key_profile(stage: DataFrame) -> DataFrame:
    """Per staged (type, date), NULL date as one group: records, records
    without model or device, and records whose model or device is malformed."""

    def count_if(condition):
        return F.sum(F.coalesce(condition, F.lit(False)).cast("bigint"))

    tac, device = F.col(TAC), F.col(DEVICE)
    return stage.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(tac.isNull()).alias("null_tac_rows"),
        count_if(device.isNull()).alias("null_imei_rows"),
        count_if(tac.isNotNull() & ~is_tac(tac)).alias("odd_tac_rows"),
        count_if(device.isNotNull() & ~is_device_hash(device)).alias("odd_imei_rows"),
    )


def unlisted_stage_dates(scope: ListedScope, stage: DataFrame) -> DataFrame:
    """Staged (type, date) pairs that no manifest lists, with their records."""
    dated = stage.select(*SCOPE).where(F.col(CALL_DATE).isNotNull())
    per_scope = dated.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("stage_rows"))
    return per_scope.join(scope.frame, on=list(SCOPE), how="left_anti")


def listed_partitions_plan(pairs: DataFrame, stage: DataFrame, emitted: DataFrame | None = None) -> DataFrame:
    """What a run does with each listed output partition.

    ``skip`` when the type has no staged record at all, ``write`` when records
    that the run emits are on the pair (``rows`` of them), else ``clear``. By
    default a run emits the staged records.
    """
    on_pair = (
        (stage if emitted is None else emitted).select(*SCOPE)
        .groupBy(*SCOPE)
        .agg(F.count(F.lit(1)).alias("stage_rows"))
        .withColumnRenamed(CALL_DATE, EVENT_DATE)
    )
    # At most one row per known event type: a bounded broadcast.
    present = present_types(stage).withColumn("present", F.lit(True))
    joined = pairs.join(on_pair, on=[EVENT_TYPE, EVENT_DATE], how="left").join(
        F.broadcast(present), on=EVENT_TYPE, how="left"
    )
    action = (
        F.when(F.col("present").isNull(), "skip")
        .when(F.col("stage_rows").isNotNull(), "write")
        .otherwise("clear")
    )
    return joined.select(
        EVENT_TYPE,
        EVENT_DATE,
        action.alias("action"),
        F.coalesce(F.col("stage_rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def record_schema_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, each column that is one of the 69 record columns or present:
    ``present``, ``missing`` or ``extra``, with its type in Spark's SQL form.

    Built from the tables' schemas, which Spark reads from file footers.
    """
    rows = []
    for name, frame in tables.items():
        types = {f.name: f.dataType.simpleString() for f in frame.schema.fields}
        for column in RECORD_COLUMNS:
            status = "present" if column in types else "missing"
            rows.append((name, column, status, types.get(column)))
        for column, dtype in types.items():
            if column not in RECORD_COLUMNS:
                rows.append((name, column, "extra", dtype))
    schema = "table_name string, column_name string, status string, data_type string"
    return spark.createDataFrame(rows, schema)


def history_inventory(
    raw_history: DataFrame, history: DataFrame, type_column: str = HISTORY_TYPE_COLUMN
) -> DataFrame:
    """Per stored (type, date): records, exact repeats, models, devices and
    records with a stored count.

    ``raw_history`` is the store as written (all its columns, for repeats);
    ``history`` the same records with text keys.
    """
    main = history.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(TAC).alias("tacs"),
        distinct_count(DEVICE).alias("devices"),
        F.count(STORED_FREQUENCY).alias("stored_frequency_rows"),
    )
    keys = (type_column, CALL_DATE, "id")
    candidates = materialize_for_join(_repeated_ids(raw_history.select(*keys), keys))
    suspects = raw_history.join(candidates, on=list(keys), how="left_semi")
    groups = suspects.groupBy(*raw_history.columns).agg(F.count(F.lit(1)).alias("n"))
    repeats = (
        groups.groupBy(F.col(type_column).alias(EVENT_TYPE), F.col(CALL_DATE).cast("string").alias(CALL_DATE))
        .agg(F.sum(F.col("n") - 1).alias("repeated_rows"))
    )
    return main.join(repeats, on=list(SCOPE), how="left").select(
        *SCOPE,
        "rows",
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        "tacs",
        "devices",
        "stored_frequency_rows",
    )


def stale_frequency_audit(history: DataFrame) -> DataFrame:
    """Stored keys whose stored counts disagree with a recount over the store.

    Stored values are reduced to one row per key and value before meeting the
    recount, so no record is joined back.
    """
    rows = known_tac(history.select(*FREQUENCY_KEY, DEVICE, STORED_FREQUENCY))
    recount = rows.groupBy(*FREQUENCY_KEY).agg(distinct_count(DEVICE).alias("recount"))
    stored = (
        rows.where(F.col(STORED_FREQUENCY).isNotNull())
        .groupBy(*FREQUENCY_KEY, STORED_FREQUENCY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = stored.join(recount, on=list(FREQUENCY_KEY), how="inner")
    differs = F.col(STORED_FREQUENCY) != F.col("recount")
    audit = joined.groupBy(*FREQUENCY_KEY, "recount").agg(
        F.min(STORED_FREQUENCY).alias("stored_min"),
        F.max(STORED_FREQUENCY).alias("stored_max"),
        F.sum(F.when(differs, F.col("n")).otherwise(0)).cast("bigint").alias("mismatched_rows"),
    )
    return audit.where(F.col("mismatched_rows") > 0)


def manifest_issues(lines: DataFrame, stage: DataFrame, history: DataFrame) -> DataFrame:
    """Every cell of every non-empty manifest line with its status, the first
    that applies: ``empty``, ``malformed`` (not a valid YYYY-MM-DD day),
    ``repeated`` (same type and value earlier in the manifest), ``no_records``
    (no staged or earlier record of the type on that date), else ``ok``."""
    cells = all_cells(lines)
    named = date_limits(cells.select(F.col("value").alias(CALL_DATE)))
    dated = [f.where(named).select(*SCOPE).where(F.col(CALL_DATE).isNotNull()).distinct() for f in (stage, history)]
    with_records = (
        dated[0].unionByName(dated[1]).distinct()
        .select(EVENT_TYPE, F.col(CALL_DATE).alias("value"), F.lit(True).alias("has_records"))
    )
    order = F.struct("line_id", "cell_no")
    first = cells.groupBy(EVENT_TYPE, "value").agg(F.min(order).alias("first_at"))
    marked = cells.join(first, on=[EVENT_TYPE, "value"], how="left").join(
        with_records, on=[EVENT_TYPE, "value"], how="left"
    )
    status = (
        F.when(F.col("value") == "", "empty")
        .when(~is_iso_date(F.col("value")), "malformed")
        .when(order != F.col("first_at"), "repeated")
        .when(F.col("has_records").isNull(), "no_records")
        .otherwise("ok")
    )
    return marked.select("line_id", "cell_no", EVENT_TYPE, "value", status.alias("status"))


def manifest_reader_diff(lines: DataFrame) -> DataFrame:
    """Pairs that only the first-cell reading or only the every-cell reading
    of the manifest lists."""
    first = listed_pairs(lines)
    every = every_cell_pairs(lines)
    only_first = first.join(every, on=[EVENT_TYPE, EVENT_DATE], how="left_anti")
    only_every = every.join(first, on=[EVENT_TYPE, EVENT_DATE], how="left_anti")
    return only_first.withColumn("only_in", F.lit("first_cell")).unionByName(
        only_every.withColumn("only_in", F.lit("every_cell"))
    )


def load_delay_profile(stage: DataFrame) -> DataFrame:
    """Per type and delay in days between call and load, the staged records."""
    delay = F.datediff(F.col(LOAD_DATE), iso_date(F.col(CALL_DATE)))
    dated = stage.select(EVENT_TYPE, delay.alias("delay_days")).where(F.col("delay_days").isNotNull())
    return dated.groupBy(EVENT_TYPE, "delay_days").agg(F.count(F.lit(1)).alias("rows"))


def stale_output_partitions(pairs: DataFrame, stage: DataFrame, output: DataFrame) -> DataFrame:
    """Listed partitions of an existing output that a run would clear: no staged
    records remain for them, though their type has some."""
    plan = listed_partitions_plan(pairs, stage).where(F.col("action") == "clear")
    cleared = materialize_for_join(plan.select(EVENT_TYPE, F.col(EVENT_DATE).alias(CALL_DATE)))
    held = output.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("stale_rows"))
    return held.join(cleared, on=list(SCOPE), how="left_semi").select(*SCOPE, "stale_rows")


def network_usage_charges(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Usage and charges per load day, sending network, type and currency over
    staged and earlier records, equal records counted once."""
    rows = stage.select(*RECORD_KEY).unionByName(history.select(*RECORD_KEY))
    sums = {
        "duration": ("total_call_event_duration", "decimal(28,0)"),
        "data_in": ("data_volume_incoming", "decimal(28,0)"),
        "data_out": ("data_volume_outgoing", "decimal(28,0)"),
        "charge": ("total_charge", "decimal(18,6)"),
        "tax": ("tax_value", "decimal(18,6)"),
    }
    keys = [LOAD_DATE, "sender", EVENT_TYPE, "tap_currency"]
    return distinct_records(rows).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(F.col(c).cast(kind)).alias(name) for name, (c, kind) in sums.items()]
    )
