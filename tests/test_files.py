"""File-level cases: missing and corrupt inputs, manifests as files, binary
device hashes, and the two sinks on reruns and stale partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tacfreq.operators.manifest import every_cell, first_cells, listed_pairs
from tacfreq.operators.records import record_projection
from tacfreq.plans import batch
from tacfreq.plans.quality import manifest_reader_diff
from tacfreq.sinks.parquet import partition_replace
from tacfreq.schema import RECORD_COLUMNS
from tacfreq.sources.files import (
    read_history_files,
    read_manifest_files,
    read_optional,
    read_stage_files,
)

SCHEMA = "id bigint, call_event_date string, imei_hash string, tac_code string"
G, MO = "gprsCall", "mobileOriginatedCall"


def _write_text(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


@pytest.fixture
def store(spark, tmp_path):
    """A small store in the file layout: two staged types, history as a
    partitioned table with binary device hashes, manifests as CSV files."""
    root = str(tmp_path)
    spark.createDataFrame(
        [(1, "2024-01-01", "a", "T1"), (2, "2024-01-01", "b", "T1"), (3, "2024-01-02", "a", "T1")],
        SCHEMA,
    ).write.parquet(f"{root}/stage.{G}")
    spark.createDataFrame([(10, "2024-01-01", "a", "T1")], SCHEMA).write.parquet(f"{root}/stage.{MO}")
    history = spark.createDataFrame(
        [(100, G, "2024-01-01", "a", "T1", 7), (101, G, "2024-01-01", "c", "T1", None)],
        "id bigint, call_event_detail string, call_event_date string, imei_hash string, "
        "tac_code string, tac_frequency bigint",
    ).withColumn("imei_hash", F.col("imei_hash").cast("binary"))
    history.write.partitionBy("call_event_detail", "call_event_date").parquet(f"{root}/history")
    _write_text(f"{root}/dates.{G}", ["2024-01-01", "2024-01-02"])
    os.makedirs(f"{root}/dates.{MO}")
    _write_text(f"{root}/dates.{MO}/part-0.csv", ['"2024-01-01"'])
    return root


def _inputs(spark, root):
    lines = read_manifest_files(spark, f"{root}/dates")
    stage = read_stage_files(spark, f"{root}/stage")
    history = read_history_files(spark, f"{root}/history")
    return stage, history, lines


def _written(spark, out):
    frame = spark.read.option("basePath", out).parquet(out)
    return sorted((r.call_event_detail, str(r.call_event_date), r.id, r.tac_frequency)
                  for r in frame.collect())


def test_missing_or_empty_path_reads_as_empty_table(spark, tmp_path):
    assert read_optional(spark, str(tmp_path / "absent"), None) is None
    assert read_optional(spark, str(tmp_path / "absent"), spark.createDataFrame([], SCHEMA).schema).count() == 0
    os.makedirs(tmp_path / "only_marker")
    (tmp_path / "only_marker" / "_SUCCESS").write_text("")
    empty = read_optional(spark, str(tmp_path / "only_marker"), spark.createDataFrame([], SCHEMA).schema)
    assert empty.count() == 0 and empty.columns == ["id", "call_event_date", "imei_hash", "tac_code"]


def test_manifest_file_or_folder_and_cells(spark, tmp_path):
    root = str(tmp_path)
    _write_text(f"{root}/dates.{G}", ["2024-01-01,2024-01-02", "2024-01-03", "", "junk", ',"2024-01-05"'])
    lines = read_manifest_files(spark, f"{root}/dates")
    firsts = sorted((r.event_type, r.event_date or "") for r in first_cells(lines).collect())
    assert firsts == [(G, ""), (G, "2024-01-01"), (G, "2024-01-03"), (G, "junk")]
    cells = sorted(r.event_date for r in every_cell(lines).collect())
    assert cells == ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05", "junk"]


def test_lines_of_blanks_list_nothing(spark):
    texts = ["2024-01-01", "", " ", "\t", " \t ", "\t2024-01-02", ","]
    lines = spark.createDataFrame([(n, G, text) for n, text in enumerate(texts)], "line_id long, event_type string, line string")
    assert [(r.line_id, r.event_date) for r in first_cells(lines).orderBy("line_id").collect()] == [
        (0, "2024-01-01"), (5, "\t2024-01-02"), (6, None),
    ]
    assert {r.event_date for r in listed_pairs(lines).collect()} == {"2024-01-01", "\t2024-01-02"}
    found = {(r.event_date, r.only_in) for r in manifest_reader_diff(lines).collect()}
    assert found == {(text, "every_cell") for text in (" ", "\t", " \t ")}


def test_corrupt_file_strict_or_tolerant(spark, tmp_path):
    path = str(tmp_path / "stage")
    spark.createDataFrame([(1, "2024-01-01", "a", "T1")], SCHEMA).write.parquet(path)
    (tmp_path / "stage" / "part-garbage.parquet").write_bytes(b"this is not parquet")
    schema = spark.createDataFrame([], SCHEMA).schema
    assert read_optional(spark, path, schema, tolerant=True).count() == 1
    with pytest.raises(Exception):
        read_optional(spark, path, schema).count()


def test_many_partitions_are_cleared_side_by_side(spark, tmp_path):
    out = str(tmp_path / "out")
    days = [f"day {n}" for n in range(60)]
    rows = spark.createDataFrame([(n, G, day) for n, day in enumerate(days)], "id long, event_type string, call_event_date string")
    partition_replace(rows, out)
    partition_replace(rows.where("id = 7").withColumn("id", F.lit(70).cast("long")), out, [(G, day) for day in days if day not in ("day 7", "day 8")])
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == [8, 70]


def test_every_cell_of_a_manifest_file_lists_a_date(spark, store):
    _write_text(f"{store}/cells.{G}", ["2024-01-01,2024-01-02"])
    for every_cell, days in ((False, {"2024-01-01"}), (True, {"2024-01-01", "2024-01-02"})):
        out = f"{store}/out-{every_cell}"
        batch.enrich_batch_files(spark, f"{store}/stage", f"{store}/history", f"{store}/cells", out, every_cell=every_cell)
        assert {row[1] for row in _written(spark, out)} == days


def test_binary_history_device_counts_once_and_stale_count_ignored(spark, store):
    stage, history, lines = _inputs(spark, store)
    out = f"{store}/out"
    batch.enrich_batch(spark, stage, history, lines, out)
    rows = _written(spark, out)
    # stage devices a, b plus history device c: a is in both inputs
    assert (G, "2024-01-01", 1, 3) in rows and (G, "2024-01-01", 2, 3) in rows
    assert (MO, "2024-01-01", 10, 1) in rows
    assert all(r[2] < 100 for r in rows)


def test_rerun_is_idempotent(spark, store):
    stage, history, lines = _inputs(spark, store)
    out = f"{store}/out"
    batch.enrich_batch(spark, stage, history, lines, out)
    first = _written(spark, out)
    batch.enrich_batch(spark, stage, history, lines, out)
    assert _written(spark, out) == first


def test_unlisted_partition_kept_by_replace_removed_by_overwrite(spark, store):
    stage, history, lines = _inputs(spark, store)
    for sink, kept in (("replace", True), ("overwrite", False)):
        out = f"{store}/out-{sink}"
        old = spark.createDataFrame([(99, 5)], "id bigint, tac_frequency bigint")
        old.write.parquet(f"{out}/call_event_detail={G}/call_event_date=2023-12-31")
        batch.enrich_batch(spark, stage, history, lines, out, sink=sink)
        assert any(r[1] == "2023-12-31" for r in _written(spark, out)) == kept


def test_listed_partition_without_rows_is_cleared(spark, store):
    stage, history, lines = _inputs(spark, store)
    out = f"{store}/out"
    batch.enrich_batch(spark, stage, history, lines, out)
    # the stage of gprsCall no longer has 2024-01-02 records
    fewer = stage.where(~((F.col("event_type") == G) & (F.col("call_event_date") == "2024-01-02")))
    batch.enrich_batch(spark, fewer, history, lines, out)
    assert not any(r[0] == G and r[1] == "2024-01-02" for r in _written(spark, out))
    assert any(r[0] == G and r[1] == "2024-01-01" for r in _written(spark, out))


def test_no_manifest_writes_nothing(spark, store):
    stage, history, _ = _inputs(spark, store)
    out = f"{store}/out"
    batch.enrich_batch(spark, stage, history, read_manifest_files(spark, f"{store}/dates"), out)
    before = _written(spark, out)
    no_lines = read_manifest_files(spark, f"{store}/missing")
    run = batch.enrich_batch(spark, stage, history, no_lines, out)
    assert run.plan.count() == 0 and run.written is None
    assert _written(spark, out) == before


def test_output_overlapping_input_is_rejected(spark, store):
    stage, history, lines = _inputs(spark, store)
    with pytest.raises(ValueError):
        batch.enrich_batch(spark, stage, history, lines, f"{store}/history/sub",
                           input_paths=[f"{store}/history"])


def test_shuffled_history_columns_align_by_name(spark, store):
    stage, history, lines = _inputs(spark, store)
    assert "stored_tac_frequency" in history.columns
    assert history.schema["imei_hash"].dataType.simpleString() == "string"
    assert sorted(r.imei_hash for r in history.collect()) == ["a", "c"]


def test_record_projection_drops_extra_and_rejects_missing(spark):
    full = spark.range(1).select(
        F.lit("gprsCall").alias("event_type"),
        *[F.lit(None).cast("string").alias(c) for c in RECORD_COLUMNS],
        F.lit(1).alias("extra"),
    )
    assert record_projection(full).columns == ["event_type", *RECORD_COLUMNS]
    with pytest.raises(ValueError):
        record_projection(full.drop("json_object"))


def test_missing_stage_of_all_types_reads_as_empty(spark, store):
    stage = read_stage_files(spark, f"{store}/nothing")
    assert stage.count() == 0 and stage.columns == ["event_type", *RECORD_COLUMNS]
    out = f"{store}/out-none"
    run = batch.enrich_batch_files(spark, f"{store}/nothing", f"{store}/history", f"{store}/dates", out)
    assert run.written is None and not os.path.exists(out)


def test_store_without_stage_tables_reads_as_empty(spark, sf0001, tmp_path):
    import shutil

    from tacfreq.jobs import counts, operators
    from tacfreq.schema import HISTORY_TABLE, MANIFEST_TABLE

    for name in (HISTORY_TABLE, MANIFEST_TABLE):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert operators.optional_scan(spark, str(tmp_path)).count() == 0
    assert counts.enrich_incremental(spark, str(tmp_path)).count() == 0
    assert counts.tac_frequency(spark, str(tmp_path)).count() > 0


def test_restating_reruns_keep_earlier_records(spark, store):
    _write_text(f"{store}/dates.{G}", ["2024-01-01", "2024-01-02", "2024-01-03"])
    earlier = spark.createDataFrame([(102, "d", "T1", 1)], "id bigint, imei_hash string, tac_code string, tac_frequency bigint")
    earlier.withColumn("imei_hash", F.col("imei_hash").cast("binary")).write.parquet(
        f"{store}/history/call_event_detail={G}/call_event_date=2024-01-03"
    )
    results = []
    for _ in range(3):
        batch.enrich_batch(spark, *_inputs(spark, store), f"{store}/out", mode="restate")
        results.append(_written(spark, f"{store}/out"))
    assert results[0] == results[1] == results[2]
    assert (G, "2024-01-03", 102, 1) in results[0] and len(results[0]) == 7


def test_output_over_manifests_is_rejected(spark, store):
    with pytest.raises(ValueError):
        batch.enrich_batch_files(spark, f"{store}/stage", f"{store}/history", f"{store}/dates", f"{store}/dates.{MO}")


def test_output_of_record_columns_only(spark, store):
    stage, history, lines = _inputs(spark, store)
    run = batch.enrich_batch(spark, stage.withColumn("note", F.lit("x")), history, lines, f"{store}/out", record_only=True)
    assert "note" not in run.written.columns and run.written.columns[-1] == "tac_frequency"


def test_blank_lines_list_no_date(spark):
    from tacfreq.operators.manifest import listed_pairs

    lines = spark.createDataFrame([(1, G, "  "), (2, G, "2024-01-01")], "line_id bigint, event_type string, line string")
    assert [tuple(r) for r in listed_pairs(lines).collect()] == [(G, "2024-01-01")]


def test_permission_like_errors_are_not_swallowed(spark, tmp_path):
    bad = tmp_path / "file.txt"
    bad.write_text("x")
    with pytest.raises(Exception, match="(?i)parquet|magic"):
        read_optional(spark, str(bad), None).count()


def test_batch_on_file_layout(spark, store):
    out = f"{store}/out-files"
    run = batch.enrich_batch_files(spark, f"{store}/stage", f"{store}/history", f"{store}/dates", out)
    assert sorted((r.event_type, r.event_date, r.action) for r in run.plan.collect()) == [
        (G, "2024-01-01", "write"), (G, "2024-01-02", "write"), (MO, "2024-01-01", "write"),
    ]
    assert (G, "2024-01-01", 1, 3) in _written(spark, out)


def test_store_without_earlier_records(spark, sf0001, tmp_path):
    import shutil

    from tacfreq.jobs import counts, quality
    from tacfreq.schema import MANIFEST_TABLE, STAGE_TABLES

    for name in (*STAGE_TABLES.values(), MANIFEST_TABLE):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    first = sorted(tuple(r) for r in counts.enrich_first_run(spark, folder).collect())
    later = sorted(tuple(r) for r in counts.enrich_incremental(spark, folder).collect())
    assert first == later and first
    assert quality.history_partition_inventory(spark, folder).count() == 0


def test_manifest_union_of_nothing_is_empty(spark):
    from tacfreq.operators.manifest import listed_pairs, manifest_union

    lines = manifest_union({}, spark)
    assert lines.columns == ["line_id", "event_type", "line"] and lines.count() == 0
    assert listed_pairs(lines).count() == 0
    with pytest.raises(ValueError):
        manifest_union({})
