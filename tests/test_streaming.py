"""Streams over small landing folders built here: restarts from the
checkpoint neither lose nor double count, and the final state equals a
brute-force count over everything that landed."""

from __future__ import annotations

from datetime import date

from tacfreq.streaming.frequency import compact_frequency_stream, current_frequencies, start_frequency_stream
from tacfreq.streaming.late_rows import compact_late_rows, current_late_rows, start_late_rows_stream
from tacfreq.streaming.sources import read_staged_stream

G, MO = "gprsCall", "mobileOriginatedCall"
RECORD = "id bigint, call_event_date string, tac_code string, imei_hash string, load_date date"

# event_type, id, call date, model, device, load date
FIRST = [
    (G, 1, "2024-01-01", "T1", "a", date(2024, 1, 1)),
    (G, 2, "2024-01-01", "T1", "a", date(2024, 1, 1)),
    (G, 3, "2024-01-01", "T1", None, date(2024, 1, 1)),
    (G, 4, "2024-01-01", None, "b", date(2024, 1, 1)),
    (MO, 5, "2024-01-01", "T1", "a", date(2024, 1, 1)),
]
SECOND = [
    (G, 6, "2024-01-01", "T1", "c", date(2024, 1, 5)),
    (G, 6, "2024-01-01", "T1", "c", date(2024, 1, 5)),
    (G, 7, "2024-01-01", "T1", "h", date(2024, 1, 5)),
    (G, 8, "2024-01-02", "T1", None, date(2024, 1, 5)),
    (G, 9, "2024-01-09", "T2", "a", date(2024, 1, 5)),
    (G, 10, "bad-date", "T2", "a", date(2024, 1, 5)),
]
HISTORY = [(G, 100, "2024-01-01", "T1", "h", date(2023, 12, 31)), (G, 101, "2024-01-01", "T1", "z", date(2023, 12, 31))]
LISTED = [(G, "2024-01-01"), (G, "2024-01-02"), (MO, "2024-01-01")]


def _land(spark, landing, rows):
    frame = spark.createDataFrame(rows, f"event_type string, {RECORD}")
    frame.coalesce(1).write.mode("append").partitionBy("event_type").parquet(landing)


def _brute_force(rows):
    listed = set(LISTED)
    devices = {}
    for t, _, d, tac, imei, _ in rows:
        if (t, d) in listed:
            devices.setdefault((t, d, tac), set()).add(imei)
    return {k: len(v) for k, v in devices.items()}


def test_frequency_stream_restarts_without_double_counting(spark, tmp_path):
    root = str(tmp_path)
    schema = spark.createDataFrame([], RECORD).schema
    history = spark.createDataFrame(HISTORY, f"event_type string, {RECORD}")
    pairs = spark.createDataFrame(LISTED, "event_type string, event_date string")

    def run():
        stream = read_staged_stream(spark, f"{root}/landing", schema)
        start_frequency_stream(stream, history, pairs, f"{root}/out", f"{root}/ckpt").awaitTermination()
        got = current_frequencies(spark, history, pairs, f"{root}/out").collect()
        return {(r.event_type, r.call_event_date, r.tac_code): r.tac_frequency for r in got}

    _land(spark, f"{root}/landing", FIRST)
    assert run() == _brute_force(FIRST + HISTORY)
    _land(spark, f"{root}/landing", SECOND)
    final = run()
    assert final == _brute_force(FIRST + SECOND + HISTORY)
    assert run() == final


def test_late_rows_stream_restarts_without_double_counting(spark, tmp_path):
    root = str(tmp_path)
    schema = spark.createDataFrame([], RECORD).schema

    def run():
        stream = read_staged_stream(spark, f"{root}/landing", schema)
        start_late_rows_stream(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
        return sorted(tuple(r) for r in current_late_rows(spark, f"{root}/out").collect())

    _land(spark, f"{root}/landing", FIRST)
    assert run() == []
    _land(spark, f"{root}/landing", SECOND)
    expected = [(G, date(2024, 1, 1), 3, 4), (G, date(2024, 1, 2), 1, 3)]
    assert run() == expected
    assert run() == expected


def test_stream_source_reads_partition_type(spark, tmp_path):
    root = str(tmp_path)
    _land(spark, f"{root}/landing", FIRST)
    schema = spark.createDataFrame([], RECORD).schema
    stream = read_staged_stream(spark, f"{root}/landing", schema)
    assert stream.isStreaming and "event_type" in stream.columns
    assert stream.schema["call_event_date"].dataType.simpleString() == "string"


def test_frequency_stream_with_partitioned_base(spark, tmp_path, monkeypatch):
    from tacfreq.operators import sizing

    monkeypatch.setattr(sizing, "BROADCAST_ROW_LIMIT", 0)
    root = str(tmp_path)
    schema = spark.createDataFrame([], RECORD).schema
    history = spark.createDataFrame(HISTORY, f"event_type string, {RECORD}")
    pairs = spark.createDataFrame(LISTED, "event_type string, event_date string")
    _land(spark, f"{root}/landing", FIRST + SECOND)
    stream = read_staged_stream(spark, f"{root}/landing", schema)
    start_frequency_stream(stream, history, pairs, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = current_frequencies(spark, history, pairs, f"{root}/out").collect()
    result = {(r.event_type, r.call_event_date, r.tac_code): r.tac_frequency for r in got}
    assert result == _brute_force(FIRST + SECOND + HISTORY)


def test_compaction_keeps_the_state(spark, tmp_path):
    root = str(tmp_path)
    schema = spark.createDataFrame([], RECORD).schema
    history = spark.createDataFrame(HISTORY, f"event_type string, {RECORD}")
    pairs = spark.createDataFrame(LISTED, "event_type string, event_date string")

    def run():
        stream = read_staged_stream(spark, f"{root}/landing", schema)
        start_frequency_stream(stream, history, pairs, f"{root}/out", f"{root}/ckpt").awaitTermination()
        late = read_staged_stream(spark, f"{root}/landing", schema)
        start_late_rows_stream(late, f"{root}/late", f"{root}/late_ckpt").awaitTermination()

    def state():
        got = current_frequencies(spark, history, pairs, f"{root}/out").collect()
        late = sorted(tuple(r) for r in current_late_rows(spark, f"{root}/late").collect())
        return {(r.event_type, r.call_event_date, r.tac_code): r.tac_frequency for r in got}, late

    _land(spark, f"{root}/landing", FIRST)
    run()
    before = state()
    assert compact_frequency_stream(spark, f"{root}/out") is not None
    compact_late_rows(spark, f"{root}/late")
    assert state() == before
    _land(spark, f"{root}/landing", SECOND)
    run()
    compact_frequency_stream(spark, f"{root}/out")
    frequencies, late = state()
    assert frequencies == _brute_force(FIRST + SECOND + HISTORY)
    assert late == [(G, date(2024, 1, 1), 3, 4), (G, date(2024, 1, 2), 1, 3)]


def test_records_that_join_the_history_count_once_after_a_restart(spark, tmp_path):
    root = str(tmp_path)
    record = spark.createDataFrame([], RECORD).schema
    pairs = spark.createDataFrame(LISTED, "event_type string, event_date string")

    def run(history, listed):
        earlier = spark.createDataFrame(history, f"event_type string, {RECORD}")
        stream = read_staged_stream(spark, f"{root}/landing", record)
        start_frequency_stream(stream, earlier, listed, f"{root}/out", f"{root}/ckpt").awaitTermination()
        return sorted(map(str, current_frequencies(spark, earlier, listed, f"{root}/out").collect()))

    _land(spark, f"{root}/landing", FIRST)
    first = run(HISTORY, pairs)
    assert run([*HISTORY, *FIRST], pairs.limit(1)) == first


def test_a_stream_starts_after_an_interrupted_first_start(spark, tmp_path):
    root = str(tmp_path)
    record = spark.createDataFrame([], RECORD).schema
    pairs = spark.createDataFrame(LISTED, "event_type string, event_date string")
    earlier = spark.createDataFrame(HISTORY, f"event_type string, {RECORD}")
    # what a start leaves that stopped while it stored its base
    pairs.limit(1).write.parquet(f"{root}/out-listed/rows-broken-off")
    (tmp_path / "out-base" / "chosen" / "_temporary").mkdir(parents=True)
    _land(spark, f"{root}/landing", FIRST)
    stream = read_staged_stream(spark, f"{root}/landing", record)
    start_frequency_stream(stream, earlier, pairs, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = current_frequencies(spark, earlier, pairs, f"{root}/out").collect()
    assert {(r.event_type, r.call_event_date, r.tac_code): r.tac_frequency for r in got} == _brute_force(FIRST + HISTORY)


def test_a_large_base_is_kept_sorted_for_the_micro_batches(spark, monkeypatch):
    from tacfreq.operators import sizing
    from tacfreq.streaming.frequency import DEVICE_KEY, _prepared_base

    monkeypatch.setattr(sizing, "BROADCAST_ROW_LIMIT", 0)
    rows = [(G, "2024-01-01", f"T{i % 7}", f"d{i * 37 % 200}") for i in range(200)]
    base = _prepared_base(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DEVICE_KEY)))
    parts = base.rdd.map(tuple).glom().collect()
    assert sum(map(len, parts)) == len(rows)
    assert all(part == sorted(part) for part in parts)
