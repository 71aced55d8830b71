"""Randomized stores checked against a brute-force count.

The generated rows are made up for the test: a few types, dates, models and
devices with NULLs, repeated rows and manifest lines with quotes, blanks,
several cells and junk.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tacfreq.operators.manifest import listed_pairs
from tacfreq.plans.enrich import enrich

TYPES = ["gprsCall", "mobileOriginatedCall"]
DATES = ["2024-01-01", "2024-01-02", "20240102", None]
MODELS = ["T1", "T2", "T1 ", None]
DEVICES = ["a", "b", "A", None]
SCHEMA = "id bigint, event_type string, call_event_date string, imei_hash string, tac_code string"

record = st.tuples(st.sampled_from(TYPES), st.sampled_from(DATES), st.sampled_from(DEVICES),
                   st.sampled_from(MODELS))
cell = st.sampled_from(["2024-01-01", "2024-01-02", '"2024-01-02"', " 2024-01-01", "", "junk", "20240102"])
line = st.lists(cell, min_size=1, max_size=3).map(",".join)


def _first_cell(text: str):
    first = text.split(",")[0]
    if len(first) >= 2 and first.startswith('"') and first.endswith('"'):
        first = first[1:-1]
    return first or None


def _expected(stage, history, lines, mode):
    listed = {(t, _first_cell(text)) for t, text in lines if text != "" and _first_cell(text)}
    counted = [r for r in stage + ([] if mode == "first_run" else history) if (r[1], r[2]) in listed]
    devices = {}
    for _, t, d, imei, tac in counted:
        devices.setdefault((t, d, tac), set()).add(imei)
    emitted = [r for r in stage if (r[1], r[2]) in listed]
    if mode == "restate":
        staged_types = {r[1] for r in stage}
        emitted += [r for r in history if (r[1], r[2]) in listed and r[1] in staged_types]
    out = []
    for rid, t, d, _, tac in emitted:
        out.append((rid, None if tac is None else len(devices[(t, d, tac)])))
    return sorted(out, key=lambda x: (x[0], x[1] is None, x[1] or 0))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stage=st.lists(record, max_size=12),
    history=st.lists(record, max_size=8),
    lines=st.lists(st.tuples(st.sampled_from(TYPES), line), max_size=5),
    mode=st.sampled_from(["first_run", "incremental", "restate"]),
)
def test_enrichment_matches_brute_force(spark, stage, history, lines, mode):
    stage_rows = [(i, *r) for i, r in enumerate(stage)]
    history_rows = [(100 + i, *r) for i, r in enumerate(history)]
    # repeat one staged row to check that repeats are kept
    stage_rows += stage_rows[:1]
    stage_df = spark.createDataFrame(stage_rows, SCHEMA)
    history_df = spark.createDataFrame(history_rows, SCHEMA)
    lines_df = spark.createDataFrame(
        [(i, t, text) for i, (t, text) in enumerate(lines)], "line_id bigint, event_type string, line string"
    )
    out = enrich(stage_df, None if mode == "first_run" else history_df, listed_pairs(lines_df), mode)
    got = sorted(((r.id, r.tac_frequency) for r in out.collect()),
                 key=lambda x: (x[0], x[1] is None, x[1] or 0))
    assert got == _expected(stage_rows, history_rows, lines, mode)
