"""Column expressions on odd inputs: manifest cells, strict dates, key shapes
and distinct counts with NULL as one value."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tacfreq.functions import (
    distinct_count,
    first_cell,
    is_device_hash,
    is_iso_date,
    is_tac,
    iso_date,
    manifest_cells,
)

LINES = [
    ("2024-01-01", ["2024-01-01"], "2024-01-01"),
    ('"2024-01-01"', ["2024-01-01"], "2024-01-01"),
    ('"2024-01-01', ['"2024-01-01'], '"2024-01-01'),
    ('"', ['"'], '"'),
    ('""', [""], None),
    (",2024-01-02", ["", "2024-01-02"], None),
    ("2024-01-03,,", ["2024-01-03", "", ""], "2024-01-03"),
    (" 2024-01-04 ", [" 2024-01-04 "], " 2024-01-04 "),
    ('a,"b,c"', ["a", '"b', 'c"'], "a"),
    ("2024-01-05;2024-01-06", ["2024-01-05;2024-01-06"], "2024-01-05;2024-01-06"),
]


@pytest.mark.parametrize("line,cells,first", LINES)
def test_manifest_cells_and_first_cell(spark, line, cells, first):
    row = spark.createDataFrame([(line,)], "line string").select(
        manifest_cells(F.col("line")).alias("cells"), first_cell(F.col("line")).alias("first")
    ).first()
    assert row.cells == cells
    assert row.first == first


DATES = [
    ("2024-02-29", date(2024, 2, 29)),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("20240101", None),
    ("01.01.2024", None),
    ("2024-1-01", None),
    (" 2024-01-01", None),
    ("2024-01-01 ", None),
    ("2024-01-01\n", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_strict_iso_dates(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(
        iso_date(F.col("t")).alias("d"), is_iso_date(F.col("t")).alias("ok")
    ).first()
    assert row.d == expected
    assert row.ok == (expected is not None)


def test_key_shapes(spark):
    # model codes and device hashes made up for the test
    rows = [("35693803", "a" * 40, True, True), ("3569380", "a" * 39, False, False),
            ("3569380x", "A" * 40, False, False), ("35693803 ", "g" * 40, False, False),
            ("٣٥٦٩٣٨٠٣", "0123456789abcdef" * 2 + "01234567", False, True)]
    frame = spark.createDataFrame([r[:2] for r in rows], "tac string, imei string")
    got = frame.select(is_tac(F.col("tac")).alias("t"), is_device_hash(F.col("imei")).alias("i")).collect()
    assert [(r.t, r.i) for r in got] == [(r[2], r[3]) for r in rows]


def test_distinct_count_counts_nulls_once(spark):
    frame = spark.createDataFrame(
        [("k", "a"), ("k", "a"), ("k", "b"), ("k", None), ("k", None), ("j", None), ("i", "A"), ("i", "a")],
        "key string, value string",
    )
    got = {r.key: r.n for r in frame.groupBy("key").agg(distinct_count("value").alias("n")).collect()}
    assert got == {"k": 3, "j": 1, "i": 2}
