"""Parsing of manifest lines.

A manifest line is headerless CSV text. Cells are split at every comma, a cell
fully enclosed in double quotes loses them, and nothing is trimmed, so
``" 2026-02-18"`` and ``"2026-02-18"`` stay different dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unquote(cell: Column) -> Column:
    """The cell without a pair of enclosing double quotes, if it has one."""
    enclosed = (F.length(cell) >= 2) & cell.startswith('"') & cell.endswith('"')
    return F.when(enclosed, cell.substr(F.lit(2), F.length(cell) - 2)).otherwise(cell)


def manifest_cells(line: Column) -> Column:
    """All cells of a line, empty ones included, as an array of strings."""
    return F.transform(F.split(line, ",", -1), unquote)


def first_cell(line: Column) -> Column:
    """The first cell of a line, or NULL when that cell is empty."""
    cell = unquote(F.substring_index(line, ",", 1))
    return F.when(cell != "", cell)
