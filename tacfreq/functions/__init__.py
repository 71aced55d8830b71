"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from tacfreq.functions.counting import distinct_count
from tacfreq.functions.dates import iso_date, is_iso_date
from tacfreq.functions.manifest import first_cell, manifest_cells, unquote
from tacfreq.functions.validity import is_device_hash, is_tac

__all__ = [
    "distinct_count",
    "first_cell",
    "is_device_hash",
    "is_iso_date",
    "is_tac",
    "iso_date",
    "manifest_cells",
    "unquote",
]
