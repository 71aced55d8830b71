"""Strict reading of date text.

Call dates are stored as text and compared as text. Jobs that do date arithmetic
accept only text of exactly the form ``YYYY-MM-DD`` naming a real day; anything
else (``20260225``, ``26.02.2026``, ``2026-02-30``) is not a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(text: Column) -> Column:
    """The DATE named by the text, or NULL when the text is not a valid day."""
    well_formed = (F.length(text) == 10) & text.rlike(ISO_DATE_PATTERN)
    return F.when(well_formed, F.try_to_date(text, "yyyy-MM-dd"))


def any_date_text(text: Column) -> Column:
    """The day as ``YYYY-MM-DD`` text, read from ``YYYY-MM-DD``, ``YYYYMMDD`` or
    ``DD.MM.YYYY`` with or without blanks at the ends; NULL for anything else."""
    day = F.trim(text)
    plain = F.regexp_replace(day, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    dotted = F.regexp_replace(plain, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")
    return F.when(iso_date(dotted).isNotNull(), dotted)


def is_iso_date(text: Column) -> Column:
    """True when the text names a valid day as ``YYYY-MM-DD``, else false."""
    return F.coalesce(iso_date(text).isNotNull(), F.lit(False))
