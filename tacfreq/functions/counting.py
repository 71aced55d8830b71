"""Distinct counting in which all NULLs are one value.

A record without a device hash still comes from some device, so every count of
distinct devices (or SIMs) treats all NULL hashes of a group as one device:
over ``a, a, b, NULL, NULL`` the answer is 3. Spark's ``count(DISTINCT x)``
skips NULLs and would answer 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_count(column: str | Column) -> Column:
    """Aggregate: number of distinct values, all NULLs counting as one.

    Spark plans a single distinct aggregate in two shuffles, first on the group
    and the value and then on the group alone with partial counts, so a model
    holding a large share of the rows is still spread over many tasks.
    """
    value = F.col(column) if isinstance(column, str) else column
    has_null = F.max(F.when(value.isNull(), 1).otherwise(0))
    return F.count_distinct(value) + has_null
