"""Shape checks of the key columns: device model codes and device hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_tac(code: Column) -> Column:
    """True when the model code is exactly eight ASCII digits."""
    return (F.length(code) == 8) & code.rlike("^[0-9]{8}$")


def is_device_hash(value: Column) -> Column:
    """True when the device hash is exactly 40 lowercase hex characters."""
    return (F.length(value) == 40) & value.rlike("^[0-9a-f]{40}$")
