"""Byte counters in the units the result tables use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result tables label MiB as "MB".
BYTES_PER_MIB = 1024 * 1024


def bytes_to_mib(byte_count: Column, scale: int | None = None) -> Column:
    """Bytes -> MiB. With ``scale``, rounded to that many decimals, halves to even."""
    mib = byte_count.cast("double") / F.lit(float(BYTES_PER_MIB))
    return F.bround(mib, scale) if scale is not None else mib
