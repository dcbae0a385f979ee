"""Benchmark run names and size tags.

A benchmark run is named ``<prefix>-<manager>-<workload>-<size>``, for example
``Bench-sort-sort-skew-64m``. The workload itself may contain a hyphen, so the
name is matched as a whole: two hyphen-free fields, then anything, then a size
of digits followed by ``m``. Sizes are millions of input rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# prefix, manager, workload (may hold '-'), size such as '64m'
RUN_NAME_PATTERN = r"^([^-]+)-([^-]+)-(.+)-([0-9]+m)\z"


def parse_run_name(name: Column) -> dict[str, Column]:
    """Labels of a run name as columns; all null when the name has another shape."""
    matched = name.rlike(RUN_NAME_PATTERN)
    parts = {
        label: F.when(matched, F.regexp_extract(name, RUN_NAME_PATTERN, group))
        for group, label in enumerate(("prefix", "manager", "workload", "size"), start=1)
    }
    return parts


def format_run_name(prefix: Column, manager: Column, workload: Column, size: Column) -> Column:
    """Inverse of :func:`parse_run_name`."""
    return F.concat_ws("-", prefix, manager, workload, size)


def size_num(size: Column) -> Column:
    """``'64m'`` -> 64, null for anything else and for numbers beyond 32 bits."""
    return F.regexp_extract(size, r"^([0-9]+)m\z", 1).try_cast("int")


def size_tag(num: Column) -> Column:
    """64 -> ``'64m'``."""
    return F.concat(num.cast("string"), F.lit("m"))
