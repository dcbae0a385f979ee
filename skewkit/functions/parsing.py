"""Strict parsing of comma-separated integer text.

The keyed jobs read headerless lines such as ``17,+0042,1``. A field is an
integer only if it is an optional sign followed by digits, with no spaces, and
fits in 64 bits. Spark's ``cast`` trims blanks and accepts ``1.0`` in some
modes, so the shape is checked with a regular expression first and the value
is read with ``try_cast``; anything else becomes null, and callers decide
whether a null fails the job.

:func:`integer_field` finds and checks field ``i`` with one anchored regular
expression that only reads the line up to the end of that field, so a long
trailing comment costs nothing and no array of all fields is built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then one or more decimal digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """The 64-bit integer written in ``text``, or null if it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def integer_field(line: Column, index: int) -> Column:
    """Field ``index`` (0-based, comma-separated) as a 64-bit integer.

    Null when the field is missing, is not an optional sign followed by digits,
    or does not fit in 64 bits. Later fields are not looked at.
    """
    pattern = "^" + "[^,]*," * index + r"([+-]?[0-9]+)(?:,|\z)"
    return F.regexp_extract(line, pattern, 1).try_cast("long")


def csv_field(line: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a comma-split line; null when absent.

    Trailing empty fields are kept, as written.
    """
    return F.try_element_at(F.split(line, ",", -1), F.lit(index + 1))


def strip_trailing_empty_fields(line: Column) -> Column:
    """Drop empty fields at the end of a line, so ``1,2,,`` reads as ``1,2``."""
    return F.regexp_replace(line, ",+$", "")


def assert_all(ok: Column, message: Column) -> Column:
    """A filter condition that is always true, but fails the task when ``ok`` is not.

    Used as ``df.where(assert_all(...))`` so that validation survives column
    pruning: a filter is never removed for being unused.
    """
    return F.coalesce(
        F.when(F.coalesce(ok, F.lit(False)), F.lit(True)).otherwise(
            F.raise_error(message).cast("boolean")
        ),
        F.lit(True),
    )
