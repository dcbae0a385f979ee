"""Typed views of raw workload lines, with whole-job validation.

Workload lines are ``id,value,skew_key[,anything...]``; pair lines are
``k,v`` with optional empty trailing fields. A line that does not hold the
required integers fails the whole job: the check raises inside the task that
reads the line, so the job aborts before it commits any output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewkit.functions.parsing import assert_all, integer_field


def _bad_line(reason: str, line: Column) -> Column:
    return F.concat(F.lit(f"{reason}: "), F.substring(line, 1, 200))


def required_field(line: Column, index: int) -> Column:
    """Integer field ``index`` of a workload line; raises if it is missing or malformed.

    Use where the value is always consumed (a grouping or sort key), so the
    check runs exactly once per line.
    """
    # coalesce evaluates the field once and reaches raise_error only when it is null.
    failure = F.raise_error(_bad_line(f"field {index} is not an integer", line)).cast("long")
    return F.coalesce(integer_field(line, index), failure)


def key_by_field(lines: DataFrame, index: int, line: str = "line") -> DataFrame:
    """(key, one): integer field ``index`` of every line with the constant 1, as a
    keyed job maps lines before counting; a bad field fails the job."""
    return lines.select(
        required_field(F.col(line), index).alias("key"), F.lit(1).cast("long").alias("one")
    )


def parse_fields(lines: DataFrame, fields: dict[str, int], line: str = "line") -> DataFrame:
    """Typed columns from integer fields of each line; any bad line fails the job.

    ``fields`` maps output column -> 0-based field index. Fields not listed are
    not checked. The check is a filter, so it runs even when a consumer later
    drops some of the columns.
    """
    text = F.col(line)
    parsed = lines.select(
        text.alias("__line"),
        *[integer_field(text, index).alias(name) for name, index in fields.items()],
    )
    ok = F.lit(True)
    for name in fields:
        ok = ok & F.col(name).isNotNull()
    checked = parsed.where(assert_all(ok, _bad_line("malformed workload line", F.col("__line"))))
    return checked.select(*fields)


# Two integers (optional sign, digits), then nothing but empty trailing fields.
_PAIR_LINE = r"^[+-]?[0-9]+,[+-]?[0-9]+,*\z"


def parse_pairs(lines: DataFrame, line: str = "line", key: str = "k", value: str = "v") -> DataFrame:
    """``k,v`` lines as two bigint columns; any other shape fails the job.

    Empty fields at the end are dropped first, so ``1,2,`` is the pair (1, 2);
    exactly two integer fields must remain. One regular expression checks the
    shape, and the two fields are cut out without splitting the line.
    """
    text = F.col(line)
    parsed = lines.select(
        text.alias("__line"),
        text.rlike(_PAIR_LINE).alias("__shape"),
        F.substring_index(text, ",", 1).try_cast("long").alias(key),
        F.substring_index(F.substring_index(text, ",", 2), ",", -1).try_cast("long").alias(value),
    )
    ok = F.col("__shape") & F.col(key).isNotNull() & F.col(value).isNotNull()
    checked = parsed.where(assert_all(ok, _bad_line("not a pair of integers", F.col("__line"))))
    return checked.select(key, value)
