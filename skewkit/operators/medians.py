"""Exact medians from running counts, without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def medians(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """(*keys, ``name``): the median of ``value`` per group; the mean of the middle two of an even number.

    Equal values are counted before they are exchanged, and the counts are added up in the
    order of the values, so a group is sorted (and can spill) but never gathered. Null
    values are left out, and with them groups that have no others.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("__n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumns({"__upto": upto, "__all": F.sum("__n").over(group)})
    # Of n values in order, the middle ones are number (n + 1) div 2 and number n div 2 + 1.
    middle = [F.expr("(__all + 1) div 2"), F.expr("__all div 2 + 1")]
    holds = [(F.col("__upto") >= at) & (F.col("__upto") - F.col("__n") < at) for at in middle]
    low, high = (F.max(F.when(hold, F.col(value))) for hold in holds)
    return placed.groupBy(*keys).agg(((low + high) / 2).alias(name))
