"""Running totals over whole groups without sorting a group in one task.

Each group is cut into chunks of about ``CHUNK_ROWS`` rows. Only the chunks'
totals, one small row each, are summed up in order; inside a chunk the rows are
summed up by a window of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 10_000


def running_start(
    rows: DataFrame, group: str, tie: str, value: str, across_groups: bool, start: str, row: str | None = None
) -> DataFrame:
    """``rows`` with the total ``value`` of all rows before each one in the new column ``start``.

    Rows are ordered by ``group`` and, inside it, by a fixed shuffle that ``tie``
    decides; totals begin anew in each group unless ``across_groups``. If ``tie`` can
    repeat, ``row`` names a column that tells such rows apart. ``rows`` is read several
    times and should be a stored table.
    """
    parts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("__parts"))
    parts = parts.withColumnRenamed(group, "__group")
    cut = rows.join(parts, F.col(group).eqNullSafe(F.col("__group"))).drop("__group")
    cut = cut.withColumn("__chunk", F.pmod(F.xxhash64(tie), F.col("__parts"))).drop("__parts")
    totals = cut.groupBy(group, "__chunk").agg(F.sum(value).alias("__total"))
    order = Window.orderBy(group, "__chunk") if across_groups else Window.partitionBy(group).orderBy("__chunk")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col(group).alias("__group"),
        F.col("__chunk").alias("__number"),
        F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__before"),
    )
    within = Window.partitionBy(group, "__chunk").orderBy(tie, *([row] if row else []))
    inside = within.rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn(start, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__chunk") == F.col("__number"))
    placed = summed.join(totals, same).withColumn(start, (F.col(start) + F.col("__before")).cast("long"))
    return placed.drop("__group", "__chunk", "__number", "__before")
