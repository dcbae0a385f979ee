"""Time covered by intervals that may overlap, and running figures over long stretches of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def covered(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """(*keys, first_start, last_end, covered): the span of each group's intervals, and how much of it they cover.

    A sweep in order of the starts adds to each interval's length only what lies beyond all
    earlier ends, so overlaps and repeated intervals count once. Every interval needs both
    ends, the end not before the start.
    """
    earlier = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col(start), F.max(end).over(earlier))
    added = df.withColumn("__added", F.greatest(F.col(end) - reached, F.lit(0)))
    return added.groupBy(*keys).agg(
        F.min(start).alias("first_start"), F.max(end).alias("last_end"), F.sum("__added").alias("covered")
    )


def running_max(df: DataFrame, order: Sequence[str], value: str, name: str, inclusive: bool = True) -> DataFrame:
    """``df`` with ``name``: the greatest ``value`` of all rows up to this one in ``order``, or before it.

    The first column of ``order`` is a time in milliseconds. Rows are ordered within each hour
    only; one row for each hour then carries the maximum on, so no task sorts the whole table.
    """
    hourly = df.withColumn("__hour", F.floor(F.col(order[0]) / HOUR_MS))
    past_hours = Window.orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.groupBy("__hour").agg(F.max(value).alias("__top"))
    carried = carried.select("__hour", F.max("__top").over(past_hours).alias("__carried"))
    upto = Window.partitionBy("__hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    own = hourly.withColumn("__own", F.max(value).over(upto)).join(carried, "__hour")
    return own.withColumn(name, F.greatest("__own", "__carried")).drop("__hour", "__own", "__carried")


def time_spent(spans: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` (at, ...) with ``spent``: how much of all ``spans`` (start, end) had passed by then, summed over them.

    All times are in milliseconds. The difference between two points is the time that the spans
    share with the interval between them, so no span meets an interval in a join. Starts and
    ends are counted per millisecond first, so an hour holds at most 3.6 million rows, and one
    row for each hour carries the sums on.
    """
    ends = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
    )
    marks = spans.select(F.inline(ends)).unionByName(points.select("at", F.lit(0).alias("step")))
    marks = marks.groupBy("at").agg(F.sum("step").alias("step")).withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    marks = marks.withColumn("inside", F.col("at") - F.col("hour") * HOUR_MS)
    shift = F.sum(F.col("step") * F.col("inside"))
    past_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = marks.groupBy("hour").agg(F.sum("step").alias("steps"), shift.alias("shift"))
    sums = {"open": F.col("steps"), "since": F.col("steps") * F.col("hour"), "late": F.col("shift")}
    hours = hours.select("hour", *(F.coalesce(F.sum(c).over(past_hours), F.lit(0)).alias(n) for n, c in sums.items()))
    upto = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before_hour = (F.col("hour") * F.col("open") - F.col("since")) * HOUR_MS - F.col("late")
    in_hour = F.col("inside") * (F.col("open") + F.col("steps")) - F.col("shift")
    running = marks.withColumns({"steps": F.sum("step").over(upto), "shift": shift.over(upto)}).join(hours, "hour")
    return points.join(running.select("at", (before_hour + in_hour).alias("spent")), "at")
