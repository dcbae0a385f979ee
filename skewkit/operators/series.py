"""Metric series of benchmark results: label repair, points per size, gap filling, fits.

A series is one (study, manager, workload) curve of a metric over data size.
Result rows written by a faulty name parser carry ``size = 'skew'`` for the
``sort-skew`` workload; :func:`repair_labels` fixes them from the run name
before anything is grouped. Repeated runs of a cell are averaged into one
point per size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewkit.functions.labels import size_num

SERIES = ["study", "manager", "workload"]


def repair_labels(df: DataFrame) -> DataFrame:
    """Where size is 'skew': workload becomes 'sort-skew' and size the name's last '-' token.

    Both new values are computed from the original row in one projection.
    """
    mislabelled = F.col("size") == "skew"
    return df.withColumns(
        {
            "workload": F.when(mislabelled, F.lit("sort-skew")).otherwise(F.col("workload")),
            "size": F.when(mislabelled, F.substring_index("name", "-", -1)).otherwise(F.col("size")),
        }
    )


def with_size_num(df: DataFrame) -> DataFrame:
    """Add ``size_num``: the number of millions of rows in ``size``."""
    return df.withColumn("size_num", size_num(F.col("size")))


def points(df: DataFrame, keys: Sequence[str], metrics: dict[str, Column]) -> DataFrame:
    """One point per ``keys`` + size_num: ``metrics`` are aggregates (usually means)."""
    return df.groupBy(*keys, "size_num").agg(*[agg.alias(name) for name, agg in metrics.items()])


def with_point_index(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """1-based place of size_num within its series, ascending."""
    order = Window.partitionBy(*keys).orderBy("size_num")
    return df.withColumn("point_index", F.row_number().over(order).cast("int"))


def fill_zero_gaps(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Fill ``y == 0`` by linear interpolation over ``x`` between the nearest positive points.

    Only 0 is a gap and only values above 0 anchor; negatives are neither. A gap
    without an anchor on both sides keeps 0. Adds ``filled`` and ``was_filled``.
    Both neighbour searches share one window specification, so the series are
    exchanged and sorted once.
    """
    ordered = Window.partitionBy(*keys).orderBy(x)
    anchor = F.when(F.col(y) > 0, F.struct(F.col(x).alias("x"), F.col(y).alias("y")))
    before = F.last(anchor, ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, -1)
    )
    after = F.first(anchor, ignorenulls=True).over(ordered.rowsBetween(1, Window.unboundedFollowing))
    with_anchors = df.withColumns({"__lo": before, "__hi": after})
    gap = (F.col(y) == 0) & F.col("__lo").isNotNull() & F.col("__hi").isNotNull()
    lo_x, lo_y = F.col("__lo.x"), F.col("__lo.y")
    hi_x, hi_y = F.col("__hi.x"), F.col("__hi.y")
    line = lo_y + (hi_y - lo_y) * (F.col(x) - lo_x) / (hi_x - lo_x)
    return with_anchors.withColumns(
        {"filled": F.when(gap, line).otherwise(F.col(y)), "was_filled": F.coalesce(gap, F.lit(False))}
    ).drop("__lo", "__hi")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator; null when either is null or the denominator is 0."""
    return F.when(denominator != 0, numerator / denominator)


def mean_where(cond: Column, value: Column) -> Column:
    """Mean of ``value`` over rows where ``cond`` holds; null when there are none."""
    return F.avg(F.when(cond, value))


def linear_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per series: points, min and max of y, and the least-squares line of y over x.

    slope and intercept are null with fewer than two distinct x; r2 is null when
    all x are equal and 1 when all y are equal but x differ.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.min(y).alias("min_sec"),
        F.max(y).alias("max_sec"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("r2"),
    )


def select_runs(df: DataFrame, workload: str | None = None, manager: str | None = None) -> DataFrame:
    """Rows of one workload and one manager, where given; an empty result is not an error."""
    for name, wanted in (("workload", workload), ("manager", manager)):
        if wanted is not None:
            df = df.where(F.col(name) == wanted)
    return df


def exclude_sizes(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Drop rows whose size_num is one of ``sizes``; rows without a size are kept."""
    return df.where(~F.coalesce(F.col("size_num").isin(*sizes), F.lit(False)))


def order_by_size(df: DataFrame) -> DataFrame:
    """Order rows by numeric size, so 2m comes before 16m."""
    return df.orderBy(F.col("size_num").asc_nulls_last())


def metric_series(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """One row per series with its points as an array of (x, y) structs ordered by x.

    For chart drawing: a series holds one point per distinct size, so each
    array stays small.
    """
    point = F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(point)).alias("points"))


def compare_variants(
    df: DataFrame, keys: Sequence[str], dimension: str, base: str, other: str, metric: str
) -> DataFrame:
    """Mean ``metric`` of the ``base`` and ``other`` values of ``dimension`` and their ratio.

    One row per ``keys`` group; ``ratio`` is other / base, null when either
    mean is null or base is 0. For example sort against hash manager, or
    sort-skew against sort workload.
    """
    dim = F.col(dimension)
    per_group = df.groupBy(*keys).agg(
        mean_where(dim == base, F.col(metric)).alias("base"),
        mean_where(dim == other, F.col(metric)).alias("other"),
    )
    return per_group.withColumn("ratio", ratio(F.col("other"), F.col("base")))
