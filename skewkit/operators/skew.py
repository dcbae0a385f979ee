"""Profiles of key skew: which keys are hot and how a partitioner spreads them.

All profiles aggregate first and only then look at the (small) aggregated
result, so the rows of a hot key are combined inside the map tasks and never
gathered in one place. Shares that need a grand total attach it with a window
over an already aggregated frame whose size is bounded by a parameter (top
keys, bands, partitions), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewkit.operators.approx import quantile_sketches, sketched_quantiles


def _all_rows() -> Window:
    return Window.partitionBy()


def _share(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator / denominator).otherwise(F.lit(0.0))


def top_keys(df: DataFrame, key: str, top: int = 20, count_name: str = "rows") -> DataFrame:
    """The ``top`` most frequent non-null keys with their share of all rows.

    Keys rank by count, highest first, ties by smaller key. ``share`` divides by
    every row of ``df``, null keys included. Columns: rank, key, count_name, share.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    # The null key sorts last and is dropped after the limit: a filter before it would reach
    # the scan, and the total below could not share the counts.
    best = (
        counts.orderBy(F.col(key).isNull(), F.col(count_name).desc(), F.col(key).asc())
        .limit(top)
        .where(F.col(key).isNotNull())
        .withColumn("__total_row", F.lit(False))
    )
    # Every row counts toward the total, null keys included.
    total = counts.agg(F.sum(count_name).alias(count_name)).select(
        F.lit(None).cast(df.schema[key].dataType).alias(key),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        F.lit(True).alias("__total_row"),
    )
    # At most top + 1 rows meet here, so the unpartitioned windows are cheap.
    both = best.unionByName(total)
    all_rows = F.max(F.when(F.col("__total_row"), F.col(count_name))).over(_all_rows())
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(key).asc()))
    return (
        both.withColumn("__all", all_rows)
        .where(~F.col("__total_row"))
        .select(
            rank.cast("int").alias("rank"),
            key,
            count_name,
            _share(F.col(count_name), F.col("__all")).alias("share"),
        )
    )


def band_shares(df: DataFrame, key: str) -> DataFrame:
    """Rows and share per skew band: 'hot' (key 1), 'warm' (2..10), 'tail', 'null'.

    One aggregation counts all four bands at once; its single row is then
    turned into four rows. An empty band has 0 rows.
    """
    k = F.col(key)
    bands = {
        "hot": k == 1,
        "warm": k.between(2, 10),
        "tail": k.isNotNull() & ~k.between(1, 10),
        "null": k.isNull(),
    }
    counts = df.agg(
        F.count(F.lit(1)).alias("__all"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__{name}") for name, cond in bands.items()],
    )
    rows = F.explode(
        F.array(
            *[F.struct(F.lit(name).alias("band"), F.col(f"__{name}").alias("rows")) for name in bands]
        )
    )
    per_band = counts.select("__all", rows.alias("__b"))
    return per_band.select(
        F.col("__b.band").alias("band"),
        F.col("__b.rows").cast("long").alias("rows"),
        _share(F.col("__b.rows"), F.col("__all")).alias("share"),
    )


def frequency_distribution(df: DataFrame, key: str) -> DataFrame:
    """How many distinct non-null keys occur exactly c times. Columns: rows_per_key, keys."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows_per_key")
    )
    return per_key.groupBy("rows_per_key").agg(F.count(F.lit(1)).alias("keys"))


def hash_partition_load(df: DataFrame, key: str, n: int = 200) -> DataFrame:
    """Load of each of ``n`` buckets when non-null keys go to ``key mod n`` (non-negative).

    Rows are not moved: placement is computed per row and combined per bucket.
    One row per bucket 0..n-1, empty ones included. Columns: partition, rows,
    keys (distinct keys), share (of all placed rows; 0 when none are placed).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    placed = df.where(F.col(key).isNotNull()).select(
        F.pmod(F.col(key), F.lit(n)).cast("int").alias("partition"), F.col(key)
    )
    per_key = placed.groupBy("partition", key).agg(F.count(F.lit(1)).alias("rows"))
    per_bucket = per_key.groupBy("partition").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("keys")
    )
    spark: SparkSession = df.sparkSession
    buckets = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    # Both sides hold at most n rows.
    filled = buckets.join(F.broadcast(per_bucket), "partition", "left").select(
        "partition",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("keys", F.lit(0)).cast("long").alias("keys"),
    )
    return filled.withColumn("share", _share(F.col("rows"), F.sum("rows").over(_all_rows())))


def range_partition_load(df: DataFrame, key: str, n: int = 16) -> DataFrame:
    """Load and key bounds of up to ``n`` ordered ranges of the non-null integer keys.

    Range bounds are the approximate 1/n, 2/n, ... quantiles of the key, taken
    from sketches in one bounded-memory pass, as a range partitioner samples them;
    equal bounds collapse, so all rows of a key share one range. Rows are then
    counted per range where they lie, without being moved. Columns:
    partition (0-based, non-empty ranges only), rows, min_key, max_key.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    placed = df.where(F.col(key).isNotNull()).select(F.col(key).alias("__k"))
    per_range = placed.groupBy(range_slot(placed, "__k", n).alias("__slot")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("__k").alias("min_key"), F.max("__k").alias("max_key")
    )
    # At most n ranges remain; number the non-empty ones densely.
    dense = F.row_number().over(Window.orderBy("__slot")) - 1
    return per_range.select(
        dense.cast("int").alias("partition"), "rows", "min_key", "max_key"
    )


def range_slot(df: DataFrame, column: str, n: int) -> Column:
    """The number, below ``n``, of the range that a value of ``column`` falls in; ranges hold about equally many rows.

    Like a range partitioner, the driver takes the n - 1 bounds. Null values are in range 0.
    """
    bounds: list[int] = []
    if n > 1:
        quantiles = sketched_quantiles(column, [i / n for i in range(1, n)])
        row = quantile_sketches(df, [column]).select(quantiles.alias("b")).first()
        bounds = sorted(set(row["b"] or []))
    if not bounds:
        return F.lit(0)
    below = F.filter(F.array(*(F.lit(b).cast("long") for b in bounds)), lambda b: b < F.col(column))
    return F.when(F.col(column).isNull(), 0).otherwise(F.size(below))


def value_profile(df: DataFrame, key: str, value: str, slices: int = 64) -> DataFrame:
    """Exact median, distinct count and most frequent value of the integer column ``value`` per key.

    Equal values of a key are counted first. Each key's values are then cut into ``slices``
    ranges, which different tasks sum up; only the slices that hold a key's middle values are
    put in order. So no task sees all values of a hot key. Null values are ignored, rows with
    a null key form a group of their own, and of equally frequent values the smallest counts.
    Columns: key, value_count, distinct_values, median_value, top_value, top_count.
    """
    pairs = df.select(F.col(key).alias("__key"), F.col(value).alias("__value"))
    counts = pairs.groupBy("__key", "__value").agg(F.count("__value").alias("__n"))
    counts = counts.withColumn("__slice", range_slot(pairs, "__value", slices))
    # The complement reverses the order of integers without overflow.
    best = F.max(F.when(F.col("__value").isNotNull(), F.struct("__n", F.bitwise_not("__value").alias("__not"))))
    totals = counts.groupBy("__key", "__slice").agg(
        F.sum("__n").alias("__rows"), F.count("__value").alias("__distinct"), best.alias("__best")
    )
    whole = Window.partitionBy("__key")
    before = F.sum("__rows").over(whole.orderBy("__slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__rows")
    placed = totals.withColumns({"__before": before, "__all": F.sum("__rows").over(whole)})

    def holds(at: Column, start: Column, rows: Column) -> Column:
        return (at > start) & (at <= start + rows)

    # Of n values in order, the middle ones are number (n + 1) div 2 and number n div 2 + 1.
    middle = [F.expr("(__all + 1) div 2"), F.expr("__all div 2 + 1")]
    start, rows = F.col("__before"), F.col("__rows")
    wanted = placed.where(holds(middle[0], start, rows) | holds(middle[1], start, rows)).select(
        F.col("__key").alias("__k"), F.col("__slice").alias("__s"), "__before", "__all"
    )
    near = counts.where(F.col("__value").isNotNull()).join(
        wanted, F.col("__key").eqNullSafe(F.col("__k")) & (F.col("__slice") == F.col("__s"))
    )
    inside = Window.partitionBy("__key", "__slice").orderBy("__value").rowsBetween(Window.unboundedPreceding, 0)
    near = near.withColumn("__start", F.col("__before") + F.sum("__n").over(inside) - F.col("__n"))
    low, high = (F.max(F.when(holds(at, F.col("__start"), F.col("__n")), F.col("__value"))) for at in middle)
    medians = near.groupBy("__k").agg(((low.cast("double") + high.cast("double")) / 2).alias("median_value"))
    per_key = totals.groupBy("__key").agg(
        F.sum("__rows").alias("value_count"), F.sum("__distinct").alias("distinct_values"), F.max("__best").alias("__best")
    )
    return per_key.join(medians, F.col("__key").eqNullSafe(F.col("__k")), "left").select(
        F.col("__key").alias(key),
        "value_count",
        "distinct_values",
        "median_value",
        F.bitwise_not("__best.__not").alias("top_value"),
        F.coalesce("__best.__n", F.lit(0)).cast("long").alias("top_count"),
    )
