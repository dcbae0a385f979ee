"""Keyed aggregations: the shuffle workloads, and their skew-resistant forms.

``count_by_key`` and ``sum_by_key`` combine rows inside each map task before
the exchange, so a hot key reaches its reducer as one partial row per map
task. ``group_then_sum`` is the heavy-shuffle variant: every row crosses the
exchange uncombined, which is what it exists to measure. To keep one task from
receiving all rows of a hot key, rows are exchanged on ``(key, spread slot)``
and the per-slot sums are added afterwards.

``salted_aggregate`` is the general two-step form: aggregate on
``(key, salt)``, then merge the partial results per key. The salt comes from
a row id, so even a key whose rows are identical copies is spread over all
salts: pass ``tables.parquet_row_id()`` for Parquet inputs (deterministic,
so a recomputed map task reproduces its salts exactly); by default the row's
position inside its input split is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows per distinct ``key``; nulls form one group. Columns: key, count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def sum_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Row count and 64-bit sum of ``value`` per ``key``, combined before the exchange.

    Columns: key, rows, total. ``total`` is null when every value of the group is null.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(value).cast("long")).alias("total")
    )


def salt_slot(salts: int, row_id: Column | None = None) -> Column:
    """A slot in ``0..salts-1`` taken from a row id (default: position in the input split)."""
    if salts < 1:
        raise ValueError("salts must be at least 1")
    source = row_id if row_id is not None else F.monotonically_increasing_id()
    return F.pmod(source, F.lit(salts)).cast("int")


def group_then_sum(
    df: DataFrame, key: str, value: str, spread: int | None = None, row_id: Column | None = None
) -> DataFrame:
    """Same rows as :func:`sum_by_key`, but every row is exchanged before any summing.

    The exchange is hash-partitioned on ``(key, slot)`` with ``spread`` slots per
    key, so a hot key lands on up to ``spread`` reducers instead of one. By
    default ``spread`` is the session's shuffle partition count, so however
    large the hot key, it is divided over all reducers; a cold key gets at
    most one partial row per slot that holds any of its rows.
    """
    if spread is None:
        spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moved = df.select(
        F.col(key), F.col(value).cast("long").alias(value), salt_slot(spread, row_id).alias(_SALT)
    ).repartition(key, _SALT)
    per_slot = moved.groupBy(key, _SALT).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total")
    )
    return per_slot.groupBy(key).agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))


def salted_aggregate(
    df: DataFrame,
    key: str,
    partials: Sequence[tuple[str, Column]],
    merges: Sequence[tuple[str, Column]],
    salts: int = 16,
    row_id: Column | None = None,
) -> DataFrame:
    """Two-step aggregation that spreads each key over ``salts`` partial groups.

    ``partials`` are (name, aggregate) pairs computed per ``(key, salt)``;
    ``merges`` are (name, aggregate over the partial columns) computed per key.
    The result does not depend on ``salts``.
    """
    salted = df.withColumn(_SALT, salt_slot(salts, row_id))
    partial = salted.groupBy(key, _SALT).agg(*[agg.alias(name) for name, agg in partials])
    return partial.groupBy(key).agg(*[agg.alias(name) for name, agg in merges])


def salted_count(
    df: DataFrame, key: str, salts: int = 16, row_id: Column | None = None
) -> DataFrame:
    """Rows per ``key`` through :func:`salted_aggregate`. Columns: key, count."""
    return salted_aggregate(
        df,
        key,
        partials=[("count", F.count(F.lit(1)))],
        merges=[("count", F.sum("count").cast("long"))],
        salts=salts,
        row_id=row_id,
    )


def salted_sum(
    df: DataFrame, key: str, value: str, salts: int = 16, row_id: Column | None = None
) -> DataFrame:
    """Row count and sum of ``value`` per ``key`` through :func:`salted_aggregate`."""
    return salted_aggregate(
        df,
        key,
        partials=[("rows", F.count(F.lit(1))), ("total", F.sum(F.col(value).cast("long")))],
        merges=[("rows", F.sum("rows").cast("long")), ("total", F.sum("total"))],
        salts=salts,
        row_id=row_id,
    )
