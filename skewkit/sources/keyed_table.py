"""A stored results table kept current by upserting rows by key.

The table is a series of immutable Parquet snapshots (see ``sources.snapshots``).
An upsert reads the newest snapshot, drops the rows whose key appears in the
new rows, adds the new rows and writes the result as the next snapshot.
Readers always see a whole snapshot, and nothing is ever removed.

Upserting the same rows again yields the same table, and upserting pieces of
a row set in any order yields the same table as upserting it at once, which
makes the upsert safe to repeat after a failure (for example, when a
streaming micro-batch is replayed, or a write died half way).

Each upsert rewrites the table, so this suits result tables with one row per
run or application; the new rows themselves can be any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewkit.sources.snapshots import latest_snapshot, write_snapshot


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The newest committed snapshot number, or None for an empty table."""
    latest = latest_snapshot(spark, path)
    return latest[0] if latest else None


def read_keyed_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot of the table at ``path`` (empty when nothing was written yet)."""
    latest = latest_snapshot(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest[1])


def upsert(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str]) -> int:
    """Insert or replace ``rows`` by ``keys`` in the table at ``path``; returns the new version.

    ``rows`` must hold at most one row per key.
    """
    latest = latest_snapshot(spark, path)
    if latest is None:
        merged = rows
    else:
        current = spark.read.schema(rows.schema).parquet(latest[1])
        kept = current.join(rows.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(rows)
    return write_snapshot(merged, path, "parquet", latest)[0]


def merge(
    spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], matched: Mapping[str, Column]
) -> int:
    """Merge ``rows`` into the table at ``path`` column by column; returns the new version.

    Where a key is stored already, the columns named in ``matched`` take the given values,
    which may use ``stored.<column>`` and ``new.<column>``, and the others stay. Rows with
    other keys are inserted. ``rows`` must hold at most one row per key and every column of
    the table; further ones serve the expressions only. The table must exist.
    """
    latest = latest_snapshot(spark, path)
    if latest is None:
        raise ValueError(f"no table at {path}")
    stored = spark.read.parquet(latest[1])
    left = stored.withColumn("__stored", F.lit(True)).alias("stored")
    right = rows.withColumn("__new", F.lit(True)).alias("new")
    same = [F.col(f"stored.{k}") == F.col(f"new.{k}") for k in keys]
    merged = left.join(right, same, "full").select(
        *(
            F.when(F.col("__stored").isNull(), F.col(f"new.{c}"))
            .when(F.col("__new").isNull(), F.col(f"stored.{c}"))
            .otherwise(matched.get(c, F.col(f"stored.{c}")))
            .alias(c)
            for c in stored.columns
        )
    )
    return write_snapshot(merged, path, "parquet", latest)[0]
