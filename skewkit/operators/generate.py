"""A reproducible generator of skewed workload records, run as a parallel Spark job.

Row ``id`` runs from 0 to n - 1. Every random draw of a row is derived from a
hash of ``<seed>:<stream>:<id>``, so a row's values do not depend on how the
rows are partitioned, and the dataset of n rows is a prefix (by id) of the
dataset of any larger n with the same seed.

Shape, per row:

* ``value`` is uniform on 0..1,000,000;
* ``skew_key`` is 1 with probability 0.80, uniform on 1..10 with probability
  0.15, and uniform on 1..1,000,000 otherwise, so key 1 holds about 81.5%.

A draw ``h(stream)`` is the first 12 hex digits of the MD5 of
``<seed>:<stream>:<id>``, read as an integer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.operators.ordering import read_parquet_in_written_order, spread_sort, write_sorted_parquet
from skewkit.session import new_output_dir

# Probability split of skew_key draws, in percent: hot key 1, then keys 1..10.
HOT_PERCENT = 80
WARM_PERCENT = 15
VALUE_MAX = 1_000_000
KEY_RANGE = 1_000_000
WARM_KEYS = 10
# Rows of one stand-in key that a task makes in one go.
PIECE_ROWS = 100_000


def _draw(seed: int, stream: str) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(stream), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 12), 16, 10).cast("long")


def generate_skewed(
    spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """``n`` skewed records (id, value, skew_key), identical for any partition count."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    r = F.pmod(_draw(seed, "r"), F.lit(100))
    s = _draw(seed, "s")
    skew_key = (
        F.when(r < HOT_PERCENT, F.lit(1).cast("long"))
        .when(r < HOT_PERCENT + WARM_PERCENT, F.lit(1) + F.pmod(s, F.lit(WARM_KEYS)))
        .otherwise(F.lit(1) + F.pmod(s, F.lit(KEY_RANGE)))
    )
    return ids.select(
        F.col("id"),
        F.pmod(_draw(seed, "v"), F.lit(VALUE_MAX + 1)).alias("value"),
        skew_key.cast("long").alias("skew_key"),
    )


def size_label(rows: int) -> str:
    """2,000,000 -> '2m'; sizes are tagged in millions of rows."""
    return f"{rows // 1_000_000}m" if rows % 1_000_000 == 0 else str(rows)


def generate_ladder(
    spark: SparkSession, sizes: Sequence[int], seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """Datasets of every size in ``sizes`` in one pass, tagged ``size_tag``.

    Rows are generated once for the largest size; each row is emitted for every
    size larger than its id, so the smaller datasets are prefixes of the larger.
    Write with ``partitionBy('size_tag')`` to get one folder per size.
    """
    ordered = sorted(set(sizes))
    if not ordered:
        raise ValueError("sizes must not be empty")
    rows = generate_skewed(spark, ordered[-1], seed, partitions)
    tags = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(size_label(n)).alias("tag")) for n in ordered])
    member = F.filter(tags, lambda t: F.col("id") < t["n"])
    return rows.select("*", F.explode(member).alias("__size")).select(
        F.col("__size.tag").alias("size_tag"), "id", "value", "skew_key"
    )


def write_ladder(ladder: DataFrame, path: str) -> None:
    """Write a ladder as one folder per size (``size_tag=<tag>``) of ``id,value,skew_key`` lines.

    The folder of a size is the text input of a keyed job at that size. Fails
    if ``path`` exists.
    """
    lines = ladder.select("size_tag", F.concat_ws(",", "id", "value", "skew_key").alias("value"))
    lines.write.mode("errorifexists").partitionBy("size_tag").text(path)


def as_lines(records: DataFrame) -> DataFrame:
    """Records as the headerless ``id,value,skew_key`` text lines the keyed jobs read."""
    return records.select(F.concat_ws(",", "id", "value", "skew_key").alias("line"))


def _numbered(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``df`` in the order of ``keys``, numbered from 0 in ``position``; stored, as files keep the order."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    write_sorted_parquet(spread_sort(df, keys, row_id=F.lit(0)), path)
    return read_parquet_in_written_order(spark, path, df.schema)


def generate_stand_in(records: DataFrame, key: str, factor: int = 1, seed: int = 42) -> DataFrame:
    """Records (id, value, skew_key) with the key skew of ``records`` but none of its keys or values.

    Keys are numbered from 1, the most frequent first, and each gets ``factor`` times its rows.
    Rows without a key are ignored. Only the counts and the seed decide the result. Rows get
    their ids in the order of a hash, so every key is spread over all ids, and a hot key is made
    in pieces by many tasks.
    """
    if factor < 1:
        raise ValueError("factor must be a whole number above 0")
    counts = records.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    ranked = _numbered(counts.select((-F.col("n")).alias("order")), ["order"], "stand-in-keys")
    sizes = ranked.select((F.col("position") + 1).alias("skew_key"), (-F.col("order") * factor).alias("n"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(PIECE_ROWS).cast("long")))
    pieces = sizes.withColumn("start", starts).repartition("skew_key", "start")
    copies = F.explode(F.sequence("start", F.least(F.col("start") + PIECE_ROWS, "n") - 1))
    rows = pieces.select("skew_key", copies.alias("copy"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "skew_key", "copy")
    placed = _numbered(rows.withColumn("place", place), ["place", "skew_key", "copy"], "stand-in-rows")
    value = F.pmod(F.xxhash64(F.lit(seed), F.lit("value"), "skew_key", "copy"), F.lit(VALUE_MAX + 1))
    return placed.select(F.col("position").alias("id"), value.alias("value"), "skew_key")
