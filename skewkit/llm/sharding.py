"""Shards along a Hilbert curve over several columns, so readers can skip files by any of them.

Each column is quantised to a few bits, the cells are ordered along a Hilbert curve,
and the ordered rows are cut into runs of equal length. Neighbours on the curve are
neighbours in every dimension, so each shard spans a small range of each column, and
the minima and maxima in its files rule it out for most filters.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewkit.llm.positions import running_start
from skewkit.llm.stored import stored

BITS = 5
SHARDS = 24


def hilbert_tables(dims: int) -> tuple[list[int], list[int]]:
    """(curve digit, next orientation) for each orientation and corner of a cube.

    Both are indexed by ``orientation * 2 ** dims + corner``. A corner has one bit for
    each dimension; an orientation is the corner where the curve enters the cube and the
    direction in which it leaves.
    """
    size = 1 << dims

    def turned(value: int, by: int) -> int:
        by %= dims
        return (value << by | value >> (dims - by)) & (size - 1)

    def gray(i: int) -> int:
        return i ^ i >> 1

    def entry(i: int) -> int:
        return 0 if i == 0 else gray(2 * ((i - 1) // 2))

    def direction(i: int) -> int:
        last = i if i % 2 else i - 1
        return 0 if i == 0 else (~last & (last + 1)).bit_length() - 1

    place = {gray(i): i for i in range(size)}
    digits, following = [0] * (size * size * dims), [0] * (size * size * dims)
    for enter in range(size):
        for along in range(dims):
            for corner in range(size):
                digit = place[turned(corner ^ enter, dims - (along + 1) % dims)]
                at = (enter * dims + along) * size + corner
                next_enter = enter ^ turned(entry(digit), along + 1)
                next_along = (along + direction(digit) % dims + 1) % dims
                digits[at], following[at] = digit, next_enter * dims + next_along
    return digits, following


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell with the given coordinates, each below ``2 ** bits``."""
    size = 1 << len(cells)
    digits, following = (F.array(*map(F.lit, t)) for t in hilbert_tables(len(cells)))
    index, orientation = F.lit(0).cast("long"), F.lit(0)
    for bit in reversed(range(bits)):
        corner = F.lit(0)
        for number, cell in enumerate(cells):
            corner = corner.bitwiseOR(F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)), number))
        at = orientation * size + corner
        index = index * size + F.get(digits, at)
        orientation = F.get(following, at)
    return index


def _numbers(rows: DataFrame, columns: list[str]) -> list[Column]:
    """An order-preserving number for each column; of text, the six bytes after what all values begin with."""
    texts = [c for c in columns if isinstance(rows.schema[c].dataType, T.StringType)]
    bounds = [f(F.col(c)).alias(f"{f.__name__}_{i}") for i, c in enumerate(texts) for f in (F.min, F.max)]
    ends = rows.agg(*bounds).first() if texts else []
    out = []
    for c in columns:
        if c not in texts:
            out.append(F.col(c).cast("double"))
            continue
        low, high = ((v or "").encode() for v in ends[2 * texts.index(c) : 2 * texts.index(c) + 2])
        common = len(os.path.commonprefix([low, high]))
        tail = F.hex(F.substring(F.encode(F.col(c), "UTF-8"), common + 1, 6))
        out.append(F.conv(F.rpad(tail, 12, "0"), 16, 10).cast("double"))
    return out


def curve_shards(rows: DataFrame, columns: list[str], tie: str, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its place in the shard from 0.

    Shards hold equally many rows, give or take one. Rows of one cell are ordered by a
    fixed shuffle that ``tie`` decides. A null counts as the least value of its column.
    ``rows`` is read several times and should be a stored table.
    """
    plain = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    chosen = [f"c{rows.columns.index(c)}" for c in columns]
    numbers = _numbers(plain, chosen)
    sums = [f(n).alias(f"n{i}_{f.__name__}") for i, n in enumerate(numbers) for f in (F.min, F.max)]
    ends = plain.agg(*sums, F.count(F.lit(1)).alias("rows")).first()
    cells = []
    for i, number in enumerate(numbers):
        low, high = ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0
        part = (number - F.lit(low)) / F.lit((high - low) or 1.0) * ((1 << bits) - 1e-6)
        cells.append(F.coalesce(F.floor(part), F.lit(0)).cast("int"))
    total = max(ends["rows"], 1)
    placed = plain.withColumn("cell", hilbert_index(cells, bits)).withColumn("one", F.lit(1))
    placed = running_start(placed, "cell", f"c{rows.columns.index(tie)}", "one", across_groups=True, start="at")
    shard = F.expr(f"at * {shards} div {total}")
    begin = F.expr(f"((at * {shards} div {total}) * {total} + {shards - 1}) div {shards}")
    out = placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("at") - begin)
    return out.select(*plain.columns, "shard", "slot").toDF(*rows.columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the result of :func:`curve_shards` as one Parquet file per shard, in order, to the new folder ``path``."""
    placed = sharded.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the whole ``documents`` table along source, length and id, with equal row counts."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    rows = stored(rows.withColumn("length", F.log2("size")), "shard-metadata")
    return curve_shards(rows, ["source", "length", "doc_id"], "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
